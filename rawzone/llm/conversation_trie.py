"""Prefix trie of conversations: which openings they share, and what one copy of each would save.

A node is a distinct sequence of first turns.  Conversations become sequences of turn
digests.  Equal ones are counted once, the rest is sorted and cut into shards of neighbours.
A shard's part of the trie is a string of balanced parentheses, one pair for each node in
the order of a walk.  The end of a node's subtree is the place where its parenthesis
closes, found with minima over blocks of the nesting depth, and what a subtree holds is a
difference of running sums.  Only the nodes on the border between two shards are in both.
Their values add up.
"""

from __future__ import annotations

import hashlib
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawzone.llm.tables import join_few, map_batches, save
from rawzone.session import ship_package

#: Turns of distinct conversations in a shard, about 100 bytes of memory each.
SHARD_TURNS = 500_000
#: Binary digits of an id that conversations of one chunk differ in.
_CHUNK_BITS = 16
_DIGEST = 16

_SHARD_NODES = ("key binary, depth long, conv_id long, parent_conv_id long, parent_key binary, n_convs long, "
                "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def _sequences(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """``conv_id, path, words``: turn digests end to end, and the words of each turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("digest"),
                 F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")).alias("turn"))
    if conv_ids is not None:
        rows = rows.unionByName(conv_ids.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    whole = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return whole.select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"),
                        F.col("turns.words").alias("words"))


def _distinct_sequences(batches):
    """Join the chunks of equal sequences, which follow each other, and hash all their ids in order."""
    import pyarrow as pa
    from pyspark import TaskContext

    shard = TaskContext.get().partitionId()
    schema = pa.schema([("shard", pa.int64()), ("path", pa.binary()), ("words", pa.list_(pa.int32())), ("n", pa.int64()),
                        ("least", pa.int64()), ("ends_sha256", pa.string())])
    held = None
    for batch in batches:
        done = []
        for path, words, n, least, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if held and held[1] == path:
                held[3] += n
                held[4] = min(held[4], least)
                held[5].update(b"," + ids.encode())
            else:
                if held:
                    done.append((*held[:5], held[5].hexdigest()))
                held = [shard, path, words, n, least, hashlib.sha256(ids.encode())]
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema)
    if held:
        last = (*held[:5], held[5].hexdigest())
        yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(last, schema)], schema=schema)


def _next_low(depths: np.ndarray, start: np.ndarray, level: np.ndarray) -> np.ndarray:
    """For each start, the next place after it where ``depths`` is at most ``level``; there must be one.

    Minima over blocks of 2, 4, 8 ... places let a search pass over whole blocks.
    """
    minima = [depths]
    while len(minima[-1]) > 1:
        below = minima[-1]
        if len(below) % 2:
            below = minima[-1] = np.append(below, np.iinfo(below.dtype).max)
        minima.append(np.minimum(below[::2], below[1::2]))
    at, found_in = start + 1, np.full(len(start), -1)
    for k, blocks in enumerate(minima):
        # an even block and its neighbour are the block above, which is looked at next
        looked = np.flatnonzero((found_in < 0) & ((at % 2 == 1) | (k == len(minima) - 1)))
        hit = blocks[at[looked]] <= level[looked]
        found_in[looked[hit]] = k
        at[looked[~hit]] += 1
        going_up = found_in < 0
        at[going_up] //= 2
    for k in range(len(minima) - 1, 0, -1):
        down = np.flatnonzero(found_in >= k)
        left = at[down] * 2
        at[down] = left + (minima[k - 1][left] > level[down])
    return at


def _range_minima(values: np.ndarray, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """Smallest value of each non-empty range."""
    out = np.empty(len(start), values.dtype)
    doublings = np.log2(stop - start).astype(np.int64)
    for k in range(int(doublings.max()) + 1):
        of = doublings == k
        out[of] = np.minimum(values[start[of]], values[stop[of] - (1 << k)])
        values = np.minimum(values[:-(1 << k)], values[1 << k:])
    return out


def _shared_turns(digests: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """How many first turns each sequence has in common with the one before it (-1 for the first)."""
    shared = np.full(len(lengths), -1)
    if len(lengths) > 1:
        both = np.minimum(lengths[1:], lengths[:-1])
        begin = np.cumsum(both + 1) - (both + 1)
        turn = np.arange(int((both + 1).sum())) - np.repeat(begin, both + 1)
        beyond = turn == np.repeat(both, both + 1)
        here, before = (np.where(beyond, 0, np.repeat(s, both + 1) + turn) for s in (starts[1:], starts[:-1]))
        differ = beyond | (digests[here] != digests[before]).any(1)
        shared[1:] = np.minimum.reduceat(np.where(differ, turn, len(turn)), begin)
    return shared


def _prefix_keys(path: bytes, turns: int) -> list[bytes]:
    """A digest of the first 0, 1 ... ``turns`` turns."""
    running, keys = hashlib.md5(), []
    for d in range(turns + 1):
        keys.append(running.digest())
        running.update(path[d * _DIGEST:(d + 1) * _DIGEST])
    return keys


def _shard_nodes(borders: dict[int, tuple[int, int]]):
    """Nodes of one shard; ``borders`` has the turns that it shares with the shards before and after (-1: none)."""

    def run(table):
        import pyarrow as pa

        before, after = borders[table["shard"][0].as_py()]
        paths = table["path"].to_pylist()
        order = sorted(range(len(paths)), key=paths.__getitem__)
        paths = [paths[i] for i in order]
        table = table.take(pa.array(order)).combine_chunks()
        words = table["words"].combine_chunks().flatten().to_numpy().astype(np.int64)
        digests = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
        lengths = np.array([len(p) // _DIGEST for p in paths])
        starts = np.cumsum(lengths) - lengths
        shared = _shared_turns(digests, starts, lengths)

        # the walk: each sequence closes what it doesn't share with the last one and opens the rest
        opens = lengths - shared
        closes = np.append(0, lengths[:-1] - shared[1:])
        moves = np.repeat(np.tile([-1, 1], len(paths)), np.stack([closes, opens], 1).ravel())
        moves = np.append(moves, np.full(lengths[-1] + 1, -1))
        depths = np.append(0, np.cumsum(moves)).astype(np.int32)
        opened = np.append(0, np.cumsum(moves == 1))
        place = np.flatnonzero(moves == 1)
        depth = depths[place]
        end = opened[_next_low(depths, place, depth)]  # the first node after the subtree
        total = len(place)
        parent = np.full(total, -1)
        back = len(depths) - 1
        parent[1:] = opened[back - _next_low(depths[::-1].copy(), back - place[1:], depth[1:] - 1)]

        of = np.repeat(np.arange(len(paths)), opens)
        node_words = np.zeros(total, np.int64)
        inner = depth > 0
        node_words[inner] = words[starts[of[inner]] + depth[inner] - 1]
        last_node = np.cumsum(opens) - 1
        first, stop = np.searchsorted(last_node, np.arange(total)), np.searchsorted(last_node, end)

        def in_subtrees(values, start=None, end=end):
            sums = np.append(0, np.cumsum(values))
            return sums[end] - (sums[:-1] if start is None else sums[start])

        n_convs = in_subtrees(table["n"].to_numpy(), first, stop)
        least = _range_minima(table["least"].to_numpy(), first, stop)
        # a node that the shard before has too counts there, as node, as child and as copy to keep
        new = ~((of == 0) & (depth <= before))
        leaf = end == np.arange(total) + 1
        leaf[-1] &= after < lengths[-1]
        on_last = (end == total) & (depth <= after)
        both = on_last | ~new
        keys = np.full(total, None, object)
        keys[~new] = np.array([*_prefix_keys(paths[0], before), None], object)[depth[~new]]
        keys[on_last] = np.array([*_prefix_keys(paths[-1], after), None], object)[depth[on_last]]
        ends = np.full(total, None, object)
        ends[last_node] = table["ends_sha256"].to_pylist()
        has_parent = parent >= 0
        return pa.table({
            "key": pa.array(keys, pa.binary()), "depth": depth.astype(np.int64), "conv_id": least,
            "parent_conv_id": pa.array(least[parent], mask=~has_parent | both[parent]),
            "parent_key": pa.array(np.where(has_parent, keys[parent], None), pa.binary()),
            "n_convs": n_convs, "n_children": np.bincount(parent[new & has_parent], minlength=total).astype(np.int64),
            "n_leaves": in_subtrees(leaf), "saved_tokens": in_subtrees(n_convs * node_words - new * node_words),
            "ends_sha256": pa.array(ends, pa.string())})

    return run


def _borders(shards: list[tuple[int, bytes, bytes]]) -> dict[int, tuple[int, int]]:
    """Turns that each shard shares with its neighbours, from its first and last sequence."""
    def common(a: bytes, b: bytes) -> int:
        turns = min(len(a), len(b)) // _DIGEST
        return next((k for k in range(turns) if a[k * _DIGEST:(k + 1) * _DIGEST] != b[k * _DIGEST:(k + 1) * _DIGEST]),
                    turns)

    shards = sorted(shards)
    shared = [-1, *(common(x[2], y[1]) for x, y in zip(shards, shards[1:])), -1]
    return {shard: (shared[k], shared[k + 1]) for k, (shard, _, _) in enumerate(shards)}


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """All nodes of the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id``, the smallest conversation that starts with the node's turns; ``depth``, their
    number; ``parent_conv_id``; ``n_convs``, conversations that start so; ``n_children``;
    ``n_leaves``, nodes without children in the subtree; ``saved_tokens``, words that needn't be
    stored or computed again if each turn of the subtree is kept once; ``ends_sha256``, of the
    ids of conversations that end here, comma-joined in order.

    ``conv_ids`` may name conversations that have no turns; they end at the root.  Turns are
    ordered by ``turn``, null first, equal ones by digest.  A null role or text is empty.  Rows
    without ``conv_id`` belong to no conversation.  Without conversations there are no nodes.

    A conversation is held in 24 bytes a turn by one task, never with its texts.  The driver
    gets two sequences of digests for each shard.
    """
    ship_package(turns.sparkSession)
    chunks = _sequences(turns, conv_ids).groupBy("path", F.shiftright("conv_id", _CHUNK_BITS).alias("chunk")).agg(
        F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("least"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    chunks = save(chunks, "sequences")
    shards = max(1, ceil((chunks.agg(F.sum(F.size("words") + 1)).first()[0] or 0) / shard_turns))
    ordered = chunks.repartitionByRange(shards, "path").sortWithinPartitions("path", "chunk")
    sequences = save(map_batches(ordered.select("path", "words", "n", "least", "ids"), _distinct_sequences,
                                 "shard long, path binary, words array<int>, n long, least long, ends_sha256 string"),
                     "shards")
    borders = _borders(sequences.groupBy("shard").agg(F.min("path"), F.max("path")).collect())
    nodes = save(sequences.groupBy("shard").applyInArrow(_shard_nodes(borders), _SHARD_NODES), "nodes")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spines = save(nodes.where("key is not null").groupBy("key").agg(
        F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.min("parent_conv_id").alias("parent_conv_id"),
        F.first("parent_key").alias("parent_key"), *sums, F.max("ends_sha256").alias("ends_sha256")), "spines")
    nodes = nodes.where("key is null").unionByName(spines).drop("key")
    parents = spines.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("of_parent"))
    below_spines = join_few(nodes.where("parent_key is not null"), parents, "parent_key")
    nodes = nodes.where("parent_key is null").unionByName(
        below_spines.withColumn("parent_conv_id", F.col("of_parent")).drop("of_parent"))
    return nodes.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))
