"""Packing documents into training sequences of a fixed length, by best fit with conflicts.

Documents longer than a sequence are cut into full sequences and a rest.  Rests go
into bins: each piece, longest first, into the fullest bin that it fits and that
holds nothing it conflicts with.  Bins carry bitmaps of the sources and of the
duplicate clusters they hold, and are kept in order of the room left, so the search
steps from the tightest bin to the next until one is compatible.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from math import ceil

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawzone.llm import words as W
from rawzone.llm.tables import map_batches, read_table, save

#: Words in a training sequence.
CAPACITY = 2048
#: Pieces that one task packs; more of them take more tasks.
PIECES_PER_SHARD = 20_000
_SIGNATURES = 4


def _describe(batches):
    """Length in words of each text, and the smallest of its shingles by each of four orders."""
    import pyarrow as pa

    salts = W.mix(np.arange(1, _SIGNATURES + 1, dtype=np.uint64))
    for batch in batches:
        for texts in W.text_slices(batch.column(2)):
            words = W.words_of(texts)
            alike = [[int(W.mix(row ^ s).min().view(np.int64)) for s in salts] if len(row) else []
                     for row in W.row_shingles(words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).slice(texts.first_row, len(texts)) for i in (0, 1)]
                + [pa.array(np.diff(words.rows)), pa.array(alike, pa.list_(pa.int64()))],
                ["doc_id", "source", "n_words", "alike"])


class _Bins:
    """Open bins in order of the room left."""

    def __init__(self):
        self.order = []  # (room, bin)
        self.held = {}  # bin: (bitmap of sources, bitmap of clusters)
        self.made = 0

    def place(self, size: int, source: int, cluster: int, capacity: int) -> tuple[int, int]:
        """Bin and offset for a piece; a new bin if no open one is compatible."""
        for at in range(bisect_left(self.order, (size, -1)), len(self.order)):
            room, bin_ = self.order[at]
            sources, clusters = self.held[bin_]
            if not sources & source and not clusters & cluster:
                del self.order[at]
                break
        else:
            bin_, room, sources, clusters = self.made, capacity, 0, 0
            self.made += 1
        if room > size:
            insort(self.order, (room - size, bin_))
            self.held[bin_] = (sources | source, clusters | cluster)
        else:
            self.held.pop(bin_, None)
        return bin_, capacity - room


def _pack(capacity: int):
    def run(pdf):
        """One shard: its pieces in order of length, ties by id, so that a repeated task packs alike."""
        pdf = pdf.sort_values(["n_words", "doc_id", "first_word"], ascending=[False, True, True], kind="stable")
        mean = max(pdf["n_words"].mean(), 1)
        per_bin = capacity / mean
        shares = pdf["source"].value_counts(dropna=False, normalize=True)
        # a source may fill as many places of a bin as its share asks for, at least one
        places = {s: max(1, ceil(2 * share * per_bin)) for s, share in shares.items()}
        first_bit, seen, bits = {}, {}, 0
        for s, n in places.items():
            first_bit[s], bits = bits, bits + n
        known, twice = set(), {}
        for keys in pdf["alike"]:
            for k in keys:
                if k in known:
                    twice.setdefault(k, len(twice))
                known.add(k)
        bins, out = _Bins(), []
        for source, size, alike in zip(pdf["source"], pdf["n_words"], pdf["alike"]):
            turn = seen[source] = seen.get(source, -1) + 1
            cluster = 0
            for k in alike:
                if k in twice:
                    cluster |= 1 << twice[k]
            out.append(bins.place(int(size), 1 << first_bit[source] + turn % places[source], cluster, capacity))
        pdf["bin"], pdf["offset"] = [b for b, _ in out], [o for _, o in out]
        return pdf[["shard", "bin", "offset", "doc_id", "first_word", "n_words", "source"]]

    return run


def pack_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents with their place in a sequence, from ``docs`` (``doc_id``, ``source``, ``text``).

    ``bin_id``; ``offset`` in words; ``doc_id``; ``first_word`` and ``n_words`` of the
    piece; ``source``.  Every word of every document stands in exactly one piece.
    In a bin no two rests are near copies of each other, and no source takes more
    places than about twice its share.  Null and empty texts have no piece.  Repeated
    rows are copies and go to different bins.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("source").cast("string"), F.lit("")),
                       F.col("text").cast("string"))
    rows = save(map_batches(rows, _describe, "doc_id long, source string, n_words long, alike array<long>")
                .where("n_words > 0"), "lengths").withColumn("row", F.monotonically_increasing_id())
    full = rows.where(F.col("n_words") >= capacity).select(
        "doc_id", "source", "row", F.explode(F.sequence(F.lit(0), F.expr(f"n_words div {capacity} - 1"))).alias("k"))
    full = full.select(F.concat_ws("-", F.lit("full"), "row", "k").alias("bin_id"),
                       F.lit(0).cast("long").alias("offset"), "doc_id",
                       (F.col("k") * capacity).cast("long").alias("first_word"),
                       F.lit(capacity).cast("long").alias("n_words"), "source")
    rest = F.col("n_words") % capacity
    rests = rows.where(rest > 0).select("row", "doc_id", "source", (F.col("n_words") - rest).alias("first_word"),
                                        rest.alias("n_words"), "alike")
    shards = max(1, ceil(rests.count() / PIECES_PER_SHARD))
    packed = (rests.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)))
              .groupBy("shard").applyInPandas(_pack(capacity), "shard long, bin long, offset long, doc_id long, "
                                                               "first_word long, n_words long, source string"))
    return full.union(packed.select(F.concat_ws("-", "shard", "bin"), "offset", "doc_id", "first_word", "n_words",
                                    "source"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packing of the folder's ``documents`` table."""
    return pack_documents(read_table(spark, folder, "documents"))
