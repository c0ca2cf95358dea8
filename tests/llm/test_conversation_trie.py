"""The conversation trie against a plain count of all first turns."""

import hashlib
import random

import pytest

from rawzone.llm.conversation_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, path int, key int"


def plain_trie(rows, conv_ids=()):
    """Every node from every prefix of every conversation."""
    turns = {c: [] for c in conv_ids}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            turns.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own)) for c, own in turns.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    out = []
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        ends = ",".join(map(str, sorted(c for c in own if paths[c] == node)))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own),
                    sum(len(n) == len(node) + 1 for n in below), len(childless),
                    sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n),
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_turns():
    """Made-up chats: few different turns, so that many conversations start alike."""
    rng = random.Random(2)
    rows = []
    for c in range(90):
        for turn in range(rng.choice([0, 1, 2, 3, 3, 4, 9])):
            rows.append((c * 40_000, turn, rng.choice(["user", "assistant"]), rng.choice(["hi", "a b c", "", "x\ty"])))
    rows += [(7 + 65_536 * c, turn, "user", f"same {turn}") for c in range(30) for turn in range(4)]
    rows += [(5, turn, "user", f"long {turn}") for turn in range(60)] + [(6, turn, "user", f"long {turn}") for turn in range(45)]
    rows += [(-3, None, None, None), (-3, 2, "", ""), (-4, 1, "user", "hi"), (None, 1, "user", "hi")]
    return rows


def nodes(spark, rows, conv_ids=None, **options):
    frame = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], SCHEMA).repartition(5)
    ids = conv_ids and spark.createDataFrame([(c,) for c in conv_ids], "conv_id long")
    return sorted(map(tuple, conversation_trie(frame, ids, **options).collect()), key=str)


@pytest.mark.parametrize("shard_turns", [25, 10**6])
def test_nodes_equal_a_plain_count(spark, shard_turns):
    rows = made_up_turns()
    conv_ids = [*range(0, 90 * 40_000, 40_000), 99]
    assert nodes(spark, rows, conv_ids, shard_turns=shard_turns) == plain_trie(rows, conv_ids)


def test_few_and_no_conversations(spark):
    assert nodes(spark, []) == []
    assert nodes(spark, [], [4, 3]) == plain_trie([], [4, 3])
    assert nodes(spark, [(1, 1, "user", "x")]) == plain_trie([(1, 1, "user", "x")])
