"""Chat windows: what is read back equals the turns, budgets hold, control strings stay text."""

import base64
import hashlib
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from rawzone.llm.chat_windows import conversation_digests, escape, format_conversations, turns_of, unescape

SCHEMA = "conv_id long, turn int, role string, text string, window string, targets int"
# Made-up turns; control strings of chat formats stand inside on purpose.
CONTROL = ["<|end|>", "<|role|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<\\|end|>", "[\\\\INST]",
           "<", "[", "\\", "|", "\n", "é😀", "ok"]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(CONTROL)).map("".join))
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = escape(text)
    assert unescape(escaped) == text
    assert not any(mark in escaped for mark in CONTROL[:8])


def made_up_turns():
    rng = random.Random(11)
    rows = []
    for conv_id in range(40):
        n = 300 if conv_id == 7 else rng.randrange(1, 12)
        for turn in range(n):
            role = "system" if turn == 0 and conv_id % 3 == 0 else ("user", "assistant")[turn % 2]
            text = " ".join(rng.choice(CONTROL + ["word", "next"]) for _ in range(rng.randrange(0, 40)))
            rows.append((conv_id, turn, role, text))
    rows += [(50, None, None, "first"), (50, 0, "assistant", None), (50, 0, "assistant", None),
             (51, 1, "user", "x"), (51, 2, "assistant", "long " * 30_000), (51, 3, "user", "y" * 30_000),
             (None, 1, "assistant", "")]
    return rows


def digests(rows):
    """Plain reading of the turns, in the order the windows must keep."""
    out = {}
    for conv_id in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == conv_id),
                     key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or ""))
        turns = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in own)
        loss = "".join(text or "" for _, _, role, text in own if role == "assistant")
        out[conv_id] = (len(own), hashlib.sha256(turns.encode()).hexdigest(), len(loss),
                        hashlib.sha256(loss.encode()).hexdigest())
    return out


def frame(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(4)


def test_windows_give_all_turns_back(spark):
    rows = made_up_turns()
    windows = format_conversations(frame(spark, rows), budget=200, history=60)
    read = {r[0]: tuple(r)[1:5] for r in conversation_digests(windows).collect()}
    assert read == digests(rows)


def test_windows_keep_budget_system_turn_and_history(spark):
    rows = [r for r in made_up_turns() if r[0] is not None and r[0] < 40]
    windows = format_conversations(frame(spark, rows), budget=200, history=60).collect()
    for w in windows:
        turns = list(turns_of(w["text"]))
        assert len(turns) == w["n_turns"] > w["n_repeated"]
        alone = w["n_turns"] - w["n_repeated"] == 1 and w["n_repeated"] <= (w["conv_id"] % 3 == 0)
        assert w["n_tokens"] <= 200 or alone
        if w["conv_id"] % 3 == 0:
            assert turns[0][0] == "system" and [t[0] for t in turns].count("system") == 1
        assert [(t["start"], t["end"]) for t in w["targets"]] == [
            (start, end) for k, (role, _, start, end) in enumerate(turns) if role == "assistant" and k >= w["n_repeated"]]
    long = sorted((w for w in windows if w["conv_id"] == 7), key=lambda w: w["window"])
    assert [w["window"] for w in long] == list(range(len(long))) and len(long) > 10
    assert sum(w["n_repeated"] > 0 for w in long[1:]) > 10


def test_tokens_of_a_vocabulary(spark):
    # a made-up vocabulary: all bytes, and one longer token
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % k for k, t in enumerate([*(bytes([b]) for b in range(256)), b"ab"]))
    rows = [(1, 0, "u", "abab"), (1, 1, "v", "é")]
    (window,) = format_conversations(frame(spark, rows), ranks).collect()
    assert window["n_tokens"] == (3 + 1 + 2) + (3 + 1 + 2)


def test_no_conversations(spark):
    assert conversation_digests(format_conversations(frame(spark, []))).collect() == []
