"""Chat conversations as training texts of a bounded number of tokens.

A conversation becomes one or more windows of whole turns.  A later window repeats the
system turn and some of the turns before it, so that the model sees what an answer refers
to.  The loss mask covers each assistant text once, in the window where it is new.

Windows mark each turn as ``<|role|>assistant<|text|>...<|end|>``.  Control strings inside
roles and texts, those of other common chat formats included, get a backslash after their
first character, and one more if they had some already, so that they can be read back.
"""

from __future__ import annotations

import base64
import hashlib
import re
from bisect import bisect_left, bisect_right
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawzone.llm.tables import map_batches

#: Most tokens of a window, and of the earlier turns that it repeats.
BUDGET = 2048
HISTORY = 512

ROLE, TEXT, END = "<|role|>", "<|text|>", "<|end|>"
_CONTROL = r"(?=\||/?s>|<(?:/?SYS)>>|/?INST\])"
_PLAIN = re.compile(r"([<\[]\\*)" + _CONTROL)
_ESCAPED = re.compile(r"([<\[]\\*)\\" + _CONTROL)
_TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)

#: How texts are split before their pieces become tokens, for vocabularies of ranked byte strings.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters encoded at a time: the work grows with the square of a piece's length.
_STRETCH = 2000

WINDOWS = ("conv_id long, window int, text string, targets array<struct<start: long, end: long>>, "
           "n_turns int, n_repeated int, n_tokens long")


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


@cache
def _encoding(ranks: bytes):
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=_PIECES, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def _token_counter(ranks: bytes | None):
    if ranks is None:
        pieces = re.compile(r"\w+|[^\w\s]")
        return lambda text: sum(1 for _ in pieces.finditer(text))
    encode = _encoding(ranks).encode_ordinary
    return lambda text: sum(len(encode(text[k:k + _STRETCH])) for k in range(0, len(text), _STRETCH))


class _Conversation:
    """Turns of one conversation as they come; holds about one window of them."""

    def __init__(self, budget: int, history: int):
        self.budget, self.history = budget, history
        self.system = None
        self.turns = []  # (role, text), escaped
        self.sums = [0]  # tokens before each turn, and before the next one
        self.new = 0  # first turn that no window holds as new
        self.made = 0

    def add(self, role: str, text: str, tokens: int):
        """Take a turn; yields the windows that it closes."""
        self.turns.append((role, text))
        self.sums.append(self.sums[-1] + tokens)
        if not self.made and len(self.turns) == 1 and role == "system":
            self.system = (role, text), tokens
        while len(self.turns) - self.new > 1:
            first, room = self._span()
            if self.sums[-1] - self.sums[first] <= room:
                break
            yield self._window(first, max(self.new + 1, bisect_right(self.sums, self.sums[first] + room) - 1))

    def rest(self):
        """The last window, if turns are left."""
        if self.new < len(self.turns):
            yield self._window(self._span()[0], len(self.turns))

    def _span(self) -> tuple[int, int]:
        """First turn to repeat, and tokens for it and all after it."""
        if not self.made:
            return 0, self.budget
        room = self.budget - (self.system[1] if self.system else 0)
        next_turn = self.sums[self.new + 1] - self.sums[self.new]
        history = max(0, min(self.history, room - next_turn))
        return bisect_left(self.sums, self.sums[self.new] - history, 0, self.new), room

    def _window(self, first: int, end: int) -> tuple:
        head = [self.system[0]] if self.system and self.made else []
        repeated = len(head) + self.new - first
        parts, targets, at = [], [], 0
        for k, (role, text) in enumerate(head + self.turns[first:end]):
            start = at + len(ROLE) + len(role) + len(TEXT)
            at = start + len(text) + len(END)
            parts += ROLE, role, TEXT, text, END
            if k >= repeated and role == "assistant":
                targets.append({"start": start, "end": start + len(text)})
        tokens = self.sums[end] - self.sums[first] + (self.system[1] if head else 0)
        window = self.made, "".join(parts), targets, len(head) + end - first, repeated, tokens
        self.made += 1
        # turns that no later window can repeat are let go; a repeated system turn has its own place
        self.new = end
        keep = max(bisect_left(self.sums, self.sums[end] - self.history, 0, end), int(self.made == 1 and bool(self.system)))
        self.turns, self.sums, self.new = self.turns[keep:], self.sums[keep:], end - keep
        return window


def _by_conversation(batches):
    """Rows of sorted batches as (conversation is new, row)."""
    last = object()
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            yield row[0] != last, row
            last = row[0]


def _record_batches(rows, schema, size_of=None, most: int = 4 << 20):
    """Tuples as record batches of about ``most`` characters."""
    import pyarrow as pa

    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + (size_of(row) if size_of else 0)
        if size > most:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def format_conversations(turns: DataFrame, ranks: bytes | None = None, budget: int = BUDGET,
                         history: int = HISTORY) -> DataFrame:
    """Windows for all conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conv_id``; ``window``, from 0; ``text``; ``targets``, the spans of ``text`` that count for
    the loss; ``n_turns``, of which the first ``n_repeated`` stood in an earlier window;
    ``n_tokens``.  Turns are ordered by ``turn``, null first, equal ones by role and text; a
    null role or text is empty.  Rows without ``conv_id`` are one conversation.

    ``ranks`` is the content of a vocabulary file of ranked byte strings; without it, words
    and punctuation marks count as tokens.  A turn is never cut: one that leaves no room for
    others has a window with only the system turn, and only such a window can exceed ``budget``.

    The windows of a conversation stand in one partition and in order.  Its turns pass
    through one task, which holds about one window of them.
    """
    spark = turns.sparkSession
    shared = spark.sparkContext.broadcast(ranks)

    def run(batches):
        import pyarrow as pa

        count = _token_counter(shared.value)
        marks = 3
        schema = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()),
                            ("targets", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                            ("n_turns", pa.int32()), ("n_repeated", pa.int32()), ("n_tokens", pa.int64())])

        def windows():
            conversation = conv_id = None
            for new, (of, role, text) in _by_conversation(batches):
                if new:
                    if conversation:
                        yield from ((conv_id, *w) for w in conversation.rest())
                    conversation, conv_id = _Conversation(budget, history), of
                tokens = marks + count(role) + count(text)
                yield from ((conv_id, *w) for w in conversation.add(escape(role), escape(text), tokens))
            if conversation:
                yield from ((conv_id, *w) for w in conversation.rest())

        yield from _record_batches(windows(), schema, lambda row: len(row[2]))

    def filled(name):
        return F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)

    rows = turns.select(F.col("conv_id").cast("long"), "turn", filled("role"), filled("text"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return map_batches(rows.drop("turn"), run, WINDOWS)


def turns_of(text: str):
    """``(role, text, start, end)`` of each turn in a window, with the span of its text there."""
    for found in _TURN.finditer(text):
        yield unescape(found[1]), unescape(found[2]), *found.span(2)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What a reader of the windows gets back, per conversation, to compare with the source.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text, line feed per turn) leave repeated
    turns out; ``loss_chars`` and ``loss_sha256`` cover all text under the loss mask;
    ``formatted_chars`` is the length of all windows.  ``windows`` must be ordered as
    ``format_conversations`` returns them; sort stored ones by conversation and window again.
    """
    def run(batches):
        import pyarrow as pa

        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

        def digests():
            state = None
            for new, (conv_id, text, targets, n_repeated) in _by_conversation(batches):
                if new:
                    if state:
                        yield summary(*state)
                    state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for k, (role, said, _, _) in enumerate(turns_of(text)):
                    if k >= n_repeated:
                        state[1] += 1
                        state[2].update(f"{role}\n{said}\n".encode())
                for target in targets:
                    said = unescape(text[target["start"]:target["end"]])
                    state[3] += len(said)
                    state[4].update(said.encode())
                state[5] += len(text)
            if state:
                yield summary(*state)

        def summary(conv_id, n_turns, turns, loss_chars, loss, chars):
            return conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        yield from _record_batches(digests(), schema)

    return map_batches(windows.select("conv_id", "text", "targets", "n_repeated"), run,
                       "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                       "formatted_chars long")
