"""Removing long byte strings that occur more than once in a collection of texts.

Only sampled suffixes are sorted and grouped, and what they say is carried over to
all others.  A window of ``length`` bytes is represented by the smallest hash among
its 32-byte strings; equal windows have the same one.  Consecutive windows with one
representative form a segment, so there is a row for about every 180 bytes of text.

1. Segments that occur twice as a whole consist of repeated windows only.
2. A repeated window reaches at least half its length beyond the representative on
   one side.  Where different segments agree so far, one copy of each is compared
   window by window, by hash.  This settles the ends of repeated passages exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rawzone.llm import words as W
from rawzone.llm.tables import join_few, map_batches, read_table, save

LENGTH = 400
_GRAM = 32
#: Bytes of text that a task hashes at a time.
STRETCH = 1 << 20


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` values, from running minima of blocks in both directions."""
    n = len(values)
    blocks = np.full(-(-n // width) * width, ~np.uint64(0))
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n - width + 1], behind[width - 1:n])


def _next_place(values: np.ndarray, wanted: np.ndarray, since: np.ndarray) -> np.ndarray:
    """For each wanted value, the first place at or after ``since`` that holds it."""
    known = np.unique(wanted)
    group = np.minimum(np.searchsorted(known, values), len(known) - 1)
    places = np.flatnonzero(known[group] == values)
    n = len(values)
    keys = np.sort(group[places] * n + places)
    return keys[np.searchsorted(keys, np.searchsorted(known, wanted) * n + since)] % n


def _stretches(column, length: int):
    """Texts of an Arrow column, about ``STRETCH`` bytes at a time, each with the place where its first row begins.

    A longer text comes in pieces that overlap, so that every window stands whole in one of
    them.  Hashing takes some 80 bytes of memory for each byte of a stretch.
    """
    for texts in W.text_slices(column, STRETCH):
        if len(texts.data) <= STRETCH:
            yield texts, 0
        else:
            for place in range(0, len(texts.data) - length + 1, STRETCH):
                data = texts.data[place:place + STRETCH + length - 1]
                yield W.Texts(texts.first_row, data, np.array([0, len(data)])), place


def _segments(length: int):
    """A row for each run of windows with one representative: the first place of their least hash.

    ``hash`` covers all of its windows, ``ahead`` and ``behind`` the representative with
    half a window on that side, null if no window of the run reaches so far.
    """
    width = length - _GRAM + 1
    side = (length - _GRAM) // 2

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            docs = batch.column(0).to_numpy()
            for texts, place in _stretches(batch.column(1), length):
                sizes = np.diff(texts.bounds)
                if not (sizes >= length).any():
                    continue
                sums = W.prefix_sums(texts.data)
                at = np.arange(len(texts.data) - _GRAM + 1)
                grams = W.span_hashes(sums, at, at + _GRAM)
                out = []
                for row in np.flatnonzero(sizes >= length):
                    a, b = texts.bounds[row], texts.bounds[row + 1]
                    own = grams[a:b - _GRAM + 1]
                    least = _sliding_min(own, width)
                    ends = (least[1:] != least[:-1]) | (own[:len(least) - 1] == least[:-1])
                    first = np.concatenate([[0], np.flatnonzero(ends) + 1])
                    last = np.append(first[1:], len(least)) - 1
                    held = least[first]
                    gram = _next_place(own, held, last)
                    ahead, behind = gram + _GRAM + side, gram - side
                    starts = np.concatenate([first, gram, np.maximum(behind, 0)]) + a
                    stops = np.concatenate([last + length, np.minimum(ahead, b - a), gram + _GRAM]) + a
                    out.append((held, *np.split(W.span_hashes(sums, starts, stops), 3), ahead > last + length,
                                behind < first, np.full(len(first), docs[texts.first_row + row]), first, last, gram))
                held, hashes, ahead, behind, no_ahead, no_behind, doc, first, last, gram = (
                    np.concatenate(x) for x in zip(*out))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(W.as_long(held)), pa.array(W.as_long(hashes)), pa.array(W.as_long(ahead), mask=no_ahead),
                     pa.array(W.as_long(behind), mask=no_behind), pa.array(doc, pa.int64()), pa.array(first + place),
                     pa.array(last + place), pa.array(gram + place)],
                    ["least", "hash", "ahead", "behind", "doc", "first", "last", "gram"])

    return run


def _windows(length: int):
    """Hash of every window of the given segments."""

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            docs, parts = batch.column(0).to_numpy(), batch.column(2)
            for texts, place in _stretches(batch.column(1), length):
                sums = W.prefix_sums(texts.data)
                starts, rows = [], []
                for row in range(len(texts)):
                    windows = texts.bounds[row + 1] - texts.bounds[row] - length + 1
                    wanted = np.zeros(windows, bool)
                    for span in parts[texts.first_row + row].as_py():
                        wanted[max(span["first"] - place, 0):max(span["last"] + 1 - place, 0)] = True
                    starts.append(np.flatnonzero(wanted))
                    rows.append(np.full(len(starts[-1]), row))
                starts, rows = np.concatenate(starts), np.concatenate(rows)
                at = starts + texts.bounds[rows]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(W.as_long(W.span_hashes(sums, at, at + length))),
                     pa.array(docs[texts.first_row + rows], pa.int64()), pa.array(starts + place)],
                    ["window", "doc", "start"])

    return run


def _remainders(batches):
    """Size, removed bytes and runs, and hash of what is left, from the removed spans of each text."""
    import pyarrow as pa

    for batch in batches:
        out = []
        for doc, text, spans in zip(*(batch.column(i).to_pylist() for i in (0, 1, 2))):
            data = text.encode()
            left, end, runs, removed = hashlib.sha256(), -1, 0, 0
            for span in sorted(spans, key=lambda s: s["first"]):
                if span["first"] > end:
                    left.update(data[max(end, 0):span["first"]])
                    runs += 1
                    end = span["first"]
                removed += max(span["end"] - end, 0)
                end = max(end, span["end"])
            left.update(data[end:])
            out.append((doc, removed, runs, left.hexdigest()))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.string()))] if out else
            [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.string())],
            ["doc", "n_removed", "n_spans", "kept_sha256"])


def repeated_spans(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc, spans``: byte spans of each text that repeated strings of ``length`` bytes cover.

    ``texts`` has ``doc`` and ``text``; rows of equal ``doc`` are copies of one text.
    Spans (first, end) may overlap or touch.
    """
    schema = "least long, hash long, ahead long, behind long, doc long, first long, last long, gram long"
    segments = save(map_batches(texts.select("doc", "text"), _segments(length), schema), "segments")
    kinds = save(segments.groupBy("least", "hash").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "first", "last", "gram", "ahead", "behind")).alias("one")), "kinds")
    sides = kinds.select("least", "one", F.posexplode(F.array("one.ahead", "one.behind"))).where("col is not null")
    shared = sides.groupBy("least", "pos", "col").count().where("count > 1").drop("count")
    agreed = sides.join(shared, ["least", "pos", "col"], "left_semi").groupBy("one").agg(
        F.min("pos").alias("behind_only"), F.max("pos").alias("behind_too"))
    half = F.col("one.gram") - (length - _GRAM) // 2  # a window starting here reaches half its length to both sides
    open_ = agreed.select(
        "one.doc", F.when(F.col("behind_too") == 0, F.greatest("one.first", half + 1)).otherwise(F.col("one.first"))
        .alias("first"), F.when(F.col("behind_only") == 1, F.least("one.last", half - 1)).otherwise(F.col("one.last"))
        .alias("last")).where("first <= last")
    open_ = save(open_.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("parts")), "open")
    one_each = join_few(texts.select("doc", "text"), open_, "doc", array="parts").dropDuplicates(["doc"])
    windows = map_batches(one_each.select("doc", "text", "parts"), _windows(length),
                          "window long, doc long, start long")
    equal = Window.partitionBy("window").orderBy("doc", "start")
    exact = (windows.select("*", F.lag("start").over(equal).alias("before"), F.lead("start").over(equal).alias("after"))
             .where("before is not null or after is not null"))
    # consecutive windows become one span
    place = F.row_number().over(Window.partitionBy("doc").orderBy("start"))
    exact = (exact.select("doc", "start", (F.col("start") - place).alias("run")).groupBy("doc", "run")
             .agg(F.min("start").alias("first"), (F.max("start") + length).alias("end")).drop("run"))
    whole = (segments.join(kinds.where("n > 1").select("least", "hash"), ["least", "hash"], "left_semi")
             .select("doc", "first", (F.col("last") + length).alias("end")))
    return exact.union(whole).groupBy("doc").agg(F.collect_set(F.struct("first", "end")).alias("spans"))


def remove_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` per row of ``docs`` (columns ``doc_id``, ``text``).

    A byte goes if a string of ``length`` bytes over it also starts anywhere else, in
    the same text or another; all are judged on the input.  Null texts are empty and
    texts shorter than ``length`` stay whole.  Of repeated rows both lose the text.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("doc_id", "text"))
    spans = save(repeated_spans(rows.where(F.octet_length("text") >= length), length), "spans")
    cut = join_few(rows.select("doc", "text"), spans, "doc", array="spans").dropDuplicates(["doc"])
    cut = save(map_batches(cut.select("doc", "text", "spans"), _remainders,
                           "doc long, n_removed long, n_spans long, kept_sha256 string"), "cut")
    whole = rows.select("doc_id", "doc", F.octet_length("text").cast("long").alias("n_bytes"),
                        F.sha2("text", 256).alias("sha"))
    zero = F.lit(0).cast("long")
    return whole.join(cut, "doc", "left").select(
        "doc_id", "n_bytes", F.coalesce("n_removed", zero).alias("n_removed"), F.coalesce("n_spans", zero).alias("n_spans"),
        F.coalesce("kept_sha256", "sha").alias("kept_sha256"))


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document in the folder's ``documents`` table."""
    return remove_repeated_bytes(read_table(spark, folder, "documents"))
