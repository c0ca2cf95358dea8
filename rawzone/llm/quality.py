"""Quality rules for documents: repetition and symbols within one text, boilerplate lines across texts.

Everything is DataFrame expressions.  A line is boilerplate of its source when
many different texts hold it; documents that consist mostly of such lines are
rejected.  Copies and edited copies of one text don't make its lines boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawzone.llm.tables import join_few, read_table, save

_SPACES = r"[\x20\x09-\x0D]+"
_NOT_SYMBOLS = r"[^#*$%&|<>]+"
_WINDOW = 8


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _SPACES), "")


def _lines(text: Column) -> Column:
    """Lines that hold a word."""
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))


def _repeated_words(words: Column) -> Column:
    """How many words stand in a window of eight words that the text has twice or more."""

    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(s: Column) -> Column:
            same = lambda x, k: F.coalesce(F.get(s, k)["h"] == x["h"], F.lit(False))
            twice = F.filter(F.transform(s, lambda x, k: F.when(same(x, k - 1) | same(x, k + 1), x["i"])),
                             lambda i: i.isNotNull())
            return F.sort_array(twice)

        def total(at: Column) -> Column:
            steps = F.transform(at, lambda i, k: F.least(F.lit(_WINDOW), F.coalesce(F.get(at, k + 1) - i,
                                                                                    F.lit(_WINDOW))))
            return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            _let(placed, lambda s: _let(starts(s), total)))

    def windows(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - _WINDOW),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(_WINDOW)]))

    return F.when(F.size(words) < _WINDOW, F.lit(0).cast("long")).otherwise(
        _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: _let(windows(h), covered)))


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(line)))


def measures(text: Column) -> Column:
    """Struct of the counts within one text; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = _lines(text)
    return _let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, _NOT_SYMBOLS, "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).alias("n_repeat_words")))


def boilerplate_lines(docs: DataFrame, min_texts: int = 50) -> DataFrame:
    """``source, text_key, removed, removed_words``: per text, the boilerplate lines it holds.

    A line (lower case, trimmed) is boilerplate of a source if ``min_texts`` or more
    different texts of that source hold it beside lines of their own, and at least half of
    all texts that hold it do.  Edited copies of one text share all their lines, or nearly:
    lines that agree in the smallest hash of their words count as the same here.  So they
    don't make each other's lines boilerplate.
    """
    text = F.col("text")
    line = lambda x: _let(_words(x), lambda words: F.struct(
        _line_key(x).alias("line"), F.array_min(F.transform(words, lambda w: F.xxhash64(w))).alias("about"),
        F.size(words).alias("n")))
    texts = save(docs.select("source", "text_key", F.transform(_lines(text), line).alias("lines"))
                 .where(F.size("lines") > 0).dropDuplicates(["source", "text_key"]), "texts")
    own = (texts.select("source", "text_key", F.explode(F.array_distinct("lines.about")).alias("about"))
           .groupBy("source", "about").agg(F.count("*").alias("n"), F.min("text_key").alias("text_key")).where("n = 1")
           .select("source", "text_key").distinct().withColumn("has_own", F.lit(1)))
    held = (texts.select("source", "text_key", F.array_distinct("lines.line").alias("lines"))
            .join(own, ["source", "text_key"], "left").select("source", "has_own", F.explode("lines").alias("line")))
    common = save(held.groupBy("source", "line").agg(F.count("*").alias("n"), F.count("has_own").alias("n_own"))
                  .where((F.col("n_own") >= min_texts) & (2 * F.col("n_own") >= F.col("n"))).select("source", "line"), "common")
    lines = texts.select("source", "text_key", F.inline("lines"))
    return save(join_few(lines, common, ["source", "line"]).groupBy("source", "text_key")
                .agg(F.collect_set("line").alias("removed"), F.sum("n").alias("removed_words")), "removed")


def assess(docs: DataFrame, min_texts: int = 50, min_left: float = 1 / 3) -> DataFrame:
    """One row per row of ``docs``: ``doc`` (the whole row), ``m`` (measures), ``removed``, ``base_failed``, ``kept``.

    ``base_failed``: fewer than 20 words, or over 30 % of them in repeated
    eight-word windows.  ``kept``: not ``base_failed``, and at least ``min_left`` of
    the words stand outside boilerplate lines.  Null texts are empty; a null source
    is a source of its own; repeated rows are judged alike.
    """
    rows = docs.select(F.struct("*").alias("doc")).select(
        "doc", F.coalesce("doc.text", F.lit("")).alias("text"),
        F.coalesce(F.col("doc.source").cast("string"), F.lit("")).alias("source"))
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    common = boilerplate_lines(rows, min_texts)
    failed = (F.col("m.n_words") < 20) | (100 * F.col("m.n_repeat_words") > 30 * F.col("m.n_words"))
    left = F.col("m.n_words") - F.coalesce("removed_words", F.lit(0))
    return (rows.withColumn("m", measures(F.col("text"))).drop("text").join(common, ["source", "text_key"], "left")
            .select("doc", "m", "removed", failed.alias("base_failed"),
                    (~failed & (left >= min_left * F.col("m.n_words"))).alias("kept")))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """Documents that pass, with boilerplate lines taken out of ``text`` and ``n_chars`` set anew."""
    judged = assess(docs).where("kept")
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(F.array_join(F.filter(
        F.split("doc.text", "\n"), lambda x: ~F.array_contains("removed", _line_key(x))), "\n"))
    new = {"text": text, "n_chars": F.length("text").cast("long")}
    out = judged.select(text.alias("text"), "doc")
    return out.select(*[F.col(f"doc.`{c}`") if c not in new else F.col("text") if c == "text" else
                        new[c].alias(c) for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document in the folder's ``documents`` table."""
    return assess(read_table(spark, folder, "documents")).select("doc.doc_id", "m.*", "base_failed", "kept")
