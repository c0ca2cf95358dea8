"""Finding license statements in documents: exact phrases, and text blocks that contain a known notice.

The notices are found by an exact set-similarity join.  Words are ordered from
rare to common over all blocks; a block that holds at least a share ``t`` of a
notice's words must hold one of the notice's first ``n - ceil(t * n) + 1``.  Only such
pairs, narrowed by length and position, are compared.  A match must also hold the words
that name the license, all within a stretch hardly longer than the notice.
"""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawzone.llm.tables import read_table, save

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Short, distinctive notices by label.
NOTICES = {
    "gpl-notice": "this work is licensed under the gnu general public license version",
    "apache-2.0": "licensed under the apache license version 2 0",
    "mit-release": "released under the mit license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted provided "
           "that the following conditions are met",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "all-rights-reserved": "copyright all rights reserved no part may be reproduced without written permission",
    "lgpl-notice": "under the terms of the gnu lesser general public license",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

#: Words of each notice without which it isn't that license.
NAMING_WORDS = {
    "gpl-notice": "gnu general public license", "apache-2.0": "apache license", "mit-release": "mit license",
    "cc-by-nc": "cc by nc", "bsd": "redistribution source binary forms conditions",
    "mit-permission": "permission granted copy software", "all-rights-reserved": "copyright rights reserved",
    "lgpl-notice": "gnu lesser license", "mpl-2.0": "mozilla public license", "unlicense": "unencumbered public domain",
}

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _plain(text: Column) -> Column:
    """Words in lower case between single spaces, with a space at either end."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), _SEPARATORS, " ")), F.lit(" "))


def _phrase_columns(plain: Column) -> dict[str, Column]:
    any_phrase = "(?<= )(" + "|".join(PHRASES) + ")(?= )"
    index = lambda before: F.length(before) - F.length(F.replace(before, F.lit(" "), F.lit(""))) - 1
    first = F.regexp_extract(plain, f"(?s)^(.*?){any_phrase}", 1)
    last = F.regexp_extract(plain, f"(?s)^(.*){any_phrase}", 1)
    labels = [F.when(F.contains(plain, F.lit(f" {phrase} ")), F.lit(label)) for phrase, label in PHRASES.items()]
    return {"n_base": F.regexp_count(plain, F.lit(any_phrase)).cast("long"), "first_word": index(first).cast("long"),
            "last_word": index(last).cast("long"), "labels": F.array_compact(F.array(*labels))}


def notice_matches(texts: DataFrame, notices: dict[str, str] = NOTICES, naming: dict[str, str] = NAMING_WORDS,
                   share: float = 0.8) -> DataFrame:
    """``text_key, found, score``: labels of the notices that a text contains to ``share`` or more.

    The words found, among them all that ``naming`` gives for the notice, must lie in a stretch
    of at most half as many words again as the notice has; lines don't matter.  Texts are compared in
    blocks that overlap so far that each such stretch lies in one.  ``texts`` has ``text_key`` and
    ``text``.  ``notices`` is a list kept by hand, so its few words are put into the plan as constants.
    """
    sets = {label: sorted(set(text.split())) for label, text in notices.items()}
    names = {label: naming.get(label, "").split() for label in notices}
    spans = {label: len(text.split()) * 3 // 2 for label, text in notices.items()}
    vocabulary = sorted({w for words in sets.values() for w in words})
    step = max(spans.values())
    spark = texts.sparkSession
    array = lambda words: F.array(*[F.lit(w) for w in words]).cast("array<string>")
    blocks_of = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(step)),
                            lambda i: F.slice("words", i, 2 * step))

    def may_match(block: Column) -> Column:
        named = [F.forall(array(words), lambda w: F.array_contains(block, w)) for words in names.values()]
        return reduce(Column.__or__, named)

    blocks = (texts.select("text_key", F.split(F.trim(_plain(F.col("text"))), " ").alias("words"))
              .select("text_key", F.explode(F.filter(blocks_of, may_match)).alias("block")))
    blocks = save(blocks.distinct().withColumn("words", F.array_intersect(array(vocabulary), "block")), "blocks")
    counts = {r["word"]: r["count"] for r in blocks.select(F.explode("words").alias("word")).groupBy("word").count()
              .collect()}  # a row for each word of the notices at most
    order = sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))
    rows = []
    for label, words in sets.items():
        words = [w for w in order if w in words]
        need = ceil(Fraction(str(share)) * len(words))  # 0.56 of 25 words are 14, not a little more
        rows += [(w, i, label, words, need, names[label], spans[label]) for i, w in enumerate(words[:len(words) - need + 1])]
    prefixes = spark.createDataFrame(rows, "word string, place int, label string, notice array<string>, need int, "
                                           "names array<string>, span int")
    entries = (blocks.select("text_key", "block", F.array_intersect(array(order), "words").alias("words"))
               .select("text_key", "block", "words", F.posexplode("words")).withColumnRenamed("col", "word"))
    shared = F.size(F.array_intersect("words", "notice"))
    pairs = (entries.join(F.broadcast(prefixes), "word")
             .where("size(words) - pos >= need and size(notice) - place >= need").where(shared >= F.col("need")))

    def shared_from(i: Column) -> Column:
        found = F.array_intersect("notice", F.slice("block", i, F.col("span")))
        return F.when(F.size(F.array_except("names", found)) == 0, F.size(found)).otherwise(0)

    most = F.array_max(F.transform(F.sequence(F.lit(1), F.size("block")), shared_from))
    return (pairs.withColumn("most", most).where("most >= need")
            .groupBy("text_key").agg(F.collect_set("label").alias("found"), F.max(F.col("most") / F.size("notice")).alias("score")))


def license_labels(docs: DataFrame) -> DataFrame:
    """License phrases and notices per row of ``docs`` (columns ``doc_id``, ``text``).

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number of places of a
    phrase and the first words of the first and last one (null if none);
    ``base_labels``, ``labels``: sorted, joined by commas, empty if none; ``score``: 1
    with a phrase, else the share of a notice that was found.  Null texts are empty.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    found = notice_matches(rows)
    plain = _plain(F.col("text"))
    hint = F.lower("text").rlike("license|cc")
    phrases = F.when(hint, F.transform(F.array(plain), lambda p: F.struct(
        *[c.alias(k) for k, c in _phrase_columns(p).items()]))[0])
    rows = rows.select("doc_id", "text_key", F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"),
                       phrases.alias("p"))
    n_base = F.coalesce("p.n_base", F.lit(0).cast("long"))
    none = F.array().cast("array<string>")
    join = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    base = F.coalesce("p.labels", none)
    return rows.join(found, "text_key", "left").select(
        "doc_id", "n_words", n_base.alias("n_base"), F.when(n_base > 0, F.col("p.first_word")).alias("first_word"),
        F.when(n_base > 0, F.col("p.last_word")).alias("last_word"), join(base).alias("base_labels"),
        join(F.concat(base, F.coalesce("found", none))).alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce("score", F.lit(0.0))).alias("score"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document in the folder's ``documents`` table."""
    return license_labels(read_table(spark, folder, "documents"))
