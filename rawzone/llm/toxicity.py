"""Toxicity scores from a factorization machine over hashed words.

Beside a weight for each word the model learns a short vector, and the product of
two words' vectors is the weight of their pair: an insult next to a group's name
can count for more than both alone.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawzone.llm import words as W
from rawzone.llm.tables import map_batches, read_table

#: Labelled rows that the model is fitted on at most; scoring covers every document.
TRAINING_ROWS = 20_000
#: Words that get a weight: those that tell the labels apart best in the training rows,
#: by so many standard deviations at least.
TERMS = 512
LEAST_DEVIATION = 5.0
_FACTORS = 4
_NOT_WORD = np.zeros(256, bool)
_NOT_WORD[[c for c in range(128) if not chr(c).isalnum()]] = True


def _terms(batches):
    """Id, label and distinct word hashes of each text."""
    import pyarrow as pa

    for batch in batches:
        for texts in W.text_slices(batch.column(2)):
            words = W.words_of(texts, _NOT_WORD)
            sets = [np.unique(words.hashes[a:b]) for a, b in zip(words.rows[:-1], words.rows[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(i).slice(texts.first_row, len(texts)) for i in (0, 1)]
                + [pa.array([W.as_long(x) for x in sets], pa.list_(pa.int64()))], ["doc_id", "toxic", "terms"])


def _pair_sums(x: np.ndarray, v: np.ndarray) -> np.ndarray:
    return 0.5 * (((x @ v) ** 2).sum(1) - (x @ v**2).sum(1))


def fit(x: np.ndarray, y: np.ndarray, steps: int = 1000, rate: float = 0.1, decay: float = 1e-5):
    """Bias, weights and vectors that minimise the logistic loss, both classes weighing the same (Adam)."""
    rng = np.random.default_rng(1)
    parts = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32),
             rng.normal(0, 0.05, (x.shape[1], _FACTORS)).astype(np.float32)]
    if not len(y):
        return parts
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    weight = np.where(y > 0, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) 
    weight = (weight / len(y)).astype(np.float32)
    for step in range(1, steps + 1):
        b, w, v = parts
        off = weight * (1 / (1 + np.exp(-np.clip(b + x @ w + _pair_sums(x, v), -30, 30))) - y)
        xv = x @ v
        slopes = [off.sum(keepdims=True), x.T @ off + decay * w,
                  x.T @ (off[:, None] * xv) - (x.T @ off)[:, None] * v + decay * v]
        for p, m, s, g in zip(parts, first, second, slopes):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return parts


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS):
    """``(terms, bias, weights, vectors)`` learnt from ``labels`` outside the held-out third.

    Of more than ``rows`` labelled documents those with the smallest hash of their id
    are taken.  Rows without id or label are left out; of repeated labels the higher one counts.
    """
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .where("doc_id is not null and toxic is not null").where(~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
    terms = map_batches(texts, _terms, "doc_id long, toxic int, terms array<long>").persist()
    n, toxic = terms.agg(F.count("*"), F.sum("toxic")).first()
    toxic = toxic or 0
    clean = n - toxic
    spread = F.sqrt(F.col("n") / n * (1 - F.col("n") / F.lit(n + 1)) * (1 / max(toxic, 1) + 1 / max(clean, 1)))
    useful = (terms.select("toxic", F.explode("terms").alias("term")).groupBy("term")
              .agg(F.sum("toxic").alias("t"), F.count("*").alias("n"))
              .withColumn("gain", F.abs(F.col("t") / max(toxic, 1) - (F.col("n") - F.col("t")) / max(clean, 1)) / spread)
              .where(F.col("gain") >= LEAST_DEVIATION)
              .orderBy(F.desc("gain"), "term").limit(TERMS).select("term").toPandas()["term"].to_numpy(np.int64))
    useful = np.sort(useful.view(np.uint64))
    known = F.array_intersect("terms", F.lit([int(t) for t in W.as_long(useful)]).cast("array<long>"))
    sample = terms.select("toxic", known.alias("terms")).toPandas()
    terms.unpersist()
    x = np.zeros((len(sample), len(useful)), np.float32)
    for i, found in enumerate(sample["terms"]):
        x[i, np.searchsorted(useful, np.asarray(found, np.int64).view(np.uint64))] = 1
    return useful, *fit(x, sample["toxic"].to_numpy(np.float32))


def _scores(model):
    def run(batches):
        import pyarrow as pa

        terms, bias, weights, vectors = model.value
        for batch in batches:
            for texts in W.text_slices(batch.column(1)):
                words = W.words_of(texts, _NOT_WORD)
                x = np.zeros((len(texts), max(len(terms), 1)), np.float32)
                if len(terms):
                    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
                    hit = np.flatnonzero(terms[at] == words.hashes)
                    x[np.searchsorted(words.rows, hit, "right") - 1, at[hit]] = 1
                    total = bias + x @ weights + _pair_sums(x, vectors)
                else:
                    total = np.broadcast_to(bias, len(texts))
                score = 1 / (1 + np.exp(-np.clip(total.astype(np.float64), -30, 30)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first_row, len(texts)), pa.array(score)],
                                                 ["doc_id", "score"])

    return run


def held_out(doc_id):
    """Whether a document belongs to the third that is never learnt from; false for null."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row of ``docs``; ``predicted`` is 1 from a score of 0.7.

    Null and empty texts get the score of a text without known words.  Without
    usable labels every score is 0.5.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels))
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scored = map_batches(rows, _scores(model), "doc_id long, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document in the folder's ``documents`` table, learnt from its ``labels``."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
