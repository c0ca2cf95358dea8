"""Benchmark items that leaked into documents.

1. Windows of a document as long as an item are compared with it.  Only windows
   that share a shingle with some item can be similar, so the others are skipped.
2. Each window and item has a 64-bit SimHash of its shingles.  The fingerprint is
   cut into eight blocks: if two fingerprints differ in at most ``RADIUS`` bits, some
   block differs in at most ``RADIUS // 8``.  An index by block value finds these.
3. What lies within the radius is compared exactly: the weighted Jaccard similarity
   of the shingles, each weighing as often as it occurs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawzone.llm import words as W
from rawzone.llm.near_copies import row_key
from rawzone.llm.tables import map_batches, read_table

#: Of 64 bits. Windows at similarity 0.75 differ in 11 on average, with a deviation of 3.
RADIUS = 23
#: Items compared in one pass over the documents; more items take more passes.
ITEMS_PER_PASS = 20_000
_SIZE = 5
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def _signs(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of the 64 bits of each shingle."""
    bits = np.unpackbits(np.ascontiguousarray(shingles).view(np.uint8).reshape(-1, 8), axis=1)
    return bits.astype(np.int8) * np.int8(2) - np.int8(1)


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1)


class _Index:
    """Items of one length with their fingerprints, found by block."""

    def __init__(self, ids: list[int], shingles: list[np.ndarray]):
        self.ids, self.shingles = ids, shingles
        self.prints = np.concatenate([_fingerprints(_signs(s).sum(0, dtype=np.int32)[None]) for s in shingles])

    def near(self, prints: np.ndarray):
        """Pairs (window, item) within the radius."""
        close = np.zeros((len(prints), len(self.ids)), bool)
        for block in range(8):
            values = np.arange(256, dtype=np.uint8)[:, None] ^ self.prints[None, :, block]
            close |= (_BITS[values] <= RADIUS // 8)[prints[:, block]]
        window, item = np.nonzero(close)
        distance = _BITS[prints[window] ^ self.prints[item]].sum(1)
        return window[distance <= RADIUS], item[distance <= RADIUS]


def _similarity(a: np.ndarray, b: np.ndarray) -> float:
    values, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    of_a = np.bincount(index[:len(a)], minlength=len(values))
    of_b = np.bincount(index[len(a):], minlength=len(values))
    return np.minimum(of_a, of_b).sum() / np.maximum(of_a, of_b).sum()


def _find(shingles: np.ndarray, hits: np.ndarray, indexes: dict[int, _Index], least: float) -> dict:
    """Best window per item: ``{item_id: (similarity, first shingle, shingles)}``."""
    best = {}
    for length, index in indexes.items():
        length = min(length, len(shingles))
        starts = np.unique((hits[:, None] - np.arange(length)).ravel())
        starts = starts[(starts >= 0) & (starts + length <= len(shingles))]
        runs = np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1)
        for run in runs:
            if not len(run):
                continue
            sums = np.zeros((len(run) + length, 64), np.int32)
            np.cumsum(_signs(shingles[run[0]:run[-1] + length]), axis=0, out=sums[1:], dtype=np.int32)
            for window, item in zip(*index.near(_fingerprints(sums[length:] - sums[:-length]))):
                start = int(run[window])
                found = _similarity(shingles[start:start + length], index.shingles[item])
                if found >= least and found > best.get(index.ids[item], (0,))[0]:
                    best[index.ids[item]] = (float(found), start, length)
    return best


def _search(items, least: float):
    def run(batches):
        import pyarrow as pa

        known, indexes = items.value
        for batch in batches:
            ids = batch.column(0)
            for texts in W.text_slices(batch.column(1)):
                words = W.words_of(texts)
                out = []
                for row, shingles in enumerate(W.row_shingles(words, _SIZE)):
                    if words.rows[row + 1] - words.rows[row] < _SIZE:
                        continue
                    hits = np.flatnonzero(known[np.minimum(np.searchsorted(known, shingles), len(known) - 1)] == shingles)
                    if len(hits):
                        for item, (found, start, n) in _find(shingles, hits, indexes, least).items():
                            out.append((ids[texts.first_row + row].as_py(), item, found, start, n + _SIZE - 1))
                if out:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.float64(), pa.int64(),
                                                                    pa.int64()))],
                        ["doc_id", "item_id", "similarity", "first_word", "n_words"])

    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, least: float = 0.75) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words``: each document and item with a window of that similarity.

    A document shorter than the item is compared as a whole.  Null and empty texts
    and items of fewer than five words, too short to tell a leak from chance, match
    nothing.  Repeated documents give repeated rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, similarity double, first_word long, n_words long"
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    items = items.where("text is not null")
    passes = -(-items.count() // ITEMS_PER_PASS)
    found = spark.createDataFrame([], schema)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow()
        ids, groups = part.column(0).to_pylist(), {}
        for texts in W.text_slices(part.column(1).combine_chunks()):
            words = W.words_of(texts)
            for row, shingles in enumerate(W.row_shingles(words, _SIZE)):
                if words.rows[row + 1] - words.rows[row] >= _SIZE:
                    of = groups.setdefault(len(shingles), ([], []))
                    of[0].append(ids[texts.first_row + row])
                    of[1].append(shingles.copy())
        if groups:
            known = np.unique(np.concatenate([s for _, sets in groups.values() for s in sets]))
            shared = spark.sparkContext.broadcast((known, {n: _Index(*of) for n, of in groups.items()}))
            found = found.union(map_batches(rows, _search(shared, least), schema))
    return found


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without those that hold a benchmark item."""
    # found by row, as ids can be null or repeated
    leaked = find_leaks(docs.select(row_key().alias("doc_id"), "text"), benchmark).select(F.col("doc_id").alias("_leaked"))
    return docs.join(leaked.distinct(), row_key() == F.col("_leaked"), "left_anti")


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the folder's ``benchmark`` table found in its ``documents``."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
