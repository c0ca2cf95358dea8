"""Compressing vectors to one code byte per part, with exact integer arithmetic.

A vector becomes integers (components times ``SCALE``, floored) and is cut into parts.
Each part position has a codebook of typical parts, and a vector is stored as the index
of the nearest entry for each of its parts.  Nearest entries come from matrix products.
To keep those exact, integers are split into limbs so small that no product of limbs
leaves the 53 bits of a double; the products are put together again as 64-bit integers.
So a code never depends on the machine, the batch or the order of additions.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass
from math import isqrt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawzone.llm.tables import join_few, map_batches, read_table, save

PARTS = 16
#: Entries of a codebook, 256 at most: an index takes two hex digits.
ENTRIES = 64
#: How often entries are moved to the mean of the parts nearest to them.
ROUNDS = 2
SCALE = 256
#: Scaled components saturate here, so that distances over eight components fit 64 bits.
LARGEST = isqrt((2**63 - 1) // 8) // 2


def _limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """``values`` as a sum of limbs times powers of ``2**bits``, each limb below ``2**bits`` in size."""
    limbs = []
    while values.size and np.abs(values).max() >> bits:
        limbs.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return limbs + [values.astype(np.float64)]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact products of every row of ``left`` with every row of ``right`` (both int64), modulo 2**64."""
    bits = (53 - left.shape[1].bit_length()) // 2
    total = np.zeros((len(left), len(right)), np.int64)
    for i, a in enumerate(_limbs(left, bits)):
        for j, b in enumerate(_limbs(right, bits)):
            if bits * (i + j) < 64:
                total += (a @ b.T).astype(np.int64) << (bits * (i + j))
    return total


@dataclass
class Codebooks:
    """Entries by part, index and position within the part."""

    entries: np.ndarray

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector and part: index of the nearest entry (the first of equals), and its squared distance."""
        parts, _, width = self.entries.shape
        codes = np.empty((len(vectors), parts), np.int64)
        errors = np.empty((len(vectors), parts), np.int64)
        for p, book in enumerate(self.entries):
            part = vectors[:, p * width:(p + 1) * width]
            distances = dot_products(part, book) * -2
            distances += (part * part).sum(1)[:, None] + (book * book).sum(1)
            codes[:, p] = distances.argmin(1)
            errors[:, p] = distances[np.arange(len(part)), codes[:, p]]
        return codes, errors

    def restore(self, code: str) -> list[int]:
        """The vector of integers that a code stands for."""
        return [int(x) for book, index in zip(self.entries, bytes.fromhex(code)) for x in book[index]]

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _to_integers(batches):
    import pyarrow as pa

    for batch in batches:
        keep, vectors = [], []
        for row, vector in enumerate(batch.column(1)):
            values = vector.values
            if values is None or values.null_count:
                continue
            values = values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(values).all():
                keep.append(row)
                scaled = np.floor(np.clip(values, -LARGEST, LARGEST) * SCALE)
                vectors.append(np.clip(scaled, -LARGEST, LARGEST).astype(np.int32))
        kept = pa.array(keep, pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0).take(kept), pa.array(vectors, pa.list_(pa.int32())),
                                          batch.column(2).take(kept)], ["vec_id", "vector", "label"])


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, vector, label`` with vectors of integers, stored.

    From ``vec_id``, ``embedding`` and ``label``.  Vectors that are null or hold a null or
    non-finite component are left out.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"),
                          F.col("label").cast("long"))
    return save(map_batches(rows, _to_integers, "vec_id long, vector array<int>, label long"), "vectors")


def _matrix(column, length: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy().astype(np.int64)
    if (sizes == length).all():
        return values.reshape(-1, length)
    matrix = np.zeros((len(column), length), np.int64)
    matrix[np.arange(length) < sizes[:, None]] = values
    return matrix


def _sums(books: Codebooks):
    """Count and sum of the parts nearest to each entry, over a whole task."""
    parts, entries, width = books.entries.shape

    def run(batches):
        import pyarrow as pa

        counts = np.zeros((parts, entries), np.int64)
        sums = np.zeros((parts, entries, width), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column(0), parts * width)
            codes, _ = books.nearest(vectors)
            for p in range(parts):
                counts[p] += np.bincount(codes[:, p], minlength=entries)
                np.add.at(sums[p], codes[:, p], vectors[:, p * width:(p + 1) * width])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]),
             pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "n", "sums"])

    return run


def learn_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> Codebooks:
    """Codebooks for the table of ``integer_vectors``.

    They start as the parts of the vectors with the smallest ids (of equal ids, the smaller
    vector first).  In each round every entry moves to the floored mean of the parts nearest
    to it over the whole table; one that is nearest to none stays.  The driver holds the
    codebooks and nothing else.  Fewer vectors give fewer entries.  Vectors shorter than the
    longest, or than the next multiple of ``parts``, count as ending in zeros.
    """
    width = -(-(vectors.agg(F.max(F.size("vector"))).first()[0] or 1) // parts)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    start = np.zeros((len(first), parts * width), np.int64)
    for row, (vector,) in zip(start, first):
        row[:len(vector)] = vector
    books = Codebooks(start.reshape(-1, parts, width).transpose(1, 0, 2).copy())
    for _ in range(rounds if first else 0):
        sums = map_batches(vectors.select("vector"), _sums(books), "part long, entry long, n long, sums array<long>")
        moved = books.entries.copy()
        totals = sums.select("part", "entry", "n", F.posexplode("sums").alias("at", "x"))
        for part, entry, at, n, x in totals.groupBy("part", "entry", "at").agg(F.sum("n"), F.sum("x")).collect():
            moved[part, entry, at] = x // n
        books = Codebooks(moved)
    return books


def encode_vectors(vectors: DataFrame, books: Codebooks) -> DataFrame:
    """``vec_id, label, code, error`` for the table of ``integer_vectors``.

    ``code`` has two hex digits for each part, ``error`` is the squared distance between the
    vector and what its code stands for.
    """
    parts, _, width = books.entries.shape

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            if not len(batch):
                continue
            codes, errors = books.nearest(_matrix(batch.column(1), parts * width))
            text = codes.astype(np.uint8).tobytes().hex()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2),
                 pa.array([text[k:k + 2 * parts] for k in range(0, len(text), 2 * parts)]),
                 pa.array(errors.sum(1))], ["vec_id", "label", "code", "error"])

    return map_batches(vectors, run, "vec_id long, label long, code string, error long")


def compress_vectors(vectors: DataFrame) -> DataFrame:
    """Codes of all usable vectors of ``vectors`` (``vec_id``, ``embedding``, ``label``).

    ``vec_id``; ``code``; ``error``; ``label_error``, the error summed over the rows of the
    same label (rows without one together), to show which classes the codebooks serve badly;
    ``codebooks_sha256``, which tells codes of different codebooks apart.  Repeated rows
    each have a row; an empty table gives none.
    """
    integers = integer_vectors(vectors)
    books = learn_codebooks(integers)
    codes = save(encode_vectors(integers, books).withColumn("of", F.struct("label")), "codes")
    errors = save(codes.groupBy("of").agg(F.sum("error").alias("label_error")), "label-errors")
    return join_few(codes, errors, "of").select("vec_id", "code", "error", "label_error",
                                                F.lit(books.sha256()).alias("codebooks_sha256"))


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the folder's ``embeddings`` table."""
    return compress_vectors(read_table(spark, folder, "embeddings"))
