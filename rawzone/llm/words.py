"""Hashes of words and word sequences for whole Arrow batches of text.

Words are runs of characters other than ASCII white space, with A-Z lowered.
All arithmetic is modulo 2**64 on numpy arrays, so a task hashes tens of
megabytes of text per second and core.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

SLICE_BYTES = 4 << 20
#: Bytes of a slice that ``text_shingles`` hashes at a time, which takes some 50 times as much memory.
PIECE_BYTES = 1 << 19

_rng = np.random.default_rng(20240229)
_BYTE_VALUES = _rng.integers(0, 2**64, 256, dtype=np.uint64)
_ODD = _rng.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_powers = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    """base**0 ... base**(n-1); kept per process, grown by doubling."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        size = max(n, 1 << 16, 2 * len(known) if known is not None else 0)
        known = np.full(size, base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        _powers[int(base)] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit values, so that every output bit depends on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Running polynomial hash: element i covers data[:i]."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of data[start:end] for each pair, equal for equal bytes wherever they stand."""
    shift = _power(_BASE_INVERSE, len(sums))
    return mix((sums[end] - sums[start]) * shift[start] + (end - start).astype(np.uint64))


@dataclass
class Texts:
    """Consecutive rows of a batch: their bytes end to end and where each row begins."""

    first_row: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def text_slices(column, slice_bytes: int = SLICE_BYTES):
    """Split an Arrow string column into ``Texts`` of about ``slice_bytes``; null counts as empty."""
    import pyarrow as pa

    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    yield from _slices(data, offsets, slice_bytes)


def _slices(data: np.ndarray, offsets: np.ndarray, slice_bytes: int):
    at = 0
    while at < len(offsets) - 1:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + slice_bytes, "right")) - 1)
        bounds = offsets[at:end + 1]
        yield Texts(at, data[bounds[0]:bounds[-1]], bounds - bounds[0])
        at = end


@dataclass
class Words:
    """Words of ``Texts``: hash and byte span of each, and each row's first word in ``rows``."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    rows: np.ndarray


def words_of(texts: Texts, between: np.ndarray = _SPACE) -> Words:
    """Words of every row; ``between`` marks the bytes that separate them."""
    data = _LOWER[texts.data]
    inside = ~between[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = texts.bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start = np.flatnonzero(begins)
    end = np.flatnonzero(ends) + 1
    hashes = span_hashes(prefix_sums(data), start, end)
    return Words(hashes, start, end, np.searchsorted(start, texts.bounds))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for every run of ``length`` consecutive words (none if there are fewer)."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = words[:n] * _ODD[0]
    for k in range(1, length):
        total += words[k:k + n] * _ODD[k]
    return mix(total)


def row_shingles(words: Words, size: int = 5):
    """For each row, the hashes of its shingles in text order.

    A row with fewer than ``size`` words has one shingle, its whole sequence; a
    row without words has none.
    """
    every = sequence_hashes(words.hashes, size)
    for a, b in zip(words.rows[:-1], words.rows[1:]):
        if b - a >= size:
            yield every[a:b - size + 1]
        elif b > a:
            yield sequence_hashes(words.hashes[a:b], int(b - a)) ^ np.uint64(b - a)
        else:
            yield every[:0]


def text_shingles(texts: Texts, size: int = 5):
    """``row_shingles`` for each row of ``texts``, whose words are hashed a piece at a time."""
    for piece in _slices(texts.data, texts.bounds, PIECE_BYTES):
        yield from row_shingles(words_of(piece), size)


def as_long(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values, np.uint64).view(np.int64)
