"""The five-column bronze envelope and the expressions that fill it.

Every bronze table has exactly these columns, in this order:

``ingestion_id`` (bigint)
    xxHash64 of the payload, then the file path (Spark's ``xxhash64`` with
    seed 42: the payload's hash seeds the hash of the path).  Equal rows in one
    file share an id; it is a fingerprint, not a key.
``file_path`` (string)
    Where the row came from.
``extracted_at`` (timestamp)
    Processing time of the load; the only non-reproducible column.
``source_row_hash`` (string)
    Lower-case hex SHA-256 of the payload alone, so the same content hashes the
    same whichever file or load it arrives in.
``raw_row_variant`` (string)
    The row as JSON text with its keys sorted by code point ("payload").

All expressions are Spark built-ins, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ENVELOPE_COLUMNS = ["ingestion_id", "file_path", "extracted_at", "source_row_hash", "raw_row_variant"]

ENVELOPE_DDL = (
    "ingestion_id BIGINT, file_path STRING, extracted_at TIMESTAMP, "
    "source_row_hash STRING, raw_row_variant STRING"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_name(name: str) -> str:
    """Backtick-quote a column name so dots, spaces and brackets are literal."""
    return "`" + name.replace("`", "``") + "`"


def sorted_names(names) -> list[str]:
    """Column names in Unicode code-point order (``A, Z, _x, b, col_10, col_2, é``)."""
    return sorted(names)


def pack_row_json(names) -> Column:
    """Compact payload of the named columns: keys in code-point order, null keys omitted.

    ``to_json`` writes ``,`` and ``:`` separators and literal UTF-8, and drops
    null fields, so an all-null row packs to ``{}``.
    """
    return F.to_json(F.struct(*[F.col(quote_name(n)).alias(n) for n in sorted_names(names)]))


def pack_entries_json(entries: Column) -> Column:
    """Compact payload from an ``array<struct<key,value>>``: sorted, nulls omitted.

    Used where the key set differs from row to row (workbooks, re-packing
    stored payloads).  Sorting a struct array orders by the key's UTF-8 bytes,
    which is code-point order.
    """
    kept = F.filter(entries, lambda e: e["value"].isNotNull())
    return F.to_json(F.map_from_entries(F.array_sort(kept)))


def ingestion_id(payload="raw_row_variant", path="file_path") -> Column:
    """Deterministic signed 64-bit id of payload and file; argument order matters."""
    return F.xxhash64(_col(payload), _col(path))


def source_row_hash(payload="raw_row_variant") -> Column:
    """Lower-case hex SHA-256 of the payload's UTF-8 bytes."""
    return F.sha2(_col(payload), 256)


def extracted_at(at: _dt.datetime | None = None) -> Column:
    """Load time: a fixed run time when given, else the query's processing time.

    ``current_timestamp()`` is evaluated once per query, so every row of one
    batch shares it.
    """
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def envelope(df: DataFrame, payload="raw_row_variant", path="file_path",
             at: _dt.datetime | None = None, keep: list[str] | None = None) -> DataFrame:
    """Stamp payload/path pairs with the five bronze columns and drop the rest.

    The payload is computed before ``file_path`` is attached, so a source column
    that happens to be called ``file_path`` survives inside the payload.
    ``keep`` names extra columns to carry after the five (for reports).
    """
    keep = keep or []
    staged = df.select(_col(payload).alias("raw_row_variant"), _col(path).alias("file_path"),
                       *[F.col(quote_name(k)) for k in keep])
    return staged.select(
        ingestion_id("raw_row_variant", "file_path").alias("ingestion_id"),
        F.col("file_path"),
        extracted_at(at).alias("extracted_at"),
        source_row_hash("raw_row_variant").alias("source_row_hash"),
        F.col("raw_row_variant"),
        *[F.col(quote_name(k)) for k in keep],
    )


def canonical_order(df: DataFrame) -> DataFrame:
    """The same columns in code-point order of their names (top level, case kept).

    Two files whose headers are permutations of each other give the same
    column order, hence the same payloads and hashes.
    """
    return df.select(*[F.col(quote_name(n)) for n in sorted_names(df.columns)])


def with_file_path(df: DataFrame, source: str = "reader") -> DataFrame:
    """Attach ``file_path``: the reader's ``_metadata.file_path`` (percent-encoded
    URI) for text readers, or the ``path`` column of a ``binaryFile`` listing."""
    col = F.col("_metadata.file_path") if source == "reader" else F.col("path")
    return df.withColumn("file_path", col)
