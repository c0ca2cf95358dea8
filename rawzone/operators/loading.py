"""Turning landed files into bronze rows, per feed format.

``load_files`` is the one place that knows formats; both the batch loader
(:func:`feed_rows`) and the incremental stream call it.  Text feeds go through
Spark's native CSV and JSON readers, workbooks through ``mapInArrow``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawzone.functions.envelope import ENVELOPE_COLUMNS, envelope
from rawzone.functions.paths import escape_glob, extension, relative_path, strip_scheme, strip_scheme_col
from rawzone.operators.layouts import remembered_columns
from rawzone.plans.feeds import FeedSpec
from rawzone.session import limit_listing_tasks
from rawzone.sources.text_files import load_csv_files, load_jsonl_files
from rawzone.sources.workbooks import parse_workbook_rows

BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# First bytes of .xlsx (zip) and .xls files.
WORKBOOK_SIGNATURES = (b"PK\x03\x04", b"\xd0\xcf\x11\xe0")

LOADED_COLUMNS = ["file_path", "raw_row_variant", "modification_time", "split_start", "row_seq", "source_path"]


def folder_of(landing_root: str, spec: FeedSpec) -> str:
    return strip_scheme(landing_root).rstrip("/") + spec.landing_folder


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's files as the ``binaryFile`` source lists them, recursively.

    Names starting with ``_`` or ``.`` are skipped by Spark's file listing, and
    a file of zero bytes gives no row (Spark makes no split for it; it holds no
    data row either).  Only the columns a caller selects are read: ``content``
    is not loaded unless used.
    """
    limit_listing_tasks(spark)
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
            .load(escape_glob(folder)))


def load_workbook_files(files: DataFrame, spec: FeedSpec, dialect: str | None = None,
                        cached: list | None = None) -> tuple[DataFrame, DataFrame]:
    """Workbook rows and unreadable files from a binary file DataFrame.

    Both come from one parse; when ``cached`` is given the parse is persisted
    (and appended to it) so rows and quarantine do not parse files twice --
    the caller unpersists.
    """
    parsed = parse_workbook_rows(files, spec.header_rule or "null", dialect or spec.payload_dialect)
    if cached is not None:
        parsed = parsed.persist()
        cached.append(parsed)
    # One short row per file goes to every task, so that a file's rows need not meet in one.
    mtimes = F.broadcast(files.select("path", F.col("modificationTime").alias("modification_time")))
    rows = (parsed.where(F.col("readable") & F.col("row_number").isNotNull())
            .join(mtimes, "path")
            .select(F.col("path").alias("file_path"), "raw_row_variant", "modification_time",
                    F.lit(0).cast("bigint").alias("split_start"), F.col("row_number").cast("bigint").alias("row_seq"),
                    strip_scheme_col(F.col("path")).alias("source_path")))
    bad = parsed.where(~F.col("readable")).select("path", "error")
    return rows, bad


def load_files(spark: SparkSession, spec: FeedSpec, files: DataFrame, paths: list[str] | None = None,
               cached: list | None = None, layouts: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Loaded rows (``LOADED_COLUMNS``) and quarantined files (``path``,
    ``error``) for the given binary file listing.

    ``paths`` is the listing's paths when the caller already holds them (a
    micro-batch); otherwise they are collected from ``files`` -- file paths
    only, never contents.  ``cached`` collects DataFrames persisted for the
    caller to unpersist.
    """
    empty_bad = spark.createDataFrame([], "path string, error string")
    if spec.is_text:
        listed = files.select("path", "length").collect()
        sizes = {r["path"]: r["length"] for r in listed}
        if paths is None:
            paths = [r["path"] for r in listed]
        columns = remembered_columns(spark, spec.file_format, files, layouts) if layouts else None
        if spec.file_format == "csv":
            return load_csv_files(spark, paths, sizes=sizes, columns=columns), empty_bad
        return load_jsonl_files(spark, paths, columns), empty_bad
    if spec.is_workbook:
        return load_workbook_files(files, spec, cached=cached)
    if spec.file_format == "mixed":
        ext = extension(F.col("path"))
        is_workbook = F.substring("content", 1, 4).isin(*[F.lit(s) for s in WORKBOOK_SIGNATURES])
        sizes = {r["path"]: r["length"]
                 for r in files.where((ext == "csv") & ~is_workbook).select("path", "length").collect()}
        csv_rows = load_csv_files(spark, list(sizes), sizes=sizes) if sizes else None
        wb_rows, wb_bad = load_workbook_files(files.where(ext == "xlsx"), spec, cached=cached)
        error = (F.when(~ext.isin("xlsx", "csv"), "unsupported extension")
                 .when((ext == "csv") & is_workbook, "a workbook named .csv"))
        other = files.select("path", error.alias("error")).where("error is not null")
        rows = wb_rows if csv_rows is None else wb_rows.unionByName(csv_rows)
        return rows, wb_bad.unionByName(other)
    raise ValueError(f"unknown file format {spec.file_format!r}")


def stamp(rows: DataFrame, at: dt.datetime | None = None, keep: list[str] | None = None) -> DataFrame:
    return envelope(rows, "raw_row_variant", "file_path", at=at, keep=keep)


def feed_rows(spark: SparkSession, spec: FeedSpec, landing_root: str, at: dt.datetime | None = None,
              files: DataFrame | None = None) -> DataFrame:
    """Batch load of a whole feed folder: the envelope plus report columns.

    Columns: ``feed`` (folder name), the five envelope columns, ``path`` (the
    file's path below the landing root, plain spelling) and
    ``modification_time``.  Same rows as the incremental feed over the folder.
    """
    files = list_files(spark, folder_of(landing_root, spec)) if files is None else files
    rows, _ = load_files(spark, spec, files)
    stamped = stamp(rows, at=at, keep=["modification_time", "split_start", "row_seq", "source_path"])
    return stamped.select(
        F.lit(spec.folder_name).alias("feed"), *ENVELOPE_COLUMNS,
        relative_path(F.col("source_path"), landing_root, encoded=False).alias("path"),
        "modification_time", "split_start", "row_seq",
    )


def quarantined_files(spark: SparkSession, spec: FeedSpec, landing_root: str) -> DataFrame:
    files = list_files(spark, folder_of(landing_root, spec))
    _, bad = load_files(spark, spec, files)
    return bad.select(relative_path(F.col("path"), landing_root, encoded=False).alias("path"), "error")
