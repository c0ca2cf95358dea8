"""Folders where senders drop workbooks and CSV exports side by side.

Each file is read by its extension: ``.csv`` (any case) with the native CSV
reader, ``.xlsx`` with the workbook parser; anything else is quarantined.
Workbook rows can be packed in the compact dialect so a row that arrives both
ways hashes the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawzone.functions.envelope import source_row_hash
from rawzone.functions.paths import extension, relative_path
from rawzone.sources.text_files import csv_columns, load_csv_files
from rawzone.sources.workbooks import parse_workbook_rows, workbook_inventory


def _csv_paths(files: DataFrame) -> list[str]:
    return [r["path"] for r in files.where(extension(F.col("path")) == "csv").select("path").collect()]


def mixed_rows(spark: SparkSession, files: DataFrame, landing_root: str, workbook_dialect: str = "spaced",
               header_rule: str = "null") -> DataFrame:
    """Rows of every CSV and workbook file: ``kind``, ``path`` (below the root), payload, hash."""
    csv_rows = load_csv_files(spark, _csv_paths(files)).select(
        F.lit("csv").alias("kind"), relative_path(F.col("file_path"), landing_root).alias("path"),
        "raw_row_variant")
    wb = parse_workbook_rows(files.where(extension(F.col("path")) == "xlsx"), header_rule, workbook_dialect)
    wb_rows = (wb.where(F.col("readable") & F.col("row_number").isNotNull())
               .select(F.lit("workbook").alias("kind"), relative_path(F.col("path"), landing_root, encoded=False).alias("path"),
                       "raw_row_variant"))
    return csv_rows.unionByName(wb_rows).withColumn("source_row_hash", source_row_hash())


def cross_format_matches(rows: DataFrame) -> DataFrame:
    """Contents that arrived both as CSV and as a workbook, with where they came from."""
    return (rows.groupBy("source_row_hash")
            .agg(F.count_if(F.col("kind") == "csv").alias("csv_rows"),
                 F.count_if(F.col("kind") == "workbook").alias("workbook_rows"),
                 F.array_sort(F.collect_set("path")).alias("paths"))
            .where((F.col("csv_rows") > 0) & (F.col("workbook_rows") > 0)))


def header_inventory(spark: SparkSession, files: DataFrame, landing_root: str, file_times: DataFrame | None = None) -> DataFrame:
    """Header names used across the folder: files per kind, their data rows, first file."""
    csv_paths = _csv_paths(files)
    csv_cols = csv_columns(spark, csv_paths).select(
        relative_path(F.col("source_path"), landing_root, encoded=False).alias("path"), "columns")
    csv_counts = (load_csv_files(spark, csv_paths)
                  .select(relative_path(F.col("file_path"), landing_root).alias("path"))
                  .groupBy("path").agg(F.count(F.lit(1)).alias("rows")))
    csv_files = (csv_cols.join(csv_counts, "path", "left")
                 .select("path", F.lit("csv").alias("kind"), "columns", F.coalesce("rows", F.lit(0)).alias("rows")))
    inv = workbook_inventory(files.where(extension(F.col("path")) == "xlsx")).where("readable")
    wb_files = inv.select(relative_path(F.col("path"), landing_root, encoded=False).alias("path"), F.lit("workbook").alias("kind"),
                          F.col("headers_null").alias("columns"), F.col("data_rows").alias("rows"))
    per_file = csv_files.unionByName(wb_files)
    times = (file_times if file_times is not None else
             files.select(relative_path(F.col("path"), landing_root, encoded=False).alias("path"),
                          F.col("modificationTime").alias("modification_time")))
    per_file = per_file.join(times, "path", "left")
    names = per_file.select("path", "kind", "rows", "modification_time",
                            F.explode(F.array_distinct("columns")).alias("name"))
    return names.groupBy("name").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(F.col("kind") == "workbook").alias("workbook_files"),
        F.count_if(F.col("kind") == "csv").alias("csv_files"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.min(F.struct("modification_time", "path"))["path"].alias("first_path"))
