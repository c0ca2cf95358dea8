"""Column layouts of text files: discovery, canonical order, drift and history.

Layouts are found without a declared schema: CSV names come from each file's
header line (Spark's naming rules), JSON Lines keys from every complete-object
line.  A feed's store remembers them, so that a later run opens new files only.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rawzone.functions.paths import relative_path, strip_scheme_col
from rawzone.sources.text_files import COLUMNS_DDL, csv_columns, json_columns
from rawzone.streaming.stored import read_if_written

STORE_DDL = "source_path string, modificationTime timestamp, columns array<string>"


def remembered_columns(spark: SparkSession, file_format: str, files: DataFrame, store: str) -> DataFrame:
    """``source_path`` and ``columns`` of ``files`` (``path``, ``modificationTime``), from the feed's layout store.

    Only files that the store lacks, or has in an older version, are opened; their columns
    join the store.  A file without a header or a complete object has no columns.
    """
    files = files.select(strip_scheme_col(F.col("path")).alias("source_path"), "modificationTime")
    key = ["source_path", "modificationTime"]
    known = read_if_written(spark, store, STORE_DDL)
    new = files if known is None else files.join(known, key, "left_anti")
    paths = [r["source_path"] for r in new.select("source_path").collect()]
    if paths:
        found = csv_columns(spark, paths) if file_format == "csv" else json_columns(spark, paths)
        (new.join(found, "source_path", "left")
         .select(*key, F.coalesce("columns", F.array().cast("array<string>")).alias("columns"))
         .coalesce(1).write.parquet(f"{store}/added={uuid4().hex}"))  # a folder of its own: several may add at once
    if known is None and not paths:
        return spark.createDataFrame([], COLUMNS_DDL)
    stored = spark.read.schema(STORE_DDL).parquet(store).dropDuplicates(key).drop("added")
    return stored.join(files.distinct(), key, "left_semi").drop("modificationTime")


def text_file_columns(spark: SparkSession, specs, landing_root: str, store_of,
                      file_times: DataFrame | None = None) -> DataFrame:
    """Column lists of every visible file of the given text feeds.

    Columns: ``feed`` (folder name), ``path`` (below the landing root), ``kind`` (csv or
    json), ``columns`` and ``modification_time`` -- from the listing, or from ``file_times``
    (``path``, ``modification_time``) when given.  ``store_of(spec)`` is the location of the
    feed's layout store, such as the one its loads write.
    """
    from rawzone.operators.loading import folder_of, list_files

    out = None
    for spec in specs:
        files = list_files(spark, folder_of(landing_root, spec)).select("path", "modificationTime")
        columns = remembered_columns(spark, spec.file_format, files, store_of(spec))
        listed = files.select(strip_scheme_col(F.col("path")).alias("source_path"), "modificationTime")
        part = listed.join(columns, "source_path").select(
            F.lit(spec.folder_name).alias("feed"),
            relative_path(F.col("source_path"), landing_root, encoded=False).alias("path"),
            F.lit(spec.file_format).alias("kind"), "columns", F.col("modificationTime").alias("modification_time"))
        out = part if out is None else out.unionByName(part)
    if file_times is not None:
        out = out.drop("modification_time").join(file_times.select("path", "modification_time"), "path", "left")
    return out


def save_layouts(spark: SparkSession, files: DataFrame, location: str) -> DataFrame:
    """Discovered layouts with their ids, kept as a table for later runs."""
    out = assign_layout_ids(files).select("feed", "path", "columns", "layout_id")
    out.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def assign_layout_ids(files: DataFrame) -> DataFrame:
    """``layout_id``: 1-based rank of a file's column list among its feed's lists,
    ordered by the earliest file (modification time, then path) holding each."""
    firsts = (files.groupBy("feed", "columns")
              .agg(F.min(F.struct("modification_time", "path")).alias("_first")))
    w = Window.partitionBy("feed").orderBy("_first")
    ids = firsts.select("feed", "columns", F.row_number().over(w).cast("int").alias("layout_id"))
    return files.join(ids, ["feed", "columns"])


def canonical_columns(files: DataFrame) -> DataFrame:
    """One row per (file, column): code-point rank and place in the file's header."""
    exploded = files.select("path", "kind", "columns",
                            F.posexplode(F.array_sort("columns")).alias("position", "name"))
    original = F.when(F.col("kind") == "csv", F.array_position("columns", F.col("name")) - 1)
    return exploded.select("path", F.col("position").cast("int"), "name", original.cast("int").alias("original_position"))


def usual_layouts(files: DataFrame) -> DataFrame:
    """Per feed, the column list held by most files (ties: seen first)."""
    counts = (files.groupBy("feed", "columns")
              .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("modification_time", "path")).alias("_first")))
    w = Window.partitionBy("feed").orderBy(F.col("n").desc(), "_first")
    return counts.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "feed", F.col("columns").alias("usual"))


def _lower_sorted(a):
    return F.array_sort(F.transform(a, lambda x: F.lower(x)))


def layout_drift(files: DataFrame) -> DataFrame:
    """Files whose columns differ from their feed's usual layout, and how."""
    joined = files.join(F.broadcast(usual_layouts(files)), "feed").where(F.col("columns") != F.col("usual"))
    added = F.array_sort(F.array_except("columns", "usual"))
    missing = F.array_sort(F.array_except("usual", "columns"))
    shared_file_order = F.filter("columns", lambda c: F.array_contains(F.col("usual"), c))
    shared_usual_order = F.filter("usual", lambda c: F.array_contains(F.col("columns"), c))
    return joined.select(
        "feed", "path", added.alias("added"), missing.alias("missing"),
        ((F.size(added) > 0) & (_lower_sorted(added) == _lower_sorted(missing))).alias("case_only"),
        (shared_file_order != shared_usual_order).alias("reordered"))


def schema_evolution(files: DataFrame) -> DataFrame:
    """Per (feed, column name): first file, first and last sighting, files and share."""
    feed_files = files.groupBy("feed").agg(F.count(F.lit(1)).alias("_feed_files"))
    names = files.select("feed", "path", "modification_time", F.explode(F.array_distinct("columns")).alias("name"))
    agg = names.groupBy("feed", "name").agg(
        F.min(F.struct("modification_time", "path")).alias("_first"),
        F.max("modification_time").alias("last_seen"),
        F.count(F.lit(1)).alias("files"))
    return agg.join(F.broadcast(feed_files), "feed").select(
        "feed", "name", F.col("_first.path").alias("first_path"), F.col("_first.modification_time").alias("first_seen"),
        "last_seen", "files", (F.col("files") / F.col("_feed_files")).cast("double").alias("share"))
