"""Reports over landed files: freshness, lateness, volume and pickup.

Input is a file listing shaped like Spark's ``binaryFile`` source (``path``,
``modificationTime``, ``length``, ``content``) -- a ``binaryFile`` read of the
landing folders or a table of past listings, where a path may appear once per
version.  Feeds are matched to files by their landing folder through a small
``feed_config`` table (one row per feed), broadcast explicitly.  All times are
compared in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rawzone.functions.paths import feed_folder, is_hidden_name, month_folder

LANDING_TABLES = ("carrier_landing", "period_landing", "new_business_landing")
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def read_landing(spark: SparkSession, tables_dir: str, tables=LANDING_TABLES) -> DataFrame:
    out = None
    for t in tables:
        df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{t}.parquet")
        out = df if out is None else out.unionByName(df)
    return out


def read_feed_config(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/feed_config.parquet")


def landing_folder(path: Column) -> Column:
    """``/landing/<domain>/<feed folder>`` of a landing path."""
    return F.regexp_extract(path, r"^(/landing/[^/]+/[^/]+)/", 1)


def utc_date(ts: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def with_feed(files: DataFrame, config: DataFrame) -> DataFrame:
    """Attach ``feed`` (and the feed's settings) by landing folder; config is tiny."""
    cfg = config.select("feed", "landing_folder", "file_format", "header_rule")
    return files.withColumn("landing_folder", landing_folder(F.col("path"))).join(
        F.broadcast(cfg), "landing_folder", "left")


def first_versions(files: DataFrame) -> DataFrame:
    """Earliest version of each path -- what a file source that ignores rewrites reads."""
    w = Window.partitionBy("path").orderBy("modificationTime", "length")
    return files.withColumn("_v", F.row_number().over(w)).where("_v = 1").drop("_v")


def visible(files: DataFrame) -> DataFrame:
    """Files a Spark file source lists: names starting with ``_`` or ``.`` are skipped."""
    return files.where(~is_hidden_name(F.col("path")))


def scan_binary(files: DataFrame) -> DataFrame:
    """Path, time, size and SHA-256 of every visible file (first version per path).

    Contents are hashed where they are read; only the hashes are shuffled.
    """
    hashed = visible(files).select("path", "modificationTime", "length", F.sha2("content", 256).alias("content_sha256"))
    return first_versions(hashed).withColumnRenamed("modificationTime", "modification_time")


def feed_freshness(files: DataFrame, config: DataFrame, as_of: dt.datetime, stale_hours: int = 840) -> DataFrame:
    """Per configured feed: last landing, versions landed, hours since, stale flag."""
    as_of_col = F.lit(as_of)
    landed = (with_feed(visible(files), config)
              .where(F.col("feed").isNotNull() & (F.col("modificationTime") <= as_of_col))
              .groupBy("feed").agg(F.max("modificationTime").alias("last_landed"),
                                   F.count(F.lit(1)).alias("files")))
    hours = F.floor((F.unix_micros(as_of_col) - F.unix_micros("last_landed")) / F.lit(MICROS_PER_HOUR)).cast("bigint")
    return (config.select("feed").join(landed, "feed", "left")
            .select("feed", "last_landed", F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
                    hours.alias("hours_since"))
            .withColumn("stale", F.col("last_landed").isNull() | (F.col("hours_since") > stale_hours)))


def file_arrival_lag(files: DataFrame, late_days: int = 31) -> DataFrame:
    """Days from the end of each file's reporting month (its yyyy-MM folder) to landing; null if there is no such month."""
    month = month_folder(F.col("path"))
    due = F.add_months(F.concat(month, F.lit("-01")).try_cast("date"), 1)
    due_micros = F.unix_date(due).cast("bigint") * F.lit(MICROS_PER_DAY)
    lag = F.floor((F.unix_micros("modificationTime") - due_micros) / F.lit(MICROS_PER_DAY)).cast("int")
    return (files.where(month != "")
            .select(feed_folder(F.col("path")).alias("feed"), "path", month.alias("period_month"),
                    F.col("modificationTime").alias("landed_at"), lag.alias("lag_days"))
            .withColumn("late", F.col("lag_days") > late_days))


def rows_per_version(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Loaded rows per (path, version): a file source loads only a path's first version."""
    per_path = rows.groupBy("path").agg(F.count(F.lit(1)).alias("rows"))
    firsts = first_versions(files).select("path", F.col("modificationTime").alias("_first"))
    return (files.select("path", "modificationTime").join(firsts, "path")
            .join(per_path, "path", "left")
            .select("path", "modificationTime",
                    F.when(F.col("modificationTime") == F.col("_first"), F.coalesce("rows", F.lit(0)))
                    .otherwise(F.lit(0)).cast("bigint").alias("rows")))


def feed_volume_by_month(files: DataFrame, config: DataFrame, rows: DataFrame) -> DataFrame:
    """Files, bytes and loaded rows per feed and UTC landing month."""
    counted = files.join(rows_per_version(rows, files), ["path", "modificationTime"], "left")
    return (with_feed(counted, config).where(F.col("feed").isNotNull())
            .withColumn("month", F.date_format(utc_date(F.col("modificationTime")), "yyyy-MM"))
            .groupBy("feed", "month")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").cast("bigint").alias("bytes"),
                 F.sum(F.coalesce("rows", F.lit(0))).cast("bigint").alias("rows")))


def pickup_report(files: DataFrame, config: DataFrame, rows: DataFrame) -> DataFrame:
    """Per distinct landed path: owning feed, skipped or not, rows loaded, versions."""
    per_path = rows.groupBy("path").agg(F.count(F.lit(1)).alias("_rows"))
    versions = files.groupBy("path").agg(F.count(F.lit(1)).cast("int").alias("versions"))
    skipped = is_hidden_name(F.col("path"))
    return (with_feed(versions, config).join(per_path, "path", "left")
            .select("path", "feed", skipped.alias("skipped"),
                    F.when(skipped, F.lit(None)).otherwise(F.coalesce("_rows", F.lit(0))).cast("bigint").alias("rows"),
                    "versions"))
