"""Keeping bronze tables right after the fact: seeding, corrected files, appends.

A **seed** (rows carried over from an archive) is a batch of its own.  A **reload** of
files that senders rewrote under the same path replaces their rows: the table is written
anew without the old ones (:mod:`rawzone.streaming.feed_tables`), so corrections are best
collected and applied together, when small files are due to be merged anyway.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawzone.functions.envelope import ENVELOPE_COLUMNS
from rawzone.functions.paths import plain_path, strip_scheme_col
from rawzone.operators.loading import folder_of, list_files, load_files, stamp
from rawzone.plans.feeds import FeedSpec
from rawzone.streaming.feed_tables import (SEED_BATCH, files_location, layouts_location, live_folder,
                                           live_generation, read_bronze, read_files_log, rewrite_table,
                                           table_location)
from rawzone.streaming.ingest import LOADS_PER_BATCH
from rawzone.streaming.stored import read_if_written

def seed_table(spark: SparkSession, spec: FeedSpec, rows: DataFrame, table_root: str) -> int:
    """Write envelope rows (e.g. from an archive) as the table's seed batch, unchanged."""
    target = f"{live_folder(spark, table_location(table_root, spec))}/batch_id={SEED_BATCH}"
    rows.select(*ENVELOPE_COLUMNS).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).count()


def current_rows(spark: SparkSession, spec: FeedSpec, table_root: str) -> DataFrame:
    """The rows of a feed's table, with the latest reload of every file."""
    return read_bronze(spark, table_location(table_root, spec))


def _file_key(spec: FeedSpec) -> Column:
    """Plain path of the file that a row's ``file_path`` names."""
    return plain_path(F.col("file_path")) if spec.is_text else strip_scheme_col(F.col("file_path"))


def reload_rewritten_files(spark: SparkSession, spec: FeedSpec, landing_root: str, table_root: str,
                           at: dt.datetime | None = None) -> int:
    """Reload files whose modification time moved past the version the table holds.

    Compares the folder's listing with the log of loaded files and replaces the rows of
    changed files.  The log comes last: a reload that stops earlier finds the same files
    changed again and replaces their rows once more.  Returns the number of files reloaded.
    """
    listing = list_files(spark, folder_of(landing_root, spec)).select("path", "modificationTime", "length")
    loaded = read_files_log(spark, spec, table_root)
    known = loaded.groupBy("path").agg(F.max("modificationTime").alias("loaded_time"))
    changed = listing.join(known, "path").where("modificationTime > loaded_time").drop("loaded_time").persist()
    paths = [r["path"] for r in changed.select("path").collect()]
    if not paths:
        return 0
    last = loaded.agg(F.max("batch_id")).first()[0]
    batch_id = max(last + 1, last // LOADS_PER_BATCH * LOADS_PER_BATCH + LOADS_PER_BATCH // 2)
    content = changed if spec.is_text else list_files(spark, folder_of(landing_root, spec)).join(
        changed.select("path"), "path")
    new, _ = load_files(spark, spec, content, paths=paths if spec.is_text else None,
                        layouts=layouts_location(table_root, spec))
    stale = changed.select(strip_scheme_col(F.col("path")).alias("_file"))

    def replace(rows: DataFrame) -> DataFrame:
        kept = rows.withColumn("_file", _file_key(spec)).join(F.broadcast(stale), "_file", "left_anti")
        return kept.select(*ENVELOPE_COLUMNS).unionByName(stamp(new, at=at).select(*ENVELOPE_COLUMNS))

    rewrite_table(spark, spec, table_root, replace)
    changed.withColumn("generation", F.lit(live_generation(spark, table_location(table_root, spec)))).write.parquet(
        f"{files_location(table_root, spec)}/batch_id={batch_id}")
    changed.unpersist()
    return len(paths)


def append_stream(stream: DataFrame, table: str, location: str, checkpoint: str) -> None:
    """Append a stream of envelope rows to a named Parquet table, exactly once.

    The file sink records each batch in its own log, so a restarted stream
    neither loses nor repeats rows; the table is created on first use.
    """
    query = (stream.select(*ENVELOPE_COLUMNS).writeStream.format("parquet")
             .option("checkpointLocation", checkpoint).option("path", location)
             .trigger(availableNow=True).toTable(table))
    query.awaitTermination()


def _latest_version(spark: SparkSession, location: str) -> int | None:
    versions = read_if_written(spark, location)
    return None if versions is None else versions.agg(F.max("version")).first()[0]


def merge_snapshot(spark: SparkSession, location: str, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``updates`` into a versioned table: rows of every key in ``updates`` are replaced.

    The merged table is written as a new ``version=<n>`` folder, so readers of
    the previous version are never disturbed; returns the new version.
    """
    current = _latest_version(spark, location)
    if current is None:
        merged = updates
        new = 0
    else:
        base = spark.read.parquet(f"{location}/version={current}")
        merged = base.join(updates.select(*keys).distinct(), keys, "left_anti").unionByName(updates.select(*base.columns))
        new = current + 1
    merged.write.mode("errorifexists").parquet(f"{location}/version={new}")
    return spark.read.parquet(f"{location}/version={new}")


def save_table(spark: SparkSession, df: DataFrame, location: str) -> DataFrame:
    """Write a report as a Parquet table (a fresh folder) and read it back."""
    df.write.mode("errorifexists").parquet(location)
    return spark.read.parquet(location)


def reload_feeds(spark: SparkSession, specs: list[FeedSpec], landing_root: str, table_root: str) -> DataFrame:
    """Reload rewritten files of each feed; the feeds' live rows with ``feed`` (folder name)."""
    out = None
    for spec in specs:
        reload_rewritten_files(spark, spec, landing_root, table_root)
        rows = current_rows(spark, spec, table_root).select(F.lit(spec.folder_name).alias("feed"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


def backfill_feeds(spark: SparkSession, specs: list[FeedSpec], archive: DataFrame, landing_root: str,
                   table_root: str, checkpoint_root: str, load_landing: set[str]) -> DataFrame:
    """Seed each feed's table with its archived rows, then load landing files not archived.

    Archive rows go to the feed named by the folder in their ``file_path``,
    unchanged.  Feeds in ``load_landing`` then load their landing folder,
    skipping every file whose path below the landing root is an archived path.
    """
    from rawzone.functions.paths import feed_folder
    from rawzone.streaming.ingest import ingest_feed

    archived_paths = archive.select(F.col("file_path").alias("path")).distinct()
    out = None
    for spec in specs:
        seed_table(spark, spec, archive.where(feed_folder(F.col("file_path")) == spec.folder_name), table_root)
        if spec.feed in load_landing:
            ingest_feed(spark, spec, landing_root, table_root, f"{checkpoint_root.rstrip('/')}/{spec.feed}",
                        skip_paths=archived_paths)
        rows = current_rows(spark, spec, table_root).select(F.lit(spec.folder_name).alias("feed"), "*")
        out = rows if out is None else out.unionByName(rows)
    return out


def feed_table_rows(spark: SparkSession, spec: FeedSpec, table_root: str, landing_root: str) -> DataFrame:
    """A feed's live bronze rows with ``feed``, ``path`` (below the landing root) and
    ``modification_time`` of the file each row came from.

    The bronze table keeps only the five envelope columns; the file log written
    with every batch supplies where and when each file landed, so reports can
    run on stored tables instead of re-reading landing files.  Row positions
    inside a file are not stored.
    """
    from rawzone.functions.paths import relative_path

    rows = current_rows(spark, spec, table_root)
    files = read_files_log(spark, spec, table_root)
    latest = (files.select(strip_scheme_col(F.col("path")).alias("_plain"), "modificationTime")
              .groupBy("_plain").agg(F.max("modificationTime").alias("modification_time")))
    return (rows.withColumn("_plain", _file_key(spec)).join(latest, "_plain", "left")
            .select(F.lit(spec.folder_name).alias("feed"), *ENVELOPE_COLUMNS,
                    relative_path(F.col("_plain"), landing_root, encoded=False).alias("path"), "modification_time"))
