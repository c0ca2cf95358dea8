"""Feed tables: folders of Parquet files that are merged and corrected as a whole.

Every load writes its own ``batch_id=<n>`` folder, so a replayed load replaces itself.
Merging the small files that loads leave, or taking out the rows of files that a sender
rewrote, writes the complete table anew beside the old one, under ``generation=<g + 1>``.
Readers and later loads turn to it when it is complete.  The named table follows by one
change in the catalog, its location, so a reader sees the old files or the new ones and
never a mixture.  Old generations stay for queries that still read them; nothing here
deletes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rawzone.functions.envelope import ENVELOPE_COLUMNS, ENVELOPE_DDL
from rawzone.operators.archive import cluster_table
from rawzone.plans.feeds import FeedSpec
from rawzone.streaming.stored import read_if_written

CLUSTER_KEYS = ["file_path", "source_row_hash"]
#: Batches that no load has: rows carried over from an archive, and merged ones.
SEED_BATCH, MERGED_BATCH = -1, -2

FILES_DDL = "path string, modificationTime timestamp, length bigint, generation int, batch_id bigint"


def table_location(table_root: str, spec: FeedSpec) -> str:
    return f"{table_root.rstrip('/')}/{spec.database}/{spec.table}"


def quarantine_location(table_root: str, spec: FeedSpec) -> str:
    return f"{table_location(table_root, spec)}__quarantine"


def layouts_location(table_root: str, spec: FeedSpec) -> str:
    """Columns of every text file that a load has opened."""
    return f"{table_location(table_root, spec)}__layouts"


def files_location(table_root: str, spec: FeedSpec) -> str:
    """Log of the files each load read (path, modification time, size), written after its rows."""
    return f"{table_location(table_root, spec)}__files"


def read_files_log(spark: SparkSession, spec: FeedSpec, table_root: str) -> DataFrame:
    log = read_if_written(spark, files_location(table_root, spec), FILES_DDL)
    return spark.createDataFrame([], FILES_DDL) if log is None else log


def _generations(spark: SparkSession, location: str) -> tuple[int, int]:
    """The newest complete generation and the newest of all; both 0 if no table was rewritten."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    root = path(location)
    storage = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not storage.exists(root):
        return 0, 0
    if not storage.getFileStatus(root).isDirectory():
        raise NotADirectoryError(location)
    names = (status.getPath().getName() for status in storage.listStatus(root))
    found = sorted(int(name.partition("=")[2]) for name in names if name.startswith("generation="))
    complete = (g for g in reversed(found)
                if not g or storage.exists(path(f"{location}/generation={g}/batch_id={MERGED_BATCH}/_SUCCESS")))
    return next(complete, 0), found[-1] if found else 0


def live_generation(spark: SparkSession, location: str) -> int:
    return _generations(spark, location)[0]


def live_folder(spark: SparkSession, location: str) -> str:
    return f"{location}/generation={live_generation(spark, location)}"


def read_batches(spark: SparkSession, location: str) -> DataFrame:
    """The table's rows with the ``batch_id`` of the load that wrote them (``MERGED_BATCH`` once merged)."""
    ddl = f"{ENVELOPE_DDL}, batch_id BIGINT"
    rows = read_if_written(spark, live_folder(spark, location), ddl)
    return spark.createDataFrame([], ddl) if rows is None else rows


def write_batches(rows: DataFrame, folder: str) -> None:
    """Write each ``batch_id`` of ``rows`` to its own folder; what other batches wrote stays."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(folder)


def read_loads(spark: SparkSession, folder: str, loads: range, ddl: str) -> DataFrame | None:
    """What the given loads wrote below ``folder``, found without listing other loads' files; None if nothing."""
    ids = ",".join(map(str, loads))
    return read_if_written(spark, f"{folder}/batch_id={{{ids}}}", ddl, base=folder)


def read_bronze(spark: SparkSession, location: str) -> DataFrame:
    """The five envelope columns of a bronze table."""
    return read_batches(spark, location).select(*ENVELOPE_COLUMNS)


def publish_table(spark: SparkSession, spec: FeedSpec, table_root: str) -> None:
    """Let the feed's table name show the live files, by one change of its location."""
    name, folder = f"`{spec.database}`.`{spec.table}`", live_folder(spark, table_location(table_root, spec))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{spec.database}`")
    if spark.catalog.tableExists(f"{spec.database}.{spec.table}"):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    else:
        spark.sql(f"CREATE TABLE {name} ({ENVELOPE_DDL}) USING parquet "
                  f"OPTIONS (recursiveFileLookup 'true') LOCATION '{folder}'")
    spark.sql(f"REFRESH TABLE {name}")


def _committed(spark: SparkSession, spec: FeedSpec, table_root: str) -> DataFrame:
    """Rows of loads that reached the file log; an unfinished load will write its rows again.

    The ids of the loads go to every task: dealt out by load, all rows of a large one would meet in one task.
    """
    logged = read_files_log(spark, spec, table_root).select("batch_id").union(
        spark.createDataFrame([(SEED_BATCH,), (MERGED_BATCH,)], "batch_id bigint"))
    return read_batches(spark, table_location(table_root, spec)).join(F.broadcast(logged.distinct()), "batch_id", "left_semi")


def rewrite_table(spark: SparkSession, spec: FeedSpec, table_root: str, change=None, file_rows: int = 1_000_000) -> None:
    """Write the whole table anew, clustered by ``CLUSTER_KEYS``, and publish it.

    ``change`` takes the table's rows and gives those that it shall hold.  Files cover
    disjoint ranges of the keys, about ``file_rows`` rows each.  A load that ends while
    this runs is taken over afterwards, or writes its rows to the new files itself.
    """
    location = table_location(table_root, spec)
    live, newest = _generations(spark, location)
    taken = {r["batch_id"] for r in read_files_log(spark, spec, table_root).select("batch_id").distinct().collect()}
    rows = _committed(spark, spec, table_root).select(*ENVELOPE_COLUMNS)
    folder = f"{location}/generation={newest + 1}"
    cluster_table(change(rows) if change else rows, CLUSTER_KEYS, f"{folder}/batch_id={MERGED_BATCH}", file_rows)
    late = read_files_log(spark, spec, table_root).where(F.col("generation") <= live).select("batch_id").distinct()
    if late := {r["batch_id"] for r in late.collect()} - taken:
        rows = read_if_written(spark, f"{location}/generation={live}", f"{ENVELOPE_DDL}, batch_id BIGINT")
        if rows is not None:
            write_batches(rows.where(F.col("batch_id").isin(late)), folder)
    publish_table(spark, spec, table_root)


def compact_table(spark: SparkSession, spec: FeedSpec, table_root: str, file_rows: int = 1_000_000) -> bool:
    """Merge the files of all loads since the last time into clustered ones; whether there were any.

    No row changes.  Run it between the loads of a feed, as often as small files slow down reads.
    """
    new = read_batches(spark, table_location(table_root, spec)).where(F.col("batch_id") != MERGED_BATCH)
    if new.isEmpty():
        return False
    rewrite_table(spark, spec, table_root, file_rows=file_rows)
    return True
