"""Reconciling files with what the loaders kept, and quarantining bad input.

Bronze loads keep ragged CSV records (padded or cut) and broken JSON lines (as ``{}``) on
purpose; these jobs put them in front of a person.  Spark's own CSV reader says which
records are broken, so a report and a load can't disagree about where a record ends.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rawzone.functions.paths import feed_folder, relative_path
from rawzone.operators.layouts import remembered_columns
from rawzone.operators.loading import folder_of, list_files
from rawzone.plans.feeds import FeedSpec
from rawzone.session import new_work_dir
from rawzone.sources.text_files import csv_records, file_lines
from rawzone.sources.workbooks import workbook_inventory

PROBLEMS_DDL = "source_path string, kind string, line_number int, raw string"


def _records(spark: SparkSession, specs: list[FeedSpec], landing_root: str, store_of) -> tuple[list[str], DataFrame]:
    """Plain paths of the CSV feeds' files, and all their records, stored.

    Storing them makes Spark read whole records: it takes a record for broken only
    when it looks at all fields.
    """
    paths, records = [], csv_records(spark, spark.createDataFrame([], "source_path string, columns array<string>"))
    for spec in specs:
        if spec.file_format == "csv":
            files = list_files(spark, folder_of(landing_root, spec)).select("path", "modificationTime")
            columns = remembered_columns(spark, "csv", files, store_of(spec))
            paths += [r["source_path"] for r in columns.select("source_path").collect()]
            records = records.unionByName(csv_records(spark, columns))
    location = new_work_dir(spark, "records") + "/records"
    records.write.parquet(location)
    return paths, spark.read.schema(records.schema).parquet(location)


def _below(landing_root: str):
    return relative_path(F.col("source_path"), landing_root, encoded=False).alias("path")


def csv_reconciliation(spark: SparkSession, specs: list[FeedSpec], landing_root: str, rows: DataFrame,
                       store_of) -> DataFrame:
    """Per file of the CSV feeds: lines, records, short and long records, and rows loaded.

    ``rows`` are the feeds' loaded rows with their ``path`` below the landing root;
    ``store_of(spec)`` is the location of a feed's layout store.
    """
    paths, records = _records(spark, specs, landing_root, store_of)
    lines = file_lines(spark, paths).where("line_number > 1 and trim(line) <> ''")
    lines = lines.groupBy(_below(landing_root)).agg(F.count("*").alias("physical_lines"))
    counts = records.groupBy(_below(landing_root)).agg(
        F.count("*").alias("records"), F.count_if(F.col("fields") < F.col("header_fields")).alias("short_records"),
        F.count_if(F.col("fields") > F.col("header_fields")).alias("long_records"))
    loaded = rows.groupBy("path").agg(F.count("*").alias("rows_loaded"))
    files = spark.createDataFrame([(p,) for p in paths], "source_path string").select(_below(landing_root))
    numbers = ["physical_lines", "records", "short_records", "long_records", "rows_loaded"]
    joined = reduce(lambda a, b: a.join(b, "path", "left"), [lines, counts, loaded], files)
    return (joined.select(feed_folder(F.col("path")).alias("feed"), "path",
                          *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in numbers])
            .withColumn("matched", F.col("rows_loaded") == F.col("records")))


def ragged_records(spark: SparkSession, specs: list[FeedSpec], landing_root: str, store_of) -> DataFrame:
    """CSV records with fewer or more fields than their header, and the line where each starts.

    A record starts at the non-empty line that follows all those of the records before it.
    """
    _, records = _records(spark, specs, landing_root, store_of)
    ragged = records.where("record is not null").select("source_path").distinct()
    before = Window.partitionBy("source_path").orderBy("row_seq").rowsBetween(Window.unboundedPreceding, -1)
    placed = (records.join(ragged, "source_path", "left_semi")
              .withColumn("line", F.coalesce(F.sum("lines").over(before), F.lit(0)) + 2).where("record is not null"))
    order = Window.partitionBy("source_path").orderBy("line_number")
    lines = (file_lines(spark, [r["source_path"] for r in ragged.collect()]).where("line <> ''")
             .select("source_path", "line_number", F.row_number().over(order).cast("bigint").alias("line")))
    kind = F.when(F.col("fields") < F.col("header_fields"), "short_row").otherwise("long_row")
    return placed.join(lines, ["source_path", "line"]).select(
        "source_path", kind.alias("kind"), "line_number", F.regexp_replace("record", "\r\n", "\n").alias("raw"))


def broken_json_lines(spark: SparkSession, specs: list[FeedSpec], landing_root: str) -> DataFrame:
    """Non-blank lines of the JSON feeds that are not one complete object."""
    paths = [r["path"] for s in specs if s.file_format == "json"
             for r in list_files(spark, folder_of(landing_root, s)).select("path").collect()]
    whole = F.trim("line").rlike(r"(?s)^\{.*\}$") & F.json_object_keys("line").isNotNull()
    return (file_lines(spark, [p.removeprefix("file:") for p in paths]).where((F.trim("line") != "") & ~whole)
            .select("source_path", F.lit("bad_json").alias("kind"), "line_number", F.col("line").alias("raw")))


def quarantine(spark: SparkSession, specs: list[FeedSpec], landing_root: str, store_of) -> DataFrame:
    """One row per problem: ragged CSV record, broken JSON line, or unreadable workbook file."""
    problems = ragged_records(spark, specs, landing_root, store_of).unionByName(
        broken_json_lines(spark, specs, landing_root))
    for spec in specs:
        if spec.is_workbook:
            files = workbook_inventory(list_files(spark, folder_of(landing_root, spec))).where(~F.col("readable"))
            problems = problems.unionByName(files.select(
                F.col("path").alias("source_path"), F.lit("not_workbook").alias("kind"),
                F.lit(None).cast("int").alias("line_number"), F.lit(None).cast("string").alias("raw")))
    return problems.select(_below(landing_root), "kind", "line_number", "raw").select(
        feed_folder(F.col("path")).alias("feed"), "*")
