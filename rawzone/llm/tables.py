"""Intermediate tables and connected components on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rawzone.session import new_work_dir, ship_package


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


#: Bytes of text handed to a Python worker at once.
BATCH_BYTES = 16 << 20


def map_batches(df: DataFrame, function, schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package sent to the executors first.

    Where the session has Spark's default of 64 MB for a batch, which each core holds in
    the JVM and in Python, it is lowered to ``BATCH_BYTES``; another value stays.
    """
    ship_package(df.sparkSession)
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    if df.sparkSession.conf.get(setting) == f"{64 << 20}b":
        df.sparkSession.conf.set(setting, str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def save(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return the stored table.

    It cuts the lineage: executors lost later cost no earlier stage.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label) + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Values of a join side that are sent to every executor; a larger side is shuffled.
BROADCAST_VALUES = 500_000


def join_few(rows: DataFrame, few: DataFrame, on: str | list[str], how: str = "inner", array: str | None = None) -> DataFrame:
    """Join wide ``rows`` with a stored narrow table, without shuffling ``rows`` if that table is small.

    Its size is counted in rows, or in elements of the column ``array``.
    """
    values = few.agg(F.sum(F.size(array))).first()[0] or 0 if array else few.count()
    return rows.join(F.broadcast(few) if values <= BROADCAST_VALUES else few, on, how)


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a``, ``b``): the smallest node reachable.

    Alternates the "large star" and "small star" steps: every node's larger
    neighbours, then its smaller ones, are hung on the smallest neighbour.  Paths
    shorten by a constant factor each time, and the loop ends when no edge changes.
    Nothing but one checksum of the edges reaches the driver.
    """
    edges = save(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = edges.where("a <> b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        hung = edges.join(least, "a")
        edges = save(hung.select(F.col("b").alias("a"), F.col("m").alias("b"))
                     .union(least.select("a", "m")).where("a <> b").distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
            .union(edges.select("b", "b").distinct()))
