"""Reading tables that a feed may not have written yet."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_if_written(spark: SparkSession, location: str, ddl: str | None = None,
                    base: str | None = None) -> DataFrame | None:
    """The Parquet table at ``location``, or None if nothing was written there.

    ``base`` is the table's root if ``location`` names only some of its partitions.
    Any other failure to read is raised: a storage fault must not look like an empty table.
    """
    reader = spark.read.schema(ddl) if ddl else spark.read
    if base:
        reader = reader.option("basePath", base)
    try:
        return reader.parquet(location)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
