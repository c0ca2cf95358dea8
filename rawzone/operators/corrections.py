"""What senders changed when they rewrote a file that was already delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def file_correction_changes(versions: DataFrame, rows: DataFrame) -> DataFrame:
    """Rows that each version of a file has more or less often than the version before it.

    ``versions`` has one row per version of a file: ``feed``, ``path`` and ``modification_time``.
    ``rows`` are the loaded rows of all versions, with their ``path`` and ``modification_time``.
    One row per version, from the second on, and content whose number of copies changed.  A
    version that only orders its rows differently gives none; one without rows takes all away.

    Each row counts for its version and, as what was there before, for the next one.  So both
    sides meet in one aggregation, and a file's size is no matter.
    """
    following = F.lead("modification_time").over(Window.partitionBy("path").orderBy("modification_time"))
    earlier = F.lag("modification_time").over(Window.partitionBy("path").orderBy("modification_time"))
    versions = versions.select("feed", "path", "modification_time", following.alias("next"), earlier.alias("last"))
    content = ["path", "modification_time", "source_row_hash", "raw_row_variant"]
    copies = rows.groupBy(*content).agg(F.count("*").alias("n")).join(versions, ["path", "modification_time"])
    sides = copies.select("feed", "path", "source_row_hash", "raw_row_variant", F.explode(F.array(
        F.struct(F.when(F.col("last").isNotNull(), F.col("modification_time")).alias("corrected_at"),
                 F.lit(0).cast("bigint").alias("before"), F.col("n").alias("after")),
        F.struct(F.col("next").alias("corrected_at"), F.col("n").alias("before"), F.lit(0).cast("bigint").alias("after"))
    )).alias("side")).select("*", "side.*").where("corrected_at is not null")
    return (sides.groupBy("feed", "path", "corrected_at", "source_row_hash", "raw_row_variant")
            .agg(F.sum("before").alias("copies_before"), F.sum("after").alias("copies_after"))
            .where("copies_before <> copies_after"))
