"""Running several feeds together: a domain, or every configured feed.

Each feed keeps its own checkpoint and table, and no feed reads another's
output, so feeds are independent; one failing is reported and the others go
on.  The report says how many rows each feed appended in this run (0 when its
folder had nothing new).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from rawzone.plans.feeds import FeedSpec
from rawzone.streaming.feed_tables import compact_table
from rawzone.streaming.ingest import ingest_feed

REPORT_SCHEMA = "feed string, domain string, target_table string, rows bigint, error string"


def checkpoint_of(checkpoint_root: str, spec: FeedSpec) -> str:
    return f"{checkpoint_root.rstrip('/')}/{spec.domain}/{spec.feed}"


def side_by_side(specs: list[FeedSpec], run, parallel: int = 8) -> list:
    """``run(spec)`` of every feed, up to ``parallel`` at once, in the order of ``specs``."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(specs)))) as pool:
        return list(pool.map(run, specs))


def run_feeds(spark: SparkSession, specs: list[FeedSpec], landing_root: str, table_root: str,
              checkpoint_root: str, parallel: int = 8, **ingest_options) -> DataFrame:
    """Load each feed's new files into its table; one report row per feed.

    Up to ``parallel`` feeds run at once (each is its own streaming query), so
    small feeds do not leave the cluster idle while a large one runs.
    """
    for db in sorted({s.database for s in specs}):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")

    def run(spec: FeedSpec):
        try:
            res = ingest_feed(spark, spec, landing_root, table_root, checkpoint_of(checkpoint_root, spec),
                              **ingest_options)
            return (spec.feed, spec.domain, spec.target_table, res.rows, None)
        except Exception as exc:  # a failing feed must not stop the others
            return (spec.feed, spec.domain, spec.target_table, None, f"{type(exc).__name__}: {exc}"[:1000])

    return spark.createDataFrame(side_by_side(specs, run, parallel), REPORT_SCHEMA)


def run_domain(spark: SparkSession, specs: list[FeedSpec], domain: str, landing_root: str, table_root: str,
               checkpoint_root: str, **ingest_options) -> DataFrame:
    return run_feeds(spark, [s for s in specs if s.domain == domain], landing_root, table_root, checkpoint_root,
                     **ingest_options)


def compact_feeds(spark: SparkSession, specs: list[FeedSpec], table_root: str, parallel: int = 8) -> list[str]:
    """Merge the small files that loads left in each feed's table; the tables that had any.

    Run it after :func:`run_feeds`, on the same feeds.
    """
    merged = side_by_side(specs, lambda spec: compact_table(spark, spec, table_root), parallel)
    return [spec.target_table for spec, had_new in zip(specs, merged) if had_new]
