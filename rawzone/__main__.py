"""Command line: load every configured feed (or one domain) once.

    python -m rawzone --config /data/config/feed_config.parquet \\
        --landing-root /mnt/landing-root --table-root /mnt/bronze \\
        [--checkpoint-root /mnt/state/feeds] [--domain core_carriers] [--feed NAME ...]

Each feed drains its landing folder's new files into its bronze table and
stops (schedule the command to run incrementally).  Checkpoints default to the
session's ``spark.checkpoint.dir``.  Prints one line per feed: feed, table and
rows appended (or the error of a feed that failed).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rawzone.plans.domains import run_feeds
from rawzone.plans.feeds import load_feed_config
from rawzone.session import state_root


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rawzone", description="Load configured bronze feeds.")
    parser.add_argument("--config", required=True, help="feed_config table (Parquet)")
    parser.add_argument("--landing-root", required=True, help="folder holding /landing/<domain>/<feed folder>")
    parser.add_argument("--table-root", required=True, help="folder for bronze tables")
    parser.add_argument("--checkpoint-root", help="folder for stream checkpoints (default: spark.checkpoint.dir)")
    parser.add_argument("--domain", help="only feeds of this domain")
    parser.add_argument("--feed", action="append", help="only these feeds (repeatable)")
    parser.add_argument("--max-files-per-trigger", type=int, default=1000)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("rawzone-ingest").getOrCreate()
    specs = load_feed_config(spark, args.config)
    if args.domain:
        specs = [s for s in specs if s.domain == args.domain]
    if args.feed:
        specs = [s for s in specs if s.feed in set(args.feed)]
    checkpoints = args.checkpoint_root or f"{state_root(spark)}/feeds"
    report = run_feeds(spark, specs, args.landing_root, args.table_root, checkpoints,
                       max_files_per_trigger=args.max_files_per_trigger)
    failed = 0
    for r in report.orderBy("feed").collect():
        if r["error"]:
            failed += 1
            print(f"{r['feed']}\t{r['target_table']}\tFAILED\t{r['error']}")
        else:
            print(f"{r['feed']}\t{r['target_table']}\t{r['rows']}")
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
