"""Feeds as data.

A feed is one landing folder, one file format and one bronze table.  Specs come
from a ``feed_config`` table (one row per feed) so adding a sender is a config
change, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FeedSpec:
    feed: str
    domain: str
    landing_folder: str          # e.g. /landing/core_carriers/claims, below the landing root
    file_format: str             # csv, json, workbook, or mixed (csv + workbook by extension)
    header_rule: str | None      # workbooks: "null" or "falsy"
    payload_dialect: str         # compact or spaced
    target_table: str            # database.table

    @property
    def folder_name(self) -> str:
        return self.landing_folder.rstrip("/").rsplit("/", 1)[-1]

    @property
    def database(self) -> str:
        return self.target_table.split(".", 1)[0]

    @property
    def table(self) -> str:
        return self.target_table.split(".", 1)[1]

    @property
    def is_workbook(self) -> bool:
        return self.file_format == "workbook"

    @property
    def is_text(self) -> bool:
        return self.file_format in ("csv", "json")


def specs_from_config(config: DataFrame) -> list[FeedSpec]:
    """Feed specs from a ``feed_config`` DataFrame (a handful of rows)."""
    out = []
    for r in config.orderBy("feed").collect():
        out.append(FeedSpec(
            feed=r["feed"], domain=r["domain"], landing_folder=r["landing_folder"],
            file_format=r["file_format"], header_rule=r["header_rule"],
            payload_dialect=r["payload_dialect"], target_table=r["target_table"],
        ))
    return out


def load_feed_config(spark: SparkSession, path: str) -> list[FeedSpec]:
    return specs_from_config(spark.read.parquet(path))


def spec_by_name(specs: list[FeedSpec], feed: str) -> FeedSpec:
    for s in specs:
        if s.feed == feed:
            return s
    raise KeyError(feed)


def spec_by_folder(specs: list[FeedSpec], folder: str) -> FeedSpec:
    for s in specs:
        if s.folder_name == folder:
            return s
    raise KeyError(folder)


def with_format(spec: FeedSpec, file_format: str, dialect: str | None = None,
                header_rule: str | None = None) -> FeedSpec:
    """A copy of ``spec`` read another way (e.g. a mixed CSV + workbook folder)."""
    return FeedSpec(spec.feed, spec.domain, spec.landing_folder, file_format,
                    header_rule if header_rule is not None else spec.header_rule,
                    dialect or spec.payload_dialect, spec.target_table)
