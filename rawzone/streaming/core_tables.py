"""Current, typed tables of the core-carrier feeds, kept up to date by each load.

A load writes only its own records, the best row of each, to a folder of its own.
Readers take the best row over all loads, and since "best" is a maximum, the result
doesn't depend on how the rows were spread over loads, or on a load that ran twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rawzone.functions.typed import field_ci, payload_entries
from rawzone.operators.business import archive_rows
from rawzone.operators.typed_views import (BORDEREAU_FIELDS, CLAIM_FIELDS, COMMISSION_FIELDS, ENDORSEMENT_FIELDS,
                                           POLICY_FIELDS, typed_column)
from rawzone.streaming.stored import read_if_written

LANDED_ORDER = {"path": "string", "split_start": "bigint", "row_seq": "bigint"}


@dataclass(frozen=True)
class CoreTable:
    """A feed's typed fields, and what makes rows versions of one record.

    Without ``record_id`` each distinct content is a record.  Later ``first_by`` values go before
    newer files; ``in_file_order`` lets the last line of the last file win, not the smallest hash.
    """
    fields: list
    record_id: str | None = None
    first_by: str | None = None
    in_file_order: bool = False


CORE_TABLES = {
    "policy_extracts": CoreTable(POLICY_FIELDS, "carrier_policy_id", first_by="extract_month"),
    "claims": CoreTable(CLAIM_FIELDS, "claim_id", in_file_order=True),
    "endorsements": CoreTable(ENDORSEMENT_FIELDS, "endorsement_id"),
    "commission_statements": CoreTable(COMMISSION_FIELDS),
    "premium_bordereaux": CoreTable(BORDEREAU_FIELDS),
}


def _smallest_first(digest: Column) -> Column:
    """A text that is greatest for the smallest hexadecimal digest."""
    return F.translate(digest, "0123456789abcdef", "fedcba9876543210")


def typed_records(rows: DataFrame, table: CoreTable, landed: bool) -> DataFrame:
    """Typed rows with ``record_id``, ``unreadable`` and ``version``, the greatest of which is current.

    ``rows`` are loaded rows with their file's ``modification_time`` and order, or archived ones.
    ``unreadable`` names the typed columns that are null although the payload has text for them.
    """
    time = "modification_time" if landed else "extracted_at"
    order = [(F.col(c) if landed and table.in_file_order else F.lit(None)).cast(t).alias(c) for c, t in LANDED_ORDER.items()]
    names = [name for name, _, _ in table.fields]
    parsed = rows.select("source_row_hash", F.col(time).alias("_time"), F.struct(*order).alias("_order"),
                         payload_entries(F.col("raw_row_variant")).alias("_kv"))
    texts = parsed.select("source_row_hash", "_time", "_order",
                          *[field_ci(F.col("_kv"), key).alias(f"_{name}") for name, key, _ in table.fields])
    typed = texts.select("*", *[typed_column(F.col(f"_{name}"), kind).alias(name) for name, _, kind in table.fields])
    unreadable = F.array_sort(F.array_compact(F.array(*[
        F.when(F.col(name).isNull() & F.col(f"_{name}").rlike(r"\S"), F.lit(name)) for name in names])))
    version = F.struct((F.col(table.first_by) if table.first_by else F.lit(None).cast("string")).alias("first_by"),
                       F.lit(landed).alias("landed"), F.col("_time").alias("time"), F.col("_order").alias("place"),
                       _smallest_first(F.col("source_row_hash")).alias("content"))
    record_id = F.col(table.record_id) if table.record_id else F.lit(None).cast("string")
    return typed.select(record_id.alias("record_id"), "source_row_hash", *names,
                        unreadable.alias("unreadable"), version.alias("version"))


def current_records(records: DataFrame, table: CoreTable) -> DataFrame:
    """The row with the greatest ``version`` of each record; rows that lack their table's id are none.

    Rows without an id are counted out after the grouping: a filter on the id itself would move
    below the parse of the payload, and parse every row once more.
    """
    key = "record_id" if table.record_id else "source_row_hash"
    best = records.groupBy(F.col(key).alias("_key")).agg(F.max_by(F.struct(*records.columns), "version").alias("of"),
                                                         F.count("record_id").alias("_ids"))
    return (best.where("_ids > 0") if table.record_id else best).select("of.*")


class CoreTables:
    """The core feeds' typed tables under one folder."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def refresh(self, load: int, landed: DataFrame, archive: DataFrame | None = None) -> None:
        """Add a load's rows: ``landed`` feed rows with ``feed`` (folder name), and archived ones if any.

        A load that is repeated under its number replaces itself.
        """
        for feed, table in CORE_TABLES.items():
            records = typed_records(landed.where(F.col("feed") == feed), table, landed=True)
            if archive is not None:
                records = records.union(typed_records(archive_rows(archive, feed), table, landed=False))
            current_records(records, table).write.mode("overwrite").parquet(f"{self.location}/{feed}/load={load}")

    def table(self, feed: str, *columns: str) -> DataFrame:
        """The current records of one feed; of ``columns`` only, if given, which then are all that is read and shuffled."""
        written = read_if_written(self.spark, f"{self.location}/{feed}").drop("load")
        if columns:
            written = written.select(*dict.fromkeys(["record_id", "source_row_hash", *columns, "version"]))
        current = current_records(written, CORE_TABLES[feed])
        return current.select(*columns) if columns else current

    def records(self) -> DataFrame:
        """``feed, record_id, source_row_hash, unreadable`` of every current record."""
        parts = [self.table(feed, "record_id", "source_row_hash", "unreadable").select(F.lit(feed).alias("feed"), "*")
                 for feed in CORE_TABLES]
        out = parts[0]
        for part in parts[1:]:
            out = out.union(part)
        return out
