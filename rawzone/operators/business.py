"""Business checks and histories built on typed bronze rows.

Inputs are feed rows (the envelope plus ``path``, ``modification_time`` and the
row-order columns ``split_start``/``row_seq``) and, where the job spans both,
archived bronze rows.  Orderings that the jobs promise ("latest file", "lines
in file order") are expressed as sort keys, and per-key picks use
``max_by``/``min_by`` aggregates where possible so Spark combines map-side
before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rawzone.functions.paths import feed_folder
from rawzone.functions.typed import agency_number
from rawzone.operators.typed_views import COMMISSION_FIELDS, claims_view, commission_view, endorsement_view, policy_view

ROW_ORDER = ["modification_time", "path", "split_start", "row_seq"]


def archive_rows(archive: DataFrame, folder: str) -> DataFrame:
    """Archived rows of one feed folder."""
    return archive.where(feed_folder(F.col("file_path")) == folder)


def commission_amount_check(typed: DataFrame) -> DataFrame:
    """Lines whose commission differs from premium x rate (rounded half up) by over a cent.

    Where ``expected`` or ``difference`` is too large for ``decimal(14,2)`` it is null.
    """
    base = typed.where(F.col("premium").isNotNull() & F.col("commission_rate").isNotNull()
                       & F.col("commission_amount").isNotNull())
    expected = F.round(F.col("premium") * F.col("commission_rate"), 2)
    out = base.withColumn("expected", expected).withColumn("difference", F.col("commission_amount") - F.col("expected"))
    return (out.where(F.abs(F.col("difference")) > F.lit(0.01).cast("decimal(3,2)"))
            .withColumns({c: F.col(c).try_cast("decimal(14,2)") for c in ("expected", "difference")})
            .select("file_path", "ingestion_id", "agency_id", "policy_id", "premium", "commission_rate",
                    "commission_amount", "expected", "difference"))


def commission_lines(landing_rows: DataFrame, archive: DataFrame) -> DataFrame:
    """Typed commission lines from the landing feed and the archive, repeats kept."""
    cols = [c[0] for c in COMMISSION_FIELDS]
    return (commission_view(landing_rows).select(*cols)
            .unionByName(commission_view(archive_rows(archive, "commission_statements")).select(*cols)))


def agency_premium_rollup(lines: DataFrame) -> DataFrame:
    """Premium and commission per agency (``00042`` = ``42``) and pay period."""
    return (lines.withColumn("agency", agency_number(F.col("agency_id")))
            .groupBy("agency", "pay_period")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.sum("premium").cast("decimal(24,2)").alias("premium"),
                 F.sum("commission_amount").cast("decimal(24,2)").alias("commission"),
                 F.count_if(F.col("premium").isNull() | F.col("commission_amount").isNull()).alias("unparsed")))


def top_agencies(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Agencies holding at least ``min_share`` of the lines that name an agency.

    Counting per agency is a partial aggregate (a few bytes per agency per
    task), so it stays cheap however many lines there are; the counts it
    reports are exact.
    """
    counts = (lines.withColumn("agency", agency_number(F.col("agency_id")))
              .where(F.col("agency").isNotNull())
              .groupBy("agency").agg(F.count(F.lit(1)).alias("est_lines")))
    n = counts.agg(F.sum("est_lines")).first()[0] or 0
    return counts.where(F.col("est_lines") >= F.lit(n * min_share))


def policy_rows(landing_rows: DataFrame, archive: DataFrame) -> DataFrame:
    """Typed policy rows with an ordering key: archive before landing, then file time."""
    landing = policy_view(landing_rows, extra=["source_row_hash", "modification_time", "path"]).select(
        "*", F.lit(1).alias("origin_rank"), F.col("modification_time").alias("file_time"))
    arch = policy_view(archive_rows(archive, "policy_extracts"), extra=["source_row_hash", "extracted_at"]).select(
        "*", F.lit(0).alias("origin_rank"), F.col("extracted_at").alias("file_time"))
    cols = ["carrier_policy_id", "extract_month", "agency_code", "line_of_business", "policy_status", "effective_date",
            "expiration_date", "written_premium", "file_path", "source_row_hash", "origin_rank", "file_time"]
    return landing.select(*cols).unionByName(arch.select(*cols))


def latest_policy_version(policies: DataFrame) -> DataFrame:
    """Each policy's most recent extract row (month, then newest file, then smallest hash)."""
    w = Window.partitionBy("carrier_policy_id").orderBy(
        F.col("extract_month").desc_nulls_last(), F.col("origin_rank").desc(), F.col("file_time").desc(),
        F.col("source_row_hash").asc(), F.col("file_path").asc())
    # Rows without an id are counted out after the ranking: a filter on the id itself would move
    # below the parse of the payload, and parse every row once more.
    ids = F.count("carrier_policy_id").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (policies.withColumns({"_rn": F.row_number().over(w), "_ids": ids}).where("_rn = 1 AND _ids > 0")
            .select("carrier_policy_id", "extract_month", "agency_code", "policy_status", "effective_date",
                    "written_premium", "file_path"))


def policy_status_history(policies: DataFrame) -> DataFrame:
    """One interval per unbroken run of the same status within each policy."""
    rows = policies.where(F.col("carrier_policy_id").isNotNull() & F.col("extract_month").isNotNull())
    order = [F.col("extract_month"), F.col("origin_rank"), F.col("file_time"), F.col("source_row_hash"),
             F.col("file_path")]
    w = Window.partitionBy("carrier_policy_id").orderBy(*order)
    flagged = rows.withColumn(
        "_new", F.when(F.lag("policy_status").over(w).eqNullSafe(F.col("policy_status"))
                       & F.lag("carrier_policy_id").over(w).isNotNull(), 0).otherwise(1))
    runs = flagged.withColumn("seq", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    per_run = (runs.groupBy("carrier_policy_id", "seq")
               .agg(F.min_by(F.struct("policy_status", "extract_month"),
                             F.struct(*order)).alias("first"),
                    F.count(F.lit(1)).alias("rows")))
    wr = Window.partitionBy("carrier_policy_id").orderBy("seq")
    return per_run.select(
        "carrier_policy_id", "seq", F.col("first.policy_status").alias("policy_status"),
        F.col("first.extract_month").alias("valid_from"),
        F.lead(F.col("first.extract_month")).over(wr).alias("valid_to"), "rows")


def orphan_claims_from(landing_claims: DataFrame, landing_policies: DataFrame, archive: DataFrame) -> DataFrame:
    """Orphan claims over claims and policy rows loaded now or archived."""
    cols = ["claim_id", "policy_id"]
    claims = (claims_view(landing_claims).select(*cols)
              .unionByName(claims_view(archive_rows(archive, "claims")).select(*cols)))
    return orphan_claims(claims, policy_rows(landing_policies, archive).select("carrier_policy_id"))


def orphan_claims(claims: DataFrame, policy_ids: DataFrame) -> DataFrame:
    """Claims whose policy id (trimmed, case kept) is in no policy extract."""
    c = (claims.select(F.trim("claim_id").alias("claim_id"), F.trim("policy_id").alias("policy_id"))
         .where(F.col("claim_id").isNotNull() & F.col("policy_id").isNotNull()))
    known = policy_ids.select(F.trim("carrier_policy_id").alias("policy_id")).where("policy_id IS NOT NULL").distinct()
    return (c.join(known, "policy_id", "left_anti")
            .groupBy("claim_id", "policy_id").agg(F.count(F.lit(1)).alias("rows")))


def endorsement_history(rows: DataFrame) -> DataFrame:
    """Endorsements per policy in effective-date order with a running premium change.

    ``rows`` are endorsement feed rows; a repeated endorsement keeps its row
    from the latest file (modification time, then path).
    """
    typed = endorsement_view(rows, extra=ROW_ORDER)
    latest = (typed.where(F.col("endorsement_id").isNotNull())
              .groupBy("endorsement_id")
              .agg(F.max_by(F.struct("policy_id", "effective_date", "premium_change"),
                            F.struct("modification_time", "path", "split_start", "row_seq")).alias("r"))
              .select("endorsement_id", "r.*"))
    w = Window.partitionBy("policy_id").orderBy(F.col("effective_date").asc_nulls_last(), "endorsement_id")
    return latest.select(
        "policy_id", "endorsement_id", F.row_number().over(w).alias("seq"), "effective_date", "premium_change",
        F.sum(F.coalesce("premium_change", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0))
        .cast("decimal(24,2)").alias("running_change"))


def claim_development(feed_rows: DataFrame) -> DataFrame:
    """Per claim: versions, first/last file time, first/last/max paid, last status, reopened."""
    order = F.struct(*ROW_ORDER)
    rows = claims_view(feed_rows, extra=ROW_ORDER).where(F.col("claim_id").isNotNull())
    return (rows.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("modification_time").alias("first_seen"),
        F.max("modification_time").alias("last_seen"),
        F.min_by("paid_amount", order).alias("first_paid"),
        F.max_by("paid_amount", order).alias("last_paid"),
        F.max("paid_amount").alias("max_paid"),
        F.max_by("status", order).alias("last_status"),
        F.max(F.upper(F.trim("status")) == "REOPENED").alias("reopened"),
    ).select("claim_id", "versions", "first_seen", "last_seen", "first_paid", "last_paid", "max_paid",
             "last_status", F.coalesce("reopened", F.lit(False)).alias("reopened")))


def period_rollforward(typed: DataFrame) -> DataFrame:
    """MTD <= YTD <= TTM premium per agency and as-of date."""
    rows = (typed.withColumn("agency", agency_number(F.col("agency_id")))
            .where(F.col("agency").isNotNull() & F.col("as_of_date").isNotNull()
                   & F.col("written_premium").isNotNull())
            .withColumn("p", F.upper(F.trim("period"))))

    def total(code):
        return F.sum(F.when(F.col("p") == code, F.col("written_premium"))).cast("decimal(24,2)").alias(code.lower())

    agg = rows.groupBy("agency", "as_of_date").agg(total("MTD"), total("YTD"), total("TTM"))
    all_there = F.col("mtd").isNotNull() & F.col("ytd").isNotNull() & F.col("ttm").isNotNull()
    return agg.withColumn("ordered", F.when(all_there, (F.col("mtd") <= F.col("ytd")) & (F.col("ytd") <= F.col("ttm"))))


CLAIM_TEXT_KEYS = ["policy_id", "status", "paid_amount", "reserved_amount", "injury_type", "loss_date"]


def claims_current(rows: DataFrame) -> DataFrame:
    """Latest reported version of each claim, values as the payload's text.

    ``rows`` are claims feed rows (``raw_row_variant``, ``path``,
    ``modification_time``, row order).  Keys are matched exactly; a later
    version replaces the whole row.
    """
    m = F.from_json("raw_row_variant", "map<string,string>")
    parsed = rows.select(m.alias("m"), *ROW_ORDER)
    versions = parsed.select(F.col("m")["claim_id"].alias("claim_id"),
                             *[F.col("m")[k].alias(k) for k in CLAIM_TEXT_KEYS],
                             F.col("path").alias("source_path"), F.col("modification_time").alias("updated_at"),
                             *ROW_ORDER).where(F.col("claim_id").isNotNull())
    return (versions.groupBy("claim_id")
            .agg(F.max_by(F.struct(*CLAIM_TEXT_KEYS, "source_path", "updated_at"), F.struct(*ROW_ORDER)).alias("r"))
            .select("claim_id", "r.*"))


def agency_code_mismatches(policies: DataFrame, lines: DataFrame) -> DataFrame:
    """Policies whose agency in the policy extracts differs from the agency on their commission lines.

    ``policies`` carry ``carrier_policy_id`` and ``agency_code``; ``lines``
    carry ``policy_id`` and ``agency_id``.  Codes compare as numbers
    (``00042`` = ``42``); ids compare as trimmed text.  One row per policy
    that appears on both sides with differing agency sets.  Both sides are
    reduced to one row per (policy, agency) before the join.
    """
    pol = (policies.select(F.trim("carrier_policy_id").alias("policy_id"), agency_number(F.col("agency_code")).alias("agency"))
           .where(F.col("policy_id").isNotNull() & F.col("agency").isNotNull())
           .groupBy("policy_id").agg(F.array_sort(F.collect_set("agency")).alias("policy_agencies")))
    com = (lines.select(F.trim("policy_id").alias("policy_id"), agency_number(F.col("agency_id")).alias("agency"))
           .where(F.col("policy_id").isNotNull() & F.col("agency").isNotNull())
           .groupBy("policy_id", "agency").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("policy_id").agg(F.array_sort(F.collect_list("agency")).alias("commission_agencies"),
                                     F.sum("n").alias("commission_lines")))
    return (pol.join(com, "policy_id")
            .where(F.col("policy_agencies") != F.col("commission_agencies"))
            .select("policy_id", "policy_agencies", "commission_agencies", "commission_lines"))
