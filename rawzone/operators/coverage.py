"""Policy terms: which days they cover, what they earn, and whether they were renewed.

A term is a distinct policy id, effective date and expiration date over all extract rows,
so a policy reported every month has one.  It covers its effective date up to the day
before its expiration date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rawzone.functions.typed import agency_number

MONTH = r"^\d{4}-(0[1-9]|1[0-2])$"


def newest() -> Column:
    """Sort key of policy rows (see ``business.policy_rows``): landing before archive, latest file, smallest hash."""
    return F.struct(-F.col("origin_rank"), -F.unix_micros("file_time"), "source_row_hash")


def policy_terms(policies: DataFrame) -> DataFrame:
    """One row per term with its values in the newest extract row; ``policies`` as ``business.policy_rows`` gives them."""
    rows = policies.where("carrier_policy_id is not null and expiration_date > effective_date")
    values = F.struct("agency_code", "line_of_business", "written_premium")
    return (rows.groupBy(F.col("carrier_policy_id").alias("policy_id"), "effective_date", "expiration_date")
            .agg(F.min_by(values, newest()).alias("of")).select("policy_id", "effective_date", "expiration_date", "of.*"))


def coverage_around(dates: DataFrame, terms: DataFrame) -> DataFrame:
    """``dates`` (``policy_id``, ``day`` and other columns) with the terms before and after each day.

    ``covered_until`` is the latest expiration of the terms that began by then, so the day is
    covered if it comes before; ``next_start`` is the first later effective date; ``terms`` is
    the number of the policy's terms.  Terms and days are put in one order per policy instead
    of being joined, so the work stays in line with their number.
    """
    others = [c for c in dates.columns if c not in ("policy_id", "day")]
    points = dates.select("policy_id", "day", F.struct(*others).alias("of"), F.lit(True).alias("is_day")).unionByName(
        terms.select("policy_id", F.col("effective_date").alias("day"), "expiration_date", F.lit(False).alias("is_day")),
        allowMissingColumns=True)
    policy = Window.partitionBy("policy_id")
    order = policy.orderBy("day", "is_day")  # a term covers its first day
    start = F.when(~F.col("is_day"), F.col("day"))
    return (points.withColumns({
        "covered_until": F.max("expiration_date").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "next_start": F.min(start).over(order.rowsBetween(0, Window.unboundedFollowing)),
        "terms": F.count(start).over(policy)})
        .where("is_day").select("policy_id", "day", "of.*", "covered_until", "next_start", "terms"))


def claims_outside_coverage(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """Claims whose loss date falls in no term of their policy, and how far from the nearest one.

    ``claims`` has one row per claim with ``claim_id``, ``policy_id`` and ``loss_date``.
    Claims of policies without terms, or without a loss date, are left out.
    """
    losses = claims.where("policy_id is not null and loss_date is not null").select(
        "policy_id", F.col("loss_date").alias("day"), "claim_id")
    around = coverage_around(losses, policy_terms(policies))
    days = F.least(F.date_diff("day", "covered_until") + 1, F.date_diff("next_start", "day"))
    return (around.where("terms > 0 and (covered_until is null or covered_until <= day)")
            .select("claim_id", "policy_id", F.col("day").alias("loss_date"), "terms", days.alias("days_outside")))


def earned_premium(policies: DataFrame) -> DataFrame:
    """Written premium spread evenly over the days of each term, per line of business and month."""
    line = F.upper(F.trim("line_of_business"))
    terms = policy_terms(policies).withColumn("line_of_business", F.when(line != "", line))
    month = F.explode(F.expr("sequence(trunc(effective_date, 'MM'), trunc(date_sub(expiration_date, 1), 'MM'), "
                             "interval 1 month)"))
    days = F.date_diff(F.least("expiration_date", F.add_months("first_day", 1)), F.greatest("effective_date", "first_day"))
    share = F.coalesce("written_premium", F.lit(0)).cast("double") * days / F.date_diff("expiration_date", "effective_date")
    return (terms.withColumn("first_day", month)
            .groupBy("line_of_business", F.date_format("first_day", "yyyy-MM").alias("month"))
            .agg(F.count("*").alias("terms"), F.sum(share).alias("earned_premium")))


def renewal_retention(policies: DataFrame) -> DataFrame:
    """Terms that expired by the end of the newest extract month, and those renewed, per agency and month.

    A term is renewed if another one of its policy covers the day on which it expires.
    """
    terms = policy_terms(policies)
    month = F.trim("extract_month")
    reported = policies.where(month.rlike(MONTH)).agg(F.last_day(F.to_date(F.concat(F.max(month), F.lit("-01")))).alias("until"))
    due = terms.join(F.broadcast(reported), F.col("expiration_date") <= F.col("until"))
    ends = due.select("policy_id", F.col("expiration_date").alias("day"), agency_number(F.col("agency_code")).alias("agency"),
                      F.coalesce("written_premium", F.lit(0)).alias("premium"))
    renewed = F.col("covered_until") > F.col("day")
    return (coverage_around(ends, terms)
            .groupBy("agency", F.date_format("day", "yyyy-MM").alias("month"))
            .agg(F.count("*").alias("expiring"), F.count_if(renewed).alias("renewed"),
                 F.sum("premium").cast("decimal(24,2)").alias("expiring_premium"),
                 F.sum(F.when(renewed, F.col("premium")).otherwise(0)).cast("decimal(24,2)").alias("renewed_premium"))
            .withColumn("retention", F.col("renewed") / F.col("expiring")))
