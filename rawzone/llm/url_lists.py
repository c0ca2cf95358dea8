"""Judging web captures by the URL lists that were in force when they were fetched.

List entries are dated: a domain is put on a list or taken off it.  Entries become
validity intervals, and every capture meets the entries of its host and parent
domains that were active at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``domain, verdict, since, until`` from dated ``entries`` (domain, verdict, changed_at).

    ``verdict`` is ``block``, ``allow`` or null (taken off); each holds until the
    domain's next entry.  Of entries with one domain and time the alphabetically last
    verdict counts (``block``).  Entries without domain or time are ignored.
    """
    dated = (entries.select(F.lower("domain").alias("domain"), "verdict", F.col("changed_at").cast("timestamp"))
             .where("domain is not null and changed_at is not null")
             .groupBy("domain", "changed_at").agg(F.max("verdict").alias("verdict")))
    later = F.lead("changed_at").over(Window.partitionBy("domain").orderBy("changed_at"))
    return (dated.select("domain", "verdict", F.col("changed_at").alias("since"), later.alias("until"))
            .where("verdict is not null"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (page_id, url, fetched_at) with ``host``, ``matched_domain``, ``verdict`` and ``blocked``.

    The longest listed domain decides; without one, or without a host or fetch time,
    ``verdict`` is null and ``blocked`` false.  Every input row gives one output row.
    Captures are reduced to distinct hosts and times before the join, so a host with
    a large share of all captures weighs no more than any other.
    """
    host = F.lower(F.regexp_extract("url", r"^(?i:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:@]+)", 1))
    rows = captures.select("page_id", "url", F.col("fetched_at").cast("timestamp").alias("fetched_at"),
                           F.coalesce(host, F.lit("")).alias("host"))
    times = rows.select("host", "fetched_at").where("host <> '' and fetched_at is not null").distinct()
    parts = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(parts)),
                          lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    rules = validity_intervals(entries)
    best = (times.select("host", "fetched_at", F.explode(parents).alias("domain")).join(rules, "domain")
            .where("fetched_at >= since and (until is null or fetched_at < until)")
            .groupBy("host", "fetched_at")
            .agg(F.max(F.struct(F.length("domain").alias("length"), "domain", "verdict")).alias("best")))
    return rows.join(best, ["host", "fetched_at"], "left").select(
        "page_id", "url", "host", "fetched_at", F.col("best.domain").alias("matched_domain"),
        F.col("best.verdict").alias("verdict"), F.coalesce(F.col("best.verdict") == "block", F.lit(False)).alias("blocked"))
