"""Written premium in policy extracts against what commission statements and bordereaux report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawzone.operators.business import archive_rows
from rawzone.operators.coverage import MONTH, newest
from rawzone.operators.typed_views import bordereau_view, commission_view


def _reported(view, rows: DataFrame, archive: DataFrame, folder: str) -> DataFrame:
    """Typed rows of a feed, landed and archived, one for each different content."""
    typed = view(rows, extra=["source_row_hash"]).unionByName(view(archive_rows(archive, folder), extra=["source_row_hash"]))
    return typed.drop("ingestion_id", "file_path").distinct()


def premium_reconciliation(policies: DataFrame, commissions: DataFrame, bordereaux: DataFrame,
                           archive: DataFrame) -> DataFrame:
    """Premium per policy and month from three sources, and how far the others are from the extracts.

    ``policies`` as ``business.policy_rows`` gives them; ``commissions`` and ``bordereaux`` are
    feed rows, to which the archive's are added.  A row that was sent again, in whatever file,
    counts once.  The newest extract row decides the written premium.  All sources meet in
    one aggregation.
    """
    lines = _reported(commission_view, commissions, archive, "commission_statements")
    reports = _reported(bordereau_view, bordereaux, archive, "premium_bordereaux")
    sources = [
        policies.select(F.trim("carrier_policy_id").alias("policy_id"), F.trim("extract_month").alias("month"),
                        newest().alias("newest"), "written_premium"),
        lines.select(F.trim("policy_id").alias("policy_id"), F.trim("pay_period").alias("month"),
                     F.col("premium").alias("commission")),
        reports.select(F.trim("policy_no").alias("policy_id"), F.date_format("report_month", "yyyy-MM").alias("month"),
                       F.col("net_premium").alias("bordereau"))]
    rows = sources[0].unionByName(sources[1], allowMissingColumns=True).unionByName(sources[2], allowMissingColumns=True)
    merged = rows.where((F.col("policy_id") != "") & F.col("month").rlike(MONTH)).groupBy("policy_id", "month").agg(
        F.min_by("written_premium", "newest").alias("written_premium"),
        F.sum("commission").cast("decimal(24,2)").alias("commission_premium"),
        F.sum("bordereau").cast("decimal(24,2)").alias("bordereau_premium"))
    return merged.withColumns({
        f"{source}_gap": (F.col(f"{source}_premium") - F.col("written_premium")).cast("decimal(24,2)")
        for source in ("commission", "bordereau")})
