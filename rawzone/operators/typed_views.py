"""Typed views over bronze payloads.

Bronze stores text; analysts want columns.  Each view reads named payload keys
(matched ignoring case; a missing key is null) and types them with the lenient
rules of :mod:`rawzone.functions.typed`, so a bad value becomes null instead of
failing the query.  The payload is parsed once per row; everything stays in the
JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rawzone.functions.typed import field_ci, payload_entries, to_date, to_decimal, to_int

# (output column, payload key, type) per view.  Types: text, date, date_or_midnight,
# int, or decimal(p,s).
POLICY_FIELDS = [
    ("carrier_policy_id", "CarrierPolicyID", "text"),
    ("agency_code", "AgencyCode", "text"),
    ("insured_name", "InsuredName", "text"),
    ("line_of_business", "LineOfBusiness", "text"),
    ("policy_status", "PolicyStatus", "text"),
    ("effective_date", "EffectiveDate", "date"),
    ("expiration_date", "ExpirationDate", "date"),
    ("written_premium", "WrittenPremium", "decimal(14,2)"),
    ("term_months", "TermMonths", "int"),
    ("extract_month", "ExtractMonth", "text"),
]

COMMISSION_FIELDS = [
    ("agency_id", "agency_id", "text"),
    ("policy_id", "policy_id", "text"),
    ("premium", "premium", "decimal(14,2)"),
    ("commission_rate", "commission_rate", "decimal(9,4)"),
    ("commission_amount", "commission_amount", "decimal(14,2)"),
    ("pay_period", "pay_period", "text"),
    ("txn_type", "txn_type", "text"),
    ("statement_date", "statement_date", "date"),
]

CLAIM_FIELDS = [
    ("claim_id", "claim_id", "text"),
    ("policy_id", "policy_id", "text"),
    ("paid_amount", "paid_amount", "decimal(14,2)"),
    ("reserved_amount", "reserved_amount", "decimal(14,2)"),
    ("injury_type", "injury_type", "text"),
    ("loss_date", "loss_date", "date"),
    ("status", "status", "text"),
]

ENDORSEMENT_FIELDS = [
    ("endorsement_id", "endorsement_id", "text"),
    ("policy_id", "policy_id", "text"),
    ("endorsement_type", "endorsement_type", "text"),
    ("effective_date", "effective_date", "date"),
    ("processed_on", "processed_on", "date"),
    ("premium_change", "premium_change", "decimal(14,2)"),
    ("new_total_premium", "new_total_premium", "decimal(14,2)"),
    ("class_code", "class_code", "text"),
]

BORDEREAU_FIELDS = [
    ("policy_no", "Policy No", "text"),
    ("class_code", "Class Code", "text"),
    ("payroll", "Payroll", "decimal(18,2)"),
    ("experience_mod", "Experience Mod", "decimal(9,4)"),
    ("schedule_credit", "Schedule Credit", "decimal(9,4)"),
    ("net_premium", "Net Premium", "decimal(14,2)"),
    ("report_month", "Report Month", "date_or_midnight"),
]

PERIOD_FIELDS = [
    ("period", "period", "text"),
    ("agency_id", "agency_id", "text"),
    ("agency_name", "agency_name", "text"),
    ("written_premium", "written_premium", "decimal(16,2)"),
    ("policy_count", "policy_count", "int"),
    ("as_of_date", "as_of_date", "date"),
]


def typed_column(raw: Column, kind: str) -> Column:
    if kind == "text":
        return raw
    if kind == "date":
        return to_date(raw)
    if kind == "date_or_midnight":
        return to_date(raw, allow_midnight_time=True)
    if kind == "int":
        return to_int(raw)
    if kind.startswith("decimal("):
        p, s = kind[len("decimal("):-1].split(",")
        return to_decimal(raw, int(p), int(s))
    raise ValueError(kind)


def typed_view(rows: DataFrame, fields, keep=("ingestion_id", "file_path"), extra=()) -> DataFrame:
    """Project payload keys to typed columns; ``keep``/``extra`` columns are carried."""
    parsed = rows.select(*keep, *extra, payload_entries(F.col("raw_row_variant")).alias("_kv"))
    cols = [typed_column(field_ci(F.col("_kv"), key), kind).alias(name) for name, key, kind in fields]
    return parsed.select(*cols, *keep, *extra)


def policy_view(rows: DataFrame, extra=()) -> DataFrame:
    return typed_view(rows, POLICY_FIELDS, extra=extra)


def commission_view(rows: DataFrame, extra=()) -> DataFrame:
    return typed_view(rows, COMMISSION_FIELDS, extra=extra)


def claims_view(rows: DataFrame, extra=()) -> DataFrame:
    return typed_view(rows, CLAIM_FIELDS, extra=extra)


def endorsement_view(rows: DataFrame, extra=()) -> DataFrame:
    return typed_view(rows, ENDORSEMENT_FIELDS, extra=extra)


def bordereau_view(rows: DataFrame, extra=()) -> DataFrame:
    return typed_view(rows, BORDEREAU_FIELDS, extra=extra)


def period_view(rows: DataFrame, extra=()) -> DataFrame:
    return typed_view(rows, PERIOD_FIELDS, extra=extra)
