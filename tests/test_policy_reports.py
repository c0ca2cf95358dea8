"""Reports on policy terms, premiums and claims against plain Python, on made-up rows."""

import datetime as dt
import json
import random
from collections import Counter
from decimal import Decimal

import pytest

from rawzone.functions.envelope import source_row_hash
from rawzone.operators.business import policy_rows
from rawzone.operators.corrections import file_correction_changes
from rawzone.operators.coverage import earned_premium, renewal_retention
from rawzone.operators.premium_check import premium_reconciliation

ROWS_DDL = ("raw_row_variant string, path string, modification_time timestamp, split_start bigint, row_seq bigint, "
            "ingestion_id bigint, file_path string")
ARCHIVE_DDL = "raw_row_variant string, file_path string, extracted_at timestamp, ingestion_id bigint"
START = dt.datetime(2023, 11, 20, tzinfo=dt.timezone.utc)
DAY = dt.timedelta(1)


def compact(payload):
    return json.dumps({k: v for k, v in sorted(payload.items()) if v is not None}, separators=(",", ":"))


def money(text):
    try:
        return Decimal(text).quantize(Decimal("0.01")) if text and "," not in text else None
    except ArithmeticError:
        return None


def day(text):
    try:
        return dt.date.fromisoformat(text) if text else None
    except ValueError:
        return None


def a_day(rng, first=0, last=700):
    return str((START + DAY * rng.randrange(first, last)).date())


def policy(rng):
    start = START + DAY * 30 * rng.randrange(-10, 12)
    return {"CarrierPolicyID": rng.choice(["P1", "P2", "P3", "P4", " P4", "p4", "P5", None]), "ExtractMonth": f"2024-0{rng.randrange(1, 7)}",
            "EffectiveDate": rng.choice([str(start.date())] * 6 + ["03/01/2024", None]),
            "ExpirationDate": str((start + DAY * rng.choice([0, 30, 60, 61, 365])).date()),
            "WrittenPremium": rng.choice(["100.00", "73.31", "-5", "1,250.00", None]),
            "AgencyCode": rng.choice(["0042", "42", "7", "x", None]), "LineOfBusiness": rng.choice(["wc", " WC ", "auto", "", None])}


def claim(rng):
    return {"claim_id": rng.choice([f"C{k}" for k in range(25)] + [None]), "policy_id": rng.choice(["P1", "P2", "P4", "P5", "P9", None]),
            "paid_amount": rng.choice(["10.50", "7", "N/A", None]), "reserved_amount": rng.choice(["100", "0", None]),
            "loss_date": rng.choice([a_day(rng, -300)] * 5 + ["soon", None])}


def agency(code):
    return int(code) if code and code.strip().isdigit() else None


def test_file_correction_changes(spark):
    at = [START + DAY * k for k in range(4)]
    contents = {"/a": ["xxy", "xyz", "zyx", ""], "/b": ["q", "q"], "/c": ["", "n"]}
    versions = [("f", p, at[k]) for p, files in contents.items() for k in range(len(files))]
    rows = [(p, at[k], "h" + r, r) for p, files in contents.items() for k, text in enumerate(files) for r in text]
    expected = []
    for p, files in contents.items():
        for k in range(1, len(files)):
            old, new = Counter(files[k - 1]), Counter(files[k])
            expected += [("f", p, at[k].astimezone().replace(tzinfo=None), "h" + r, r, old[r], new[r]) for r in old | new if old[r] != new[r]]
    got = file_correction_changes(
        spark.createDataFrame(versions, "feed string, path string, modification_time timestamp"),
        spark.createDataFrame(rows, "path string, modification_time timestamp, source_row_hash string, raw_row_variant string"))
    assert sorted(map(tuple, got.collect())) == sorted(expected) and len(expected) == 6
