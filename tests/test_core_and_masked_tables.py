import datetime as dt
import glob
import hashlib
import json
import time

from pyspark.sql import functions as F

from rawzone.functions.envelope import source_row_hash
from rawzone.operators.masking import mask_payload

# All names, ids and amounts here are made up for the tests.
ROWS = ("feed string, raw_row_variant string, modification_time timestamp, path string, split_start long, row_seq long, "
        "file_path string, extracted_at timestamp, ingestion_id long, source_row_hash string")
SECRET = "made-up"


def _hidden(value):
    return hashlib.sha256((SECRET + value).encode()).hexdigest()


def test_masking_a_row_of_many_fields_takes_time_by_its_width(spark):
    payload = json.dumps({f"k{i}": f"v{i}" for i in range(2000)})
    one = spark.createDataFrame([(payload,), (None,)], "p string").select(mask_payload(F.col("p"), SECRET).alias("p"))
    began = time.monotonic()
    assert [r["p"] for r in one.collect()] == [json.dumps({f"k{i}": _hidden(f"v{i}") for i in range(2000)}), "{}"]
    assert time.monotonic() - began < 5


ENTRIES = [
    ("claims", {"claim_id": "C1", "paid_amount": "5"}, 2, 0), ("claims", {"claim_id": "C1", "paid_amount": "n/a"}, 2, 1),
    ("claims", {"claim_id": "C1", "paid_amount": "9"}, 1, 7), ("claims", {"paid_amount": "1"}, 3, 0), ("claims", "{}", 3, 1),
    ("policy_extracts", {"CarrierPolicyID": "P1", "ExtractMonth": "2024-02", "TermMonths": "12.5"}, 1, 0),
    ("policy_extracts", {"CarrierPolicyID": "P1", "ExtractMonth": "2024-01"}, 3, 0),
    ("endorsements", {"endorsement_id": "E1", "effective_date": "02/03/2024", "premium_change": " "}, 2, 0),
    ("endorsements", {"endorsement_id": "E1"}, 1, 0),
    ("commission_statements", {"policy_id": "P1", "premium": "1"}, 1, 0),
    ("commission_statements", {"policy_id": "P1", "premium": "1"}, 3, 0),
    ("commission_statements", {"policy_id": "P1", "premium": "2"}, 3, 1),
]
