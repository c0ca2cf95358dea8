import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from rawzone.functions.typed import agency_number, to_date, to_decimal, to_int
from rawzone.operators import business


def test_lenient_number_and_date_rules(spark):
    values = ["1.255", " -7 ", "+3.10", "N/A", "1,250.00", "$12", "7.5%", "", ".5", "5.", None, "1e3"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    out = df.select(to_decimal(F.col("v"), 14, 2).alias("d"), to_int(F.col("v")).alias("i")).collect()
    assert [r["d"] for r in out] == [Decimal("1.26"), Decimal("-7.00"), Decimal("3.10")] + [None] * 9
    assert [r["i"] for r in out] == [None, -7, None] + [None] * 9
    dates = spark.createDataFrame([("2024-02-29",), ("03/14/2024",), ("2024-02-30",), ("2024-01-31 00:00:00",)], "v string")
    assert [r[0] for r in dates.select(to_date(F.col("v"))).collect()] == [dt.date(2024, 2, 29), None, None, None]
    assert dates.select(to_date(F.col("v"), allow_midnight_time=True)).collect()[3][0] == dt.date(2024, 1, 31)
    agencies = spark.createDataFrame([("00042",), (" 42 ",), ("A42",), (None,)], "v string")
    assert [r[0] for r in agencies.select(agency_number(F.col("v"))).collect()] == [42, 42, None, None]


def test_status_runs(spark):
    def pol(month, status, origin=1):
        return ("P1", month, status, origin, dt.datetime(2024, 1, 1), "h" + str(month))
    data = [pol("2024-01", "A"), pol("2024-02", "A"), pol("2024-03", "C"), pol("2024-04", "A"), pol(None, "X")]
    df = spark.createDataFrame(data, "carrier_policy_id string, extract_month string, policy_status string, "
                                     "origin_rank int, file_time timestamp, source_row_hash string").withColumn("file_path", F.lit("f"))
    out = [(r["seq"], r["policy_status"], r["valid_from"], r["valid_to"], r["rows"])
           for r in business.policy_status_history(df).orderBy("seq").collect()]
    assert out == [(1, "A", "2024-01", "2024-03", 2), (2, "C", "2024-03", "2024-04", 1), (3, "A", "2024-04", None, 1)]


def test_latest_policy_version_ordering(spark):
    def pol(pid, month, origin, minute, h, path):
        return (pid, month, "A", None, None, None, path, h, origin, dt.datetime(2024, 1, 1, 0, minute))
    df = spark.createDataFrame([
        pol("P1", "2024-05", 0, 50, "h9", "/arch"),   # archived, same month: older than any landing row
        pol("P1", "2024-05", 1, 10, "h5", "/l1"),
        pol("P1", "2024-05", 1, 10, "h2", "/l1"),     # same file: smallest hash wins
        pol("P1", None, 1, 59, "h0", "/l9"),          # null month sorts lowest
        pol("P2", "2024-01", 0, 1, "h1", "/arch"),
        pol(None, "2025-01", 1, 1, "h1", "/x"),       # no id: dropped
    ], "carrier_policy_id string, extract_month string, policy_status string, agency_code string, "
       "effective_date date, written_premium decimal(14,2), file_path string, source_row_hash string, "
       "origin_rank int, file_time timestamp")
    out = {r["carrier_policy_id"]: (r["extract_month"], r["file_path"]) for r in business.latest_policy_version(df).collect()}
    assert out == {"P1": ("2024-05", "/l1"), "P2": ("2024-01", "/arch")}
    chosen = business.latest_policy_version(df.where("source_row_hash != 'h5' OR carrier_policy_id != 'P1'"))
    assert chosen.where("carrier_policy_id = 'P1'").count() == 1


def test_agency_code_mismatches(spark):
    policies = spark.createDataFrame([("P1", "0042"), ("P1", "42"), ("P2", "0007"), ("P3", "9"), (" P4", "1")],
                                     "carrier_policy_id string, agency_code string")
    lines = spark.createDataFrame([("P1", "00042"), ("P1", "42"), ("P2", "8"), ("P2", "7"), ("P4 ", "2"), ("P5", "1")],
                                  "policy_id string, agency_id string")
    out = {r["policy_id"]: (r["policy_agencies"], r["commission_agencies"], r["commission_lines"])
           for r in business.agency_code_mismatches(policies, lines).collect()}
    assert out == {"P2": ([7], [7, 8], 2), "P4": ([1], [2], 1)}


def test_commission_too_large_for_its_column_is_flagged(spark):
    typed = spark.sql("""SELECT 'f' file_path, 1L ingestion_id, 'a' agency_id, 'p' policy_id,
        cast(999999999999.99 AS decimal(14,2)) premium, cast(50 AS decimal(9,6)) commission_rate,
        cast(1 AS decimal(14,2)) commission_amount""")
    [row] = business.commission_amount_check(typed).collect()
    assert row["expected"] is None and row["difference"] is None
