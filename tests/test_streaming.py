import os

import pytest
from rawzone.operators.loading import feed_rows
from rawzone.plans.domains import run_feeds
from rawzone.plans.feeds import FeedSpec
from rawzone.sources.text_files import scan_csv_declared
from rawzone.streaming.feed_tables import read_bronze
from rawzone.streaming.maintenance import merge_snapshot
from rawzone.streaming.stored import read_if_written
from tests.helpers import make_xlsx, write_file

CLAIMS = FeedSpec("feed_test_claims", "testing", "/landing/testing/claims", "json", None, "compact", "testing.bronze_claims")
CSV = FeedSpec("feed_test_csv", "testing", "/landing/testing/statements", "csv", None, "compact", "testing.bronze_statements")
BOOKS = FeedSpec("feed_test_books", "books", "/landing/books/inbox", "workbook", "null", "spaced", "books.bronze_inbox")


def _claims_folder(root, n_files=7):
    base = os.path.join(root, "landing/testing/claims")
    for i in range(n_files):
        # Made-up claim versions: the same claims reported again in later files.
        lines = [f'{{"claim_id": "C{j}", "status": "S{i}", "paid_amount": {i}.5}}' for j in range(i % 3 + 1)]
        lines.append(lines[0])  # a repeated line stays repeated
        write_file(base, f"2024-{i + 1:02d}/c{i}.jsonl", "\n".join(lines).encode(), mtime=1_700_000_000 + i * 3600)
    return base


def test_only_a_missing_table_reads_as_empty(spark, workdir):
    assert read_if_written(spark, f"{workdir}/none") is None
    with open(f"{workdir}/broken", "wb") as f:
        f.write(b"not a table")
    with pytest.raises(Exception):
        read_bronze(spark, f"{workdir}/broken").collect()


def test_domain_run_reports_each_feed_and_survives_a_failing_one(spark, workdir):
    _claims_folder(workdir, 2)
    write_file(os.path.join(workdir, "landing/books/inbox"), "a.xlsx", make_xlsx({"S": [["x"], ["1"], ["2"]]}))
    write_file(os.path.join(workdir, "landing/books/inbox"), "not-a-book.xlsx", b"plain text")
    broken = FeedSpec("feed_broken", "testing", "/landing/testing/claims", "parquet-ish", None, "compact", "testing.broken")
    report = {r["feed"]: r["rows"] for r in run_feeds(spark, [CLAIMS, BOOKS, broken], workdir, f"{workdir}/t", f"{workdir}/c").collect()}
    assert report == {"feed_test_claims": 5, "feed_test_books": 2, "feed_broken": None}
    again = {r["feed"]: r["rows"] for r in run_feeds(spark, [CLAIMS, BOOKS], workdir, f"{workdir}/t", f"{workdir}/c").collect()}
    assert again == {"feed_test_claims": 0, "feed_test_books": 0}
    assert spark.catalog.tableExists("books.bronze_inbox")


def test_declared_csv_scan_binds_by_name_ignoring_case(spark, workdir):
    base = os.path.join(workdir, "in")
    write_file(base, "a.csv", b"Period,agency_id,extra\nMTD,0042,x\n")
    write_file(base, "b.csv", b"AGENCY_ID,period\n 7 ,YTD\n")
    rows = scan_csv_declared(spark, [f"{base}/a.csv", f"{base}/b.csv"], ["period", "agency_id", "as_of_date"]).collect()
    assert sorted((r["period"], r["agency_id"], r["as_of_date"]) for r in rows) == [("MTD", "0042", None), ("YTD", " 7 ", None)]


def test_snapshot_merge_replaces_keys(spark, workdir):
    loc = f"{workdir}/hist"
    a = spark.createDataFrame([("P1", 1, "A"), ("P1", 2, "B"), ("P2", 1, "A")], "policy string, seq int, status string")
    merge_snapshot(spark, loc, a, ["policy"])
    b = spark.createDataFrame([("P1", 1, "C")], "policy string, seq int, status string")
    out = merge_snapshot(spark, loc, b, ["policy"])
    assert sorted((r["policy"], r["seq"], r["status"]) for r in out.collect()) == [("P1", 1, "C"), ("P2", 1, "A")]


def test_command_line_loads_configured_feeds(spark, workdir, capsys):
    from rawzone.__main__ import main
    _claims_folder(workdir, 2)
    config = os.path.join(workdir, "config")
    spark.createDataFrame([("feed_test_claims", "testing", "/landing/testing/claims", "json", None, "compact",
                            "testing.bronze_claims")],
                          "feed string, domain string, landing_folder string, file_format string, header_rule string, "
                          "payload_dialect string, target_table string").write.parquet(config)
    args = ["--config", config, "--landing-root", workdir, "--table-root", f"{workdir}/t",
            "--checkpoint-root", f"{workdir}/c"]
    assert main(args) == 0
    assert capsys.readouterr().out.strip() == "feed_test_claims\ttesting.bronze_claims\t5"
    assert main(args) == 0
    assert capsys.readouterr().out.strip().endswith("\t0")


def test_backfill_seeds_archive_rows_and_skips_archived_files(spark, workdir):
    from rawzone.streaming.maintenance import backfill_feeds
    base = os.path.join(workdir, "landing/testing/statements")
    write_file(base, "2024-01/old.csv", b"id\n1\n")      # already in the archive
    write_file(base, "2024-02/new.csv", b"id\n2\n")
    archive = spark.createDataFrame([
        (7, "/landing/testing/statements/2024-01/old.csv", None, "h1", '{"id":"1"}'),
        (8, "/landing/testing/claims/2023-12/c.jsonl", None, "h2", '{"claim_id":"C1"}'),
    ], "ingestion_id bigint, file_path string, extracted_at timestamp, source_row_hash string, raw_row_variant string")
    out = backfill_feeds(spark, [CSV, CLAIMS], archive, workdir, f"{workdir}/t", f"{workdir}/c", load_landing={CSV.feed})
    got = sorted((r["feed"], r["file_path"].rsplit("/", 2)[-2:][0] + "/" + r["file_path"].rsplit("/", 1)[-1],
                  r["raw_row_variant"]) for r in out.collect())
    assert got == [("claims", "2023-12/c.jsonl", '{"claim_id":"C1"}'),
                   ("statements", "2024-01/old.csv", '{"id":"1"}'),
                   ("statements", "2024-02/new.csv", '{"id":"2"}')]


def test_rows_of_a_workbook_need_not_meet_in_one_task(spark, workdir):
    write_file(workdir, "/landing/books/inbox/a.xlsx", make_xlsx({"S": [["a"], ["1"], ["2"]]}))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the folder were too large to send
    try:
        rows = feed_rows(spark, BOOKS, workdir)
        assert "SortMergeJoin" not in rows._jdf.queryExecution().executedPlan().toString()
        assert rows.count() == 2
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
