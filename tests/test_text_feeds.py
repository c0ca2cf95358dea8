import collections
import json
import os
import time
from rawzone.operators.loading import feed_rows
from rawzone.plans.feeds import FeedSpec
from tests.helpers import csv_payloads, write_file

CSV_SPEC = FeedSpec("feed_test_csv", "testing", "/landing/testing/statements", "csv", None, "compact",
                    "testing.bronze_statements")
JSON_SPEC = FeedSpec("feed_test_json", "testing", "/landing/testing/claims", "json", None, "compact",
                     "testing.bronze_claims")

# Odd CSV files, made up for the test: byte-order mark, CRLF, quoting, embedded
# newlines, ragged rows, blank lines, repeated and empty header names, reordered
# and re-cased headers, a column called file_path, and awkward file names.
CSV_FILES = {
    "2024-01/a.csv": b"\xef\xbb\xbfid,amt,note\r\n007,1.50,\"x, y\"\r\n008, 2 ,\"a \"\"q\"\" b\"\r\n\r\n009\r\n010,1,2,3,4\r\n\"\",,z\r\n",
    "2024-01/b.csv": b"amt,id,extra\n1.50,007,\n1.50,007,\n",
    "2024-02/sub/c d.csv": b"Pol.No,x,x,,A\n1,2,3,4,5\n",
    "2024-02/q[1].csv": b"ID,AMT,file_path\n\"multi\nline\",\xc3\xa9\xf0\x9f\x98\x80,inside\n",
    "2024-03/empty.csv": b"id,amt\n",
    "2024-03/nonl.csv": b"id,amt\n1,2",
}


def _stage_csv(root):
    base = os.path.join(root, "landing/testing/statements")
    t0 = time.time() - 86400 * 400  # late files: months old
    for i, (rel, data) in enumerate(CSV_FILES.items()):
        write_file(base, rel, data, mtime=t0 + i)
    write_file(base, "_hidden.csv", b"id\n1\n")
    write_file(base, ".dot.csv", b"id\n1\n")
    return base


def _expected(base):
    out = collections.Counter()
    for rel, data in CSV_FILES.items():
        for p in csv_payloads(data):
            out[(os.path.join(base, rel), p)] += 1
    return out


def test_percent_encoded_path_for_text_feeds(spark, workdir):
    base = os.path.join(workdir, "landing/testing/statements")
    write_file(base, "a b[1].csv", b"id\n1\n")
    row = feed_rows(spark, CSV_SPEC, workdir).first()
    assert row["file_path"].endswith("/a%20b%5B1%5D.csv")
    assert row["path"] == "/landing/testing/statements/a b[1].csv"


def test_jsonl_feed_keeps_source_text(spark, workdir):
    base = os.path.join(workdir, "landing/testing/claims")
    # Made-up claims lines: numbers, booleans, nested objects, escapes, a
    # truncated line, a JSON null and blank lines.
    write_file(base, "2024-01/c.jsonl", (
        '{"claim_id": "C1", "paid": 1250.50, "big": 1e3, "ok": true, "detail": {"a": 1, "b": [1, 2]}}\n'
        '\n'
        '{"paid": "1,250.00", "claim_id": "C2", "name": "Ren\\u00e9e", "gone": null}\n'
        '{"claim_id": "C3", "paid": \n'
        '   \n'
        '{"claim_id": "C4", "emoji": "😀"}').encode())
    rows = sorted(r["raw_row_variant"] for r in feed_rows(spark, JSON_SPEC, workdir).collect())
    assert rows == sorted([
        '{"big":"1e3","claim_id":"C1","detail":"{\\"a\\": 1, \\"b\\": [1, 2]}","ok":"true","paid":"1250.50"}',
        '{"claim_id":"C2","name":"Renée","paid":"1,250.00"}',
        "{}",
        '{"claim_id":"C4","emoji":"😀"}',
    ])
    assert all(json.loads(r) is not None for r in rows)


def test_both_header_discovery_methods_agree_on_odd_names(spark, workdir):
    from rawzone.sources.text_files import csv_columns, csv_layout_groups
    base = os.path.join(workdir, "odd names")
    paths = [write_file(base, "a%20b.csv", b"\xef\xbb\xbf\n\nid,amt\n1,2\n"),
             write_file(base, "q[1] c.csv", b"\"id\",\"amt\"\r\n1,2\r\n"),
             write_file(base, "other.csv", b"x,,x\n1,2,3\n"),
             write_file(base, "empty.csv", b"")]
    ranged = csv_layout_groups(csv_columns(spark, paths, method="ranged"))
    scanned = csv_layout_groups(csv_columns(spark, paths, method="scan"))
    assert ranged == scanned
    assert ranged == {("id", "amt"): sorted(paths[:2]), ("x0", "_c1", "x2"): [paths[2]]}


def test_header_whose_renamed_columns_would_clash(spark, workdir):
    write_file(os.path.join(workdir, "landing/testing/statements"), "a.csv", b"a,a,a1\n1,2,3\n")
    assert [json.loads(r["raw_row_variant"]) for r in feed_rows(spark, CSV_SPEC, workdir).collect()] == [
        {"a0": "1", "a1": "2", "a12": "3"}]
