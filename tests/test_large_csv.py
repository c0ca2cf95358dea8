"""Large CSV files give the same rows however they are read."""

import os

import pytest

from rawzone.sources.text_files import load_csv_files, splittable
from tests.helpers import write_file

# Made-up statement files; those in ONE_TASK hold records or line ends that a single line can't show.
SPLIT = {
    "plain.csv": b"id,amt\n1,10\n2,20\n\n3,\n,\n" + b"4,40\n" * 400,
    "quoted.csv": b'\xef\xbb\xbfid,"amt"\r\n1,"a, ""b"""\r\n\r\n2," x "\r\n' + b'"3","30"\r\n' * 400,
    "ragged.csv": "id,amt\n1\n2,3,4\n é, ü\n".encode() * 100,
}
ONE_TASK = {
    "stray.csv": b'id,amt\n1,5" pipe\n2,6" pipe\n3,7\n4,8\n',
    "lines.csv": b'id,amt\n1,"two\nlines"\n2,x\n',
    "blank.csv": b"id,amt\n1,2\n   \n3,4\n",
    "return.csv": b"id,amt\n1,a\rb\n2,c\n",
    "inside.csv": b'id,amt\n1,"a"b"c"\n2,x\n',
}


def payloads(df):
    return sorted((os.path.basename(r["file_path"]), r["split_start"] == 0 or None, r["raw_row_variant"])[::2]
                  for r in df.collect())


@pytest.fixture
def paths(workdir):
    return {name: write_file(workdir, name, data) for name, data in (SPLIT | ONE_TASK).items()}


def test_only_files_of_whole_lines_are_split(spark, paths):
    assert {os.path.basename(p) for p in splittable(spark, list(paths.values()))} == set(SPLIT)


def test_rows_do_not_depend_on_the_size_of_the_file(spark, paths):
    files = list(paths.values())
    whole = payloads(load_csv_files(spark, files))
    kept = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        large = load_csv_files(spark, files, sizes=dict.fromkeys(files, 1), split_bytes=1)
        assert payloads(large) == whole
        assert large.where("split_start > 0").count() > 500
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", kept)
    assert [p for n, p in whole if n == "stray.csv"] == [
        '{"amt":"5\\" pipe","id":"1"}', '{"amt":"6\\" pipe","id":"2"}', '{"amt":"7","id":"3"}', '{"amt":"8","id":"4"}']
