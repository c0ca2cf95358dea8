import datetime as dt
import io
import json
import zipfile

import pytest
from rawzone.sources import xlsx
from rawzone.sources.workbooks import parse_workbook_rows
from tests.helpers import make_xlsx


def _files(spark, items):
    return spark.createDataFrame(items, "path string, content binary")


HEADER_CASES = [" Name ", None, 0, False, "   ", "a", "a"]


def test_header_rules():
    sheet = xlsx.read_active_sheet(make_xlsx({"S": [HEADER_CASES, [1, 2, 3, 4, 5, 6, 7]]}))
    assert xlsx.header_row(sheet, "null") == ["Name", "col_1", "0", "False", "", "a", "a"]
    assert xlsx.header_row(sheet, "falsy") == ["Name", "col_1", "col_2", "col_3", "", "a", "a"]


def test_values_as_text_and_repeated_header_keeps_last_cell():
    content = make_xlsx({"S": [["a", "a", "n", "f", "b", "d", "t"],
                               ["1", "2", 5, 1.5, True, 45322, " keep "]]},
                        date_style_cells={"F2"})
    sheet = xlsx.read_active_sheet(content)
    (_, record), = list(xlsx.data_records(sheet, "null"))
    assert record == {"a": "2", "n": "5", "f": "1.5", "b": "True", "d": "2024-01-31 00:00:00", "t": " keep "}


def test_rows_padded_to_widest_row_and_header_only_sheet(spark):
    wide = make_xlsx({"S": [["a"], ["1", "2", "3"]]})
    only_header = make_xlsx({"S": [["a", "b"]]})
    empty = make_xlsx({"S": []})
    files = _files(spark, [("/w/wide.xlsx", wide), ("/w/header.xlsx", only_header), ("/w/empty.xlsx", empty)])
    rows = parse_workbook_rows(files, "null", "spaced").where("row_number IS NOT NULL").collect()
    assert [(r["path"], json.loads(r["raw_row_variant"])) for r in rows] == [
        ("/w/wide.xlsx", {"a": "1", "col_1": "2", "col_2": "3"})]


# Deliberately broken or foreign bytes, made up for the test.
@pytest.mark.parametrize("content", [b"", b"Name,Premium\nA,1\n", b"PK\x03\x04 not really a zip", b"%PDF-1.4"])
def test_not_a_workbook_is_reported_not_raised(spark, content):
    rows = parse_workbook_rows(_files(spark, [("/w/x.xlsx", content)]), "null", "spaced").collect()
    assert len(rows) == 1 and rows[0]["readable"] is False and rows[0]["row_number"] is None


def test_serial_dates():
    assert str(xlsx.serial_to_datetime(45322, False)) == "2024-01-31 00:00:00"
    assert str(xlsx.serial_to_datetime(45322.5, False)) == "2024-01-31 12:00:00"
    assert str(xlsx.serial_to_datetime(0, True)) == "00:00:00"
    assert str(xlsx.serial_to_datetime(1, True)) == "1904-01-02 00:00:00"
    assert xlsx.is_date_format("yyyy-mm-dd") and not xlsx.is_date_format('0.00"d"') and not xlsx.is_date_format("0.00")


def test_serials_in_both_date_systems_and_fractions_of_a_day():
    at = xlsx.serial_to_datetime
    assert at(1, False) == dt.datetime(1900, 1, 1) and at(59, False) == dt.datetime(1900, 2, 28)
    assert at(61, False) == dt.datetime(1900, 3, 1) and at(45292, False) == dt.datetime(2024, 1, 1)
    assert at(1, True) == dt.datetime(1904, 1, 2) and at(0.5, True) == dt.time(12)
    assert at(45292.75, False) == dt.datetime(2024, 1, 1, 18) and at(0.25, False) == dt.time(6)
    dates = {"yyyy-mm-dd": True, "h:mm": True, '0.00" days"': False, "[Red]0;yyyy": False, "General": False, None: False}
    assert {code: xlsx.is_date_format(code) for code in dates} == dates


def test_damaged_workbook_keeps_no_row_and_does_not_stop_the_others(spark):
    good = make_xlsx({"S": [["x"], ["1"]]})
    middle = len(good) // 3
    broken = good[:middle] + bytes(64) + good[middle + 64:]  # deliberately corrupted
    rows = parse_workbook_rows(_files(spark, [("good.xlsx", good), ("broken.xlsx", broken)])).collect()
    assert [(r["path"], r["readable"]) for r in sorted(rows, key=lambda r: r["path"])] == [
        ("broken.xlsx", False), ("good.xlsx", True)]
