"""Workbook files as distributed Spark jobs.

A workbook is one binary file; Spark has no reader for it.  These functions
take a DataFrame shaped like the ``binaryFile`` source (``path``, ``content``,
batch or stream) and parse every file inside ``mapInArrow`` tasks with
:mod:`rawzone.sources.xlsx`.  Each task streams its output in bounded Arrow
batches, so a large sheet never becomes one huge value, and files spread over
all executors.  Bytes that are not a workbook never fail the job: they come out
as a row with ``readable = false`` so callers can quarantine them.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rawzone.functions.envelope import pack_entries_json
from rawzone.sources.arrow_tasks import map_files

RECORD_SCHEMA = (
    "path string, readable boolean, error string, row_number int, "
    "spaced string, entries array<struct<key:string,value:string>>"
)

INVENTORY_SCHEMA = (
    "path string, readable boolean, error string, sheets array<string>, active_sheet string, "
    "width int, height int, data_rows bigint, first_row_filled int, "
    "headers_null array<string>, headers_falsy array<string>"
)

CELL_SCHEMA = (
    "path string, row_number int, position int, column_letter string, name string, "
    "value string, formula string"
)


def _record_rows(header_rule: str, dialect: str):
    def fn(path, content):
        from rawzone.sources import xlsx

        try:
            # all rows before the first goes out: of a damaged workbook none is kept
            records = list(xlsx.data_records(xlsx.read_active_sheet(content or b""), header_rule))
        except xlsx.BROKEN as exc:
            yield {"path": path, "readable": False, "error": f"{type(exc).__name__}: {exc}"}
            return
        for r, record in records:
            out = {"path": path, "readable": True, "row_number": r}
            if dialect == "spaced":
                out["spaced"] = json.dumps(record, sort_keys=True)
            else:
                out["entries"] = [{"key": k, "value": v} for k, v in record.items()]
            yield out

    return fn


def parse_workbook_rows(files: DataFrame, header_rule: str = "null", dialect: str = "spaced") -> DataFrame:
    """One row per sheet row after the header, plus one row per unreadable file.

    Output columns: ``path``, ``readable``, ``error``, ``row_number`` and
    ``raw_row_variant``.  ``dialect='spaced'`` packs like ``json.dumps`` with
    sorted keys (``", "``/``": "`` separators, nulls kept, ``\\u`` escapes);
    ``dialect='compact'`` packs like the text feeds (nulls omitted, literal
    UTF-8), so a workbook row can be matched with the same row sent as CSV.
    """
    parsed = map_files(files, _record_rows(header_rule, dialect), RECORD_SCHEMA)
    payload = F.col("spaced") if dialect == "spaced" else pack_entries_json(F.col("entries"))
    return parsed.select("path", "readable", "error", "row_number",
                         F.when(F.col("readable"), payload).alias("raw_row_variant"))


def _inventory_rows(path, content):
    from rawzone.sources import xlsx

    try:
        sheet = xlsx.read_active_sheet(content or b"")
        first = sheet.row_values(1) if sheet.height >= 1 else []
    except xlsx.BROKEN as exc:
        yield {"path": path, "readable": False, "error": f"{type(exc).__name__}: {exc}"}
        return
    yield {
        "path": path, "readable": True, "sheets": sheet.sheet_names, "active_sheet": sheet.active_name,
        "width": sheet.width, "height": sheet.height, "data_rows": max(sheet.height - 1, 0),
        "first_row_filled": sum(1 for v in first if v is not None and v != ""),
        "headers_null": xlsx.header_row(sheet, "null") if sheet.height else [],
        "headers_falsy": xlsx.header_row(sheet, "falsy") if sheet.height else [],
    }


def workbook_inventory(files: DataFrame) -> DataFrame:
    """One row per file: readability, sheet names, active sheet, size and header names."""
    return map_files(files, _inventory_rows, INVENTORY_SCHEMA)


def _cell_rows(header_rule: str, last_per_name: bool):
    def fn(path, content):
        from rawzone.sources import xlsx

        try:
            # as in a load, a damaged workbook gives no rows at all
            rows = list(xlsx.data_rows(xlsx.read_active_sheet(content or b""), header_rule))
        except xlsx.BROKEN:
            return
        for r, headers, values, formulas in rows:
            positions = range(len(headers))
            if last_per_name:
                positions = sorted({name: j for j, name in enumerate(headers)}.values())
            for j in positions:
                yield {"path": path, "row_number": r, "position": j, "column_letter": xlsx.column_letter(j + 1),
                       "name": headers[j], "value": xlsx.cell_text(values[j]), "formula": formulas.get(j + 1)}

    return fn


def workbook_cell_table(files: DataFrame, header_rule: str = "null", last_per_name: bool = False) -> DataFrame:
    """One row per data cell (every header position of every row after the header).

    ``formula`` holds the formula text of a cell whose formula has no cached
    result (those cells load as null).  ``last_per_name`` keeps, for a header
    name used at several positions, only its last position -- the cell a
    row's record holds -- decided in the parsing task, without a shuffle.
    """
    return map_files(files, _cell_rows(header_rule, last_per_name), CELL_SCHEMA)
