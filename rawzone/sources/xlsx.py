"""Reading the active sheet of an ``.xlsx`` workbook (ECMA-376) from its bytes.

A small, dependency-free reader used inside Spark tasks by
:mod:`rawzone.sources.workbooks`.  It returns typed cell values the way a
spreadsheet library does with "cached values only":

* shared, inline (including rich-text runs) and formula string results are text;
* numbers are ``int`` when written without a point or exponent, else ``float``;
* a number whose cell style is a date format becomes a ``datetime`` (1900 or 1904
  date system), or a ``time`` for fractions of a day;
* booleans are ``bool``; error cells keep their text (``#DIV/0!``);
* a formula without a cached result, and an empty cell, are ``None``.

Rows are numbered from 1.  Missing rows inside the sheet come back blank, and
every row is padded with ``None`` to the sheet's widest row.  The sheet is read
in two streaming passes (its size, then its rows), so memory holds one row at a
time rather than the whole sheet.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import zipfile
import zlib
from dataclasses import dataclass, field
from xml.etree import ElementTree as ET

NS_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
NS_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
NS_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display a date or time (ECMA-376 Part 1, 18.8.30).
BUILTIN_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 47}

_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

# Parts of a number format: text that is shown as it is, the end of a section, date and time fields.
_FORMAT_PARTS = re.compile(r'"[^"]*"|[\\_*].|\[[^\]]*\]|(?P<end>;)|(?P<field>[dmyhs])', re.I | re.S)

_DAY = 86_400_000  # milliseconds


#: What reading damaged bytes can raise, in the package or in a cell.
BROKEN = (KeyError, IndexError, ValueError, OverflowError, NotImplementedError, EOFError, ET.ParseError,
          zipfile.BadZipFile, zlib.error)


class NotAWorkbook(ValueError):
    """The bytes are not a readable ``.xlsx`` package."""


def column_letter(index: int) -> str:
    """1-based column index to letters: 1 -> A, 27 -> AA."""
    letters = ""
    while index > 0:
        index, rem = divmod(index - 1, 26)
        letters = chr(65 + rem) + letters
    return letters


def column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def is_date_format(code: str | None) -> bool:
    """True when a custom number format shows a date or time.

    Only the first section counts; quoted text, escaped characters, bracketed
    parts (colours, locales, elapsed time) and padding are ignored.
    """
    for part in _FORMAT_PARTS.finditer(code or ""):
        if part["end"] or part["field"]:
            return part["field"] is not None
    return False


def serial_to_datetime(value: float, date1904: bool):
    """The moment a serial number stands for, to the millisecond; a ``time`` below one day.

    Serials count days.  Number 0 is 1 January 1904, or in the other system number 1
    is 1 January 1900; there number 60 is a 29 February that never was, so later
    numbers run one day ahead.
    """
    millis = round(value * _DAY)
    since = dt.timedelta(milliseconds=millis)
    if 0 <= millis < _DAY:
        return (dt.datetime(1900, 1, 1) + since).time()
    if date1904:
        return dt.datetime(1904, 1, 1) + since
    before_gap = 0 < millis < 60 * _DAY
    return dt.datetime(1899, 12, 31 if before_gap else 30) + since


def cell_text(value) -> str | None:
    """Text of a typed cell value: ``5``, ``1.5``, ``True``, ``2024-01-31 00:00:00``."""
    return None if value is None else str(value)


@dataclass
class Sheet:
    """The active sheet of a workbook; rows are read on demand, one at a time."""

    sheet_names: list[str]
    active_name: str
    xml: bytes = b""
    shared: list = field(default_factory=list)
    date_styles: set = field(default_factory=set)
    date1904: bool = False
    height: int = 0
    width: int = 0

    def iter_rows(self):
        """``(row_number, values, uncached_formulas)`` for rows 1..height, padded to width.

        ``uncached_formulas`` maps a 1-based column to the formula text of a
        cell whose formula has no cached result.  Missing rows come back blank.
        """
        expected = 1
        for r, cells, formulas in _parse_rows(self.xml, self.shared, self.date_styles, self.date1904):
            while expected < r:
                yield expected, [None] * self.width, {}
                expected += 1
            if r < expected:
                continue
            yield r, [cells.get(c) for c in range(1, self.width + 1)], formulas
            expected = r + 1
        while expected <= self.height:
            yield expected, [None] * self.width, {}
            expected += 1

    def row_values(self, r: int) -> list:
        for n, values, _ in self.iter_rows():
            if n == r:
                return values
        return [None] * self.width


def _rels(z: zipfile.ZipFile, part: str) -> dict[str, tuple[str, str]]:
    folder, name = posixpath.split(part)
    rel_part = posixpath.join(folder, "_rels", name + ".rels")
    if rel_part not in z.namelist():
        return {}
    out = {}
    for rel in ET.fromstring(z.read(rel_part)).iter(NS_PKG_REL + "Relationship"):
        target = rel.get("Target", "")
        if target.startswith("/"):
            resolved = target.lstrip("/")
        else:
            resolved = posixpath.normpath(posixpath.join(folder, target))
        out[rel.get("Id")] = (resolved, rel.get("Type", ""))
    return out


def _text_of(el) -> str:
    """Plain text of a string item: its ``t`` or the ``t`` of each rich-text run."""
    t = el.find(NS_MAIN + "t")
    if t is not None:
        return t.text or ""
    return "".join((r.text or "") for r in el.iter(NS_MAIN + "t"))


def _workbook_part(z: zipfile.ZipFile) -> str:
    for _, (target, typ) in _rels(z, "").items():
        if typ.endswith("/officeDocument"):
            return target
    if "xl/workbook.xml" in z.namelist():
        return "xl/workbook.xml"
    raise NotAWorkbook("no workbook part")


def read_active_sheet(content: bytes) -> Sheet:
    """Parse the active sheet.  Raises :class:`NotAWorkbook` for other bytes."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        names = set(z.namelist())
    except (zipfile.BadZipFile, ValueError, OSError) as exc:
        raise NotAWorkbook(str(exc)) from exc
    try:
        wb_part = _workbook_part(z)
        if wb_part not in names:
            raise NotAWorkbook("workbook part missing")
        wb = ET.fromstring(z.read(wb_part))
        rels = _rels(z, wb_part)
        sheets = [(s.get("name"), s.get(NS_REL + "id")) for s in wb.iter(NS_MAIN + "sheet")]
        if not sheets:
            raise NotAWorkbook("workbook has no sheets")
        view = wb.find(f"{NS_MAIN}bookViews/{NS_MAIN}workbookView")
        active = int(view.get("activeTab", "0")) if view is not None else 0
        if not 0 <= active < len(sheets):
            active = 0
        pr = wb.find(NS_MAIN + "workbookPr")
        date1904 = pr is not None and pr.get("date1904", "0").lower() in ("1", "true")

        shared: list[str] = []
        styles_part = None
        for target, typ in rels.values():
            if typ.endswith("/sharedStrings") and target in names:
                shared = [_text_of(si) for si in ET.fromstring(z.read(target)).iter(NS_MAIN + "si")]
            elif typ.endswith("/styles"):
                styles_part = target
        date_styles = _date_styles(z, styles_part if styles_part in names else None)

        sheet_part = rels.get(sheets[active][1], (None, ""))[0]
        if sheet_part is None or sheet_part not in names:
            raise NotAWorkbook("active sheet part missing")
        xml = z.read(sheet_part)
        sheet = Sheet(sheet_names=[s[0] for s in sheets], active_name=sheets[active][0], xml=xml,
                      shared=shared, date_styles=date_styles, date1904=date1904)
        sheet.width, sheet.height = _sheet_size(xml)
        return sheet
    except NotAWorkbook:
        raise
    except BROKEN as exc:
        raise NotAWorkbook(f"{type(exc).__name__}: {exc}") from exc


def _date_styles(z: zipfile.ZipFile, part: str | None) -> set[int]:
    if part is None:
        return set()
    root = ET.fromstring(z.read(part))
    custom = {int(f.get("numFmtId")): f.get("formatCode")
              for f in root.iter(NS_MAIN + "numFmt") if f.get("numFmtId") is not None}
    xfs = root.find(NS_MAIN + "cellXfs")
    out = set()
    if xfs is None:
        return out
    for i, xf in enumerate(xfs.findall(NS_MAIN + "xf")):
        fid = int(xf.get("numFmtId", "0"))
        if fid in custom:
            if is_date_format(custom[fid]):
                out.add(i)
        elif fid in BUILTIN_DATE_FORMAT_IDS:
            out.add(i)
    return out


def _number(text: str):
    if "." in text or "e" in text or "E" in text:
        return float(text)
    return int(text)


def _sheet_size(xml: bytes) -> tuple[int, int]:
    """Widest row and last row of a sheet, from cell and row references only."""
    width = height = row_no = 0
    for _, el in ET.iterparse(io.BytesIO(xml), events=("end",)):
        if el.tag == NS_MAIN + "row":
            r = el.get("r")
            row_no = int(r) if r else row_no + 1
            height = max(height, row_no)
            col_no = 0
            for c in el.findall(NS_MAIN + "c"):
                ref = c.get("r")
                m = _CELL_REF.match(ref) if ref else None
                col_no = column_index(m.group(1)) if m else col_no + 1
                width = max(width, col_no)
            el.clear()
    return width, height


def _parse_rows(xml: bytes, shared, date_styles, date1904):
    """Rows as they appear: ``(row_number, {column: value}, {column: uncached formula})``."""
    row_no = 0
    for _, el in ET.iterparse(io.BytesIO(xml), events=("end",)):
        if el.tag != NS_MAIN + "row":
            continue
        r = el.get("r")
        row_no = int(r) if r else row_no + 1
        cells, formulas = {}, {}
        col_no = 0
        for c in el.findall(NS_MAIN + "c"):
            ref = c.get("r")
            m = _CELL_REF.match(ref) if ref else None
            col_no = column_index(m.group(1)) if m else col_no + 1
            value, uncached = _cell_value(c, shared, date_styles, date1904)
            if value is not None:
                cells[col_no] = value
            if uncached is not None:
                formulas[col_no] = uncached
        el.clear()
        yield row_no, cells, formulas


def _cell_value(c, shared, date_styles, date1904):
    """Typed cached value of a cell, and the formula text when nothing is cached."""
    t = c.get("t", "n")
    v_el = c.find(NS_MAIN + "v")
    f_el = c.find(NS_MAIN + "f")
    v = v_el.text if v_el is not None else None
    if t == "inlineStr":
        is_el = c.find(NS_MAIN + "is")
        return (_text_of(is_el) if is_el is not None else None), None
    if v is None or (v == "" and t in ("n", "b", "s")):
        uncached = (f_el.text or "") if f_el is not None else None
        return None, uncached
    if t == "s":
        return shared[int(v)], None
    if t in ("str", "e"):
        return v, None
    if t == "b":
        return bool(int(v)), None
    if t == "d":
        return dt.datetime.fromisoformat(v.replace("Z", "")), None
    num = _number(v)
    style = int(c.get("s", "0"))
    if style in date_styles:
        try:
            return serial_to_datetime(num, date1904), None
        except (OverflowError, ValueError):
            return num, None
    return num, None


def header_name(value, position: int, rule: str) -> str:
    """Header text under a header rule.

    ``null``: only an empty cell is unnamed.  ``falsy``: so are ``0``,
    ``False`` and empty text.  An unnamed position becomes ``col_<position>``
    (0-based); names are trimmed, so spaces alone give ``""``.
    """
    missing = (value is None) if rule == "null" else (not value)
    return f"col_{position}" if missing else str(value).strip()


def header_row(sheet: Sheet, rule: str) -> list[str]:
    return [header_name(v, j, rule) for j, v in enumerate(sheet.row_values(1))]


def data_rows(sheet: Sheet, rule: str):
    """``(row_number, headers, values, uncached_formulas)`` for every row after the header."""
    headers = None
    for r, values, formulas in sheet.iter_rows():
        if headers is None:
            headers = [header_name(v, j, rule) for j, v in enumerate(values)]
            continue
        yield r, headers, values, formulas


def data_records(sheet: Sheet, rule: str):
    """``(row_number, {name: text})`` for every sheet row after the header.

    Cells pair with headers by position; a repeated header keeps its last cell.
    """
    for r, headers, values, _ in data_rows(sheet, rule):
        yield r, {h: cell_text(v) for h, v in zip(headers, values)}
