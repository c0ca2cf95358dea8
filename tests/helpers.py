"""Small builders shared by tests: landing folders, CSV oracles, workbook bytes."""

from __future__ import annotations

import csv
import io
import json
import os
import zipfile
from xml.sax.saxutils import escape

from rawzone.sources.text_files import header_names


def write_file(root: str, rel: str, data: bytes, mtime: float | None = None) -> str:
    path = os.path.join(root, rel.lstrip("/"))
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    if mtime is not None:
        os.utime(path, (mtime, mtime))
    return path


def csv_payloads(content: bytes) -> list[str]:
    """Brute-force reading of the CSV rules: header names as Spark names them,
    empty fields null and omitted, short rows padded, surplus fields dropped,
    blank lines skipped, keys sorted, compact JSON with literal UTF-8."""
    text = content.decode("utf-8")
    if text.startswith("\ufeff"):
        text = text[1:]
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]
    if not rows:
        return []
    names = header_names(rows[0])
    out = []
    for r in rows[1:]:
        rec = {n: r[i] for i, n in enumerate(names) if i < len(r) and r[i] != ""}
        out.append(json.dumps(dict(sorted(rec.items())), separators=(",", ":"), ensure_ascii=False))
    return out


def _cell_xml(ref: str, value, style: int | None = None, formula: str | None = None, cached=True) -> str:
    s = f' s="{style}"' if style is not None else ""
    f = f"<f>{escape(formula)}</f>" if formula is not None else ""
    if value is None and formula is None:
        return f'<c r="{ref}"{s}/>'
    if isinstance(value, bool):
        return f'<c r="{ref}" t="b"{s}>{f}<v>{int(value)}</v></c>'
    if isinstance(value, (int, float)):
        v = f"<v>{value}</v>" if cached else ""
        return f'<c r="{ref}"{s}>{f}{v}</c>'
    if formula is not None:
        v = f"<v>{escape(str(value))}</v>" if cached and value is not None else ""
        return f'<c r="{ref}" t="str"{s}>{f}{v}</c>'
    return f'<c r="{ref}" t="inlineStr"{s}><is><t xml:space="preserve">{escape(str(value))}</t></is></c>'


def make_xlsx(sheets: dict[str, list[list]], active: int = 0, date_style_cells: set[str] | None = None,
              formulas: dict[str, tuple[str, object, bool]] | None = None) -> bytes:
    """Build a minimal .xlsx package: sheets of rows (None = empty cell).

    ``date_style_cells`` marks cell refs that carry a date number format;
    ``formulas`` maps a cell ref to (formula, cached value, has cached value).
    """
    date_style_cells = date_style_cells or set()
    formulas = formulas or {}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("[Content_Types].xml", '<?xml version="1.0"?><Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types"/>')
        z.writestr("_rels/.rels", '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/></Relationships>')
        sheet_xml = "".join(f'<sheet name="{escape(n)}" sheetId="{i + 1}" r:id="rId{i + 1}"/>' for i, n in enumerate(sheets))
        z.writestr("xl/workbook.xml",
                   '<?xml version="1.0"?><workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
                   'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   f'<bookViews><workbookView activeTab="{active}"/></bookViews><sheets>{sheet_xml}</sheets></workbook>')
        rels = "".join(f'<Relationship Id="rId{i + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet{i + 1}.xml"/>'
                       for i in range(len(sheets)))
        rels += f'<Relationship Id="rId{len(sheets) + 1}" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/styles" Target="styles.xml"/>'
        z.writestr("xl/_rels/workbook.xml.rels",
                   f'<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">{rels}</Relationships>')
        z.writestr("xl/styles.xml", '<?xml version="1.0"?><styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                   '<cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14" applyNumberFormat="1"/></cellXfs></styleSheet>')
        from rawzone.sources.xlsx import column_letter
        for i, (name, rows) in enumerate(sheets.items()):
            body = []
            for r, row in enumerate(rows, start=1):
                cells = []
                for c, value in enumerate(row, start=1):
                    ref = f"{column_letter(c)}{r}"
                    if ref in formulas:
                        f, cached, has = formulas[ref]
                        cells.append(_cell_xml(ref, cached, formula=f, cached=has))
                    elif value is None:
                        continue
                    else:
                        cells.append(_cell_xml(ref, value, 1 if ref in date_style_cells else None))
                body.append(f'<row r="{r}">{"".join(cells)}</row>')
            z.writestr(f"xl/worksheets/sheet{i + 1}.xml",
                       '<?xml version="1.0"?><worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
                       f'<sheetData>{"".join(body)}</sheetData></worksheet>')
    return buf.getvalue()
