"""Helpers for building small XLSX workbooks, and a naive reference parser for reading any workbook."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.dom import minidom
from xml.sax.saxutils import escape

from watchtally.plans.payroll.sheets import SHEET_COLUMNS

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# A timesheet row for a fictional employee.
DEFAULT_ROW = dict(
    zip(
        SHEET_COLUMNS,
        [
            1,
            "Ada",
            "B",
            "Cole",
            "2024/01/02",
            7,
            "Acme",
            8,
            17,
            12,
            13,
            18,
            20,
            "2,100",
            10,
            5,
        ],
    )
)


def sheet_xml(rows: Sequence[Sequence]) -> str:
    """Serialize rows of strings and numbers to worksheet XML, omitting cells that are None."""

    def render_cell(address: str, value: object) -> str:
        if isinstance(value, str):
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(row_num: int, row: Sequence) -> str:
        return "".join(
            render_cell(f"{chr(ord('A') + col_idx)}{row_num}", value)
            for col_idx, value in enumerate(row)
        )

    return "".join(
        f'<row r="{row_num}">{render_row(row_num, row)}</row>'
        for row_num, row in enumerate(rows, 1)
    )


def workbook(sheets: Mapping[str, str], shared_strings: Sequence[str] = ()) -> bytes:
    """Build a workbook from a mapping of sheet name to row XML. Worksheet parts are numbered in reverse order."""
    sheet_ids = dict(zip(sheets, range(len(sheets), 0, -1)))
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="t{sheet_id}"/>'
        for name, sheet_id in sheet_ids.items()
    )
    targets = [
        (f"t{sheet_id}", "worksheet", f"worksheets/sheet{sheet_id}.xml")
        for sheet_id in sheet_ids.values()
    ]
    rels_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, rel_type, target in [
            *targets,
            ("s", "sharedStrings", "/xl/sharedStrings.xml"),
        ]
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><sheets>{sheets_xml}</sheets></workbook>',
        )
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels_xml}</Relationships>"
        )
        archive.writestr(
            "xl/sharedStrings.xml",
            f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
        )
        for name, sheet_id in sheet_ids.items():
            sheet = f"<worksheet {_MAIN_XMLNS}><sheetData>{sheets[name]}</sheetData></worksheet>"
            archive.writestr(f"xl/worksheets/sheet{sheet_id}.xml", sheet)
    return buffer.getvalue()


def build_timesheet(*overrides: Mapping) -> bytes:
    """Build a workbook with one row per argument, applying that argument's overrides to ``DEFAULT_ROW``."""
    return workbook(
        {
            "hours": sheet_xml(
                [
                    SHEET_COLUMNS,
                    *(
                        [*{**DEFAULT_ROW, **override}.values()]
                        for override in overrides
                    ),
                ]
            )
        }
    )


def write_bucket_objects(bucket_dir: Path, objects: Mapping[str, bytes]) -> str:
    for name, content in objects.items():
        (bucket_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (bucket_dir / name).write_bytes(content)
    return str(bucket_dir)


def read_worksheets(content: bytes) -> dict[str, dict[int, dict[str, str]]] | None:
    """Return each sheet's non-empty cells by row number and column letter, or None if the content is not a ZIP file."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(archive.read(part)).getElementsByTagName(tag)
            if part in archive.namelist()
            else []
        )

    def get_text(element: minidom.Element, tag: str) -> str:
        return "".join(
            node.data
            for match in element.getElementsByTagName(tag)
            for node in match.childNodes
        )

    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]

    def parse_cells(row: minidom.Element) -> dict[str, str]:
        values = {
            re.sub("[0-9]", "", cell.getAttribute("r")): (
                shared_strings[int(get_text(cell, "v"))]
                if cell.getAttribute("t") == "s"
                else get_text(cell, "v") or get_text(cell, "t")
            )
            for cell in row.getElementsByTagName("c")
        }
        return {column: value for column, value in values.items() if value}

    rels = {
        rel.getAttribute("Id"): rel
        for rel in find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    }
    sheets = {}
    for sheet in find_elements("xl/workbook.xml", "sheet"):
        part = "xl/" + rels[sheet.getAttribute("r:id")].getAttribute(
            "Target"
        ).removeprefix("/xl/")
        rows = {
            int(row.getAttribute("r")): parse_cells(row)
            for row in find_elements(part, "row")
        }
        sheets[sheet.getAttribute("name")] = {
            row_num: row for row_num, row in rows.items() if row
        }
    return sheets


def read_timesheet(content: bytes) -> dict[int, dict[str, str | None]] | None:
    """Return the first sheet's data rows by row number, or None if its header lacks any of ``SHEET_COLUMNS``."""
    rows = next(iter((read_worksheets(content) or {}).values()), {})
    column_letters = {
        name: column for column, name in reversed(rows.get(1, {}).items())
    }
    if not column_letters.keys() >= set(SHEET_COLUMNS):
        return None
    data_rows = {row_num: row for row_num, row in rows.items() if row_num > 1}
    return {
        row_num: {name: row.get(column_letters[name]) for name in SHEET_COLUMNS}
        for row_num, row in data_rows.items()
    }
