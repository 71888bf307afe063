"""Encode rows of text cells as XLSX workbooks. Spark builds the XML; Python only zips it."""

from __future__ import annotations

import io
import sys
import zipfile

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    concat,
    concat_ws,
    format_string,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
    zip_with,
)

from watchtally.functions.patterns import full_match

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Worksheet size limits and the static parts of a single-sheet workbook, as defined by the OOXML standard.
MOST_ROWS, MOST_COLUMNS = 2**20, 2**14
_OOXML_BASE_URI = "http://schemas.openxmlformats.org"
_RELATIONSHIPS_NS = f"{_OOXML_BASE_URI}/officeDocument/2006/relationships"
_SPREADSHEET_NS = f"{_OOXML_BASE_URI}/spreadsheetml/2006/main"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats"
_RELATIONSHIP_TEMPLATE = (
    f'<Relationships xmlns="{_OOXML_BASE_URI}/package/2006/relationships">'
    f'<Relationship Id="rId1" Type="{_RELATIONSHIPS_NS}/{{}}" Target="{{}}"/></Relationships>'
)
_SHEET_PART = "xl/worksheets/sheet1.xml"
_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_OOXML_BASE_URI}/package/2006/content-types">'
        f'<Default Extension="rels" ContentType="{_MEDIA_TYPE_PREFIX}-package.relationships+xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.sheet.main+xml"/>'
        f'<Override PartName="/{_SHEET_PART}" ContentType="{_MEDIA_TYPE_PREFIX}-officedocument.spreadsheetml.worksheet+xml"/>'
        "</Types>"
    ),
    "_rels/.rels": _RELATIONSHIP_TEMPLATE.format("officeDocument", "xl/workbook.xml"),
    "xl/_rels/workbook.xml.rels": _RELATIONSHIP_TEMPLATE.format(
        "worksheet", f"/{_SHEET_PART}"
    ),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        '<sheets><sheet name="Sheet1" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
}

# Numbers that a spreadsheet displays unchanged: no zero padding and at most 15 digits.
_PLAIN_NUMBER_PATTERN = r"-?(?=.{1,15}\z)(?:0|[1-9][0-9]*)(?:\.[0-9]*[1-9])?"
# Characters that XML cannot represent, and underscores that would be parsed as the start of an escape sequence.
_NEEDS_ESCAPE_PATTERN = r"[\x00-\x08\x0B-\x1F\ufffe\uffff]|_(?=x\p{XDigit}{4})"


def encode_workbook(rows: Column) -> Column:
    """Encode ``rows``, an array of string arrays, as single-sheet XLSX bytes. Plain numbers become numeric cells."""
    rows_xml = transform(
        rows,
        lambda row: concat_ws(
            "", lit("<row>"), transform(row, _encode_cell), lit("</row>")
        ),
    )
    opening_tags = lit(f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>')
    closing_tags = lit("</sheetData></worksheet>")
    return arrow_udf(_build_xlsx_archives, "binary")(
        concat_ws("", opening_tags, rows_xml, closing_tags)
    )


def _encode_cell(text: Column) -> Column:
    text_cell = concat(
        lit('<c t="inlineStr"><is><t xml:space="preserve">'),
        _escape_cell_text(text),
        lit("</t></is></c>"),
    )
    numeric_cell = concat(lit("<c><v>"), text, lit("</v></c>"))
    return (
        when(text == "", "<c/>")
        .when(full_match(text, _PLAIN_NUMBER_PATTERN), numeric_cell)
        .otherwise(text_cell)
    )


def _escape_cell_text(text: Column) -> Column:
    def append_escaped_char(segment: Column, character: Column) -> Column:
        return concat_ws(
            "",
            segment,
            when(character.isNotNull(), format_string("_x%04X_", F.ascii(character))),
        )

    segments = zip_with(
        split(text, _NEEDS_ESCAPE_PATTERN),
        regexp_extract_all(text, lit(_NEEDS_ESCAPE_PATTERN), 0),
        append_escaped_char,
    )
    escaped = when(
        text.rlike(_NEEDS_ESCAPE_PATTERN), concat_ws("", segments)
    ).otherwise(text)
    for character, entity in {"&": "&amp;", "<": "&lt;", ">": "&gt;"}.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return escaped


def _build_xlsx_archives(sheets: pa.Array) -> pa.Array:
    def build_archive(sheet_xml: str) -> bytes:
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as zip_file:
            for name, text in {**_STATIC_PARTS, _SHEET_PART: sheet_xml}.items():
                # ZipInfo defaults to a fixed timestamp, so the output is deterministic across task retries.
                zip_file.writestr(zipfile.ZipInfo(name), text, zipfile.ZIP_DEFLATED)
        return buffer.getvalue()

    return pa.array([build_archive(sheet.as_py()) for sheet in sheets], pa.binary())
