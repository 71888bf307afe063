"""Decode xlsx workbooks into rows of string cells, one workbook at a time on the executors."""

from __future__ import annotations

import io
import itertools
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROW_SCHEMA = pa.schema(
    {
        "object_name": pa.string(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(pa.string()),
        "problem": pa.string(),
    }
)
_ROWS_PER_BATCH = 10_000
_LARGE_PART_BYTES = 4 * 2**20
_MAX_SHEET_ROW = 2**31 - 1
_ESCAPE_SEQUENCE_PATTERN = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")
_CORRUPT_WORKBOOK_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    ElementTree.ParseError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)

SheetRow = tuple[int, dict[int, str]]


class WorkbookValidationError(Exception):
    """Raised when a readable workbook is missing a required sheet or column."""


def decode_workbooks(
    objects: DataFrame,
    sheet_name: str | None = None,
    columns: Sequence[str] | None = None,
    with_rows: bool = True,
) -> DataFrame:
    """Decode ``sheet_name`` (default: the first sheet) from each ``object_name`` and ``content`` pair.

    Each object yields one status row with a null ``sheet_row``; its ``problem`` is the rejection reason, or null
    if accepted. If ``with_rows`` is true, accepted workbooks also yield their non-empty rows after row 1. ``cells``
    is ordered by ``columns``, all of which must appear in row 1; without ``columns`` it holds the non-empty cells.
    An existing ``problem`` on an input object is preserved.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for fields in zip(*batch.columns)
            for row in _decode_workbook(
                *(field.as_py() for field in fields), sheet_name, columns
            )[: None if with_rows else 1]
        )
        while chunk := list(itertools.islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), _ROW_SCHEMA)

    # Rebalance to avoid skew: a scan would put the largest files in one task, and decoding costs far more than a shuffle.
    problem = "problem" if "problem" in objects.columns else lit(None).cast("string")
    rebalanced = objects.select("object_name", "content", problem).hint("rebalance")
    return rebalanced.mapInArrow(decode_partition, from_arrow_schema(_ROW_SCHEMA))


def _decode_workbook(
    name: str,
    content: bytes | None,
    problem: str | None,
    sheet_name: str | None,
    columns: Sequence[str] | None,
) -> list[tuple]:
    """Return a status row followed by the data rows, buffered because corruption may surface only at a sheet's end."""
    if not content:
        return [(name, None, None, problem or "empty")]
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            rows = [
                (name, row_number, cells, None)
                for row_number, cells in _extract_data_rows(
                    _iter_sheet_rows(archive, sheet_name), columns
                )
            ]
    except WorkbookValidationError as error:
        return [(name, None, None, str(error))]
    except _CORRUPT_WORKBOOK_ERRORS as read_error:
        return [(name, None, None, f"unreadable: {read_error}")]
    return [(name, None, None, None), *rows]


def _extract_data_rows(
    rows: Iterator[SheetRow], columns: Sequence[str] | None
) -> Iterator[tuple[int, list]]:
    if columns is None:
        return (
            (row_number, list(cells.values()))
            for row_number, cells in rows
            if row_number > 1
        )
    first_row_number, header = next(rows, (0, {}))
    first_position_by_name = {
        name: position
        for position, name in sorted(header.items(), reverse=True)
        if first_row_number == 1
    }
    if missing := [
        column for column in columns if column not in first_position_by_name
    ]:
        raise WorkbookValidationError(f"missing columns: {', '.join(missing)}")
    positions = [first_position_by_name[column] for column in columns]
    return (
        (row_number, [cells.get(position) for position in positions])
        for row_number, cells in rows
    )


def _iter_sheet_rows(
    archive: zipfile.ZipFile, sheet_name: str | None
) -> Iterator[SheetRow]:
    """Yield each non-empty sheet row as its row number and its non-empty cells keyed by column number."""
    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    namespace = workbook.tag.removesuffix("workbook")
    sheets = [
        sheet
        for sheet in workbook.iter(f"{namespace}sheet")
        if sheet_name in (None, sheet.get("name"))
    ]
    if not sheets:
        raise WorkbookValidationError(
            "no tabs" if sheet_name is None else f"no tab named {sheet_name}"
        )

    part_paths, shared_strings = {}, []
    for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
        part_paths[rel.attrib["Id"]] = part_path = posixpath.normpath(
            posixpath.join("/xl", rel.attrib["Target"])
        )[1:]
        if rel.attrib["Type"].endswith("/sharedStrings"):
            shared_strings = [
                _extract_string_text(item, namespace)
                for item in _iter_xml_elements(archive, part_path, f"{namespace}si")
            ]
    (rel_id,) = (
        value for attribute, value in sheets[0].items() if attribute.endswith("}id")
    )

    row_number = 0
    for row in _iter_xml_elements(archive, part_paths[rel_id], f"{namespace}row"):
        row_number = int(row.get("r", row_number + 1))
        column_number = 0
        cells = {}
        if not 1 <= row_number <= _MAX_SHEET_ROW:
            raise ValueError(f"row number {row_number}")
        for cell in row:
            address = cell.get("r")
            column_number = (
                _parse_column_number(address.rstrip("0123456789"))
                if address
                else column_number + 1
            )
            if text := _get_cell_text(cell, shared_strings, namespace):
                cells[column_number] = text
        if cells:
            yield row_number, cells


def _iter_xml_elements(
    archive: zipfile.ZipFile, part_path: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Yield elements matching ``tag``. Large parts are parsed incrementally, which is slower but saves memory."""
    if archive.getinfo(part_path).file_size <= _LARGE_PART_BYTES:
        yield from ElementTree.fromstring(archive.read(part_path)).iter(tag)
        return
    with archive.open(part_path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag == tag:
                yield element
                element.clear()


def _parse_column_number(letters: str) -> int:
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("@")
    return number


def _get_cell_text(
    cell: ElementTree.Element, shared_strings: list[str], namespace: str
) -> str | None:
    cell_type = cell.get("t")
    if cell_type == "inlineStr":
        item = cell.find(f"{namespace}is")
        return None if item is None else _extract_string_text(item, namespace)
    raw_value = cell.findtext(f"{namespace}v")
    return (
        shared_strings[int(raw_value)] if cell_type == "s" and raw_value else raw_value
    )


def _extract_string_text(item: ElementTree.Element, namespace: str) -> str:
    """Concatenate a string item's plain text and rich text runs, ignoring phonetic hints."""
    text = item.findtext(f"{namespace}t", "")
    for run in item.findall(f"{namespace}r"):
        text += run.findtext(f"{namespace}t", "")
    return _ESCAPE_SEQUENCE_PATTERN.sub(_unescape, text) if "_x" in text else text


def _unescape(escapes: re.Match) -> str:
    return bytes.fromhex(re.sub("[_x]", "", escapes.group())).decode(
        "utf-16-be", "replace"
    )
