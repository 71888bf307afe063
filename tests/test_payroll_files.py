"""Tests for the workbook and CSV jobs against simple reference readers. The corrupt files are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
import re
import zipfile
from pathlib import Path
from xml.etree import ElementTree

import pytest

from tests.books import (
    DEFAULT_ROW,
    write_bucket_objects,
    read_worksheets,
    read_timesheet,
    sheet_xml,
    build_timesheet,
    workbook,
)
from tests.build import as_json, timestamp_at, append_to_tables, load
from tests.compare import assert_same_rows, collect_rows, run_sql, read_output_rows
from watchtally.plans.payroll.files import (
    csv_convert,
    csv_to_workbooks,
    payroll_workbook_job,
    sheet_digit_total,
    workbook_bulk_read,
)
from watchtally.plans.payroll.sheets import SHEET_COLUMNS
from watchtally.plans.payroll.sql import PAYROLL_MONTHLY_SQL
from watchtally.plans.payroll.status import STATUS_FIELDS, payroll_status_messages
from watchtally.sinks.tables import KeyedTable
from watchtally.sources.workbooks import decode_workbooks

HEADER = ",".join(SHEET_COLUMNS)
EDGE_CASE_OBJECTS = {
    "odd/100% [sure] + é.xlsx": build_timesheet(
        {}, {"company_id": "7.0"}, dict.fromkeys(SHEET_COLUMNS), {"bonus": " 1&2 "}
    ),
    "odd/twice named.xlsx": workbook(
        {
            "hours": sheet_xml(
                [
                    ["bonus", "note", *SHEET_COLUMNS],
                    [9, None, *DEFAULT_ROW.values()],
                    [None, "only a note"],
                ]
            )
        }
    ),
    "odd/late header.xlsx": workbook(
        {"sheet1": sheet_xml([[], SHEET_COLUMNS, ["007", "-1", "1.0", " 2", 3]])}
    ),
    "odd/second tab.xlsx": workbook(
        {"notes": "", "sheet1": sheet_xml([SHEET_COLUMNS, [], [1, "2"], [1, "2"]])}
    ),
    "odd/header only.xlsx": workbook({"sheet1": sheet_xml([SHEET_COLUMNS])}),
    "odd/cut off.xlsx": build_timesheet({})[:-40],
    "odd/empty.xlsx": b"",
    "odd/quotes.csv": '\ufefflast_name,id,x\r\n\r\n"a,""b""\r\nc",+7,\n"",7.0,""\n too,few\n1,2,3,4\n x ,"8",'.encode(),
    "odd/header only.csv": HEADER.encode(),
    "odd/empty.csv": b"",
    "_a.xlsx": build_timesheet({}),
    ".b.xlsx": build_timesheet({}),
    "_late/in/a/deep/folder/c:d.xlsx": build_timesheet({}),
    "_dir/c.csv": b"id\n1",
}


@pytest.fixture(scope="module")
def objects(data_dir) -> dict[str, bytes]:
    return {
        row["object_name"]: row["content"]
        for row in load(data_dir, "bucket_objects").to_pylist()
    } | EDGE_CASE_OBJECTS


@pytest.fixture(scope="module")
def bucket(objects, tmp_path_factory) -> str:
    return write_bucket_objects(
        tmp_path_factory.mktemp("bucket") / "uploads [é]", objects
    )


@pytest.fixture(scope="module")
def timesheets(objects) -> dict[str, dict | None]:
    return {
        name: read_timesheet(content)
        for name, content in objects.items()
        if name.endswith(".xlsx")
    }


def write_bucket_table(
    base_dir: Path, objects: dict[str, bytes], **other_tables
) -> str:
    rows = [
        {"object_name": name, "uploaded_at": timestamp_at(0), "content": content}
        for name, content in objects.items()
    ]
    return append_to_tables(base_dir, bucket_objects=rows, **other_tables)


def parse_int(text: str | None) -> int | None:
    return int(text) if re.fullmatch("[+-]?[0-9]+", text or "") else None


def parse_csv_records(content: bytes) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
        if record
    ]


def test_bulk_read_returns_all_rows_and_reports_rejected_objects(
    spark, bucket, timesheets, out_dir
):
    expected = [
        (name, n, *line.values())
        for name, lines in timesheets.items()
        for n, line in (lines or {}).items()
    ]
    assert_same_rows(workbook_bulk_read(spark, bucket, out_dir), expected)
    rejected = dict(
        read_output_rows(spark, out_dir, "rejected_objects", "object_name", "problem")
    )
    assert rejected.keys() == {
        name for name, lines in timesheets.items() if lines is None
    }
    assert rejected["odd/empty.xlsx"] == "empty"
    assert rejected["odd/cut off.xlsx"].startswith("unreadable")
    assert rejected["odd/late header.xlsx"].startswith(
        "missing columns: id, first_name"
    )


@pytest.mark.parametrize("padding", [0, 5_000_000], ids=["small", "large"])
def test_decodes_all_cell_encodings(spark, padding):
    shared_strings = [
        '<t xml:space="preserve"> a </t>',
        "<r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh>",
        "<t/>",
    ]
    cells_xml = '<c t="s"><v>0</v></c><c t="s"><v>1</v></c><c t="s"><v>2</v></c><c><v>1E3</v></c><c r="AB9"/>'
    cells_xml += '<c t="str"><f>A1</f><v>sum</v></c><c t="inlineStr"><is><t>a_x000D_&amp;_x005F_x0041_</t></is></c>'
    valid_content = workbook(
        {
            "tab": f'<row/>{" " * padding}<row r="9">{cells_xml}</row><row><c><v>5</v></c></row>'
        },
        shared_strings,
    )
    corrupt_content = workbook(
        {"tab": '<row r="2"><c><v>1</v></c></row><row><c t="s"><v>3</v></c></row>'}
    )
    decoded_df = decode_workbooks(
        spark.createDataFrame(
            [("sound", valid_content), ("broken", corrupt_content)],
            ["object_name", "content"],
        )
    )
    expected = [
        ("sound", None, None),
        ("sound", 9, [" a ", "rich", "1E3", "sum", "a\r&_x0041_"]),
        ("sound", 10, ["5"]),
    ]
    assert_same_rows(decoded_df.where("problem is null").drop("problem"), expected)


def test_payroll_per_workbook_matches_reference_sql(
    spark, bucket, timesheets, tmp_path, out_dir
):
    rows = []
    for name, lines in timesheets.items():
        for row_number, line in (lines or {}).items():
            # Embed the workbook name in company_name so the query aggregates each workbook separately.
            company = {
                "company_id": parse_int(line["company_id"]),
                "company_name": as_json([name, line["company_name"]]),
            }
            rows.append({**line, **company, "line_id": row_number, "id": None})
    expected = []
    for row in collect_rows(
        run_sql(PAYROLL_MONTHLY_SQL, append_to_tables(tmp_path, timesheet_rows=rows))
    ):
        name, company_name = json.loads(row[4])
        expected.append((name, *row[:4], company_name, *row[5:]))
    assert_same_rows(
        payroll_workbook_job(spark, bucket, out_dir, whole_bucket=True), expected
    )
    published_names = [
        json.loads(payload)["input_object_name"]
        for (payload,) in read_output_rows(spark, out_dir, "topics/*", "value")
    ]
    assert sorted(published_names) == sorted(
        name for name, lines in timesheets.items() if lines is not None
    )


def test_rerun_upserts_rows_and_unset_names_use_default_workbook(
    spark, tmp_path, out_dir
):
    bucket_dir = tmp_path / "bucket"
    write_bucket_objects(
        bucket_dir,
        {
            "input.xlsx": build_timesheet({}, {"first_name": "Eli"}),
            "other.xlsx": build_timesheet({}),
        },
    )
    write_bucket_objects(tmp_path, {"outside.xlsx": build_timesheet({})})
    payroll_workbook_job(spark, str(bucket_dir), out_dir)
    write_bucket_objects(bucket_dir, {"input.xlsx": build_timesheet({"bonus": 50})})
    requested_names = ["", None, "${EXCEL_FILE_URL}", "nowhere.xlsx", "../outside.xlsx"]
    pay_df = payroll_workbook_job(
        spark, str(bucket_dir), out_dir, requested_names
    ).select("object_name", "full_name", "bonus")
    assert_same_rows(
        pay_df, [("input.xlsx", "Ada B Cole", 50.0), ("input.xlsx", "Eli B Cole", 5.0)]
    )
    assert_same_rows(
        read_output_rows(spark, out_dir, "rejected_objects", "object_name"),
        zip(requested_names[3:]),
    )


def test_status_is_not_published_when_write_fails(
    spark, tmp_path, out_dir, monkeypatch
):
    def raise_disk_full(*_) -> None:
        raise OSError("disk full")

    monkeypatch.setattr(KeyedTable, "upsert", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        payroll_workbook_job(
            spark,
            write_bucket_objects(
                tmp_path / "bucket", {"input.xlsx": build_timesheet({})}
            ),
            out_dir,
        )
    assert not Path(out_dir, "topics").exists()


def test_missing_workbook_is_reported_and_returns_no_rows(spark, tmp_path, out_dir):
    assert payroll_workbook_job(spark, str(tmp_path), out_dir).count() == 0
    assert read_output_rows(
        spark, out_dir, "rejected_objects", "object_name", "problem"
    ) == [("input.xlsx", "missing")]


def test_reads_requested_workbooks_with_hidden_file_prefixes(spark, bucket):
    pay_df = payroll_workbook_job(spark, bucket, object_names=["_a.xlsx", ".b.xlsx"])
    assert_same_rows(pay_df.select("object_name"), [("_a.xlsx",), (".b.xlsx",)])


def test_sums_digit_only_cells(spark, objects, tmp_path, out_dir):
    sheets = {
        name: (read_worksheets(content) or {}).get("sheet1")
        for name, content in objects.items()
        if name.endswith(".xlsx")
    }
    expected = []
    for name, rows in sheets.items():
        if rows is not None:
            data_rows = [
                row.values()
                for row_number, row in sorted(rows.items())
                if row_number > 1
            ]
            totals = [
                sum(float(cell) for cell in row if re.fullmatch("[0-9]+", cell))
                for row in data_rows
            ]
            expected.append(
                (name, len(totals), float(sum(totals[:1])), float(sum(totals)))
            )
    assert ("odd/second tab.xlsx", 2, 3.0, 6.0) in expected and (
        "odd/late header.xlsx",
        2,
        0.0,
        10.0,
    ) in expected
    assert_same_rows(
        sheet_digit_total(spark, write_bucket_table(tmp_path, objects), out_dir),
        expected,
    )
    rejected = read_output_rows(spark, out_dir, "rejected_objects", "object_name")
    assert_same_rows(
        rejected, [(name,) for name, rows in sheets.items() if rows is None]
    )


def test_publishes_success_messages_and_records_failed_runs(
    spark, data_dir, objects, tmp_path, out_dir
):
    runs = load(data_dir, "payroll_runs").to_pylist()
    requested_names = [
        *EDGE_CASE_OBJECTS,
        None,
        "",
        "${EXCEL_FILE_URL}",
        " input.xlsx",
        "INPUT.xlsx",
    ]
    runs += [
        {"run_id": -1 - n, "requested_at": timestamp_at(0), "file_param": name}
        for n, name in enumerate(requested_names)
    ]
    valid_names = {
        name for name, content in objects.items() if read_timesheet(content) is not None
    }
    names_by_run = {run["run_id"]: run["file_param"] for run in runs}
    names_by_run = {
        run_id: "input.xlsx" if name in (None, "", "${EXCEL_FILE_URL}") else name
        for run_id, name in names_by_run.items()
    }

    result = collect_rows(
        payroll_status_messages(
            spark, write_bucket_table(tmp_path, objects, payroll_runs=runs), out_dir
        )
    )
    assert_same_rows(
        [row[:3] for row in result],
        [(run_id, name, name in valid_names) for run_id, name in names_by_run.items()],
    )
    assert all(row[3:] == (None, None, None) for row in result if not row[2])
    published = [row for row in result if row[2]]
    for _, name, _, topic, key, payload in published:
        assert (topic, key) == ("excel_result", "result")
        assert json.loads(payload) == {
            **STATUS_FIELDS,
            "status": "success",
            "input_object_name": name,
        }
    assert_same_rows(
        read_output_rows(spark, out_dir, "topics/excel_result", "key", "value"),
        [row[4:] for row in published],
    )
    assert_same_rows(
        read_output_rows(spark, out_dir, "failed_runs", "run_id"),
        [row[:1] for row in result if not row[2]],
    )


def test_csv_convert_writes_valid_and_malformed_records_separately(
    spark, bucket, objects, out_dir
):
    expected = []
    for name in (name for name in objects if name.endswith(".csv")):
        header, *records = parse_csv_records(objects[name]) or [[]]
        for record_number, record in enumerate(records, 1):
            fields = (
                dict(zip(header[::-1], record[::-1]))
                if len(record) == len(header)
                else {}
            )
            cells = {column: fields.get(column) or None for column in SHEET_COLUMNS}
            cells |= {
                column: parse_int(cells[column]) for column in ("id", "company_id")
            }
            expected.append((name, record_number, bool(fields), *cells.values()))
    assert_same_rows(csv_convert(spark, bucket, out_dir), expected)
    converted = read_output_rows(
        spark,
        out_dir,
        "converted_records",
        "object_name",
        "record_number",
        *SHEET_COLUMNS,
    )
    assert_same_rows(converted, [(*row[:2], *row[3:]) for row in expected if row[2]])
    malformed = read_output_rows(
        spark, out_dir, "malformed_records", "object_name", "record_number", "raw_text"
    )
    assert (
        len(malformed) == len(expected) - len(converted)
        and ("odd/quotes.csv", 3, " too,few") in malformed
    )
    rejected = [
        (name, "empty")
        for name, content in objects.items()
        if name.endswith(".csv") and not content
    ]
    assert_same_rows(
        read_output_rows(spark, out_dir, "rejected_objects", "object_name", "problem"),
        rejected,
    )


def test_csv_to_workbook_round_trip_preserves_cells(spark, objects, tmp_path, out_dir):
    rng, fuzz_csv = random.Random(5), io.StringIO()
    tokens = [
        *'a7, "\r\n\t\x01<&é',
        "_x0041_",
        "_x0041",
        "]]>",
        "007",
        "1.50",
        "-0.25",
        "\U0001f600",
    ]
    csv.writer(fuzz_csv).writerows(
        [
            ["".join(rng.choices(tokens, k=rng.randrange(4))) for _ in "abc"]
            for _ in range(300)
        ]
    )
    sources = {
        name: content for name, content in objects.items() if name.endswith(".csv")
    }
    sources |= {"noise.csv": fuzz_csv.getvalue().encode(), "wide.csv": b"," * 2**14}
    records = {name: parse_csv_records(content) for name, content in sources.items()}
    workbook_names = {
        name: name[:-4] + ".xlsx" if rows else None for name, rows in records.items()
    }

    result_df = csv_to_workbooks(
        spark, write_bucket_table(tmp_path, objects | sources), out_dir
    )
    widths = {
        name: min(2**14, max(map(len, rows))) for name, rows in records.items() if rows
    }
    expected_sizes = [
        (name, workbook_names[name], 1, 1, len(records[name]), width)
        for name, width in widths.items()
    ]
    assert_same_rows(
        result_df,
        [
            *expected_sizes,
            ("wide.csv", "wide (row 1, column 16385).xlsx", 1, 16385, 1, 1),
        ],
    )
    rejected = read_output_rows(
        spark, out_dir, "rejected_objects", "object_name", "problem"
    )
    assert_same_rows(
        rejected,
        [(name, "empty") for name in workbook_names if not workbook_names[name]],
    )
    workbooks_df = spark.read.parquet(f"{out_dir}/converted_workbooks").dropna()
    cells_df = (
        decode_workbooks(workbooks_df)
        .where("sheet_row is not null")
        .select("object_name", "sheet_row", "cells")
    )
    lines = [
        (name, *line)
        for name, rows in records.items()
        if workbook_names[name]
        for line in enumerate(rows[1:], 2)
    ]
    assert_same_rows(
        cells_df,
        [
            (name, row_number, list(filter(None, row)))
            for name, row_number, row in lines
            if any(row)
        ],
    )
    projected_df = decode_workbooks(
        workbooks_df.where("object_name = 'odd/quotes.csv'"),
        columns=["id", "last_name"],
    )
    assert collect_rows(projected_df.where("sheet_row = 3").select("cells")) == [
        (["7.0", None],)
    ]


def test_csv_exceeding_sheet_limits_is_split_without_data_loss(
    spark, tmp_path, out_dir
):
    rows = [
        [f"r{row}c{column}" for column in range(1, 9 - row % 3)] for row in range(1, 12)
    ]
    input_dir = write_bucket_table(
        tmp_path, {"big.csv": "\n".join(map(",".join, rows)).encode()}
    )
    assert (
        csv_to_workbooks(spark, input_dir, out_dir, tab_rows=4, tab_columns=3).count()
        == 9
    )
    cells = []
    for content, first_row, first_column in read_output_rows(
        spark, out_dir, "converted_workbooks", "content", "first_row", "first_column"
    ):
        sheet = zipfile.ZipFile(io.BytesIO(content)).read("xl/worksheets/sheet1.xml")
        for row, row_element in enumerate(ElementTree.fromstring(sheet)[0], first_row):
            cells += [
                (f"r{row}c{column}", "".join(cell.itertext()))
                for column, cell in enumerate(row_element, first_column)
            ]
    assert sorted(cells) == sorted((cell, cell) for row in rows for cell in row)
