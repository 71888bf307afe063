"""Tests for pay calculations and payroll job outputs. All people and companies are fictional."""

from __future__ import annotations

import itertools

import pytest

from tests.books import DEFAULT_ROW
from tests.build import as_json, timestamp_at, append_to_tables, create_df
from tests.compare import assert_same_rows, collect_rows, read_output_rows
from watchtally.plans.payroll.pay import PAY_COLUMNS
from watchtally.plans.payroll.sheets import NUMBER_COLUMNS
from watchtally.plans.payroll.timesheets import (
    merge_uploads,
    payroll_line_archive,
    payroll_monthly,
    payroll_partial_names,
)
from watchtally.sinks.connectors import Connector

_LINE_IDS = itertools.count(1)


def line(upload_id: int = 1, **overrides) -> dict:
    numeric_cells = {name: str(DEFAULT_ROW[name]) for name in NUMBER_COLUMNS}
    return {
        **DEFAULT_ROW,
        **numeric_cells,
        "line_id": next(_LINE_IDS),
        "upload_id": upload_id,
        "uploaded_at": timestamp_at(upload_id),
        **overrides,
    }


def test_monthly_pay_matches_manual_calculation(spark, tmp_path, out_dir):
    lines = [
        line(),
        line(check_in="22", check_out="6", salary_per_month="9,999"),
        line(date="2024/01/31", check_in="8:30", ot_check_in=None),
    ]
    pay_df = payroll_monthly(
        spark,
        append_to_tables(tmp_path, timesheet_rows=lines[::-1]),
        out_dir,
        working_days=20,
    )
    expected_salary = 2100 / 20 * 2 + 4 * 10 + 5
    assert collect_rows(pay_df) == [
        (
            "Ada B Cole",
            1,
            2024,
            7,
            "Acme",
            2,
            8.0 - 17.0,
            4.0,
            2100.0,
            10.0,
            5.0,
            expected_salary,
        )
    ]


def test_null_middle_names_group_together_unless_using_partial_names(spark, tmp_path):
    input_dir = append_to_tables(
        tmp_path,
        timesheet_rows=[
            line(middle_name=None),
            line(first_name="Eli", middle_name=None),
        ],
    )
    assert collect_rows(
        payroll_monthly(spark, input_dir).select("full_name", "total_work_hours")
    ) == [(None, 16.0)]
    assert_same_rows(
        payroll_partial_names(spark, input_dir).select("full_name"),
        [("Ada Cole",), ("Eli Cole",)],
    )


@pytest.mark.parametrize(
    "job, table",
    [(payroll_monthly, "excel_result"), (payroll_line_archive, "excel_data")],
)
def test_each_run_appends_rows_with_one_processing_timestamp(
    spark, small_dir, out_dir, job, table
):
    counts = [job(spark, small_dir, out_dir).count() for _ in range(2)]
    timestamps = read_output_rows(spark, out_dir, table, "timestamp")
    assert len(timestamps) == sum(counts) and len(set(timestamps)) == 2


def test_results_are_forwarded_through_a_connector(spark, small_dir, tmp_path):
    config_path = tmp_path / "connector.json"
    config_path.write_text(
        as_json({"format": "parquet", "options": {"path": str(tmp_path / "outside")}})
    )
    pay_df = payroll_monthly(
        spark, small_dir, forward_to=Connector.from_file(str(config_path))
    )
    forwarded_df = spark.read.parquet(str(tmp_path / "outside"))
    assert forwarded_df.columns == [*PAY_COLUMNS, "timestamp"]
    assert_same_rows(forwarded_df.drop("timestamp"), pay_df)


def test_merge_keeps_latest_upload_regardless_of_run_order(spark, out_dir):
    original = [line(1, bonus="1"), line(1, first_name="Eli", bonus="2")]
    corrected = [line(2, bonus=None)]
    for lines in (corrected, original, corrected, original):
        table = merge_uploads(create_df(spark, "timesheet_rows", lines), out_dir)
    current_df = table.read().select("full_name", "bonus", "upload_id")
    assert_same_rows(current_df, [("Ada B Cole", None, 2), ("Eli B Cole", 2.0, 1)])
