"""Payroll jobs over the table of uploaded timesheet lines."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    struct,
    trim,
    when,
    zeroifnull,
)

from watchtally.plans.payroll.pay import (
    PAY_KEY,
    PROCESSED_AT,
    WORKING_DAYS,
    monthly_pay,
    partial_name,
    with_processed_at,
)
from watchtally.plans.payroll.sheets import (
    NUMBER_COLUMNS,
    PLAIN_COLUMNS,
    clean_lines,
    parse_date,
    parse_number,
)
from watchtally.sinks.connectors import Connector
from watchtally.sinks.folders import resolve_output_dir
from watchtally.sinks.tables import KeyedTable, append_to_table
from watchtally.sources.tables import TableSource, read_table

LINE_INDEX = "excel_data"
RESULT_INDEX = "excel_result"


def payroll_monthly(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    working_days: int = WORKING_DAYS,
    forward_to: Connector | None = None,
) -> DataFrame:
    """Compute work days, hours, overtime and salary per person, month and company across all uploads.

    Results are appended with a processing timestamp to the ``excel_result`` table and, if set, to ``forward_to``.
    """
    pay = monthly_pay(read_table(spark, data, "timesheet_rows"), working_days)
    return _publish(
        pay, f"{resolve_output_dir(spark, out_dir)}/{RESULT_INDEX}", forward_to
    )


def payroll_partial_names(
    spark: SparkSession, data: TableSource, working_days: int = WORKING_DAYS
) -> DataFrame:
    """Compute monthly pay, grouping people with no middle name by their partial name instead of a null key."""
    return monthly_pay(
        read_table(spark, data, "timesheet_rows"), working_days, partial_name()
    )


def payroll_line_archive(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    forward_to: Connector | None = None,
) -> DataFrame:
    """Clean all timesheet lines and append them to the ``excel_data`` index with a processing timestamp."""
    lines = clean_lines(read_table(spark, data, "timesheet_rows"))
    archive_rows = lines.select("line_id", *PLAIN_COLUMNS, "work_date", *NUMBER_COLUMNS)
    return _publish(
        archive_rows, f"{resolve_output_dir(spark, out_dir)}/{LINE_INDEX}", forward_to
    )


def payroll_cell_validation(spark: SparkSession, data: TableSource) -> DataFrame:
    """Count the blank and unparseable cells that payroll would convert to null, per upload and column."""
    lines = read_table(spark, data, "timesheet_rows")
    cells = lines.unpivot(
        ["upload_id", "line_id"], ["date", *NUMBER_COLUMNS], "column_name", "cell"
    )
    cell = col("cell")
    group_keys = ["upload_id", "column_name"]
    is_blank = coalesce(trim(cell), lit("")) == ""
    is_date = col("column_name") == "date"
    is_parseable = when(is_date, parse_date(cell).isNotNull()).otherwise(
        parse_number(cell).isNotNull()
    )

    # Pre-aggregate by invalid text to keep strings out of the aggregation buffers in the pass over all cells.
    cell_counts = cells.groupBy(
        *group_keys, when(~is_blank & ~is_parseable, cell).alias("bad_text")
    ).agg(
        count("*").alias("n_lines"),
        count_if(is_blank).alias("n_blank"),
        F.min("line_id").alias("line_id"),
    )
    is_invalid = col("bad_text").isNotNull()
    invalid_line_id = when(is_invalid, col("line_id"))
    return cell_counts.groupBy(*group_keys).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_blank").alias("n_blank"),
        F.sum(when(is_invalid, col("n_lines")).otherwise(0)).alias("n_unreadable"),
        F.min(invalid_line_id).alias("first_bad_line"),
        min_by("bad_text", invalid_line_id).alias("first_bad_text"),
    )


def merge_uploads(
    lines: DataFrame, path: str, working_days: int = WORKING_DAYS
) -> KeyedTable:
    """Compute pay separately for each upload in ``lines`` and upsert the results into the keyed table at ``path``.

    The latest upload takes precedence for each key, so runs are idempotent and order-independent.
    """
    precedence_cols = ["uploaded_at", "upload_id"]
    pay = monthly_pay(lines, working_days, per=["upload_id"], latest=["uploaded_at"])
    value_cols = [
        name for name in pay.columns if name not in (*PAY_KEY, *precedence_cols)
    ]
    latest_record = max_by(
        struct(*value_cols, *precedence_cols), struct(*precedence_cols)
    )
    latest_pay = with_processed_at(
        pay.groupBy(*PAY_KEY)
        .agg(latest_record.alias("winner"))
        .select(*PAY_KEY, "winner.*")
    )
    table = KeyedTable(
        lines.sparkSession, path, latest_pay.schema, PAY_KEY, precedence_cols
    )
    table.upsert(latest_pay)
    return table


def payroll_keyed_upsert(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    num_batches: int = 3,
) -> DataFrame:
    """Upsert all uploads into a keyed table in ``num_batches`` batches, so corrected sheets replace earlier pay rows."""
    lines = read_table(spark, data, "timesheet_rows")
    path = f"{resolve_output_dir(spark, out_dir)}/current_pay"
    upload_id = col("upload_id")
    min_id, max_id = lines.agg(
        zeroifnull(F.min(upload_id)), zeroifnull(F.max(upload_id))
    ).first()
    batch_bounds = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    for start, end in pairwise(batch_bounds):
        table = merge_uploads(lines.where(upload_id.between(start, end - 1)), path)
    return table.read().drop("uploaded_at", PROCESSED_AT)


def _publish(df: DataFrame, path: str, forward_to: Connector | None) -> DataFrame:
    written = append_to_table(path, with_processed_at(df))
    if forward_to:
        forward_to.append(written)
    return written.drop(PROCESSED_AT)
