"""Jobs that process a bucket's workbooks and CSV files, read from a directory or the ``bucket_objects`` table.

Invalid files never fail a job. They are recorded in ``rejected_objects`` with the rejection reason,
and malformed CSV records are written to ``malformed_records`` with their raw text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    col,
    concat_ws,
    count,
    explode,
    format_string,
    get,
    greatest,
    left,
    lit,
    min_by,
    sequence,
    size,
    transform,
    when,
    zeroifnull,
)

from watchtally.functions.numbers import parse_integer
from watchtally.functions.patterns import full_match
from watchtally.plans.payroll.pay import (
    PAY_KEY,
    PROCESSED_AT,
    WORKING_DAYS,
    monthly_pay,
    with_processed_at,
)
from watchtally.plans.payroll.sheets import SHEET_COLUMNS
from watchtally.plans.payroll.status import (
    publish_status,
    resolve_object_name,
    status_message,
)
from watchtally.sinks.connectors import Connector
from watchtally.sinks.folders import materialize, resolve_output_dir
from watchtally.sinks.tables import KeyedTable, append_to_table
from watchtally.sinks.workbooks import MOST_COLUMNS, MOST_ROWS, encode_workbook
from watchtally.sources.bucket import Bucket
from watchtally.sources.csv_objects import (
    parse_csv_records,
    record_fields,
    split_csv_records,
)
from watchtally.sources.tables import TableSource, read_table
from watchtally.sources.workbooks import decode_workbooks

WORKBOOK_SUFFIX, CSV_SUFFIX = ".xlsx", ".csv"


def payroll_workbook_job(
    spark: SparkSession,
    bucket_dir: str,
    out_dir: str | None = None,
    object_names: Sequence[str | None] = (),
    whole_bucket: bool = False,
    table: str = "workbook_pay",
    working_days: int = WORKING_DAYS,
    forward_to: Connector | None = None,
    status_sink: Connector | None = None,
) -> DataFrame:
    """Compute monthly pay from timesheet workbooks, upsert it into a keyed table and publish each workbook's status.

    Reads ``object_names``, or all workbooks if ``whole_bucket`` is set. Missing names, empty names and unresolved
    placeholders default to ``input.xlsx``. Reruns overwrite rows with the same key. Rows are also sent to
    ``forward_to``. Status messages are published to the topic directory and ``status_sink`` only after these writes.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    resolved_names = (
        None
        if whole_bucket
        else [resolve_object_name(name) for name in object_names or [None]]
    )
    rows = _read_timesheet_rows(Bucket(spark, bucket_dir), out_dir, resolved_names)
    lines = _to_sheet_lines(rows).withColumns(
        {"line_id": col("sheet_row"), "company_id": parse_integer(col("company_id"))}
    )
    pay = with_processed_at(monthly_pay(lines, working_days, per=["object_name"]))
    pay_table = KeyedTable(
        spark, f"{out_dir}/{table}", pay.schema, ["object_name", *PAY_KEY]
    )
    pay_table.upsert(pay, forward_to)
    publish_status(
        rows.where(col("sheet_row").isNull()), status_message(), out_dir, status_sink
    )
    return pay_table.read().drop(PROCESSED_AT)


def workbook_bulk_read(
    spark: SparkSession, bucket_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read the first sheet of every timesheet workbook in a bucket into one DataFrame, with cells as strings."""
    return _to_sheet_lines(
        _read_timesheet_rows(
            Bucket(spark, bucket_dir), resolve_output_dir(spark, out_dir)
        )
    )


def sheet_digit_total(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    sheet_name: str = "sheet1",
) -> DataFrame:
    """Sum the digit-only cells of ``sheet_name`` per workbook, for the first data row and for all data rows."""
    objects = _read_bucket_objects(spark, data, WORKBOOK_SUFFIX)
    rows = _filter_accepted_workbooks(
        materialize(decode_workbooks(objects, sheet_name)),
        resolve_output_dir(spark, out_dir),
    )
    digit_cells = F.filter("cells", lambda cell: full_match(cell, "[0-9]+"))
    row_total = zeroifnull(
        aggregate(digit_cells, lit(0.0), lambda acc, cell: acc + cell.cast("double"))
    )
    return (
        rows.withColumn("row_total", row_total)
        .groupBy("object_name")
        .agg(
            count("sheet_row").alias("data_rows"),
            zeroifnull(min_by("row_total", "sheet_row")).alias("first_row_total"),
            F.sum("row_total").alias("all_rows_total"),
        )
    )


def csv_convert(
    spark: SparkSession, bucket_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Read a bucket's CSV files with the timesheet schema and write the well-formed records as Parquet."""
    out_dir = resolve_output_dir(spark, out_dir)
    raw_records = parse_csv_records(
        Bucket(spark, bucket_dir).read_all(CSV_SUFFIX), SHEET_COLUMNS
    )
    typed_records = raw_records.withColumns(
        {name: parse_integer(col(name)) for name in ("id", "company_id")}
    )
    records = _filter_accepted_workbooks(materialize(typed_records), out_dir)
    key_columns = ["object_name", "record_number"]
    is_well_formed = col("well_formed")
    append_to_table(
        f"{out_dir}/converted_records",
        records.where(is_well_formed).select(*key_columns, *SHEET_COLUMNS),
    )
    append_to_table(
        f"{out_dir}/malformed_records",
        records.where(~is_well_formed).select(*key_columns, "raw_text"),
    )
    return records.drop("problem", "raw_text")


def csv_to_workbooks(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    tab_rows: int = MOST_ROWS,
    tab_columns: int = MOST_COLUMNS,
) -> DataFrame:
    """Turn every CSV object into workbooks with the same cells, and append these to ``converted_workbooks``.

    What does not fit one tab goes on in further workbooks, named after the ``first_row`` and ``first_column`` that
    they hold. The result has a row per workbook. Objects without a record are listed in ``rejected_objects``.
    """
    rows = col("rows")
    first_row = col("first_row")
    first_column = col("first_column")
    n_rows = size(rows)
    n_columns = zeroifnull(array_max(transform(rows, lambda row: size(row))))

    def explode_chunk_starts(length: Column, chunk_size: int) -> Column:
        return explode(sequence(lit(1), greatest(length, lit(1)), lit(chunk_size)))

    sheets = (
        _read_bucket_objects(spark, data, CSV_SUFFIX)
        .select("object_name", split_csv_records(col("content")).alias("records"))
        .withColumn("first_row", explode_chunk_starts(size("records"), tab_rows))
        .withColumn("records", F.slice("records", first_row, tab_rows))
        .hint("rebalance")
        .withColumn("rows", transform("records", record_fields))
        .withColumn("first_column", explode_chunk_starts(n_columns, tab_columns))
        .withColumn(
            "rows", transform(rows, lambda row: F.slice(row, first_column, tab_columns))
        )
    )
    stem = left("object_name", F.length("object_name") - len(CSV_SUFFIX))
    chunk_suffix = when(
        first_row + first_column > 2,
        format_string(" (row %d, column %d)", first_row, first_column),
    )
    workbooks = sheets.select(
        "object_name",
        concat_ws("", stem, chunk_suffix, lit(WORKBOOK_SUFFIX)).alias("workbook_name"),
        first_row,
        first_column,
        n_rows.alias("n_rows"),
        n_columns.alias("n_columns"),
        encode_workbook(rows).alias("content"),
        when(n_rows == 0, "empty").alias("problem"),
    )
    out_dir = resolve_output_dir(spark, out_dir)
    converted = _filter_accepted_workbooks(materialize(workbooks), out_dir).drop(
        "problem"
    )
    return append_to_table(f"{out_dir}/converted_workbooks", converted).drop("content")


def _read_bucket_objects(
    spark: SparkSession, data: TableSource, suffix: str
) -> DataFrame:
    return read_table(spark, data, "bucket_objects").where(
        col("object_name").endswith(suffix)
    )


def _read_timesheet_rows(
    bucket: Bucket, out_dir: str, object_names: Sequence[str] | None = None
) -> DataFrame:
    """Decode the named timesheet workbooks (all by default) once and return the rows of the accepted ones."""
    objects = (
        bucket.read_all(WORKBOOK_SUFFIX)
        if object_names is None
        else bucket.read_named(object_names)
    )
    return _filter_accepted_workbooks(
        materialize(decode_workbooks(objects, columns=SHEET_COLUMNS)), out_dir
    )


def _filter_accepted_workbooks(rows: DataFrame, out_dir: str) -> DataFrame:
    """Record rejected files in ``rejected_objects`` and return the rows of the accepted ones."""
    rejection_reason = col("problem")
    append_to_table(
        f"{out_dir}/rejected_objects",
        rows.where(rejection_reason.isNotNull()).select(
            "object_name", rejection_reason
        ),
    )
    return rows.where(rejection_reason.isNull())


def _to_sheet_lines(rows: DataFrame) -> DataFrame:
    cells = [
        get("cells", index).alias(name) for index, name in enumerate(SHEET_COLUMNS)
    ]
    return rows.where(col("sheet_row").isNotNull()).select(
        "object_name", "sheet_row", *cells
    )
