"""Incrementally update monthly pay as timesheet lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from watchtally.operators.joins import union_by_name
from watchtally.plans.payroll.pay import (
    PAY_COLUMNS,
    PAY_KEY,
    PROCESSED_AT,
    WORKING_DAYS,
    complete_name,
    with_line_metrics,
    monthly_aggregates,
    with_processed_at,
    with_salary,
)
from watchtally.sinks.connectors import Connector
from watchtally.sinks.folders import resolve_output_dir
from watchtally.sinks.tables import KeyedTable
from watchtally.sources.tables import TableSource, stream_table
from watchtally.streaming.runner import run_stream


def payroll_stream_update(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    working_days: int = WORKING_DAYS,
    forward_to: Connector | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream timesheet lines and upsert each micro-batch's changed pay rows into ``running_pay``.

    Changed rows are also sent to ``forward_to``. The state store holds one fixed-size row per pay row and one per
    distinct unparseable date. The table's files are listed once at startup, so the cost of a batch does not grow with
    the number of earlier batches.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    line_metrics = with_line_metrics(
        stream_table(spark, data, "timesheet_rows"), complete_name()
    )
    distinct_invalid_dates = (
        line_metrics.select(*PAY_KEY, "unreadable_date")
        .dropna(subset="unreadable_date")
        .dropDuplicates()
    )
    monthly_totals = (
        union_by_name([line_metrics.drop("unreadable_date"), distinct_invalid_dates])
        .groupBy(*PAY_KEY)
        .agg(
            *monthly_aggregates(), count("unreadable_date").alias("n_unreadable_dates")
        )
    )
    pay = with_processed_at(
        with_salary(monthly_totals, working_days).select(*PAY_COLUMNS)
    )
    table = KeyedTable(spark, f"{out_dir}/running_pay", pay.schema, PAY_KEY)
    table.changes.remember_loads()
    writer = pay.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.upsert(batch_df, forward_to)
    )
    run_stream(writer, out_dir, "running_pay", every)
    return table.read().drop(PROCESSED_AT)
