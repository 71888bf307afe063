"""Pay calculation shared by the batch, workbook and streaming jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    concat,
    concat_ws,
    count,
    current_timestamp,
    day,
    lit,
    min_by,
    month,
    nullif,
    when,
    year,
    zeroifnull,
)

from watchtally.plans.payroll.sheets import NAME_COLUMNS, clean_lines

WORKING_DAYS = 21

PAY_KEY = ("full_name", "month", "year", "company_id", "company_name")
RATES = ("monthly_salary", "salary_per_hour", "bonus")
PAY_COLUMNS = (
    *PAY_KEY,
    "total_work_days",
    "total_work_hours",
    "total_ot_hours",
    *RATES,
    "salary",
)
PROCESSED_AT = "timestamp"


def complete_name() -> Column:
    """Concatenate the first, middle and last names, returning null if any is null.

    All employees with a null name are aggregated into one group per company and month.
    """
    first, middle, last = NAME_COLUMNS
    return concat(first, lit(" "), middle, lit(" "), last)


def partial_name() -> Column:
    """Concatenate the non-empty name parts, returning null if there are none."""
    name_parts = [nullif(col(name), lit("")) for name in NAME_COLUMNS]
    return nullif(concat_ws(" ", *name_parts), lit(""))


def with_line_metrics(lines: DataFrame, full_name: Column) -> DataFrame:
    """Add the ``PAY_KEY`` columns and the per-line metrics for monthly aggregation to raw timesheet lines.

    Each valid date sets one bit in the ``day_bits`` bitmask, so distinct days are counted without shuffling
    a row per day. Only unparseable dates, which still count as days, are kept as strings in ``unreadable_date``.
    """
    work_date = col("work_date")
    break_hours = col("break_time_check_out") - col("break_time_check_in")
    return clean_lines(lines).withColumns(
        {
            "full_name": full_name,
            "month": month(work_date),
            "year": year(work_date),
            "day_bits": zeroifnull(
                call_function("shiftleft", lit(1).cast("long"), day(work_date))
            ),
            "unreadable_date": when(work_date.isNull(), col("date")),
            "total_work_hours": col("check_out") - col("check_in") - break_hours,
            "total_ot_hours": col("ot_check_out") - col("ot_check_in"),
            "monthly_salary": col("salary_per_month"),
        }
    )


def monthly_aggregates() -> list[Column]:
    """Return aggregate expressions over the output of ``with_line_metrics``.

    They can also merge their own partial results. Rates are taken from the row with the lowest ``line_id``.
    """
    return [
        bit_or("day_bits").alias("day_bits"),
        F.sum("total_work_hours").alias("total_work_hours"),
        F.sum("total_ot_hours").alias("total_ot_hours"),
        F.min("line_id").alias("line_id"),
        *(min_by(rate, "line_id").alias(rate) for rate in RATES),
    ]


def with_salary(monthly_totals: DataFrame, working_days: int) -> DataFrame:
    """Add ``total_work_days`` and ``salary`` to monthly aggregates, which must include ``n_unreadable_dates``."""
    base_pay = col("monthly_salary") / working_days * col("total_work_days")
    overtime_pay = col("total_ot_hours") * col("salary_per_hour")
    totals_with_days = monthly_totals.withColumn(
        "total_work_days", bit_count("day_bits") + col("n_unreadable_dates")
    )
    return totals_with_days.withColumn("salary", base_pay + overtime_pay + col("bonus"))


def monthly_pay(
    lines: DataFrame,
    working_days: int = WORKING_DAYS,
    full_name: Column | None = None,
    per: Sequence[str] = (),
    latest: Sequence[str] = (),
) -> DataFrame:
    """Compute days, hours, overtime and salary per employee, month and company from raw lines with a ``line_id``.

    ``per`` lists additional grouping columns, and ``latest`` lists columns whose maximum is included in the result.
    """
    line_metrics = with_line_metrics(
        lines, complete_name() if full_name is None else full_name
    )
    aggregates = [*monthly_aggregates(), *(F.max(name).alias(name) for name in latest)]
    monthly_totals = (
        line_metrics.groupBy(*per, *PAY_KEY, "unreadable_date")
        .agg(*aggregates)
        .groupBy(*per, *PAY_KEY)
        .agg(*aggregates, count("unreadable_date").alias("n_unreadable_dates"))
    )
    return with_salary(monthly_totals, working_days).select(*per, *PAY_COLUMNS, *latest)


def with_processed_at(df: DataFrame) -> DataFrame:
    """Add the processing timestamp, which is the same for all rows in a write."""
    return df.withColumn(PROCESSED_AT, current_timestamp())
