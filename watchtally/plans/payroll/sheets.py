"""Timesheet column definitions and cell parsers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace, trim, when

from watchtally.functions.numbers import parse_decimal
from watchtally.functions.patterns import full_match

# Column names in the timesheet header row.
NAME_COLUMNS = ("first_name", "middle_name", "last_name")
PLAIN_COLUMNS = ("id", *NAME_COLUMNS, "date", "company_id", "company_name")
CLOCK_COLUMNS = (
    "check_in",
    "check_out",
    "break_time_check_in",
    "break_time_check_out",
    "ot_check_in",
    "ot_check_out",
)
NUMBER_COLUMNS = (*CLOCK_COLUMNS, "salary_per_month", "salary_per_hour", "bonus")
SHEET_COLUMNS = (*PLAIN_COLUMNS, *NUMBER_COLUMNS)


def parse_number(cell: Column | str) -> Column:
    """Parse a time or pay cell as a double. Commas are grouping separators, so ``8,5`` is 85; ``8:30`` is null."""
    return parse_decimal(trim(replace(cell, lit(","))))


def parse_date(cell: Column) -> Column:
    """Parse a cell as a date in strict ``yyyy/MM/dd`` format, returning null if it is invalid."""
    matches_format = full_match(cell, "(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}")
    return when(matches_format, replace(cell, lit("/"), lit("-")).try_cast("date"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Parse the time and pay columns as numbers and add ``work_date``. Invalid values become null."""
    numeric_columns = {name: parse_number(name) for name in NUMBER_COLUMNS}
    return lines.withColumns({**numeric_columns, "work_date": parse_date(col("date"))})
