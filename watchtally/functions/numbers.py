"""Floating-point arithmetic and number parsing that behave the same with ANSI mode on or off."""

from __future__ import annotations

import math
import operator

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    get,
    isnan,
    length,
    lit,
    overlay,
    printf,
    regexp_replace,
    repeat,
    replace,
    rint,
    rpad,
    sequence,
    substring_index,
    transform,
    translate,
    try_divide,
    var_pop,
    when,
)

from watchtally.functions.patterns import full_match

COMPARISONS = {
    ">": operator.gt,
    ">=": operator.ge,
    "<": operator.lt,
    "<=": operator.le,
    "==": operator.eq,
    "!=": operator.ne,
}

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_MAX_SIGNIFICANT_DIGITS = 17
_MAX_EXACT_INTEGER = 2.0**53


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and both infinities. Uses a range check to allow Parquet predicate pushdown."""
    value = col(value) if isinstance(value, str) else value
    return (value > -math.inf) & (value < math.inf)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide without raising: ``x / 0`` is infinity with the sign of ``x``, and ``0 / 0`` is NaN."""
    return when(denominator == 0, numerator * math.inf).otherwise(
        try_divide(numerator, denominator)
    )


def compare(left: Column, comparison: str | Column, right: Column | float) -> Column:
    """Apply an operator from ``COMPARISONS``, given as a string or column. NaN, which Spark sorts last, never matches."""
    right = lit(right)
    if isinstance(comparison, str):
        predicate = COMPARISONS[comparison](left, right)
    else:
        ordering = (
            when(left < right, "<").when(left > right, ">").when(left == right, "=")
        )
        predicate = replace(comparison, lit("!="), lit("<>")).contains(ordering)
    return predicate & ~isnan(left) & ~isnan(right)


def variance(value: Column) -> Column:
    """Aggregate function: return the population variance, exactly 0 when all values are equal."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal with optional sign and exponent as a double. Invalid input returns null."""
    return when(full_match(text, _DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a bigint. Invalid input or overflow returns null."""
    return when(full_match(text, r"[+-]?[0-9]++"), text.try_cast("bigint"))


def format_decimal(value: Column) -> Column:
    """Format a finite ``value`` as the shortest decimal string that round-trips, with no exponent or trailing ``.0``."""
    is_exact_integer = (F.abs(value) < _MAX_EXACT_INTEGER) & (value == rint(value))
    precisions = sequence(lit(0), lit(_MAX_SIGNIFICANT_DIGITS - 1))
    candidates = transform(
        precisions,
        lambda precision: printf(format_string("%%.%de", precision), F.abs(value)),
    )
    lossless_candidates = F.filter(
        candidates, lambda text: text.cast("double") == F.abs(value)
    )
    digits = get(
        transform(F.slice(lossless_candidates, 1, 1), _expand_scientific_notation), 0
    )
    sign = when(value < 0, "-").otherwise("")
    return when(is_exact_integer, value.try_cast("bigint").cast("string")).otherwise(
        concat(sign, digits)
    )


def format_readable(value: Column) -> Column:
    """Format any value for display with six significant digits and no trailing zeros."""
    return regexp_replace(
        format_string("%.6g", value), r"(?:\.0++|(\.[0-9]*[1-9])0++)(?=e|\z)", "$1"
    )


def _expand_scientific_notation(scientific: Column) -> Column:
    digits = translate(substring_index(scientific, "e", 1), ".", "")
    decimal_pos = substring_index(scientific, "e", -1).cast("int") + 1
    return (
        when(
            decimal_pos <= 0, concat(lit("0."), repeat(lit("0"), -decimal_pos), digits)
        )
        .when(decimal_pos >= length(digits), rpad(digits, decimal_pos, "0"))
        .otherwise(overlay(digits, lit("."), decimal_pos + 1, 0))
    )
