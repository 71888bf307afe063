"""Prevent an expensive expression from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but block pushdown of downstream filters that reference it.

    Catalyst pushes a filter below a projection by inlining the projected expression once per
    reference. It does not push a filter below a generator whose output it references, so the
    expression is wrapped in an ``explode`` of a single-element array.
    """
    return df.withColumn(name, explode(array(expr)))
