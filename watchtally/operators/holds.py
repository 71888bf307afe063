"""Track how long a condition has been true. Inputs have at most one row per key and evaluation timestamp.

The row count per key is therefore bounded by the time range, regardless of the number of underlying samples or series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, unix_seconds, when

from watchtally.functions.times import STEP


def with_firing(
    rows: DataFrame,
    keys: Sequence[str],
    hold_seconds: int,
    step: int = STEP,
    condition: Column | None = None,
) -> DataFrame:
    """Add ``firing``: whether the key has had a row, meeting ``condition`` if given, at every step for ``hold_seconds``."""
    lookback_steps = math.ceil(hold_seconds / step)
    conditions = [] if condition is None else [condition]
    eval_seconds = unix_seconds("eval_ts")
    lagged_seconds = lag(eval_seconds, lookback_steps).over(
        Window.partitionBy(*keys, *conditions).orderBy("eval_ts")
    )
    is_contiguous = lagged_seconds.eqNullSafe(eval_seconds - lookback_steps * step)
    return rows.withColumn(
        "firing",
        (
            is_contiguous
            if condition is None
            else is_contiguous & condition.eqNullSafe(True)
        ),
    )


def with_active_at(
    rows: DataFrame, keys: Sequence[str], step: int | Column = STEP
) -> DataFrame:
    """Add ``active_at``: the first evaluation timestamp in the key's current run of consecutive steps."""
    window = Window.partitionBy(*keys).orderBy("eval_ts")
    eval_seconds = unix_seconds("eval_ts")
    is_run_start = ~lag(eval_seconds).over(window).eqNullSafe(eval_seconds - step)
    return rows.withColumn(
        "active_at", F.max(when(is_run_start, col("eval_ts"))).over(window)
    )


def hold_elapsed(hold_seconds: Column) -> Column:
    """Check whether at least ``hold_seconds`` have elapsed since ``active_at``."""
    return unix_seconds("eval_ts") - unix_seconds("active_at") >= hold_seconds


def alert_state(hold_seconds: Column) -> Column:
    return when(hold_elapsed(hold_seconds), "firing").otherwise("pending")


def with_run_start(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``run_start``: the start of the key's current run of adjacent periods.

    Periods are half-open intervals ``[start, end)`` in epoch seconds and must not overlap.
    """
    window = Window.partitionBy(*keys).orderBy("start")
    is_run_start = ~lag("end").over(window).eqNullSafe(col("start"))
    return periods.withColumn(
        "run_start", F.max(when(is_run_start, col("start"))).over(window)
    )


def merge_adjacent_periods(periods: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each run of adjacent periods with the same key into a single period."""
    runs = with_run_start(periods, keys).groupBy(*keys, col("run_start").alias("start"))
    return runs.agg(F.max("end").alias("end"))
