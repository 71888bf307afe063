"""Convert raw samples to one row per series and evaluation instant, for windows spanning a few steps.

Each operator needs one scan and one shuffle. Map-side aggregation collapses duplicate rows before the shuffle,
and each group holds at most an hour of one series, so no cluster, metric or series can cause skew. Results
contain ``eval_ts``, the ``SERIES_KEY`` columns and ``label_map``. Columns passed as ``per_series`` are computed
where it is cheapest, before each hourly chunk is exploded into instants.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    timestamp_seconds,
    zip_with,
)

from watchtally.functions import points
from watchtally.functions.labels import SERIES_KEY, with_label_map
from watchtally.functions.logic import any_of
from watchtally.functions.numbers import is_finite
from watchtally.functions.points import POINTS
from watchtally.functions.selectors import Selector
from watchtally.functions.times import (
    HOUR,
    LOOKBACK,
    STEP,
    ceil_to,
    first_instant,
    floor_to_hour,
    hours_between,
    instants_between,
    last_instant,
)
from watchtally.operators.bundles import STRETCH, time_bucket
from watchtally.operators.chunks import explode_point_pairs, pack_chunks

INSTANT_KEYS = ("eval_ts", "cluster")


def prefilter_samples(samples: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Return the finite samples that may match a selector, or all finite samples if there are no selectors."""
    finite_samples = samples.where(is_finite("value"))
    return (
        finite_samples.where(any_of(selector.screen() for selector in selectors))
        if selectors
        else finite_samples
    )


def filter_by_selectors(df: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Add ``label_map`` and apply the full selector match to rows that passed ``prefilter_samples``."""
    decoded = with_label_map(df)
    if not any(selector.matchers for selector in selectors):
        return decoded
    return decoded.where(any_of(selector.test() for selector in selectors))


def explode_instants(
    df: DataFrame, first: Column, last: Column, step: int | Column
) -> DataFrame:
    """Explode each row into one row per ``eval_ts`` from ``first`` to ``last`` (epoch seconds, inclusive)."""
    exploded = df.withColumn("eval_ts", explode(instants_between(first, last, step)))
    return exploded.withColumn("eval_ts", timestamp_seconds("eval_ts"))


def with_instants(df: DataFrame, window: int | Column, step: int | Column) -> DataFrame:
    """Explode each row into one row per ``eval_ts`` whose window contains its ``ts``."""
    first = first_instant("ts", step)
    if isinstance(window, int) and isinstance(step, int) and window == step:
        return df.withColumn("eval_ts", timestamp_seconds(first))
    return explode_instants(df, first, last_instant("ts", window, step), step)


def aggregate_over_time(
    samples: DataFrame,
    *selectors: Selector,
    aggregates: Sequence[Column],
    window: int = LOOKBACK,
    step: int = STEP,
) -> DataFrame:
    """Aggregate finite samples per series and window. Input rows are not deduplicated."""
    windowed = with_instants(prefilter_samples(samples, selectors), window, step)
    return filter_by_selectors(
        windowed.groupBy("eval_ts", *SERIES_KEY).agg(*aggregates), selectors
    )


def instant_values(
    samples: DataFrame,
    *selectors: Selector,
    step: int = STEP,
    per_series: Sequence[Column] = (),
) -> DataFrame:
    """Return each series' latest finite ``value`` in the lookback window. Empty windows produce no row."""
    if step >= LOOKBACK:
        latest = max_by("value", "ts").alias("value")
        return aggregate_over_time(
            samples, *selectors, aggregates=[latest], step=step
        ).select("*", *per_series)
    # With a step shorter than the lookback, a sample covers several instants, so explode only after the shuffle.
    chunks = filter_by_selectors(
        lookback_chunks(prefilter_samples(samples, selectors), step), selectors
    )
    periods = value_periods(chunks.select("*", *per_series), step)
    return explode_instants(periods, col("start"), col("end") - step, step).drop(
        "start", "end"
    )


def lookback_chunks(finite_samples: DataFrame, step: int) -> DataFrame:
    """Pack samples into hourly chunks that cover the lookback window of every instant in the hour."""
    hours = hours_between(first_instant("ts", step), last_instant("ts", LOOKBACK, step))
    return pack_chunks(finite_samples.withColumn("hour", explode(hours)))


def value_periods(chunks: DataFrame, step: int) -> DataFrame:
    """Return each ``value`` in ``lookback_chunks`` with the interval ``[start, end)`` in which it is the latest."""
    hour = col("hour")
    start = greatest(first_instant("point.ts", step), ceil_to(hour, step))
    stale_at = last_instant("point.ts", LOOKBACK, step) + step
    end = least(stale_at, first_instant("next.ts", step), ceil_to(hour + HOUR, step))
    periods = explode_point_pairs(chunks).withColumns(
        {"start": start, "end": end, "value": col("point.value")}
    )
    return periods.where(col("start") < col("end")).drop(
        "chunk_hash", "hour", "point", "next"
    )


def sample_windows(
    samples: DataFrame,
    *selectors: Selector,
    window: int = LOOKBACK,
    step: int = STEP,
    per_series: Sequence[Column] = (),
) -> DataFrame:
    """Collect distinct finite samples per series and window into ``points``, for use with ``functions.points``."""
    chunks = filter_by_selectors(
        window_chunks(prefilter_samples(samples, selectors), window, step), selectors
    )
    return explode_windows(chunks.select("*", *per_series))


def window_chunks(
    finite_samples: DataFrame,
    window: int | Column,
    step: int | Column,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Return one row per series and hour, with the points of each non-empty evaluation window in ``windows``.

    If ``extra_keys`` includes ``STRETCH``, a sample is assigned only to instants in that column's time bucket.
    """
    windowed = with_instants(finite_samples, window, step).withColumn(
        "hour", floor_to_hour("eval_ts")
    )
    if STRETCH in extra_keys:
        windowed = windowed.where(time_bucket("eval_ts") == col(STRETCH))
    chunks = pack_chunks(windowed, ("eval_ts", "ts", "value"), extra_keys)
    size = F.size(POINTS)

    def is_window_start(pos: Column) -> Column:
        return ~get(POINTS, pos - 1)["eval_ts"].eqNullSafe(
            get(POINTS, pos - 2)["eval_ts"]
        )

    def slice_window(start_pos: Column, next_start_pos: Column) -> Column:
        return F.slice(
            POINTS, start_pos, coalesce(next_start_pos, size + 1) - start_pos
        )

    indexed = chunks.withColumn(
        "places", F.filter(sequence(lit(1), size), is_window_start)
    )
    return indexed.select(
        *SERIES_KEY,
        *extra_keys,
        zip_with("places", F.slice("places", 2, size), slice_window).alias("windows"),
    )


def explode_windows(chunks: DataFrame) -> DataFrame:
    """Explode ``window_chunks`` output into one row per instant, with ``eval_ts`` and ``points``."""
    exploded = chunks.withColumn(POINTS, explode_outer("windows")).drop("windows")
    return exploded.withColumn("eval_ts", points.first()["eval_ts"])


def increases(
    samples: DataFrame, *selectors: Selector, window: int = LOOKBACK, step: int = STEP
) -> DataFrame:
    """Return each counter's reset-aware increase as ``value``, for windows with at least two samples."""
    windows = sample_windows(samples, *selectors, window=window, step=step)
    return (
        windows.where(points.has_multiple_points())
        .withColumn("value", points.increase())
        .drop(POINTS)
    )


def rates(
    samples: DataFrame, *selectors: Selector, window: int = LOOKBACK, step: int = STEP
) -> DataFrame:
    """Return each counter's increase divided by the window length in seconds as ``value``."""
    return increases(samples, *selectors, window=window, step=step).withColumn(
        "value", col("value") / window
    )


def instant_rates(
    samples: DataFrame, *selectors: Selector, window: int = LOOKBACK, step: int = STEP
) -> DataFrame:
    """Return each counter's per-second rate between its last two samples in the window as ``value``."""
    windows = sample_windows(samples, *selectors, window=window, step=step)
    return (
        windows.where(points.has_multiple_points())
        .withColumn("value", points.instant_rate())
        .drop(POINTS)
    )
