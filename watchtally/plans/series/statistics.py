"""Rates and statistics of series, over time and across series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
)

from watchtally.functions import points
from watchtally.functions.labels import label_columns, label_text
from watchtally.functions.numbers import variance
from watchtally.functions.selectors import select
from watchtally.functions.times import LOOKBACK, MINUTE
from watchtally.operators.chunks import hourly_chunks
from watchtally.operators.instants import (
    INSTANT_KEYS,
    instant_values,
    sample_windows,
    prefilter_samples,
    filter_by_selectors,
)
from watchtally.operators.ordering import exact_quantile
from watchtally.plans.capacity.pods import CONTAINER_MEMORY, pod_memory
from watchtally.sources.samples import read_samples
from watchtally.sources.tables import TableSource

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def counter_rates(
    spark: SparkSession, data: TableSource, window: int = LOOKBACK
) -> DataFrame:
    """Compute the reset-aware increase, rate and instant rate of every counter, without extrapolation."""
    counters = read_samples(spark, data).where(col("metric").endswith("_total"))
    windows = sample_windows(
        counters, window=window, per_series=[label_text().alias("label_text")]
    )
    increases = windows.where(points.has_multiple_points()).withColumn(
        "increase", points.increase()
    )
    return increases.select(
        *INSTANT_KEYS,
        "metric",
        "label_text",
        "increase",
        (col("increase") / window).alias("rate"),
        points.instant_rate().alias("irate"),
        points.count_resets().alias("n_resets"),
    )


def gauge_over_time(
    spark: SparkSession,
    data: TableSource,
    metric: str = CONTAINER_MEMORY.metric,
    window: int = 10 * MINUTE,
) -> DataFrame:
    """Compute the mean, min, max and latest value of each gauge series over a sliding window."""
    series_cols = [label_text().alias("label_text")]
    return sample_windows(
        read_samples(spark, data), select(metric), window=window, per_series=series_cols
    ).select(
        *INSTANT_KEYS,
        "label_text",
        points.count().alias("n_samples"),
        points.mean_value().alias("avg_value"),
        points.min_value().alias("min_value"),
        points.max_value().alias("max_value"),
        points.latest().alias("latest_value"),
    )


def memory_stats_by_namespace(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute the count, sum, mean, min, max, variance and exact median of container memory per namespace."""
    values = instant_values(read_samples(spark, data), CONTAINER_MEMORY)
    values = values.select(*INSTANT_KEYS, *label_columns("namespace"), "value")
    group_keys = [*INSTANT_KEYS, "namespace"]
    stats = values.groupBy(*group_keys).agg(
        count("*").alias("n_series"),
        F.sum("value").alias("sum_bytes"),
        avg("value").alias("avg_bytes"),
        F.min("value").alias("min_bytes"),
        F.max("value").alias("max_bytes"),
        variance(col("value")).alias("variance"),
    )
    return stats.join(
        exact_quantile(values, "median_bytes", "value", group_keys, 0.5), group_keys
    )


def top_pods_by_memory(
    spark: SparkSession, data: TableSource, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` pods by memory per namespace and instant. Each task shuffles only its local top N."""
    rank_window = Window.partitionBy(*INSTANT_KEYS, "namespace").orderBy(
        desc("memory_bytes"), "pod"
    )
    ranked = pod_memory(read_samples(spark, data)).withColumn(
        "pod_rank", row_number().over(rank_window)
    )
    return ranked.where(col("pod_rank") <= top_n).select(
        *INSTANT_KEYS, "namespace", "pod_rank", "pod", "memory_bytes"
    )


def memory_quantiles_approx(
    spark: SparkSession,
    data: TableSource,
    quantiles: Sequence[str] = ("0.5", "0.9", "0.99"),
) -> DataFrame:
    """Estimate container memory percentiles per namespace over the full history, for sizing resource requests."""
    chunks = filter_by_selectors(
        hourly_chunks(prefilter_samples(read_samples(spark, data), [CONTAINER_MEMORY])),
        [CONTAINER_MEMORY],
    )
    estimates = percentile_approx(
        "value", [float(quantile) for quantile in quantiles], _QUANTILE_ACCURACY
    )
    estimates_by_quantile = map_from_arrays(lit(list(quantiles)), "estimates")
    return (
        chunks.select("cluster", *label_columns("namespace"), inline(points.POINTS))
        .groupBy("cluster", "namespace")
        .agg(count("*").alias("n_samples"), estimates.alias("estimates"))
        .select("*", explode(estimates_by_quantile).alias("quantile", "approx_bytes"))
        .select("cluster", "namespace", "quantile", "n_samples", "approx_bytes")
    )
