"""Request latency from the API's duration histogram."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from watchtally.functions.labels import label, label_columns
from watchtally.functions.numbers import safe_divide
from watchtally.operators.histograms import bucket_bound, bucket_quantiles
from watchtally.operators.instants import INSTANT_KEYS, increases
from watchtally.plans.slo.objective import (
    DURATION_BUCKET,
    DURATION_COUNT,
    DURATION_SUM,
    TIMED_BUCKETS,
    verb_class,
)
from watchtally.sources.samples import read_samples
from watchtally.sources.tables import TableSource


def latency_quantiles(
    spark: SparkSession,
    data: TableSource,
    quantiles: Sequence[str] = ("0.5", "0.9", "0.99"),
) -> DataFrame:
    """Interpolate read and write latency percentiles per resource from the cumulative histogram buckets."""
    bucket_counts = (
        increases(read_samples(spark, data), TIMED_BUCKETS)
        .groupBy(
            *INSTANT_KEYS,
            *label_columns("resource"),
            verb_class(),
            bucket_bound(label("le")).alias("bound"),
        )
        .agg(F.sum("value").alias("count"))
    )
    estimates = bucket_quantiles(
        bucket_counts, [*INSTANT_KEYS, "resource", "verb_class"], lit(list(quantiles))
    )
    return estimates.withColumnRenamed("value", "seconds")


def latency_mean_slow_share(
    spark: SparkSession, data: TableSource, upper_bound: str = "1"
) -> DataFrame:
    """Compute mean latency and the fraction of requests slower than the bucket's ``upper_bound``, per verb."""
    selectors = {
        "requests": DURATION_COUNT,
        "seconds": DURATION_SUM,
        "quick": DURATION_BUCKET.where(le=upper_bound),
    }
    requests = col("requests")
    return (
        increases(read_samples(spark, data), *selectors.values())
        .groupBy(*INSTANT_KEYS, *label_columns("verb"))
        .agg(
            *(
                F.sum(selector.value()).alias(name)
                for name, selector in selectors.items()
            )
        )
        .dropna()
        .select(
            *INSTANT_KEYS,
            "verb",
            requests,
            safe_divide(1000 * col("seconds"), requests).alias("mean_ms"),
            safe_divide(requests - col("quick"), requests).alias("slow_share"),
        )
    )
