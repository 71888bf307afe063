"""Compare the metrics referenced by the catalogue with the stored metrics."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from watchtally.operators.joins import union_by_name
from watchtally.plans.catalogue.backfill import raw_metrics, standard_rules
from watchtally.plans.catalogue.entries import ALERT, HELPER, PANEL, RECORD, Entry
from watchtally.plans.catalogue.panels import standard_panels
from watchtally.sources.samples import read_all_samples
from watchtally.sources.tables import TableSource, create_config_df

_COUNT_COLUMN_BY_KIND = {
    RECORD: "n_records",
    HELPER: "n_records",
    ALERT: "n_alerts",
    PANEL: "n_panels",
}


def metric_usage_report(
    spark: SparkSession, data: TableSource, entries: Sequence[Entry] | None = None
) -> DataFrame:
    """Report each metric's row count and the number of rules and panels that reference it.

    The ``status`` is ``unread`` for a stored metric that is unused and could be dropped, ``missing``
    for a referenced metric with no rows (so some rules can never fire), and ``read`` otherwise.
    """
    entries = [*standard_rules(), *standard_panels()] if entries is None else entries
    required_metrics = raw_metrics(entries)
    reference_counts = defaultdict(Counter)
    for entry in entries:
        for metric in entry.sources & required_metrics:
            reference_counts[metric][_COUNT_COLUMN_BY_KIND[entry.kind]] += 1
    rows = ({"metric": metric, **counts} for metric, counts in reference_counts.items())
    references = create_config_df(
        spark, rows, "metric string, n_records bigint, n_alerts bigint, n_panels bigint"
    )

    per_cluster = read_all_samples(spark, data).groupBy("metric", "cluster")
    sample_stats = per_cluster.agg(
        count("*").alias("n_rows"), F.max("ts").alias("last_ts")
    )
    totals = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_rows", "n_records", "n_alerts", "n_panels")
    )
    n_references = col("n_records") + col("n_alerts") + col("n_panels")
    return (
        union_by_name([sample_stats, references])
        .groupBy("metric")
        .agg(
            count("cluster").alias("n_clusters"),
            F.max("last_ts").alias("last_ts"),
            *totals,
        )
        .withColumn(
            "status",
            when(col("n_rows") == 0, "missing")
            .when(n_references == 0, "unread")
            .otherwise("read"),
        )
    )
