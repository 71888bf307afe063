"""Table panels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by, row_number, struct

from watchtally.functions.labels import (
    SERIES_KEY,
    label,
    label_columns,
    label_text,
    render_template,
)
from watchtally.functions.numbers import safe_divide
from watchtally.functions.selectors import PRESENT, Selector, select
from watchtally.functions.times import LOOKBACK, STEP
from watchtally.operators.instants import (
    INSTANT_KEYS,
    instant_rates,
    instant_values,
    prefilter_samples,
    filter_by_selectors,
    with_instants,
)
from watchtally.operators.joins import union_by_name
from watchtally.plans.capacity.nodes import NODE_JOB
from watchtally.plans.capacity.pods import (
    CONTAINER_CPU,
    LIMITS,
    REQUESTS,
    active_pod_totals,
)
from watchtally.plans.health.services import RATE_IN
from watchtally.sources.samples import read_samples
from watchtally.sources.tables import TableSource


def panel_namespace_cpu_table(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the pod count and CPU usage, requests and limits per namespace. Unreported metrics are null."""
    samples = read_samples(spark, data)
    namespace = label("namespace").alias("namespace")
    value = col("value")
    requests = REQUESTS.where(resource="cpu")
    limits = LIMITS.where(resource="cpu")
    metric_dfs = [
        instant_values(samples, select("kube_pod_owner")).select(
            *INSTANT_KEYS, namespace, value.alias("pods")
        ),
        instant_rates(samples, CONTAINER_CPU).select(
            *INSTANT_KEYS, namespace, value.alias("cpu_usage")
        ),
        active_pod_totals(samples, cpu_requests=requests, cpu_limits=limits),
    ]
    metric_columns = ["pods", "cpu_usage", "cpu_requests", "cpu_limits"]
    usage_ratios = {
        f"usage_of_{kind}": safe_divide(col("cpu_usage"), col(f"cpu_{kind}"))
        for kind in ("requests", "limits")
    }
    return (
        union_by_name(metric_dfs)
        .groupBy(*INSTANT_KEYS, "namespace")
        .agg(*(F.sum(name).alias(name) for name in metric_columns))
        .dropna(how="all", subset=metric_columns)
        .withColumns(usage_ratios)
    )


def panel_disk_table(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return the latest size, available space and derived usage of each node's mounts, ranked by mount point."""
    size, available = (
        select(
            f"node_filesystem_{name}_bytes",
            job=NODE_JOB,
            fstype=PRESENT,
            mountpoint=PRESENT,
        )
        for name in ("size", "avail")
    )

    def get_latest_value(selector: Selector) -> Column:
        return F.max(selector.value(struct("eval_ts", "value")))["value"]

    return (
        instant_values(read_samples(spark, data), size, available)
        .groupBy(
            "cluster",
            *label_columns("instance"),
            label("mountpoint").alias("mounted_on"),
        )
        .agg(
            get_latest_value(size).alias("size_bytes"),
            get_latest_value(available).alias("available_bytes"),
        )
        .withColumn("used_bytes", col("size_bytes") - col("available_bytes"))
        .withColumn("used_ratio", safe_divide(col("used_bytes"), col("size_bytes")))
        .withColumn(
            "mount_rank",
            row_number().over(
                Window.partitionBy("cluster", "instance").orderBy("mounted_on")
            ),
        )
    )


def panel_labels_to_fields(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each component's version history from its build info labels."""
    selectors = [select("kubernetes_build_info")]
    time_range_aggs = [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]
    samples = prefilter_samples(read_samples(spark, data), selectors)
    series = (
        samples.withColumns({"first_seen": col("ts"), "last_seen": col("ts")})
        .groupBy(*SERIES_KEY)
        .agg(*time_range_aggs)
    )
    max_last_seen = F.max("last_seen").over(
        Window.partitionBy("cluster", "job", "instance")
    )
    return (
        filter_by_selectors(series, selectors)
        .groupBy(
            "cluster",
            *label_columns("job", "instance"),
            label("git_version").alias("version"),
        )
        .agg(*time_range_aggs)
        .withColumn("is_current", col("last_seen") == max_last_seen)
    )


def panel_series_reduce(
    spark: SparkSession,
    data: TableSource,
    selector: Selector = RATE_IN,
    legend: str = "{{ $labels.kubernetes_pod_name }} - {{ $labels.topic }}",
) -> DataFrame:
    """Return a graph legend with each series' templated name and its mean, minimum, maximum and latest value."""
    series_stats = (
        with_instants(
            prefilter_samples(read_samples(spark, data), [selector]), LOOKBACK, STEP
        )
        .groupBy("eval_ts", *SERIES_KEY)
        .agg(max_by("value", "ts").alias("value"))
        .groupBy(*SERIES_KEY)
        .agg(
            count("*").alias("n_points"),
            avg("value").alias("avg_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            max_by("value", "eval_ts").alias("current_value"),
        )
    )
    stat_columns = series_stats.drop(*SERIES_KEY).columns
    name_columns = [
        label_text().alias("label_text"),
        render_template(lit(legend)).alias("legend"),
    ]
    return filter_by_selectors(series_stats, [selector]).select(
        "cluster", *name_columns, *stat_columns
    )
