"""Queries for discovering series and inspecting their labels and samples."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    max_by,
    unix_seconds,
    xxhash64,
)

from watchtally.functions.json_text import parse_json_object
from watchtally.functions.labels import (
    LABEL_MAP,
    SERIES_KEY,
    label,
    label_columns,
    create_label_map,
    label_text,
    merge_labels,
    series_name,
)
from watchtally.functions.numbers import is_finite
from watchtally.functions.patterns import replace_full_match
from watchtally.functions.selectors import (
    PRESENT,
    Matcher,
    Selector,
    matches,
    not_matches,
    one_of,
    select,
)
from watchtally.functions.times import LOOKBACK, MINUTE, first_instant, utc_day
from watchtally.operators.instants import (
    INSTANT_KEYS,
    instant_values,
    filter_by_selectors,
)
from watchtally.operators.ordering import with_rank
from watchtally.sources.samples import read_samples
from watchtally.sources.tables import TableSource

FAST_RESOURCE_READS = select(
    "apiserver_request_slo_duration_seconds_bucket",
    job="apiserver",
    le="1",
    instance=PRESENT,
    verb=matches("LIST|GET"),
    scope=matches("resource|"),
    subresource=not_matches("proxy|attach|log|exec|portforward"),
)

# A dashboard variable holds a list of exact values, or ALL.
ALL = None
VARIABLES = {"cluster": ALL, "namespace": ("shop", "ledger", "search"), "pod": ALL}

# Regexes whose first capture group extracts a dashboard variable from a rendered series name.
CAPTURES = {
    "cluster": r'.*[^_]cluster="([^"]+)".*',
    "tenant": r'.*topic="persistent://([^/"]+)/.*',
}

# Info metrics that other series join to, mapped to the label that identifies the object within a namespace.
INFO_METRIC_JOIN_KEYS = {
    "kube_pod_info": "pod",
    "kube_replicaset_owner": "replicaset",
    "kube_persistentvolumeclaim_info": "persistentvolumeclaim",
}

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def select_by_matchers(
    spark: SparkSession, data: TableSource, selector: Selector = FAST_RESOURCE_READS
) -> DataFrame:
    """Return deduplicated raw samples of the series matching ``selector``, including non-finite values."""
    samples = (
        read_samples(spark, data)
        .where(selector.screen())
        .select(*SERIES_KEY, "ts", "value")
        .distinct()
    )
    return filter_by_selectors(samples, [selector]).select(
        "cluster", label_text().alias("label_text"), "ts", "value"
    )


def series_latest(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return each series' latest finite sample, flagged if within the lookback window just after the data ends."""
    samples = read_samples(spark, data)
    eval_time = samples.agg(first_instant(F.max("ts"), MINUTE)).scalar()
    latest_samples = (
        samples.where(is_finite("value"))
        .groupBy(*SERIES_KEY)
        .agg(F.max("ts").alias("last_ts"), max_by("value", "ts").alias("value"))
    )
    return latest_samples.select(
        "cluster",
        "metric",
        label_text(parse_json_object("labels")).alias("label_text"),
        "last_ts",
        "value",
        (unix_seconds("last_ts") >= eval_time - LOOKBACK).alias("live"),
    )


def series_grid_by_variables(
    spark: SparkSession,
    data: TableSource,
    metric: str = "container_memory_working_set_bytes",
    variables: Mapping[str, Sequence[str] | None] = VARIABLES,
    step: int = MINUTE,
) -> DataFrame:
    """Run a dashboard range query, evaluating the series matching ``variables`` every ``step`` seconds."""
    samples = read_samples(spark, data)
    filters = {name: values for name, values in variables.items() if values is not ALL}
    if "cluster" in filters:
        samples = samples.where(col("cluster").isin(*filters.pop("cluster")))
    selector = select(
        metric, **{name: one_of(*values) for name, values in filters.items()}
    )
    values = instant_values(
        samples, selector, step=step, per_series=[label_text().alias("label_text")]
    )
    return values.select(*INSTANT_KEYS, "label_text", "value")


def label_values(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return ranked distinct values per metric and label, for populating dropdowns."""
    values = (
        read_samples(spark, data)
        .select(*SERIES_KEY)
        .distinct()
        .select(
            "metric",
            explode(parse_json_object("labels")).alias("label_name", "label_value"),
        )
        .where(col("label_value") != "")
        .groupBy("metric", "label_name", "label_value")
        .agg(count("*").alias("n_series"))
    )
    ranked = with_rank(values, "value_rank", ["metric", "label_name"], ["label_value"])
    return ranked.select(
        "metric", "label_name", "label_value", "value_rank", "n_series"
    )


def label_values_capture(
    spark: SparkSession,
    data: TableSource,
    job: str = "broker",
    capture_patterns: Mapping[str, str] = CAPTURES,
) -> DataFrame:
    """Extract and rank distinct dashboard variable values from the rendered names of a job's series."""
    job_matcher = Matcher("job", "=", job)
    series = filter_by_selectors(
        read_samples(spark, data)
        .where(job_matcher.screen())
        .select(*SERIES_KEY)
        .distinct(),
        [],
    )
    name = series_name(
        merge_labels(LABEL_MAP, create_label_map(cluster=col("cluster")))
    )
    captured = create_label_map(
        **{
            variable: replace_full_match(col("name"), pattern)
            for variable, pattern in capture_patterns.items()
        }
    )
    values = (
        series.where(job_matcher.test())
        .select(name.alias("name"))
        .select(explode(captured).alias("variable_name", "captured"))
        .dropna()
        .distinct()
    )
    return with_rank(values, "value_rank", ["variable_name"], ["captured"])


def match_conflicts(
    spark: SparkSession,
    data: TableSource,
    join_keys: Mapping[str, str] = INFO_METRIC_JOIN_KEYS,
) -> DataFrame:
    """Find objects with multiple info series at the same instant, which would make a many-to-one join fail."""
    values = instant_values(read_samples(spark, data), *map(select, join_keys))
    object_name = label(create_label_map(**join_keys)[col("metric")]).alias(
        "object_name"
    )
    return (
        values.groupBy(
            *INSTANT_KEYS, "metric", *label_columns("namespace"), object_name
        )
        .count()
        .where(col("count") > 1)
        .groupBy("metric", "cluster", "namespace", "object_name")
        .agg(
            count("*").alias("n_instants"),
            F.min("eval_ts").alias("first_ts"),
            F.max("eval_ts").alias("last_ts"),
            F.max("count").alias("max_series"),
        )
    )


def series_cardinality_approx(spark: SparkSession, data: TableSource) -> DataFrame:
    """Compute daily and overall row counts and approximate series cardinality per metric, for storage sizing.

    Only fixed-size HyperLogLog sketches are shuffled. Overall estimates come from merging the daily sketches.
    """
    sketch = hll_sketch_agg(xxhash64("cluster", "labels"), _SKETCH_BITS)
    daily_sketches = (
        read_samples(spark, data)
        .groupBy(utc_day("ts").alias("sample_day"), "metric")
        .agg(count("*").alias("n_rows"), sketch.alias("sketch"))
    )
    return (
        daily_sketches.withColumn("sample_day", explode(array("sample_day", lit(None))))
        .groupBy("metric", "sample_day")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_series"),
        )
    )
