"""Threshold alert rules, evaluated every minute."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

from watchtally.functions.json_text import parse_json_array
from watchtally.functions.labels import (
    SERIES_KEY,
    label,
    label_text,
    render_template,
    with_label_map,
)
from watchtally.functions.numbers import compare, is_finite
from watchtally.functions.selectors import MATCHER_TYPE, passes_matchers
from watchtally.operators.holds import alert_state, with_run_start
from watchtally.operators.instants import (
    explode_instants,
    lookback_chunks,
    value_periods,
)
from watchtally.sinks.folders import resolve_output_dir
from watchtally.sources.alert_states import ALERT_STEP, threshold_alerts
from watchtally.sources.samples import read_samples
from watchtally.sources.tables import (
    TableSource,
    create_config_lookup,
    collect_config_rows,
    read_table,
)

AlertRules = Sequence[Mapping[str, Any]]
_RULE_SCHEMA = f"""
    rule_id bigint, alertname string, metric string, matchers array<{MATCHER_TYPE}>, comparison string,
    threshold double, for_seconds int, severity string, summary_template string"""


def read_alert_rules(spark: SparkSession, data: TableSource) -> AlertRules:
    rules = read_table(spark, data, "alert_rules")
    parsed_rules = rules.withColumn(
        "matchers", parse_json_array(col("matchers"), MATCHER_TYPE)
    )
    return [row.asDict(recursive=True) for row in collect_config_rows(parsed_rules)]


def rule_lookup(spark: SparkSession, rules: AlertRules) -> DataFrame:
    return create_config_lookup(spark, rules, _RULE_SCHEMA)


def filter_rule_samples(samples: DataFrame, rules: AlertRules) -> DataFrame:
    """Filter to finite samples of the rules' metrics, using a predicate that is pushed down to the scan."""
    return samples.where(
        col("metric").isin(sorted({rule["metric"] for rule in rules}))
        & is_finite("value")
    )


def find_breaches(chunks: DataFrame, rules: AlertRules) -> DataFrame:
    """Return the values from ``lookback_chunks`` that breach each rule, with their [``start``, ``end``) intervals.

    Matchers, ``label_text`` and the rendered ``summary`` are evaluated once per chunk, not once per instant.
    """
    matched_chunks = (
        with_label_map(chunks)
        .join(rule_lookup(chunks.sparkSession, rules), "metric")
        .where(passes_matchers("matchers"))
        .withColumns({"label_text": label_text(), "namespace": label("namespace")})
        .withColumn("summary", render_template(col("summary_template")))
    )
    return value_periods(matched_chunks, ALERT_STEP).where(
        compare(col("value"), col("comparison"), col("threshold"))
    )


def alert_threshold_run(
    spark: SparkSession, data: TableSource, out_dir: str | None = None
) -> DataFrame:
    """Evaluate all threshold rules and overwrite the ``alerts`` table with the pending and firing states."""
    rules = read_alert_rules(spark, data)
    chunks = lookback_chunks(
        filter_rule_samples(read_samples(spark, data), rules), ALERT_STEP
    )
    breach_periods = with_run_start(
        find_breaches(chunks, rules), ["rule_id", *SERIES_KEY]
    )
    active_periods = breach_periods.withColumn(
        "active_at", timestamp_seconds("run_start")
    )
    states = explode_instants(
        active_periods, col("start"), col("end") - ALERT_STEP, ALERT_STEP
    )
    table = threshold_alerts(spark, resolve_output_dir(spark, out_dir))
    table.restate(states.withColumn("alertstate", alert_state(col("for_seconds"))))
    return table.read().drop("namespace")
