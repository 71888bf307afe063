"""Streaming evaluation of recording and alerting rules.

A late sample can fall between two existing samples and change a rate or split an alert episode. These jobs
therefore store their sample history in a table partitioned by day rather than in memory. Each micro-batch
identifies the results it affects and recomputes them from that table, reading only the relevant hours.
Samples are deduplicated, so replaying a batch after a crash is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    timestamp_seconds,
    unix_seconds,
    when,
)

from watchtally.functions.labels import SERIES_KEY, label_columns, with_label_text
from watchtally.functions.logic import isin_numbers
from watchtally.functions.selectors import select
from watchtally.functions.times import (
    HOUR,
    LOOKBACK,
    STEP,
    ceil_to,
    first_instant,
    floor_to_hour,
    hours_between,
    last_instant,
    utc_day,
)
from watchtally.operators.holds import merge_adjacent_periods
from watchtally.operators.instants import (
    INSTANT_KEYS,
    increases,
    lookback_chunks,
    prefilter_samples,
)
from watchtally.plans.capacity.nodes import NODE_JOB
from watchtally.plans.health.nodes import NOT_LOOPBACK
from watchtally.plans.rules.thresholds import (
    AlertRules,
    find_breaches,
    read_alert_rules,
    rule_lookup,
    filter_rule_samples,
)
from watchtally.sinks.daily import DailyTable
from watchtally.sinks.folders import materialized, resolve_output_dir
from watchtally.sinks.samples import SAMPLE_SCHEMA
from watchtally.sources.alert_states import ALERT_STEP
from watchtally.sources.tables import TableSource, stream_table
from watchtally.streaming.runner import run_stream

RECEIVED_BYTES = select(
    "node_network_receive_bytes_total", job=NODE_JOB, device=NOT_LOOPBACK
)

_RATE_SCHEMA = "eval_ts timestamp, cluster string, instance string, bytes_per_second double, n_series bigint, day date"
_EPISODE_SCHEMA = """
    rule_id bigint, cluster string, metric string, labels string,
    active_at timestamp, fired_at timestamp, resolved_at timestamp, resolved_day date"""
_ALERT_KEY = ("rule_id", *SERIES_KEY)


def rule_record_stream(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream samples and upsert each node's five-minute receive rate into ``receive_rates``."""
    out_dir = resolve_output_dir(spark, out_dir)
    rates_table = DailyTable(
        spark,
        f"{out_dir}/receive_rates",
        _RATE_SCHEMA,
        "day",
        [*INSTANT_KEYS, "instance", "day"],
    )

    def update_rates(
        new_samples: DataFrame, samples_table: DailyTable, batch_id: int
    ) -> None:
        instant = first_instant("ts", STEP).alias("instant")
        affected_keys = new_samples.select(instant, "cluster").distinct()
        candidate_samples = _read_samples_for_hours(
            samples_table, new_samples.select(floor_to_hour("ts"))
        ).select("*", instant)
        rates_table.append(
            increases(
                (
                    candidate_samples.join(
                        affected_keys, affected_keys.columns, "left_semi"
                    )
                    if batch_id
                    else new_samples
                ),
                RECEIVED_BYTES,
            )
            .groupBy(*INSTANT_KEYS, *label_columns("instance"))
            .agg(
                (F.sum("value") / LOOKBACK).alias("bytes_per_second"),
                count("*").alias("n_series"),
            )
            .withColumn("day", utc_day("eval_ts")),
            batch_id,
        )

    sample_stream = prefilter_samples(
        stream_table(spark, data, "metric_samples"), [RECEIVED_BYTES]
    )
    _process_sample_stream(sample_stream, out_dir, "receive_rates", update_rates, every)
    return rates_table.read().drop("day")


def alert_episode_stream(
    spark: SparkSession,
    data: TableSource,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream samples and maintain each alert's activation, firing and resolution times in ``episodes``."""
    out_dir = resolve_output_dir(spark, out_dir)
    rules = read_alert_rules(spark, data)
    key_columns = [*_ALERT_KEY, "active_at", "resolved_day"]
    episodes_table = DailyTable(
        spark, f"{out_dir}/episodes", _EPISODE_SCHEMA, "resolved_day", key_columns
    )

    def update_episodes(
        new_samples: DataFrame, samples_table: DailyTable, batch_id: int
    ) -> None:
        if batch_id == 0:
            episodes_table.append(
                _build_episodes(
                    find_breaches(lookback_chunks(new_samples, ALERT_STEP), rules),
                    rules,
                ),
                batch_id,
            )
            return
        hour = _explode_hours(
            first_instant("ts", ALERT_STEP), last_instant("ts", LOOKBACK, ALERT_STEP)
        )
        affected_keys = new_samples.select(hour, *SERIES_KEY).distinct()
        lookback_hours = new_samples.select(hour).select(
            explode(array(col("hour") - HOUR, "hour"))
        )
        chunks = lookback_chunks(
            _read_samples_for_hours(samples_table, lookback_hours), ALERT_STEP
        )
        recomputed_periods = find_breaches(
            chunks.join(affected_keys, affected_keys.columns, "left_semi"), rules
        ).select(*_ALERT_KEY, "start", "end")
        existing_episodes = _get_candidate_episodes(
            episodes_table, new_samples, rules, batch_id
        ).join(affected_keys, list(SERIES_KEY), "left_semi")
        episodes_table.replace(
            existing_episodes,
            _build_episodes(
                recomputed_periods.unionByName(
                    _get_unaffected_periods(affected_keys, existing_episodes)
                ),
                rules,
            ),
            batch_id,
        )

    sample_stream = filter_rule_samples(
        stream_table(spark, data, "metric_samples"), rules
    )
    _process_sample_stream(sample_stream, out_dir, "episodes", update_episodes, every)
    return with_label_text(episodes_table.read().drop("metric", "resolved_day"))


def _process_sample_stream(
    sample_stream: DataFrame,
    out_dir: str,
    name: str,
    update_fn: Callable[[DataFrame, DailyTable, int], None],
    every: str | None,
) -> None:
    """Append each micro-batch to the samples table, then call ``update_fn`` with the batch, table and batch ID."""
    samples_table = DailyTable(
        sample_stream.sparkSession,
        f"{out_dir}/{name}_samples",
        SAMPLE_SCHEMA,
        "sample_day",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            batch_df.withColumn("sample_day", utc_day("ts"))
        ) as new_samples:
            samples_table.append(new_samples, batch_id)
            update_fn(new_samples, samples_table, batch_id)

    run_stream(
        sample_stream.writeStream.foreachBatch(process_batch), out_dir, name, every
    )


def _explode_hours(start: Column, end: Column) -> Column:
    return explode(hours_between(start, end)).alias("hour")


def _read_samples_for_hours(
    samples_table: DailyTable, hours_df: DataFrame
) -> DataFrame:
    """Read the samples for ``hours_df``, a single column of hour starts, listing only the matching day partitions."""
    hour_starts = hours_df.toDF("start").agg(collect_set("start")).first()[0]
    samples = samples_table.read(
        datetime.fromtimestamp(start, UTC).date() for start in hour_starts
    )
    return (
        samples.withColumn("hour", floor_to_hour("ts"))
        .where(isin_numbers("hour", hour_starts))
        .drop("hour")
    )


def _get_candidate_episodes(
    episodes_table: DailyTable, new_samples: DataFrame, rules: AlertRules, batch_id: int
) -> DataFrame:
    """Return episodes of the current rules that were not resolved before the day of the earliest new sample."""
    first_day = new_samples.agg(F.min("sample_day")).first()[0]
    days = [day for day in episodes_table.days() if first_day and day >= first_day]
    return episodes_table.read(days, batch_id).where(
        isin_numbers("rule_id", (rule["rule_id"] for rule in rules))
    )


def _get_unaffected_periods(affected_keys: DataFrame, episodes: DataFrame) -> DataFrame:
    """Return the segments of stored episodes that fall in unaffected hours and so remain valid."""
    start = unix_seconds("active_at")
    end = unix_seconds("resolved_at")
    hour = col("hour")
    segments = episodes.select("*", _explode_hours(start, end - 1)).join(
        affected_keys, affected_keys.columns, "left_anti"
    )
    return segments.select(
        *_ALERT_KEY,
        greatest(start, hour).alias("start"),
        least(end, hour + HOUR).alias("end"),
    )


def _build_episodes(periods: DataFrame, rules: AlertRules) -> DataFrame:
    firing_time = col("start") + ceil_to(
        greatest("for_seconds", lit(0)).cast("long"), ALERT_STEP
    )
    hold_durations = rule_lookup(periods.sparkSession, rules).select(
        "rule_id", "for_seconds"
    )
    return (
        merge_adjacent_periods(periods, _ALERT_KEY)
        .join(hold_durations, "rule_id")
        .select(
            *_ALERT_KEY,
            timestamp_seconds("start").alias("active_at"),
            timestamp_seconds(when(firing_time < col("end"), firing_time)).alias(
                "fired_at"
            ),
            timestamp_seconds("end").alias("resolved_at"),
            utc_day(timestamp_seconds("end")).alias("resolved_day"),
        )
    )
