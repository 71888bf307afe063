"""Metric sample stores, partitioned by metric and UTC day."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from watchtally.functions.labels import SERIES_KEY, label_json
from watchtally.functions.times import LOOKBACK, utc_day
from watchtally.sinks.tables import KeyedTable, Table

TimeBound = datetime | Column | None

SAMPLE_SCHEMA = "cluster string, metric string, labels string, ts timestamp, value double, sample_day date"
_PARTITION_COLUMNS = ("metric", "sample_day")
_KEY_COLUMNS = (*SERIES_KEY, "ts", "sample_day")


class SampleStore:
    """Stores scraped samples with their scrape ID and position. The first write wins for each series and timestamp."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{SAMPLE_SCHEMA}, received_at timestamp, scrape_id bigint, sample_number int"
        self.table = Table(spark, path, schema, _PARTITION_COLUMNS)

    def add(self, samples: DataFrame) -> None:
        self.table.append_missing(
            samples.withColumn("sample_day", utc_day("ts")), _KEY_COLUMNS
        )

    def scan(
        self, *metrics: str, start: TimeBound = None, end: TimeBound = None
    ) -> DataFrame:
        """Read samples for ``metrics`` (default: all) in ``[start, end)``, scanning only the matching partitions."""
        return _filter_samples(self.table.read(), metrics, start, end).drop(
            "sample_day"
        )


class RecordedSeries:
    """Stores rule results as samples. Reruns write only inserts, updates and deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(
            spark,
            path,
            SAMPLE_SCHEMA,
            _KEY_COLUMNS,
            partition_by=_PARTITION_COLUMNS,
            varying=("ts", "value"),
        )

    def record(
        self,
        samples: DataFrame,
        metrics: Collection[str],
        source_df: DataFrame,
        start: TimeBound = None,
        end: TimeBound = None,
    ) -> None:
        """Replace the stored rows of ``metrics`` with ``samples`` over the time range evaluated from ``source_df``.

        Each cluster's range starts after its first source sample and ends at its last result, within ``[start, end)``.
        """
        old_df = self.table.read().where(col("metric").isin(*metrics))
        if self.table.changes.loads():
            lookback_bounds = (
                timestamp_micros(unix_micros("ts") + offset_us)
                for offset_us in (1, LOOKBACK * 1_000_000)
            )
            bounds_df = samples.select("cluster", "ts", col("ts").alias("last")).union(
                source_df.select("cluster", *lookback_bounds)
            )
            time_ranges_df = bounds_df.groupBy("cluster").agg(
                F.min("ts").alias("first"), F.max("last").alias("last")
            )
            min_source_ts = timestamp_micros(
                lit(source_df.agg(F.min(unix_micros("ts"))).first()[0]).cast("long")
            )
            candidates_df = _filter_samples(
                _filter_samples(old_df, (), min_source_ts, None), (), start, end
            ).join(time_ranges_df, "cluster")
            old_df = candidates_df.where(
                col("ts").between(col("first"), col("last"))
            ).select(*old_df.columns)
        self.table.replace(old_df, samples.withColumn("sample_day", utc_day("ts")))

    def scan(
        self, *metrics: str, start: TimeBound = None, end: TimeBound = None
    ) -> DataFrame:
        """Read samples for ``metrics`` (default: all) in ``[start, end)``, scanning only the matching partitions."""
        return _filter_samples(self.table.read(), metrics, start, end).drop(
            "sample_day"
        )


def to_samples(
    df: DataFrame, metric: Column | str, label_map: Column, value: Column | float
) -> DataFrame:
    """Convert rows with ``eval_ts`` and ``cluster`` columns to samples of a new metric."""
    return df.select(
        "cluster",
        lit(metric).alias("metric"),
        label_json(label_map).alias("labels"),
        col("eval_ts").alias("ts"),
        lit(value).alias("value"),
    )


def _filter_samples(
    samples: DataFrame, metrics: tuple[str, ...], start: TimeBound, end: TimeBound
) -> DataFrame:
    if metrics:
        samples = samples.where(col("metric").isin(*metrics))
    if start is not None:
        samples = samples.where(
            (col("sample_day") >= utc_day(lit(start))) & (col("ts") >= start)
        )
    if end is not None:
        samples = samples.where(
            (col("sample_day") <= utc_day(lit(end))) & (col("ts") < end)
        )
    return samples
