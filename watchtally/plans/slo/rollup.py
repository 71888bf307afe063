"""Hourly request rollup, maintained by daily loads that also recompute hours affected by late-arriving samples."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, collect_set, timestamp_seconds

from watchtally.functions import points
from watchtally.functions.labels import label_columns
from watchtally.functions.logic import isin_numbers
from watchtally.functions.times import HOUR, floor_to_hour, utc_day
from watchtally.operators.chunks import pack_chunks
from watchtally.operators.instants import (
    INSTANT_KEYS,
    prefilter_samples,
    filter_by_selectors,
)
from watchtally.plans.slo.objective import ANSWERED
from watchtally.sinks.folders import resolve_output_dir
from watchtally.sinks.samples import SAMPLE_SCHEMA
from watchtally.sinks.tables import LOAD_COLUMN, KeyedTable, Table
from watchtally.sources.samples import read_samples
from watchtally.sources.tables import TableSource

_ARRIVAL_SCHEMA = f"{SAMPLE_SCHEMA}, hour bigint, load_day date"
_ROLLUP_SCHEMA = "eval_ts timestamp, cluster string, code string, verb string, increase double, last_load_day date"


class RequestRollup:
    """The rollup table under ``folder`` and its source samples, which are partitioned by arrival and sample date.

    A late-arriving sample can fall between two others and reveal a counter reset, so adding a delta is
    not enough. Each affected hour is recomputed from its samples.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.arrivals = Table(
            spark,
            f"{folder}/request_samples",
            _ARRIVAL_SCHEMA,
            ["load_day", "sample_day"],
        )
        self.table = KeyedTable(
            spark,
            f"{folder}/hourly_requests",
            _ROLLUP_SCHEMA,
            [*INSTANT_KEYS, "code", "verb"],
        )

    def load(self, samples: DataFrame) -> None:
        """Append samples and upsert the affected hours in UTC arrival date order. The rollup update is idempotent."""
        time_cols = {
            "hour": floor_to_hour("ts"),
            "sample_day": utc_day("ts"),
            "load_day": utc_day("received_at"),
        }
        load_id = self.arrivals.append(
            prefilter_samples(samples, [ANSWERED]).withColumns(time_cols)
        )
        all_samples = self.arrivals.read_loads(self.arrivals.loads())
        hours_by_load_day = (
            all_samples.where(col(LOAD_COLUMN) == load_id)
            .groupBy("load_day")
            .agg(collect_set("hour"))
        )
        for load_day, hours in sorted(hours_by_load_day.collect()):
            available_samples = all_samples.where(
                (col(LOAD_COLUMN) < load_id) | (col("load_day") <= load_day)
            )
            self.table.upsert(_compute_rollup(available_samples, hours))


def rollup_late_merge(
    spark: SparkSession, data: TableSource, out_dir: str | None = None
) -> DataFrame:
    """Load samples into the hourly request rollup in daily batches and return the stored table."""
    rollup = RequestRollup(spark, resolve_output_dir(spark, out_dir))
    rollup.load(read_samples(spark, data))
    return rollup.table.read()


def _compute_rollup(available_samples: DataFrame, hours: Sequence[int]) -> DataFrame:
    """Compute rollup rows for ``hours``, pruning the scan to the matching ``sample_day`` partitions."""
    days = sorted({datetime.fromtimestamp(hour, UTC).date() for hour in hours})
    samples = available_samples.where(
        col("sample_day").isin(days) & isin_numbers("hour", hours)
    )
    last_load_day = array_max(col(points.POINTS)["load_day"])
    return (
        filter_by_selectors(
            pack_chunks(samples, ("ts", "value", "load_day")), [ANSWERED]
        )
        .where(points.has_multiple_points())
        .groupBy(
            timestamp_seconds(col("hour") + HOUR).alias("eval_ts"),
            "cluster",
            *label_columns("code", "verb"),
        )
        .agg(
            F.sum(points.increase()).alias("increase"),
            F.max(last_load_day).alias("last_load_day"),
        )
    )
