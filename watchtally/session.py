"""Spark session setup and performance tuning. None of these settings affect job results."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

TUNING_GROUPS = (
    # Choose broadcast joins from runtime statistics only. Estimates from file sizes can be far too low.
    {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    },
    # Split skewed join partitions even if that adds a shuffle to the next stage.
    {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"},
    # Samples compress about 50x and buckets hold many small files, so size tasks by actual data volume.
    {"spark.sql.files.openCostInBytes": "64k"},
    {"spark.sql.files.maxPartitionBytes": "16m"},
    {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"},
    # Limit partition discovery parallelism so that each task lists many directories instead of one.
    {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "64"},
    # Streaming state grows with key cardinality, so store it on disk.
    {
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    },
)

_TIMESTAMP_TYPE_SETTING = "spark.sql.parquet.outputTimestampType"

# Each limit (sample count, compressed bytes) corresponds to about 100 MB once decompressed for sorting or grouping.
_SAMPLES_PER_TASK = 2**19
_BYTES_PER_TASK = 2 * 2**20
_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_LOW_DISK_USAGE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Skip the shuffle if both sides are co-partitioned on a subset of the join keys.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("watchtally").config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return apply_tuning_defaults(builder.getOrCreate())


def apply_tuning_defaults(spark: SparkSession) -> SparkSession:
    """Apply each group in ``TUNING_GROUPS`` that has no key set yet, and return the session. All sources call this."""
    for settings in TUNING_GROUPS:
        if all(spark.conf.get(name, None) is None for name in settings):
            for name, value in settings.items():
                spark.conf.set(name, value)
    return spark


@contextmanager
def skippable_timestamps(spark: SparkSession) -> Iterator[None]:
    """Temporarily default to a Parquet timestamp type whose statistics enable data skipping for time filters."""
    is_unset = spark.conf.get(_TIMESTAMP_TYPE_SETTING, None) is None
    if is_unset:
        spark.conf.set(_TIMESTAMP_TYPE_SETTING, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_TIMESTAMP_TYPE_SETTING)


@contextmanager
def small_tasks(spark: SparkSession, n_samples: int) -> Iterator[None]:
    """Temporarily cap partition sizes and scale the task count with ``n_samples`` to avoid spilling to disk.

    Spark sizes tasks by compressed bytes, but samples expand about 50x. Smaller configured sizes are preserved.
    """
    overrides = {
        name: value
        for name, value in _LOW_DISK_USAGE_SETTINGS.items()
        if spark.conf.get(name, None) is None
    }
    overrides |= {
        name: _BYTES_PER_TASK
        for name in _PARTITION_SIZE_SETTINGS
        if _bytes(spark.conf.get(name, "1g")) > _BYTES_PER_TASK
    }
    n_tasks = n_samples // _SAMPLES_PER_TASK
    partition_count_setting = (
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    )
    if n_tasks > int(
        spark.conf.get(partition_count_setting, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        overrides[partition_count_setting] = n_tasks

    # Restore only the settings changed here. If a job in another thread has just applied one, that job restores it.
    previous_settings = {
        name: old
        for name, new in overrides.items()
        if (old := spark.conf.get(name, None)) != str(new)
    }
    try:
        for name in previous_settings:
            spark.conf.set(name, str(overrides[name]))
        yield
    finally:
        for name, old in previous_settings.items():
            if old is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, old)


def _bytes(size: str) -> int:
    """Parse a size string such as ``64m`` or ``1024b`` into bytes."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024 ** " kmgtp".index(unit or " ")
