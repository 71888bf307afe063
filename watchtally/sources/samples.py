"""Readers for metric samples."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from watchtally.session import small_tasks, apply_tuning_defaults
from watchtally.sinks.folders import exists
from watchtally.sinks.samples import SampleStore
from watchtally.sources.tables import TableSource, has_table, read_table

STORE_DIR = "samples"

Job = Callable[..., DataFrame]


def read_samples(spark: SparkSession, data: TableSource) -> DataFrame:
    """Read ``metric_samples``, falling back to the ingestion jobs' sample store if the directory lacks that table.

    The store is partitioned by metric, so a job reads only the files for the metrics it needs.
    """
    if isinstance(data, str):
        store_path = f"{data}/{STORE_DIR}"
        if not exists(spark, f"{data}/metric_samples.parquet") and exists(
            spark, store_path
        ):
            return (
                SampleStore(apply_tuning_defaults(spark), store_path)
                .scan()
                .drop("scrape_id", "sample_number")
            )
    return read_table(spark, data, "metric_samples")


def read_all_samples(spark: SparkSession, data: TableSource) -> DataFrame:
    """Union the result of ``read_samples`` with the additional metrics in ``exporter_samples``, if it exists."""
    samples = read_samples(spark, data)
    has_exporter_samples = has_table(spark, data, "exporter_samples")
    return (
        samples.unionByName(read_table(spark, data, "exporter_samples"))
        if has_exporter_samples
        else samples
    )


def with_small_tasks(
    read_fn: Callable[[SparkSession, TableSource], DataFrame],
) -> Callable[[Job], Job]:
    """Return a decorator that runs a job's writes under ``small_tasks``, sized by the row count from ``read_fn``."""

    def decorator(job: Job) -> Job:
        @wraps(job)
        def wrapper(
            spark: SparkSession, data: TableSource, *args, **kwargs
        ) -> DataFrame:
            with small_tasks(spark, read_fn(spark, data).count()):
                return job(spark, data, *args, **kwargs)

        return wrapper

    return decorator
