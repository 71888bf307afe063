"""Tests that shuffles and tasks stay small as sample volume grows."""

from __future__ import annotations

import math
import re
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrameWriter

from tests.build import append_to_tables, create_df, sample
from tests.compare import assert_same_rows, get_physical_plan
from watchtally.functions.times import DAY, HOUR
from watchtally.operators.bundles import repartition_bundled
from watchtally.plans.ingest.retention import sample_retention
from watchtally.session import small_tasks, apply_tuning_defaults

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
# Spans the 06:00 boundary, where work is split across tasks.
MINUTES = range(350, 370)


class CapturedWrite(NamedTuple):
    path: str
    split_size: str
    # Input columns of each shuffle in the physical plan.
    shuffled: list[set[str]]


@pytest.fixture
def writes(spark, monkeypatch) -> list[CapturedWrite]:
    original_write = DataFrameWriter.parquet
    captured = []

    def capture_write(writer: DataFrameWriter, path: str) -> None:
        exchange_inputs = re.findall(
            r"^\(\d+\) Exchange\n(.*)", get_physical_plan(writer._df), re.MULTILINE
        )
        captured.append(
            CapturedWrite(
                path,
                spark.conf.get(MAX_PARTITION_BYTES_KEY),
                [set(re.findall(r"(\w+)#", line)) for line in exchange_inputs],
            )
        )
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return captured


def shuffled_columns(writes: list[CapturedWrite]) -> set[str]:
    return {name for write in writes for columns in write.shuffled for name in columns}


def test_repartition_bundled_preserves_rows_and_microsecond_precision(spark):
    times = [-2e9 - 0.000001, -0.5, 0, 0.001001, 6 * HOUR - 0.000001, 6 * HOUR]
    rows = [
        sample("m", time, 0) | {"value": value}
        for time in times
        for value in (1.5, 1.5, math.nan, None)
    ]
    samples_df = create_df(
        spark, "metric_samples", [*rows, rows[0] | {"labels": None}]
    ).drop("received_at")
    assert_same_rows(
        repartition_bundled(samples_df, ["metric"], ["ts", "value"]).select(
            *samples_df.columns
        ),
        samples_df,
    )


def test_small_tasks_scales_partition_count_and_restores_session_config(
    spark, configure
):
    configure(
        {
            MAX_PARTITION_BYTES_KEY: "128m",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    original_conf = spark.conf.getAll
    with small_tasks(spark, 2**30):
        assert (
            spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
            == "2048"
        )
        assert (
            spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "16k"
        )
        assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == str(2**21)
    assert spark.conf.getAll == original_conf


def test_retention_shuffles_samples_only_in_chunks(spark, tmp_path, writes):
    input_dir = append_to_tables(
        tmp_path, metric_samples=[sample("m", day * DAY, 1) for day in (0, 5, 11, 11)]
    )
    assert_same_rows(
        sample_retention(spark, input_dir).select("n_kept", "n_expired"),
        [(0, 1), (1, 0), (1, 0)],
    )
    assert shuffled_columns(writes) & {"labels", "ts"} == {"labels"}
    assert {write.split_size for write in writes} == {str(2**21)}


def test_read_only_queries_default_to_small_input_splits(spark):
    assert (
        apply_tuning_defaults(spark.newSession()).conf.get(MAX_PARTITION_BYTES_KEY)
        == "16m"
    )
