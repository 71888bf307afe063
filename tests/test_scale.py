"""Tests that query plans scale to a large cluster and that skewed keys do not affect results."""

from __future__ import annotations

import inspect
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    size,
    timestamp_seconds,
    when,
)

import watchtally
from tests.compare import get_physical_plan, collect_rows
from watchtally.functions.points import POINTS
from watchtally.jobs import all_jobs
from watchtally.operators.chunks import hourly_chunks
from watchtally.operators.joins import enrich
from watchtally.plans.series.statistics import counter_rates, top_pods_by_memory


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) Exchange\n.*\nArguments: (\w+)", plan, re.MULTILINE)


def test_queries_avoid_cross_joins_python_udfs_and_single_partition_shuffles(
    spark, small_dir
):
    queries = {
        name: job
        for name, job in all_jobs().items()
        if "out_dir" not in inspect.signature(job).parameters
    }
    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(queries, pool.map(lambda job: job(spark, small_dir), queries.values()))
        )
    for name, plan in ((name, get_physical_plan(df)) for name, df in results.items()):
        assert not re.search("CartesianProduct|NestedLoopJoin|Python|Arrow", plan), name
        # series_latest is the only exception: it shuffles each task's max timestamp to a single partition.
        assert find_shuffles(plan).count("SinglePartition") == (
            name == "series_latest"
        ), name


def test_source_avoids_local_checkpoints_rdds_and_to_pandas():
    source = "".join(
        file.read_text(encoding="utf-8")
        for file in Path(watchtally.__file__).parent.rglob("*.py")
    )
    assert not re.search(r"(?i)local_?checkpoint|\.rdd\b|toPandas", source)


def test_counter_rates_uses_one_shuffle(spark, small_dir):
    assert find_shuffles(get_physical_plan(counter_rates(spark, small_dir))) == [
        "hashpartitioning"
    ]


def test_top_pods_applies_partial_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"row_number\(\), 3, Partial",
        get_physical_plan(top_pods_by_memory(spark, small_dir)),
    )


def test_chunk_size_is_bounded_with_skew_and_duplicates(spark):
    row_id, bucket = col("id"), col("id") % 3
    samples_df = spark.range(300_000).select(
        lit("c").alias("cluster"),
        lit("m").alias("metric"),
        when(bucket == 0, "hot")
        .when(bucket == 1, "copied")
        .otherwise((row_id % 1000).cast("string"))
        .alias("labels"),
        timestamp_seconds(when(bucket == 1, 0).otherwise(row_id)).alias("ts"),
        lit(1.0).alias("value"),
    )
    sizes_df = hourly_chunks(samples_df).agg(F.max(size(POINTS)), F.sum(size(POINTS)))
    assert collect_rows(sizes_df) == [(1200, 200_001)]


def test_enrich_broadcasts_small_dimension_and_falls_back_to_skew_join(
    spark, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    row_id = col("id")
    fact_df = spark.range(0, 300_000, numPartitions=8).withColumn(
        "key", when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    )
    dim_df = spark.range(1000).select(row_id.alias("key"), lit("known").alias("name"))
    assert "BroadcastHashJoin" in get_physical_plan(enrich(fact_df, dim_df, "key"))

    counts_df = enrich(fact_df, dim_df, "key", most_bytes=1000).agg(
        count_if(row_id >= 0), count("name")
    )
    assert list(counts_df.collect()[0]) == [300_000, 100_333]
    assert "SortMergeJoin(skew=true)" in get_physical_plan(
        counts_df
    ) and "Broadcast" not in get_physical_plan(counts_df)
