"""Graph panels and tiles.

Window functions run after the series are aggregated, so each window partition sorts only one row
per node or namespace for a single cluster and evaluation time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    desc,
    floor,
    lit,
    row_number,
    when,
    zeroifnull,
)

from watchtally.functions.labels import label_columns
from watchtally.functions.selectors import PRESENT, select
from watchtally.functions.times import LOOKBACK
from watchtally.operators.grids import carry_forward
from watchtally.operators.instants import (
    INSTANT_KEYS,
    increases,
    instant_rates,
    instant_values,
)
from watchtally.plans.capacity.nodes import NODE_JOB
from watchtally.plans.capacity.pods import CONTAINER_MEMORY
from watchtally.plans.health.nodes import DIRECTIONS, NOT_LOOPBACK
from watchtally.sources.samples import read_samples
from watchtally.sources.tables import TableSource


def panel_gap_fill(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return memory per namespace on a complete time grid, with gaps left null, zero-filled and forward-filled."""
    namespace_memory = (
        instant_values(read_samples(spark, data), CONTAINER_MEMORY)
        .groupBy(*INSTANT_KEYS, *label_columns("namespace"))
        .agg(F.sum("value").alias("connected"))
    )
    value = when(~col("in_gap"), col("connected"))
    return carry_forward(namespace_memory, ["cluster", "namespace"]).select(
        *INSTANT_KEYS,
        "namespace",
        value.alias("value"),
        zeroifnull(value).alias("zero_filled"),
        "connected",
    )


def panel_stack_mirror(spark: SparkSession, data: TableSource) -> DataFrame:
    """Return node network traffic in bits per second, stacked per cluster, with transmit rates negated."""
    received, transmitted = (
        select(
            f"node_network_{direction}_bytes_total", job=NODE_JOB, device=NOT_LOOPBACK
        )
        for direction in DIRECTIONS
    )
    direction = (
        when(received.test(), "Receive").otherwise("Transmit").alias("direction")
    )
    signed_bytes = when(received.test(), col("value")).otherwise(-col("value"))
    stack_window = Window.partitionBy(*INSTANT_KEYS, "direction").orderBy("instance")
    return (
        increases(read_samples(spark, data), received, transmitted)
        .groupBy(*INSTANT_KEYS, direction, *label_columns("instance"))
        .agg((F.sum(signed_bytes) * 8 / LOOKBACK).alias("bits_per_second"))
        .where(col("bits_per_second") != 0)
        .withColumn("stacked", F.sum("bits_per_second").over(stack_window))
    )


def panel_ranked_bandwidth(spark: SparkSession, data: TableSource) -> DataFrame:
    """Rank each cluster's namespaces by receive bandwidth at each evaluation time."""
    received = select("container_network_receive_bytes_total", namespace=PRESENT)
    rank_window = Window.partitionBy(*INSTANT_KEYS).orderBy(
        desc("bytes_per_second"), "namespace"
    )
    return (
        instant_rates(read_samples(spark, data), received)
        .groupBy(*INSTANT_KEYS, *label_columns("namespace"))
        .agg(F.sum("value").alias("bytes_per_second"))
        .withColumn("bandwidth_rank", row_number().over(rank_window))
    )


def panel_threshold_band(
    spark: SparkSession,
    data: TableSource,
    orange_threshold: float = 70,
    red_threshold: float = 80,
) -> DataFrame:
    """Return a memory tile per node with the percentage used and its threshold colour, or N/A if data is missing."""
    total = select("node_memory_MemTotal_bytes")
    available = select("node_memory_MemAvailable_bytes")
    used = col("used_percent")
    return (
        instant_values(read_samples(spark, data), total, available)
        .groupBy(*INSTANT_KEYS, *label_columns("instance"))
        .agg(
            F.max(total.value()).alias("total"),
            F.max(available.value()).alias("available"),
        )
        .where(col("total") > 0)
        .select(
            *INSTANT_KEYS,
            "instance",
            (100 * (col("total") - col("available")) / col("total")).alias(
                "used_percent"
            ),
        )
        .withColumn(
            "band",
            when(used >= red_threshold, "red")
            .when(used >= orange_threshold, "orange")
            .when(used < orange_threshold, "green"),
        )
        .withColumn("display", coalesce(concat(floor(used), lit("%")), lit("N/A")))
    )
