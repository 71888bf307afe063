"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from watchtally.llm.common.tables import Materializer, aggregate_for_join


def connected_components(pairs_df: DataFrame, store: Materializer) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node id in its component.

    ``pairs_df`` has two columns of node ids. The edges are rewired by alternating large-star and small-star steps
    (Kiveris et al., 2014) until only stars remain. The iteration count is roughly logarithmic in the size of the
    largest component. Minima are pre-aggregated and joined back, so no task collects a high-degree node's neighbours.
    """
    non_loops_df = pairs_df.toDF("a", "b").where(col("a") != col("b"))
    edges_df = store(
        non_loops_df.select(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        ).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(_large_star(edges_df)))
    return edges_df


def map_to_roots(df: DataFrame, node_col: str, components_df: DataFrame) -> DataFrame:
    """Replace the node ids in ``node_col`` with their component roots."""
    joined_df = df.join(
        components_df.withColumnRenamed("node", node_col), node_col, "left"
    )
    return joined_df.withColumn(node_col, coalesce("root", node_col)).drop("root")


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoints_df = edges_df.select(
        posexplode(array("root", "node")).alias("is_leaf", "end")
    )
    return (
        endpoints_df.groupBy("end")
        .agg((F.max("is_leaf") * count("*")).alias("n"))
        .where(col("n") > 1)
        .isEmpty()
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return aggregate_for_join(edges_df, "node", F.min("root").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including itself."""
    joined_df = edges_df.join(
        _min_neighbours(edges_df).withColumnRenamed("node", "root"), "root", "left"
    )
    return joined_df.select("node", coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    rewired_node = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    joined_df = edges_df.join(_min_neighbours(edges_df), "node")
    return joined_df.select(
        rewired_node.alias("node"), col("lowest").alias("root")
    ).distinct()
