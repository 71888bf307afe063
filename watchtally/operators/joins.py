"""Union and join helpers for DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

from watchtally.sinks.folders import materialize
from watchtally.sources.tables import MAX_BROADCAST_BYTES


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the union by a key replaces a chain of outer joins with one pre-aggregated shuffle.
    """
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def enrich(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    most_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Left join facts to a dimension that is unique on ``join_key`` and grows with the data.

    The dimension is materialized first to estimate its size. Up to ``most_bytes``, it is broadcast to avoid
    shuffling the facts. Larger dimensions use a sort-merge join, relying on adaptive query execution to split
    partitions skewed by hot or null keys.
    """
    dimension = materialize(dimension)
    estimated_bytes = (
        dimension.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    return facts.join(
        dimension.hint("broadcast" if estimated_bytes <= most_bytes else "merge"),
        join_key,
        "left",
    )
