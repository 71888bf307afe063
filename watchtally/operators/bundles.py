"""Reduce shuffle size with *bundles*: rows that differ only in timestamp and numeric values, packed into arrays.

A series key is roughly twenty times the size of a timestamp and value. A bundle shuffles the key only once and
stores the values contiguously, so they compress well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    inline_outer,
    lit,
    pmod,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
    unix_seconds,
    xxhash64,
)

from watchtally.functions.times import HOUR, floor_to

# Work on one cluster is partitioned across tasks by time bucket. This column holds the start of a row's bucket.
STRETCH, STRETCH_LENGTH = "stretch", 6 * HOUR
# Timestamps are stored as offsets from the bundle's origin, in three short components. Units are in microseconds.
_ORIGIN = "bundle_origin"
_TIME_PARTS = {"bundle_seconds": 1_000_000, "bundle_millis": 1000, "bundle_micros": 1}


def time_bucket(ts: Column | str) -> Column:
    return floor_to(unix_seconds(ts), STRETCH_LENGTH)


def bundle_rows(rows: DataFrame, packed_cols: Sequence[str]) -> DataFrame:
    """Collect ``packed_cols`` (timestamp first) into arrays, grouping by time bucket and all other columns."""
    time_col, *value_cols = packed_cols
    keys = rows.drop(*packed_cols).columns
    micros = pmod(unix_micros(time_col), lit(1_000_000))
    parts = (
        pmod(unix_seconds(time_col), lit(STRETCH_LENGTH)),
        micros / 1000,
        micros % 1000,
    )
    array_cols = {
        name: part.cast("short") for name, part in zip(_TIME_PARTS, parts)
    } | dict(zip(value_cols, value_cols))
    # collect_list drops nulls, so rows with nulls go into separate bundles, where that column's array is empty.
    null_flags = (col(name).isNull() for name in value_cols)
    # Spark sorts rows for this aggregation. A leading hash key avoids most label string comparisons.
    grouped = rows.groupBy(
        xxhash64(*keys, time_bucket(time_col)),
        *keys,
        time_bucket(time_col).alias(_ORIGIN),
        *null_flags,
    )
    bundles = grouped.agg(
        *(collect_list(source).alias(name) for name, source in array_cols.items())
    )
    return bundles.select(*keys, _ORIGIN, *array_cols)


def unbundle_rows(bundles: DataFrame, packed_cols: Sequence[str]) -> DataFrame:
    """Explode the output of ``bundle_rows`` back into the original rows, with ``packed_cols`` last."""
    time_col, *value_cols = packed_cols
    array_cols = [*_TIME_PARTS, *value_cols]
    keys = bundles.drop(_ORIGIN, *array_cols).columns
    offset = sum(col(name).cast("long") * unit for name, unit in _TIME_PARTS.items())
    rows = bundles.select(
        *keys, _ORIGIN, inline_outer(arrays_zip(*array_cols)).alias(*array_cols)
    )
    return rows.select(
        *keys,
        timestamp_micros(col(_ORIGIN) * 1_000_000 + offset).alias(time_col),
        *value_cols,
    )


def repartition_bundled(
    rows: DataFrame, partition_cols: Sequence[str], packed_cols: Sequence[str]
) -> DataFrame:
    """Repartition by ``partition_cols``, shuffling in bundles. Grouping by a superset of them needs no further shuffle.

    Each bundle holds rows from a single input partition, which bounds its size despite skewed series or duplicates.
    """
    bundles = bundle_rows(
        rows.withColumn("task", spark_partition_id()), packed_cols
    ).drop("task")
    return unbundle_rows(bundles.repartition(*partition_cols), packed_cols)
