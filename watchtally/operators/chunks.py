"""Samples packed into *chunks*: one row per series and hour, with the samples in time order as ``points``.

A series key is much larger than a sample and expensive to decode. With chunks it is shuffled and decoded once
per hour. Rows are deduplicated before the shuffle, and no series is ever collected in full: even a heavily skewed
series is split into one group per hour.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_set,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)

from watchtally.functions import points
from watchtally.functions.labels import SERIES_KEY
from watchtally.functions.points import POINTS
from watchtally.functions.times import floor_to_hour

# Chunks are partitioned by these columns, so grouping by a superset of them needs no further shuffle.
CHUNK_KEYS = ("chunk_hash", "hour", *SERIES_KEY)


def pack_chunks(
    rows: DataFrame,
    point_cols: Sequence[str] = ("ts", "value"),
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Pack rows that already have an ``hour`` column into chunks. ``extra_keys`` are additional grouping columns."""
    keys = ["hour", *SERIES_KEY, *extra_keys]
    # Spark sorts rows for this aggregation. A leading hash key avoids most label string comparisons.
    grouped = rows.groupBy(xxhash64(*keys).alias("chunk_hash"), *keys)
    return grouped.agg(sort_array(collect_set(struct(*point_cols))).alias(POINTS))


def hourly_chunks(samples: DataFrame) -> DataFrame:
    """Deduplicate samples and pack them into one chunk per series and hour."""
    return pack_chunks(samples.withColumn("hour", floor_to_hour("ts")))


def with_bridges(chunks: DataFrame) -> DataFrame:
    """Add a two-point chunk, flagged ``is_bridge``, between consecutive chunks of a series, regardless of the gap.

    Only the first and last point of each chunk go through the per-series sort.
    """
    endpoints = chunks.select(
        "hour", *SERIES_KEY, points.first().alias("first"), points.last().alias("last")
    )
    previous = lag("last").over(Window.partitionBy(*SERIES_KEY).orderBy("hour"))
    bridges = (
        endpoints.withColumn("previous", previous)
        .where(col("previous").isNotNull())
        .select(
            *SERIES_KEY,
            array("previous", "first").alias(POINTS),
            lit(True).alias("is_bridge"),
        )
    )
    return without_bridges(chunks).unionByName(bridges)


def without_bridges(chunks: DataFrame) -> DataFrame:
    """Project chunks to the output schema of ``with_bridges`` without adding bridge rows."""
    return chunks.select(*SERIES_KEY, POINTS, lit(False).alias("is_bridge"))


def explode_point_pairs(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per ``point`` with its ``next`` point, which is null at the end of a chunk."""
    pairs = arrays_zip(POINTS, F.slice(POINTS, 2, size(POINTS)))
    return chunks.select("*", inline(pairs).alias("point", "next")).drop(POINTS)
