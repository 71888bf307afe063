"""Partition pairwise comparisons within arbitrarily large groups into tiles of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    expr,
    pmod,
    sequence,
    when,
    xxhash64,
)

from watchtally.llm.common.batches import columns_to_numpy
from watchtally.llm.common.tables import aggregate_for_join


def assign_tiles(
    df: DataFrame,
    group_col: str,
    id_col: str,
    is_left: Column,
    is_right: Column,
    weight: Column,
) -> DataFrame:
    """Replicate rows across tiles so that each left-right pair in a group appears in exactly one ``tile``.

    Each side is hash-partitioned by ``id_col`` into blocks whose ``weight`` sums to about 1. A tile pairs one left
    block with one right block. The added ``left`` and ``right`` flags mark a row's side within its tile. Groups with
    an empty side are dropped.
    """
    flagged_df = df.withColumns({"left": is_left, "right": is_right})
    block_counts = (
        ceil(F.sum(when(col(side), weight))).alias(f"n_{side}")
        for side in ("left", "right")
    )
    n_left = col("n_left")
    n_right = col("n_right")
    grid_sizes_df = aggregate_for_join(flagged_df, group_col, *block_counts).where(
        (n_left > 0) & (n_right > 0)
    )

    grid_row = pmod(xxhash64(id_col), n_left)
    grid_col = pmod(xxhash64(id_col), n_right)
    left_tiles = when(
        col("left"), sequence(grid_row * n_right, (grid_row + 1) * n_right - 1)
    ).otherwise(array())
    right_tiles = when(
        col("right"), sequence(grid_col, n_left * n_right - 1, n_right)
    ).otherwise(array())
    tiled_df = flagged_df.join(grid_sizes_df, group_col).withColumn(
        "tile", explode(array_union(left_tiles, right_tiles))
    )
    side_flags = {
        "left": col("left") & (expr("tile div n_right") == grid_row),
        "right": col("right") & (col("tile") % n_right == grid_col),
    }
    return tiled_df.withColumns(side_flags).drop("n_left", "n_right")


def tile_sides(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the left and right row indices of each tile in a batch, skipping tiles with an empty side."""
    is_left, is_right = columns_to_numpy(batch, "left", "right")
    for start, end in pairwise(offsets.tolist()):
        left = is_left[start:end].nonzero()[0]
        right = is_right[start:end].nonzero()[0]
        if len(left) and len(right):
            yield left + start, right + start
