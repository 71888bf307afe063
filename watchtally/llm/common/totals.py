"""Distributed prefix sums over a table in pseudo-random order, without moving it to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright

from watchtally.llm.common.tables import with_join_hint

_RANGES_PER_TASK = 32
_BYTES_PER_RANGE = 32


def with_exclusive_prefix_sum(
    df: DataFrame, output_col: str, weight: Column, group: Column, n_groups: int
) -> DataFrame:
    """Add ``output_col``, the sum of ``weight`` over preceding rows in the same ``group`` (one of ``n_groups`` ints).

    Rows are ordered by ``draw``, a 64-bit hash column whose leading bits partition them into even ranges. Each range
    is summed independently, then offset by the total of the preceding ranges. ``df`` is evaluated twice.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prefix_bits = (1 + n_partitions * _RANGES_PER_TASK // n_groups).bit_length()
    bucketed_df = df.withColumns(
        {
            "group": group,
            "range": shiftright("draw", 64 - prefix_bits),
            "weight": weight,
        }
    )

    def exclusive_sum(window: Window) -> Column:
        return F.sum("weight").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("weight")

    totals_df = bucketed_df.groupBy("group", "range").agg(
        F.sum("weight").alias("weight")
    )
    offsets_df = totals_df.select(
        "group",
        "range",
        exclusive_sum(Window.partitionBy("group").orderBy("range")).alias("base"),
    )
    local_sums_df = bucketed_df.withColumn(
        output_col,
        exclusive_sum(Window.partitionBy("group", "range").orderBy("draw", "weight")),
    )
    joined_df = local_sums_df.join(
        with_join_hint(offsets_df, _BYTES_PER_RANGE * n_groups << prefix_bits),
        ["group", "range"],
    )
    return joined_df.withColumn(output_col, col(output_col) + col("base")).drop(
        "group", "range", "weight", "base"
    )
