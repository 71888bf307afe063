"""Tests for the utilities shared by the corpus operators."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pyarrow as pa
from pyspark.sql.functions import col, least, lit, sqrt, xxhash64

from tests.llm import brute
from watchtally.llm.common.batches import (
    ROW_OVERHEAD_BYTES,
    map_groups,
    rebatch_by_bytes,
)
from watchtally.llm.common.components import connected_components
from watchtally.llm.common.tables import scratch_tables
from watchtally.llm.common.tiles import assign_tiles
from watchtally.llm.common.totals import with_exclusive_prefix_sum
from watchtally.sinks.folders import exists


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    edges = [
        *pairwise(range(100)),
        *((999, leaf) for leaf in range(200, 500)),
        (7, 7),
        (None, 3),
        (1, 0),
    ]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(220)
    ]
    with scratch_tables(spark) as materialize:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), materialize
            ).collect()
        )
    expected = brute.find_components(
        range(1400), [edge for edge in edges if None not in edge]
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        files = materialize(spark.range(3)).inputFiles()
    assert files and not any(exists(spark, file) for file in files)


def test_each_pair_is_assigned_to_exactly_one_bounded_tile(spark):
    df = spark.range(300).withColumn("group", least(col("id") % 20, lit(3)))
    tiles = defaultdict(list)
    for row in assign_tiles(
        df, "group", "id", col("id") % 3 > 0, col("id") % 3 < 2, lit(0.1)
    ).collect():
        tiles[row.group, row.tile].append(row)
    actual = Counter(
        (a.id, b.id)
        for tile in tiles.values()
        for a, b in product(tile, tile)
        if a.left and b.right
    )
    pairs = product(range(300), repeat=2)
    assert actual == Counter(
        (a, b)
        for a, b in pairs
        if a % 3 > 0 and b % 3 < 2 and min(a % 20, 3) == min(b % 20, 3)
    )
    assert max(map(len, tiles.values())) < 40


def test_exclusive_prefix_sum_is_ordered_by_draw(spark):
    df = spark.range(500).withColumn("draw", xxhash64("id"))
    totals = Counter()
    for row in (
        with_exclusive_prefix_sum(df, "before", col("id") % 7, col("id") % 3, 3)
        .orderBy("draw")
        .collect()
    ):
        assert row.before == totals[row.id % 3]
        totals[row.id % 3] += row.id % 7


def test_rebatch_preserves_rows_and_splits_at_byte_limit():
    texts = ["x" * length for length in (0, 5000, 10, 10, 900, 900, 900, 0, 0)]
    batches = pa.table({"text": texts}).to_batches(max_chunksize=2)
    actual = [batch["text"].to_pylist() for batch in rebatch_by_bytes(batches, 2000)]
    assert sum(actual, []) == texts and len(actual) == 3
    assert all(
        sum(len(text) + ROW_OVERHEAD_BYTES for text in batch[:-1]) < 2000
        for batch in actual
    )


def test_map_groups_does_not_split_groups_across_batches(spark, configure):
    configure(
        {
            "spark.sql.execution.arrow.maxBytesPerBatch": "64",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
        }
    )
    df = spark.range(200).select(sqrt("id").cast("int").alias("key"))

    def count_group_rows(batch, offsets):
        yield {"key": batch["key"].take(offsets[:-1]), "n": offsets[1:] - offsets[:-1]}

    sizes_df = map_groups(df, ["key"], count_group_rows, "key int, n long")
    assert sorted(sizes_df.collect()) == sorted(df.groupBy("key").count().collect())
