"""Find cluster cores: cliques of similar vectors identified without pairwise comparisons.

By the triangle inequality, two vectors within half the threshold angle of a centre are within the threshold angle of
each other. A core therefore needs one cosine similarity per member. Any centre works; a poor one only shrinks the core.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    collect_list,
    count,
    max_by,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from watchtally.llm.common.batches import Columns, map_batches, map_groups
from watchtally.llm.common.tables import Materializer, aggregate_for_join
from watchtally.llm.common.vectors import (
    to_matrix,
    rebatch_by_dimension,
    to_normalized_matrix,
)

CORES_SCHEMA = "first long, core long, core_copies long"

_VECTORS_PER_BLOCK = 512
# Margin well above floating-point error, so no pair in a core has a computed similarity below the threshold.
_EPSILON = 1e-9


def find_cores(
    clusters_df: DataFrame, vectors_df: DataFrame, cosine: float, store: Materializer
) -> DataFrame:
    """Return each core member's id (``first``), with its core's minimum id (``core``) and total ``core_copies``.

    ``clusters_df`` (node, first) lists cluster members, and ``vectors_df`` (first, embedding, copies) holds their data.
    Clusters may overlap, but cores are disjoint: a vector near several centres joins the one with most nearby vectors.
    """
    block_counts_df = aggregate_for_join(
        clusters_df, "node", ceil(count("*") / _VECTORS_PER_BLOCK).alias("n_blocks")
    )
    blocks_df = clusters_df.join(block_counts_df, "node").select(
        "node", "first", pmod(xxhash64("first"), "n_blocks").alias("block")
    )
    members_df = blocks_df.join(vectors_df, "first")
    filter_near = partial(
        _filter_near_centres, least_cosine=math.sqrt((1 + cosine) / 2) + _EPSILON
    )
    candidates_df = store(
        map_batches(
            members_df.join(_compute_centres(members_df), "node"),
            filter_near,
            "node long, first long, copies long",
        )
    )

    with_counts_df = candidates_df.join(
        aggregate_for_join(candidates_df, "node", count("*").alias("n")), "node"
    )
    assigned_df = with_counts_df.groupBy("first", "copies").agg(
        max_by("node", struct("n", "node")).alias("node")
    )
    cores_df = aggregate_for_join(
        assigned_df,
        "node",
        F.min("first").alias("core"),
        F.sum("copies").alias("core_copies"),
    )
    return store(
        assigned_df.join(cores_df, "node").select("first", "core", "core_copies")
    )


def _compute_centres(members_df: DataFrame) -> DataFrame:
    """Compute each cluster's ``centre`` as the mean of its block medians, which is robust to outliers."""
    medians_df = map_groups(
        members_df,
        ["node", "block"],
        _compute_block_medians,
        "node long, median array<double>",
    )
    coordinates_df = medians_df.select(
        "node", posexplode("median").alias("axis", "value")
    )
    means_df = coordinates_df.groupBy("node", "axis").agg(avg("value").alias("value"))
    return aggregate_for_join(
        means_df,
        "node",
        sort_array(collect_list(struct("axis", "value")))["value"].alias("centre"),
    )


def _compute_block_medians(
    batch: pa.RecordBatch, blocks: np.ndarray
) -> Iterator[Columns]:
    medians = [
        np.median(to_normalized_matrix(batch["embedding"][start:end]), axis=0)
        for start, end in pairwise(blocks.tolist())
    ]
    yield {"node": batch["node"].take(blocks[:-1]), "median": medians}


def _filter_near_centres(
    batches: Iterator[pa.RecordBatch], least_cosine: float
) -> Iterator[Columns]:
    for batch in rebatch_by_dimension(batches):
        centres = to_matrix(batch["centre"])
        is_near = np.vecdot(
            to_normalized_matrix(batch["embedding"]), centres
        ) > least_cosine * np.linalg.norm(centres, axis=1)
        yield {
            name: batch[name].filter(is_near) for name in ("node", "first", "copies")
        }
