"""Near-duplicate vector detection using a forest of random-projection spill trees (Liu et al., 2004).

1. Identical vectors are deduplicated and weighted by their count.
2. Each tree recursively splits every label's vectors at the median of a random projection. Vectors close to a split
   spill into both children. This step uses only the projections, not the vectors.
3. For a dense cluster that cannot be split, its core is extracted (see ``cores``). Links within a core are counted
   without being computed, and the leaf is split further based on the remaining vectors.
4. All other cosine similarities are computed within each leaf, in bounded tiles. A pair that shares several leaves is
   counted only in the first, so tiles emit counts and a spanning forest rather than the pairs themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    least,
    lit,
    log2,
    mode,
    percentile_approx,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from watchtally.llm.common.arrays import (
    explode_indices,
    matrix_to_list_array,
    flatten_lists,
)
from watchtally.llm.common.batches import (
    Columns,
    map_batches,
    map_groups,
    columns_to_numpy,
)
from watchtally.llm.common.components import connected_components, map_to_roots
from watchtally.llm.common.tables import (
    Materializer,
    scratch_tables,
    aggregate_for_join,
)
from watchtally.llm.common.tiles import tile_sides, assign_tiles
from watchtally.llm.common.vectors import rebatch_by_dimension, to_normalized_matrix
from watchtally.llm.cores import CORES_SCHEMA, find_cores
from watchtally.operators.joins import union_by_name
from watchtally.sinks.folders import materialize
from watchtally.sources.tables import create_empty_df

# Tree levels split in one pass over the projections. All their medians are computed on the pass's starting node.
_LEVELS_PER_PASS = 6
# Both quartiles must lie this many spill widths from a split. Splitting a dense cluster would only break up links.
_CLEARANCE = 1.5


def near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.98,
    n_trees: int = 8,
    leaf_size: int = 256,
    spill: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Link vectors with the same ``label`` and a cosine similarity of at least ``cosine``, and assign component ids.

    Similarities are computed in double precision. ``spill`` is the distance from a split within which a vector goes to
    both children, as a fraction of the maximum distance between linked unit vectors. At 0.5, a split through scattered
    vectors separates about 1 in 75 pairs right at the threshold, so eight trees of twenty levels miss about 1 in
    100,000 such pairs. Pairs below the threshold are never linked.

    Returns one row per ``vec_id``: ``n_links`` (number of directly linked vectors), ``component_id`` (the component's
    smallest id) and ``kept`` (whether that is the row's own id). Only ``vec_id``, ``embedding`` and ``label`` are read.
    Rows are never linked if the label is null, if the vector is null, empty or zero or contains a null or non-finite
    value, or if their dimensions differ. For duplicate ids, the greatest (label, embedding) is used. Rows with a null
    id are all returned as kept, with no links or component. Empty input gives empty output.
    """
    if not 0 < cosine <= 1 or n_trees < 1 or leaf_size < 1:
        raise ValueError(
            "cosine must lie in (0, 1], and a forest needs trees and leaves"
        )
    inputs = vectors.select(
        col("vec_id").cast("long"), struct("label", "embedding").alias("point")
    )
    with scratch_tables(vectors.sparkSession) as store:
        deduped = store(
            inputs.where(col("vec_id").isNotNull())
            .groupBy("vec_id")
            .agg(F.max("point").alias("point"))
        )
        valid = deduped.where(_is_valid_vector(col("point")))
        points = store(
            valid.groupBy("point").agg(
                F.min("vec_id").alias("first"), count("*").alias("copies")
            )
        )

        n_passes = 1 + math.ceil(
            1.5 * math.log2(1 + points.count() / leaf_size) / _LEVELS_PER_PASS
        )
        overlap = spill * math.sqrt(2 - 2 * cosine)
        build_trees = partial(
            _build_trees,
            n_passes=n_passes,
            leaf_size=leaf_size,
            overlap=overlap,
            store=store,
        )
        projections = store(
            _project(points, n_trees, n_passes * _LEVELS_PER_PASS, seed)
        )
        distinct_vectors = points.select("first", "point.embedding", "copies")
        leaves = build_trees(projections.withColumn("core", lit(None).cast("long")))
        cores = create_empty_df(vectors.sparkSession, CORES_SCHEMA)
        if not (
            dense_clusters := leaves.where(col("heights").isNotNull()).drop("core")
        ).isEmpty():
            cores = find_cores(dense_clusters, distinct_vectors, cosine, store)
            cluster_leaves = build_trees(
                dense_clusters.join(cores.select("first", "core"), "first", "left")
            )
            leaves = union_by_name(
                [leaves.where(col("heights").isNull()), cluster_leaves]
            )
        memberships = leaves.groupBy("first").agg(collect_list("node").alias("leaves"))
        memberships = store(
            memberships.join(cores.select("first", "core"), "first", "left")
        )
        matches = store(
            _compare_within_leaves(memberships, distinct_vectors, cosine, 2 * leaf_size)
        )

        link_counts = matches.groupBy("first").agg(F.sum("n_links").alias("n_links"))
        rows = deduped.join(
            points.withColumnRenamed("point", "same"),
            col("point") == col("same"),
            "left",
        )
        rows = union_by_name([rows, inputs.where(col("vec_id").isNull())]).withColumn(
            "first", coalesce("first", "vec_id")
        )
        links = matches.select("first", "neighbour").union(
            cores.select("first", "core")
        )
        with_counts = rows.join(link_counts, "first", "left").join(
            cores, "first", "left"
        )
        result = map_to_roots(
            with_counts, "first", connected_components(links, store)
        ).select(
            "vec_id",
            (
                coalesce("n_links", lit(0))
                + coalesce("core_copies", "copies", lit(1))
                - 1
            ).alias("n_links"),
            col("first").alias("component_id"),
            col("vec_id").eqNullSafe(col("first")).alias("kept"),
        )
        return materialize(result)


def _is_valid_vector(point: Column) -> Column:
    # NaN sorts above infinity.
    max_abs = greatest(
        F.abs(array_max(point.embedding)), F.abs(array_min(point.embedding))
    )
    return (
        point.label.isNotNull()
        & (max_abs > 0)
        & (max_abs < math.inf)
        & ~exists(point.embedding, isnull)
    )


def _project(points: DataFrame, n_trees: int, n_levels: int, seed: int) -> DataFrame:
    """Return one row per vector and tree, with the root ``node`` and one random projection per level in ``heights``."""

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_dimension(batches):
            unit_vectors = to_normalized_matrix(batch["embedding"])
            for tree in range(n_trees):
                projections = (
                    unit_vectors
                    @ np.random.default_rng([seed, tree])
                    .standard_normal((n_levels, unit_vectors.shape[1]))
                    .T
                )
                node = batch["root"].to_numpy() ^ tree
                yield {
                    "first": batch["first"],
                    "node": node,
                    "heights": matrix_to_list_array(projections.astype(np.float32)),
                }

    with_root = points.select("first", "point.*").withColumn(
        "root", xxhash64("label", size("embedding"))
    )
    return map_batches(
        with_root.drop("label"),
        project_batches,
        "first long, node long, heights array<float>",
    )


def _build_trees(
    rows: DataFrame, n_passes: int, leaf_size: int, overlap: float, store: Materializer
) -> DataFrame:
    """Split nodes until they are small enough or cannot be split.

    Members of a ``core`` are routed through the splits but excluded from node sizes and quartiles. Returns each
    vector's leaves as ``node``. Rows in leaves that are still far too large keep their unused projections
    (``heights``).
    """
    is_non_core = col("core").isNull()

    def route_to_children(nodes: Column, split: Column) -> Column:
        offset = get("heights", split.level) - split.quartiles[1]
        sides = sequence(
            (offset > overlap).cast("int"), (offset >= -overlap).cast("int")
        )
        return flatten(
            transform(
                sides, lambda side: transform(nodes, lambda node: xxhash64(node, side))
            )
        )

    def shrinks_both_sides(split: Column) -> Column:
        return (
            least(
                split.quartiles[1] - split.quartiles[0],
                split.quartiles[2] - split.quartiles[1],
            )
            > _CLEARANCE * overlap
        )

    def compute_split(level: int) -> Column:
        quartiles = percentile_approx(
            when(is_non_core, get("heights", level)), [0.25, 0.5, 0.75], 100
        )
        return struct(lit(level).alias("level"), quartiles.alias("quartiles"))

    n_splits_needed = greatest(
        ceil(log2(count_if(is_non_core) / leaf_size)), lit(0)
    ).cast("int")
    splits = F.slice(
        F.filter(
            array(*map(compute_split, range(_LEVELS_PER_PASS))), shrinks_both_sides
        ),
        1,
        n_splits_needed,
    )
    is_leaf = size(splits).isin(lit(0), n_splits_needed)
    is_dense_cluster = (size(splits) == 0) & (n_splits_needed > 1)
    next_projections = F.slice(
        "heights", _LEVELS_PER_PASS + 1, n_passes * _LEVELS_PER_PASS
    )
    unused_projections = (
        when(col("is_clump"), col("heights"))
        .when(~col("is_leaf"), next_projections)
        .alias("heights")
    )
    leaves = []
    for _ in range(n_passes):
        nodes = aggregate_for_join(
            rows,
            "node",
            splits.alias("cuts"),
            is_leaf.alias("is_leaf"),
            is_dense_cluster.alias("is_clump"),
        )
        node = explode(aggregate("cuts", array("node"), route_to_children)).alias(
            "node"
        )
        routed = store(
            rows.join(nodes, "node").select(
                "first", node, "core", unused_projections, "is_leaf"
            )
        )
        leaves.append(routed.where("is_leaf"))
        if (rows := routed.where(~col("is_leaf")).drop("is_leaf")).isEmpty():
            break
    return union_by_name([*leaves, rows]).select("first", "node", "core", "heights")


def _compare_within_leaves(
    memberships: DataFrame, points: DataFrame, cosine: float, tile_size: int
) -> DataFrame:
    """Return, per tile and vector, the number of links outside its core and a ``neighbour`` reachable through them.

    Vectors without such links are omitted. ``memberships`` holds each vector's ``leaves`` and ``core``. The largest
    core of a leaf is not compared with itself.
    """
    members = memberships.select("first", "core", explode("leaves").alias("node"))
    largest_cores = aggregate_for_join(
        members.dropna(subset="core"),
        "node",
        mode("core", deterministic=True).alias("largest"),
    )
    is_outside = col("core").isNull() | (col("core") != col("largest"))
    flagged_members = members.join(largest_cores, "node", "left").select(
        "first", "node", is_outside.alias("is_outside")
    )
    enriched_points = points.join(
        memberships.withColumn("core", coalesce("core", "first")), "first"
    )
    tiles = assign_tiles(
        flagged_members,
        "node",
        "first",
        lit(True),
        col("is_outside"),
        lit(1 / tile_size),
    )
    schema = "first long, n_links long, neighbour long"
    return map_groups(
        tiles.join(enriched_points, "first"),
        ["node", "tile"],
        partial(_compare_tiles, cosine=cosine),
        schema,
    )


def _compare_tiles(
    batch: pa.RecordBatch, tiles: np.ndarray, cosine: float
) -> Iterator[Columns]:
    ids, copies, nodes, cores, is_outside = columns_to_numpy(
        batch, "first", "copies", "node", "core", "is_outside"
    )
    n_links = np.zeros(len(batch), np.int64)
    roots = np.arange(len(batch))
    for left, right in tile_sides(batch, tiles):
        similarities = (
            to_normalized_matrix(batch["embedding"].take(left))
            @ to_normalized_matrix(batch["embedding"].take(right)).T
        )
        # The leaf's largest core appears only on the left. All other pairs appear in both orders, so keep just one.
        is_linked = (similarities >= cosine) & (
            ~is_outside[left, None] | (cores[left, None] < cores[right])
        )
        if is_linked.any():
            is_linked &= ~_shares_earlier_leaf(
                batch["leaves"], left, right, nodes[left[0]]
            )
            rows, columns = is_linked.nonzero()
            n_links[left] += is_linked @ copies[right]
            n_links[right] += copies[left] @ is_linked
            _union_pairs(roots, left[rows], right[columns])
    linked_rows = np.flatnonzero(n_links)
    yield {
        "first": ids[linked_rows],
        "n_links": n_links[linked_rows],
        "neighbour": ids[roots[linked_rows]],
    }


def _shares_earlier_leaf(
    leaves: pa.ListArray, left: np.ndarray, right: np.ndarray, current_leaf: int
) -> np.ndarray:
    """Return a mask of the (left, right) pairs that also share a leaf with an id below ``current_leaf``."""
    leaf_ids, offsets = flatten_lists(leaves.take(np.concatenate([left, right])))
    earlier_leaves, codes = np.unique(
        leaf_ids[leaf_ids < current_leaf], return_inverse=True
    )
    membership = np.zeros((len(left) + len(right), len(earlier_leaves)), np.float32)
    membership[explode_indices(np.diff(offsets))[0][leaf_ids < current_leaf], codes] = 1
    return membership[: len(left)] @ membership[len(left) :].T > 0


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge pairs in place with vectorized union-find. ``roots`` is fully path-compressed on entry and on return."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != (grandparents := roots[roots])).any():
            roots[:] = grandparents
