"""Tests for spill-tree forest deduplication against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from watchtally.llm.common.tables import scratch_tables
from watchtally.llm.cores import find_cores
from watchtally.llm.embedding_duplicates import near_duplicate_vectors
from watchtally.llm.jobs import near_duplicate_embeddings
from watchtally.llm.sql import NEAR_DUPLICATE_EMBEDDINGS_SQL

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.fixture(scope="module")
def clumpy_dir(tmp_path_factory) -> str:
    """Write random vectors, pairs on both sides of the threshold, a dense cluster and a set of exact duplicates."""
    rng = np.random.default_rng(0)
    scattered = rng.standard_normal((1800, 32))
    neighbours = scattered[:500] + 0.2 * rng.standard_normal((500, 32))
    cluster = scattered[0] + 0.13 * rng.standard_normal((700, 32))
    vectors = np.vstack(
        [scattered, neighbours, cluster, np.tile(cluster[0], (300, 1))]
    ).astype(np.float32)
    labels = (rng.random(len(vectors)) < 0.1).astype(np.int32)
    return write_embeddings(
        tmp_path_factory.mktemp("clumpy"),
        rng.permutation(len(vectors)),
        vectors,
        labels,
    )


def write_embeddings(
    output_dir: Path, ids: np.ndarray, vectors: np.ndarray, labels: np.ndarray
) -> str:
    table = pa.table({"vec_id": ids, "embedding": list(vectors), "label": labels})
    pq.write_table(table, output_dir / "embeddings.parquet")
    return str(output_dir)


def test_job_matches_reference_sql(spark, data_dir, clumpy_dir):
    for input_dir in (data_dir, clumpy_dir):
        assert_matches_sql(
            near_duplicate_embeddings(spark, input_dir),
            NEAR_DUPLICATE_EMBEDDINGS_SQL,
            input_dir,
        )


def test_edges_are_counted_once_with_deep_trees_and_small_tiles(spark, clumpy_dir):
    actual_df = near_duplicate_vectors(
        spark.read.parquet(f"{clumpy_dir}/embeddings.parquet"), leaf_size=16
    )
    assert_matches_sql(actual_df, NEAR_DUPLICATE_EMBEDDINGS_SQL, clumpy_dir)


def test_edges_within_between_and_around_cores_are_counted_once(spark, tmp_path):
    rng = np.random.default_rng(1)
    scattered = rng.standard_normal((500, 32))
    specs = [
        (scattered[0], 0.02, 700),
        (scattered[0], 0.1, 150),
        (scattered[0], 0.2, 150),
        (scattered[1], 0.03, 300),
    ]
    specs.append((scattered[0] + 0.2 * rng.standard_normal(32), 0.03, 400))
    clusters = [
        centre + stddev * rng.standard_normal((n, 32)) for centre, stddev, n in specs
    ]
    vectors = np.vstack(
        [scattered, *clusters, clusters[0][:50], clusters[2][:50]]
    ).astype(np.float32)
    input_dir = write_embeddings(
        tmp_path,
        rng.permutation(len(vectors)),
        vectors,
        np.zeros(len(vectors), np.int32),
    )
    actual_df = near_duplicate_vectors(
        spark.read.parquet(f"{input_dir}/embeddings.parquet"), leaf_size=64
    )
    assert_matches_sql(actual_df, NEAR_DUPLICATE_EMBEDDINGS_SQL, input_dir)


def test_core_found_by_only_some_trees_is_counted_once(spark, tmp_path):
    rng = np.random.default_rng(3)
    ids = np.arange(2000)
    vectors = rng.standard_normal((2000, 32))
    vectors[::3] = vectors[0] + 0.03 * vectors[::3]
    input_dir = write_embeddings(tmp_path, ids, vectors, (ids % 4).astype(np.int32))
    actual_df = near_duplicate_vectors(
        spark.read.parquet(f"{input_dir}/embeddings.parquet"), leaf_size=64
    )
    assert_matches_sql(actual_df, NEAR_DUPLICATE_EMBEDDINGS_SQL, input_dir)


def test_overlapping_clusters_yield_one_core_without_outliers(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((1200, 16))
    vectors[400:] = 1 + 0.03 * vectors[400:]
    rows = [(vec_id, vector, 2) for vec_id, vector in enumerate(vectors.tolist())]
    points_df = spark.createDataFrame(
        rows, "first long, embedding array<double>, copies long"
    )
    members = [(7, vec_id) for vec_id in range(1200)] + [
        (8, vec_id) for vec_id in range(300, 900)
    ]
    with scratch_tables(spark) as materialize:
        cores_df = find_cores(
            spark.createDataFrame(members, "node long, first long"),
            points_df,
            0.98,
            materialize,
        )
        assert_same_rows(cores_df, [(vec_id, 400, 1600) for vec_id in range(400, 1200)])


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [-math.inf, 1.0],
    ]
    invalid = [(10 + i, vector, 0) for i, vector in enumerate(invalid_vectors * 2)]
    isolated = [
        (30, [1.0, 1.0], None),
        (31, [1.0, 1.0], None),
        (32, [1.0, 1.0], 1),
        (33, [1.0, 1.0, 0.0], 0),
    ]
    similar = [
        (1, [1.0, 1.0], 0),
        (2, [1.0, 1.0], 0),
        (3, [1e300, 1e300], 0),
        (4, [1e-300, 1.1e-300], 0),
    ]
    bad_id_rows = [
        similar[0],
        (2, [-1.0, 5.0], 0),
        (None, [1.0, 1.0], 0),
        (None, None, None),
    ]
    actual_df = near_duplicate_vectors(
        with_conflicting_columns(
            spark.createDataFrame(
                invalid + isolated + similar + bad_id_rows, EMBEDDINGS_SCHEMA
            )
        )
    )
    expected = [
        (vec_id, 0, vec_id, True) for vec_id, *_ in invalid + isolated + bad_id_rows[2:]
    ]
    assert_same_rows(
        actual_df, expected + [(vec_id, 3, 1, vec_id == 1) for vec_id, *_ in similar]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(
        spark.createDataFrame([], EMBEDDINGS_SCHEMA)
    ).isEmpty()
