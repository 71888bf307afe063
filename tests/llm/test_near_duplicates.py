"""Tests for MinHash near-duplicate grouping against a brute-force all-pairs comparison."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
)
from watchtally.llm.jobs import near_duplicate_documents
from watchtally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from watchtally.llm.sketches import (
    JaccardSimilarity,
    estimate_similarities,
    sketch_matrix,
)
from watchtally.llm.sql import NEAR_DUPLICATE_DOCUMENTS_SQL


def generate_near_duplicate_texts() -> list[str]:
    """Generate a near-threshold cluster, an edit chain, templated texts, copies, and pairs at and just below 0.8."""
    cluster = [
        apply_random_edits(generate_text(1, 120), seed, seed % 8, ["the", "of"])
        for seed in range(250)
    ]
    chain = [generate_text(2, 150)]
    for seed in range(40):
        chain.append(apply_random_edits(chain[-1], seed, 3))
    templated = [
        f"{generate_text(3, 100)} {generate_text(seed, 15)}" for seed in range(100, 200)
    ]
    pair_words = [[f"w{pair}n{pos}" for pos in range(103)] for pair in range(40)]
    borderline = [
        " ".join(words[:end])
        for pair, words in enumerate(pair_words)
        for end in (103, 83 - pair % 2)
    ]
    return [*cluster, *chain, *templated, *borderline, *[generate_text(4, 60)] * 150]


def test_job_matches_reference_sql(spark, data_dir):
    assert_matches_sql(
        near_duplicate_documents(spark, data_dir),
        NEAR_DUPLICATE_DOCUMENTS_SQL,
        data_dir,
    )


@pytest.mark.parametrize(("width", "percent", "tile_docs"), [(4, 80, 8), (5, 60, 256)])
def test_groups_match_brute_force(spark, width, percent, tile_docs):
    texts = generate_near_duplicate_texts()
    texts = dict(zip(np.random.default_rng(0).permutation(len(texts)).tolist(), texts))
    actual_df = near_duplicate_groups(
        documents(spark, texts.items()), width, percent / 100, tile_docs
    )
    assert_same_rows(
        actual_df.drop("key"), brute.near_duplicates(texts, width, percent)
    )


def test_odd_sketches_estimate_high_similarities_precisely():
    for n_edits, max_error_std in ((2, 0.015), (10, 0.03)):
        pairs = [
            (text := generate_text(seed, 400), apply_random_edits(text, seed, n_edits))
            for seed in range(200)
        ]
        errors = []
        for pair in pairs:
            sketches = sketch_matrix(
                JaccardSimilarity(4, Fraction(4, 5)).sign(pa.array(pair))["sketch"]
            )
            left, right = (brute.build_shingles(text, 4) for text in pair)
            errors.append(
                estimate_similarities(sketches[0], sketches[1:])[0]
                - len(left & right) / len(left | right)
            )
        assert abs(np.mean(errors)) < 0.005 and np.std(errors) < max_error_std


def test_handles_edge_case_rows(odd_docs):
    roots = {6: 5, 2**63 - 1: -(2**63)}
    shingle_counts = [
        (doc_id, len(brute.build_shingles(text, 5)))
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    expected = [
        (doc_id, count, roots.get(doc_id, doc_id), doc_id not in roots)
        for doc_id, count in shingle_counts
    ]
    assert_same_rows(near_duplicate_groups(odd_docs).drop("key"), expected)


def test_keeps_one_row_per_group_and_preserves_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = [1, 2, 3, 4, 5, 7, 8, 9, 11, 12, -(2**63), None, None]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).isEmpty()
