"""Tests for suffix arrays, and for repeated-substring removal against a brute-force count of all windows."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same_rows
from tests.llm import brute
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    apply_random_edits,
    generate_text,
    with_conflicting_columns,
)
from watchtally.llm.anchors import Segmenter
from watchtally.llm.common.arrays import lengths_to_offsets
from watchtally.llm.jobs import repeated_span_digests
from watchtally.llm.repeats import mark_repeats, remove_repeats
from watchtally.llm.suffix_array import lcp_array, suffix_array

BYTE_RUNS = st.tuples(
    st.sampled_from([b"a", b"b", b"ab", b"\0", b"\xff", b"zyxwvuts", b"aab"]),
    st.integers(1, 12),
)
REPETITIVE_BYTES = st.lists(BYTE_RUNS, min_size=1, max_size=12).map(
    lambda runs: b"".join(chunk * count for chunk, count in runs)
)


def assert_repeats_marked(marked_df, rows, window):
    expected = brute.find_repeats([row[1] for row in rows], window)
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), row.rest)
        for row in marked_df.collect()
    )
    assert actual == Counter(
        (row[0], tuple(spans), rest) for row, (spans, rest) in zip(rows, expected)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(REPETITIVE_BYTES | st.binary(min_size=1))
def test_suffix_and_lcp_arrays_match_naive_sort(text):
    data = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda pos: text[pos:])
    assert suffix_array(data).tolist() == expected
    prefix_lengths = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(expected)
    ]
    assert lcp_array(data, np.array(expected)).tolist() == [0, *prefix_lengths]


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, min_size=1, max_size=3), st.sampled_from([1, 3, 12]))
def test_duplicate_windows_share_an_anchor_counted_at_least_twice(texts, anchor_length):
    data = b"".join(texts)
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    anchors, counts, starts = {}, Counter(), []
    segments = Segmenter(12, anchor_length).cut(np.frombuffer(data, np.uint8), offsets)
    for _, start, n, anchor, is_repeated in zip(*segments or ()):
        counts[anchor] += 1 + is_repeated
        starts += range(start, start + n)
        assert all(
            anchors.setdefault(data[i : i + 12], anchor) == anchor
            for i in range(start, start + n)
        )
    assert starts == [
        i
        for doc_start, doc_end in pairwise(offsets)
        for i in range(doc_start, doc_end - 11)
    ]
    assert all(
        counts[anchors[window]] > 1
        for window, n in Counter(data[i : i + 12] for i in starts).items()
        if n > 1
    )


def test_job_reports_stats_and_digest_of_remaining_text(spark, small_dir, small_texts):
    expected = [
        (
            key,
            len(text.encode()),
            len(text.encode()) - len(rest),
            len(spans),
            hashlib.sha256(rest).hexdigest(),
        )
        for (key, text), (spans, rest) in zip(
            small_texts.items(), brute.find_repeats(list(small_texts.values()), 400)
        )
    ]
    assert_same_rows(repeated_span_digests(spark, small_dir), expected)


@pytest.mark.parametrize(("window", "most_segments"), [(24, 2), (100, 256), (1, 1)])
def test_handles_skewed_anchors_and_boundary_lengths(spark, window, most_segments):
    rng = random.Random(window)
    passage = generate_text(1, 80)
    texts = [
        f"{generate_text(seed, 20)}{passage[seed % 50 :]}{generate_text(seed + 500, 20)}"
        for seed in range(100, 200)
    ]
    texts += [apply_random_edits(generate_text(2, 100), seed, 3) for seed in range(50)]
    texts += [
        f"{marker}{generate_text(n, 60)[:n]}{marker}"
        for n in (window - 1, window, window + 1)
        for marker in "<>"
    ]
    texts += [
        "".join(rng.choices("ab", k=3000)),
        "q" * window,
        "r" * (window + 1),
        "xyz" * window,
    ]
    rows = list(enumerate(texts))
    assert_repeats_marked(
        mark_repeats(documents(spark, rows), window, most_segments=most_segments),
        rows,
        window,
    )


def test_handles_edge_case_rows(odd_docs):
    assert_repeats_marked(mark_repeats(odd_docs), EDGE_CASE_ROWS, 400)


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    # "é" and "è" share their first UTF-8 byte, so the repeated span ends mid-character.
    rows = [
        (1, "one: repeated passage é."),
        (2, "two; repeated passage è!"),
        (3, None),
        (4, "repeated passage"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual_df = remove_repeats(docs_df, window=12)
    assert actual_df.columns == docs_df.columns
    expected = [
        (1, "one:.", "extra"),
        (2, "two;!", "extra"),
        (3, None, "extra"),
        (4, "", "extra"),
    ]
    assert_same_rows(actual_df.select("doc_id", "text", "rest"), expected)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeats(no_docs).isEmpty()
