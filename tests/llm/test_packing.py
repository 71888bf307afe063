"""Tests for best-fit-decreasing sequence packing."""

from __future__ import annotations

import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from watchtally.llm.jobs import default_tokenizer_path, packed_piece_digests
from watchtally.llm.packing import best_fit_decreasing, pack_sequences


def cut(doc_id: int | None, text: str | None, window: int) -> list[tuple]:
    ids = brute.id_bytes(text, 1)
    return [
        (doc_id, pos // 4, len(ids) // 4, ids[pos : pos + 4 * window])
        for pos in range(0, len(ids), 4 * window)
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda window: st.tuples(st.just(window), st.lists(st.integers(1, window)))
    )
)
def test_best_fit_decreasing_matches_linear_search(case):
    window, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        if best_load := max(
            (load for load in bin_loads if load + length <= window), default=0
        ):
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    bin_ids, _ = best_fit_decreasing(np.array(lengths, np.int64), window)
    assert sorted(np.bincount(bin_ids, lengths)) == sorted(bin_loads)


def test_job_packs_every_token_once_with_little_padding(spark, small_dir, small_texts):
    rows = (
        packed_piece_digests(spark, small_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    expected = [
        (*piece[:3], zlib.crc32(piece[3]))
        for item in small_texts.items()
        for piece in cut(*item, 2048)
    ]
    assert sorted(
        (row.doc_id, row.start, row.doc_tokens, row.ids_crc32) for row in rows
    ) == sorted(expected)
    token_counts = Counter()
    for row in rows:
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(
        token_counts.values()
    ) <= 2048 and token_counts.total() >= 0.98 * 2048 * len(token_counts)


def test_packs_edge_case_rows_across_batches(odd_docs):
    sequences = pack_sequences(
        odd_docs, default_tokenizer_path(), 1, window=500, pool_bytes=100_000
    ).collect()
    actual = Counter()
    for sequence in sequences:
        offsets = list(
            accumulate((piece.length for piece in sequence.pieces), initial=0)
        )
        assert [piece.offset for piece in sequence.pieces] == offsets[:-1] and offsets[
            -1
        ] == sequence.n_tokens <= 500
        for piece, end in zip(sequence.pieces, offsets[1:]):
            actual[
                piece.doc_id,
                piece.start,
                piece.doc_tokens,
                sequence.ids[4 * piece.offset : 4 * end],
            ] += 1
    assert actual == Counter(
        piece for doc_id, text, *_ in EDGE_CASE_ROWS for piece in cut(doc_id, text, 500)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    docs_df = documents(spark, [(1, "a" + " a" * 6), (2, "a" + " a" * 9)])
    sequences = pack_sequences(
        docs_df, default_tokenizer_path(), 1, window=16, pad_id=9
    ).collect()
    tails = {
        row.n_tokens: np.frombuffer(row.ids, "<u4")[row.n_tokens - 1 :].tolist()
        for row in sequences
    }
    assert tails == {8: [1], 11: [1, 9, 9, 9, 9, 9]}


def test_empty_input_returns_no_sequences(no_docs):
    assert pack_sequences(no_docs, default_tokenizer_path(), 1).isEmpty()
