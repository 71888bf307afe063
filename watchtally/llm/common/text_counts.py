"""Word, symbol and repetition counts used as text quality signals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, lit

from watchtally.llm.common.arrays import flatten_bytes, changes, mix64, segment_sums
from watchtally.llm.common.batches import Columns
from watchtally.llm.common.words import EncodedWords, ngram_hashes

# Characters that indicate markup or noise, and punctuation that ends a clause.
SYMBOLS = b"#*$%&|<>"
CLAUSE_DELIMITERS = b".,;:!?"
REPEAT_NGRAM_SIZE = 3

COUNTS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long,
    n_capital_words long, n_letterless_words long, n_clause_ends long"""


def count_text(texts: pa.Array) -> Columns:
    """Compute the ``COUNTS_SCHEMA`` columns for each full text.

    ``word_chars`` counts code points. Blank lines are ignored, and a line is a duplicate if it equals an earlier one.
    ``n_repeat_words`` counts the words covered by trigrams that occur more than once in the text.
    """
    words = EncodedWords.of(texts)
    data, offsets = flatten_bytes(words.vocabulary)
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(segment_sums(_isin_bytes(data, SYMBOLS), offsets)),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": _count_repeat_words(words),
        "n_capital_words": words.total(pc.utf8_is_upper(words.vocabulary)),
        "n_letterless_words": words.total(
            pc.invert(pc.match_substring_regex(words.vocabulary, r"\pL"))
        ),
        "n_clause_ends": words.total(
            _isin_bytes(data[offsets[1:] - 1], CLAUSE_DELIMITERS)
        ),
    }


def share(numerator_col: str, denominator_col: str) -> Column:
    """Return the ratio of two count columns, or 0 when both are 0."""
    return col(numerator_col) / greatest(col(denominator_col), lit(1))


def _isin_bytes(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[data]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    split_texts = pc.split_pattern(texts, "\n")
    lines = split_texts.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(split_texts).to_numpy()[has_word]
    keys = np.sort(
        text_indices << 32 | lines.dictionary_encode().indices.to_numpy()[has_word]
    )
    return np.bincount(text_indices, minlength=len(texts)), np.bincount(
        keys[changes(keys)] >> 32, minlength=len(texts)
    )


def _count_repeat_words(words: EncodedWords) -> np.ndarray:
    remaining = words.remaining()
    starts = np.flatnonzero(remaining >= REPEAT_NGRAM_SIZE)
    hashes = ngram_hashes(
        mix64(words.owners << 32 | words.codes), remaining, REPEAT_NGRAM_SIZE
    )[starts]
    order = np.argsort(hashes)
    duplicate_indices = np.flatnonzero(~changes(hashes[order]))
    duplicate_starts = starts[
        order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    ]
    is_covered = np.zeros(len(words.codes), bool)
    for shift in range(REPEAT_NGRAM_SIZE):
        is_covered[duplicate_starts + shift] = True
    return segment_sums(is_covered, words.offsets)
