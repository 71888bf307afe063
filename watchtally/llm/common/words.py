"""Vectorised word splitting and hashing for batches of texts. Words are delimited by ASCII whitespace."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from watchtally.llm.common.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    segment_sums,
)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts, in order.

    ``codes`` indexes into ``vocabulary``, ``owners`` holds each word's text index, and ``offsets`` delimits the texts.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        split_texts = pc.ascii_split_whitespace(texts)
        tokens = split_texts.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(split_texts).to_numpy()[is_word]
        codes = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            encoded.dictionary,
            codes,
            text_indices,
            lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
        )

    def total(self, vocab_values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``vocab_values``, which has one value per vocabulary entry, over the words of each text."""
        return segment_sums(np.asarray(vocab_values)[self.codes], self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a hash of each word that is stable across batches."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, entries), np.uint64, len(entries)
        )[self.codes]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return self.offsets[self.owners + 1] - np.arange(len(self.owners))


def ngram_hashes(
    hashes: np.ndarray, remaining: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating it at the end of the text."""
    combined = hashes.copy()
    for shift in range(1, ngram_size):
        combined *= GOLDEN_GAMMA
        combined[:-shift] += hashes[shift:] * (remaining[:-shift] > shift)
    return mix64(combined)
