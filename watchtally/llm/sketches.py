"""Shingle sets, MinHash samples, and odd sketches of the samples (Mitzenmacher, Pagh and Pham, 2014).

An odd sketch is a bitmap in which every sample flips one bit. Shared samples cancel in the XOR of two sketches, so
its population count estimates how many samples differ. The estimate is most accurate for near-duplicates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from watchtally.llm.common.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten_bytes,
    changes,
    matrix_to_list_array,
    mix64,
    lengths_to_offsets,
)
from watchtally.llm.common.batches import Columns
from watchtally.llm.common.words import EncodedWords, ngram_hashes

N_SAMPLES = 256
SKETCH_BITS = 1024
SIGNATURE_SCHEMA = "n_shingles long, digest binary, buckets array<long>, sketch binary"

# Maximum probability that a pair exactly at the threshold shares no LSH band. It is far lower for more similar pairs.
_MAX_FALSE_NEGATIVE_RATE = 1e-5
# A candidate pair is pruned when its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose sets of ``width``-word shingles have a Jaccard index of at least ``threshold``."""

    width: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.width < 1 or not 0.1 <= self.threshold <= 1:
            raise ValueError(
                "shingles need a word or more, and a similarity from 0.1 to 1"
            )

    @property
    def banding(self) -> tuple[int, int]:
        """LSH band count and rows per band: the longest bands, then the fewest, within the false negative limit."""
        return next(
            (n_bands, n_rows)
            for n_rows in range(N_SAMPLES, 0, -1)
            for n_bands in range(1, N_SAMPLES // n_rows + 1)
            if (1 - float(self.threshold) ** n_rows) ** n_bands
            <= _MAX_FALSE_NEGATIVE_RATE
        )

    @property
    def least_estimate(self) -> float:
        """The minimum ``estimate_similarities`` value at which a pair may still meet the threshold."""
        similarity = float(self.threshold)
        n_flips = 2 * N_SAMPLES * (1 - similarity)
        sampling_variance = similarity * (1 - similarity) / N_SAMPLES
        sketch_variance = (
            SKETCH_BITS / 4 * math.expm1(4 * n_flips / SKETCH_BITS) - n_flips
        ) / (2 * N_SAMPLES) ** 2
        return similarity - _STANDARD_ERRORS * math.sqrt(
            sampling_variance + sketch_variance
        )

    def is_reached[Sizes](self, intersection_size: Sizes, union_size: Sizes) -> Sizes:
        """Check whether the Jaccard index meets the threshold, using exact arithmetic. Accepts arrays or columns."""
        return (
            intersection_size * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle set as sorted 64-bit hashes, and the set offsets. Ignores ASCII case."""
        words = EncodedWords.of(pc.ascii_lower(texts))
        remaining = words.remaining()
        is_shingle = (remaining >= self.width) | changes(words.owners)
        hashes = ngram_hashes(words.hashes(), remaining, self.width)[is_shingle]
        offsets = lengths_to_offsets(is_shingle)[words.offsets]
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first_occurrence = changes(hashes) | changes(words.owners[is_shingle])
        return (
            hashes[is_first_occurrence],
            lengths_to_offsets(is_first_occurrence)[offsets],
        )

    def sign(self, texts: pa.Array) -> Columns:
        """Compute the ``SIGNATURE_SCHEMA`` columns: set size, 128-bit digest, LSH bucket per band, and odd sketch."""
        shingles, offsets = self.shingles(texts)
        samples = _minhash_samples(shingles, offsets)
        n_bands, n_rows = self.banding
        buckets = (
            samples[:, : n_bands * n_rows]
            .reshape(len(texts), n_bands, n_rows)
            .sum(axis=2)
        )
        return {
            "n_shingles": np.diff(offsets),
            "digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets.tolist())
            ],
            "buckets": matrix_to_list_array(buckets.view(np.int64)),
            "sketch": to_binary_array(
                _odd_sketches(samples), np.arange(len(texts) + 1) * (SKETCH_BITS // 8)
            ),
        }


def sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return flatten_bytes(sketches)[0].view(np.uint64).reshape(len(sketches), -1)


def estimate_similarities(sketch: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard index between one ``sketch_matrix`` row and each candidate from their Hamming distance."""
    distances = np.bitwise_count(candidates ^ sketch).sum(axis=1, dtype=np.int32)
    return 1 + SKETCH_BITS / (4 * N_SAMPLES) * np.log(
        np.maximum(1 - 2 * distances / SKETCH_BITS, 1 / SKETCH_BITS)
    )


def _minhash_samples(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each set's minimum element under each of ``N_SAMPLES`` permutations of the odd 32-bit integers."""
    elements = shingles.astype(np.uint32) | 1
    non_empty = np.flatnonzero(np.diff(offsets))
    sample_ids = np.arange(N_SAMPLES, dtype=np.uint64)
    min_hashes = np.zeros((N_SAMPLES, len(offsets) - 1), np.uint32)
    permuted = np.empty_like(elements)
    for row, multiplier in zip(
        min_hashes, mix64(sample_ids * GOLDEN_GAMMA).astype(np.uint32) | 1
    ):
        row[non_empty] = np.minimum.reduceat(
            np.multiply(elements, multiplier, out=permuted), offsets[non_empty]
        )
    return mix64(np.ascontiguousarray(min_hashes.T) | sample_ids << 32)


def _odd_sketches(samples: np.ndarray) -> np.ndarray:
    bit_indices = (samples % SKETCH_BITS).astype(np.int64) + SKETCH_BITS * np.arange(
        len(samples)
    )[:, None]
    flip_counts = np.zeros(len(samples) * SKETCH_BITS, np.uint8)
    np.add.at(flip_counts, bit_indices.ravel(), np.uint8(1))
    return np.packbits(flip_counts & 1)
