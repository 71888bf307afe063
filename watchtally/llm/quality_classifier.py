"""Linear quality classifier over hashed features, trained on the posteriors of a weak-supervision label model."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, octet_length, xxhash64

from watchtally.llm.common.arrays import (
    flatten_bytes,
    changes,
    explode_indices,
    to_list_array,
    mix64,
    flatten_lists,
)
from watchtally.llm.common.batches import Columns, map_texts
from watchtally.llm.common.tables import doc_id, text_bytes, sanitized_text
from watchtally.llm.common.text_counts import COUNTS_SCHEMA, count_text
from watchtally.llm.common.words import EncodedWords, ngram_hashes
from watchtally.llm.weak_labels import (
    LabelModel,
    fit_label_model,
    logistic,
    standard_labellers,
    vote_array,
)
from watchtally.sinks.folders import materialized

FEATURE_BITS = 18

_N_ITERATIONS = 80
_STEP_SIZE = 2.0
_MOMENTUM = 0.95
_DECAY = 1e-5


@dataclass(frozen=True)
class QualityClassifier:
    """Logistic regression weights for hashed features, plus the label model used to train them."""

    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality. Texts with no words score 0."""
        features, values, offsets = hashed_features(texts)
        lengths = np.diff(offsets)
        weighted_sums = np.bincount(
            explode_indices(lengths)[0], self.weights[features] * values, len(texts)
        )
        return logistic(weighted_sums + self.bias) * (lengths > 0)


def train_classifier(
    docs: DataFrame,
    labellers: Mapping[str, Column] | None = None,
    sample_docs: int = 8000,
    sample_bytes: int = 16 * 2**20,
) -> QualityClassifier:
    """Train a quality classifier on ``docs`` using weak supervision, without ground-truth labels.

    The label model is fitted to the votes of ``labellers`` (default: ``standard_labellers``) on all texts with words.
    A logistic regression is then trained on its posteriors for a hash-based sample of full texts. The sample is capped
    at ``sample_docs`` documents and ``sample_bytes`` bytes, and excludes texts over an eighth of ``sample_bytes``.
    If the sample is empty, the classifier scores every text that has words as 0.5.
    """
    labellers = labellers or standard_labellers()
    size = octet_length(text_bytes()).alias("size")
    hashed_docs = docs.select(
        xxhash64(text_bytes()).alias("draw"), size, sanitized_text()
    )
    with materialized(
        map_texts(hashed_docs, count_text, COUNTS_SCHEMA).where(col("n_words") > 0)
    ) as doc_stats:
        label_model = fit_label_model(doc_stats, labellers)
        is_sampled = _build_sample_filter(doc_stats, sample_docs, sample_bytes)

    def extract_features(texts: pa.Array) -> Columns:
        features, values, offsets = hashed_features(texts)
        return {
            **count_text(texts),
            "features": to_list_array(features, offsets),
            "values": to_list_array(values, offsets),
        }

    feature_schema = f"{COUNTS_SCHEMA}, features array<int>, values array<float>"
    featurized = map_texts(
        hashed_docs.where(is_sampled).dropDuplicates(["draw"]),
        extract_features,
        feature_schema,
    )
    sample = (
        featurized.select("draw", vote_array(labellers), "features", "values")
        .toArrow()
        .sort_by("draw")
    )
    if not len(sample):
        return QualityClassifier(np.zeros(2**FEATURE_BITS), 0.0, label_model)
    (votes, _), (features, offsets), (values, _) = (
        flatten_lists(column.combine_chunks()) for column in sample.columns[1:]
    )
    labels = label_model.posterior(votes.reshape(len(sample), -1))
    return QualityClassifier(
        *_fit_logistic_regression(features.astype(np.int64), values, offsets, labels),
        label_model,
    )


def score_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the full text's ``score`` in [0, 1], and ``kept`` (``score >= min_score``) for each row.

    Only ``doc_id`` and ``text`` are read. Null texts and texts with no words score 0, and identical texts get the same
    score. Null and duplicate ids pass through, and empty input produces empty output.
    """
    broadcast_params = docs.sparkSession.sparkContext.broadcast(
        (classifier.weights, classifier.bias)
    )
    label_model = classifier.label_model

    def score_batch(texts: pa.Array) -> Columns:
        return {
            "score": QualityClassifier(*broadcast_params.value, label_model).score(
                texts
            )
        }

    scored = map_texts(
        docs.select(doc_id(), sanitized_text()), score_batch, "score double"
    )
    return scored.withColumn("kept", col("score") >= min_score)


def hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized sparse vectors in CSR format: feature indices, values and per-text offsets.

    Each word contributes two features: its unigram and the bigram of its shape and the next word's shape. A shape
    encodes the casing, the last byte (unless the word ends in a letter), and whether the word repeats the previous one.
    Each value is the square root of the feature's relative frequency, which makes it independent of text length.
    """
    words = EncodedWords.of(texts)
    data, offsets = flatten_bytes(words.vocabulary)
    last_bytes = data[offsets[1:] - 1] * ~np.asarray(
        pc.utf8_is_alpha(pc.utf8_slice_codeunits(words.vocabulary, -1))
    )
    case_flags = np.asarray(pc.utf8_is_upper(words.vocabulary)) + 2 * np.asarray(
        pc.utf8_is_lower(words.vocabulary)
    )
    shapes = (case_flags << 8 | last_bytes)[words.codes] << 1 | (
        changes(words.codes) | changes(words.owners)
    )
    hashes = np.concatenate(
        [words.hashes(), ngram_hashes(mix64(shapes), words.remaining(), 2)]
    )

    keys = np.sort(
        np.tile(words.owners, 2) << FEATURE_BITS
        | (hashes >> 64 - FEATURE_BITS).view(np.int64)
    )
    run_starts = np.flatnonzero(changes(keys))
    text_indices, features = np.divmod(keys[run_starts], 2**FEATURE_BITS)
    values = np.sqrt(
        np.diff(run_starts, append=len(keys))
        / (2 * np.diff(words.offsets)[text_indices])
    )
    return (
        features.astype(np.int32),
        values.astype(np.float32),
        np.searchsorted(text_indices, np.arange(len(texts) + 1)),
    )


def _build_sample_filter(
    hashed_docs: DataFrame, max_docs: int, max_bytes: int
) -> Column:
    """Build a predicate selecting the distinct texts with the lowest hashes (``draw``) that fit within both limits."""
    within_size_limit = col("size") <= max_bytes // 8
    candidates = (
        hashed_docs.where(within_size_limit)
        .select("draw", "size")
        .distinct()
        .orderBy("draw")
        .take(max_docs)
    )
    n_selected = np.searchsorted(
        np.cumsum([row.size for row in candidates]), max_bytes, "right"
    )
    if not n_selected:
        return lit(False)
    return (
        (col("draw") <= candidates[n_selected - 1].draw)
        & within_size_limit
        & col("text").rlike(r"\S")
    )


def _fit_logistic_regression(
    features: np.ndarray, values: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit logistic regression to soft labels by gradient descent with Nesterov momentum. Rows must be non-empty."""
    lengths = np.diff(offsets)
    # The last coefficient is the bias.
    coefficients, velocity = np.zeros((2, 2**FEATURE_BITS + 1))
    for _ in range(_N_ITERATIONS):
        lookahead = coefficients + _MOMENTUM * velocity
        weighted_sums = np.add.reduceat(
            lookahead.astype(np.float32).take(features) * values, offsets[:-1]
        )
        errors = (logistic(weighted_sums + lookahead[-1]) - labels) / len(labels)
        gradient = (
            np.bincount(features, np.repeat(errors, lengths) * values, len(lookahead))
            + _DECAY * lookahead
        )
        gradient[-1] = errors.sum()
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        coefficients += velocity
    return coefficients[:-1], float(coefficients[-1])
