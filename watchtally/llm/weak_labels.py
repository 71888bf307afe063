"""Weak supervision for quality labels: heuristic labellers vote, and their accuracies are learnt from their agreement.

Uses the Dawid and Skene (1979) label model, fitted by expectation-maximisation.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, signum, when

from watchtally.llm.common.text_counts import share

BAD, ABSTAIN, GOOD = -1, 0, 1
# Vote pattern counts are collected to the driver, so the number of labellers is capped.
MAX_LABELLERS = 11

# Prior pseudo-counts (bad, abstain, good) for bad and good documents: labellers are assumed better than random.
_PRIOR_VOTES = np.array([[2.0, 1.0, 1.0], [0.5, 1.0, 2.0]])
_MOST_ITERATIONS, _TOLERANCE = 500, 1e-7


def make_labeller(is_good: Column, is_bad: Column) -> Column:
    """Build a labeller that votes bad where ``is_bad`` is true, else good where ``is_good`` is, else abstains."""
    return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)


def standard_labellers() -> dict[str, Column]:
    """Return overlapping quality heuristics over the columns of ``count_text``."""
    mean_word_length = share("word_chars", "n_words")
    symbol_ratio = share("n_symbols", "n_words")
    capital_ratio = share("n_capital_words", "n_words")
    non_alpha_ratio = share("n_letterless_words", "n_words")
    clause_end_ratio = share("n_clause_ends", "n_words")
    repeat_ratio = share("n_repeat_words", "n_words")
    duplicate_line_ratio = share("n_dup_lines", "n_lines")
    noise_score = symbol_ratio + capital_ratio + non_alpha_ratio + repeat_ratio
    return {
        "length": make_labeller(col("n_words") >= 50, col("n_words") < 3),
        "word_length": make_labeller(
            mean_word_length.between(4, 7), ~mean_word_length.between(3, 10)
        ),
        "symbols": make_labeller(symbol_ratio < 0.02, symbol_ratio > 0.1),
        "capitals": make_labeller(capital_ratio < 0.1, capital_ratio > 0.3),
        "letters": make_labeller(non_alpha_ratio < 0.1, non_alpha_ratio > 0.2),
        "punctuation": make_labeller(
            clause_end_ratio.between(0.05, 0.3), ~clause_end_ratio.between(0.01, 0.5)
        ),
        "repeated_words": make_labeller(repeat_ratio < 0.1, repeat_ratio > 0.5),
        "repeated_lines": make_labeller(
            duplicate_line_ratio == 0, duplicate_line_ratio > 0.5
        ),
        "noise": make_labeller(noise_score < 0.2, noise_score > 0.6),
    }


@dataclass(frozen=True)
class LabelModel:
    """The class prior, and vote probabilities ``chances[label, labeller, vote + 1]`` for bad (0) and good (1) labels."""

    names: tuple[str, ...]
    good_share: float
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of votes."""
        log_lik_bad, log_lik_good = np.log(
            self.chances[:, np.arange(len(self.names)), votes + 1]
        ).sum(axis=2)
        return logistic(
            log_lik_good - log_lik_bad + np.log(self.good_share / (1 - self.good_share))
        )

    def accuracies(self) -> dict[str, float]:
        """Return each labeller's estimated accuracy, excluding abstentions."""
        joint = (
            self.chances
            * np.array([1 - self.good_share, self.good_share])[:, None, None]
        )
        correct = joint[0, :, BAD + 1] + joint[1, :, GOOD + 1]
        incorrect = joint[0, :, GOOD + 1] + joint[1, :, BAD + 1]
        return dict(zip(self.names, (correct / (correct + incorrect)).tolist()))


def vote_array(labellers: Mapping[str, Column]) -> Column:
    """Combine all votes into an array column. Each vote is reduced to its sign, and null counts as an abstention."""
    votes = (
        coalesce(signum(labeller).cast("int"), lit(ABSTAIN))
        for labeller in labellers.values()
    )
    return array(*votes).alias("votes")


def fit_label_model(rows: DataFrame, labellers: Mapping[str, Column]) -> LabelModel:
    """Fit the label model to the votes on all ``rows``. Only the vote pattern counts are collected to the driver."""
    if not 1 <= len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be 1 to {MAX_LABELLERS} labellers")
    pattern_counts = sorted(rows.groupBy(vote_array(labellers)).count().collect())
    patterns = np.array([votes for votes, _ in pattern_counts], np.int64).reshape(
        len(pattern_counts), len(labellers)
    )
    counts = np.array([count for _, count in pattern_counts], float)
    one_hot_votes = patterns[:, :, None] == np.array([BAD, ABSTAIN, GOOD])

    # Each bad vote halves the initial probability that a document is good.
    p_good = 0.5 ** (patterns == BAD).sum(axis=1)
    for _ in range(_MOST_ITERATIONS):
        expected_counts = np.array([1 - p_good, p_good]) * counts
        votes = (
            np.einsum("tp,plv->tlv", expected_counts, one_hot_votes)
            + _PRIOR_VOTES[:, None, :]
        )
        good_prior = (expected_counts[1].sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            tuple(labellers), good_prior, votes / votes.sum(axis=2, keepdims=True)
        )
        prev_p_good = p_good
        p_good = model.posterior(patterns)
        if np.abs(p_good - prev_p_good).max(initial=0) < _TOLERANCE:
            break
    return model


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
