"""Weak supervision: heuristic labellers vote, and expectation-maximisation fits their accuracies.

Based on Dawid and Skene, "Maximum likelihood estimation of observer error-rates using the EM
algorithm" (1979). The model depends only on each document's vote pattern, so Spark counts the
patterns in a single pass over the corpus and EM runs on the aggregated counts.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    log,
    try_divide,
    try_element_at,
    when,
)

from odograph.llm.expressions import let
from odograph.llm.signals import TextMetrics, apply_text_metrics

BAD, GOOD, ABSTAIN = 0, 1, 2

# Caps the vote patterns collected to the driver at 3**12, regardless of corpus size.
MAX_LABELLERS = 12

# Prior on each labeller's accuracy, and its weight as a pseudo-count of votes.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.7, 4
_MAX_ITERATIONS = 500
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Labeller:
    """Votes good if the ``defect`` score is <= ``good``, bad if >= ``bad``; otherwise abstains."""

    name: str
    defect: Callable[[TextMetrics], Column]
    good: float
    bad: float

    def vote(self, text: TextMetrics) -> Column:
        return let(
            self.defect(text),
            lambda x: when(x <= self.good, GOOD)
            .when(x >= self.bad, BAD)
            .otherwise(ABSTAIN),
        )


def _score_low_lexical_diversity(text: TextMetrics) -> Column:
    """Return 1 minus Herdan's C (log type-token ratio), which is nearly independent of length."""
    return 1 - try_divide(log(text.n_distinct_words), log(text.n_words))


def _lacks_terminal_punctuation(text: TextMetrics) -> Column:
    last_word = coalesce(try_element_at(text.words, lit(-1)), lit(""))
    return (~last_word.rlike(r"[\p{L}\p{N}][.!?。]['\")”»]?$")).cast("int")


def _compute_irregular_punctuation_rate(text: TextMetrics) -> Column:
    return try_divide(
        text.count(r"\p{Punct}{2,}+|\p{Punct}(?<!\S.)(?!\S)"), text.n_words
    )


LABELLERS = (
    Labeller(
        "symbols", lambda text: try_divide(text.n_symbols, text.n_words), 0.01, 0.1
    ),
    Labeller("marks", _compute_irregular_punctuation_rate, 0.03, 0.1),
    Labeller(
        "letters",
        lambda text: try_divide(text.n_non_letters, text.word_chars),
        0.07,
        0.1,
    ),
    Labeller(
        "capitals", lambda text: try_divide(text.n_capitals, text.word_chars), 0.1, 0.4
    ),
    Labeller("vocabulary", _score_low_lexical_diversity, 0.12, 0.16),
    Labeller(
        "stutter", lambda text: try_divide(text.n_stutters, text.n_words), 0.05, 0.2
    ),
    Labeller(
        "lines", lambda text: try_divide(text.n_dup_lines, text.n_lines), 0.2, 0.5
    ),
    Labeller("ending", _lacks_terminal_punctuation, 0, 1),
)


@dataclass(frozen=True)
class LabelModel:
    """``accuracies[j, c]`` is labeller ``j``'s accuracy on class ``c``, excluding abstentions."""

    good_share: float
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of votes."""
        specificity, sensitivity = self.accuracies.T
        log_likelihood_ratio = (votes == GOOD) @ np.log(sensitivity / (1 - specificity))
        log_likelihood_ratio += (votes == BAD) @ np.log((1 - sensitivity) / specificity)
        return logistic(
            np.log(self.good_share / (1 - self.good_share)) + log_likelihood_ratio
        )


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def apply_labellers(text: Column, labellers: Sequence[Labeller] = LABELLERS) -> Column:
    """Return an array with each labeller's vote on ``text``. Null text is treated as empty."""
    return apply_text_metrics(
        text, lambda metrics: array(*(labeller.vote(metrics) for labeller in labellers))
    )


def fit_label_model(
    docs: DataFrame, labellers: Sequence[Labeller] = LABELLERS
) -> LabelModel:
    """Estimate the labellers' accuracies from their agreement across all of ``docs``."""
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be from 1 to {MAX_LABELLERS} labellers")
    counts_df = (
        docs.select(apply_labellers(col("text"), labellers).alias("votes"))
        .groupBy("votes")
        .count()
    )
    rows = sorted(counts_df.collect())
    patterns = np.array([pattern for pattern, _ in rows], int).reshape(
        -1, len(labellers)
    )
    return run_expectation_maximisation(
        patterns, np.array([count for _, count in rows])
    )


def run_expectation_maximisation(
    patterns: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the maximum a posteriori model from the document count of each vote pattern."""
    # Initialize P(good) by halving it for each BAD vote.
    p_good = 0.5 ** (patterns == BAD).sum(axis=1)
    for _ in range(_MAX_ITERATIONS):
        weights = {BAD: counts * (1 - p_good), GOOD: counts * p_good}
        n_correct = np.column_stack(
            [weights[label] @ (patterns == label) for label in (BAD, GOOD)]
        )
        n_votes = np.column_stack(
            [weights[label] @ (patterns != ABSTAIN) for label in (BAD, GOOD)]
        )
        model = LabelModel(
            good_share=(weights[GOOD].sum() + 1) / (counts.sum() + 2),
            accuracies=(n_correct + _PRIOR_ACCURACY * _PRIOR_VOTES)
            / (n_votes + _PRIOR_VOTES),
        )
        p_good, prev_p_good = model.posterior(patterns), p_good
        if np.allclose(p_good, prev_p_good, rtol=0, atol=_TOLERANCE):
            break
    return model
