"""A weakly supervised quality classifier that needs no annotated documents.

The label model in :mod:`weak_labels` estimates the probability that each document is high quality.
These soft labels train a logistic regression on hashed features. The regression scores text
directly, so it also covers documents on which the heuristics abstain or disagree.

Each task fits the regression on its partition of the training data by stochastic gradient descent,
and Spark averages the weights (Zinkevich et al., "Parallelized stochastic gradient descent", 2010).
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from odograph.llm.blocks import (
    MEGABYTE,
    to_utf8_bytes,
    combine_hashes,
    hash_ngrams,
    hash_items,
    map_blocks,
)
from odograph.llm.documents import bounded_sample, select_texts
from odograph.llm.weak_labels import (
    LABELLERS,
    Labeller,
    LabelModel,
    fit_label_model,
    logistic,
    apply_labellers,
)

TRAINING_DOCS = 10_000
NUM_FEATURES = 2**16

_DOCS_PER_TASK = 1_500
_TRAINING_BLOCK_BYTES = 16 * MEGABYTE
_EPOCHS = 8
_LEARNING_RATE = 2.0

# Word shapes preserve punctuation and whitespace, and map other bytes to their character class.
_WORD_SHAPE_TABLE = bytes.maketrans(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256)),
    b"a" * 26 + b"A" * 26 + b"0" * 10 + b"a" * 128,
)


@dataclass(frozen=True)
class QualityScorer:
    """A linear model over :func:`features`, and the label model used to train it."""

    weights: np.ndarray
    intercept: float
    label_model: LabelModel


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed feature indices (which may repeat) and square-rooted relative frequencies.

    There are three feature groups: words, word shape byte trigrams, and counts of the word bigrams
    that occur at least 1, 2, 4, ... times in the text.
    """
    words = hash_items(text.lower().split())
    shape = np.frombuffer(b" %b " % text.translate(_WORD_SHAPE_TABLE), np.uint8).astype(
        np.uint32
    )
    bigram_counts = np.unique(hash_ngrams(words, 2), return_counts=True)[1]
    repeat_counts = np.bincount(np.log2(bigram_counts).astype(int), bigram_counts)[
        ::-1
    ].cumsum()[::-1]
    feature_keys, counts = zip(
        np.unique(words, return_counts=True),
        np.unique(shape[:-2] << 16 | shape[1:-1] << 8 | shape[2:], return_counts=True),
        (np.arange(len(repeat_counts), dtype=np.uint64), repeat_counts),
    )
    group_sizes = list(map(len, feature_keys))
    group_ids = np.repeat(np.arange(len(group_sizes), dtype=np.uint64), group_sizes)
    indices = combine_hashes(group_ids, np.concatenate(feature_keys)) % NUM_FEATURES
    frequencies = np.concatenate(counts) / np.repeat(
        [len(words), len(text), len(words)], group_sizes
    )
    return indices.view(np.int64), np.sqrt(frequencies)


def train_scorer(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    training_docs: int = TRAINING_DOCS,
) -> QualityScorer:
    """Fit the label model on all of ``docs``, and the scorer on about ``training_docs`` of them.

    Only ``doc_id`` and ``text`` are read. If ``docs`` is empty, the model predicts 0.5 for any text.
    """
    label_model = fit_label_model(docs, labellers)
    sample = bounded_sample(
        select_texts(docs), training_docs, 1 + training_docs // _DOCS_PER_TASK
    )
    labelled = sample.select(
        "text", apply_labellers(col("text"), labellers).alias("votes")
    )
    block_weights = map_blocks(
        labelled,
        lambda block: _fit_block_weights(block, label_model),
        "feature int, weight double, docs long",
        _TRAINING_BLOCK_BYTES,
    )
    # Collects at most one row per feature. The intercept is the last one, and every block emits it.
    aggregations = (
        F.sum(col("weight") * col("docs")).alias("weight"),
        F.sum("docs").alias("docs"),
    )
    totals = block_weights.groupBy("feature").agg(*aggregations).toArrow()
    weights = np.zeros(NUM_FEATURES + 1)
    weights[totals["feature"].to_numpy()] = totals["weight"].to_numpy()
    weights /= totals["docs"].to_numpy().max(initial=1)
    return QualityScorer(weights[:NUM_FEATURES], weights[NUM_FEATURES], label_model)


def score_quality(
    docs: DataFrame, scorer: QualityScorer, threshold: float = 0.5
) -> DataFrame:
    """Score each row's full text and return ``doc_id``, ``score`` (0 to 1) and ``kept``.

    ``threshold`` is inclusive. Null or blank text scores 0. Rows are scored independently, so ids
    may be null or duplicated. Other columns are ignored. Empty input gives empty output.
    """

    def predict_proba(text: bytes) -> float:
        if not text.strip():
            return 0.0
        indices, values = features(text)
        return logistic(scorer.weights[indices] @ values + scorer.intercept)

    def score_block(block: pa.RecordBatch) -> dict:
        return {
            "doc_id": block["doc_id"],
            "score": list(map(predict_proba, to_utf8_bytes(block["text"]))),
        }

    scored = map_blocks(select_texts(docs), score_block, "doc_id long, score double")
    return scored.withColumn("kept", col("score") >= threshold)


def _fit_block_weights(block: pa.RecordBatch, label_model: LabelModel) -> dict:
    """Fit weights on one block by minimising cross-entropy against the soft labels."""
    soft_labels = label_model.posterior(np.array(block["votes"].to_pylist()))
    examples = [
        (np.append(indices, NUM_FEATURES), np.append(values, 1.0))
        for indices, values in map(features, to_utf8_bytes(block["text"]))
    ]
    weights = np.zeros(NUM_FEATURES + 1)
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _EPOCHS, endpoint=False):
        for (indices, values), soft_label in zip(examples, soft_labels):
            error = soft_label - logistic(weights[indices] @ values)
            np.add.at(weights, indices, learning_rate * error * values)
    active_indices = np.union1d(np.flatnonzero(weights), [NUM_FEATURES])
    return {
        "feature": active_indices,
        "weight": weights[active_indices],
        "docs": np.full(len(active_indices), len(block)),
    }
