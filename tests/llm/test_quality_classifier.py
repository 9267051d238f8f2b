from statistics import fmean

import numpy as np
import pytest

from odograph.llm import queries
from odograph.llm.documents import read
from odograph.llm.quality_classifier import score_quality, train_scorer
from odograph.llm.weak_labels import ABSTAIN, run_expectation_maximisation
from tests.llm import corpus
from tests.support import make_df, rows


@pytest.fixture(scope="module")
def scorer(spark, sample_dir):
    edge_case_docs = corpus.make_documents(spark, corpus.EDGE_CASE_TEXTS)
    docs = read(spark, sample_dir).unionByName(edge_case_docs, allowMissingColumns=True)
    return train_scorer(corpus.with_conflicting_columns(docs))


def retention_rates(scored_df, data_dir):
    """Return the retention rates of documents labelled bad and good, in that order."""
    kept_by_id = dict(rows(scored_df, "doc_id", "kept"))
    labels = corpus.read_stored_rows(data_dir, "labels")
    return [
        fmean(kept_by_id[x["doc_id"]] for x in labels if x["quality"] == quality)
        for quality in (0, 1)
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    true_labels = (rng.random((50_000, 1)) < 0.8).astype(int)
    votes = np.where(
        rng.random((len(true_labels), 5)) < accuracies, true_labels, 1 - true_labels
    )
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = run_expectation_maximisation(*np.unique(votes, axis=0, return_counts=True))
    assert model.good_share == pytest.approx(0.8, abs=0.02)
    assert model.accuracies == pytest.approx(
        np.column_stack([accuracies] * 2), abs=0.04
    )


def test_sample_predictions_match_held_out_labels(spark, sample_dir):
    bad_retention, good_retention = retention_rates(
        queries.quality_scores(spark, sample_dir), sample_dir
    )
    assert bad_retention < 0.05 and good_retention > 0.99


def test_scorer_generalizes_to_unseen_documents(spark, large_dir, scorer):
    bad_retention, good_retention = retention_rates(
        score_quality(read(spark, large_dir), scorer), large_dir
    )
    assert bad_retention < 0.05 and good_retention > 0.99


def test_scores_edge_case_rows_and_does_not_truncate_long_texts(
    spark, sample_dir, scorer
):
    clean_id = next(
        x["doc_id"]
        for x in corpus.read_stored_rows(sample_dir, "labels")
        if x["quality"]
    )
    clean_text = next(
        x["text"]
        for x in corpus.read_stored_rows(sample_dir)
        if x["doc_id"] == clean_id
    )
    # Append synthetic spam to a clean prefix.
    data = [
        (None, clean_text + " buy### now***" * 100_000),
        (9, "one"),
        *enumerate(corpus.EDGE_CASE_TEXTS),
    ]
    docs = corpus.with_conflicting_columns(
        make_df(spark, data + data, corpus.DOCUMENT_SCHEMA)
    )
    scored = rows(score_quality(docs, scorer))
    assert len(scored) == 2 * len(data) and scored[::2] == scored[1::2]
    scores = {doc_id: score for doc_id, score, _ in scored}
    assert (
        scores[None] < 0.5
        and scores[0] == scores[1] == scores[2] == 0 < scores[3] == scores[9]
    )


def test_empty_input_trains_neutral_scorer_and_returns_no_rows(spark):
    empty_df = corpus.make_documents(spark, [])
    neutral_scorer = train_scorer(empty_df)
    assert score_quality(empty_df, neutral_scorer).count() == 0
    assert rows(
        score_quality(corpus.make_documents(spark, ["text"]), neutral_scorer)
    ) == [(0, 0.5, True)]
