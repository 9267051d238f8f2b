"""Tests for language identification. The languages and texts built here are synthetic."""

import random
import zlib
from statistics import fmean

import numpy as np
import pytest

from odograph.llm import queries
from odograph.llm.language_id import (
    LanguageBloomFilters,
    identify_languages,
    train_filters,
)
from tests.llm import corpus
from tests.support import make_df, records, rows

LABELLED_SCHEMA = f"{corpus.DOCUMENT_SCHEMA}, lang string"
# More languages than fit in a one-byte bitmask; adjacent languages share most of their alphabet.
ALPHABETS = {
    f"l{index}": "abcdefghijklmnéßжш漢"[index : index + 9] for index in range(11)
}


def generate_text(language, seed, num_words=150):
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=5)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def filters(spark):
    data = [
        (seed, generate_text(lang, seed), lang)
        for lang in ALPHABETS
        for seed in range(60)
    ]
    data += [
        (None, None, "nothing"),
        (None, "unlabelled", None),
        (1, "", "l0"),
        data[0],
    ]
    return train_filters(
        corpus.with_conflicting_columns(make_df(spark, data, LABELLED_SCHEMA))
    )


def test_classifies_held_out_documents_accurately(spark, large_dir):
    labels = {doc["doc_id"]: doc["lang"] for doc in corpus.read_stored_rows(large_dir)}
    result = records(queries.predicted_languages(spark, large_dir))
    assert sorted(x["doc_id"] for x in result) == sorted(labels)
    assert all(
        x["held_out"] == (zlib.crc32(b"%d" % x["doc_id"]) % 3 == 1) for x in result
    )
    assert all(0 <= x["score"] <= 1 for x in result)
    assert (
        fmean(x["lang_pred"] == labels[x["doc_id"]] for x in result if x["held_out"])
        > 0.99
    )


def test_distinguishes_many_similar_languages(spark, filters):
    docs = corpus.make_documents(
        spark, [generate_text(lang, "new").title() for lang in ALPHABETS]
    )
    predicted = rows(identify_languages(docs, filters), "doc_id", "lang_pred")
    assert predicted == list(enumerate(ALPHABETS))


def test_long_text_is_scored_without_truncation(spark, filters):
    text = " ".join(
        generate_text(*part) for part in [("l0", 1, 30_000), ("l10", 1, 70_000)]
    )
    assert (
        rows(identify_languages(corpus.make_documents(spark, [text]), filters))[0][1]
        == "l10"
    )


def test_only_text_without_letters_is_undetermined(spark, filters):
    data = [(1, None), (1, None), (2, ""), (3, "12 \U0001f69a ²!"), (None, "ΩΩΩ")]
    docs = corpus.with_conflicting_columns(make_df(spark, data, corpus.DOCUMENT_SCHEMA))
    unseen_script_row, *other_rows = rows(identify_languages(docs, filters))
    assert unseen_script_row[1] in ALPHABETS
    assert other_rows == [(doc_id, "und", 0.0) for doc_id in (1, 1, 2, 3)]


def test_score_corrects_for_saturated_filter_false_positives(spark, filters):
    l0_bits = (filters.cells[0] >> filters.languages.index("l0")) & 1
    noise_bits = np.random.default_rng(0).random(len(l0_bits)) < 0.9
    noisy_filters = LanguageBloomFilters(
        ("noise", "l0"), (noise_bits | l0_bits << 1)[None, :]
    )
    mixed_docs = corpus.make_documents(
        spark, [f"{generate_text('l0', 99, 500)} {generate_text('l10', 99, 500)}"]
    )
    ((_, language, score),) = rows(identify_languages(mixed_docs, noisy_filters))
    assert (language, score) == ("l0", pytest.approx(0.5, abs=0.05))


def test_handles_empty_input_and_empty_training_set(spark, filters):
    empty_df = make_df(spark, [], LABELLED_SCHEMA)
    assert identify_languages(empty_df, filters).count() == 0
    untrained_predictions = identify_languages(
        corpus.make_documents(spark, ["abc"]), train_filters(empty_df)
    )
    assert rows(untrained_predictions) == [(0, "und", 0.0)]
