import random
from itertools import combinations

import numpy as np
import pytest

from odograph.llm import definitions, near_duplicates, queries
from odograph.llm.documents import read
from odograph.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from odograph.llm.similarity_sketch import Banding, compute_sketch
from tests import brute_force
from tests.llm import corpus
from tests.support import assert_same_rows, make_df, rows


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def reference_components(texts):
    shingle_sets = [set(zip(text.split(), text.split()[1:])) for text in texts]
    pairs = combinations(enumerate(shingle_sets), 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if 5 * len(x & y) >= 4 * len(x | y)]
    components = brute_force.connected_components(range(len(texts)), edges)
    return sorted(
        (doc_id, min(component)) for component in components for doc_id in component
    )


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs verified at each step of the search."""
    verify, counts = near_duplicates._verified, []

    def verify_spy(pairs, *args):
        counts.append(pairs.count())
        return verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", verify_spy)
    return counts


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_sql(
        definitions.NEAR_DUPLICATE_COMPONENTS, read(spark, sample_dir)
    )
    assert_same_rows(queries.near_duplicate_components(spark, sample_dir), expected)


def test_edge_cases_and_threshold_boundary_match_reference_sql(spark):
    long_text = corpus.generate_prose(1, 100_000)
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        "ONE",
        "É",
        "é",
        long_text,
        long_text[:400_000],
        long_text[9:],
    ]
    texts += ["a b c d e", "A b\nc d e f", "g h i j", "g h i j k"]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    expected = corpus.run_sql(definitions.NEAR_DUPLICATE_COMPONENTS, docs)
    assert_same_rows(mark_near_duplicates(docs, shingle_words=2), expected)


def test_finds_edges_missed_by_bucket_representatives_without_comparing_all_pairs(
    spark, compared
):
    rng = random.Random(1)
    passage = corpus.generate_prose(0, 100)
    texts = [
        f"{passage} {corpus.generate_prose(n, rng.randint(10, 60))}"
        for n in range(1, 300)
    ]
    texts += [apply_random_edits(text, rng, rng.randint(1, 10)) for text in texts[200:]]
    texts += [apply_random_edits(texts[100], rng, 2) for _ in range(300)]
    # With one bin per band, nearly every document hashes to the shared passage's LSH buckets.
    marked_df = mark_near_duplicates(
        corpus.make_documents(spark, texts), 2, banding=Banding(12, 1)
    )
    assert rows(marked_df, "doc_id", "component_id") == reference_components(texts)
    assert len(compared) == 3 and sum(compared) < 10 * len(texts)


def test_cluster_just_below_threshold_avoids_pairwise_verification(spark, compared):
    rng = random.Random(2)
    original = corpus.generate_prose(0, 100)
    texts = [apply_random_edits(original, rng, 5) for _ in range(600)]
    marked_df = mark_near_duplicates(corpus.make_documents(spark, texts), 2)
    assert rows(marked_df, "doc_id", "component_id") == reference_components(texts)
    assert compared[-1] < len(texts)


def test_deduplication_preserves_columns_null_ids_and_empty_texts(spark):
    text = corpus.generate_prose(1, 200)
    expected = [
        (None, text),
        (1, text),
        (1, text),
        (5, None),
        (6, ""),
        (7, corpus.generate_prose(2, 200)),
    ]
    data = [*expected, (2, f"{text} more"), (2, f"{text} more"), (3, text.upper())]
    deduped_df = drop_near_duplicates(
        corpus.with_conflicting_columns(make_df(spark, data, corpus.DOCUMENT_SCHEMA))
    )
    assert rows(deduped_df) == [
        (*row, *corpus.CONFLICTING_COLUMN_NAMES) for row in expected
    ]


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_are_dense_and_estimate_jaccard_similarity(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(50):
        items = rng.integers(2**64, size=size, dtype=np.uint64)
        full_sketch = compute_sketch(items, 512)
        subset_sketch = compute_sketch(items[size // 5 :], 512)
        assert np.array_equal(
            full_sketch,
            np.minimum(subset_sketch, compute_sketch(items[: size // 5], 512)),
        )
        estimates.append(np.mean(full_sketch == subset_sketch))
    assert len(set(compute_sketch(items[:1], 512))) == 512
    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.01) and np.std(estimates) < 0.025
    )


def test_banding_is_derived_from_similarity_threshold():
    assert Banding.for_similarity(0.8) == Banding(bands=64, rows=8)
    assert Banding.for_similarity(0.5).miss_probability(0.5) <= 1e-5


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(corpus.make_documents(spark, [])).count() == 0
