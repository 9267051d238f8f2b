import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from odograph.llm import definitions, queries
from odograph.llm.blocks import hash_items
from odograph.llm.documents import read
from odograph.llm.recompression import find_anchors
from odograph.llm.repeated_passages import remove_repeated_passages
from tests.llm import corpus
from tests.support import assert_same_rows, make_df, records, rows

WORDS = st.lists(st.sampled_from([b"a", b"a", b"b", b"c", b"d"]), max_size=40)


def reference_passage_removal(texts, window_size):
    doc_words = list(map(corpus.words_of, texts))
    windows = [
        list(zip(*(words[offset:] for offset in range(window_size))))
        for words in doc_words
    ]
    passage_counts = Counter(passage for passages in windows for passage in passages)
    for words, passages in zip(doc_words, windows):
        starts = [
            start
            for start, passage in enumerate(passages)
            if passage_counts[passage] > 1
        ]
        removed_indices = {
            start + offset for start in starts for offset in range(window_size)
        }
        deduped_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield deduped_text, len(words), len(removed_indices)


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = corpus.run_sql(
        definitions.REPEATED_PASSAGE_REMOVAL, read(spark, sample_dir)
    )
    assert_same_rows(queries.repeated_passage_removal(spark, sample_dir), expected)


@pytest.mark.parametrize("window", [1, 12, 35])
def test_spliced_repetitive_and_edge_case_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    sources = [corpus.generate_prose(0, 3000).split(), rng.choices("ab", k=3000)]
    sources += [["x"] * 99, ["p", "q"] * 50]

    def sample_passage():
        source = rng.choices(sources, [9, 3, 1, 1])[0]
        start = rng.randrange(len(source))
        return " ".join(source[start : start + rng.randint(window - 1, 2 * window)])

    texts = [" ".join(sample_passage() for _ in range(4)) for _ in range(60)]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "y " * window,
        "z " * (window + 1),
        corpus.generate_prose(1, 200_000),
    ]
    texts.append(texts[-1][-900:])
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    result = rows(
        remove_repeated_passages(docs, window), "doc_id", "text", "n_words", "n_removed"
    )
    assert [row[1:] for row in result] == list(reference_passage_removal(texts, window))


@settings(max_examples=300, deadline=None)
@given(st.integers(), st.sampled_from([2, 3, 1000]), WORDS, WORDS)
def test_window_anchor_is_position_independent(seed, alphabet_size, prefix, suffix):
    passage = [
        b"%d" % x for x in random.Random(seed).choices(range(alphabet_size), k=35)
    ]
    standalone_indices, standalone_anchors = find_anchors(hash_items(passage), 35)
    embedded_indices, embedded_anchors = find_anchors(
        hash_items(prefix + passage + suffix), 35
    )
    assert (
        embedded_anchors[embedded_indices[len(prefix)]]
        == standalone_anchors[standalone_indices[0]]
    )


def test_anchors_are_sparse_and_cover_nearly_all_windows():
    anchor_indices, _ = find_anchors(
        hash_items(corpus.generate_prose(1, 50_000).encode().split()), 35
    )
    assert len(set(anchor_indices)) < 5_000 and np.mean(anchor_indices == -1) < 0.02


def test_removes_passages_from_duplicate_rows_and_rows_with_null_ids(spark):
    data = [
        (1, "a b c"),
        (1, "a b c"),
        (None, "d a b e f g"),
        (None, "h i"),
        (2, "j k"),
        (2, "l"),
    ]
    result = remove_repeated_passages(
        make_df(spark, data, corpus.DOCUMENT_SCHEMA), window=2
    ).toArrow()
    expected = [
        (None, "d e f g"),
        (None, "h i"),
        (1, ""),
        (1, ""),
        (2, "j k"),
        (2, "l"),
    ]
    assert rows(result, "doc_id", "text") == expected
    (partly_removed,) = (x for x in records(result) if x["n_words"] == 6)
    assert partly_removed["removed"] == [{"start": 1, "stop": 3}]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(corpus.make_documents(spark, [])).count() == 0
