import struct
import zlib
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from odograph.llm import queries
from odograph.llm.packing import OpenBins, assemble_sequences, pack_pieces
from odograph.llm.tokens import tokenize, get_tokenizer_path
from tests.llm import corpus
from tests.support import make_df, group_rows, records, rows


def reference_token_ids(texts, tokenizer_file=queries.PACKING_TOKENIZER):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_file))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def packed(ids):
    return b"".join(struct.pack("<I", token_id) for token_id in ids)


def assert_contiguous(placements, capacity=2048):
    for pieces in group_rows(placements, "sequence_id").values():
        offsets, lengths = zip(*sorted((x["offset"], x["length"]) for x in pieces))
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity


def test_sample_matches_reference_tokenizer_and_packs_efficiently(spark, sample_dir):
    docs = corpus.read_stored_rows(sample_dir)
    expected = []
    for doc, ids in zip(docs, reference_token_ids(doc["text"] for doc in docs)):
        for piece, start in enumerate(range(0, len(ids) + 1, 2048)):
            chunk = [*ids, 0][start : start + 2048]
            expected.append(
                (doc["doc_id"], piece, start, len(chunk), zlib.crc32(packed(chunk)))
            )
    placements = queries.packed_pieces(spark, sample_dir).toArrow()
    assert rows(
        placements, "doc_id", "piece", "start", "length", "ids_crc32"
    ) == sorted(expected)
    assert_contiguous(records(placements))
    assert (
        len(placements["sequence_id"].unique())
        <= 1.005 * sum(x[3] for x in expected) / 2048 + 1
    )


@pytest.mark.parametrize(
    "file, by_word", [(queries.PACKING_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_texts_match_reference_tokenizer(spark, file, by_word):
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        corpus.generate_prose(1, 100_000),
        "e ́ 's 's",
        "x" * 5000,
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    expected = list(enumerate(map(packed, reference_token_ids(texts, file))))
    assert rows(tokenize(docs, get_tokenizer_path(file), by_word)) == expected


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_best_fit_matches_linear_search(lengths, max_open_bins):
    bins, fills, open_fills = OpenBins(20, max_open_bins), {}, []
    for length in lengths:
        expected = max((fill for fill in open_fills if fill + length <= 20), default=0)
        bin_id, offset = bins.place(length)
        assert offset == expected == fills.get(bin_id, 0)
        fills[bin_id] = offset + length
        if expected:
            open_fills.remove(expected)
        open_fills = sorted(fill for fill in [*open_fills, fills[bin_id]] if fill < 20)[
            :max_open_bins
        ]


def test_splits_only_long_documents_and_assembles_token_sequences(spark):
    data = [
        (1, "a " * 2047),
        (2, "a " * 2048),
        (3, None),
        (None, "b c"),
        (4, "d"),
        (4, "d"),
    ]
    placements = pack_pieces(
        queries.tokenize_into_pieces(make_df(spark, data, corpus.DOCUMENT_SCHEMA)),
        len(data),
    )
    expected_pieces = [
        (None, 0, 3),
        (1, 0, 2048),
        (2, 0, 2048),
        (2, 1, 1),
        (3, 0, 1),
        (4, 0, 2),
        (4, 0, 2),
    ]
    assert rows(placements, "doc_id", "piece", "length") == expected_pieces
    b_c_ids, d_ids = reference_token_ids(["b c", "d"])
    expected_last = (
        2,
        packed([*b_c_ids, 0, *d_ids, 0, *d_ids, 0, 0, 0]),
        [None, 4, 4, 2, 3],
        [0, 3, 5, 7, 8],
    )
    assert rows(assemble_sequences(placements))[-1] == expected_last


def test_placements_are_independent_of_input_partitioning(spark):
    data = [(doc_id, 0, 1 + doc_id * 7 % 50, "old") for doc_id in range(3000)]
    pieces = make_df(spark, data, "doc_id long, piece int, length long, offset string")
    first, second = (
        pack_pieces(
            df, len(data), capacity=64, open_bins=200, shard_pieces=1000
        ).toArrow()
        for df in (pieces, pieces.repartition(5))
    )
    assert rows(first) == rows(second) and first.num_rows == len(data)
    assert_contiguous(records(first), capacity=64)


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_pieces(
            queries.tokenize_into_pieces(corpus.make_documents(spark, [])), 0
        ).count()
        == 0
    )
