import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from odograph.llm import queries
from odograph.llm.piece_lattice import find_best_paths
from odograph.llm.piece_model import PieceModel
from odograph.llm.sentence_pieces import decode, encode
from odograph.llm.tokens import get_tokenizer_path
from tests.llm import corpus
from tests.support import evaluate_column_function, make_df, rows


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(get_tokenizer_path(queries.PIECE_MODEL))


def reference_token_ids(model, texts):
    return SentencePieceProcessor(model_proto=model.file).encode(
        [text or "" for text in texts]
    )


def make_unigram_model_file(scores, squeezes_spaces=False):
    """Build a serialized unigram model protobuf with the given piece scores and byte fallback."""

    def encode_length_delimited(tag, payload):
        return bytes([tag, len(payload)]) + payload

    def serialize_piece(text, score, piece_type):
        fields = encode_length_delimited(0x0A, text.encode()) + struct.pack(
            "<BfBB", 0x15, score, 0x18, piece_type
        )
        return encode_length_delimited(0x0A, fields)

    pieces = [
        serialize_piece("<unk>", 0, 2),
        *(serialize_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256)),
    ]
    pieces += [serialize_piece(text, score, 1) for text, score in scores.items()]
    normalizer_spec = encode_length_delimited(0x1A, bytes([0x20, squeezes_spaces]))
    return (
        b"".join(pieces)
        + encode_length_delimited(0x12, b"\x98\x02\x01")
        + normalizer_spec
    )


def test_sample_matches_reference_ids_and_round_trips(spark, sample_dir, model):
    docs = corpus.read_stored_rows(sample_dir)
    reference_ids = reference_token_ids(model, (doc["text"] for doc in docs))
    expected = sorted(
        (doc["doc_id"], len(ids), ids, True) for doc, ids in zip(docs, reference_ids)
    )
    assert rows(queries.sentence_piece_ids(spark, sample_dir)) == expected


def test_edge_cases_and_random_pieces_match_reference_ids(spark, model):
    rng, pieces = random.Random(1), list(model.ids)
    texts = ["".join(rng.choices(pieces, k=30)) for _ in range(500)]
    texts += ["".join(rng.choices("aab  .-=*", k=50)) for _ in range(300)]
    texts += [
        character * length + "b" for character in " a-" for length in range(1, 70)
    ]
    texts += [
        *corpus.EDGE_CASE_TEXTS,
        "<s> ▁x</s><0x41>",
        "a" * 100_000,
        corpus.generate_prose(1, 50_000),
    ]
    docs = corpus.with_conflicting_columns(corpus.make_documents(spark, texts))
    encoded = rows(encode(docs, model, block_bytes=20_000), "doc_id", "ids")
    assert encoded == list(enumerate(reference_token_ids(model, texts)))


def test_multi_slice_block_with_empty_slices_matches_reference_ids(spark, model):
    texts = (
        [""] * 9_000
        + [f"{corpus.generate_prose(seed, 50)} " * 400 for seed in range(12)]
        + [None]
    )
    encoded = rows(
        encode(corpus.make_documents(spark, texts).coalesce(1), model), "doc_id", "ids"
    )
    assert encoded == list(enumerate(reference_token_ids(model, texts)))


def test_lattice_uses_byte_fallback_for_unknown_characters(spark, model):
    texts = [
        "\n",
        "\x00",
        "a\tb",
        "the\U0001f69aend",
        "\u0b83\u0b83ing",
        "\U0010ffff\x7f",
        "plain",
    ]
    words = make_df(
        spark, [(f" {text}", i) for i, text in enumerate(texts)], "word string, i int"
    )
    assert rows(find_best_paths(words, model, [], "i")) == list(
        enumerate(reference_token_ids(model, texts))
    )


def test_unigram_model_selects_most_likely_path(spark, tmp_path):
    rng = random.Random(2)
    pieces = {"".join(rng.sample("▁abcd", rng.randint(1, 4))) for _ in range(150)}
    scores = {piece: -rng.uniform(2, 9) for piece in sorted(pieces | set("▁abcd"))}
    (tmp_path / "unigram.model").write_bytes(make_unigram_model_file(scores))
    model = PieceModel.load(str(tmp_path / "unigram.model"))
    texts = ["".join(rng.choices(" abcdé", k=30)) for _ in range(200)]
    encoded = rows(encode(corpus.make_documents(spark, texts), model), "doc_id", "ids")
    # Compare sorted IDs because paths with the same pieces in a different order are equally likely.
    assert [sorted(ids) for _, ids in encoded] == list(
        map(sorted, reference_token_ids(model, texts))
    )


def test_load_rejects_lossy_model(tmp_path):
    (tmp_path / "lossy.model").write_bytes(
        make_unigram_model_file({"a": -1.0}, squeezes_spaces=True)
    )
    with pytest.raises(ValueError, match="not lossless"):
        PieceModel.load(str(tmp_path / "lossy.model"))


def test_decode_matches_reference(spark, model):
    utf8_lead_byte_id = 3 + 0xC3
    sequences = [
        *reference_token_ids(model, corpus.EDGE_CASE_TEXTS),
        [1, 261, 2],
        [262, utf8_lead_byte_id],
        [262, 0],
    ]
    expected = [
        SentencePieceProcessor(model_proto=model.file).decode(ids) or ""
        for ids in sequences
    ]
    decoded = evaluate_column_function(
        spark, lambda column: decode(column, model), [*sequences, None], "array<int>"
    )
    assert decoded == [*expected, None]


def test_encode_preserves_duplicate_rows_and_null_doc_ids(spark, model):
    docs = make_df(
        spark, [(1, "t"), (1, "t"), (None, "t"), (None, None)], corpus.DOCUMENT_SCHEMA
    )
    expected = [(None, "", []), (None, "t", [261]), (1, "t", [261]), (1, "t", [261])]
    assert rows(encode(docs, model)) == expected


def test_empty_input_returns_no_rows(spark, model):
    assert encode(corpus.make_documents(spark, []), model).count() == 0
