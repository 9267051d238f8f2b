"""Queries that run each corpus operator on a full table with production parameters.

Large outputs such as texts and spans are reduced to digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from odograph.llm import (
    exact_duplicates,
    language_id,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    repeated_passages,
    sentence_pieces,
)
from odograph.llm.documents import read
from odograph.llm.piece_model import PieceModel
from odograph.llm.tokens import tokenize, get_tokenizer_path

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0
PIECE_MODEL = "piece_bpe_32k.model"


def tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split the token ids into pieces for sequence packing."""
    tokenized_df = tokenize(docs, get_tokenizer_path(PACKING_TOKENIZER), by_word=True)
    return packing.split_into_pieces(tokenized_df, END_OF_DOCUMENT_ID)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    docs = read(spark, data_dir)
    checksum = crc32("token_ids").alias("ids_crc32")
    pieces_df = tokenize_into_pieces(docs).select(
        "doc_id", "piece", "start", "length", checksum
    )
    return packing.pack_pieces(pieces_df, expected_pieces=docs.count())


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = read(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    filters = language_id.train_filters(docs.filter(~is_held_out))
    predictions_df = language_id.identify_languages(docs, filters)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster at 80% word-bigram similarity."""
    return near_duplicates.mark_near_duplicates(
        read(spark, data_dir), shingle_words=2, percent=80
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest for the base PII kinds."""
    base_kinds = [recogniser.kind for recogniser in personal_data.BASE_RECOGNISERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        items = transform(
            spans, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(items, ",")

    return personal_data.detect_pii(read(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word passages; return word counts and a digest of the remaining text."""
    cleaned_df = repeated_passages.remove_repeated_passages(
        read(spark, data_dir), window=35
    )
    digest = sha2("text", 256).alias("kept_sha256")
    return cleaned_df.select("doc_id", "n_words", "n_removed", digest)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, marking the document with the largest id as the one to keep."""
    return exact_duplicates.mark_exact_duplicates(read(spark, data_dir), keep="largest")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained only on heuristic labels."""
    docs = read(spark, data_dir)
    return quality_classifier.score_quality(docs, quality_classifier.train_scorer(docs))


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL))
    return sentence_pieces.encode(read(spark, data_dir), model).select(
        "doc_id",
        size("ids").cast("long").alias("n_ids"),
        "ids",
        (sentence_pieces.decode(col("ids"), model) == col("text")).alias("round_trip"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the quality rules."""
    return quality_rules.build_rule_report(read(spark, data_dir))
