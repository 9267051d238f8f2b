"""Find the best segmentation of words into subword pieces using a join and a fold.

A word's substrings are joined to the piece table to produce the edges of its lattice. The edges are
grouped by word, and the Viterbi algorithm runs over them with ``aggregate``. An out-of-vocabulary
character also gets an edge, and is encoded with byte fallback if it is on the best path.

For a unigram model, a path's score (the ``gain`` field) is the sum of its piece scores. BPE scores
are ranks, so summing them is meaningless. Instead, a path's score is the list of merges that form
its pieces, earliest first, and lists are compared lexicographically. BPE always applies the
earliest possible merge, so the path with the best list is exactly the BPE segmentation.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_append,
    array_min,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    conv,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from odograph.llm.expressions import let, extract_matches
from odograph.llm.piece_model import PieceModel

# The Viterbi fold takes time quadratic in the word length.
MAX_WORD_LENGTH = 64

# A unigram model scores an unknown character this far below its least likely piece.
_UNKNOWN_PENALTY = 10.0


def find_best_paths(
    words: DataFrame, model: PieceModel, keys: Sequence[str], carried: str
) -> DataFrame:
    """Return the token ``ids`` of each ``word``, along with the ``keys`` and ``carried`` columns.

    Each word must be unique per value of ``keys`` and have 1 to :data:`MAX_WORD_LENGTH` characters.
    No shuffle is needed if ``words`` is already partitioned by ``keys``.
    """
    end, length = col("end"), col("length")
    max_length = least(end, lit(max(map(len, model.ids))))
    substrings = (
        words.withColumn("end", explode(sequence(lit(1), F.length("word"))))
        .withColumn("length", explode(sequence(lit(1), max_length)))
        .withColumn("piece", substr("word", end - length + 1, length))
    )
    # Broadcast the piece table: its size depends on the vocabulary, not the corpus.
    matched = substrings.join(
        broadcast(_build_piece_table(words.sparkSession, model)), "piece", "left"
    )
    # Until byte fallback, an unknown character uses its negated position as a placeholder id.
    unknown_score = lit(
        None if model.is_bpe else min(model.scores.values()) - _UNKNOWN_PENALTY
    )
    edges = matched.filter(col("id").isNotNull() | (length == 1)).withColumns(
        {
            "id": coalesce("id", -end),
            "gain": coalesce("gain", unknown_score),
            # Keep this only on a word's first edge, or the sort would copy it for every edge.
            carried: when(end == 1, col(carried)),
        }
    )
    # Grouping sorts the edges, which is fastest with a hash as the leading key.
    lattices = edges.groupBy(xxhash64("word"), *keys, "word").agg(
        sort_array(collect_list(struct("end", "length", "id", "gain"))).alias("edges"),
        any_value(carried, True).alias(carried),
    )
    path = _viterbi(col("edges"), model.is_bpe)
    ids = let(
        path,
        lambda best_path: _apply_byte_fallback(best_path, col("word"), model.byte_ids),
    )
    return lattices.select(*keys, carried, ids.alias("ids"))


def _apply_byte_fallback(path: Column, word: Column, byte_ids: Sequence[int]) -> Column:
    """Replace each unknown character in the path with the token ids of its UTF-8 bytes."""

    def lookup_byte_id(hex_byte: Column) -> Column:
        return lit(list(byte_ids))[conv(hex_byte, 16, 10).cast("int")]

    def expand_token(token_id: Column) -> Column:
        hex_bytes = extract_matches(F.hex(substr(word, -token_id, lit(1))), "..")
        return when(token_id < 0, transform(hex_bytes, lookup_byte_id)).otherwise(
            array(token_id)
        )

    return when(array_min(path) < 0, flatten(transform(path, expand_token))).otherwise(
        path
    )


def _build_piece_table(spark: SparkSession, model: PieceModel) -> DataFrame:
    scores = _compute_merge_scores(model) if model.is_bpe else model.scores
    columns = {
        "piece": list(scores),
        "id": pa.array([model.ids[piece] for piece in scores], pa.int32()),
        "gain": pa.array(
            scores.values(), pa.list_(pa.int32()) if model.is_bpe else pa.float64()
        ),
    }
    return spark.createDataFrame(pa.table(columns))


def _compute_merge_scores(model: PieceModel) -> dict[str, list[int]]:
    """Encode each piece's merges as scores that decrease with merge rank, then with position."""
    sorted_scores = sorted(set(model.scores.values()), reverse=True)
    ranks = {score: rank for rank, score in enumerate(sorted_scores)}
    return {
        piece: [
            -(ranks[score] * MAX_WORD_LENGTH + position) for score, position in merges
        ]
        for piece in model.ids
        if (merges := model.merges(piece)) is not None
    }


def _viterbi(edges: Column, is_bpe: bool) -> Column:
    """Return the ids on the best path through ``edges``, which must be sorted by end, then length.

    The state holds the best path to each finalised position (``done``) and the best path so far to
    the current position (``open``). A single-character edge is the first to reach a new position.
    """

    def extend_path(path: Column, edge: Column, score: Column) -> Column:
        return struct(
            score.alias("gain"), array_append(path["ids"], edge["id"]).alias("ids")
        )

    def add_edge_score(path: Column, edge: Column) -> Column:
        if not is_bpe:
            return path["gain"] + edge["gain"]
        start = edge["end"] - edge["length"]
        merges = aggregate(
            edge["gain"], path["gain"], lambda acc, x: array_append(acc, x - start)
        )
        return sort_array(merges, asc=False)

    def make_state(finalised: Column, best_path: Column) -> Column:
        return struct(finalised.alias("done"), best_path.alias("open"))

    def relax(state: Column, edge: Column) -> Column:
        finalised = state["done"]
        best_path = state["open"]
        next_path = extend_path(
            best_path,
            edge,
            best_path["gain"] if is_bpe else add_edge_score(best_path, edge),
        )
        prefix_path = finalised[edge["end"] - edge["length"]]
        new_best = greatest(
            best_path, extend_path(prefix_path, edge, add_edge_score(prefix_path, edge))
        )
        next_state = make_state(array_append(finalised, best_path), next_path)
        return when(edge["length"] == 1, next_state).otherwise(
            make_state(finalised, new_best)
        )

    empty_array = array().cast("array<int>")
    empty_path = struct(
        (empty_array if is_bpe else lit(0.0)).alias("gain"), empty_array.alias("ids")
    )
    return aggregate(edges, make_state(array_repeat(empty_path, 0), empty_path), relax)[
        "open"
    ]["ids"]
