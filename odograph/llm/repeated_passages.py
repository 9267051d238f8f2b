"""Remove every passage that occurs more than once in a corpus, using recompression.

Recompression assigns each word window an *anchor*, a high-level symbol shared by identical windows.
Consecutive windows with the same anchor form a *span*, which is shuffled as a single row, giving
about one row per dozen words. Three aggregations then progressively narrow down the duplicates:

1. By span. If a span occurs more than once, all its windows are duplicates.
2. By anchor. If a span's anchor occurs nowhere else, all its windows are unique.
3. By window, only for distinct spans that share an anchor (mostly the edges of repeated passages).

Each aggregation is a count with map-side partial aggregation, and only unique ranges are joined
back to their documents, so even a passage shared by a third of the corpus causes no skew. Spans and
windows are compared by a 128-bit key: the anchor hash plus a hash of all their words.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    first,
    flatten,
    struct,
    when,
    xxhash64,
)

from odograph.llm.blocks import to_utf8_bytes, hash_items, map_blocks
from odograph.llm.documents import select_texts
from odograph.llm.recompression import NO_ANCHOR, find_anchors
from odograph.storage import Workspace, materialize, workspace

WINDOW_WORDS = 50

# A span holds the windows of document ``key`` that start at word offsets in ``[start, stop)``.
_SPAN_SCHEMA = "anchor long, name long, copies long, key long, start int, stop int"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long,"
    " removed array<struct<start: int, stop: int>>"
)


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that also occur elsewhere.

    All occurrences are removed, including the first and repeats within a single document.
    Duplicates are detected on the input, not on the remaining text. Returns, for each row,
    ``doc_id``, ``text`` (the remaining words, joined by single spaces), ``n_words``, ``n_removed``
    and ``removed`` (ranges of word offsets, stop exclusive).

    Null text is treated as empty. Texts shorter than a window keep all their words, and longer ones
    are searched in full. Duplicate rows count as repeats of each other. Ids may be null; if
    different texts share an id, a window is kept at any offset where either text has a unique one.
    Other columns are ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError(f"a window needs at least one word, not {window}")
    keyed_df = select_texts(docs).withColumn(
        "key", coalesce("doc_id", xxhash64("text"))
    )
    with workspace(docs.sparkSession, "passages") as tables:
        unique_df = materialize(
            _find_unique_windows(keyed_df.drop("doc_id"), window, tables), "passages"
        )
    joined_df = keyed_df.join(unique_df, "key", "left")
    return map_blocks(
        joined_df, lambda block: _remove_repeats(block, window), _RESULT_SCHEMA
    )


def _find_unique_windows(docs: DataFrame, window: int, tables: Workspace) -> DataFrame:
    """Return, for each ``key``, the ranges of windows that are ``unique`` in the corpus."""
    spans_df = map_blocks(docs, lambda block: _build_spans(block, window), _SPAN_SCHEMA)
    span_counts_df = tables.store(_count_spans(spans_df), "stretches")

    is_shared = (count("*") > 1) | (col("anchor") == NO_ANCHOR)
    anchors_df = span_counts_df.groupBy("anchor").agg(
        (is_shared & (F.min("copies") == 1)).alias("disputed")
    )
    # Materialize before the join so that adaptive query execution can split skewed anchors.
    candidate_anchors_df = tables.store(anchors_df.filter("disputed"), "disputes")
    is_candidate = col("disputed").isNotNull()
    span_range = struct("start", "stop")
    classified_df = (
        span_counts_df.join(candidate_anchors_df, "anchor", "left")
        .filter(is_candidate | (col("copies") == 1))
        .repartition("key")
        .groupBy("key")
        .agg(
            collect_list(when(~is_candidate, span_range)).alias("unique"),
            collect_list(
                when(is_candidate, struct("anchor", "copies", "start", "stop"))
            ).alias("disputed"),
        )
    )
    classified_df = tables.replace(span_counts_df, classified_df, "verdicts")

    candidates_df = docs.join(
        classified_df.select("key", "disputed").filter(F.size("disputed") > 0), "key"
    )
    windows_df = map_blocks(
        candidates_df,
        lambda block: _explode_candidate_windows(block, window),
        _SPAN_SCHEMA,
    )
    unique_windows_df = (
        _count_spans(windows_df)
        .filter("copies = 1")
        .select("key", array(span_range).alias("unique"))
    )
    ranges_df = classified_df.select("key", "unique").union(unique_windows_df)
    return ranges_df.groupBy("key").agg(flatten(collect_list("unique")).alias("unique"))


def _count_spans(spans_df: DataFrame) -> DataFrame:
    """Return one row per distinct span, with its count and the location of any one occurrence."""
    location_cols = (first(column).alias(column) for column in ("key", "start", "stop"))
    return spans_df.groupBy("anchor", "name").agg(
        F.sum("copies").alias("copies"), *location_cols
    )


def _hash_words(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word hashes of all texts and the offsets that delimit each text."""
    doc_hashes = [hash_items(text.split()) for text in to_utf8_bytes(block["text"])]
    return np.concatenate(doc_hashes), np.cumsum([0, *map(len, doc_hashes)])


def _hash_spans(
    word_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    view = memoryview(word_hashes)
    return hash_items(
        [view[a:b] for a, b in zip(starts.tolist(), stops.tolist())]
    ).view(np.int64)


def _build_spans(block: pa.RecordBatch, window: int) -> dict:
    word_hashes, offsets = _hash_words(block)
    # Append a sentinel word that belongs to no text so that the parse is never empty.
    anchor_indices, anchor_hashes = find_anchors(
        np.append(word_hashes, np.uint64(0)), window
    )
    windows_end = np.maximum(offsets[:-1], offsets[1:] - window + 1)
    is_boundary = np.append(True, anchor_indices[1:] != anchor_indices[:-1])
    is_boundary[offsets] = is_boundary[windows_end] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], side="right") - 1
    fits_in_doc = boundaries[:-1] < windows_end[rows]
    starts = boundaries[:-1][fits_in_doc]
    stops = boundaries[1:][fits_in_doc]
    rows = rows[fits_in_doc]
    return {
        "anchor": anchor_hashes[anchor_indices[starts]],
        "name": _hash_spans(word_hashes, starts, stops + window - 1),
        "copies": np.ones(len(rows), np.int64),
        "key": block["key"].take(rows),
        "start": starts - offsets[rows],
        "stop": stops - offsets[rows],
    }


def _explode_candidate_windows(block: pa.RecordBatch, window: int) -> dict:
    """Explode the candidate spans in the ``disputed`` column into one span per window."""
    word_hashes, offsets = _hash_words(block)
    spans = block["disputed"].flatten()
    stops = spans.field("stop").to_numpy()
    lengths = stops - spans.field("start").to_numpy()
    span_indices = np.repeat(np.arange(len(spans)), lengths)
    starts = np.arange(len(span_indices)) + (stops - np.cumsum(lengths))[span_indices]
    rows = block["disputed"].value_parent_indices().to_numpy()[span_indices]
    return {
        "anchor": spans.field("anchor").take(span_indices),
        "name": _hash_spans(
            word_hashes, offsets[rows] + starts, offsets[rows] + starts + window
        ),
        "copies": spans.field("copies").take(span_indices),
        "key": block["key"].take(rows),
        "start": starts,
        "stop": starts + 1,
    }


def _build_coverage_mask(
    starts: np.ndarray, stops: np.ndarray, size: int
) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    start_counts, stop_counts = (
        np.bincount(bounds, minlength=size)[:size] for bounds in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts) > 0


def _remove_repeats(block: pa.RecordBatch, window: int) -> dict:
    ranges = block["unique"].flatten()
    offsets = np.cumsum(block["unique"].value_lengths().fill_null(0).to_numpy())[:-1]
    starts, stops = (
        np.split(ranges.field(name).to_numpy(), offsets) for name in ("start", "stop")
    )
    rows = []
    for text, *unique_bounds in zip(to_utf8_bytes(block["text"]), starts, stops):
        words = text.split()
        repeat_starts = np.flatnonzero(
            ~_build_coverage_mask(*unique_bounds, max(len(words) - window + 1, 0))
        )
        kept_words, removed_ranges = words, []
        if len(repeat_starts):
            is_removed = _build_coverage_mask(
                repeat_starts, repeat_starts + window, len(words)
            )
            kept_words = list(compress(words, (~is_removed).tolist()))
            boundaries = np.flatnonzero(
                np.diff(is_removed, prepend=False, append=False)
            ).tolist()
            removed_ranges = list(zip(boundaries[::2], boundaries[1::2]))
        rows.append(
            (
                b" ".join(kept_words),
                len(words),
                len(words) - len(kept_words),
                removed_ranges,
            )
        )
    columns = dict(zip(("text", "n_words", "n_removed", "removed"), zip(*rows)))
    return {"doc_id": block["doc_id"], **columns}
