"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its typical n-grams. The filters share their hash functions and
are stored with one bit per language in every cell, so three lookups give the bitmask of all
languages that contain an n-gram. Summing each language's bits over a text gives its hit count.
Fuller filters have higher false positive rates, so the expected false positives are subtracted
before the languages are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    explode,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from odograph.llm.blocks import MEGABYTE, combine_hashes, map_blocks
from odograph.llm.documents import select_texts
from odograph.storage import workspace

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 5_000
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
# All three cell indices are extracted from one 64-bit hash.
_NUM_HASH_PROBES = 3
_CELL_BITS = 21
# Minimum relative frequency of an n-gram in its language. Limits a filter to 500,000 n-grams.
_MIN_SHARE = 2e-6
# Exclude n-grams over this many times as frequent in another language, e.g. quoted foreign words.
_MAX_SHARE_RATIO = 4
# Number of characters hashed per chunk, regardless of text length.
_STRIDE = 2**16

_SPACE = ord(" ")
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


@dataclass(frozen=True)
class LanguageBloomFilters:
    """Bit-sliced Bloom filters, one per language, with the most frequent language first.

    Bit ``b`` of ``cells[s]`` is the filter for language ``8 * s + b``.
    """

    languages: tuple[str, ...]
    cells: np.ndarray

    def false_positive_rates(self) -> np.ndarray:
        set_bit_counts = [
            np.bincount(cells, minlength=256) @ _BITS_OF_BYTE for cells in self.cells
        ]
        return (
            np.ravel(set_bit_counts)[: len(self.languages)] / 2**_CELL_BITS
        ) ** _NUM_HASH_PROBES


def train_filters(
    docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE
) -> LanguageBloomFilters:
    """Train filters on ``text`` and ``lang``, sampling about ``docs_per_language`` rows per label.

    Rows with a null in either column are dropped. Raises ``ValueError`` if there are more than
    :data:`MAX_LANGUAGES` labels, which limits the model to 64 MB.
    """
    labelled = select_texts(docs.dropna(subset=["text", "lang"]), "lang")
    doc_counts = labelled.groupBy("lang").count().orderBy(desc("count"), "lang")
    doc_counts = dict(doc_counts.take(MAX_LANGUAGES + 1))
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    cells = np.zeros(((len(doc_counts) + 7) // 8, 2**_CELL_BITS), np.uint8)
    if not doc_counts:
        return LanguageBloomFilters((), cells)

    language_index = (array_position(lit(list(doc_counts)), col("lang")) - 1).cast(
        "int"
    )
    bucket = pmod(
        xxhash64("doc_id", "text"), get(lit(list(doc_counts.values())), language_index)
    )
    sample = labelled.filter(bucket < docs_per_language).select(
        language_index.alias("language"), "text"
    )
    partial_counts = map_blocks(
        sample, _count_ngrams, "language int, gram long, count long", 2 * MEGABYTE
    )
    with workspace(docs.sparkSession, "languages") as tables:
        counts = partial_counts.groupBy("language", "gram").agg(
            F.sum("count").alias("count")
        )
        nonzero = _build_nonzero_cells(
            _select_typical_ngrams(tables.store(counts, "grams"))
        ).toArrow()
    cells[nonzero["slice"].to_numpy(), nonzero["cell"].to_numpy()] = nonzero[
        "bits"
    ].to_numpy()
    return LanguageBloomFilters(tuple(doc_counts), cells)


def identify_languages(docs: DataFrame, filters: LanguageBloomFilters) -> DataFrame:
    """Predict each document's language using only its full text.

    Returns ``doc_id``, ``lang_pred`` and ``score``, the estimated fraction of the text's n-grams
    that are typical of the language. Ties go to the language with more training rows. A text that
    is null or has no letters gets ``und`` with score 0, as does every text if the model has no
    languages. Ids may be null or duplicated, other columns are ignored, and empty input produces
    empty output.
    """
    labels = np.array([*filters.languages, UNDETERMINED], object)
    fp_rates = filters.false_positive_rates()
    broadcast_cells = docs.sparkSession.sparkContext.broadcast(filters.cells)

    def predict_block(block: pa.RecordBatch) -> dict:
        hits, ngram_counts = _count_hits(block["text"], broadcast_cells.value)
        scores = (
            hits[:, : len(fp_rates)] / np.maximum(ngram_counts, 1)[:, None] - fp_rates
        ) / (1 - fp_rates)
        undetermined_scores = np.where(ngram_counts == 0, np.inf, -np.inf)
        return {
            "doc_id": block["doc_id"],
            "lang_pred": labels[
                np.column_stack([scores, undetermined_scores]).argmax(axis=1)
            ],
            "score": scores.max(axis=1, initial=0),
        }

    return map_blocks(
        select_texts(docs), predict_block, "doc_id long, lang_pred string, score double"
    )


def _normalise_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised code points of all texts and the row index of each code point.

    Texts are padded with spaces and lowercased, and each run of non-letters becomes one space.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    lengths = np.fromiter(map(len, padded), np.int64)
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    translation_table = np.zeros(codes.max() + 1, np.uint32)
    translation_table[codes] = _SPACE
    for code in np.flatnonzero(translation_table):
        if chr(code).isalpha():
            translation_table[code] = ord(chr(code).lower()[0])
    codes = translation_table[codes]

    starts = np.cumsum(lengths) - lengths
    keep_mask = codes != _SPACE
    keep_mask[1:] |= codes[:-1] != _SPACE
    keep_mask[starts] = True
    normalised_lengths = np.add.reduceat(keep_mask, starts, dtype=np.int32)
    return codes[keep_mask], np.repeat(
        np.arange(len(padded), dtype=np.int32), normalised_lengths
    )


def _iter_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of n-grams as arrays of row indices (ascending) and n-gram hashes."""
    all_codes, all_row_indices = _normalise_code_points(texts)
    for start in range(0, len(all_codes), _STRIDE):
        chunk = slice(start, start + _STRIDE + _MAX_NGRAM_LENGTH - 1)
        codes = all_codes[chunk].astype(np.uint64)
        row_indices = all_row_indices[chunk]
        hashes = np.ones(min(_STRIDE, len(codes)), np.uint64)
        for offset in range(_MAX_NGRAM_LENGTH):
            next_codes = codes[offset : offset + _STRIDE]
            hashes = combine_hashes(hashes[: len(next_codes)], next_codes)
            start_rows = row_indices[: len(next_codes)]
            is_valid = (
                start_rows == row_indices[offset : offset + _STRIDE]
                if offset
                else next_codes != _SPACE
            )
            if is_valid.any():
                yield start_rows[is_valid], hashes[is_valid]


def _count_ngrams(block: pa.RecordBatch) -> dict:
    languages = block["language"].to_numpy()
    columns = {"language": [], "gram": [], "count": []}
    for language in np.unique(languages):
        chunks = [
            hashes
            for _, hashes in _iter_ngrams(block["text"].filter(languages == language))
        ]
        hashes = np.concatenate([np.empty(0, np.uint64), *chunks]).view(np.int64)
        hashes, counts = np.unique(hashes, return_counts=True)
        columns["language"].append(np.full(len(hashes), language))
        columns["gram"].append(hashes)
        columns["count"].append(counts)
    return {name: np.concatenate(chunks) for name, chunks in columns.items()}


def _select_typical_ngrams(counts: DataFrame) -> DataFrame:
    # The broadcast table and each window partition hold at most one row per language.
    totals = broadcast(counts.groupBy("language").agg(F.sum("count").alias("total")))
    share = col("count") / col("total")
    max_share = F.max(share).over(Window.partitionBy("gram"))
    ngram_stats = counts.join(totals, "language").withColumn("best", max_share)
    return ngram_stats.filter(
        (share >= _MIN_SHARE) & (share * _MAX_SHARE_RATIO >= col("best"))
    )


def _build_nonzero_cells(ngrams: DataFrame) -> DataFrame:
    """Return one row per nonzero filter cell, so the output is bounded by the model size."""

    def get_cell_index(probe: int) -> Column:
        return (
            shiftright("gram", probe * _CELL_BITS)
            .bitwiseAND(2**_CELL_BITS - 1)
            .cast("int")
        )

    set_bits = ngrams.select(
        shiftright("language", 3).alias("slice"),
        explode(array(*map(get_cell_index, range(_NUM_HASH_PROBES)))).alias("cell"),
        call_function("shiftleft", lit(1), col("language") % 8).alias("bit"),
    )
    return set_bits.groupBy("slice", "cell").agg(bit_or("bit").alias("bits"))


def _count_hits(texts: pa.Array, slices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's Bloom filter hits per language and its total n-gram count."""
    hits = np.zeros((len(texts), len(slices), 8))
    ngram_counts = np.zeros(len(texts))
    for row_indices, hashes in _iter_ngrams(texts):
        rows = slice(row_indices[0], row_indices[-1] + 1)
        bins = (row_indices - rows.start).astype(np.intp) * 256
        shifted = (
            hashes.view(np.int64) >> (probe * _CELL_BITS)
            for probe in range(_NUM_HASH_PROBES)
        )
        probes = [bits & (2**_CELL_BITS - 1) for bits in shifted]
        for slice_index, cells in enumerate(slices):
            masks = np.bitwise_and.reduce([cells.take(probe) for probe in probes])
            mask_counts = np.bincount(bins + masks, minlength=bins[-1] + 256).reshape(
                -1, 256
            )
            hits[rows, slice_index] += mask_counts @ _BITS_OF_BYTE
        ngram_counts[rows] += np.diff(
            np.searchsorted(bins, np.arange(0, bins[-1] + 257, 256))
        )
    return hits.reshape(len(texts), 8 * len(slices)), ngram_counts
