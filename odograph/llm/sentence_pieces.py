"""SentencePiece encoding of a corpus using a relational lattice, and the matching decoder.

Here a *word* is the text between two boundaries that no piece can span, so words can be segmented
independently. Most words repeat, so the plan shuffles neither texts nor individual occurrences:

1. Texts are grouped into blocks and stored in a table bucketed by block.
2. Each block emits lookup requests for its distinct words, one row per vocabulary shard.
3. Each shard segments its distinct words (see :mod:`piece_lattice`) and emits a response per block.
4. The responses are shuffled back to the blocks, which use them to encode their texts.

Shards are salted by block to avoid skew, so even the most frequent word receives a bounded number
of requests.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    flatten,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor

from odograph.llm.blocks import MEGABYTE, to_utf8_bytes, iter_blocks, hash_items
from odograph.llm.documents import select_texts
from odograph.llm.expressions import let
from odograph.llm.piece_lattice import MAX_WORD_LENGTH, find_best_paths
from odograph.llm.piece_model import SPACE_MARK, PieceModel
from odograph.operators.partitions import get_shuffle_partitions
from odograph.storage import materialize_bucketed

BLOCK_BYTES = 16 * MEGABYTE

# Blocks are split and encoded in slices of this size to keep temporary arrays and batches small.
_SLICE_BYTES = MEGABYTE // 2
_NUM_SHARDS = 1024
# Approximate number of blocks that share one segmentation of a word.
_BLOCKS_PER_SALT = 256
# Limits the lattice edges sorted by each task to a few hundred megabytes.
_TASKS_PER_BLOCK = 3
_FIRST_NON_LATIN_1_CHAR = chr(256)


def encode(
    docs: DataFrame, model: PieceModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``text`` and the SentencePiece ``ids`` of the full text for each row.

    Null text is returned as empty, and empty text has no token ids. Rows are encoded independently,
    so ``doc_id`` may be null or duplicated. Other columns are ignored, and empty input produces
    empty output.
    """
    spark = docs.sparkSession
    splitter = _WordSplitter(model)
    bucketed_df = materialize_bucketed(
        _assign_block_ids(select_texts(docs), block_bytes),
        "texts",
        "block",
        get_shuffle_partitions(spark),
    )
    n_blocks = bucketed_df.select("block").distinct().count()
    salt = pmod(xxhash64("block"), lit(1 + n_blocks // _BLOCKS_PER_SALT))

    requests_df = (
        bucketed_df.groupBy("block")
        .applyInArrow(
            lambda block: splitter.requests(block),
            "block long, shard int, words string",
        )
        .withColumn("salt", salt)
        .repartition(
            max(n_blocks * _TASKS_PER_BLOCK, get_shuffle_partitions(spark)),
            "salt",
            "shard",
        )
    )
    exploded_words = posexplode(split("words", SPACE_MARK)).alias("slot", "word")
    words_df = (
        requests_df.select("*", exploded_words)
        .groupBy("word", "salt", "shard")
        .agg(collect_list(struct("block", "slot")).alias("askers"))
    )
    paths_df = find_best_paths(
        words_df, model, keys=["salt", "shard"], carried="askers"
    )
    sorted_words = sort_array(
        collect_list(struct("slot", size("ids").alias("sizes"), "ids"))
    )
    responses_df = (
        paths_df.select("salt", "shard", "ids", inline("askers"))
        .groupBy("block", "salt", "shard")
        .agg(sorted_words.alias("words"))
        .select("block", "shard", "words.sizes", flatten("words.ids").alias("ids"))
    )
    cogrouped = bucketed_df.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, responses: splitter.spell(block, responses),
        "doc_id long, text string, ids array<int>",
    )


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text. Null input returns null.

    Control ids are dropped, and invalid UTF-8 bytes become U+FFFD. This is the inverse of
    :func:`encode`, except that U+2581 decodes to a space.
    """
    # Latin-1 lets arbitrary bytes be joined as text, with a non-Latin-1 character as the delimiter.
    serialized = _FIRST_NON_LATIN_1_CHAR.join(
        surface.decode("latin-1") for surface in model.surfaces
    )
    surfaces = split(lit(serialized), _FIRST_NON_LATIN_1_CHAR)
    joined = array_join(transform(ids, lambda token_id: surfaces[token_id]), "")
    text = make_valid_utf8(F.encode(joined, "ISO-8859-1").cast("string"))
    start = lit(len(model.prefix) + 1)
    return let(
        text, lambda x: when(x.startswith(model.prefix), substr(x, start)).otherwise(x)
    )


def _assign_block_ids(docs: DataFrame, block_bytes: int) -> DataFrame:
    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            iter_blocks(batches, block_bytes), first_block_id
        ):
            yield block.append_column("block", pa.repeat(block_id, len(block)))

    return docs.mapInArrow(add_block_ids, "doc_id long, text string, block long")


class _WordSplitter:
    """Splits a block's texts into words and reassembles them as token ids."""

    def __init__(self, model: PieceModel) -> None:
        self._prefix = model.prefix
        self._file = model.file
        self._no_piece = next(
            chr(code) for code in range(32) if chr(code) not in model.ids
        )
        # Lookup table of splittable byte pairs: those not inside a UTF-8 character or any piece.
        self._can_cut = np.ones((256, 256), bool)
        self._can_cut[:, 0x80:0xC0] = False
        for piece in map(str.encode, model.ids):
            self._can_cut[list(piece[:-1]), list(piece[1:])] = False

    def requests(self, block: pa.Table) -> pa.Table:
        """Return the block's distinct words per shard, joined by ``SPACE_MARK`` (never in a word)."""
        vocabulary = self._sharded(self._words(block)[0])
        lattice_words = vocabulary.filter(pc.less(vocabulary["shard"], _NUM_SHARDS))
        shards = lattice_words.group_by("shard", use_threads=False).aggregate(
            [("word", "list")]
        )
        return pa.table(
            {
                "block": pa.repeat(block["block"][0], len(shards)),
                "shard": shards["shard"],
                "words": pc.binary_join(shards["word_list"], SPACE_MARK),
            }
        )

    def spell(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        """Return the block's rows with token ids, using the responses to its :meth:`requests`."""
        distinct_words, slices = self._words(block)
        vocabulary = self._sharded(distinct_words)
        responses = responses.sort_by("shard")
        sizes, ids = (
            responses[name].combine_chunks().flatten() for name in ("sizes", "ids")
        )
        lattice_ids = pa.ListArray.from_arrays(np.append(0, np.cumsum(sizes)), ids)
        fallback_ids = self._spell_directly(
            vocabulary["word"][len(lattice_ids) :].to_pylist()
        )
        ids_by_word = pa.concat_arrays([lattice_ids, fallback_ids]).take(
            np.argsort(vocabulary["number"])
        )

        def encode_slice(word_indices: pa.ListArray) -> pa.ListArray:
            encoded = ids_by_word.take(word_indices.values)
            return pa.ListArray.from_arrays(
                encoded.offsets.take(word_indices.offsets), encoded.values
            )

        ids = pa.chunked_array(map(encode_slice, slices))
        return block.select(["doc_id", "text"]).append_column("ids", ids)

    def _words(self, block: pa.Table) -> tuple[pa.Array, list[pa.ListArray]]:
        """Return the distinct words and, per slice, each text as a list of indices into them."""
        slices = iter_blocks(block.to_batches(), _SLICE_BYTES)
        offsets, words = zip(*(self._cut(batch["text"]) for batch in slices))
        encoded = pa.chunked_array(words).dictionary_encode().combine_chunks()
        word_indices = np.split(
            encoded.indices.to_numpy(), np.cumsum(list(map(len, words)))
        )
        del words
        pa.default_memory_pool().release_unused()
        return encoded.dictionary, list(
            map(pa.ListArray.from_arrays, offsets, word_indices)
        )

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Split texts into words; return the per-text offsets and the flattened word array."""
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        prefixes = pc.if_else(pc.equal(normalized, ""), "", self._prefix)
        normalized = pc.binary_join_element_wise(prefixes, normalized, "")
        _, offsets, data_buffer = normalized.buffers()
        offsets = np.frombuffer(offsets, np.int32, len(normalized) + 1)
        data = np.frombuffer(data_buffer, np.uint8, offsets[-1])

        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._can_cut.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
        )
        return np.searchsorted(boundaries, offsets), words

    def _sharded(self, words: pa.Array) -> pa.Table:
        """Shard and deterministically sort distinct words. Overlong words follow the last shard."""
        hashes = hash_items(to_utf8_bytes(words)) % (_NUM_SHARDS << 32)
        hashes[pc.utf8_length(words).to_numpy() > MAX_WORD_LENGTH] = _NUM_SHARDS << 32
        table = pa.table(
            {"draw": hashes, "word": words, "number": np.arange(len(words))}
        )
        table = table.append_column("shard", pa.array(hashes >> 32, pa.int32()))
        return table.sort_by([("draw", "ascending"), ("word", "ascending")])

    def _spell_directly(self, words: list[str]) -> pa.ListArray:
        """Encode words that are too long for the lattice with the SentencePiece library."""
        processor = SentencePieceProcessor(model_proto=self._file)
        # Prepend an out-of-vocabulary character so that each word is encoded as if mid-text.
        n_prefix_ids = len(processor.encode(self._no_piece))
        ids = [processor.encode(self._no_piece + word)[n_prefix_ids:] for word in words]
        return pa.array(ids, pa.list_(pa.int32()))
