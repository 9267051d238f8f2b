"""Tokenize full documents using a tokenizer file from the ``tokenizers`` library."""

import os
import struct
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from odograph.llm.blocks import MEGABYTE, map_blocks, cache_per_worker
from odograph.llm.documents import select_texts

# Token ids are packed into a binary column as little-endian unsigned 32-bit integers.
ID_BYTES = 4

_BLOCK_BYTES = 4 * MEGABYTE
# Per-worker cache size, enough for the token ids of one to two million words.
_CACHE_BYTES = 64 * MEGABYTE
_ENCODE_BATCH_SIZE = 256


def get_tokenizer_path(filename: str) -> str:
    """Return the path of ``filename`` in the directory set by the ``TOKENIZER_DIR`` env var."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def tokenize(docs: DataFrame, tokenizer_file: str, by_word: bool = False) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for each row, without adding special tokens.

    Null text is treated as empty. The tokenizer file is read on the driver. With ``by_word``, each
    distinct word is encoded only once per worker. This is several times faster and produces the
    same ids, provided that the tokenizer splits on whitespace and discards it.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    get_encoder = cache_per_worker(
        docs.sparkSession, _CachedWordEncoder if by_word else _Encoder, tokenizer_json
    )

    def encode_block(block: pa.RecordBatch) -> dict:
        return {
            "doc_id": block["doc_id"],
            "token_ids": get_encoder().encode(block["text"]),
        }

    return map_blocks(
        select_texts(docs), encode_block, "doc_id long, token_ids binary", _BLOCK_BYTES
    )


class _Encoder:
    def __init__(self, tokenizer_json: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = [
            pack_ids(encoding.ids)
            for batch in batched(texts.to_pylist(), _ENCODE_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.array(ids, pa.binary())


class _CachedWordEncoder:
    """Encodes texts word by word, caching the first words seen, which tend to be the most common."""

    def __init__(self, tokenizer_json: str) -> None:
        self._encoder = _Encoder(tokenizer_json)
        self._known = pa.record_batch(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(word_lists.offsets, ids), b"")

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding only cache misses. Words must be distinct."""
        match_indices = pc.index_in(self._known["word"], value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_words = words.take(miss_indices)
        new_entries = pa.record_batch(
            {"word": new_words, "ids": self._encoder.encode(new_words)}
        )
        ids = pa.concat_arrays(
            [self._known["ids"].filter(match_indices.is_valid()), new_entries["ids"]]
        )
        if self._known.nbytes + new_entries.nbytes <= _CACHE_BYTES:
            self._known = pa.concat_batches([self._known, new_entries])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))
