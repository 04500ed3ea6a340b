"""Encode documents as byte-level BPE token IDs and decode them back to text.

The vocabulary is broadcast, and its size depends only on the tokenizer file. Each task splits its
batch into words, encodes each distinct word once and gathers the results. Decoding is a single
gather through the offset table of the token bytes. Neither direction requires a shuffle.
"""

from __future__ import annotations

import re
import string
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.llm.arrays import Batches, pack_binary, slice_by_bytes, unpack_binary
from galleria.llm.bpe_vocabulary import Vocabulary
from galleria.llm.corpus import text_or_empty

_MAX_BATCH_BYTES = 2**22
_WORD_CACHE_SIZE = 2**19
_MAX_CACHED_WORD_LENGTH = 64

_SPACE, _LETTER, _MARK, _BREAK = 1, 2, 3, 4
_BYTE_CLASSES = np.zeros(256, np.uint8)
_BYTE_CLASSES[ord(" ")] = _SPACE
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASSES[list((string.punctuation + string.digits).encode())] = _MARK
_BYTE_CLASSES[ord("\n")] = _BREAK


class Tokenizer:
    """A BPE tokenizer for a Spark session. Token IDs match those of the ``tokenizers`` library.

    Results have one row per input row and keep only ``doc_id`` from the input. Null text is treated
    as empty, and special token strings in the text are encoded as special tokens. ``token_ids`` is
    an array of ints or, if ``packed``, a binary column of little-endian uint32 values.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Workers reuse a broadcast across tasks, so the word cache stored in it is reused too.
        self._tables = spark.sparkContext.broadcast((vars(Vocabulary.load(path)), {}))

    def encode(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Tokenize each document and return ``doc_id``, ``n_tokens`` and ``token_ids``."""
        return self._encode(docs, packed, decoding=False)

    def round_trip(self, docs: DataFrame, packed: bool = False) -> DataFrame:
        """Like ``encode``, but also decode the IDs into a ``decoded`` column in the same pass."""
        return self._encode(docs, packed, decoding=True)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode array or packed ``token_ids`` and return ``doc_id`` and ``text``.

        Null and unknown IDs are skipped, and invalid UTF-8 is replaced with U+FFFD.
        """
        ids = F.col("token_ids")
        packed = dict(encoded_df.dtypes)["token_ids"] == "binary"

        def decode_batch(codec: _BatchCodec, batch: pa.RecordBatch) -> Batches:
            column = batch["input"]
            if not packed:
                offsets = column.offsets.to_numpy()
                column = pack_binary(
                    column.flatten().to_numpy().astype("<u4"), offsets - offsets[0]
                )
            for row_slice in slice_by_bytes(column, _MAX_BATCH_BYTES):
                text = codec.decode(*unpack_binary(column[row_slice], "<u4"))
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "text": text}
                )

        non_null_ids = (
            F.coalesce(ids, F.lit(b""))
            if packed
            else F.array_compact(F.nvl(ids, F.array()))
        )
        return self._map(encoded_df, non_null_ids, decode_batch, "text string")

    def _encode(self, docs: DataFrame, packed: bool, decoding: bool) -> DataFrame:
        def encode_batch(codec: _BatchCodec, batch: pa.RecordBatch) -> Batches:
            for row_slice in slice_by_bytes(batch["input"], _MAX_BATCH_BYTES):
                ids, offsets = codec.encode(batch["input"][row_slice])
                id_lists = pa.ListArray.from_arrays(offsets, ids.view("<i4"))
                columns = {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_tokens": np.diff(offsets),
                }
                columns["token_ids"] = pack_binary(ids, offsets) if packed else id_lists
                if decoding:
                    columns["decoded"] = codec.decode(ids, offsets)
                yield pa.record_batch(columns)

        schema = f"n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
        schema += ", decoded string" if decoding else ""
        return self._map(docs, text_or_empty().cast("binary"), encode_batch, schema)

    def _map(
        self, df: DataFrame, column: Column, convert_batch: Callable, schema: str
    ) -> DataFrame:
        broadcast_tables = self._tables

        def process_partition(batches: Batches) -> Batches:
            vocabulary, word_cache = broadcast_tables.value
            codec = _BatchCodec(Vocabulary(**vocabulary), word_cache)
            for batch in batches:
                yield from convert_batch(codec, batch)

        input_df = df.select(F.col("doc_id").cast("bigint"), column.alias("input"))
        return input_df.mapInArrow(process_partition, f"doc_id bigint, {schema}")


class _BatchCodec:
    """Batch encoder and decoder that represents tokens as flat IDs plus document offsets."""

    def __init__(self, vocabulary: Vocabulary, word_cache: dict[bytes, bytes]):
        self._vocabulary = vocabulary
        self._remembered = word_cache
        self._spellings = pa.array([*vocabulary.bytes_by_id, b""], pa.large_binary())
        special_tokens = vocabulary.special_ids.items()
        self._special = {
            token.encode(): struct.pack("<I", id) for token, id in special_tokens
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_spelling = re.compile(
            b"|".join(map(re.escape, longest_first)) or b"(?!)"
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = unpack_binary(texts)
        boundaries = self._cuts(data, offsets)
        words = pack_binary(data, boundaries).dictionary_encode()
        get_cached = self._remembered.get
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = pa.array(
            [get_cached(word) or self._learn(word) for word in distinct_words],
            pa.binary(),
        )
        ids, word_offsets = unpack_binary(encoded.take(words.indices), "<u4")
        return ids, word_offsets[np.searchsorted(boundaries, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        data, token_offsets = unpack_binary(
            self._spellings.take(ids.clip(max=len(self._spellings) - 1))
        )
        texts = pack_binary(data, token_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _learn(self, word: bytes) -> bytes:
        ids = self._special.get(word) or self._vocabulary.encode(word)
        if len(self._remembered) >= _WORD_CACHE_SIZE:
            self._remembered.clear()
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self._remembered[word] = ids
        return ids

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find offsets that no token can span: ASCII word, special token and document boundaries."""
        byte_classes = _BYTE_CLASSES.take(data)
        is_boundary = np.zeros(len(data) + 1, bool)
        before = byte_classes[:-1]
        after = byte_classes[1:]
        is_space = (after == _SPACE) | (after == _BREAK)
        is_boundary[1:-1] = (before == _LETTER) & (is_space | (after == _MARK)) | (
            before == _MARK
        ) & is_space
        content = data.tobytes()
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            for match in self._special_spelling.finditer(content, start, end):
                is_boundary[match.start() : match.end()] = False
                is_boundary[list(match.span())] = True
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)
