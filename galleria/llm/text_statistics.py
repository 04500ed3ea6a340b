"""Language-agnostic document statistics for distinguishing prose from low-quality text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from galleria.llm.arrays import counts_to_offsets, slice_by_bytes, unpack_binary
from galleria.llm.words import build_shingle_sets, hash_words

_BYTE_CLASSES = {
    "upper_case_share": string.ascii_uppercase.encode(),
    "letter_share": string.ascii_letters.encode() + bytes(range(0x80, 0x100)),
    "digit_share": string.digits.encode(),
    "punctuation_share": b".,;:'\"()-",
    "exclamation_share": b"!?",
    "symbol_share": b"#$%&*+/<=>@[\\]^_`{|}~",
}

STATISTICS = (
    *_BYTE_CLASSES,
    "words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "distinct_trigram_share",
    "words_per_line",
    "repeated_line_share",
    "finished_line_share",
)

_BYTE_CLASS_MATRIX = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES.values()]
        for byte in range(256)
    ],
    int,
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"', "。".encode())
_MAX_BATCH_BYTES = 2**18


def compute_text_statistics(text: Column) -> Column:
    """Return an array column of the ``STATISTICS`` values, all 0 for null or empty text."""

    @F.arrow_udf("array<double>")
    def text_statistics(texts: pa.Array) -> pa.Array:
        stats = np.zeros((len(texts), len(STATISTICS)))
        for rows in slice_by_bytes(texts, _MAX_BATCH_BYTES):
            stats[rows] = _compute_batch_statistics(texts[rows])
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * len(STATISTICS), stats.ravel()
        )

    return text_statistics(F.coalesce(text, F.lit("")).cast("binary"))


def _compute_batch_statistics(texts: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary(texts)
    histograms = [
        np.bincount(text_bytes, minlength=256)
        for text_bytes in np.split(data, offsets[1:-1])
    ]
    words = hash_words(texts)
    n_words = np.diff(words.offsets)
    n_lines, repeated_bytes, n_terminated = np.array(
        [_compute_line_statistics(text) for text in texts.to_pylist()]
    ).T

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return safe_divide(np.diff(counts_to_offsets(values)[words.offsets]), n_words)

    columns = [
        *safe_divide((np.array(histograms) @ _BYTE_CLASS_MATRIX).T, np.diff(offsets)),
        n_words,
        mean_per_word(words.lengths),
        mean_per_word(words.lengths <= 3),
        mean_per_word(words.lengths >= 20),
        safe_divide(np.diff(build_shingle_sets(words, 1)[1]), n_words),
        safe_divide(np.diff(build_shingle_sets(words, 3)[1]), n_words - 2),
        safe_divide(n_words, n_lines),
        safe_divide(repeated_bytes, np.diff(offsets)),
        safe_divide(n_terminated, n_lines),
    ]
    return np.column_stack(columns)


def _compute_line_statistics(text: bytes) -> tuple[int, int, int]:
    """Count non-blank lines, bytes in duplicate lines, and lines with terminal punctuation."""
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    repeated_bytes = sum(map(len, lines)) - sum(map(len, set(lines)))
    return (
        len(lines),
        repeated_bytes,
        sum(line.endswith(_SENTENCE_ENDS) for line in lines),
    )
