"""Compute 64-bit hashes of the words and word n-grams in a batch of texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from galleria.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix,
    counts_to_offsets,
    ranges,
    unpack_binary,
)

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = 0x20
_NORMALIZATION_TABLE = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """Hash and byte length of each word. The words of text ``i`` start at ``offsets[i]``."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Tokenize texts, lowercase ASCII letters and hash each word in 8-byte chunks."""
    data, offsets = unpack_binary(texts)
    normalized = (
        np.insert(data, offsets[:-1], _SPACE).tobytes().translate(_NORMALIZATION_TABLE)
        + b" " * 8
    )
    data = np.frombuffer(normalized, np.uint8)
    boundaries = np.flatnonzero(np.diff(data == _SPACE)) + 1
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    windows = sliding_uint64_view(data)
    sums = mix(windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    long_word_idx = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_word_idx] - 1) // 8
    word_idx = np.repeat(long_word_idx, extra_chunk_counts)
    byte_offsets = 8 * ranges(1, extra_chunk_counts)
    chunks = (
        windows[starts[word_idx] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - byte_offsets, 8)]
    )
    np.add.at(
        sums, word_idx, mix(chunks + byte_offsets.astype(np.uint64) * GOLDEN_RATIO_64)
    )
    hashes = mix(sums + lengths.astype(np.uint64) * GOLDEN_RATIO_64)
    return HashedWords(
        hashes, lengths, np.searchsorted(starts, offsets + np.arange(len(offsets)))
    )


def build_shingle_sets(
    words: HashedWords, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated word n-gram hashes and the per-text offsets.

    A text with fewer than ``ngram_size`` words produces one shingle, or none if it has no words.
    """
    word_counts = np.diff(words.offsets)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], ngram_size - 1), 0)
    ngram_hashes = np.zeros(max(len(padded) - ngram_size + 1, 0), np.uint64)
    for position in range(ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += padded[position : position + len(ngram_hashes)]
    shingle_counts = np.maximum(word_counts - ngram_size + 1, np.sign(word_counts))
    text_starts = words.offsets[:-1] + (ngram_size - 1) * np.arange(len(word_counts))
    shingles = mix(ngram_hashes[ranges(text_starts, shingle_counts)])
    offsets = counts_to_offsets(shingle_counts)

    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    duplicate_idx = np.flatnonzero(~is_first)
    return shingles[is_first[:-1]], offsets - np.searchsorted(duplicate_idx, offsets)
