"""Document fingerprints by content-defined chunking (FastCDC: Xia et al., USENIX ATC 2016).

A rolling gear hash over the last 32 bytes determines chunk boundaries, so an insertion only moves
nearby boundaries. A fingerprint is the set of chunk digests, each packed with its chunk's length.
Fingerprints are computed per row and compared with column expressions, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from galleria.llm.arrays import GOLDEN_RATIO_64, mix

NORMAL_CHUNK_BYTES = 64

# Each fingerprint entry is a positive bigint: a 51-bit digest followed by the chunk length.
_LENGTH_BITS = 12
_GEAR_TABLE = mix(np.arange(1, 257, dtype=np.uint64) * GOLDEN_RATIO_64).astype(
    np.uint32
)


def fingerprint(text: Column, normal_bytes: int = NORMAL_CHUNK_BYTES) -> Column:
    """Return the sorted, distinct chunk digests of a text's UTF-8 bytes as an array of bigints.

    Null or empty text yields an empty array. Identical texts have identical fingerprints.
    """
    if not 8 <= normal_bytes < 2**_LENGTH_BITS // 4:
        raise ValueError("A normal chunk has from 8 to 1023 bytes")

    def hash_chunks(data: bytes) -> list[int]:
        return sorted(
            {
                xxh3_64_intdigest(chunk) >> (_LENGTH_BITS + 1) << _LENGTH_BITS
                | len(chunk)
                for chunk in chunks(data, normal_bytes)
            }
        )

    @F.arrow_udf("array<bigint>")
    def chunk_digests(texts: pa.Array) -> pa.Array:
        return pa.array(
            (hash_chunks(text.as_py() or b"") for text in texts), pa.list_(pa.int64())
        )

    return chunk_digests(text.cast("binary"))


def containment(part: Column, whole: Column) -> Column:
    """Return the fraction (0 to 1) of the chunk bytes in ``part`` that also occur in ``whole``.

    If ``part`` is empty, the result is 1 when ``whole`` is also empty and 0 otherwise.
    """
    ratio = F.try_divide(
        _total_chunk_bytes(F.array_intersect(part, whole)), _total_chunk_bytes(part)
    )
    return F.coalesce(ratio, (F.size(whole) == 0).cast("double"))


def format_fingerprint(chunk_set: Column) -> Column:
    """Format a fingerprint as a comma-separated string of decimal entries."""
    return F.array_join(chunk_set.cast("array<string>"), ",")


def chunks(data: bytes, normal_bytes: int = NORMAL_CHUNK_BYTES) -> Iterator[bytes]:
    """Split bytes into chunks of 0.25 to 4 times ``normal_bytes``; the last may be shorter.

    Uses normalized chunking: a boundary is four times less likely before the normal size than
    after it, which concentrates chunk sizes around ``normal_bytes``.
    """
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for span in (1, 2, 4, 8, 16):
        hashes[span:] += hashes[:-span] << span
    find_strict_boundary = (hashes < 2**31 // normal_bytes).tobytes().find
    find_loose_boundary = (hashes < 2**33 // normal_bytes).tobytes().find
    start = 0
    size = len(data)
    min_bytes = normal_bytes // 4
    max_bytes = normal_bytes * 4
    while start < size:
        end = (
            find_strict_boundary(1, start + min_bytes - 1, start + normal_bytes) + 1
            or find_loose_boundary(1, start + normal_bytes, start + max_bytes) + 1
            or start + max_bytes
        )
        yield data[start:end]
        start = end


def _total_chunk_bytes(chunk_set: Column) -> Column:
    def add_length(acc: Column, entry: Column) -> Column:
        return acc + entry.bitwiseAND(2**_LENGTH_BITS - 1)

    return F.aggregate(chunk_set, F.lit(0).cast("bigint"), add_length)
