"""Build shingle sets ordered by exact corpus frequency.

Documents are hash-partitioned into blocks of a few megabytes. Each block pre-aggregates its
shingle counts before shuffling them to buckets, so even a shingle present in every document
reaches its bucket only once per block. Buckets return totals only for shingles that occur more
than once. Counts are shuffled as packed arrays, at four bytes per shingle; a collision between
these truncated hashes only overestimates frequency.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from galleria.llm.arrays import pack_binary, slice_by_bytes, unpack_binary
from galleria.llm.corpus import ROW_KEY
from galleria.llm.words import build_shingle_sets, hash_words

BLOCK_BYTES = 2**22

_MAX_BATCH_BYTES = 2**18
_COUNTS_SCHEMA = "block bigint, bucket bigint, shingles binary, counts binary"
_SETS_SCHEMA = (
    "key bigint, variant bigint, size bigint, digest binary, shared array<bigint>"
)
_HALF_BITS = np.uint64(32)
_LOW_HALF_MASK = np.uint64(2**32 - 1)


def build_ordered_shingle_sets(
    texts: DataFrame,
    total_bytes: int,
    width: int,
    threshold_percent: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the shingle set ``size`` and 128-bit ``digest`` for each row of ``texts``.

    ``texts`` has the columns (key, variant, data). The ``shared`` output column lists the shingles
    that may also occur in other rows, rarest first. It is null if they make up less than
    ``threshold_percent`` of the set, which then cannot reach that similarity with any other.
    Blocks are balanced if (key, variant) is unique and the texts total about ``total_bytes``.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(total_bytes / block_bytes), 4 * parallelism)

    def iter_shingle_sets(block: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for data in block["data"].chunks:
            for rows in slice_by_bytes(data, _MAX_BATCH_BYTES):
                yield build_shingle_sets(hash_words(data[rows]), width)

    def assign_buckets(shingles: np.ndarray) -> np.ndarray:
        return (shingles >> _HALF_BITS) * np.uint64(n_partitions) >> _HALF_BITS

    def count_block_shingles(block: pa.Table) -> pa.Table:
        shingles = np.concatenate([values for values, _ in iter_shingle_sets(block)])
        shingles, counts = np.unique(shingles, return_counts=True)
        buckets = assign_buckets(shingles).astype(np.int64)
        offsets = np.append(np.flatnonzero(np.diff(buckets, prepend=-1)), len(buckets))
        blocks = np.full(len(offsets) - 1, block["block"][0].as_py())
        return _build_counts_table(
            blocks, buckets[offsets[:-1]], shingles, counts, offsets
        )

    def order_block_shingles(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        lookup_hashes, frequencies = _build_frequency_table(global_counts)
        sizes, digests, shared_lists = [], [], []
        for shingles, offsets in iter_shingle_sets(block):
            short_hashes = (
                assign_buckets(shingles) << _HALF_BITS | shingles & _LOW_HALF_MASK
            )
            indices = np.searchsorted(lookup_hashes, short_hashes)
            frequency = frequencies[indices] * (lookup_hashes[indices] == short_hashes)
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                doc_shingles = shingles[start:end].view(np.int64)
                counts = frequency[start:end]
                shared = np.count_nonzero(counts)
                is_candidate = shared and 100 * shared >= threshold_percent * len(
                    doc_shingles
                )
                sizes.append(len(doc_shingles))
                digests.append(xxh3_128_digest(doc_shingles.tobytes()))
                shared_lists.append(
                    doc_shingles[counts.argsort(kind="stable")[-shared:]]
                    if is_candidate
                    else None
                )
        shared = pa.array(shared_lists, pa.list_(pa.int64()))
        keys = {name: block[name] for name in ROW_KEY}
        return pa.table({**keys, "size": sizes, "digest": digests, "shared": shared})

    blocks = texts.withColumn(
        "block", F.pmod(F.xxhash64(*ROW_KEY), n_partitions)
    ).groupBy("block")
    counts = blocks.applyInArrow(count_block_shingles, _COUNTS_SCHEMA)
    global_counts = counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, _COUNTS_SCHEMA
    )
    return blocks.cogroup(global_counts.groupBy("block")).applyInArrow(
        order_block_shingles, _SETS_SCHEMA
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Return, for each block, the corpus-wide counts of its shingles that occur more than once."""
    shingles, offsets = unpack_binary(bucket["shingles"], "<u4")
    _, inverse = np.unique(shingles, return_inverse=True)
    totals = np.bincount(inverse, unpack_binary(bucket["counts"], "<u4")[0])[inverse]
    shared_indices = np.flatnonzero(totals > 1)
    counts = np.minimum(totals[shared_indices], 2**32 - 1)
    offsets = np.searchsorted(shared_indices, offsets)
    return _build_counts_table(
        bucket["block"], bucket["bucket"], shingles[shared_indices], counts, offsets
    )


def _build_counts_table(
    block, bucket, shingles: np.ndarray, counts: np.ndarray, offsets
) -> pa.Table:
    shingles, counts = (
        pack_binary(values.astype("<u4"), offsets) for values in (shingles, counts)
    )
    return pa.table(
        {"block": block, "bucket": bucket, "shingles": shingles, "counts": counts}
    )


def _build_frequency_table(global_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted short hashes and their counts, with a sentinel to keep lookups in bounds."""
    low_bits, offsets = unpack_binary(global_counts["shingles"], "<u4")
    buckets = np.repeat(
        global_counts["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    short_hashes = np.append(buckets << _HALF_BITS | low_bits, np.uint64(2**64 - 1))
    counts = np.append(unpack_binary(global_counts["counts"], "<u4")[0], np.uint32(0))
    order = np.argsort(short_hashes)
    return short_hashes[order], counts[order]
