"""Exact substring deduplication using a bucketed suffix array.

A *window* is the ``length`` bytes starting at a given position. It duplicates an earlier window
if the longest previous factor of its suffix is at least ``length``.

1. Select a *core* for each window: two thirds of its bytes, chosen by content alone (a
   minimizer), so equal windows have equal cores. Consecutive windows sharing a core form a *run*.
2. Count the cores. A singleton run, whose core occurs once, contains no repeats, so its text is
   not shuffled.
3. Deduplicate the remaining runs and shuffle them by core, along with the bytes flanking it.
4. In each task, sort the suffixes of its buckets and compute the longest previous factors. A skewed
   bucket, with too many distinct runs, is split into single windows, which are also deduplicated.

Each step emits only the *fresh* (non-repeated) windows. All others are repeats, so the members of
a large duplicate group never need to be looked up. Cores are compared by 128-bit digests.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from galleria.llm.arrays import (
    GOLDEN_RATIO_64,
    Batches,
    sliding_uint64_view,
    slice_by_bytes,
    ranges,
    unpack_binary,
    align_batches_to_groups,
)
from galleria.llm.corpus import (
    ROW_KEY,
    pack_with_row_key,
    let,
    checkpoint,
    unpack_rows,
    text_or_empty,
)
from galleria.llm.suffix_arrays import longest_previous_factors, sort_suffixes
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import splittable

MIN_PASSAGE_BYTES = 400
RUNS_PER_BUCKET = 4096

_WINDOWS_SCHEMA = "key bigint, variant bigint, start int, count int"
_MAX_BATCH_BYTES = 2**20
_WINDOWS_PER_SCAN = 2**15
_MAX_CONTINUATION_BYTES = 3


def remove_repeats(
    docs: DataFrame,
    length: int = MIN_PASSAGE_BYTES,
    keep_first: bool = True,
    runs_per_bucket: int = RUNS_PER_BUCKET,
) -> DataFrame:
    """Add ``removed`` (maximal repeated byte spans as start, end) and ``kept`` (the other bytes).

    A byte of the UTF-8 text is removed if it is in a window of ``length`` bytes that also occurs
    at an earlier position, ordered by doc_id and then offset. If ``keep_first`` is false, any
    other position counts. Matches may overlap but never cross documents. ``kept`` is binary
    because a span boundary may fall inside a character. ``runs_per_bucket`` limits how much a
    task sorts and does not affect the result.

    Null text is treated as empty, and a null doc_id sorts last. Rows with the same doc_id and text
    are duplicates at the same position: with ``keep_first``, none counts as earlier than another.
    Existing ``removed`` and ``kept`` columns are overwritten.
    """
    if not 12 <= length <= _WINDOWS_PER_SCAN:
        raise ValueError(f"A passage has from 12 to {_WINDOWS_PER_SCAN} bytes")
    finder = _RepeatFinder(length, keep_first)
    rows = pack_with_row_key(docs)
    data = text_or_empty("row.text").cast("binary")
    texts = rows.select(*ROW_KEY, data.alias("data")).filter(F.length("data") >= length)
    singleton_ranges = checkpoint(
        _collect_ranges_per_document(_find_singleton_runs(texts, finder))
    )
    runs = checkpoint(
        _deduplicate_runs(texts.join(singleton_ranges, ROW_KEY, "left"), finder)
    )
    skewed_cores = checkpoint(
        runs.groupBy("core").count().filter(F.col("count") > runs_per_bucket)
    )

    buckets = (
        runs.join(skewed_cores, "core", "anti")
        .repartition("core")
        .sortWithinPartitions("core")
    )
    bucket_windows = buckets.mapInArrow(finder.fresh_windows, _WINDOWS_SCHEMA)
    skewed_windows = _find_unrepeated_single_windows(
        runs.join(skewed_cores, "core", "semi"), finder
    )
    fresh_ranges = checkpoint(
        _collect_ranges_per_document(bucket_windows.unionByName(skewed_windows))
    )

    fresh_ranges = fresh_ranges.withColumnsRenamed(
        {"starts": "more_starts", "ends": "more_ends"}
    )
    joined = rows.join(
        splittable(singleton_ranges.join(fresh_ranges, ROW_KEY, "full")),
        ROW_KEY,
        "left",
    )
    starts, ends = (
        _merge_sorted_arrays(name, f"more_{name}") for name in ("starts", "ends")
    )
    joined = joined.select(
        "row", _repeated_spans(starts, ends, F.length(data), length).alias("removed")
    )
    return unpack_rows(
        joined.withColumn("kept", _remove_spans(F.col("removed"), data)),
        "removed",
        "kept",
    )


def drop_repeated_passages(
    docs: DataFrame, length: int = MIN_PASSAGE_BYTES, keep_first: bool = True
) -> DataFrame:
    """Remove the spans found by ``remove_repeats`` from ``text``, keeping all rows and columns.

    Characters only partially covered by a span are kept, so the text remains valid UTF-8. Null
    text stays null, and fully repeated text becomes empty.
    """
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    data = F.col("text").cast("binary")

    def align_to_char_boundary(offset: Column, step: int) -> Column:
        def skip_continuation_byte(acc: Column, _: Column) -> Column:
            is_continuation = F.substring(data, acc + 1, 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            return F.when(is_continuation, acc + step).otherwise(acc)

        return F.aggregate(
            F.array_repeat(F.lit(0), _MAX_CONTINUATION_BYTES),
            offset,
            skip_continuation_byte,
        )

    def shrink_span(span: Column) -> Column:
        start = align_to_char_boundary(span["start"], 1)
        end = align_to_char_boundary(span["end"], -1)
        return F.struct(*aliased_columns(start=start, end=end))

    text = _remove_spans(F.transform("removed", shrink_span), data).cast("string")
    cleaned = F.col("row").withField("text", F.when(data.isNotNull(), text))
    return unpack_rows(
        remove_repeats(rows, length, keep_first).withColumn("row", cleaned)
    )


def _find_singleton_runs(texts: DataFrame, finder: _RepeatFinder) -> DataFrame:
    cores = texts.mapInArrow(finder.cores, f"{_WINDOWS_SCHEMA}, core bigint")
    first_values = [F.first(name).alias(name) for name in (*ROW_KEY, "start", "count")]
    return (
        cores.groupBy("core")
        .agg(F.count("*").alias("runs"), *first_values)
        .filter("runs = 1")
    )


def _deduplicate_runs(texts: DataFrame, finder: _RepeatFinder) -> DataFrame:
    """Return each distinct non-singleton run with its ``copies`` count and earliest location."""
    schema = f"{_WINDOWS_SCHEMA}, core binary, lead int, flanks binary"
    runs = texts.mapInArrow(finder.shared_runs, schema).withColumn("copies", F.lit(1))
    return _aggregate_duplicates(runs, "core", "lead", "count", "flanks")


def _find_unrepeated_single_windows(
    runs: DataFrame, finder: _RepeatFinder
) -> DataFrame:
    """Find fresh windows in skewed buckets by grouping on the full window, so no sort is needed."""
    step = F.col("step")
    flanks = F.substring("flanks", step + 1, finder.slack)
    lead = (F.col("lead") - step).cast("string").cast("binary")
    windows = runs.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    ).select(
        *ROW_KEY,
        "copies",
        *aliased_columns(
            start=F.col("start") + step,
            window=F.unhex(F.md5(F.concat("core", flanks, lead))),
        ),
    )
    fresh_windows = _aggregate_duplicates(windows, "window").filter(
        F.lit(finder.keep_first) | (F.col("copies") == 1)
    )
    return fresh_windows.select(*ROW_KEY, "start", F.lit(1).alias("count"))


def _aggregate_duplicates(df: DataFrame, *group_columns: str) -> DataFrame:
    aggregates = aliased_columns(
        earliest=F.min(F.struct(*ROW_KEY, "start")), copies=F.sum("copies")
    )
    return (
        df.groupBy(*group_columns)
        .agg(*aggregates)
        .select(*group_columns, "earliest.*", "copies")
    )


def _collect_ranges_per_document(windows: DataFrame) -> DataFrame:
    """Collect each document's window ranges into sorted ``starts`` and ``ends`` arrays."""
    bounds = {"starts": F.col("start"), "ends": F.col("start") + F.col("count")}
    aggregates = [
        F.sort_array(F.collect_list(bound)).alias(name)
        for name, bound in bounds.items()
    ]
    return windows.repartition(*ROW_KEY).groupBy(*ROW_KEY).agg(*aggregates)


def _merge_sorted_arrays(*columns: str) -> Column:
    return F.sort_array(F.concat(*(F.coalesce(name, F.array()) for name in columns)))


def _complement_ranges(starts: Column, ends: Column, size: Column) -> Column:
    """Return the gaps between 0 and ``size`` not covered by the sorted, disjoint ranges."""
    gaps = F.zip_with(
        F.array_prepend(ends, 0),
        F.array_append(starts, size),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(gaps, lambda gap: gap["start"] < gap["end"])


def _repeated_spans(starts: Column, ends: Column, size: Column, length: int) -> Column:
    """Return the maximal byte spans covered by the windows outside the fresh ranges."""

    def merge_ranges(repeats: Column) -> Column:
        def has_gap(left: Column, right: Column) -> Column:
            return F.coalesce(right["start"] - left["end"] >= length, F.lit(True))

        return F.zip_with(
            F.filter(
                repeats, lambda current, i: has_gap(F.get(repeats, i - 1), current)
            ),
            F.filter(
                repeats, lambda current, i: has_gap(current, F.get(repeats, i + 1))
            ),
            lambda first, last: F.struct(
                *aliased_columns(start=first["start"], end=last["end"] + length - 1)
            ),
        )

    return let(_complement_ranges(starts, ends, size - length + 1), merge_ranges)


def _remove_spans(spans: Column, data: Column) -> Column:
    def extract_remaining_segments(data: Column) -> Column:
        return F.transform(
            _complement_ranges(spans["start"], spans["end"], F.length(data)),
            lambda gap: F.substring(data, gap["start"] + 1, gap["end"] - gap["start"]),
        )

    return F.array_join(
        let(data, extract_remaining_segments).cast("array<string>"), ""
    ).cast("binary")


@dataclass(frozen=True)
class _RepeatFinder:
    """Executor-side repeat detection on Arrow batches."""

    length: int
    keep_first: bool

    @property
    def slack(self) -> int:
        """The number of bytes in a window outside its core."""
        return self.length // 3

    def cores(self, batches: Batches) -> Batches:
        """Yield every run with a 64-bit hash of its core. Collisions only cause extra work."""
        core_size = self.length - self.slack
        for data, anchors, _, locations in self._runs(batches):
            hashes = [
                xxh3_64_intdigest(data[anchor : anchor + core_size])
                for anchor in anchors.tolist()
            ]
            yield pa.record_batch(
                {**locations, "core": np.array(hashes, np.uint64).view(np.int64)}
            )

    def shared_runs(self, batches: Batches) -> Batches:
        """Yield runs with their core digest, ``flanks`` and ``lead`` (bytes before the core)."""
        core_size = self.length - self.slack
        for data, anchors, starts, locations in self._runs(batches):
            ends = starts + locations["count"] + self.length - 1
            cores = [
                xxh3_128_digest(data[anchor : anchor + core_size])
                for anchor in anchors.tolist()
            ]
            bounds = zip(starts.tolist(), anchors.tolist(), ends.tolist())
            flanks = [
                data[start:anchor] + data[anchor + core_size : end]
                for start, anchor, end in bounds
            ]
            lead = (anchors - starts).astype(np.int32)
            yield pa.record_batch(
                {**locations, "core": cores, "lead": lead, "flanks": flanks}
            )

    def fresh_windows(self, batches: Batches) -> Batches:
        """Yield the ranges of fresh windows. The input runs must be sorted by core."""
        for runs in align_batches_to_groups(batches, "core"):
            first_columns = self.slack - runs["lead"].to_numpy()
            origin = runs["start"].to_numpy() - first_columns
            rows, columns = np.nonzero(
                np.diff(self._fresh(runs, first_columns), prepend=0, append=0)
            )
            start = origin[rows[::2]] + columns[::2]
            count = columns[1::2] - columns[::2]
            yield pa.record_batch(
                _build_location_columns(runs, rows[::2], start, count)
            )

    def _fresh(self, runs: pa.RecordBatch, first_columns: np.ndarray) -> np.ndarray:
        """Return a mask of fresh windows with one row per run, aligned on the cores."""
        flanks, offsets = unpack_binary(runs["flanks"])
        core_ids = runs["core"].dictionary_encode().indices.to_numpy()
        symbols = np.zeros(
            (runs.num_rows, 2 * self.slack), np.min_scalar_type(core_ids.max())
        )
        flat_indices = ranges(
            np.arange(runs.num_rows) * 2 * self.slack + first_columns, np.diff(offsets)
        )
        symbols.reshape(-1)[flat_indices] = flanks
        symbols = np.insert(symbols, self.slack, core_ids, axis=1)

        depth = self.slack + 1
        rows, columns, lcp = sort_suffixes(
            symbols, first_columns, runs["count"].to_numpy(), depth
        )
        key, variant, start = (runs[name].to_numpy() for name in (*ROW_KEY, "start"))
        positions = np.argsort(np.lexsort((start - first_columns, variant, key)))
        match_lengths, match_indices = longest_previous_factors(
            positions[rows], lcp, depth
        )
        is_repeated = match_lengths > 0
        if not self.keep_first:
            is_repeated[match_indices[is_repeated]] = True
            is_repeated |= (runs["copies"].to_numpy() > 1)[rows]
        fresh_mask = np.zeros((runs.num_rows, depth), np.int8)
        fresh_mask[rows, columns] = ~is_repeated
        return fresh_mask

    def _runs(
        self, batches: Batches
    ) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, dict]]:
        """Yield the text buffer, each run's core and start offsets in it, and the run locations."""
        for batch in batches:
            for rows in slice_by_bytes(batch["data"], _MAX_BATCH_BYTES):
                texts = batch[rows]
                data, offsets = unpack_binary(texts["data"])
                is_candidate = self._wanted(texts, offsets)
                buffer = data.tobytes()
                for scan_start in range(
                    0, len(data) - self.length + 1, _WINDOWS_PER_SCAN
                ):
                    anchors = self._anchors(
                        data[
                            scan_start : scan_start
                            + _WINDOWS_PER_SCAN
                            + self.length
                            - 1
                        ]
                    )
                    anchors[~is_candidate[scan_start : scan_start + len(anchors)]] = -1
                    starts = np.append(
                        0, np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
                    )
                    counts = np.diff(starts, append=len(anchors))
                    is_valid = anchors[starts] >= 0
                    if is_valid.any():
                        anchors = anchors[starts[is_valid]] + scan_start
                        starts = starts[is_valid] + scan_start
                        doc_indices = np.searchsorted(offsets, starts, "right") - 1
                        locations = _build_location_columns(
                            texts,
                            doc_indices,
                            starts - offsets[doc_indices],
                            counts[is_valid],
                        )
                        yield buffer, anchors, starts, locations

    def _wanted(self, texts: pa.RecordBatch, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that start a window, excluding any known singleton ranges."""
        boundaries = [offsets[1:] - self.length + 1, offsets[1:]]
        for name in {"starts", "ends"} & set(texts.schema.names):
            counts = texts[name].value_lengths().fill_null(0).to_numpy()
            boundaries.append(
                texts[name].flatten().to_numpy() + np.repeat(offsets[:-1], counts)
            )
        segment_lengths = np.diff(np.sort(np.concatenate(boundaries)), prepend=0)
        return np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        """Return each window's core offset: the position of the leftmost minimum 8-byte hash."""
        n_positions = len(data) - self.length + 1 + self.slack
        hashes = (sliding_uint64_view(data)[:n_positions] * GOLDEN_RATIO_64).view(
            "<u4"
        )[1::2]
        minimizers = hashes & 0xFFFF0000 | np.arange(n_positions, dtype=np.uint32)
        width = 1
        while step := min(width, self.slack + 1 - width):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        return (minimizers & 0xFFFF).view(np.int32)


def _build_location_columns(
    batch: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, count: np.ndarray
) -> dict:
    key_columns = {name: batch[name].take(rows) for name in ROW_KEY}
    return {
        **key_columns,
        "start": start.astype(np.int32),
        "count": count.astype(np.int32),
    }
