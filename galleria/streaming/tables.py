"""Parquet tables with exactly-once micro-batch writes.

Each batch writes its rows to folders named after its attempt, then commits a manifest listing the
attempts that make up the table. A replayed batch finds its manifest and writes nothing. Files from
a failed attempt appear in no manifest, so they are never read.

Tables used for lookups are partitioned by key range, and a batch reads only the ranges containing
its keys. Within a range, ``compact_after`` attempts of one generation are compacted into a single
attempt of the next. This keeps both the number of attempts per range and the number of times a
row is rewritten logarithmic.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.operators.joins import splittable
from galleria.sources import storage

KEYS_PER_RANGE = 2**14

# Ranges wrap around a fixed number of buckets so that sparse keys don't each create a partition.
_NUM_RANGE_BUCKETS = 4096
_MAX_PUSHDOWN_SPANS = 32

# Maps each key range to its (attempt, generation) pairs, oldest first.
Folders = dict[str, list[tuple[str, int]]]


def _get_range_bucket(key: str | None) -> Column:
    return F.expr(
        f"string(pmod(nvl({key or 0}, 0) DIV {KEYS_PER_RANGE}, {_NUM_RANGE_BUCKETS}))"
    )


class BatchKeys:
    """The distinct non-null keys in a batch, and the key ``ranges`` that contain them."""

    def __init__(self, batch_df: DataFrame, key: str):
        keys_df = batch_df.select(key).dropna()
        range_bounds = (
            keys_df.groupBy(_get_range_bucket(key))
            .agg(F.min(key), F.max(key))
            .collect()
        )
        spans = [(low, high) for _, low, high in range_bounds]
        if len(spans) > _MAX_PUSHDOWN_SPANS:
            spans = [(min(low for low, _ in spans), max(high for _, high in spans))]
        self.ranges = {row[0] for row in range_bounds}
        self._key = key
        self._values = splittable(keys_df.distinct())
        self._near = " OR ".join(
            f"{key} BETWEEN {low}L AND {high}L" for low, high in spans
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter to rows with one of the keys, pushing down min/max bounds for data skipping."""
        pruned_df = df.filter(self._near or "false")
        return splittable(pruned_df.join(self._values, self._key, "left_semi"))


class BatchTable:
    """A table that micro-batches append to, optionally range-partitioned by ``ranged_by``."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        partition_by: Sequence[str] = (),
        ranged_by: str | None = None,
        compact_after: int = 32,
    ):
        self._spark = spark
        self._location = location
        self._partition_by = partition_by
        self._ranged_by = ranged_by
        self._compact_after = compact_after
        null_struct = F.lit(None).cast(f"struct<{schema}, attempt string>").alias("row")
        self._empty = spark.range(0).select(null_struct).select("row.*").limit(0)
        self._columns = self._empty.columns[:-1]

    def append(
        self, batch_id: int, df: DataFrame, replacing: BatchKeys | None = None
    ) -> None:
        """Append a batch's rows, unless the batch is already committed.

        If ``replacing`` is given, all existing rows in its key ranges are overwritten.
        """
        manifest_path = f"{self._location}/_batches/{batch_id:012d}.json"
        if storage.exists(self._spark, manifest_path):
            return
        manifest = self._folders(before=batch_id)
        for key_range in replacing.ranges if replacing else ():
            manifest.pop(key_range, None)
        to_compact = self._take_due(manifest)

        attempt = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df = df.select(*self._columns, F.lit(attempt).alias("attempt"))
        if to_compact:
            df = self._merge(df.unionByName(self._read(to_compact)))
        for key_range in self._write(df, attempt):
            generation = (
                to_compact[key_range][0][1] + 1 if key_range in to_compact else 0
            )
            manifest.setdefault(key_range, []).append((attempt, generation))
        storage.write_record(self._spark, manifest_path, manifest)

    def read(
        self, before: int | None = None, near: BatchKeys | None = None
    ) -> DataFrame:
        """Read the latest state, or the state before a batch; ``near`` prunes to its key ranges."""
        return self._read(self._folders(before, near)).drop("attempt")

    def _take_due(self, manifest: Folders) -> Folders:
        """Remove the attempts that are due for compaction from the manifest, and return them."""
        to_compact = {}
        for key_range, attempts in manifest.items():
            latest = attempts[-self._compact_after :]
            if len(latest) == self._compact_after and latest[0][1] == latest[-1][1]:
                to_compact[key_range] = latest
                del attempts[-self._compact_after :]
        return to_compact

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _write(self, df: DataFrame, attempt: str) -> list[str]:
        """Write an attempt, and return the key ranges that received rows."""
        partition_cols = {
            "key_range": _get_range_bucket(self._ranged_by),
            "attempt": F.lit(attempt),
        }
        df = df.withColumns(partition_cols)
        if self._partition_by or self._ranged_by:
            df = df.hint("rebalance", *self._partition_by, "key_range")
        observed_df, observation = storage.observe_metrics(
            df, {"ranges": F.collect_set("key_range")}
        )
        observed_df.write.parquet(
            self._location, "append", [*self._partition_by, *partition_cols]
        )
        return observation.get["ranges"]

    def _folders(self, before: int | None, near: BatchKeys | None = None) -> Folders:
        manifest_dir = f"{self._location}/_batches"
        pattern = "*.json" if before is None else f"{before - 1:012d}.json"
        file_names = storage.children(self._spark, manifest_dir, pattern)
        manifest = (
            storage.read_json(self._spark, f"{manifest_dir}/{file_names[-1]}")
            if file_names
            else {}
        )
        return {
            key_range: attempts
            for key_range, attempts in manifest.items()
            if not near or key_range in near.ranges
        }

    def _read(self, manifest: Folders) -> DataFrame:
        partition_glob = self._location + "/*" * len(self._partition_by)
        paths = [
            f"{partition_glob}/key_range={key_range}/attempt={attempt}"
            for key_range, attempts in manifest.items()
            for attempt, _ in attempts
        ]
        if not paths:
            return self._empty
        reader = self._spark.read.schema(self._empty.schema).option(
            "basePath", self._location
        )
        return reader.parquet(*paths).select(*self._empty.columns)


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per ``key``, which micro-batches upsert into.

    Each batch writes only its own rows, one per key. Reads keep the last row per key by
    ``order_by`` (the latest write by default) and sum the ``summed`` columns across batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: Sequence[str],
        order_by: Sequence[str] = ("attempt",),
        summed: Sequence[str] = (),
        ranged_by: str | None = None,
        compact_after: int = 32,
    ):
        super().__init__(spark, location, schema, (), ranged_by, compact_after)
        self._key = key
        self._order_by = order_by
        self._summed = summed

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Upsert a batch's rows, unless the batch is already committed."""
        self.append(batch_id, df)

    def read(
        self, before: int | None = None, near: BatchKeys | None = None
    ) -> DataFrame:
        """Read the latest state, or the state before a batch; ``near`` filters to its keys."""
        manifest = self._folders(before, near)
        df = near.narrow(self._read(manifest)) if near else self._read(manifest)
        is_compacted = all(len(attempts) <= 1 for attempts in manifest.values())
        return df.select(*self._columns) if is_compacted else self._merge(df)

    def _merge(self, df: DataFrame) -> DataFrame:
        sort_key = f"struct({', '.join(self._order_by)})"
        agg_exprs = (
            (
                f"sum({name}) AS {name}"
                if name in self._summed
                else f"max_by({name}, {sort_key}) {name}"
            )
            for name in self._columns
            if name not in self._key
        )
        return (
            df.groupBy(*self._key).agg(*map(F.expr, agg_exprs)).select(*self._columns)
        )
