"""Random sampling and round-robin assignment from a pool of any size.

The pool is indexed once. Each input row then computes its pool indices and looks them up with an
equi-join, so the cost scales with the number of samples rather than input rows times pool size.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galleria.functions.draws import SeededRandom
from galleria.operators.frames import literal_bigint_array
from galleria.operators.ordering import (
    Keys,
    add_row_numbers_and_count,
    add_group_row_numbers,
    reserve_number_ranges,
)
from galleria.sources.scratch import materialize


class SamplingPool:
    """A pool of rows with a unique ``key`` to sample from, optionally stratified.

    All pool columns are added to the input rows, so give them their output names beforehand.
    """

    def __init__(self, members: DataFrame, key: str, stratum: str | None = None):
        self._stratum = stratum
        sort_cols = [stratum, key] if stratum else [key]
        self._members, self.size = add_row_numbers_and_count(
            members, sort_cols, "_slot", after=-1
        )

    def deal(self, df: DataFrame, row_number_col: str) -> DataFrame:
        """Assign members round-robin in key order, using the 1-based ``row_number_col``."""
        return self._fetch(
            df, F.pmod(F.col(row_number_col) - 1, F.nullifzero(F.lit(self.size)))
        )

    def draw_one(self, df: DataFrame, rng: SeededRandom, salt: str) -> DataFrame:
        """Sample one member per row, uniformly with replacement; nulls if the pool is empty."""
        return self._fetch(df, rng.below(salt, self.size))

    def draw_for_all(self, df: DataFrame, seed: int, salt: str) -> DataFrame:
        """Add one sampled member to all rows as literal columns; nulls if the pool is empty."""
        member = self._members.filter(
            F.col("_slot") == SeededRandom(seed).below(salt, self.size)
        ).first()
        schema = self._members.drop("_slot").schema
        values = (
            F.lit(member and member[field.name]).cast(field.dataType)
            for field in schema
        )
        return df.withColumns(dict(zip(schema.names, values)))

    def draw_distinct(
        self, df: DataFrame, rng: SeededRandom, salt: str, count: Column
    ) -> DataFrame:
        """Explode each row into ``count`` members sampled from its stratum without replacement.

        If the stratum has fewer members, all are used. A row whose stratum is null or empty is
        kept once, with null pool columns.
        """
        offsets = rng.distinct_below(salt, count, F.col("_size"))
        sampled_df = self._with_stratum(df).withColumn(
            "_offset", F.explode_outer(offsets)
        )
        return self._fetch_in_stratum(sampled_df)

    def draw_numbered(
        self,
        df: DataFrame,
        rng: SeededRandom,
        salt: str,
        count: Column,
        order_by: Keys,
        output_col: str,
    ) -> DataFrame:
        """Sample like ``draw_distinct``, adding a 1-based row number as ``output_col``.

        Rows are numbered by ``order_by`` and then by key. Number ranges are reserved before
        sampling, so the sampled rows are never sorted or materialized. Input rows with no samples
        are dropped.
        """
        sized_df = self._with_stratum(df).withColumn(
            "_count", F.least(count, F.zeroifnull("_size"))
        )
        offsets = F.sort_array(rng.distinct_below(salt, count, F.col("_size")))
        sampled_df = reserve_number_ranges(
            sized_df, order_by, "_count", output_col
        ).select("*", F.posexplode(offsets).alias("_place", "_offset"))
        numbered_df = sampled_df.withColumn(
            output_col, F.col(output_col) + F.col("_place")
        )
        return self._fetch_in_stratum(numbered_df.drop("_count", "_place"))

    def _with_stratum(self, df: DataFrame) -> DataFrame:
        """Add the start index (``_first``) and size (``_size``) of each row's stratum."""
        if not self._stratum:
            return df.withColumns({"_first": F.lit(0), "_size": F.lit(self.size)})
        strata_df = self._members.groupBy(self._stratum).agg(
            F.min("_slot").alias("_first"), F.count("*").alias("_size")
        )
        return df.join(materialize(strata_df), self._stratum, "left")

    def _fetch_in_stratum(self, sampled_df: DataFrame) -> DataFrame:
        joined_df = self._fetch(sampled_df, F.col("_first") + F.col("_offset"))
        return joined_df.drop("_first", "_size", "_offset")

    def _fetch(self, df: DataFrame, index: Column) -> DataFrame:
        members = self._members.drop(self._stratum) if self._stratum else self._members
        return (
            df.withColumn("_slot", index).join(members, "_slot", "left").drop("_slot")
        )


class LiteralSamplingPool:
    """A small pool of literal ids that samples like a ``SamplingPool``, but without a join."""

    def __init__(self, ids: Iterable[int], key: str):
        self._ids, self._key = sorted(ids), key

    def deal(self, df: DataFrame, row_number_col: str) -> DataFrame:
        """Assign ids round-robin in ascending order, using the 1-based ``row_number_col``."""
        return self._fetch(df, F.pmod(F.col(row_number_col) - 1, len(self._ids)))

    def draw_one(self, df: DataFrame, rng: SeededRandom, salt: str) -> DataFrame:
        """Sample one id per row, uniformly with replacement."""
        return self._fetch(df, rng.below(salt, len(self._ids)))

    def draw_for_all(self, df: DataFrame, seed: int, salt: str) -> DataFrame:
        """Assign the same sampled id to all rows."""
        return self.draw_one(df, SeededRandom(seed), salt)

    def _fetch(self, df: DataFrame, index: Column) -> DataFrame:
        return df.withColumn(
            self._key, literal_bigint_array(self._ids)[index.cast("int")]
        )


def sample_rows(df: DataFrame, key: str, count: int, seed: int) -> DataFrame:
    """Return a small uniform sample of up to ``count`` rows, without replacement."""
    return df.orderBy(SeededRandom(seed, key).bits("sample"), key).limit(count)


def stratified_sample(
    df: DataFrame, group_col: str, key: str, interval: int, seed: int
) -> DataFrame:
    """Return a simple random sample of exactly ``ceil(n / interval)`` of each group's n rows."""
    shuffled_df = add_group_row_numbers(
        df, [group_col], [SeededRandom(seed, key).bits("sample"), key], "_turn"
    )
    sampled_df = shuffled_df.filter(
        (F.col("_turn") - 1) * interval < F.col("group_size")
    )
    return sampled_df.drop("_turn", "group_size")
