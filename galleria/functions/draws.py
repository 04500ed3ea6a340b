"""Deterministic pseudorandom values derived from a seed, a salt and a row key.

``rand(seed)`` depends on partitioning, so a task retry or a second action could produce different
values. These values are hash-based, so they are the same every time a row is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42

_FRACTION_BITS = 52


class SeededRandom:
    """Random values for rows identified by ``keys``. Different salts give independent values."""

    def __init__(self, seed: int, *keys: Column | str):
        self._seed = seed
        self._keys = keys

    def bits(self, salt: str, *extra_keys: Column) -> Column:
        """Return 64 random bits. Sorting by them puts the rows in random order."""
        return F.xxhash64(*self._keys, *extra_keys, F.lit(f"{self._seed}/{salt}"))

    def uniform(self, salt: str) -> Column:
        """Return a uniform random number in the open interval (0, 1)."""
        random_int = F.shiftrightunsigned(self.bits(salt), 64 - _FRACTION_BITS)
        return (random_int + 0.5) / float(2**_FRACTION_BITS)

    def below(self, salt: str, size: Column | int) -> Column:
        """Return a random integer from 0 to ``size - 1``, or null if ``size`` is 0."""
        return F.pmod(self.bits(salt), F.nullifzero(F.lit(size)))

    def one_of(self, salt: str, values: Sequence) -> Column:
        """Return a random element of a short sequence of literals."""
        return F.get(F.lit(list(values)), self.below(salt, len(values)).cast("int"))

    def distinct_below(self, salt: str, count: Column, size: Column) -> Column:
        """Sample an array of ``min(count, size)`` integers below ``size``, without replacement.

        Uses Floyd's algorithm (Bentley and Floyd, CACM 1987), which makes every subset equally
        likely and takes ``count`` steps regardless of ``size``.
        """

        def append_sample(acc: Column, upper_bound: Column) -> Column:
            candidate = F.pmod(self.bits(salt, upper_bound), upper_bound + 1)
            next_value = F.when(
                F.array_contains(acc, candidate), upper_bound
            ).otherwise(candidate)
            return F.array_append(acc, next_value)

        size = size.cast("bigint")
        empty_array = F.array().cast("array<bigint>")
        upper_bounds = F.sequence(size - F.least(count, size), size - 1)
        sample = F.aggregate(upper_bounds, empty_array, append_sample)
        return F.when((count > 0) & (size > 0), sample).otherwise(empty_array)
