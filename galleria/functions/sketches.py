"""Mergeable HyperLogLog sketches for approximate distinct counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# HyperLogLog with 2**14 registers has a standard error of 0.8 percent.
_REGISTER_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch.

    Values are hashed first so that any data type is supported and empty strings are counted.
    """
    hashed = f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`))"
    return F.expr(f"hll_sketch_agg({hashed}, {_REGISTER_BITS})")


def distinct_estimate(sketch: Column | str, at_most: Column | str) -> Column:
    """Estimate a sketch's distinct count, capped at ``at_most``, the number of input values."""
    return F.least(F.hll_sketch_estimate(sketch), at_most)
