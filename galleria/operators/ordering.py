"""Row numbering, lag and top-N operators that avoid sending a whole table or group to one task.

A window function processes each window partition in a single task. These operators use range
partitioning instead, which spreads even one very large group across the cluster, and derive
global row numbers from the cumulative partition sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galleria.operators.frames import literal_bigint_array, aliased_columns
from galleria.operators.joins import checkpoint_lookup
from galleria.sources.scratch import materialize_with_metrics

# monotonically_increasing_id() puts the row index in these low bits and the partition id above.
_ROW_BITS = 33
MAX_ROWS_PER_TASK = 2**_ROW_BITS

Keys = Sequence[Column | str]


def get_max_id(df: DataFrame) -> int:
    """Return the maximum id, or 0 if the DataFrame is empty."""
    return df.agg(F.max("id")).first()[0] or 0


def add_row_numbers(
    df: DataFrame, order_by: Keys, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers starting at ``after + 1``. ``order_by`` must not have ties."""
    return add_row_numbers_and_count(df, order_by, output_col, after)[0]


def add_row_numbers_and_count(
    df: DataFrame, order_by: Keys, output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Like ``add_row_numbers``, but also return the row count.

    The sorted rows are materialized, so the numbers are stable across actions. One count per
    partition is collected to the driver to compute the partition offsets.
    """
    sorted_df = df.orderBy(*order_by).withColumn(
        output_col, F.monotonically_increasing_id()
    )
    return _apply_partition_offsets(sorted_df, output_col, after, F.lit(1))


def reserve_number_ranges(
    df: DataFrame, order_by: Keys, count_col: str, output_col: str
) -> DataFrame:
    """Allocate ``count_col`` consecutive numbers to each row in order, starting at 1.

    ``output_col`` holds the start of each row's range. Rows without a positive count are dropped.
    Only the input rows are sorted and materialized, not the exploded ranges.
    """
    sorted_df = df.filter(F.col(count_col) > 0).orderBy(*order_by)
    exploded = sorted_df.withColumn("_turn", F.explode(F.sequence(F.lit(1), count_col)))
    range_starts = exploded.withColumn(
        output_col, F.monotonically_increasing_id()
    ).filter("_turn = 1")
    return _apply_partition_offsets(
        range_starts.drop("_turn"), output_col, 0, F.col(count_col)
    )[0]


def _apply_partition_offsets(
    df: DataFrame, output_col: str, after: int, range_size: Column
) -> tuple[DataFrame, int]:
    """Materialize the rows and convert their partition-local numbers to global ones."""
    materialized, metrics = materialize_with_metrics(df, last=F.max(output_col))
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    local_index = F.col(output_col).bitwiseAND(MAX_ROWS_PER_TASK - 1)
    max_partition_id = (metrics["last"] or 0) >> _ROW_BITS
    sizes = (
        dict(materialized.groupBy(partition_id).agg(F.sum(range_size)).collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max_partition_id)), initial=after + 1
    )
    numbered = materialized.withColumn(
        output_col, literal_bigint_array(offsets)[partition_id] + local_index
    )
    return numbered, metrics["rows"]


def add_group_row_numbers(
    df: DataFrame, group: Sequence[str], order_by: Keys, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, and ``group_size``. Grouping is null-safe."""
    numbered = add_row_numbers(df, [*group, *order_by], output_col)
    key_aliases = {f"_{name}": name for name in group}
    group_stats = numbered.groupBy(*aliased_columns(**key_aliases)).agg(
        F.min(output_col).alias("_first"), F.count("*").alias("group_size")
    )
    same_group = [
        F.col(name).eqNullSafe(F.col(alias)) for alias, name in key_aliases.items()
    ]
    return (
        numbered.join(checkpoint_lookup(group_stats), same_group)
        .withColumn(output_col, F.col(output_col) - F.col("_first") + 1)
        .drop(*key_aliases, "_first")
    )


def with_lag_columns(
    df: DataFrame, group: Sequence[str], order_by: Keys, **columns: Column | str
) -> DataFrame:
    """Add ``columns`` from the previous row in the group, like ``lag``. Grouping is null-safe."""
    numbered = add_row_numbers(df, [*group, *order_by], "_place")
    previous = numbered.select(
        *aliased_columns(
            _next_place=F.col("_place") + 1, _group=F.struct(*group), **columns
        )
    )
    is_next_row = F.col("_place") == F.col("_next_place")
    same_group = F.struct(*group) == F.col("_group")
    joined = numbered.join(previous, is_next_row & same_group, "left")
    return joined.drop("_place", "_next_place", "_group")


def top_n_per_group(df: DataFrame, group: Keys, order_by: Keys, n: int) -> DataFrame:
    """Return the top ``n`` rows of each group, with their 1-based row number in ``place``.

    Spark pushes this limit below the shuffle, so each map task emits at most ``n`` rows per group.
    This only applies for ``n`` up to spark.sql.optimizer.windowGroupLimitThreshold.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_row_per_group(df: DataFrame, group: Keys, order_by: Keys) -> DataFrame:
    """Return the first row of each group according to ``order_by``."""
    return top_n_per_group(df, group, order_by, 1).drop("place")
