"""Lookup joins that let adaptive query execution (AQE) split skewed keys across tasks.

No broadcast hints are used: Spark broadcasts a side only when its size is known to be below the
session's threshold, and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from galleria.operators.frames import aliased_columns
from galleria.sources.scratch import materialize_with_metrics

# Measured as rows times columns. Each broadcast value uses about 50 bytes of heap.
MOST_BROADCAST_VALUES = 2_000_000

_KEEP_ALL_PARTITIONS = 1_000_000


def attach(
    rows: DataFrame,
    key: str,
    parents: DataFrame,
    how: str = "left",
    **columns: Column | str,
) -> DataFrame:
    """Add ``columns`` from ``parents`` by joining ``key`` to the parents' unique ``id``."""
    return rows.join(
        parents.select(*aliased_columns(**{key: "id"}, **columns)), key, how
    )


def splittable(rows: DataFrame) -> DataFrame:
    """Hide a DataFrame's partitioning from the planner so that AQE can optimize skewed joins.

    AQE splits a skewed partition only if both join sides come directly from a shuffle and the next
    operator doesn't rely on the join's output partitioning. Use this on an input that was just
    grouped or joined by the join key, and on a join result that is grouped or joined by it again.
    """
    return rows.coalesce(_KEEP_ALL_PARTITIONS)


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join, for cases where both sides can grow too large to broadcast.

    Spark estimates size from compressed files and ignores the rows added by ``explode``, so a
    side estimated at a few megabytes can exhaust the driver heap when it is collected.
    """
    return rows.hint("merge")


def checkpoint_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, allowing a broadcast only if it is small enough."""
    materialized, metrics = materialize_with_metrics(rows)
    is_small = metrics["rows"] * len(rows.columns) <= MOST_BROADCAST_VALUES
    return materialized if is_small else prevent_broadcast(materialized)
