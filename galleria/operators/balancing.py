"""Assign rows to evenly sized partitions, honoring their preferences where capacity allows."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galleria.operators.frames import literal_bigint_array
from galleria.operators.ordering import add_row_numbers


def assign_balanced_partitions(
    preferences: DataFrame, num_partitions: int
) -> DataFrame:
    """Return ``(id, part)`` assignments with partition sizes that differ by at most one.

    ``preferences`` holds each id's preferred ``part`` (zero-based, or null) and its ``weight``.
    Each partition accepts rows in descending weight order until it is full, and the remaining
    rows fill the spare capacity. Only one count per partition is collected to the driver.
    """
    # Rows without a preference go to an extra partition with zero capacity, so they all overflow.
    ranked = add_row_numbers(
        preferences.fillna({"part": num_partitions}),
        ["part", F.desc("weight"), "id"],
        "turn",
    )
    counts = dict(ranked.groupBy("part").count().collect())
    demand = [counts.get(part, 0) for part in range(num_partitions + 1)]
    base_size, remainder = divmod(sum(demand), num_partitions)
    capacities = [base_size + (part < remainder) for part in range(num_partitions)] + [
        0
    ]
    overflow = [
        max(requested - capacity, 0) for requested, capacity in zip(demand, capacities)
    ]
    free_slots = [
        max(capacity - requested, 0) for requested, capacity in zip(demand, capacities)
    ]

    preferred_part = F.col("part").cast("int")

    def sum_preceding_partitions(values: list[int]) -> Column:
        return literal_bigint_array(accumulate(values, initial=0))[preferred_part]

    overflow_rank = (
        F.col("turn")
        - sum_preceding_partitions(demand)
        - literal_bigint_array(capacities)[preferred_part]
    )
    slot_number = sum_preceding_partitions(overflow) + overflow_rank
    filled_parts = F.filter(
        literal_bigint_array(accumulate(free_slots)),
        lambda last_slot: last_slot < slot_number,
    )
    part = F.when(overflow_rank <= 0, preferred_part).otherwise(F.size(filled_parts))
    return ranked.select("id", part.alias("part"))
