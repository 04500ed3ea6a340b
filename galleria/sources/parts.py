"""Read tables that span multiple folders because later versions appended to them."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from galleria.operators.frames import union_all


class Part(NamedTuple):
    """One folder of a table. ``without_owners`` lists the partitions superseded by later parts."""

    location: str
    without_owners: Sequence[int] = ()


def read_parts(
    reader: Callable[[str, StructType], DataFrame],
    parts: Sequence[Part],
    schema: StructType,
) -> DataFrame:
    """Read each part with ``reader(location, schema)`` and union the non-superseded rows."""
    schema_with_owner = (
        schema if "owner_id" in schema.names else schema[:].add("owner_id", "long")
    )

    def read_part(part: Part) -> DataFrame:
        if not part.without_owners:
            return reader(part.location, schema)
        is_current = F.isnull("owner_id") | ~F.col("owner_id").isin(
            *part.without_owners
        )
        return (
            reader(part.location, schema_with_owner)
            .filter(is_current)
            .select(*schema.names)
        )

    return union_all(map(read_part, parts))
