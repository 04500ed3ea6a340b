"""Resolve the primary keys of generated tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from galleria.shop import Shop

# A DataFrame of unique ids, a row count, or None to reuse the table's existing ids.
Keys = DataFrame | int | None


def resolve_ids(shop: Shop, table: str, keys: Keys) -> DataFrame:
    """Return the ``id`` of each row to generate. A row count yields sequential ids from 1."""
    if isinstance(keys, int):
        return shop.spark.range(1, keys + 1)
    return (shop[table] if keys is None else keys).select("id")


def get_key_inputs(keys: Keys) -> list[None]:
    """Return the input locations that ``keys`` adds to a job's snapshot.

    Only a DataFrame counts as an input. It has no location, so it is recorded as ``None``.
    """
    return [None] if isinstance(keys, DataFrame) else []
