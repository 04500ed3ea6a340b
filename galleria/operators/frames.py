"""Small helpers for building and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(DataFrame.unionByName, dfs)


def aliased_columns(**columns: Column | str) -> list[Column]:
    """Alias columns by keyword: ``aliased_columns(order_id="id")`` gives ``id AS order_id``."""
    return [
        (
            F.expr(f"`{column}` AS `{name}`")
            if isinstance(column, str)
            else column.alias(name)
        )
        for name, column in columns.items()
    ]


def literal_columns(**values: object) -> list[Column]:
    """Build a named literal column for each keyword argument."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def literal_bigint_array(values: Iterable[int]) -> Column:
    """Build a bigint array literal with a single JVM call, regardless of its length."""
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})")


def literal_map(mapping: Mapping[str, int | None]) -> Column:
    """Build a ``map<string, bigint>`` literal from a small mapping."""
    entries = (F.lit(element) for entry in mapping.items() for element in entry)
    return F.create_map(*entries).cast("map<string, bigint>")


def union_tables(tables: Mapping[str, DataFrame], *columns: Column | str) -> DataFrame:
    """Union the given columns of several tables, prepending a ``table_name`` column."""
    return union_all(
        df.select(*literal_columns(table_name=name), *columns)
        for name, df in tables.items()
    )


def literal_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame whose rows are embedded in the query plan as literals."""
    records = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(0, 1, 1, 1).select(
        F.inline(records.cast(f"array<struct<{schema}>>"))
    )
