"""Data profiling for a shop's tables, columns and relationships."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField

from galleria import model
from galleria.functions.sketches import distinct_estimate, distinct_sketch
from galleria.operators.frames import (
    literal_columns,
    literal_dataframe,
    aliased_columns,
    union_all,
)
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop

HOT_KEY_COLUMNS = (
    (model.POSITIONS, "article_id"),
    (model.ORDERS, "customer_id"),
    (model.ORDERS, "shipping_address_id"),
    (model.PRODUCTS, "label_id"),
)

# Maps a column name suffix to the parent table it implies.
_SUGGESTED_PARENTS = {
    "tenant_id": model.TENANTS,
    "label_id": model.LABELS,
    "product_id": model.PRODUCTS,
    "article_id": model.ARTICLES,
    "customer_id": model.CUSTOMERS,
    "address_id": model.ADDRESSES,
    "order_id": model.ORDERS,
}


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Return the data type and null count of every stored column.

    String and binary columns also get an empty-value count and a maximum length. Each table is
    scanned once.
    """
    shop = read_shop(spark, source)

    def build_stats_expr(ordinal: int, field: StructField) -> str:
        column = f"`{field.name}`"
        empty_count = "bigint(NULL)"
        max_length = "int(NULL)"
        if isinstance(field.dataType, StringType | BinaryType):
            empty_count = f"count_if(octet_length({column}) = 0)"
            max_length = f"max(length({column}))"
        return f"""struct('{field.name}' AS column_name, {ordinal} AS place,
                          '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
                          count(*) - count({column}) AS null_count,
                          {empty_count} AS empty_count, {max_length} AS max_length)"""

    def profile_table(table: str, df: DataFrame) -> DataFrame:
        columns = ", ".join(
            build_stats_expr(*column) for column in enumerate(df.schema.fields, 1)
        )
        stats = df.selectExpr(f"array({columns}) AS columns")
        return stats.select(*literal_columns(table_name=table), F.inline("columns"))

    stored_tables = _read_stored_tables(shop.only(model.SHOP_TABLES))
    return union_all(profile_table(table, df) for table, df in stored_tables.items())


def _read_stored_tables(shop: Shop) -> dict[str, DataFrame]:
    dfs = run_concurrently(
        shop.spark, *(partial(shop.as_stored, table) for table in shop)
    )
    return dict(zip(shop, dfs))


def schema_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish the ``tables``, ``columns`` and ``relationships`` reports, and return ``tables``.

    For each table, it counts the rows, columns, outgoing and incoming foreign keys, null cells
    and rows that no foreign key references.
    """
    shop = read_shop(spark, source)
    keys = [
        key for key in model.FOREIGN_KEYS if key.child in shop and key.parent in shop
    ]
    relationships = literal_dataframe(
        spark,
        ((key.child, key.column, key.parent, key.kind) for key in keys),
        "child_table string, child_column string, parent_table string, parent_kind string",
    )
    required = [
        f"{table}.{name}"
        for table, names in model.REQUIRED_COLUMNS.items()
        for name in names
    ]
    column_name = F.col("column_name")
    nullable = (column_name != "id") & ~F.concat_ws(
        ".", "table_name", column_name
    ).isin(required)
    columns = profile_columns(spark, shop).withColumn("nullable", nullable)
    with shop.publishing(target, "schema_report") as snapshot:
        snapshot.write_all({"columns": columns, "relationships": relationships})
        return snapshot.write(
            "tables", _describe_tables(shop, snapshot["columns"], keys)
        )


def _describe_tables(
    shop: Shop, columns: DataFrame, keys: list[model.ForeignKey]
) -> DataFrame:
    def count_occurrences(tables: list[str]) -> Column:
        return F.size(F.filter(F.lit(tables), lambda name: name == F.col("table_name")))

    return (
        columns.groupBy("table_name", "row_count")
        .agg(
            *aliased_columns(
                column_count=F.max("place"), null_cells=F.sum("null_count")
            )
        )
        .join(_count_referenced_rows(shop, keys), "table_name", "left")
        .select(
            "table_name",
            "row_count",
            "column_count",
            count_occurrences([key.child for key in keys]).alias("parent_keys"),
            count_occurrences([key.parent for key in keys]).alias("child_keys"),
            "null_cells",
            (F.col("row_count") - F.zeroifnull("referenced_rows")).alias(
                "unreferenced_rows"
            ),
        )
    )


def _count_referenced_rows(shop: Shop, keys: list[model.ForeignKey]) -> DataFrame:
    """Count the rows of each parent table that are referenced by a foreign key.

    Parent ids and foreign key values are unioned and grouped, so partial aggregation collapses
    hot keys before the shuffle.
    """
    parents = {(key.parent, key.kind): key for key in keys}

    def select_ids(key: model.ForeignKey, df: DataFrame, column: str) -> DataFrame:
        parent_index = list(parents).index((key.parent, key.kind))
        tag_columns = literal_columns(parent=parent_index, is_row=column == "id")
        return df.filter(f"{column} IS NOT NULL").select(
            *tag_columns, *aliased_columns(id=column)
        )

    parent_ids = [select_ids(key, shop.parents(key), "id") for key in parents.values()]
    key_values = [select_ids(key, shop[key.child], key.column) for key in keys]
    table_name = F.lit([table for table, _ in parents])[F.col("parent")]
    return (
        union_all(parent_ids + key_values)
        .groupBy("parent", "id")
        .agg(F.expr("any(is_row) AND NOT every(is_row) AS is_referenced"))
        .groupBy(table_name.alias("table_name"))
        .agg(F.count_if("is_referenced").alias("referenced_rows"))
    )


def implied_relationships(spark: SparkSession, source: Source) -> DataFrame:
    """Infer candidate foreign keys from column names and types, and report match statistics."""
    shop = read_shop(spark, source)
    stored_tables = _read_stored_tables(
        shop.only([*model.PROTECTED_TABLES, model.WRITES])
    )
    candidates = [
        model.ForeignKey(table, column, parent)
        for table, df in stored_tables.items()
        for column, data_type in df.dtypes
        for suffix, parent in _SUGGESTED_PARENTS.items()
        if data_type == "bigint" and column.endswith(suffix) and parent in shop
    ]
    parents = sorted({key.parent for key in candidates})
    key_values = union_all(
        stored_tables[key.child].select(
            *literal_columns(candidate=index, parent=parents.index(key.parent)),
            *aliased_columns(id=key.column),
        )
        for index, key in enumerate(candidates)
    )
    parent_ids = union_all(
        shop[table].selectExpr(f"{index} AS parent", "id", "true AS found")
        for index, table in enumerate(parents)
    )
    match_stats = (
        key_values.filter("id IS NOT NULL")
        .groupBy("candidate", "parent", "id")
        .count()
        .join(parent_ids, ["parent", "id"], "left")
        .groupBy("candidate")
        .agg(
            F.expr("sum(count) AS filled_rows"),
            F.expr("sum(if(found, count, 0)) AS matched_rows"),
            F.expr("count(found) AS matched_parents"),
            F.expr("max(if(found, count, 0)) AS max_children"),
        )
    )
    candidates_df = literal_dataframe(
        spark,
        (
            (index, key.child, key.column, key.parent, key in model.FOREIGN_KEYS)
            for index, key in enumerate(candidates)
        ),
        "candidate int, child_table string, child_column string, parent_table string,"
        " declared boolean",
    )
    return (
        candidates_df.join(match_stats, "candidate", "left").drop("candidate").fillna(0)
    )


def approx_column_cardinalities(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-null and approximate distinct counts for every column of the protected tables.

    Each table is scanned once.
    """
    shop = read_shop(spark, source)

    def sketch_column(name: str) -> Column:
        metrics = aliased_columns(
            filled_rows=F.count(name), sketch=distinct_sketch(name)
        )
        return F.struct(*literal_columns(column_name=name), *metrics)

    def sketch_table(table: str) -> DataFrame:
        stats = shop[table].select(
            F.array(*map(sketch_column, shop[table].columns)).alias("columns")
        )
        return stats.select(*literal_columns(table_name=table), F.inline("columns"))

    sketches = union_all(map(sketch_table, model.PROTECTED_TABLES))
    distinct_count = distinct_estimate("sketch", at_most="filled_rows")
    return sketches.withColumn("distinct_values", distinct_count).drop("sketch")


def approx_hot_keys(
    spark: SparkSession,
    source: Source,
    columns: Iterable[tuple[str, str]] = HOT_KEY_COLUMNS,
    share: float = 0.01,
) -> DataFrame:
    """Return the values that account for at least ``share`` of a column's non-null rows.

    Uses a frequent-items sketch. There are no false negatives, and no value with less than half
    that share is reported.
    """
    shop = read_shop(spark, source)
    top_k = math.ceil(2 / share)
    max_tracked = math.ceil(30 / share)
    return union_all(
        shop[table]
        .dropna(subset=[column])
        .selectExpr(
            "count(*) AS filled_rows",
            f"approx_top_k({column}, {top_k}, {max_tracked}) AS top",
        )
        .select("filled_rows", F.inline("top").alias("key_value", "estimated_rows"))
        .filter(F.col("estimated_rows") >= 0.75 * share * F.col("filled_rows"))
        .select(
            *literal_columns(table_name=table, column_name=column),
            "key_value",
            "filled_rows",
            "estimated_rows",
        )
        for table, column in columns
    )
