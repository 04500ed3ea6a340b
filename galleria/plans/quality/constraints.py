"""Jobs that report violations of the constraints a database would enforce on write."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import (
    literal_columns,
    literal_dataframe,
    aliased_columns,
    union_all,
)
from galleria.operators.joins import attach
from galleria.plans.tenancy.scoping import with_owner
from galleria.plans.writes.policy import count_children
from galleria.shop import Shop, Source, read_shop

# Tenant slug and key must be unique. The other columns are checked as candidate keys.
UNIQUE_COLUMNS = (
    (model.TENANTS, "slug"),
    (model.TENANTS, "tenant_key"),
    (model.LABELS, "slug_name"),
    (model.CUSTOMERS, "email"),
    (model.ARTICLES, "ean"),
)


def check_table_ids(spark: SparkSession, source: Source) -> DataFrame:
    """Check that ``id`` is a valid primary key (non-null and unique) in each stored table.

    Lookups are checked per kind, since a restored dump has separate id sequences for colors
    and sizes.
    """
    shop = read_shop(spark, source)
    ids = union_all(
        shop[table].selectExpr(
            f"'{table}' AS table_name",
            "kind" if table == model.LOOKUPS else "'' AS kind",
            "id",
        )
        for table in shop.only(model.SHOP_TABLES)
    )
    counts = (
        ids.groupBy("table_name", "kind", "id")
        .count()
        .groupBy("table_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(if(id IS NULL, count, 0)) AS null_ids"),
            F.expr("count_if(id IS NOT NULL AND count > 1) AS repeated_ids"),
        )
    )
    names = ([table] for table in shop.only(model.SHOP_TABLES))
    tables = literal_dataframe(spark, names, "table_name string").join(
        counts, "table_name", "left"
    )
    return tables.fillna(0).selectExpr(
        "*", "null_ids = 0 AND repeated_ids = 0 AS passed"
    )


def check_unique_values(
    spark: SparkSession,
    source: Source,
    columns: Iterable[tuple[str, str]] = UNIQUE_COLUMNS,
) -> DataFrame:
    """Return the duplicate values in each ``(table, column)``, ignoring nulls."""
    shop = read_shop(spark, source)
    return union_all(
        shop[table]
        .dropna(subset=[column])
        .groupBy(F.col(column).cast("string").alias("value_text"))
        .agg(
            *aliased_columns(
                copies=F.count("*"), min_id=F.min("id"), max_id=F.max("id")
            )
        )
        .filter("copies > 1")
        .select(*literal_columns(table_name=table, column_name=column), "*")
        for table, column in columns
        if table in shop
    )


def check_not_null(
    spark: SparkSession,
    source: Source,
    required: Mapping[str, Sequence[str]] = model.REQUIRED_COLUMNS,
) -> DataFrame:
    """Return each required column's null count and the lowest id among its null rows."""
    shop = read_shop(spark, source)

    def count_nulls(table: str) -> DataFrame:
        agg_exprs = (
            f"""struct('{column}' AS column_name, count(*) AS row_count,
                       count_if({column} IS NULL) AS null_count,
                       min(if({column} IS NULL, id, NULL)) AS first_id)"""
            for column in required[table]
        )
        stats = shop[table].selectExpr(f"array({', '.join(agg_exprs)}) AS findings")
        return stats.select(*literal_columns(table_name=table), F.inline("findings"))

    null_counts = union_all(count_nulls(table) for table in required if table in shop)
    return null_counts.withColumn("passed", F.col("null_count") == 0)


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return non-null foreign key values with no parent row, skipping keys to absent tables.

    Each table is scanned once for all its keys. Values are first anti-joined with the small
    tables (tenants and lookups), so only the remainder is joined with the large tables.
    """
    shop = read_shop(spark, source)
    keys = [
        key for key in model.FOREIGN_KEYS if key.child in shop and key.parent in shop
    ]
    parents = {(key.parent, key.kind): shop.parents(key) for key in keys}

    def lookup_by_key(values: Iterable[object]) -> Column:
        return F.lit(list(values))[F.col("key_no")]

    def select_key_values(table: str) -> DataFrame:
        entries = (
            f"{index}, {key.column}"
            for index, key in enumerate(keys)
            if key.child == table
        )
        return shop[table].selectExpr("id", f"map({', '.join(entries)}) AS by_key")

    children = union_all(
        map(select_key_values, dict.fromkeys(key.child for key in keys))
    )
    key_values = children.select(
        "id", F.explode("by_key").alias("key_no", "missing_id")
    )
    unmatched = key_values.filter("missing_id IS NOT NULL")
    for is_large in (False, True):
        group = (
            parent
            for parent in parents
            if (parent[0] in model.PROTECTED_TABLES) == is_large
        )
        # Index the parents separately per join: Spark won't split a skewed key two joins share.
        if parent_indexes := {parent: index for index, parent in enumerate(group)}:
            ids = union_all(
                parents[parent].selectExpr(f"{index} AS parent_no", "id AS missing_id")
                for parent, index in parent_indexes.items()
            )
            parent_no = lookup_by_key(
                parent_indexes.get((key.parent, key.kind), -1) for key in keys
            )
            unmatched = unmatched.withColumn("parent_no", parent_no).join(
                ids, ids.columns, "anti"
            )
    return unmatched.select(
        lookup_by_key(key.child for key in keys).alias("table_name"),
        lookup_by_key(key.column for key in keys).alias("column_name"),
        "id",
        "missing_id",
    )


def check_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return invalid gender and category enum values, and size ranges with inverted bounds."""
    shop = read_shop(spark, source)
    violations = []
    for table in shop.only(model.SHOP_TABLES):
        for column, data_type in model.COLUMNS[table].items():
            value = F.col(column)
            if column in model.ENUM_VALUES:
                is_invalid = ~value.isin(*model.ENUM_VALUES[column])
                text = value
            elif data_type == model.RANGE_TYPE:
                is_invalid = value["lower"] > value["upper"]
                text = F.format_string("[%s,%s)", value["lower"], value["upper"])
            else:
                continue
            location_columns = literal_columns(table_name=table, column_name=column)
            invalid_rows = shop[table].filter(is_invalid)
            violations.append(
                invalid_rows.select(*location_columns, "id", text.alias("value_text"))
            )
    return union_all(violations)


def check_restrict_delete(spark: SparkSession, source: Source) -> DataFrame:
    """Count references to each inactive article, including order lines hidden from its owner."""
    shop = read_shop(spark, source)
    inactive_articles = with_owner(shop, model.ARTICLES).filter("NOT currently_active")
    lines = attach(
        shop.positions, "article_id", inactive_articles, "inner", owner_id="owner_id"
    )
    position_counts = (
        attach(lines, "order_id", shop.orders, seller_id="tenant_id")
        .groupBy(*aliased_columns(id="article_id"))
        .agg(
            F.count("*").alias("position_rows"),
            F.expr("count_if((seller_id = owner_id) IS NOT TRUE) AS hidden_positions"),
        )
    )
    return (
        inactive_articles.select("id", "owner_id")
        .join(
            count_children(shop, model.OWNER_FOREIGN_KEYS[model.STOCK], "stock_rows"),
            "id",
            "left",
        )
        .join(position_counts, "id", "left")
        .fillna(0, ["stock_rows", "position_rows", "hidden_positions"])
        .withColumnRenamed("id", "article_id")
        .withColumn("deletable", F.expr("stock_rows = 0 AND position_rows = 0"))
    )
