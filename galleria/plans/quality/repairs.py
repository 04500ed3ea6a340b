"""Jobs that repair data quality issues and publish the corrected shop."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import attach
from galleria.plans.quality.constraints import check_foreign_keys
from galleria.plans.quality.duplicates import customer_identity_groups
from galleria.plans.writes.policy import count_children
from galleria.shop import Shop, Source, read_shop

_MOVED_COUNT_COLUMNS = {
    model.ForeignKey(
        model.ADDRESSES, "customer_id", model.CUSTOMERS
    ): "moved_addresses",
    model.ForeignKey(model.ORDERS, "customer_id", model.CUSTOMERS): "moved_orders",
}


def clear_dangling_references(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Set dangling foreign key values to null so that all foreign keys can be enforced.

    No rows are deleted, and the original values are saved to ``cleared_values``. Rows with an
    unknown tenant become unassigned, ready for migration. Tables without violations are not
    rewritten. Returns the number of updated rows and distinct missing ids per foreign key.
    """
    shop = read_shop(spark, source)
    metrics = {"tables": F.collect_set("table_name")}
    with shop.next_version(target, "clear_dangling_references") as snapshot:
        violations = snapshot.write(
            "cleared_values", check_foreign_keys(spark, shop), figures=metrics
        )
        tables = snapshot.figures("cleared_values")["tables"]
        snapshot.write_all(
            {
                table: _nullify_dangling_references(shop, table, violations)
                for table in tables
            }
        )
    return violations.groupBy("table_name", "column_name").agg(
        *aliased_columns(
            cleared_rows=F.count("*"), missing_ids=F.count_distinct("missing_id")
        )
    )


def _nullify_dangling_references(
    shop: Shop, table: str, violations: DataFrame
) -> DataFrame:
    keys = [key.column for key in model.FOREIGN_KEYS if key.child == table]
    flags = (
        F.bool_or(F.col("column_name") == key).alias(f"{key}_dangles") for key in keys
    )
    flagged = violations.filter(F.col("table_name") == table).groupBy("id").agg(*flags)
    updates = {key: F.expr(f"if({key}_dangles, NULL, {key})") for key in keys}
    return (
        shop[table]
        .join(flagged, "id", "left")
        .withColumns(updates)
        .select(*shop[table].columns)
    )


def merge_duplicate_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Deduplicate customers and reassign their addresses and orders to the surviving record.

    Duplicates come from ``customer_identity_groups``, so merges never cross tenants and the record
    with the lowest id survives. Removed records are saved in full to ``merged_customers``. Returns
    each removed customer's id, the surviving id and the number of reassigned rows.
    """
    shop = read_shop(spark, source)

    def find_duplicates() -> DataFrame:
        id_mapping = customer_identity_groups(spark, shop).filter(
            "customer_id != person_id"
        )
        df = shop.customers.join(
            id_mapping.select(*aliased_columns(id="customer_id"), "person_id"), "id"
        )
        for key, count_column in _MOVED_COUNT_COLUMNS.items():
            df = df.join(count_children(shop, key, count_column), "id", "left").fillna(
                0, [count_column]
            )
        return df

    def remap_foreign_key(key: model.ForeignKey, merged: DataFrame) -> DataFrame:
        df = attach(shop[key.child], key.column, merged, person_id="person_id")
        df = df.withColumn(key.column, F.coalesce("person_id", key.column))
        return df.select(*shop[key.child].columns)

    with shop.next_version(target, "merge_duplicate_customers") as snapshot:
        merged = snapshot.write("merged_customers", find_duplicates)
        tables = {
            key.child: remap_foreign_key(key, merged) for key in _MOVED_COUNT_COLUMNS
        }
        tables[model.CUSTOMERS] = shop.customers.join(merged, "id", "left_anti")
        snapshot.write_all(tables)
    return merged.select(
        *aliased_columns(customer_id="id"),
        "tenant_id",
        "person_id",
        *_MOVED_COUNT_COLUMNS.values(),
    )
