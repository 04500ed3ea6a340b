"""Denormalized order line fact table, partitioned by tenant and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.functions.dates import utc_date
from galleria.operators.frames import aliased_columns, union_all
from galleria.operators.joins import attach
from galleria.shop import Shop, Source, read_shop
from galleria.sources import storage
from galleria.sources.snapshot import Snapshot, find_snapshot, open_snapshot

_FACT_TABLE = "order_line_facts"
_PARTITION_COLUMNS = ("tenant_id", "order_month")


def order_line_facts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tenant: int | None = None,
) -> DataFrame:
    """Publish and return the fact table. Each row holds only data visible to the order's tenant.

    If ``tenant`` is given, only that tenant's partitions are rebuilt. The new snapshot references
    the other tenants' partitions from the previous snapshot without rewriting them.
    """
    shop = read_shop(spark, source)
    facts_df = _build_order_line_facts(shop).withColumn(
        "order_month", F.trunc("order_date", "month")
    )
    with shop.publishing(target, _FACT_TABLE, tenant=tenant) as snapshot:
        if tenant is not None:
            facts_df = facts_df.filter(F.col("tenant_id") == tenant)
            if target and (previous_snapshot := find_snapshot(spark, target)):
                snapshot.taken_over.update(_get_tenant_partitions(previous_snapshot))
                snapshot.taken_over.pop(f"tenant_id={tenant}", None)
        # Rebalance to avoid small files and to split large partitions across multiple tasks.
        snapshot.write(
            _FACT_TABLE,
            facts_df.hint("rebalance", *_PARTITION_COLUMNS),
            partition_by=_PARTITION_COLUMNS,
        )
    return _read(snapshot).drop("order_month")


def read_order_line_facts(spark: SparkSession, target: str) -> DataFrame:
    """Read the published fact table. Filters on tenant_id and order_month prune partitions."""
    return _read(open_snapshot(spark, target))


def _build_order_line_facts(shop: Shop) -> DataFrame:
    """Build the fact rows. Join keys include tenant_id, so other tenants' rows never match."""

    def select_dimension(df: DataFrame, join_key: str, **columns: str) -> DataFrame:
        return df.select("tenant_id", *aliased_columns(**{join_key: "id"}, **columns))

    labels_df = select_dimension(shop.labels, "label_id", label_name="name")
    products_df = shop.products.join(labels_df, ["tenant_id", "label_id"], "left")
    products_df = select_dimension(
        products_df,
        "product_id",
        product_name="name",
        category="category",
        label_name="label_name",
    )
    articles_df = shop.articles.selectExpr(
        "id AS article_id", "product_id", "color_id", "size_id"
    )
    articles_df = attach(
        articles_df, "color_id", shop.lookup("color"), color_name="name"
    )
    articles_df = attach(articles_df, "size_id", shop.lookup("size"), size_name="name")
    customers_df = select_dimension(
        shop.customers, "customer_id", customer_gender="gender"
    )
    orders_df = (
        shop.orders.filter("tenant_id IS NOT NULL")
        .join(customers_df, ["tenant_id", "customer_id"], "left")
        .withColumn("order_date", utc_date("order_timestamp"))
        .selectExpr("id AS order_id", "tenant_id", "order_date", "customer_gender")
    )
    return (
        shop.positions.join(orders_df, "order_id")
        .join(
            articles_df.join(products_df, "product_id"),
            ["tenant_id", "article_id"],
            "left",
        )
        .selectExpr(
            "id AS position_id",
            "order_id",
            "tenant_id",
            "order_date",
            "article_id",
            "amount",
            "price",
            "customer_gender",
            "product_id",
            "product_name",
            "category",
            "color_name",
            "size_name",
            "label_name",
        )
    )


def _get_tenant_partitions(snapshot: Snapshot) -> dict[str, str]:
    """Map each tenant partition name to the path of the table that holds its current data."""
    table_path = snapshot.location(_FACT_TABLE)
    written_partitions = storage.children(snapshot.spark, table_path, "tenant_id=*")
    return {**snapshot.taken_over, **dict.fromkeys(written_partitions, table_path)}


def _read(snapshot: Snapshot) -> DataFrame:
    current_df = snapshot[_FACT_TABLE]
    paths_by_table: dict[str, list[str]] = {}
    for partition, table_path in snapshot.taken_over.items():
        paths_by_table.setdefault(table_path, []).append(f"{table_path}/{partition}")
    inherited_dfs = (
        snapshot.spark.read.schema(current_df.schema)
        .option("basePath", table_path)
        .parquet(*paths)
        for table_path, paths in paths_by_table.items()
    )
    return union_all([current_df, *inherited_dfs])
