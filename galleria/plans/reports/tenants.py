"""Standard listing and summary reports for all tenants in the tenants table.

Pass a tenant-scoped shop as the source to report on a single tenant. Strings sort by code point,
and ties are broken by ascending ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.money import money_or_zero
from galleria.operators.frames import literal_columns, aliased_columns, union_all
from galleria.operators.ordering import top_n_per_group
from galleria.plans.tenancy.scoping import of_listed_tenants
from galleria.shop import Shop, Source, read_shop

LIST_LENGTH = 10


def list_tenants(shop: Shop, sort_col: str = "name") -> DataFrame:
    """Return all tenants (a small table), with their rank by ``sort_col`` in ``place``."""
    row_number = F.row_number().over(Window.orderBy(F.asc_nulls_last(sort_col), "id"))
    return shop.tenants.withColumn("place", row_number)


def list_customers(shop: Shop, count: int = LIST_LENGTH) -> DataFrame:
    """Return the first ``count`` customers per tenant_id, sorted by last name, then first name."""
    sort_cols = [F.asc_nulls_last("last_name"), F.asc_nulls_last("first_name"), "id"]
    top_df = top_n_per_group(shop.customers, ["tenant_id"], sort_cols, count)
    return top_df.select("tenant_id", "place", "id", "first_name", "last_name", "email")


def list_recent_orders(shop: Shop, count: int = LIST_LENGTH) -> DataFrame:
    """Return the latest orders by same-tenant customers per tenant_id, null timestamps first."""
    name_cols = ["first_name", "last_name"]
    customers_df = shop.customers.select(
        *aliased_columns(customer_id="id"), "tenant_id", *name_cols
    )
    orders_df = shop.orders.join(customers_df, ["customer_id", "tenant_id"])
    sort_cols = [F.desc_nulls_first("order_timestamp"), "id"]
    top_df = top_n_per_group(orders_df, ["tenant_id"], sort_cols, count)
    return top_df.select(
        "tenant_id", "place", "id", *name_cols, "total", "order_timestamp"
    )


def list_products(shop: Shop, count: int = LIST_LENGTH) -> DataFrame:
    """Return the first ``count`` products by name per tenant_id, with same-tenant label names."""
    top_df = top_n_per_group(
        shop.products, ["tenant_id"], [F.asc_nulls_last("name"), "id"], count
    )
    labels_df = shop.labels.select(
        *aliased_columns(label_id="id", label_name="name"), "tenant_id"
    )
    labeled_df = top_df.join(labels_df, ["label_id", "tenant_id"], "left")
    return labeled_df.select(
        "tenant_id", "place", "id", "name", "category", "label_name"
    )


def customer_directory(
    spark: SparkSession, source: Source, count: int = LIST_LENGTH
) -> DataFrame:
    """Return each tenant's first ``count`` customers, sorted by name."""
    shop = read_shop(spark, source)
    return of_listed_tenants(list_customers(shop, count), shop)


def recent_orders(
    spark: SparkSession, source: Source, count: int = LIST_LENGTH
) -> DataFrame:
    """Return each tenant's latest orders from customers visible to it, with customer names."""
    shop = read_shop(spark, source)
    return of_listed_tenants(list_recent_orders(shop, count), shop)


def product_catalog(
    spark: SparkSession, source: Source, count: int = LIST_LENGTH
) -> DataFrame:
    """Return each tenant's first ``count`` products by name, with only the labels visible to it."""
    shop = read_shop(spark, source)
    return of_listed_tenants(list_products(shop, count), shop)


def entity_sample(spark: SparkSession, source: Source, count: int = 3) -> DataFrame:
    """Return the union of each tenant's lowest-ID products and customers, for spot checks."""
    shop = read_shop(spark, source)
    entity_dfs = (
        shop.products.selectExpr("tenant_id", "'Product' AS entity_type", "id", "name"),
        shop.customers.selectExpr(
            "tenant_id",
            "'Customer' AS entity_type",
            "id",
            "first_name || ' ' || last_name AS name",
        ),
    )
    sample_df = union_all(
        top_n_per_group(df, ["tenant_id"], ["id"], count) for df in entity_dfs
    )
    return of_listed_tenants(sample_df.drop("place"), shop)


def revenue_by_tenant(
    spark: SparkSession, source: Source, fanout: bool = False
) -> DataFrame:
    """Return customer, order and revenue totals per tenant, ranked by revenue.

    Tenants with no data are included. Customers and orders are aggregated separately, so each
    order is counted once. Joining both to the tenant before aggregating would count it once per
    customer; ``fanout`` reproduces that inflated revenue, for reconciling with reports that were
    built that way.
    """
    shop = read_shop(spark, source)
    customer_counts_df = shop.customers.groupBy("tenant_id").agg(
        F.count("*").alias("total_customers")
    )
    order_totals_df = shop.orders.groupBy("tenant_id").agg(
        F.count("*").alias("total_orders"), F.sum("total").alias("total_revenue")
    )
    revenue = F.col("total_revenue")
    if fanout:
        revenue = revenue * F.greatest("total_customers", F.lit(1))
    totals_df = (
        shop.tenants.select(*aliased_columns(tenant_id="id", tenant_name="name"))
        .join(customer_counts_df, "tenant_id", "left")
        .join(order_totals_df, "tenant_id", "left")
        .fillna(0, ["total_customers", "total_orders"])
        .withColumn("total_revenue", money_or_zero(revenue))
    )
    # An unpartitioned window is safe here because there is only one row per tenant.
    revenue_window = Window.orderBy(F.desc("total_revenue"), "tenant_id")
    return totals_df.withColumn("place", F.row_number().over(revenue_window))


def tenant_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per tenant_id, including null, in each table that has that column."""
    shop = read_shop(spark, source)
    combined_df = union_all(
        shop[table].select(*literal_columns(table_name=table), "tenant_id")
        for table in model.TENANT_COLUMN_TABLES
    )
    return combined_df.groupBy("table_name", "tenant_id").agg(
        F.count("*").alias("row_count")
    )
