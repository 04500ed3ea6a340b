"""Row ownership resolution and row-level filtering by tenant.

Scoping only filters queries. It is not a security boundary: anyone with access to the files can
read every tenant's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.joins import attach
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize

# A tenant id, the name of a tenant id column, or None for no tenant.
Tenant = int | str | None


def with_owner(
    shop: Shop, table: str, rows: DataFrame | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """Add ``owner_id`` to a protected table, or to candidate ``rows`` for that table.

    The owner is null if a parent is null, missing or unassigned. ``carry`` lists extra columns to
    select from the owning row in the same joins, such as the category of an article's product.
    A table partitioned by owner needs no joins, and filtering it by owner prunes partitions.
    """
    if table in shop.by_owner and rows is None and not carry:
        return shop.with_folders(table)
    rows = shop[table] if rows is None else rows
    fk = model.OWNER_FOREIGN_KEYS.get(table)
    if fk is None:
        return rows.withColumn("owner_id", F.col("tenant_id"))
    parent_columns = ["owner_id", *carry]
    parents = with_owner(shop, fk.parent, carry=carry)
    joined = attach(
        rows, fk.column, parents, **{column: column for column in parent_columns}
    )
    return joined.select(*rows.columns, *parent_columns)


def policy_sql(tenant: str, owner_col: str = "owner_id") -> str:
    """Return the tenant policy as a SQL predicate that never evaluates to null.

    Shared by the DataFrame API, the SQL views and the isolation suite.
    """
    return (
        f"({owner_col} IS NOT NULL AND {tenant} IS NOT NULL AND {owner_col} = {tenant})"
    )


def is_visible_to(tenant: Tenant, owner_col: str = "owner_id") -> Column:
    """Return whether a ``with_owner`` row is visible to the tenant; always false without one."""
    return F.expr(policy_sql("NULL" if tenant is None else str(tenant), owner_col))


def scope_table(shop: Shop, table: str, tenant: Tenant) -> DataFrame:
    """Filter a table to the rows visible to the tenant. Shared tables are returned unfiltered."""
    if table in model.SHARED_TABLES:
        return shop[table]
    return with_owner(shop, table).filter(is_visible_to(tenant)).drop("owner_id")


def scope_shop(shop: Shop, tenant: Tenant) -> Shop:
    """Return the shop scoped to one tenant, usable as the source of any job."""
    tables = (table for table in model.SHOP_TABLES if table in shop)
    return Shop(
        shop.spark, {table: scope_table(shop, table, tenant) for table in tables}
    )


def fetch_scoped(shop: Shop, table: str, tenant: int | None) -> DataFrame:
    """Like ``scope_table``, but materialize the tenant's parent keys first.

    Spark cannot estimate the selectivity of the tenant filter on the parents and would shuffle
    the whole table. Materialized keys have a known size, so they are broadcast if small enough.
    """
    if table in model.OWNER_FOREIGN_KEYS and table not in shop.by_owner:
        shop = _scope_parent_table(shop, table, tenant)
    return scope_table(shop, table, tenant)


def _scope_parent_table(shop: Shop, table: str, tenant: int | None) -> Shop:
    parent = model.OWNER_FOREIGN_KEYS[table].parent
    owner_key = "tenant_id"
    if fk := model.OWNER_FOREIGN_KEYS.get(parent):
        shop = _scope_parent_table(shop, parent, tenant)
        owner_key = fk.column
    keys = scope_table(shop, parent, tenant).select("id", owner_key)
    return shop.replace({parent: materialize(keys)})


def of_listed_tenants(rows: DataFrame, shop: Shop) -> DataFrame:
    """Return the rows whose tenant_id exists in the tenants table."""
    return attach(rows, "tenant_id", shop.tenants, "left_semi")


def scope_customers(
    spark: SparkSession, source: Source, tenant: int | None = 1
) -> DataFrame:
    """Filter customers by tenant_id. Labels, products and orders are scoped the same way."""
    return fetch_scoped(read_shop(spark, source), model.CUSTOMERS, tenant)


def scope_articles(
    spark: SparkSession, source: Source, tenant: int | None = 2
) -> DataFrame:
    """Return the articles of the tenant's products, regardless of the articles' own tenant_id."""
    return fetch_scoped(read_shop(spark, source), model.ARTICLES, tenant)


def scope_stock(
    spark: SparkSession, source: Source, tenant: int | None = 3
) -> DataFrame:
    """Return the stock rows for the articles of the tenant's products."""
    return fetch_scoped(read_shop(spark, source), model.STOCK, tenant)


def scope_addresses(
    spark: SparkSession, source: Source, tenant: int | None = 2
) -> DataFrame:
    """Return the addresses of the tenant's customers."""
    return fetch_scoped(read_shop(spark, source), model.ADDRESSES, tenant)


def scope_order_positions(
    spark: SparkSession, source: Source, tenant: int | None = 1
) -> DataFrame:
    """Return the lines of the tenant's orders, regardless of who owns the articles."""
    return fetch_scoped(read_shop(spark, source), model.POSITIONS, tenant)
