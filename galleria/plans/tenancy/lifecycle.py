"""Tenant data export and offboarding."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import (
    literal_columns,
    aliased_columns,
    union_tables,
    union_all,
)
from galleria.operators.graphs import compute_chain_depths
from galleria.operators.joins import attach, prevent_broadcast, checkpoint_lookup
from galleria.plans.tenancy.scoping import fetch_scoped
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize
from galleria.sources.snapshot import Rows

# Composite key that identifies a row across all tables.
_ROW_KEY = ["table_name", "id"]

# No foreign key references positions or stock, and an order is referenced only by its own
# positions. An extract therefore contains only the tenant's rows from these tables, but may need
# any tenant's rows from the others.
_UNSHARED_TABLES = (model.POSITIONS, model.STOCK, model.ORDERS)
_SHAREABLE_TABLES = tuple(
    table for table in model.PROTECTED_TABLES if table not in _UNSHARED_TABLES
)


def tenant_extract_closure(
    spark: SparkSession, source: Source, target: str | None = None, tenant: int = 2
) -> DataFrame:
    """Export a tenant's rows and all rows they transitively reference, creating no new orphans.

    Returns each included row with its ``depth``: the fewest foreign key hops from an owned row.
    """
    shop = read_shop(spark, source)

    def compute_closure(tenant_tables: Mapping[str, DataFrame]) -> DataFrame:
        seed_rows = _get_owned_rows(shop, tenant, _SHAREABLE_TABLES).withColumn(
            "depth", F.lit(0)
        )
        resolved_tables = {
            table: df.withColumn("depth", F.lit(0))
            for table, df in tenant_tables.items()
        }
        return find_reachable_rows(shop, seed_rows, resolved_tables)

    with shop.publishing(target, "tenant_extract_closure", tenant=tenant) as snapshot:
        tenant_tables = snapshot.write_all(
            {
                table: partial(fetch_scoped, shop, table, tenant)
                for table in _UNSHARED_TABLES
            }
        )
        included = snapshot.write(
            "included_rows",
            partial(compute_closure, tenant_tables),
            partition_by=["table_name"],
        )
        shared = shop.only(model.SHARED_TABLES)
        snapshot.write_all(
            {
                **_filter_tables_for_write(
                    shop, included, "left_semi", _SHAREABLE_TABLES
                ),
                **shared,
            }
        )
    return included


def offboard_tenant(
    spark: SparkSession, source: Source, target: str | None = None, tenant: int = 3
) -> DataFrame:
    """Write a snapshot without a tenant's rows, except those still referenced by remaining rows.

    Returns each of the tenant's rows with its outcome, kept or deleted. The snapshot is published
    only if no written row references a deleted one.
    """
    shop = read_shop(spark, source)
    with shop.next_version(target, "offboard_tenant", tenant=tenant) as snapshot:
        outcomes = snapshot.write(
            "outcomes",
            partial(_get_offboarding_outcomes, shop, tenant),
            partition_by=["table_name"],
        )
        deleted = outcomes.filter("outcome = 'deleted'")
        remaining = snapshot.write_all(
            _filter_tables_for_write(shop, deleted, "left_anti")
        )
        snapshot.require_empty("new_orphans", _find_referenced_rows(deleted, remaining))
    return outcomes


def _get_offboarding_outcomes(shop: Shop, tenant: int) -> DataFrame:
    owned = _get_owned_rows(shop, tenant)
    referenced = _find_referenced_rows(
        owned, _filter_tables_by_keys(shop, owned, "left_anti")
    )
    seed_rows = materialize(
        referenced.withColumn("depth", F.lit(0)), partition_by=["table_name"]
    )
    outcome = "if(depth IS NULL, 'deleted', 'kept') AS outcome"
    return owned.join(
        find_reachable_rows(shop, seed_rows), _ROW_KEY, "left"
    ).selectExpr(*_ROW_KEY, outcome)


def find_reachable_rows(
    shop: Shop,
    seed_rows: DataFrame,
    resolved_tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return all rows reachable from ``seed_rows`` via foreign keys, each at its minimum depth.

    Rows are given as ``(table_name, id, depth)``. The only cycle in the foreign key graph is
    between customers and addresses, so one pass from children to parents resolves each table,
    and only that cycle needs iteration. ``resolved_tables`` holds the tables whose reachable rows
    are already known, with their keys and ``depth``; these are traversed but not recomputed.
    """
    reachable = dict(resolved_tables or {})

    def get_min_depths(table: str) -> DataFrame:
        references = (
            reachable[fk.child].selectExpr(f"{fk.column} AS id", "depth + 1 AS depth")
            for fk in model.PROTECTED_FOREIGN_KEYS
            if fk.parent == table and fk.child in reachable
        )
        candidates = union_all(
            [_filter_by_table(seed_rows, table), *references]
        ).filter("id IS NOT NULL")
        return candidates.groupBy("id").agg(F.min("depth").alias("depth"))

    def resolve_tables(*tables: str) -> None:
        for table in tables:
            if table in reachable:
                continue
            ids = get_min_depths(table)
            if table == model.CUSTOMERS:
                ids = _find_reachable_customers(
                    shop, ids, get_min_depths(model.ADDRESSES)
                )
            fk_columns = [
                fk.column for fk in model.PROTECTED_FOREIGN_KEYS if fk.child == table
            ]
            existing = checkpoint_lookup(ids).join(
                shop[table].select("id", *fk_columns), "id"
            )
            reachable[table] = materialize(existing)

    run_concurrently(
        shop.spark,
        partial(resolve_tables, model.POSITIONS),
        partial(resolve_tables, model.STOCK),
    )
    run_concurrently(
        shop.spark,
        partial(resolve_tables, model.ARTICLES, model.PRODUCTS, model.LABELS),
        partial(resolve_tables, model.ORDERS, model.CUSTOMERS, model.ADDRESSES),
    )
    return union_tables(reachable, "id", "depth")


def _find_reachable_customers(
    shop: Shop, customers: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Traverse the customer -> current address -> customer cycle, two foreign key hops per step."""
    all_addresses = prevent_broadcast(shop.addresses)
    address_customers = attach(
        addresses, "id", all_addresses, "inner", holder="customer_id"
    )
    seed_rows = customers.union(
        address_customers.selectExpr("holder", "depth + 1")
    ).filter("id IS NOT NULL")
    edges = attach(
        shop.customers, "current_address_id", all_addresses, next_id="customer_id"
    )
    return compute_chain_depths(
        seed_rows, edges.filter("id != next_id").select("id", "next_id"), 2
    )


def _get_owned_rows(
    shop: Shop, tenant: int, tables: Iterable[str] = model.PROTECTED_TABLES
) -> DataFrame:
    owned = {table: fetch_scoped(shop, table, tenant) for table in tables}
    return materialize(union_tables(owned, "id"), partition_by=["table_name"])


def _filter_by_table(df: DataFrame, table: str) -> DataFrame:
    return df.filter(F.col("table_name") == table).drop("table_name")


def _filter_tables_by_keys(
    shop: Shop, row_keys: DataFrame, how: str
) -> dict[str, DataFrame]:
    """Filter each protected table with a semi or anti join against ``row_keys``."""
    return {
        name: shop[name].join(_filter_by_table(row_keys, name), "id", how)
        for name in model.PROTECTED_TABLES
    }


def _filter_tables_for_write(
    shop: Shop,
    row_keys: DataFrame,
    how: str,
    tables: Iterable[str] = model.PROTECTED_TABLES,
) -> dict[str, Rows]:
    """Like ``_filter_tables_by_keys``, for tables that will be written with all their columns.

    Spark estimates each table's subset of ``row_keys`` to be as large as the whole DataFrame.
    Checkpointing the ids per table gives accurate size statistics, so a table's wide rows are
    shuffled only if there are many ids.
    """

    def filter_table(table: str) -> DataFrame:
        return shop[table].join(
            checkpoint_lookup(_filter_by_table(row_keys, table).select("id")), "id", how
        )

    return {table: partial(filter_table, table) for table in tables}


def _find_referenced_rows(
    row_keys: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``row_keys`` that are referenced by a foreign key in ``tables``."""
    return union_all(
        tables[fk.child]
        .select(*aliased_columns(id=fk.column))
        .distinct()
        .join(_filter_by_table(row_keys, fk.parent), "id", "left_semi")
        .select(*literal_columns(table_name=fk.parent), "id")
        for fk in model.PROTECTED_FOREIGN_KEYS
    ).distinct()
