"""Jobs that migrate a shop's unassigned rows to tenants."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.draws import DEFAULT_SEED
from galleria.operators.frames import (
    literal_columns,
    literal_dataframe,
    aliased_columns,
    union_all,
)
from galleria.operators.joins import attach
from galleria.operators.sampling import LiteralSamplingPool
from galleria.plans.migration import steps
from galleria.plans.quality.audits import mismatched_positions
from galleria.plans.quality.constraints import check_foreign_keys
from galleria.plans.writes.policy import with_defaults
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize
from galleria.sources.snapshot import Snapshot

_FINDINGS_SCHEMA = "table_name string, column_name string, id bigint, missing_id bigint"


def create_default_tenants(spark: SparkSession, now: Column) -> DataFrame:
    """Create three active tenants with new keys, for a shop that has none yet."""
    rows = (
        (tenant_id, f"Shop {tenant_id}", f"shop-{tenant_id}")
        for tenant_id in steps.CATALOG_TENANTS
    )
    tenants = literal_dataframe(spark, rows, "id bigint, name string, slug string")
    return with_defaults(tenants, model.TENANTS, now)


def add_tenancy(shop: Shop, tenants: DataFrame) -> Shop:
    """Add the tenants table to the shop, and a null tenant_id column wherever it is missing."""
    null_tenant_id = F.lit(None).cast("bigint")
    updated_tables = {
        table: shop[table].withColumn("tenant_id", null_tenant_id)
        for table in model.TENANT_COLUMN_TABLES
        if "tenant_id" not in shop[table].columns
    }
    return shop.replace({**updated_tables, model.TENANTS: tenants})


def migrate_shop(
    snapshot: Snapshot,
    shop: Shop,
    seed: int,
    catalog_tenants: Sequence[int] = steps.CATALOG_TENANTS,
    spread_labels: bool = False,
    move_customers: bool = True,
) -> None:
    """Write the five migrated tables to a snapshot, with row counts in ``rows_per_tenant``.

    Every written row has a tenant; rows that remain unassigned go to ``quarantine_<table>``.
    Reassigning customers doesn't fix their multi-tenant orders, so ``mismatched_positions`` lists
    the remaining mismatches. ``dangling_references`` lists every foreign key violation in the
    migrated shop, and ``orphaned_rows`` the subset whose parent row was quarantined. If the shop
    has no tenants table, one is created with ``create_default_tenants``.
    """
    if model.TENANTS in shop:
        tenants = shop.tenants
        tenant_pool = steps.build_tenant_pool(shop.tenants)
    else:
        tenants = snapshot.write(
            model.TENANTS, create_default_tenants(shop.spark, snapshot.now)
        )
        tenant_pool = LiteralSamplingPool(steps.CATALOG_TENANTS, "tenant_id")
    shop = add_tenancy(shop, tenants)

    def is_pending(table: str) -> bool:
        return table not in snapshot or f"quarantine_{table}" not in snapshot

    def migrate_table(
        table: str, rule: Callable[..., DataFrame], *args: object
    ) -> None:
        if is_pending(table):
            newly_assigned = rule(steps.unassigned(shop[table]), *args)
            _write_assigned_rows(
                snapshot,
                table,
                steps.merge_assigned_rows(shop[table], newly_assigned),
                newly_assigned,
            )

    run_concurrently(
        shop.spark,
        partial(
            migrate_table,
            model.LABELS,
            steps.draw_tenants,
            tenant_pool,
            seed,
            spread_labels,
        ),
        partial(migrate_table, model.PRODUCTS, steps.deal_to_ids, catalog_tenants),
    )
    migrate_table(
        model.ARTICLES, steps.inherit_tenants, "product_id", snapshot[model.PRODUCTS]
    )
    if not move_customers:
        migrate_table(model.CUSTOMERS, steps.deal_to_pool, tenant_pool)
    elif is_pending(model.CUSTOMERS):
        _assign_and_move_customers(snapshot, shop, tenant_pool)
    migrate_table(
        model.ORDERS, steps.inherit_tenants, "customer_id", snapshot[model.CUSTOMERS]
    )

    migrated = shop.replace(
        {table: snapshot[table] for table in model.TENANT_COLUMN_TABLES}
    )
    aggregations = aliased_columns(
        row_count=F.count("*"), min_id=F.min("id"), max_id=F.max("id")
    )
    tenant_stats = (
        _get_tenant_assignments(snapshot)
        .groupBy("table_name", "tenant_id")
        .agg(*aggregations)
    )
    mismatched = mismatched_positions(migrated, shop.positions)
    snapshot.write_all(
        {
            "rows_per_tenant": tenant_stats,
            "mismatched_positions": mismatched,
            "dangling_references": partial(check_foreign_keys, shop.spark, migrated),
            "orphaned_rows": partial(_find_orphaned_rows, snapshot, migrated),
        }
    )


def _find_orphaned_rows(snapshot: Snapshot, migrated: Shop) -> DataFrame:
    findings = [
        literal_dataframe(snapshot.spark, [[None] * 4], _FINDINGS_SCHEMA).limit(0)
    ]
    for key in model.PROTECTED_FOREIGN_KEYS:
        quarantine_table = f"quarantine_{key.parent}"
        has_quarantined_rows = (
            quarantine_table in snapshot and snapshot.figures(quarantine_table)["rows"]
        )
        if has_quarantined_rows and key.child in migrated:
            orphans = attach(
                migrated[key.child], key.column, snapshot[quarantine_table], "left_semi"
            )
            location_columns = literal_columns(
                table_name=key.child, column_name=key.column
            )
            findings.append(
                orphans.select(
                    *location_columns, "id", *aliased_columns(missing_id=key.column)
                )
            )
    return union_all(findings)


def _assign_and_move_customers(
    snapshot: Snapshot, shop: Shop, tenant_pool: steps.Tenants
) -> None:
    conflicts = steps.find_order_conflicts(
        shop.orders, shop.positions, snapshot[model.ARTICLES]
    )
    newly_assigned, moves = run_concurrently(
        shop.spark,
        partial(steps.deal_to_pool, steps.unassigned(shop.customers), tenant_pool),
        partial(materialize, steps.plan_customer_moves(conflicts)),
    )
    customers = steps.apply_moves(
        steps.merge_assigned_rows(shop.customers, newly_assigned), moves
    )
    _write_assigned_rows(
        snapshot, model.CUSTOMERS, customers, steps.apply_moves(newly_assigned, moves)
    )


def _write_assigned_rows(
    snapshot: Snapshot, table: str, df: DataFrame, newly_assigned: DataFrame
) -> None:
    """Write rows with a tenant and quarantine the rest. Only ``newly_assigned`` rows can lack one."""
    quarantined = newly_assigned.filter("tenant_id IS NULL").select(*df.columns)
    assigned = df.filter("tenant_id IS NOT NULL")
    snapshot.write_all({table: assigned, f"quarantine_{table}": quarantined})


def _get_tenant_assignments(snapshot: Snapshot) -> DataFrame:
    """Return ``(table_name, id, tenant_id)`` for all migrated rows, including quarantined ones."""
    return union_all(
        snapshot[output].select(*literal_columns(table_name=table), "id", "tenant_id")
        for table in model.TENANT_COLUMN_TABLES
        for output in (table, f"quarantine_{table}")
    )


def migrate_to_tenants(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
    catalog_tenants: Sequence[int] = steps.CATALOG_TENANTS,
    spread_labels: bool = False,
    move_customers: bool = True,
) -> DataFrame:
    """Assign all unassigned rows to tenants and publish the migrated shop.

    Products are assigned round-robin to ``catalog_tenants``, and articles inherit their product's
    tenant. Customers are assigned round-robin to all tenants, then reassigned if they have
    multi-tenant orders; orders inherit their customer's tenant. All labels go to one random
    tenant unless ``spread_labels`` is set. A shop without tenants gets three default ones.
    Returns the final tenant of every product, article, customer and order.
    """
    shop = read_shop(spark, source)
    settings = {
        "seed": seed,
        "catalog_tenants": tuple(catalog_tenants),
        "spread_labels": spread_labels,
        "move_customers": move_customers,
    }
    with shop.next_version(target, "migrate_to_tenants", **settings) as snapshot:
        migrate_shop(snapshot, shop, **settings)
    return _get_tenant_assignments(snapshot).filter(F.col("table_name") != model.LABELS)


def spread_labels_randomly(
    spark: SparkSession, source: Source, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return all labels, with a random tenant for each unassigned one, flagged as ``drawn``."""
    shop = read_shop(spark, source)
    labels = shop.labels.selectExpr("id", "tenant_id", "tenant_id IS NULL AS drawn")
    tenant_pool = steps.build_tenant_pool(shop.tenants)
    assigned_labels = steps.draw_tenants(
        steps.unassigned(labels), tenant_pool, seed, each_row=True
    )
    return steps.merge_assigned_rows(labels, assigned_labels)


def deal_customers_round_robin(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Assign unassigned customers round-robin to all tenants, and propagate to their orders.

    Customers with multi-tenant orders are not reassigned. Returns each newly assigned customer
    with the number of orders that inherited their tenant.
    """
    shop = read_shop(spark, source)
    unassigned_orders = steps.unassigned(shop.orders)
    order_counts = unassigned_orders.groupBy(*aliased_columns(id="customer_id")).count()
    with shop.next_version(target, "deal_customers_round_robin") as snapshot:
        tenant_pool = steps.build_tenant_pool(shop.tenants)
        assigned_customers = steps.deal_to_pool(
            steps.unassigned(shop.customers), tenant_pool
        )
        assigned_orders = steps.inherit_tenants(
            unassigned_orders, "customer_id", assigned_customers
        )
        assignments = assigned_customers.join(order_counts, "id", "left").selectExpr(
            "id AS customer_id",
            "deal_no",
            "tenant_id",
            "nvl(count, 0) AS inherited_orders",
        )
        snapshot.write_all(
            {
                model.CUSTOMERS: steps.merge_assigned_rows(
                    shop.customers, assigned_customers
                ),
                model.ORDERS: steps.merge_assigned_rows(shop.orders, assigned_orders),
                "deals": assignments,
            }
        )
    return snapshot["deals"]


def order_tenant_conflicts(
    spark: SparkSession,
    source: Source,
    catalog_tenants: Sequence[int] = steps.CATALOG_TENANTS,
) -> DataFrame:
    """Preview how many tenants would own each unassigned order's articles after the migration."""
    shop = read_shop(spark, source)
    products = shop.products.select("id", "tenant_id")
    assigned_products = steps.deal_to_ids(steps.unassigned(products), catalog_tenants)
    products = steps.merge_assigned_rows(products, assigned_products)
    assigned_articles = steps.inherit_tenants(
        steps.unassigned(shop.articles), "product_id", products
    )
    articles = steps.merge_assigned_rows(shop.articles, assigned_articles)
    conflicts = steps.find_order_conflicts(shop.orders, shop.positions, articles)
    return conflicts.select(
        "order_id", "customer_id", "tenant_count", "primary_tenant_id"
    )
