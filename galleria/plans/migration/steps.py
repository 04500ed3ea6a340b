"""Rules for assigning a tenant to unassigned rows.

Each rule takes only a table's unassigned rows, without the tenant_id column, and adds that column.
Already assigned rows skip its sorts and joins, so rerunning a migration is idempotent and cheap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.functions.draws import SeededRandom
from galleria.operators.frames import literal_bigint_array, aliased_columns
from galleria.operators.joins import attach
from galleria.operators.ordering import add_row_numbers
from galleria.operators.sampling import LiteralSamplingPool, SamplingPool

# The tenants that an unassigned catalog is distributed across, in round-robin order.
CATALOG_TENANTS = (1, 2, 3)

Tenants = SamplingPool | LiteralSamplingPool


def unassigned(rows: DataFrame) -> DataFrame:
    """Return the rows with a null tenant_id, dropping that column."""
    return rows.filter("tenant_id IS NULL").drop("tenant_id")


def merge_assigned_rows(rows: DataFrame, newly_assigned: DataFrame) -> DataFrame:
    """Replace a table's unassigned rows with the output of an assignment rule."""
    return rows.filter("tenant_id IS NOT NULL").unionByName(
        newly_assigned.select(*rows.columns)
    )


def build_tenant_pool(tenants: DataFrame) -> SamplingPool:
    """Build a pool of all tenant ids, active or not, for round-robin or random assignment."""
    return SamplingPool(tenants.select(*aliased_columns(tenant_id="id")), "tenant_id")


def draw_tenants(
    rows: DataFrame, tenants: Tenants, seed: int, each_row: bool
) -> DataFrame:
    """Assign a random tenant, sampled per row if ``each_row`` is set, otherwise once for all."""
    if each_row:
        return tenants.draw_one(rows, SeededRandom(seed, "id"), "tenant")
    return tenants.draw_for_all(rows, seed, "tenant")


def deal_to_ids(
    rows: DataFrame, tenant_ids: Sequence[int] = CATALOG_TENANTS
) -> DataFrame:
    """Assign the given tenants round-robin, by row number in id order rather than by id value."""
    tenant_id = literal_bigint_array(tenant_ids)[
        F.expr(f"int((deal_no - 1) % {len(tenant_ids)})")
    ]
    return add_row_numbers(rows, ["id"], "deal_no").withColumn("tenant_id", tenant_id)


def deal_to_pool(rows: DataFrame, tenants: Tenants) -> DataFrame:
    """Number rows in id order as ``deal_no`` and assign tenants round-robin from the pool."""
    return tenants.deal(add_row_numbers(rows, ["id"], "deal_no"), "deal_no")


def inherit_tenants(rows: DataFrame, key: str, parents: DataFrame) -> DataFrame:
    """Assign each row its parent's tenant. Rows with a null or missing parent stay unassigned."""
    return attach(rows, key, parents, tenant_id="tenant_id")


def find_order_conflicts(
    orders: DataFrame, positions: DataFrame, articles: DataFrame
) -> DataFrame:
    """Summarize article tenants for each unassigned order with at least one existing article."""
    order_lines = attach(
        positions, "article_id", articles, "inner", tenant_id="tenant_id"
    )
    order_tenants = order_lines.groupBy("order_id").agg(
        F.count_distinct("tenant_id").alias("tenant_count"),
        F.min("tenant_id").alias("primary_tenant_id"),
        (F.min("tenant_id") < F.max("tenant_id")).alias("is_mixed"),
    )
    return attach(
        order_tenants,
        "order_id",
        unassigned(orders),
        "inner",
        customer_id="customer_id",
    )


def plan_customer_moves(conflicts: DataFrame) -> DataFrame:
    """Map the ``id`` of each customer with multi-tenant orders to the lowest tenant id in them."""
    conflicts_by_customer = conflicts.filter("is_mixed").groupBy(
        *aliased_columns(id="customer_id")
    )
    return conflicts_by_customer.agg(F.min("primary_tenant_id").alias("moved_to"))


def apply_moves(customers: DataFrame, moves: DataFrame) -> DataFrame:
    """Reassign customers according to ``moves``, overwriting any existing tenant."""
    joined = customers.join(moves, "id", "left")
    return joined.withColumn("tenant_id", F.coalesce("moved_to", "tenant_id")).drop(
        "moved_to"
    )
