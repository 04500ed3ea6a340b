"""Enforce the tenant policy on inserts, updates and deletes for any protected table.

A tenant can modify only rows visible to it, and the rows it writes must remain visible to it.
The policy checks have no side effects: they return rows with an ``outcome``, which a job uses
to write the next snapshot.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import aliased_columns, union_all
from galleria.operators.joins import attach, splittable
from galleria.plans.tenancy.scoping import Tenant, is_visible_to, with_owner
from galleria.shop import Shop
from galleria.sources.snapshot import Rows, Snapshot


def requests(shop: Shop, entity: str, *ops: str) -> DataFrame:
    """Return the raw write requests for an entity, including duplicate deliveries."""
    entity_requests = shop.writes.filter(F.col("entity") == entity)
    return entity_requests.filter(F.col("op").isin(*ops)) if ops else entity_requests


def filter_unprocessed_requests(shop: Shop, write_requests: DataFrame) -> DataFrame:
    """Return the requests that no earlier version of the shop has processed.

    Requests that insert rows must be idempotent, even if a duplicate arrives in a later run. Jobs
    that process them therefore call ``remember_requests`` for the shop's next version.
    """
    if model.HANDLED_WRITES not in shop:
        return write_requests
    return splittable(
        write_requests.join(shop[model.HANDLED_WRITES], "write_id", "left_anti")
    )


def remember_requests(snapshot: Snapshot, shop: Shop, handled: DataFrame) -> None:
    """Mark requests returned by ``filter_unprocessed_requests`` as processed."""
    shop.append(snapshot, model.HANDLED_WRITES, handled.select("write_id").distinct())


def with_defaults(rows: DataFrame, table: str, now: Column | None = None) -> DataFrame:
    """Cast rows to the table schema, using defaults for missing columns but preserving nulls."""
    now = F.current_timestamp() if now is None else now
    defaults = {
        "created": now,
        "order_timestamp": now,
        "active": F.lit(True),
        "tenant_key": F.expr("uuid()"),
    }
    columns = model.COLUMNS[table]
    input_columns = set(rows.columns)
    missing_columns = {
        name: defaults.get(name, F.lit(None))
        for name in columns
        if name not in input_columns
    }
    cast_exprs = (
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in columns.items()
    )
    return rows.withColumns(missing_columns).selectExpr(*cast_exprs)


def append_rows(
    snapshot: Snapshot, shop: Shop, table: str, rows: Rows, now: Column | None = None
) -> DataFrame:
    """Append rows that already have IDs, applying column defaults, and return the full table."""

    def apply_defaults() -> DataFrame:
        return with_defaults(
            rows if isinstance(rows, DataFrame) else rows(), table, now
        )

    return shop.append(snapshot, table, apply_defaults)


def validate_inserts(
    shop: Shop, table: str, rows: DataFrame, tenant_column: str
) -> DataFrame:
    """Return new rows with an ``outcome``: no_session, policy, unknown_tenant or inserted.

    ``tenant_column`` holds each row's session tenant. tenant_id has no default, so a row that
    leaves it null violates the policy.
    """
    rows_with_owner = with_owner(shop, table, rows)
    outcome = (
        F.when(F.isnull(tenant_column), "no_session")
        .when(~is_visible_to(tenant_column), "policy")
        .when(F.col("_listed").isNull(), "unknown_tenant")
        .otherwise("inserted")
    )
    joined = attach(rows_with_owner, "owner_id", shop.tenants, _listed="id")
    return joined.select(*rows.columns, outcome.alias("outcome"))


def update_rows(
    shop: Shop,
    table: str,
    tenant: Tenant,
    where: Column,
    changes: Mapping[str, Column],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return the full table after an update, with an ``outcome``: updated, refused or untouched.

    A change that would make a row invisible to the tenant is rejected. ``where`` and ``changes``
    may reference the owning row's columns listed in ``carry``, as in ``with_owner``.
    """
    columns = model.COLUMNS[table]
    rows = with_owner(shop, table, carry=carry).select(
        *columns,
        (is_visible_to(tenant) & where).alias("_hit"),
        F.struct(*aliased_columns(**changes)).alias("_new"),
        F.lit(True).alias("_allowed"),
    )
    if (owner_column := _get_owner_column(table)) in changes:
        reassigned = rows.withColumns(
            {owner_column: F.col("_new")[owner_column], "_old": F.col(owner_column)}
        )
        rows = with_owner(shop, table, reassigned).withColumns(
            {owner_column: F.col("_old"), "_allowed": is_visible_to(tenant)}
        )
    value_exprs = (
        (
            f"if(_hit AND _allowed, CAST(_new.{name} AS {data_type}), {name}) AS {name}"
            if name in changes
            else name
        )
        for name, data_type in columns.items()
    )
    outcome = "if(_hit, if(_allowed, 'updated', 'refused'), 'untouched') AS outcome"
    return rows.selectExpr(*value_exprs, outcome)


def flag_violations(
    shop: Shop,
    table: str,
    rows: DataFrame,
    tenant: Tenant,
    change_flags: Mapping[str, Column],
) -> DataFrame:
    """Flag each row a statement would write with its first constraint ``violation``, if any.

    The checks run in order: domain, policy, not_null, key. ``change_flags`` maps each assigned
    column to a condition that is true where its value changes; only changed values are validated.
    If IDs change, ``old.id`` must hold the previous ID.
    """
    enriched = rows
    checks = {"domain": [], "policy": [], "not_null": [], "key": []}
    for name, is_changed in change_flags.items():
        if name in model.ENUM_VALUES:
            checks["domain"].append(
                is_changed & ~F.col(name).isin(*model.ENUM_VALUES[name])
            )
        if name in ("id", *model.REQUIRED_COLUMNS.get(table, ())):
            checks["not_null"].append(is_changed & F.isnull(name))
    if _get_owner_column(table) in change_flags:
        enriched = splittable(with_owner(shop, table, enriched))
        checks["policy"].append(~is_visible_to(tenant))
    for fk in model.FOREIGN_KEYS:
        if fk.child == table and fk.column in change_flags and fk.parent in shop:
            enriched = attach(
                enriched, fk.column, shop.parents(fk), **{f"_{fk.column}": "id"}
            )
            is_orphan = F.expr(f"NOT {fk.column} <=> _{fk.column}")
            checks["key"].append(change_flags[fk.column] & is_orphan)
    if "id" in change_flags:
        enriched = _flag_id_conflicts(shop, table, rows, enriched)
        checks["key"].append(change_flags["id"] & F.col("_conflicts"))
    violation_exprs = (
        F.when(reduce(or_, conditions), name)
        for name, conditions in checks.items()
        if conditions
    )
    violation = F.coalesce(*violation_exprs, F.lit(None).cast("string"))
    return enriched.select(*rows.columns, violation.alias("violation"))


def _flag_id_conflicts(
    shop: Shop, table: str, rows: DataFrame, enriched: DataFrame
) -> DataFrame:
    """Add ``_conflicts``, true if the new ID is a duplicate or the old ID is still referenced."""
    unaffected_ids = (
        shop[table].select("id").join(rows.select("old.id"), "id", "left_anti")
    )
    duplicate_ids = (
        unaffected_ids.union(rows.select("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
    )
    enriched = attach(enriched, "id", splittable(duplicate_ids), _conflicts=F.lit(True))
    if foreign_keys := [
        fk for fk in model.PROTECTED_FOREIGN_KEYS if fk.parent == table
    ]:
        referenced_ids = (
            union_all(count_children(shop, fk, "n") for fk in foreign_keys)
            .select("id")
            .distinct()
        )
        enriched = attach(
            enriched.withColumn("_old", F.col("old.id")),
            "_old",
            referenced_ids,
            _needed="id",
        )
        enriched = enriched.withColumn(
            "_conflicts", F.expr("_conflicts OR _needed IS NOT NULL")
        )
    return enriched


def _get_owner_column(table: str) -> str:
    owner_fk = model.OWNER_FOREIGN_KEYS.get(table)
    return owner_fk.column if owner_fk else "tenant_id"


def count_children(shop: Shop, fk: model.ForeignKey, output_column: str) -> DataFrame:
    """Count the rows that reference each parent ``id`` through ``fk``, across all tenants."""
    children = (
        shop[fk.child].select(*aliased_columns(id=fk.column)).filter("id IS NOT NULL")
    )
    return children.groupBy("id").agg(F.count("*").alias(output_column))


def delete_rows(shop: Shop, table: str, tenant: Tenant, where: Column) -> DataFrame:
    """Return the full table with each row's delete ``outcome``: deleted, blocked or untouched.

    Deletes do not cascade. Any referencing row blocks the delete, even one the tenant can't see.
    """
    rows = with_owner(shop, table).withColumn("_hit", is_visible_to(tenant) & where)
    deletable_ids = rows.filter("_hit").select("id")
    for fk in model.PROTECTED_FOREIGN_KEYS:
        if fk.parent == table:
            deletable_ids = deletable_ids.join(
                count_children(shop, fk, "children"), "id", "left_anti"
            )
    outcome = (
        "if(_hit, if(_free IS NULL, 'blocked', 'deleted'), 'untouched') AS outcome"
    )
    return attach(rows, "id", deletable_ids, _free="id").selectExpr(
        *model.COLUMNS[table], outcome
    )
