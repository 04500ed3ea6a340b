"""Atomic, tenant-scoped insert, update and delete statements for any protected table.

As in a database, a statement fails if any row violates the tenant policy or a key, domain or
not-null constraint. It then raises StatementRejectedError, which reports where the invalid rows
were written, and publishes nothing. Conditions and assignments use Spark SQL syntax.

An insert writes only the new rows. On an export, an update or delete rewrites only the tenant's
partition of the table, and the next version keeps the export layout.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import union_all
from galleria.operators.joins import attach
from galleria.operators.ordering import add_row_numbers
from galleria.plans.tenancy.scoping import scope_table
from galleria.plans.writes.policy import delete_rows, with_defaults, flag_violations
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize
from galleria.sources.snapshot import CheckFailed, Snapshot

# (table, assignment, WHERE condition)
Update = tuple[str, str, str]

# Two valid updates, followed by updates that exercise each constraint type.
TRIAL_UPDATES: tuple[Update, ...] = (
    (model.STOCK, "stock_count = stock_count + 10", "stock_count < 3"),
    (model.PRODUCTS, "category = 'Apparel'", "category IS NULL"),
    (model.CUSTOMERS, "gender = 'robot'", "gender IS NULL"),
    (model.ARTICLES, "tenant_id = NULL", "true"),
    (model.LABELS, "tenant_id = 2", "true"),
    (model.ADDRESSES, "customer_id = customer_id + 1", "true"),
    (model.POSITIONS, "article_id = article_id + 1", "article_id IS NOT NULL"),
    (model.ORDERS, "id = -id", "true"),
)


class StatementRejectedError(CheckFailed):
    """Raised when a statement violates a constraint.

    ``hit_rows`` holds all rows affected by the statement, each with its violation, if any.
    """

    def __init__(self, message: str, hit_rows: DataFrame):
        super().__init__(message)
        self.hit_rows = hit_rows


def tenant_insert(
    spark: SparkSession,
    source: Source,
    table: str,
    rows: DataFrame | str,
    tenant: int | None,
    target: str | None = None,
) -> DataFrame:
    """Insert rows from a DataFrame or Parquet path for a tenant and return them with their IDs.

    New IDs continue the table's sequence, and missing columns get their defaults.
    """
    shop = read_shop(spark, source)
    input_path = rows if isinstance(rows, str) else None
    rows = spark.read.parquet(input_path) if input_path else rows
    _require_writable(table, rows.columns)
    if "id" in rows.columns:
        raise ValueError("New rows get their ids from the table")
    settings = {"table": table, "tenant": tenant}
    with shop.next_version(target, "tenant_insert", input_path, **settings) as snapshot:

        def validate_rows() -> DataFrame:
            indexed = rows.withColumn("id", F.monotonically_increasing_id())
            conformed = materialize(with_defaults(indexed, table, snapshot.now))
            numbered = add_row_numbers(conformed, ["id"], "id", shop.last_id(table))
            change_flags = {
                name: F.lit(True) for name in model.COLUMNS[table] if name != "id"
            }
            return flag_violations(shop, table, numbered, tenant, change_flags)

        new_rows = _raise_on_violations(
            snapshot, snapshot.write("changed_rows", validate_rows)
        )
        _preserve_owner_partitions(snapshot, shop, table, new_rows)
        rows_with_owner = new_rows.withColumn("owner_id", F.lit(tenant).cast("bigint"))
        shop.append(
            snapshot, table, rows_with_owner if table in snapshot.by_owner else new_rows
        )
    return new_rows


def tenant_update(
    spark: SparkSession,
    source: Source,
    table: str,
    assignments: Sequence[str],
    where: str,
    tenant: int | None,
    target: str | None = None,
) -> DataFrame:
    """Apply assignments such as ``stock_count = 0`` to a tenant's rows and return the updated rows.

    Only changed values are validated. If ``tenant`` is None, no rows match.
    """
    return _compute_updated_rows(
        read_shop(spark, source), table, assignments, where, tenant, target
    ).drop("old")


def tenant_delete(
    spark: SparkSession,
    source: Source,
    table: str,
    where: str,
    tenant: int | None,
    target: str | None = None,
) -> DataFrame:
    """Delete and return a tenant's rows matching ``where``, failing if any is still referenced."""
    shop = read_shop(spark, source)
    _require_writable(table, [])
    rows = delete_rows(shop, table, tenant, F.expr(where)).filter(
        "outcome != 'untouched'"
    )
    rows = rows.selectExpr(
        "* EXCEPT (outcome)", "if(outcome = 'blocked', 'key', NULL) violation"
    )
    settings = {"table": table, "where": where, "tenant": tenant}
    with shop.next_version(target, "tenant_delete", **settings) as snapshot:
        deleted_rows = _raise_on_violations(
            snapshot, snapshot.write("changed_rows", rows)
        )
        _replace_rows(
            snapshot, shop, table, tenant, deleted_rows, deleted_rows.limit(0)
        )
    return deleted_rows


def try_updates(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tenant: int | None = 1,
    updates: Iterable[Update] = TRIAL_UPDATES,
) -> DataFrame:
    """Run each update independently on the same shop and return the outcome per matched row.

    A committed update publishes its version to ``statement_<number>`` under the target.
    ``value_text`` is the stored value of the assigned column after the statement.
    """
    shop = read_shop(spark, source)

    def run_update(
        statement_no: int, table: str, assignment: str, where: str
    ) -> DataFrame:
        column = assignment.partition("=")[0].strip()
        statement_target = target and f"{target}/statement_{statement_no}"
        try:
            rows = _compute_updated_rows(
                shop, table, [assignment], where, tenant, statement_target
            )
            outcome_exprs = (
                "string(NULL) AS violation",
                "true AS committed",
                f"string({column})",
            )
        except StatementRejectedError as error:
            rows = error.hit_rows
            outcome_exprs = "violation", "false AS committed", f"string(old.{column})"
        result = rows.selectExpr(str(statement_no), "old.id", *outcome_exprs)
        return result.toDF("statement_no", "id", "violation", "committed", "value_text")

    tasks = (
        partial(run_update, statement_no, *update)
        for statement_no, update in enumerate(updates, 1)
    )
    return union_all(run_concurrently(spark, *tasks))


def _compute_updated_rows(
    shop: Shop,
    table: str,
    assignments: Sequence[str],
    where: str,
    tenant: int | None,
    target: str | None,
) -> DataFrame:
    """Apply an update and return the updated rows.

    The ``old`` struct holds the previous values of the ID and the assigned columns.
    """
    assignment_parts = (assignment.partition("=") for assignment in assignments)
    values = {column.strip(): F.expr(value) for column, _, value in assignment_parts}
    _require_writable(table, values)
    typed_values = {
        name: value.cast(model.COLUMNS[table][name]) for name, value in values.items()
    }
    rows = scope_table(shop, table, tenant).filter(where)
    rows = rows.withColumns(
        {**typed_values, "old": F.struct(*dict.fromkeys(["id", *values]))}
    )
    change_flags = {name: F.expr(f"NOT {name} <=> old.{name}") for name in values}

    def validate_rows() -> DataFrame:
        return flag_violations(shop, table, materialize(rows), tenant, change_flags)

    settings = {
        "table": table,
        "assignments": list(assignments),
        "where": where,
        "tenant": tenant,
    }
    with shop.next_version(target, "tenant_update", **settings) as snapshot:
        updated_rows = _raise_on_violations(
            snapshot, snapshot.write("changed_rows", validate_rows)
        )
        _replace_rows(
            snapshot,
            shop,
            table,
            tenant,
            updated_rows.select("old.id"),
            updated_rows.drop("old"),
        )
    return updated_rows


def _require_writable(table: str, columns: Iterable[str]) -> None:
    if table not in model.PROTECTED_TABLES:
        raise ValueError(f"Tenants write only to {', '.join(model.PROTECTED_TABLES)}")
    if unknown_columns := [
        name for name in columns if name not in model.COLUMNS[table]
    ]:
        raise ValueError(f"Cannot set {', '.join(unknown_columns)} in {table}")


def _raise_on_violations(snapshot: Snapshot, affected_rows: DataFrame) -> DataFrame:
    try:
        snapshot.require_empty(
            "refused_rows", affected_rows.filter("violation IS NOT NULL")
        )
    except CheckFailed as error:
        raise StatementRejectedError(str(error), affected_rows) from None
    return affected_rows.drop("violation")


def _replace_rows(
    snapshot: Snapshot,
    shop: Shop,
    table: str,
    tenant: int | None,
    old_rows: DataFrame,
    new_rows: DataFrame,
) -> None:
    """Rewrite the table or the tenant's partition, replacing ``old_rows`` with ``new_rows``."""
    _preserve_owner_partitions(snapshot, shop, table, new_rows)
    if not snapshot.figures("changed_rows")["rows"]:
        return
    if table in snapshot.by_owner:
        tenant_rows = (
            scope_table(shop, table, tenant)
            .join(old_rows, "id", "left_anti")
            .unionByName(new_rows)
        )
        shop.replace_owner(snapshot, table, tenant, tenant_rows)
    else:
        snapshot.write(
            table, shop[table].join(old_rows, "id", "left_anti").unionByName(new_rows)
        )


def _preserve_owner_partitions(
    snapshot: Snapshot, shop: Shop, table: str, new_rows: DataFrame
) -> None:
    """Keep tables marked as partitioned by owner wherever that partitioning remains valid.

    A statement changes row ownership only when an orphan row references one of its new IDs.
    """
    snapshot.by_owner.update(shop.by_owner)
    for child, fk in model.OWNER_FOREIGN_KEYS.items():
        if fk.parent == table and child in shop.by_owner:
            orphans = shop.with_folders(child).filter("owner_id IS NULL")
            if not attach(orphans, fk.column, new_rows, "left_semi").isEmpty():
                snapshot.by_owner.discard(child)
        elif fk.parent not in snapshot.by_owner:
            snapshot.by_owner.discard(child)
