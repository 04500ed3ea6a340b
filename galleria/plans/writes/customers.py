"""Apply tenant requests to insert, update and delete customers.

Requests may be delivered more than once or out of order. They are deduplicated and applied in
(issued_at, write_id) order, so neither affects the result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import attach, splittable
from galleria.operators.ordering import (
    add_row_numbers,
    add_group_row_numbers,
    with_lag_columns,
)
from galleria.plans.writes.policy import (
    append_rows,
    count_children,
    validate_inserts,
    remember_requests,
    requests,
    filter_unprocessed_requests,
)
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize

_REQUEST_COLUMNS = ("write_id", "issued_at", "session_tenant_id")
_UPDATABLE_COLUMNS = ("first_name", "last_name", "email")


def tenant_insert_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply customer insert requests and return the outcome of each.

    New IDs continue the table's sequence in write_id order. Requests that target another tenant,
    or whose session tenant is missing or unknown, are written to ``refused_requests``. Requests
    are marked as processed so later runs on the published version skip them.
    """
    shop = read_shop(spark, source)
    insert_requests = filter_unprocessed_requests(
        shop, requests(shop, "customer", "insert")
    )
    insert_requests = insert_requests.select(
        *_REQUEST_COLUMNS, "tenant_id", *_UPDATABLE_COLUMNS
    )
    validated = validate_inserts(
        shop, model.CUSTOMERS, insert_requests.distinct(), "session_tenant_id"
    )

    def assign_customer_ids() -> DataFrame:
        accepted = validated.filter("outcome = 'inserted'").withColumn(
            "created", F.col("issued_at")
        )
        return add_row_numbers(
            accepted, ["write_id"], "id", shop.last_id(model.CUSTOMERS)
        )

    invalid_requests = validated.filter("outcome != 'inserted'")
    with shop.next_version(target, "tenant_insert_customers") as snapshot:
        inserted, rejected = snapshot.write_all(
            {
                "accepted_requests": assign_customer_ids,
                "refused_requests": invalid_requests,
            }
        ).values()
        run_concurrently(
            spark,
            partial(append_rows, snapshot, shop, model.CUSTOMERS, inserted),
            partial(remember_requests, snapshot, shop, insert_requests),
        )
    return inserted.unionByName(rejected, allowMissingColumns=True).selectExpr(
        "write_id", "outcome", "id AS customer_id", "tenant_id", "email", "created"
    )


def validate_updates(shop: Shop) -> DataFrame:
    """Return update requests with an ``outcome``: no_session, not_visible, policy or accepted."""
    updates = requests(shop, "customer", "update")
    updates = updates.select(
        *_REQUEST_COLUMNS, "customer_id", "tenant_id", *_UPDATABLE_COLUMNS
    ).distinct()
    return attach(
        updates, "customer_id", shop.customers, owner_id="tenant_id"
    ).selectExpr(
        *updates.columns,
        """CASE WHEN session_tenant_id IS NULL THEN 'no_session'
                WHEN NOT owner_id <=> session_tenant_id THEN 'not_visible'
                WHEN tenant_id != session_tenant_id THEN 'policy'
                ELSE 'accepted' END AS outcome""",
    )


def tenant_update_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply partial name and email updates and return all customers with their update counts.

    A tenant can update only its own customers and cannot reassign them to another tenant. Each
    field takes the latest non-null value among accepted requests, which avoids sorting the
    requests per customer.
    """
    shop = read_shop(spark, source)
    validated = splittable(validate_updates(shop))
    changes = get_latest_changes(validated.filter("outcome = 'accepted'"))
    rejected = validated.filter("outcome != 'accepted'")
    with shop.next_version(target, "tenant_update_customers") as snapshot:
        changes = snapshot.write_all(
            {"changes": changes, "refused_requests": rejected}
        )["changes"]
        customers = snapshot.write(
            model.CUSTOMERS, apply_customer_changes(shop.customers, changes)
        )
    return attach(customers, "id", changes, applied="applied").selectExpr(
        "id", *_UPDATABLE_COLUMNS, "tenant_id", "updated", "nvl(applied, 0) AS applied"
    )


def get_latest_changes(accepted_updates: DataFrame) -> DataFrame:
    """Return the latest non-null value of each field and the update count per customer ``id``."""
    latest_value_sql = "max_by({0}, struct(issued_at, write_id)) FILTER (WHERE {0} IS NOT NULL) AS new_{0}"
    return accepted_updates.groupBy(*aliased_columns(id="customer_id")).agg(
        *(F.expr(latest_value_sql.format(field)) for field in _UPDATABLE_COLUMNS),
        F.max("issued_at").alias("new_updated"),
        F.count("*").alias("applied"),
    )


def apply_customer_changes(customers: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of ``get_latest_changes`` into the customer rows."""
    updated = customers.join(changes, "id", "left").withColumns(
        {
            field: F.coalesce(f"new_{field}", field)
            for field in (*_UPDATABLE_COLUMNS, "updated")
        }
    )
    return updated.select(*model.COLUMNS[model.CUSTOMERS])


def tenant_delete_customers(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply customer delete requests and return the outcome of each.

    The outcome is not_visible unless the customer still exists and belongs to the session tenant,
    and blocked if an address or order of any tenant references the customer.
    """
    shop = read_shop(spark, source)
    with shop.next_version(target, "tenant_delete_customers") as snapshot:
        outcomes = snapshot.write("outcomes", _validate_deletes(shop))
        deleted_ids = outcomes.filter("outcome = 'deleted'").select(
            *aliased_columns(id="customer_id")
        )
        snapshot.write_all(
            {
                model.CUSTOMERS: shop.customers.join(deleted_ids, "id", "left_anti"),
                "refused_requests": outcomes.filter("outcome != 'deleted'"),
            }
        )
    return outcomes


def _validate_deletes(shop: Shop) -> DataFrame:
    deletes = requests(shop, "customer", "delete").select(
        *_REQUEST_COLUMNS, "customer_id"
    )
    first_write_id = F.expr(
        "min(struct(issued_at, write_id)).write_id AS first_write_id"
    )
    visible = (
        deletes.groupBy(
            *aliased_columns(id="customer_id", tenant_id="session_tenant_id")
        )
        .agg(first_write_id)
        .join(shop.customers, ["id", "tenant_id"], "left_semi")
    )
    for fk in model.PROTECTED_FOREIGN_KEYS:
        if fk.parent == model.CUSTOMERS:
            visible = visible.join(count_children(shop, fk, fk.child), "id", "left")
    visible = visible.withColumnsRenamed(
        {"id": "customer_id", "tenant_id": "session_tenant_id"}
    )
    joined = deletes.distinct().join(
        splittable(visible), ["customer_id", "session_tenant_id"], "left"
    )
    return joined.selectExpr(
        "write_id",
        "customer_id",
        f"""CASE WHEN {model.ADDRESSES} > 0 OR {model.ORDERS} > 0 THEN 'blocked'
                 WHEN write_id = first_write_id THEN 'deleted'
                 ELSE 'not_visible' END AS outcome""",
        f"nvl({model.ADDRESSES}, 0) AS blocking_addresses",
        f"nvl({model.ORDERS}, 0) AS blocking_orders",
    )


def customer_email_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Publish each customer's email history as versions with validity periods (SCD Type 2).

    Version 1 is the stored email. Each accepted update that changes it starts a new version.
    """
    shop = read_shop(spark, source)
    with shop.publishing(target, "customer_email_history") as snapshot:
        return snapshot.write("email_history", partial(_build_email_versions, shop))


def _build_email_versions(shop: Shop) -> DataFrame:
    order_by = ["valid_from", "write_id"]
    updates = validate_updates(shop).filter(
        "outcome = 'accepted' AND email IS NOT NULL"
    )
    updates = updates.selectExpr(
        "customer_id", "email", "issued_at AS valid_from", "write_id"
    )
    updates = with_lag_columns(updates, ["customer_id"], order_by, previous="email")
    changes = attach(updates, "customer_id", shop.customers, stored="email")
    changes = changes.filter("NOT email <=> nvl(previous, stored)").drop(
        "previous", "stored"
    )
    later_versions = materialize(
        add_group_row_numbers(
            changes, ["customer_id"], order_by, "change_no"
        ).selectExpr(
            "customer_id", "int(change_no + 1) AS version", "email", "valid_from"
        )
    )
    initial_versions = shop.customers.selectExpr(
        "id AS customer_id", "1 AS version", "email"
    )
    end_times = later_versions.selectExpr(
        "customer_id", "version - 1 AS version", "valid_from AS valid_to"
    )
    versions = initial_versions.unionByName(later_versions, allowMissingColumns=True)
    return versions.join(end_times, ["customer_id", "version"], "left")
