"""Replay the write log with set-based operations that match sequential execution.

Requests depend on each other only through a customer's lifetime, which starts with an insert and
ends with the first delete that precedes the customer's first order. Both bounds are per-customer
minimums, and once they are known each request can be validated independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import aliased_columns, union_all
from galleria.operators.joins import attach, splittable
from galleria.operators.ordering import add_row_numbers
from galleria.plans.writes.catalog import (
    validate_stock_writes,
    merge_stock_changes,
    stock_changes,
)
from galleria.plans.writes.checkout import validate_baskets, place_orders, priced_lines
from galleria.plans.writes.customers import get_latest_changes, apply_customer_changes
from galleria.plans.writes.policy import (
    count_children,
    validate_inserts,
    remember_requests,
    requests,
    filter_unprocessed_requests,
)
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize

_OUTSIDE_LIFETIME_FILTER = "moment < born OR moment > died"


def apply_write_log(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply all customer, stock and checkout requests in time order and publish one version.

    Each request sees the effects of earlier ones in (issued_at, write_id) order, and a basket
    takes effect at its latest line. A deleted customer therefore cannot place orders, and an order
    blocks its customer's deletion.

    Returns whether each request was applied and the ID of any customer or order it created.
    Rejection reasons are written to ``refused_requests``. Later runs skip the processed requests.
    """
    shop = read_shop(spark, source)
    with shop.next_version(target, "apply_write_log") as snapshot:
        write_log = filter_unprocessed_requests(shop, shop.writes).distinct()
        write_log = materialize(
            write_log.withColumn("moment", F.struct("issued_at", "write_id"))
        )
        shop_with_log = shop.replace({model.WRITES: write_log})

        customer_requests = requests(shop_with_log, "customer", "insert")
        inserts = validate_inserts(
            shop, model.CUSTOMERS, customer_requests, "session_tenant_id"
        )
        new_customers = inserts.filter("outcome = 'inserted'").selectExpr(
            "first_name",
            "last_name",
            "email",
            "tenant_id",
            "issued_at created",
            "moment born",
        )
        new_customers = add_row_numbers(
            new_customers, ["born"], "id", shop.last_id(model.CUSTOMERS)
        )
        customers = shop.customers.unionByName(new_customers, allowMissingColumns=True)
        shop_with_inserts = shop_with_log.replace({model.CUSTOMERS: customers})

        lines = materialize(priced_lines(shop_with_inserts))
        baskets = materialize(validate_baskets(shop_with_inserts, lines))
        deletions = materialize(_get_deletion_times(shop_with_inserts, baskets))
        lifetimes = splittable(customers.join(deletions, "id", "left"))
        customer_requests = requests(shop_with_log, "customer", "update", "delete")
        changes = materialize(_validate_customer_changes(customer_requests, lifetimes))
        reason = F.expr(
            f"nvl(reason, if({_OUTSIDE_LIFETIME_FILTER}, 'customer_not_visible', NULL))"
        )
        baskets = attach(baskets, "customer_id", lifetimes, born="born", died="died")
        baskets = materialize(baskets.withColumn("reason", reason).drop("born", "died"))
        stock_writes = materialize(validate_stock_writes(shop_with_log))

        _, order_lines = place_orders(snapshot, shop, baskets, lines, "moment")
        validation_results = [
            inserts.selectExpr("write_id", "nullif(outcome, 'inserted') AS reason"),
            changes.select("write_id", "reason"),
            stock_writes.selectExpr(
                "write_id", "nullif(outcome, 'accepted') AS reason"
            ),
            lines.join(baskets, "basket_ref").select("write_id", "reason"),
        ]
        new_ids = new_customers.select("born.write_id", "id").union(
            order_lines.select("write_id", "order_id")
        )
        outcomes = snapshot.write(
            "outcomes",
            _build_write_outcomes(write_log, union_all(validation_results), new_ids),
        )

        updates = get_latest_changes(changes.filter("op = 'update' AND reason IS NULL"))
        accepted_stock_writes = stock_writes.filter("outcome = 'accepted'")
        snapshot.write_all(
            {
                model.CUSTOMERS: apply_customer_changes(
                    customers.join(deletions, "id", "left_anti"), updates
                ),
                model.STOCK: lambda: merge_stock_changes(
                    shop, materialize(stock_changes(shop, accepted_stock_writes))
                ),
                "refused_requests": write_log.drop("moment").join(
                    outcomes.filter("NOT applied").select("write_id", "reason"),
                    "write_id",
                ),
            }
        )
        remember_requests(snapshot, shop, write_log)
    return outcomes.drop("reason")


def _get_deletion_times(shop: Shop, baskets: DataFrame) -> DataFrame:
    """Return each deleted customer's ``id`` and the sort key of its deletion (``died``)."""

    def get_first_valid_request_times(
        write_requests: DataFrame, tenant_column: str, output_column: str
    ) -> DataFrame:
        write_requests = attach(
            write_requests,
            "customer_id",
            shop.customers,
            owner_id="tenant_id",
            born="born",
        )
        valid = splittable(
            write_requests.filter(
                f"owner_id = {tenant_column} AND (moment < born) IS NOT TRUE"
            )
        )
        return valid.groupBy(*aliased_columns(id="customer_id")).agg(
            F.min("moment").alias(output_column)
        )

    deletions = get_first_valid_request_times(
        requests(shop, "customer", "delete"), "session_tenant_id", "died"
    )
    for fk in model.PROTECTED_FOREIGN_KEYS:
        if fk.parent == model.CUSTOMERS:
            deletions = deletions.join(
                count_children(shop, fk, "children"), "id", "left_anti"
            )
    first_orders = get_first_valid_request_times(
        baskets.filter("reason IS NULL"), "tenant_id", "at"
    )
    return (
        deletions.join(first_orders, "id", "left")
        .filter("(at < died) IS NOT TRUE")
        .drop("at")
    )


def _validate_customer_changes(
    customer_requests: DataFrame, lifetimes: DataFrame
) -> DataFrame:
    """Return customer updates and deletes with a rejection ``reason``, null if accepted."""
    lifetime_columns = {"owner_id": "tenant_id", "born": "born", "died": "died"}
    return attach(
        customer_requests, "customer_id", lifetimes, **lifetime_columns
    ).selectExpr(
        *customer_requests.columns,
        f"""CASE WHEN session_tenant_id IS NULL THEN 'no_session'
                 WHEN NOT owner_id <=> session_tenant_id OR {_OUTSIDE_LIFETIME_FILTER} THEN 'not_visible'
                 WHEN op = 'update' AND tenant_id != session_tenant_id THEN 'policy'
                 WHEN op = 'delete' AND NOT moment <=> died THEN 'blocked' END AS reason""",
    )


def _build_write_outcomes(
    write_log: DataFrame, validation_results: DataFrame, new_ids: DataFrame
) -> DataFrame:
    outcomes = write_log.join(
        validation_results.withColumn("is_known", F.lit(True)), "write_id", "left"
    )
    outcomes = outcomes.selectExpr(
        "write_id", "if(is_known, reason, 'unknown_request') AS reason"
    )
    return outcomes.join(new_ids, "write_id", "left").selectExpr(
        "write_id", "reason IS NULL AS applied", "id AS new_id", "reason"
    )
