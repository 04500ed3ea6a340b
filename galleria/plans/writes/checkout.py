"""Create orders from checkout requests."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.money import money_sum, selling_price, shipping_cost
from galleria.operators.joins import attach
from galleria.operators.ordering import add_row_numbers
from galleria.plans.writes.policy import (
    append_rows,
    remember_requests,
    requests,
    filter_unprocessed_requests,
)
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize
from galleria.sources.snapshot import Snapshot

_COMPUTED_COLUMNS = ("amount", "price", "total")


def place_basket_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Place one order per basket at current prices and return the order lines.

    Each basket is either placed in full or written to ``refused_baskets``. Its lines must share
    one session tenant and one customer of that tenant, and reference existing articles. Order IDs
    are assigned to the headers first, then joined to the lines. Orders and positions are published
    atomically, and the requests are marked as processed so later runs on that version skip them.

    If an amount, price or total overflows its target column type, the job writes the affected
    lines to ``oversized_lines``, raises CheckFailed and publishes nothing.
    """
    shop = read_shop(spark, source)
    with shop.next_version(target, "place_basket_orders") as snapshot:
        lines = materialize(priced_lines(shop))
        baskets = materialize(validate_baskets(shop, lines))
        rejected = baskets.select("basket_ref", "first_write_id", "reason").dropna(
            subset="reason"
        )
        (headers, order_lines), *_ = run_concurrently(
            spark,
            partial(place_orders, snapshot, shop, baskets, lines, "first_write_id"),
            partial(remember_requests, snapshot, shop, lines),
            partial(snapshot.write, "refused_baskets", rejected),
        )
    return order_lines.join(headers, "order_id").select(
        "write_id",
        "position_id",
        "order_id",
        "customer_id",
        "tenant_id",
        "shipping_address_id",
        "article_id",
        "amount",
        "price",
        "total",
        "shipping_cost",
    )


def place_orders(
    snapshot: Snapshot, shop: Shop, baskets: DataFrame, lines: DataFrame, turn: str
) -> tuple[DataFrame, DataFrame]:
    """Append accepted baskets as orders and return the order headers and lines.

    ``turn`` is the sort column used to assign order IDs.
    """
    headers = snapshot.write(
        "placed_orders", partial(_assign_order_ids, shop, baskets, turn)
    )
    order_lines = snapshot.write(
        "placed_lines", partial(_assign_position_ids, shop, headers, lines)
    )
    column_types = {**model.COLUMNS[model.ORDERS], **model.COLUMNS[model.POSITIONS]}
    cast_checks = (
        f"{name} <=> try_cast({name} AS {column_types[name]})"
        for name in _COMPUTED_COLUMNS
    )
    snapshot.require_empty(
        "oversized_lines", order_lines.filter(f"NOT ({' AND '.join(cast_checks)})")
    )
    orders = headers.withColumn("id", F.col("order_id"))
    positions = order_lines.withColumn("id", F.col("position_id"))
    run_concurrently(
        shop.spark,
        partial(
            append_rows, snapshot, shop, model.ORDERS, orders, now=F.col("created")
        ),
        partial(append_rows, snapshot, shop, model.POSITIONS, positions),
    )
    return headers, order_lines.drop("total")


def priced_lines(shop: Shop) -> DataFrame:
    """Return unprocessed basket lines, deduplicated and enriched with current prices."""
    basket_requests = filter_unprocessed_requests(
        shop, requests(shop, "basket")
    ).filter("basket_ref IS NOT NULL")
    lines = basket_requests.selectExpr(
        "basket_ref",
        "write_id",
        "issued_at",
        "session_tenant_id",
        "customer_id",
        "article_id",
        "nvl(quantity, 1) AS amount",
    ).distinct()
    priced = attach(
        lines, "article_id", shop.articles, found="id", unit_price=selling_price()
    )
    return priced.withColumn(
        "price", F.expr("amount * unit_price").cast(model.MONEY_SUM_TYPE)
    )


def validate_baskets(shop: Shop, lines: DataFrame) -> DataFrame:
    """Aggregate lines into one header per basket, with a rejection ``reason`` if invalid.

    ``moment`` holds the (issued_at, write_id) sort key of the basket's latest line.
    """
    single_value_sql = (
        "if(count({0}) = count(*) AND min({0}) = max({0}), min({0}), NULL)"
    )
    baskets = lines.groupBy("basket_ref").agg(
        F.min("write_id").alias("first_write_id"),
        F.max("issued_at").alias("created"),
        F.max(F.struct("issued_at", "write_id")).alias("moment"),
        F.expr(single_value_sql.format("session_tenant_id")).alias("tenant_id"),
        F.expr(single_value_sql.format("customer_id")).alias("customer_id"),
        F.expr("count(found) < count(*) AS lacks_article"),
        money_sum("price").alias("total"),
        shipping_cost().alias("shipping_cost"),
    )
    customer_columns = {
        "owner_id": "tenant_id",
        "shipping_address_id": "current_address_id",
    }
    return attach(
        baskets, "customer_id", shop.customers, **customer_columns
    ).selectExpr(
        "* EXCEPT (owner_id, lacks_article)",
        """CASE WHEN tenant_id IS NULL THEN 'no_single_session'
                WHEN customer_id IS NULL THEN 'no_single_customer'
                WHEN NOT owner_id <=> tenant_id THEN 'customer_not_visible'
                WHEN lacks_article THEN 'missing_article' END AS reason""",
    )


def _assign_order_ids(shop: Shop, baskets: DataFrame, turn: str) -> DataFrame:
    accepted = baskets.filter("reason IS NULL").drop("reason")
    return add_row_numbers(accepted, [turn], "order_id", shop.last_id(model.ORDERS))


def _assign_position_ids(shop: Shop, headers: DataFrame, lines: DataFrame) -> DataFrame:
    header_columns = ["order_id", "created", "total"]
    order_lines = lines.join(
        headers.select("basket_ref", *header_columns), "basket_ref"
    )
    order_lines = order_lines.select(
        "write_id", "article_id", "amount", "price", *header_columns
    )
    return add_row_numbers(
        order_lines, ["write_id"], "position_id", shop.last_id(model.POSITIONS)
    )
