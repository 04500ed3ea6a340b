"""Generate sample orders and reprice order lines from the catalog."""

from __future__ import annotations

from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.dates import epoch_micros
from galleria.functions.draws import DEFAULT_SEED, SeededRandom
from galleria.functions.money import money_sum, selling_price, shipping_cost
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import attach
from galleria.operators.sampling import SamplingPool
from galleria.plans.generation.keys import Keys, resolve_ids, get_key_inputs
from galleria.plans.quality.audits import reconcile_order_totals
from galleria.plans.writes.policy import with_defaults
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize
from galleria.sources.snapshot import Snapshot

END_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)

# Generated orders span two years and contain one to five articles each.
_YEARS = 2
_LARGEST_BASKET = 5


def generate_order_headers(
    shop: Shop, ids: DataFrame, end_time: datetime, seed: int
) -> DataFrame:
    """Assign each ``id`` a random customer and timestamp in the two years before ``end_time``."""
    day = 28 if (end_time.month, end_time.day) == (2, 29) else end_time.day
    start_micros = epoch_micros(end_time.replace(year=end_time.year - _YEARS, day=day))
    rng = SeededRandom(seed, "id")
    order_timestamp = F.timestamp_micros(
        start_micros + rng.below("time", epoch_micros(end_time) - start_micros)
    )
    customers = shop.customers.select(
        "gender",
        *aliased_columns(customer_id="id", shipping_address_id="current_address_id"),
    )
    headers = SamplingPool(customers, "customer_id").draw_one(ids, rng, "customer")
    return headers.withColumn("order_timestamp", order_timestamp)


def article_pool(shop: Shop) -> SamplingPool:
    """Build a sampling pool of articles and their selling prices, stratified by product gender."""
    articles = attach(
        shop.articles, "product_id", shop.products, "inner", gender="gender"
    )
    candidates = articles.select(
        "gender", *aliased_columns(article_id="id", price=selling_price())
    )
    return SamplingPool(
        candidates.filter("gender IS NOT NULL"), "article_id", stratum="gender"
    )


def generate_order_lines(
    headers: DataFrame, articles: SamplingPool, seed: int
) -> DataFrame:
    """Generate lines for each order by sampling distinct articles matching the customer's gender.

    Line ids start at 1.
    """
    rng = SeededRandom(seed, "order_id")
    basket_size = rng.below("basket_size", _LARGEST_BASKET) + 1
    orders = headers.select("gender", *aliased_columns(order_id="id"))
    lines = articles.draw_numbered(
        orders, rng, "basket", basket_size, ["order_id"], "id"
    )
    return lines.withColumn("amount", F.lit(1))


def roll_up(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Add line counts, the sum of line prices and the flat shipping cost to each order header.

    The total excludes shipping and is null for an order with no priced lines.
    """
    line_totals = lines.groupBy(*aliased_columns(id="order_id")).agg(
        *aliased_columns(
            line_count=F.count("*"),
            priced_lines=F.count("price"),
            total=money_sum("price"),
        )
    )
    joined = headers.drop("total").join(line_totals, "id", "left")
    orders = joined.fillna(0, ["line_count", "priced_lines"])
    return orders.withColumn("shipping_cost", shipping_cost())


def write_orders(
    snapshot: Snapshot,
    shop: Shop,
    ids: DataFrame,
    seed: int,
    end_time: datetime = END_TIME,
) -> Shop:
    """Write one order per id, along with its order lines, and return the updated shop.

    Fails the job if any written order total differs from the sum of its written lines.
    """
    apply_defaults = partial(with_defaults, now=snapshot.now)
    headers, articles = run_concurrently(
        shop.spark,
        lambda: materialize(generate_order_headers(shop, ids, end_time, seed)),
        partial(article_pool, shop),
    )
    lines = snapshot.write(
        model.POSITIONS,
        lambda: apply_defaults(
            generate_order_lines(headers, articles, seed), model.POSITIONS
        ),
    )
    orders = snapshot.write(
        model.ORDERS, apply_defaults(roll_up(headers, lines), model.ORDERS)
    )
    updated_shop = shop.replace({model.ORDERS: orders, model.POSITIONS: lines})
    snapshot.require_empty(
        "differing_totals", reconcile_order_totals(shop.spark, updated_shop)
    )
    return updated_shop


def build_orders(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
    end_time: datetime = END_TIME,
    keys: Keys = None,
) -> DataFrame:
    """Publish generated orders and their lines, and return one row per line or empty order.

    ``keys`` is a DataFrame of order ids or a row count, and defaults to the source's order ids.
    Tenants are ignored, so the generated orders have no tenant. Output is deterministic for a
    given seed, regardless of input partitioning.
    """
    shop = read_shop(spark, source)
    settings = {"seed": seed, "end_time": end_time, "keys": keys}
    with shop.next_version(
        target, "build_orders", *get_key_inputs(keys), **settings
    ) as snapshot:
        updated_shop = write_orders(
            snapshot, shop, resolve_ids(shop, model.ORDERS, keys), seed, end_time
        )
    headers = updated_shop.orders.selectExpr(
        "id AS order_id",
        "customer_id",
        "order_timestamp",
        "shipping_address_id",
        f"CAST(total AS {model.MONEY_SUM_TYPE}) AS total",
        "shipping_cost",
    )
    lines = updated_shop.positions.select("order_id", "article_id", "amount", "price")
    return headers.join(lines, "order_id", "left")


def reprice_orders(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Reprice every order line at the current catalog price and recompute the order totals.

    Publishes ``repriced_lines`` and ``repriced_orders`` without modifying the shop's orders.
    Totals are aggregated from the written lines, so the two tables are consistent. The shipping
    address is the customer's current address.
    """
    shop = read_shop(spark, source)
    positions = shop.positions.select("id", "order_id", "article_id", "amount")
    priced_lines = attach(positions, "article_id", shop.articles, price=selling_price())
    orders = shop.orders.select("id", "customer_id")
    headers = attach(
        orders, "customer_id", shop.customers, address_id="current_address_id"
    )
    with shop.publishing(target, "reprice_orders") as snapshot:
        lines = snapshot.write(
            "repriced_lines", priced_lines.select(*positions.columns, "price")
        )
        repriced_orders = roll_up(headers, lines).selectExpr(
            "id AS order_id",
            "line_count",
            "priced_lines",
            "total AS new_total",
            "shipping_cost",
            "address_id AS shipping_address_id",
        )
        return snapshot.write("repriced_orders", repriced_orders)
