"""Detection of duplicate orders and duplicate customer records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.functions.dates import MICROS_PER_SECOND, micros_diff
from galleria.functions.text import normalize_email, normalize_text
from galleria.operators.frames import aliased_columns
from galleria.operators.graphs import connected_components, link_to_min_id
from galleria.operators.joins import splittable
from galleria.operators.ordering import with_lag_columns
from galleria.shop import Source, read_shop
from galleria.sources.scratch import materialize


def double_submitted_orders(
    spark: SparkSession, source: Source, within_seconds: int = 600
) -> DataFrame:
    """Return orders placed within ``within_seconds`` of the same customer's last identical basket.

    A basket is the multiset of an order's (article, amount) pairs. Orders are grouped by a
    128-bit commutative digest of the basket, which supports partial aggregation and avoids
    collecting an order's lines in one task. Candidate pairs are then verified line by line.
    """
    shop = read_shop(spark, source)
    max_gap_micros = within_seconds * MICROS_PER_SECOND
    orders = shop.orders.dropna(subset=["customer_id", "order_timestamp"])
    orders = orders.select(
        *aliased_columns(order_id="id"), "customer_id", "tenant_id", "order_timestamp"
    )
    orders = materialize(_find_duplicate_candidates(orders, max_gap_micros))
    items = materialize(
        splittable(shop.positions.join(orders, "order_id", "left_semi"))
        .groupBy("order_id", "article_id", "amount")
        .count()
        .select("order_id", F.struct("article_id", "amount", "count").alias("item"))
    )
    hash_args = "item, item.article_id IS NULL, item.amount IS NULL"
    digest = f"struct(count(*), bit_xor(xxhash64(1, {hash_args})), bit_xor(xxhash64(2, {hash_args})))"
    lagged_orders = with_lag_columns(
        orders.join(
            items.groupBy("order_id").agg(F.expr(digest).alias("digest")), "order_id"
        ),
        group=["customer_id", "tenant_id", "digest"],
        order_by=["order_timestamp", "order_id"],
        previous_order_id="order_id",
        previous_timestamp="order_timestamp",
    )
    gap = micros_diff("order_timestamp", "previous_timestamp").alias("gap_micros")
    pairs = lagged_orders.select("order_id", "customer_id", "previous_order_id", gap)
    pairs = materialize(pairs.filter(F.col("gap_micros") <= max_gap_micros))
    previous_items = items.withColumnRenamed("order_id", "previous_order_id")
    mismatches = pairs.join(items, "order_id").join(
        previous_items, previous_items.columns, "left_anti"
    )
    return pairs.join(mismatches.select("order_id").distinct(), "order_id", "left_anti")


def _find_duplicate_candidates(orders: DataFrame, max_gap_micros: int) -> DataFrame:
    """Return orders whose customer has another order in the same or an adjacent time slot.

    Slots are wider than the maximum gap, so no other order can be part of a duplicate pair.
    """
    slotted = orders.selectExpr(
        "*", f"unix_micros(order_timestamp) DIV {max_gap_micros + 1} AS slot"
    )
    candidate_slots = (
        slotted.selectExpr(
            "customer_id", "explode(array(slot - 1, slot)) AS first_slot"
        )
        .groupBy("customer_id", "first_slot")
        .count()
        .filter("count > 1")
        .selectExpr("customer_id", "explode(array(first_slot, first_slot + 1)) AS slot")
    )
    return slotted.join(
        materialize(candidate_slots), ["customer_id", "slot"], "left_semi"
    ).drop("slot")


def customer_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each tenant's customer records into persons, keyed by their lowest customer id.

    Two records match on email, or on last name, street and zip, ignoring case and leading or
    trailing spaces. Matching is transitive but never crosses tenants.
    """
    shop = read_shop(spark, source)
    customers = shop.customers.select(
        "id",
        "tenant_id",
        *aliased_columns(
            email=normalize_email("email"), last_name=normalize_text("last_name")
        ),
    )
    addresses = shop.addresses.select(
        *aliased_columns(
            id="customer_id",
            street=normalize_text("address1"),
            zip=normalize_text("zip"),
        )
    ).join(customers, "id")

    def build_edges(df: DataFrame, *columns: str) -> DataFrame:
        match_key = F.struct("tenant_id", *columns).alias("trait")
        return link_to_min_id(
            df.dropna(subset=columns).select("id", match_key), ["trait"]
        )

    edges = build_edges(customers, "email").union(
        build_edges(addresses, "last_name", "street", "zip")
    )
    return shop.customers.join(connected_components(edges), "id", "left").selectExpr(
        "id AS customer_id",
        "tenant_id",
        "nvl(component, id) AS person_id",
        "nvl(component_size, 1) AS group_size",
    )
