"""Sales reports built from order lines joined to their orders and products."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.dates import timestamp_literal
from galleria.functions.money import money_or_zero
from galleria.operators.cooccurrence import find_frequent_pairs
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import attach, prevent_broadcast, splittable
from galleria.operators.ordering import top_n_per_group
from galleria.plans.tenancy.scoping import with_owner
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize

LINES_PER_TASK = 400_000


def get_sales_lines(shop: Shop) -> DataFrame:
    """Return the order lines whose order and product both have a tenant.

    ``tenant_id`` is the order's tenant (the seller). ``owner_id`` is the product's tenant.
    """
    articles_df = with_owner(shop, model.ARTICLES).filter("owner_id IS NOT NULL")
    articles_df = articles_df.selectExpr("id AS article_id", "product_id", "owner_id")
    orders_df = shop.orders.filter("tenant_id IS NOT NULL")
    orders_df = orders_df.selectExpr("id AS order_id", "tenant_id", "customer_id")
    return splittable(
        shop.positions.join(articles_df, "article_id").join(orders_df, "order_id")
    )


def purchases(shop: Shop) -> DataFrame:
    """Return one row per order line that links an existing customer to an existing product.

    Each row includes the customer and product IDs, their tenant IDs, and the order timestamp.
    """
    products_df = prevent_broadcast(shop.products)
    customers_df = prevent_broadcast(shop.customers)
    articles_df = attach(
        shop.articles, "product_id", products_df, "inner", owner_id="tenant_id"
    )
    articles_df = articles_df.selectExpr(
        "id AS article_id", "product_id", "owner_id AS product_tenant_id"
    )
    orders_df = attach(
        shop.orders, "customer_id", customers_df, "inner", owner_id="tenant_id"
    )
    orders_df = orders_df.selectExpr(
        "id AS order_id",
        "customer_id",
        "owner_id AS customer_tenant_id",
        "order_timestamp",
    )
    lines_df = shop.positions.select("order_id", "article_id")
    return lines_df.join(prevent_broadcast(orders_df), "order_id").join(
        prevent_broadcast(articles_df), "article_id"
    )


def _get_same_tenant_sales(shop: Shop) -> DataFrame:
    return get_sales_lines(shop).filter("tenant_id = owner_id")


def _sum_units() -> Column:
    return F.zeroifnull(F.sum("amount")).alias("units")


def _sum_revenue() -> Column:
    return money_or_zero(F.sum("price")).alias("revenue")


def category_sales_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up same-tenant sales by tenant, category and gender, with subtotals and a grand total.

    ``detail`` is the number of grouping columns, distinguishing a subtotal from a null category.
    """
    shop = read_shop(spark, source)
    group_cols = ["tenant_id", "category", "gender"]
    articles_df = with_owner(shop, model.ARTICLES, carry=["category", "gender"])
    articles_df = articles_df.selectExpr(
        "id AS article_id", "owner_id AS tenant_id", "category", "gender"
    )
    # Count distinct orders by flagging the first row of each order, and of each category and
    # gender within it. This avoids duplicating the order lines for each rollup level.
    order_window = Window.partitionBy("order_id", "tenant_id").orderBy(
        "category", "gender"
    )
    previous_group = F.lag(F.struct("category", "gender")).over(order_window)
    is_new_category = "before IS NULL OR NOT before.category <=> category"
    base_agg_df = (
        _preaggregate_by_order(shop.positions, articles_df, group_cols)
        .withColumn("before", previous_group)
        .transform(attach, "order_id", shop.orders, "inner", seller_id="tenant_id")
        .filter("tenant_id = seller_id")
        .groupBy(*group_cols)
        .agg(
            *(F.sum(name).alias(name) for name in ("lines", "amount", "price")),
            F.expr(
                f"count_if({is_new_category} OR NOT before.gender <=> gender) AS orders_of_gender"
            ),
            F.expr(f"count_if({is_new_category}) AS orders_of_category"),
            F.expr("count_if(before IS NULL) AS orders"),
        )
    )
    rollup_df = base_agg_df.rollup(*group_cols).agg(
        (len(group_cols) - F.bit_count(F.grouping_id())).alias("detail"),
        F.sum("lines").alias("line_count"),
        *(
            F.sum(name).alias(name)
            for name in ("orders_of_gender", "orders_of_category", "orders")
        ),
        _sum_units(),
        _sum_revenue(),
    )
    order_count_expr = (
        "decode(detail, 3, orders_of_gender, 2, orders_of_category, orders)"
    )
    return rollup_df.selectExpr(
        "detail",
        *group_cols,
        "line_count",
        f"{order_count_expr} AS order_count",
        "units",
        "revenue",
    )


def _preaggregate_by_order(
    lines_df: DataFrame, articles_df: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Partially aggregate lines by order and ``group_cols``, partitioned by order and tenant.

    The output has nearly as many rows as the input, so the partition count scales with the line
    count. Each order is salted into up to that many buckets, which shrinks a skewed order before
    its rows are shuffled to one partition. The preceding shuffle hash join keeps only one
    partition of articles in memory per task and streams the lines.
    """
    default_parallelism = lines_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        default_parallelism, math.ceil(lines_df.count() / LINES_PER_TASK)
    )
    return (
        lines_df.withColumn("slice", F.pmod(F.hash("id"), F.lit(num_partitions)))
        .join(articles_df.hint("shuffle_hash"), "article_id")
        .repartition(num_partitions, "order_id", "slice")
        .groupBy("order_id", "slice", *group_cols)
        .agg(
            *aliased_columns(
                lines=F.count("*"), amount=F.sum("amount"), price=F.sum("price")
            )
        )
        .drop("slice")
        .repartition(num_partitions, "order_id", "tenant_id")
    )


def top_products_per_tenant(
    spark: SparkSession, source: Source, count: int = 10
) -> DataFrame:
    """Return each tenant's top own products by revenue, with units sold and distinct buyers."""
    shop = read_shop(spark, source)
    buyer_count = F.count_distinct("customer_id").alias("buyers")
    sales_df = (
        _get_same_tenant_sales(shop)
        .groupBy("tenant_id", "product_id")
        .agg(_sum_revenue(), _sum_units(), buyer_count)
    )
    top_df = top_n_per_group(
        sales_df, ["tenant_id"], [F.desc("revenue"), "product_id"], count
    )
    return attach(
        top_df, "product_id", shop.products, "inner", product_name="name"
    ).select(
        "tenant_id", "place", "product_id", "product_name", "revenue", "units", "buyers"
    )


def cross_tenant_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cross-tenant sales by seller and supplier, with the net balance for each pair."""
    sales_df = (
        get_sales_lines(read_shop(spark, source))
        .filter("tenant_id != owner_id")
        .groupBy(*aliased_columns(seller_id="tenant_id", supplier_id="owner_id"))
        .agg(
            *aliased_columns(
                line_count=F.count("*"), order_count=F.count_distinct("order_id")
            ),
            _sum_revenue(),
        )
    )
    pair_key = "least(seller_id, supplier_id), greatest(seller_id, supplier_id)"
    reverse_revenue = f"sum(revenue) OVER (PARTITION BY {pair_key}) - revenue"
    return sales_df.withColumn(
        "balance", F.expr(f"revenue - ({reverse_revenue})").cast(model.MONEY_SUM_TYPE)
    )


def stock_cover(
    spark: SparkSession, source: Source, as_of: date = date(2026, 1, 1), days: int = 90
) -> DataFrame:
    """Compute days of stock cover per owned article from sales in the ``days`` before ``as_of``."""
    shop = read_shop(spark, source)
    order_ts = F.col("order_timestamp")
    recent_orders_df = shop.orders.filter(
        (order_ts >= timestamp_literal(as_of - timedelta(days=days)))
        & (order_ts < timestamp_literal(as_of))
    )
    sold_df = attach(shop.positions, "order_id", recent_orders_df, "left_semi")
    sold_df = sold_df.groupBy("article_id").agg(F.sum("amount").alias("units_sold"))
    on_hand_df = shop.stock.groupBy("article_id").agg(
        F.sum("stock_count").alias("on_hand")
    )
    cover_expr = (
        f"if(units_sold > 0, {days} * double(greatest(on_hand, 0)) / units_sold, NULL)"
    )
    return (
        with_owner(shop, model.ARTICLES)
        .filter("owner_id IS NOT NULL")
        .select(*aliased_columns(article_id="id", tenant_id="owner_id"))
        .join(on_hand_df, "article_id", "left")
        .join(sold_df, "article_id", "left")
        .fillna(0)
        .withColumn("days_of_cover", F.expr(cover_expr))
    )


def products_bought_together(spark: SparkSession, source: Source) -> DataFrame:
    """Find pairs of a tenant's products that co-occur in at least two of its orders, with lift.

    Lift is the ratio of observed co-occurrence to that expected for independent products.
    No baskets are excluded.
    """
    shop = read_shop(spark, source)
    basket_items_df = _get_same_tenant_sales(shop).select(
        "tenant_id", *aliased_columns(basket="order_id", item="product_id")
    )
    basket_items_df = materialize(basket_items_df.distinct())
    basket_counts_df = basket_items_df.groupBy("tenant_id").agg(
        F.count_distinct("basket").alias("baskets")
    )
    products_df = shop.products.select("tenant_id", *aliased_columns(item_a="id"))
    products_df = products_df.join(splittable(basket_counts_df), "tenant_id")
    return (
        find_frequent_pairs(basket_items_df.drop("tenant_id"))
        .join(products_df, "item_a")
        .selectExpr(
            "tenant_id",
            "item_a AS product_a",
            "item_b AS product_b",
            "together",
            "baskets_a",
            "baskets_b",
            "double(together) * baskets / (double(baskets_a) * baskets_b) AS lift",
        )
    )
