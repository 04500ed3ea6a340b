"""Cross-tenant audits of business rules that are not enforced by constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.draws import DEFAULT_SEED
from galleria.functions.money import MAX_DISCOUNT, discounted_price, money_sum
from galleria.operators.frames import literal_columns, aliased_columns
from galleria.operators.joins import attach, splittable
from galleria.operators.ordering import first_row_per_group
from galleria.operators.sampling import sample_rows
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize


def _join_order_and_article_tenants(
    shop: Shop, positions: DataFrame, how: str
) -> DataFrame:
    lines = attach(
        positions, "order_id", shop.orders, how, order_tenant_id="tenant_id", order="id"
    )
    return attach(
        lines,
        "article_id",
        shop.articles,
        how,
        article_tenant_id="tenant_id",
        article="id",
    )


def _classify_positions(shop: Shop, positions: DataFrame) -> DataFrame:
    return _join_order_and_article_tenants(shop, positions, "left").selectExpr(
        "id AS position_id",
        "order_tenant_id",
        "article_tenant_id",
        """CASE WHEN `order` IS NULL OR article IS NULL THEN 'unmatched'
                WHEN order_tenant_id = article_tenant_id THEN 'consistent'
                WHEN order_tenant_id != article_tenant_id THEN 'inconsistent'
                ELSE 'undecided' END AS verdict""",
    )


def mismatched_positions(shop: Shop, positions: DataFrame) -> DataFrame:
    """Return the order lines, batch or streaming, whose article and order tenants differ."""
    return (
        _join_order_and_article_tenants(shop, positions, "inner")
        .filter("order_tenant_id != article_tenant_id")
        .withColumnRenamed("id", "position_id")
        .select(
            "position_id",
            "order_id",
            "article_id",
            "order_tenant_id",
            "article_tenant_id",
            "price",
        )
    )


def consistency_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count order lines by whether their order and article tenants match, differ, or are null."""
    shop = read_shop(spark, source)
    verdicts = ("consistent", "inconsistent", "undecided")
    return _classify_positions(shop, shop.positions).selectExpr(
        "count(*) AS positions",
        "count_if(verdict != 'unmatched') AS checked",
        *(f"count_if(verdict = '{verdict}') AS {verdict}" for verdict in verdicts),
    )


def sampled_consistency_audit(
    spark: SparkSession, source: Source, count: int = 100, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return the tenant consistency verdict for each order line in a uniform sample.

    Orders and articles are first semi-joined with the sample, so neither table is shuffled.
    """
    shop = read_shop(spark, source)
    positions = shop.positions.select("id", "order_id", "article_id")
    sample = materialize(sample_rows(positions, "id", count, seed))
    filtered_tables = {
        table: shop[table].join(
            sample.select(*aliased_columns(id=key)), "id", "left_semi"
        )
        for table, key in {
            model.ORDERS: "order_id",
            model.ARTICLES: "article_id",
        }.items()
    }
    return _classify_positions(shop.replace(filtered_tables), sample)


def reconcile_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose total differs from the sum of their line prices, with a likely cause."""
    shop = read_shop(spark, source)
    line_totals = shop.positions.groupBy("order_id").agg(
        *aliased_columns(line_sum=money_sum("price"), line_count=F.count("*"))
    )
    orders = shop.orders.withColumnRenamed("id", "order_id").join(
        line_totals, "order_id", "left"
    )
    return orders.filter("NOT total <=> line_sum").selectExpr(
        "order_id",
        "tenant_id",
        "total",
        "line_sum",
        "nvl(line_count, 0) AS line_count",
        """CASE WHEN total IS NULL THEN 'no_total'
                WHEN line_sum IS NULL THEN 'no_priced_lines'
                WHEN total = line_sum + shipping_cost THEN 'includes_shipping'
                ELSE 'differs' END AS finding""",
    )


def audit_discounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return discounted articles whose percentage and reduced price violate the pricing rule."""
    percent = F.col("discount_in_percent")
    valid_percent = F.when(percent.between(1, MAX_DISCOUNT), percent)
    return (
        read_shop(spark, source)
        .articles.filter("reduced_price IS NOT NULL OR discount_in_percent IS NOT NULL")
        .select("id", "original_price", "discount_in_percent", "reduced_price")
        .withColumn(
            "expected_price", discounted_price(F.col("original_price"), valid_percent)
        )
        .selectExpr(
            "*",
            """CASE WHEN original_price IS NULL THEN 'no_original'
                    WHEN discount_in_percent IS NULL THEN 'no_percent'
                    WHEN expected_price IS NULL THEN 'percent_range'
                    WHEN reduced_price IS NULL THEN 'no_reduced'
                    WHEN reduced_price != expected_price THEN 'wrong_price' END AS finding""",
        )
        .filter("finding IS NOT NULL")
    )


def audit_address_links(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers and orders that reference an address not owned by that customer.

    The suggested replacement is the customer's most recently created address.
    """
    shop = read_shop(spark, source)

    def select_address_refs(
        table: str, customer_column: str, address_column: str
    ) -> DataFrame:
        columns = aliased_columns(
            customer_id=customer_column, address_id=address_column
        )
        return (
            shop[table]
            .select(*literal_columns(table_name=table), "id", *columns)
            .dropna()
        )

    customer_refs = select_address_refs(model.CUSTOMERS, "id", "current_address_id")
    order_refs = select_address_refs(model.ORDERS, "customer_id", "shipping_address_id")
    invalid_refs = attach(
        customer_refs.union(order_refs),
        "address_id",
        shop.addresses,
        found="id",
        holder="customer_id",
    ).filter("NOT holder <=> customer_id")
    latest_addresses = first_row_per_group(
        shop.addresses, ["customer_id"], [F.desc_nulls_last("created"), F.desc("id")]
    ).select("customer_id", *aliased_columns(suggested_address_id="id"))
    return invalid_refs.join(
        splittable(latest_addresses), "customer_id", "left"
    ).selectExpr(
        *customer_refs.columns,
        """CASE WHEN found IS NULL THEN 'missing'
                WHEN holder IS NULL THEN 'no_holder'
                ELSE 'other_holder' END AS finding""",
        "suggested_address_id",
    )


def expand_product_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Count the articles for each combination of a product's colors and its gender's sizes.

    A count of 0 indicates a missing variant, and a count above 1 a duplicate.
    """
    shop = read_shop(spark, source)
    variant_key = ["product_id", "color_id", "size_id"]
    variant_counts = shop.articles.groupBy(*variant_key).agg(
        *aliased_columns(article_count=F.count("*"), article_id=F.min("id"))
    )
    colors = shop.articles.select("product_id", "color_id").distinct()
    colors = attach(colors, "color_id", shop.lookup("color"), "left_semi")
    sizes = shop.lookup("size").select(
        "gender", *aliased_columns(size_id="id", size_name="name")
    )
    return (
        attach(colors, "product_id", shop.products, "inner", gender="gender")
        .join(sizes, "gender")
        .transform(splittable)
        .join(variant_counts, variant_key, "left")
        .select(*variant_key, "size_name", "article_count", "article_id")
        .fillna(0, ["article_count"])
    )
