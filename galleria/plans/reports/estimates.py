"""Approximate aggregations that avoid the shuffle or sort an exact result would require."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galleria.functions.dates import utc_month
from galleria.functions.sketches import distinct_estimate, distinct_sketch
from galleria.functions.text import normalize_email
from galleria.operators.frames import aliased_columns
from galleria.plans.tenancy.scoping import of_listed_tenants
from galleria.shop import Source, read_shop
from galleria.sources.scratch import materialize

_QUANTILE_ACCURACY = 2_000


def approx_distinct_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders and estimate distinct buyers per tenant and month, per tenant, and overall.

    HLL sketches are built once per tenant and month, then merged for the higher rollup levels.
    """
    orders_df = read_shop(spark, source).orders
    monthly_df = (
        orders_df.dropna(subset=["tenant_id", "customer_id", "order_timestamp"])
        .groupBy("tenant_id", utc_month("order_timestamp").alias("month_start"))
        .agg(
            *aliased_columns(orders=F.count("*"), sketch=distinct_sketch("customer_id"))
        )
    )
    rollup_df = monthly_df.rollup("tenant_id", "month_start").agg(
        *aliased_columns(order_count=F.sum("orders"), buyers=F.hll_union_agg("sketch"))
    )
    return rollup_df.withColumn(
        "buyers", distinct_estimate("buyers", at_most="order_count")
    )


def approx_order_value_quantiles(
    spark: SparkSession, source: Source, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate order total percentiles per tenant_id, with a rank error of at most 0.05%."""
    probabilities = [percent / 100 for percent in percents]
    quantiles = F.percentile_approx("total", probabilities, _QUANTILE_ACCURACY)
    return (
        read_shop(spark, source)
        .orders.filter("total IS NOT NULL")
        .groupBy("tenant_id")
        .agg(
            *aliased_columns(
                order_count=F.count("*"),
                pct=F.lit(list(percents)),
                order_value=quantiles,
            )
        )
        .select(
            "tenant_id", "order_count", F.inline(F.arrays_zip("pct", "order_value"))
        )
        .select("tenant_id", "pct", "order_count", "order_value")
    )


def approx_tenant_overlap(spark: SparkSession, source: Source) -> DataFrame:
    """For each pair of tenants, estimate their distinct email counts and the size of the overlap.

    Emails are shuffled as 64-bit hashes, so hash collisions are the only source of error. They
    are aggregated to a count per tenant set before pairs are generated. Sketches precise enough
    for a small overlap between two large audiences would be no smaller than the hashes, and each
    would have to be merged in a single task.
    """
    shop = read_shop(spark, source)
    tenant_sets_df = materialize(
        of_listed_tenants(shop.customers, shop)
        .select("tenant_id", normalize_email("email").alias("email"))
        .filter("email IS NOT NULL")
        .groupBy(F.xxhash64("email"))
        .agg(F.sort_array(F.collect_set("tenant_id")).alias("tenants"))
        .groupBy("tenants")
        .agg(F.count("*").alias("emails"))
    )
    exploded_df = tenant_sets_df.select(
        "*", F.posexplode("tenants").alias("at", "tenant_a")
    )
    audiences_df = exploded_df.groupBy(*aliased_columns(id="tenant_a")).agg(
        F.sum("emails").alias("audience")
    )
    overlap_df = (
        exploded_df.selectExpr(
            "*", "explode(slice(tenants, at + 2, size(tenants))) AS tenant_b"
        )
        .groupBy("tenant_a", "tenant_b")
        .agg(F.sum("emails").alias("shared_emails"))
    )
    # The result must include every pair, so join each tenant to all those with a lower row number.
    tenants_df = shop.tenants.join(audiences_df, "id", "left")
    tenants_df = tenants_df.withColumn(
        "place", F.row_number().over(Window.orderBy("id"))
    )
    tenant_b_df = tenants_df.filter("place > 1").selectExpr(
        "id AS tenant_b",
        "audience AS audience_b",
        "explode(sequence(1, place - 1)) AS place",
    )
    return (
        tenant_b_df.join(
            tenants_df.select(
                "place", *aliased_columns(tenant_a="id", audience_a="audience")
            ),
            "place",
        )
        .join(overlap_df, ["tenant_a", "tenant_b"], "left")
        .select("tenant_a", "tenant_b", "audience_a", "audience_b", "shared_emails")
        .fillna(0)
    )
