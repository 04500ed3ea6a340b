"""Monthly revenue, buyer and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.dates import month_diff, utc_month
from galleria.functions.money import money_or_zero
from galleria.operators.frames import aliased_columns
from galleria.plans.tenancy.scoping import of_listed_tenants
from galleria.shop import Source, read_shop


def monthly_tenant_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, buyers and revenue by tenant and UTC month.

    Includes the month-over-month revenue change and a running total. Months with no orders
    between a tenant's first and last order are zero-filled.
    """
    shop = read_shop(spark, source)
    month_window = Window.partitionBy("tenant_id").orderBy("month_start")
    monthly_df = (
        shop.orders.filter("order_timestamp IS NOT NULL")
        .groupBy("tenant_id", utc_month("order_timestamp").alias("month_start"))
        .agg(
            F.count("*").alias("order_count"),
            F.count_distinct("customer_id").alias("buyers"),
            money_or_zero(F.sum("total")).alias("revenue"),
        )
        .transform(of_listed_tenants, shop)
        .withColumn("next_month", F.lead("month_start").over(month_window))
    )
    gap_months = F.zeroifnull(month_diff("next_month", "month_start") - 1)
    filled_df = monthly_df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), gap_months))
    ).selectExpr(
        "tenant_id",
        "add_months(month_start, step) AS month_start",
        *(
            f"if(step = 0, {name}, 0) AS {name}"
            for name in ("order_count", "buyers", "revenue")
        ),
    )
    revenue_change = F.col("revenue") - F.lag("revenue").over(month_window)
    return filled_df.withColumns(
        {
            "revenue_change": revenue_change.cast(model.MONEY_SUM_TYPE),
            "running_revenue": F.sum("revenue")
            .over(month_window)
            .cast(model.MONEY_SUM_TYPE),
        }
    )


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly customer retention per tenant, with cohorts based on first order month."""
    shop = read_shop(spark, source)
    customer_keys = ["customer_id", "tenant_id"]
    # Deduplicate to one row per customer and month, regardless of order count.
    active_months_df = (
        shop.orders.dropna(subset=[*customer_keys, "order_timestamp"])
        .select(*customer_keys, utc_month("order_timestamp").alias("month"))
        .distinct()
        .join(
            shop.customers.select(*aliased_columns(customer_id="id"), "tenant_id"),
            customer_keys,
            "left_semi",
        )
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy(*customer_keys))
        )
    )
    months_since = month_diff("month", "cohort_month").alias("months_since")
    cohort_keys = ["tenant_id", "cohort_month"]
    return (
        active_months_df.groupBy(*cohort_keys, months_since)
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy(*cohort_keys)),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
