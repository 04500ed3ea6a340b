"""Daily order forecasts per tenant."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galleria.functions.dates import timestamp_literal, utc_date
from galleria.operators.frames import aliased_columns
from galleria.shop import Source, read_shop
from galleria.sources.scratch import materialize

# Assumed relative drift per week in a tenant's underlying order level.
_WEEKLY_DRIFT = 0.003
# Lower and upper bounds on the decay factor: a week's weight relative to the following week.
_DECAY_BOUNDS = (0.5, 0.95)
# Weight of the global weekday distribution as a prior, in units of a tenant's own orders.
_PRIOR_ORDER_COUNT = 500


def forecast_tenant_orders(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 10, 1),
    days: int = 28,
) -> DataFrame:
    """Return each tenant's forecast and actual order counts per UTC day, starting at ``cutoff``.

    The forecast is a weekly level times the weekday's share of the week, both estimated from
    exponentially weighted history before the cutoff. High-volume tenants have less noisy counts,
    so their history decays faster. Low-volume tenants' weekday shares are smoothed toward the
    global distribution. Yearly seasonality is not modeled.
    """
    shop = read_shop(spark, source)
    day_offset = F.datediff(utc_date("order_timestamp"), F.lit(cutoff))
    daily_orders = materialize(
        shop.orders.filter(
            F.col("order_timestamp") < timestamp_literal(cutoff + timedelta(days=days))
        )
        .groupBy("tenant_id", day_offset.alias("day"))
        .agg(F.count("*").alias("orders"))
    )
    history = _apply_exponential_decay(daily_orders.filter("day < 0"))
    levels = history.groupBy("tenant_id").agg(
        *aliased_columns(
            weekly_level=F.sum(F.col("faded") / F.col("weeks")),
            own_orders=F.sum("faded"),
        )
    )
    tenant_weekday_totals = history.groupBy("tenant_id", "weekday").agg(
        F.sum("faded").alias("on_weekday")
    )
    weekday_totals = history.groupBy("weekday").agg(F.sum("faded").alias("faded"))
    global_shares = weekday_totals.selectExpr(
        "weekday", "try_divide(faded, sum(faded) OVER ()) AS usual_share"
    )
    smoothed_share = (
        f"(nvl(on_weekday, 0) + {_PRIOR_ORDER_COUNT} * usual_share)"
        f" / (own_orders + {_PRIOR_ORDER_COUNT})"
    )
    return (
        shop.tenants.selectExpr(
            "id AS tenant_id", f"explode(sequence(0, {days - 1})) AS day"
        )
        .withColumn("weekday", F.col("day") % 7)
        .join(daily_orders, ["tenant_id", "day"], "left")
        .join(levels, "tenant_id", "left")
        .join(tenant_weekday_totals, ["tenant_id", "weekday"], "left")
        .join(global_shares, "weekday", "left")
        .selectExpr(
            "tenant_id",
            f"date_add(DATE'{cutoff}', day) AS order_date",
            "nvl(orders, 0) AS actual_orders",
            f"nvl(weekly_level * {smoothed_share}, 0D) AS forecast_orders",
        )
    )


def _apply_exponential_decay(history: DataFrame) -> DataFrame:
    """Return decay-weighted daily orders (``faded``) and tenant history length (``weeks``).

    A count of n has relative sampling noise of 1 / sqrt(n), which limits how quickly drift can
    be tracked. Each window partition holds only one row per day.
    """
    tenant_window = Window.partitionBy("tenant_id")
    age_weeks = F.expr("(-day - 1) DIV 7")
    num_weeks = F.max(age_weeks).over(tenant_window) + 1
    decay = 1 - _WEEKLY_DRIFT * F.sqrt(F.sum("orders").over(tenant_window) / num_weeks)
    min_decay, max_decay = map(F.lit, _DECAY_BOUNDS)
    decay = F.least(F.greatest(decay, min_decay), max_decay)
    return history.select(
        "tenant_id",
        F.pmod("day", F.lit(7)).alias("weekday"),
        (F.col("orders") * F.pow(decay, age_weeks)).alias("faded"),
        ((1 - F.pow(decay, num_weeks)) / (1 - decay)).alias("weeks"),
    )
