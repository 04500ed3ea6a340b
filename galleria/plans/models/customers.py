"""Customer behavior models: repeat purchase prediction and RFM segmentation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.functions.dates import (
    MICROS_PER_DAY,
    timestamp_literal,
    micros_diff,
    utc_date,
)
from galleria.functions.draws import DEFAULT_SEED
from galleria.functions.money import money_or_zero
from galleria.operators.joins import attach
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize_with_metrics

# Per-customer features, aggregated from the age of each order in days.
_ORDER_FEATURES = {
    "frequency": "count(age)",
    "recency": "min(age)",
    "tenure": "max(age)",
    **{f"activity_{days}": f"sum(exp(-age / {days}))" for days in (30, 90, 270)},
}


def predict_repeat_purchase(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 10, 1),
    horizon_days: int = 92,
) -> DataFrame:
    """Return each buyer's probability of ordering within the horizon, and the actual outcome.

    Trains a logistic regression with labels from the ``horizon_days`` before ``cutoff`` and
    features from earlier orders. Orders on or after the cutoff never leak into the predictions.
    """
    shop = read_shop(spark, source)
    horizon = timedelta(days=horizon_days)
    training, metrics = materialize_with_metrics(
        _build_order_features(shop, cutoff - horizon, horizon),
        returned=F.count_if("bought_again"),
    )
    if 0 < metrics["returned"] < metrics["rows"]:
        examples = training.select(
            array_to_vector(F.array(*_ORDER_FEATURES)).alias("features"),
            F.col("bought_again").cast("double").alias("label"),
        )
        lr_model = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(examples)
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(_ORDER_FEATURES, lr_model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(lr_model.intercept))))
    else:
        probability = F.lit((metrics["returned"] + 1) / (metrics["rows"] + 2))
    return _build_order_features(shop, cutoff, horizon).select(
        "customer_id", "past_orders", "bought_again", probability.alias("probability")
    )


def _build_order_features(shop: Shop, cutoff: date, horizon: timedelta) -> DataFrame:
    order_ts = F.col("order_timestamp")
    age_days = F.when(
        order_ts < timestamp_literal(cutoff),
        micros_diff(timestamp_literal(cutoff), order_ts) / MICROS_PER_DAY,
    )
    features = (
        shop.orders.filter(order_ts < timestamp_literal(cutoff + horizon))
        .select("customer_id", age_days.alias("age"))
        .groupBy("customer_id")
        .agg(
            F.expr("count(age) AS past_orders"),
            F.expr("any(age IS NULL) AS bought_again"),
            *(
                F.expr(f"log1p({agg_expr}) AS {name}")
                for name, agg_expr in _ORDER_FEATURES.items()
            ),
        )
    )
    return attach(
        features.filter("past_orders > 0"), "customer_id", shop.customers, "inner"
    )


def segment_customers(
    spark: SparkSession,
    source: Source,
    as_of: date = date(2026, 1, 1),
    segments: int = 5,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Cluster buyers by recency, frequency and monetary value (RFM) of orders before ``as_of``.

    The three features are log-transformed and standardized before k-means.
    """
    shop = read_shop(spark, source)
    rfm = (
        shop.orders.filter(F.col("order_timestamp") < timestamp_literal(as_of))
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max(utc_date("order_timestamp"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            money_or_zero(F.greatest(F.sum("total"), F.lit(0))).alias("spend"),
        )
    )
    log_features = {
        name: F.log1p(name) for name in ("recency_days", "order_count", "spend")
    }
    buyers, metrics = materialize_with_metrics(
        attach(rfm, "customer_id", shop.customers, "inner"),
        **{f"{name}_mean": F.avg(value) for name, value in log_features.items()},
        **{
            f"{name}_spread": F.stddev_pop(value)
            for name, value in log_features.items()
        },
    )
    scaled_features = [
        (value - metrics[f"{name}_mean"]) / metrics[f"{name}_spread"]
        for name, value in log_features.items()
        if metrics[f"{name}_spread"]
    ]
    if not scaled_features:
        return buyers.withColumn("segment", F.lit(0))
    features = buyers.withColumn("features", array_to_vector(F.array(*scaled_features)))
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(features).transform(features).drop("features")
