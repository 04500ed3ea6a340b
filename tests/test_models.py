"""Evaluate each model on held-out data against a simple baseline."""

import re
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from galleria import model, read_shop
from galleria.functions.dates import timestamp_literal
from galleria.plans.models.categories import predict_product_category
from galleria.plans.models.customers import predict_repeat_purchase, segment_customers
from galleria.plans.models.demand import forecast_tenant_orders
from galleria.plans.models.recommendations import recommend_products
from tests.support import (
    read_rows_by_id,
    get_physical_plan,
    run_sql,
    stored,
    collect_sorted_tuples,
    utc,
)

CUTOFF = utc(2025, 10, 1)

PURCHASES_SQL = """
SELECT c.tenant_id, c.id AS customer_id, p.id AS product_id, min(order_timestamp) AS first_bought
FROM shop_order_positions l
JOIN shop_orders o ON o.id = l.order_id AND order_timestamp IS NOT NULL
JOIN shop_customers c ON c.id = o.customer_id
JOIN shop_articles a ON a.id = l.article_id
JOIN shop_products p ON p.id = a.product_id AND p.tenant_id = c.tenant_id
GROUP BY ALL
"""


def purchase_history(folder, cutoff=CUTOFF):
    """Return each past buyer's unpurchased products, by popularity, and post-cutoff purchases."""
    past_purchases = defaultdict(set)
    future_purchases = defaultdict(set)
    buyer_counts = Counter()
    for row in run_sql(folder, PURCHASES_SQL).to_pylist():
        is_past = row["first_bought"] < cutoff
        (past_purchases if is_past else future_purchases)[row["customer_id"]].add(
            row["product_id"]
        )
        buyer_counts[row["product_id"]] += is_past
    customers = read_rows_by_id(folder, model.CUSTOMERS)
    catalogs = defaultdict(list)
    for row in sorted(
        stored(folder, model.PRODUCTS), key=lambda p: (-buyer_counts[p["id"]], p["id"])
    ):
        catalogs[row["tenant_id"]].append(row["id"])
    candidates = {
        buyer: [
            item
            for item in catalogs[customers[buyer]["tenant_id"]]
            if item not in purchased
        ]
        for buyer, purchased in past_purchases.items()
    }
    return candidates, future_purchases


def collect_validated_offers(spark, folder, candidates, cutoff=CUTOFF):
    offers = defaultdict(list)
    for buyer, *offer in collect_sorted_tuples(
        recommend_products(spark, folder, cutoff.date())
    ):
        offers[buyer].append(offer)
    assert offers.keys() == {buyer for buyer in candidates if candidates[buyer]}
    for buyer, buyer_offers in offers.items():
        ranks, products, scores = zip(*buyer_offers)
        assert ranks == tuple(range(1, min(5, len(candidates[buyer])) + 1))
        assert len(set(products).intersection(candidates[buyer])) == len(products)
        assert list(scores) == sorted(scores, reverse=True)
    return {
        buyer: [product for _, product, _ in buyer_offers]
        for buyer, buyer_offers in offers.items()
    }


def test_recommends_up_to_five_unpurchased_products_from_own_tenant(spark, messy_shop):
    assert collect_validated_offers(spark, messy_shop, purchase_history(messy_shop)[0])


def test_recommendations_do_not_broadcast_customers_products_or_ranks(
    spark, messy_shop, written_plans
):
    offers_df = recommend_products(spark, messy_shop)
    plans = "".join([*written_plans, get_physical_plan(offers_df)])
    join_keys = " ".join(re.findall(r"BroadcastHashJoin \[(.*?)\]", plans))
    assert set(re.findall(r"(\w+)#", join_keys)) == {
        "graph",
        "tenant_id",
        "gender",
        "community",
    }


# The model's hyperparameters were tuned on the first cutoff only.
@pytest.mark.parametrize("cutoff, margin", [(CUTOFF, 1.1), (utc(2025, 7, 1), 1.0)])
def test_recommendations_beat_popularity_baseline(spark, medium_shop, cutoff, margin):
    candidates, future_purchases = purchase_history(medium_shop, cutoff)

    def count_hits(offers):
        return sum(
            not future_purchases[buyer].isdisjoint(products[:5])
            for buyer, products in offers.items()
        )

    assert count_hits(
        collect_validated_offers(spark, medium_shop, candidates, cutoff)
    ) > margin * count_hits(candidates)


def test_category_accuracy_is_comparable_to_first_word_baseline(spark, medium_shop):
    named_products = [
        row for row in stored(medium_shop, model.PRODUCTS) if row["name"] is not None
    ]
    counts_by_word = defaultdict(Counter)
    held_out = []
    for row in (row for row in named_products if row["category"] in model.CATEGORIES):
        word = row["name"].lower().split(" ")[0]
        if row["created"] and row["created"] < utc(2023, 10, 1):
            counts_by_word[word][row["category"]] += 1
        else:
            held_out.append((row["id"], word, row["category"]))
    total_counts = sum(counts_by_word.values(), Counter())
    baseline_correct = sum(
        (counts_by_word[word] or total_counts).most_common(1)[0][0] == c
        for _, word, c in held_out
    )

    result = collect_sorted_tuples(predict_product_category(spark, medium_shop))
    predicted = {row_id: category for row_id, _, category, _ in result}
    assert len(result) == len(named_products)
    assert all(0 <= confidence <= 1 for *_, confidence in result)
    model_correct = sum(
        predicted[row_id] == category for row_id, _, category in held_out
    )
    assert model_correct >= baseline_correct - 0.02 * len(held_out)


def test_category_prediction_is_case_insensitive(spark, messy_shop):
    shop = read_shop(spark, messy_shop)
    uppercase_shop = shop.replace(
        {model.PRODUCTS: shop.products.withColumn("name", F.upper("name"))}
    )
    original_predictions, uppercase_predictions = (
        collect_sorted_tuples(
            predict_product_category(spark, source, CUTOFF),
            "product_id predicted_category",
        )
        for source in (shop, uppercase_shop)
    )
    assert original_predictions == uppercase_predictions
    assert {category for _, category in original_predictions} <= set(model.CATEGORIES)


def area_under_curve(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (len(labels) - num_positives))


def test_repeat_purchase_auc_is_at_least_recency_baseline(spark, medium_shop):
    orders = pd.DataFrame(stored(medium_shop, model.ORDERS))
    last_order_times = (
        orders[orders.order_timestamp < CUTOFF]
        .groupby("customer_id")
        .order_timestamp.max()
    )
    buyers = predict_repeat_purchase(spark, medium_shop).toArrow().to_pandas()
    recency_auc = area_under_curve(
        buyers.customer_id.map(last_order_times), buyers.bought_again
    )
    assert area_under_curve(buyers.probability, buyers.bought_again) >= recency_auc
    assert buyers.probability.mean() == pytest.approx(
        buyers.bought_again.mean(), abs=0.06
    )


def test_segments_have_low_within_cluster_variance(spark, medium_shop):
    buyers = segment_customers(spark, medium_shop).toArrow().to_pandas()
    log_features = np.log1p(
        buyers[["recency_days", "order_count", "spend"]].astype(float).to_numpy()
    )
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    segments = buyers.segment.to_numpy()
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == segments).mean() >= 0.97
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


def test_forecast_beats_seasonal_naive_baseline(spark, medium_shop):
    orders = (
        row for row in stored(medium_shop, model.ORDERS) if row["order_timestamp"]
    )
    order_counts = Counter(
        (row["tenant_id"], row["order_timestamp"].date()) for row in orders
    )
    forecasts = collect_sorted_tuples(forecast_tenant_orders(spark, medium_shop))
    assert len(forecasts) == 28 * len(stored(medium_shop, model.TENANTS))
    model_error = naive_error = 0
    for tenant, day, actual, forecast in forecasts:
        assert actual == order_counts[tenant, day]
        assert forecast >= 0
        baseline_day = day - timedelta(weeks=(day - CUTOFF.date()).days // 7 + 1)
        model_error += abs(forecast - actual)
        naive_error += abs(order_counts[tenant, baseline_day] - actual)
    assert model_error < naive_error


def test_forecast_tracks_level_shift_for_high_volume_tenant(spark, tiny_shop):
    # Exactly 1,000 orders a day at first, and 1,500 a day in the last 20 weeks.
    orders_df = spark.range(-201, 0).selectExpr(
        f"timestamp_seconds({int(CUTOFF.timestamp())} + id * 86400) AS order_timestamp",
        "explode(array_repeat(1L, if(id < -140, 1000, 1500))) AS tenant_id",
    )
    shop = read_shop(spark, tiny_shop).replace({model.ORDERS: orders_df})
    forecasts = collect_sorted_tuples(
        forecast_tenant_orders(spark, shop), "tenant_id forecast_orders"
    )
    assert [orders for _, orders in forecasts] == pytest.approx(
        [1_500] * 28 + [0] * 56, rel=0.005
    )


@pytest.mark.parametrize(
    "job, columns",
    [
        (forecast_tenant_orders, "tenant_id order_date forecast_orders"),
        (predict_repeat_purchase, "customer_id probability"),
        (recommend_products, "customer_id place product_id score"),
    ],
)
def test_no_data_leakage_from_orders_after_cutoff(spark, small_shop, job, columns):
    shop = read_shop(spark, small_shop)
    is_past = F.col("order_timestamp") < timestamp_literal(CUTOFF)
    pre_cutoff_shop = shop.replace({model.ORDERS: shop.orders.where(is_past)})
    full_rows, pre_cutoff_rows = (
        collect_sorted_tuples(job(spark, source), columns)
        for source in (shop, pre_cutoff_shop)
    )
    assert [row[:-1] for row in full_rows] == [row[:-1] for row in pre_cutoff_rows]
    assert [row[-1] for row in full_rows] == pytest.approx(
        [row[-1] for row in pre_cutoff_rows]
    )
