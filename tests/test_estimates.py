"""Tests that compare approximate aggregations with exact results."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest

from galleria import Shop, model
from galleria.plans.quality.profiling import (
    HOT_KEY_COLUMNS,
    approx_column_cardinalities,
    approx_hot_keys,
)
from galleria.plans.reports.estimates import (
    approx_distinct_buyers,
    approx_order_value_quantiles,
    approx_tenant_overlap,
)
from tests.support import read_rows_by_id, stored, collect_sorted_tuples


@pytest.fixture(params=["messy_shop", "medium_shop"])
def folder(request):
    return request.getfixturevalue(request.param)


def non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def test_column_cardinalities(spark, folder):
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_tuples(approx_column_cardinalities(spark, folder))
    }
    for table in model.PROTECTED_TABLES:
        rows = stored(folder, table)
        for column in model.COLUMNS[table]:
            values, (non_null_count, approx_distinct) = non_null_values(
                rows, column
            ), estimates.pop((table, column))
            assert approx_distinct <= non_null_count == len(values)
            assert approx_distinct == pytest.approx(len(set(values)), rel=0.03)
    assert not estimates


def test_distinct_buyers(spark, folder):
    buyers_by_group = defaultdict(list)
    for order in stored(folder, model.ORDERS):
        tenant_id = order["tenant_id"]
        buyer_id = order["customer_id"]
        timestamp = order["order_timestamp"]
        if None not in (tenant_id, buyer_id, timestamp):
            for group_key in (
                (tenant_id, timestamp.date().replace(day=1)),
                (tenant_id, None),
                (None, None),
            ):
                buyers_by_group[group_key].append(buyer_id)
    for tenant_id, month, order_count, estimate in collect_sorted_tuples(
        approx_distinct_buyers(spark, folder)
    ):
        buyer_ids = buyers_by_group.pop((tenant_id, month))
        assert estimate <= order_count == len(buyer_ids)
        assert estimate == pytest.approx(len(set(buyer_ids)), rel=0.03)
    assert not buyers_by_group


def test_order_value_quantiles(spark, folder):
    totals = defaultdict(list)
    for order in stored(folder, model.ORDERS):
        if order["total"] is not None:
            totals[order["tenant_id"]].append(order["total"])
    quantiles = collect_sorted_tuples(approx_order_value_quantiles(spark, folder))
    assert len(quantiles) == 5 * len(totals)
    for tenant_id, percentile, count, value in quantiles:
        assert count == len(totals[tenant_id])
        ranks = [
            n for n, total in enumerate(sorted(totals[tenant_id]), 1) if total == value
        ]
        assert (
            min(abs(rank - count * percentile / 100) for rank in ranks)
            <= 0.001 * count + 1
        )


def assert_hot_keys(reported, values):
    counts = Counter(values)
    assert {key for key, *_ in reported} >= {
        k for k in counts if counts[k] >= len(values) / 100
    }
    for key, non_null_count, estimate in reported:
        assert non_null_count == len(values)
        assert counts[key] >= non_null_count / 200 >= abs(estimate - counts[key])


def test_hot_keys(spark, folder):
    hot_keys = collect_sorted_tuples(approx_hot_keys(spark, folder))
    for table, column in HOT_KEY_COLUMNS:
        reported = [row[2:] for row in hot_keys if row[:2] == (table, column)]
        assert_hot_keys(reported, non_null_values(stored(folder, table), column))


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """CASE WHEN id % 100 = 0 THEN -1 WHEN id % 220 = 1 THEN -2
                  WHEN id % 3 = 2 THEN -3 ELSE id END"""
    orders_df = spark.range(0, 300_000, 1, 5).selectExpr(f"{key_expr} AS customer_id")
    shop = Shop(spark, {model.ORDERS: orders_df})
    hot_keys = collect_sorted_tuples(
        approx_hot_keys(spark, shop, [(model.ORDERS, "customer_id")])
    )
    assert_hot_keys(
        [row[2:] for row in hot_keys], orders_df.toArrow()["customer_id"].to_pylist()
    )


def test_tenant_overlap(spark, folder):
    tenant_emails = defaultdict(set)
    for customer in stored(folder, model.CUSTOMERS):
        email = (customer["email"] or "").strip(" ").lower()
        if email and not email.endswith(".invalid"):
            tenant_emails[customer["tenant_id"]].add(email)
    assert collect_sorted_tuples(approx_tenant_overlap(spark, folder)) == [
        (
            a,
            b,
            len(tenant_emails[a]),
            len(tenant_emails[b]),
            len(tenant_emails[a] & tenant_emails[b]),
        )
        for a, b in combinations(sorted(read_rows_by_id(folder, model.TENANTS)), 2)
    ]
