"""Test sales reports on synthetic orders."""

import re
from decimal import Decimal

from galleria.plans.reports import sales
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    make_records,
    get_reference_sql,
    write_shop,
)


def test_rollup_shuffle_partitions_scale_with_order_line_count(
    spark, monkeypatch, tmp_path
):
    category_gender_pairs = [
        (category, gender)
        for category in ("Apparel", None)
        for gender in ("male", None)
    ]
    products = [(n, 1 + n // 4, *category_gender_pairs[n % 4]) for n in range(8)]
    lines = [(n, n % 29 if n % 3 else 0, n % 8, 1, Decimal(n)) for n in range(1_000)]
    folder = write_shop(
        tmp_path,
        products=make_records("id tenant_id category gender", *products),
        articles=make_records("id product_id", *((n, n) for n in range(8))),
        orders=make_records("id tenant_id", *((n, 1 + n % 2) for n in range(27))),
        order_positions=make_records("id order_id article_id amount price", *lines),
    )
    monkeypatch.setattr(sales, "LINES_PER_TASK", 20, raising=False)
    rollup_df = sales.category_sales_rollup(spark, folder)
    partition_counts = re.findall(
        r"hashpartitioning\(order_id#.*?, (\d+)\)", get_physical_plan(rollup_df)
    )
    assert min(map(int, partition_counts)) >= len(lines) / 20
    assert_matches_sql(
        rollup_df, folder, get_reference_sql(sales.category_sales_rollup)
    )
