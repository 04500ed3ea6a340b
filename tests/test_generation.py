"""Tests for the business rules, distributions and seed reproducibility of generated data."""

import calendar
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import pytest

from galleria import CheckFailed, model, open_snapshot, read_shop
from galleria.plans.generation import orders as order_generation
from galleria.plans.generation.catalog import build_catalog, derive_stock
from galleria.plans.generation.orders import build_orders
from galleria.plans.generation.shops import (
    build_sample_shop,
    sample_customers_per_tenant,
)
from tests.support import (
    assert_frequencies,
    read_rows_by_id,
    collect_dicts,
    empirical_distribution,
    stored,
    collect_sorted_tuples,
)

NUM_PRODUCTS = 4_000


def group_rows(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def column(rows, name):
    return [row[name] for row in rows]


def repartition_shop(spark, folder):
    shop = read_shop(spark, folder)
    tables = (
        model.LABELS,
        model.PRODUCTS,
        model.ARTICLES,
        model.CUSTOMERS,
        model.ORDERS,
    )
    return shop.replace({table: shop[table].repartition(3) for table in tables})


@pytest.fixture(scope="module")
def catalog(spark, small_shop, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("catalog"))
    return (
        collect_dicts(build_catalog(spark, small_shop, target, keys=NUM_PRODUCTS)),
        target,
    )


def test_product_attributes_are_sampled_from_lookups(catalog, small_shop):
    lookups = group_rows(stored(small_shop, model.LOOKUPS), "kind")
    products = [
        variants[0] for variants in group_rows(catalog[0], "product_id").values()
    ]
    assert sorted(column(products, "product_id")) == list(range(1, NUM_PRODUCTS + 1))
    assert_frequencies(
        column(products, "gender"), empirical_distribution(model.GENDERS)
    )
    assert_frequencies(
        column(products, "label_id"),
        empirical_distribution(read_rows_by_id(small_shop, model.LABELS)),
    )
    category_distribution = empirical_distribution(
        column(lookups["product_type"], "category")
    )
    assert_frequencies(column(products, "category"), category_distribution)
    assert {(row["product_name"], row["category"]) for row in products} <= {
        (f"{type_row['name']} {model_row['name']}", type_row["category"])
        for type_row, model_row in product(lookups["product_type"], lookups["model"])
    }


def test_prices_and_discounts(catalog):
    prices = {
        (
            row["product_id"],
            row["original_price"],
            row["discount_in_percent"],
            row["reduced_price"],
        )
        for row in catalog[0]
    }
    assert len(prices) == NUM_PRODUCTS
    assert_frequencies(
        (row[1] for row in prices), empirical_distribution(range(51, 152))
    )
    discount_distribution = empirical_distribution(
        [*(min(percent, 40) for percent in range(1, 51)), *[None] * 50]
    )
    assert_frequencies((row[2] for row in prices), discount_distribution)
    for _, price, percent, reduced_price in prices:
        assert reduced_price == (percent and price * (100 - percent) / 100)


def test_variants_cover_all_sampled_colors_and_gender_sizes(catalog, small_shop):
    lookups = group_rows(stored(small_shop, model.LOOKUPS), "kind")
    sizes_by_gender = group_rows(lookups["size"], "gender")
    color_sets = []
    for variants in group_rows(catalog[0], "product_id").values():
        color_sets.append(set(column(variants, "color_id")))
        expected_pairs = product(
            color_sets[-1], column(sizes_by_gender[variants[0]["gender"]], "id")
        )
        assert sorted((row["color_id"], row["size_id"]) for row in variants) == sorted(
            expected_pairs
        )
    assert_frequencies(
        map(len, color_sets), {1: 0.1, 2: 0.2, 3: 0.2, 4: 0.2, 5: 0.2, 6: 0.1}
    )
    colors = (color for color_set in color_sets for color in color_set)
    assert_frequencies(colors, empirical_distribution(column(lookups["color"], "id")))
    assert sorted(column(catalog[0], "article_id")) == list(
        range(1, len(catalog[0]) + 1)
    )
    assert_frequencies(
        column(catalog[0], "stock_count"), empirical_distribution(range(10))
    )


def test_written_catalog_is_complete(spark, catalog):
    shop = read_shop(spark, catalog[1])
    created = open_snapshot(spark, catalog[1]).started_at
    assert model.ORDERS not in shop
    assert set(
        collect_sorted_tuples(shop.products, "currently_active created updated")
    ) == {(True, created, None)}
    assert set(collect_sorted_tuples(shop.stock, "created updated")) == {
        (created, None)
    }
    assert set(
        collect_sorted_tuples(shop.articles, "currently_active tax_rate created")
    ) == {(True, 19, created)}
    product_names = dict(collect_sorted_tuples(shop.products, "id name"))
    for product_id, ean, description in collect_sorted_tuples(
        shop.articles, "product_id ean description"
    ):
        assert 1 <= int(ean) <= 10**8
        assert product_names[product_id] in description


@pytest.mark.parametrize("data_set", ["small_shop", "messy_shop"])
def test_orders_match_customers_and_totals_reconcile(spark, request, target, data_set):
    folder = request.getfixturevalue(data_set)
    customers, products, articles = (
        read_rows_by_id(folder, table)
        for table in (model.CUSTOMERS, model.PRODUCTS, model.ARTICLES)
    )
    article_ids_by_gender = defaultdict(set)
    for article in articles.values():
        if (
            gender := products.get(article["product_id"], {}).get("gender")
        ) is not None:
            article_ids_by_gender[gender].add(article["id"])

    orders = group_rows(
        collect_dicts(build_orders(spark, folder, target, keys=5_000)), "order_id"
    )
    basket_sizes, womens_articles = [], []
    for header, *other_lines in orders.values():
        customer = customers[header["customer_id"]]
        eligible_ids = article_ids_by_gender[customer["gender"]]
        lines = [
            line for line in (header, *other_lines) if line["article_id"] is not None
        ]
        basket = column(lines, "article_id")
        assert (
            len(eligible_ids.intersection(basket)) == len(basket) >= bool(eligible_ids)
        )
        for line in lines:
            article = articles[line["article_id"]]
            price_column = (
                "original_price"
                if article["reduced_price"] is None
                else "reduced_price"
            )
            assert (line["amount"], line["price"]) == (1, article[price_column])
        prices = [price for price in column(lines, "price") if price is not None]
        assert header["total"] == (sum(prices) if prices else None)
        assert header["shipping_cost"] == Decimal("3.90")
        assert header["shipping_address_id"] == customer["current_address_id"]
        basket_sizes += [len(basket)] * (len(eligible_ids) >= 5)
        womens_articles += basket * (customer["gender"] == "female")

    headers = [lines[0] for lines in orders.values()]
    assert len(headers) == 5_000
    assert_frequencies(basket_sizes, empirical_distribution(range(1, 6)))
    assert_frequencies(
        womens_articles, empirical_distribution(article_ids_by_gender["female"])
    )
    assert_frequencies(
        column(headers, "customer_id"), empirical_distribution(customers)
    )
    days_per_month = {
        month: calendar.monthrange(*month)[1]
        for month in product((2024, 2025), range(1, 13))
    }
    months = (
        (timestamp.year, timestamp.month)
        for timestamp in column(headers, "order_timestamp")
    )
    assert_frequencies(
        months, {month: count / 731 for month, count in days_per_month.items()}
    )
    position_ids = [
        row_id
        for (row_id,) in collect_sorted_tuples(read_shop(spark, target).positions, "id")
    ]
    assert position_ids == list(range(1, len(position_ids) + 1))


def test_build_orders_fails_when_totals_do_not_match_lines(
    spark, small_shop, monkeypatch
):
    original_roll_up = order_generation.roll_up
    monkeypatch.setattr(
        order_generation,
        "roll_up",
        lambda headers, lines: original_roll_up(headers, lines.filter("id > 5")),
    )
    with pytest.raises(CheckFailed, match="differing_totals"):
        build_orders(spark, small_shop)


def test_derive_stock_appends_one_row_per_article(spark, medium_shop, target):
    stock_ids, article_ids, stock_counts = zip(
        *collect_sorted_tuples(derive_stock(spark, medium_shop, target))
    )
    existing_stock = read_rows_by_id(medium_shop, model.STOCK)
    assert stock_ids == tuple(
        range(max(existing_stock) + 1, max(existing_stock) + 1 + len(stock_ids))
    )
    assert sorted(article_ids) == sorted(read_rows_by_id(medium_shop, model.ARTICLES))
    assert_frequencies(stock_counts, empirical_distribution(range(10)))
    snapshot = open_snapshot(spark, target)
    stock = {row["id"]: row for row in collect_dicts(snapshot[model.STOCK])}
    new_rows = [stock.pop(row_id) for row_id in stock_ids]
    assert {(row["created"], row["updated"]) for row in new_rows} == {
        (snapshot.started_at, None)
    }
    assert stock == existing_stock


def test_customer_sample_includes_all_child_rows(spark, messy_shop, target):
    sampled = collect_dicts(sample_customers_per_tenant(spark, messy_shop, target))
    customer_counts = Counter(column(stored(messy_shop, model.CUSTOMERS), "tenant_id"))
    assert Counter(column(sampled, "tenant_id")) == {
        key: -(-n // 10) for key, n in customer_counts.items()
    }
    addresses = group_rows(stored(messy_shop, model.ADDRESSES), "customer_id")
    orders = group_rows(stored(messy_shop, model.ORDERS), "customer_id")
    lines = group_rows(stored(messy_shop, model.POSITIONS), "order_id")
    for row in sampled:
        customer_orders = orders[row["customer_id"]]
        assert row["address_rows"] == len(addresses[row["customer_id"]])
        assert row["order_rows"] == len(customer_orders)
        assert row["position_rows"] == sum(
            len(lines[order["id"]]) for order in customer_orders
        )
    assert read_shop(spark, target).positions.count() == sum(
        column(sampled, "position_rows")
    )


@pytest.mark.parametrize(
    "job", [build_catalog, build_orders, derive_stock, sample_customers_per_tenant]
)
def test_seeded_output_is_independent_of_partitioning(spark, messy_shop, request, job):
    expected = collect_sorted_tuples(job(spark, messy_shop, seed=5))
    request.getfixturevalue("like_a_cluster")
    assert (
        collect_sorted_tuples(job(spark, repartition_shop(spark, messy_shop), seed=5))
        == expected
    )


def test_builds_sample_shop_from_seed_scripts(spark, small_shop, target):
    summary = {
        table: counts
        for table, *counts in collect_sorted_tuples(
            build_sample_shop(spark, small_shop, target)
        )
    }
    shop = read_shop(spark, target)
    customer_count = summary[model.CUSTOMERS][0]
    valid_address_ids = {(None,), *collect_sorted_tuples(shop.addresses, "id")}
    customer_addresses = collect_sorted_tuples(shop.customers, "id current_address_id")
    dangling_customers = {
        (customer,)
        for customer, address in customer_addresses
        if (address,) not in valid_address_ids
    }
    dangling_order_count = sum(
        buyer in dangling_customers
        for buyer in collect_sorted_tuples(shop.orders, "customer_id")
    )
    assert summary[model.PRODUCTS] == [customer_count, 0]
    assert summary[model.ORDERS] == [2 * customer_count, dangling_order_count]
    assert summary[model.STOCK] == summary[model.ARTICLES]
    assert summary[model.ARTICLES][1] == summary[model.POSITIONS][1] == 0
    assert set(shop) == {model.LOOKUPS, *model.PROTECTED_TABLES}
