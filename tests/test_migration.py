"""Tests for migrating a single-tenant shop to multiple tenants."""

import random
from collections import Counter

from galleria import model, open_snapshot, read_shop
from galleria.plans.migration.migrate import (
    deal_customers_round_robin,
    migrate_to_tenants,
    spread_labels_randomly,
)
from galleria.plans.migration.planning import balanced_tenant_split
from galleria.plans.migration.untangling import copy_shared_goods
from galleria.plans.quality.audits import consistency_audit
from galleria.plans.quality.constraints import check_foreign_keys
from galleria.plans.reports.tenants import product_catalog
from galleria.plans.tenancy.isolation import cross_tenant_references
from tests.support import (
    assert_frequencies,
    assert_same_rows,
    collect_dicts,
    empirical_distribution,
    make_records,
    stored,
    tenants,
    collect_sorted_tuples,
    write_shop,
)
from tests.tiny_shop import build_tiny_tables


def test_tiny_shop_migration_matches_expected_rows(spark, tiny_shop, tmp_path, target):
    migrate_to_tenants(
        spark,
        write_shop(tmp_path / "shop", **build_tiny_tables(migrated=False)),
        target,
    )
    shop = read_shop(spark, target)
    for table in model.TENANT_COLUMN_TABLES:
        assert_same_rows(collect_dicts(shop[table]), stored(tiny_shop, table))
    mismatches = collect_sorted_tuples(
        open_snapshot(spark, target)["mismatched_positions"], "order_id article_id"
    )
    assert mismatches == [(2, 200), (3, 200), (3, 350), (4, 400)]


def test_migration_creates_three_tenants_when_none_exist(spark, tiny_shop, target):
    shop = read_shop(spark, tiny_shop).only(model.PROTECTED_TABLES)
    single_tenant_shop = shop.replace(
        {name: shop[name].drop("tenant_id") for name in shop}
    )
    migrate_to_tenants(spark, single_tenant_shop, target, move_customers=False)
    migrated = read_shop(spark, target)
    assert collect_sorted_tuples(migrated.tenants, "id") == [(1,), (2,), (3,)]
    assert collect_sorted_tuples(migrated.customers, "id tenant_id") == [
        (5, 1),
        (7, 2),
        (8, 3),
        (12, 1),
        (13, 2),
    ]
    assert len(set(collect_sorted_tuples(migrated.labels, "tenant_id"))) == 1


def test_migration_is_lossless_and_idempotent(spark, messy_shop, target, stopping_at):
    with stopping_at("/shop_orders.json"):
        migrate_to_tenants(spark, messy_shop, target)
    assignments = collect_sorted_tuples(
        migrate_to_tenants(spark, messy_shop, target).dropna()
    )
    first_snapshot = open_snapshot(spark, target)
    for table in model.TENANT_COLUMN_TABLES:
        row_counts = (
            first_snapshot.figures(name)["rows"]
            for name in (table, f"quarantine_{table}")
        )
        assert sum(row_counts) == len(stored(messy_shop, table))
    assert first_snapshot.figures("quarantine_shop_orders")["rows"] > 0
    violations_before, violations_after = (
        collect_sorted_tuples(check_foreign_keys(spark, shop))
        for shop in (messy_shop, target)
    )
    assert (
        collect_sorted_tuples(first_snapshot["dangling_references"]) == violations_after
    )
    new_orphans = [
        row
        for row in violations_after
        if row not in violations_before and row[1] != "tenant_id"
    ]
    assert collect_sorted_tuples(first_snapshot["orphaned_rows"]) == new_orphans != []
    assert (
        collect_sorted_tuples(migrate_to_tenants(spark, target, target, seed=7))
        == assignments
    )
    assert_same_rows(
        collect_dicts(read_shop(spark, target).labels),
        collect_dicts(first_snapshot[model.LABELS]),
    )


def test_round_robin_assignment_handles_non_contiguous_tenant_ids(
    spark, tmp_path, target
):
    tables = build_tiny_tables(migrated=False) | {"tenants": tenants(9, 2, 5)}
    deal_customers_round_robin(spark, write_shop(tmp_path / "shop", **tables), target)
    shop = read_shop(spark, target)
    assert collect_sorted_tuples(shop.customers, "id tenant_id") == [
        (5, 2),
        (7, 5),
        (8, 9),
        (12, 2),
        (13, 5),
    ]
    assert collect_sorted_tuples(shop.orders, "id tenant_id") == [
        (1, 2),
        (2, 5),
        (3, 5),
        (4, 9),
        (5, 2),
    ]


def test_random_label_assignment_is_uniform_and_deterministic(spark, tmp_path):
    labels = make_records(
        "id tenant_id", (-1, 99), *((n, None) for n in range(0, 9_000, 3))
    )
    shop = read_shop(
        spark, write_shop(tmp_path, tenants=tenants(2, 5, 9), labels=labels)
    )
    preassigned, *newly_assigned = assignments = collect_sorted_tuples(
        spread_labels_randomly(spark, shop)
    )
    assert preassigned == (-1, 99, False)
    assert_frequencies(
        (row[1:] for row in newly_assigned),
        empirical_distribution((tenant, True) for tenant in (2, 5, 9)),
    )
    repartitioned_shop = shop.replace({model.LABELS: shop.labels.repartition(5)})
    assert (
        collect_sorted_tuples(spread_labels_randomly(spark, repartitioned_shop))
        == assignments
    )


def test_balanced_split_recovers_synthetic_clusters(spark, tmp_path):
    rng = random.Random(2)
    lines = [
        (
            customer,
            rng.randrange(30) if rng.random() < 0.05 else customer // 40 * 10 + offset,
        )
        for customer in range(120)
        for offset in rng.sample(range(10), 6)
    ]
    folder = write_shop(
        tmp_path,
        tenants=tenants(2, 5, 9),
        customers=make_records(
            "id tenant_id", *((n, None) for n in range(122)), (500, 2)
        ),
        products=make_records("id", *((n,) for n in range(30))),
        articles=make_records("id product_id", *((n, n) for n in range(30))),
        orders=make_records("id customer_id", *((n, n) for n in range(120))),
        order_positions=make_records(
            "id order_id article_id", *((n, *x) for n, x in enumerate(lines))
        ),
    )
    nodes = collect_dicts(balanced_tenant_split(spark, folder))
    tenant_by_node = {
        (node["node_type"], node["node_id"]): node["tenant_id"] for node in nodes
    }
    node_counts = Counter((node["node_type"], node["tenant_id"]) for node in nodes)
    assert sorted(node_counts.values()) == [10, 10, 10, 40, 41, 41]
    cross_tenant_count = sum(
        tenant_by_node["customer", buyer] != tenant_by_node["product", item]
        for buyer, item in lines
    )
    assert cross_tenant_count < 0.1 * len(lines)
    assert sum(node["crossing_lines"] for node in nodes) == 2 * cross_tenant_count


def test_copy_shared_goods_removes_cross_tenant_references(spark, tiny_shop, target):
    copy_shared_goods(spark, tiny_shop, target)
    assert collect_sorted_tuples(consistency_audit(spark, target)) == [(7, 7, 7, 0, 0)]
    assert cross_tenant_references(spark, target).isEmpty()
    assert (2, "Second") in collect_sorted_tuples(
        product_catalog(spark, target), "tenant_id label_name"
    )
    copied_articles_df = read_shop(spark, target).articles.filter("id > 400")
    assert collect_sorted_tuples(
        copied_articles_df, "tenant_id original_price currently_active"
    ) == [
        (1, 20, False),
        (1, 35, False),
        (3, 40, False),
    ]
    assert copy_shared_goods(spark, target, target).isEmpty()
