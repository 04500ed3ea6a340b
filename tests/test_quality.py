"""Test that each data quality check detects its injected violation and passes on valid data."""

from decimal import Decimal

import pytest

from galleria import model, open_snapshot, read_shop
from galleria.plans.quality import audits, constraints
from galleria.plans.quality.duplicates import (
    customer_identity_groups,
    double_submitted_orders,
)
from galleria.plans.quality.profiling import schema_report
from galleria.plans.quality.repairs import (
    clear_dangling_references,
    merge_duplicate_customers,
)
from tests.support import (
    assert_same_rows,
    read_rows_by_id,
    collect_dicts,
    make_records,
    stored,
    tenants,
    collect_sorted_tuples,
    utc,
    write_shop,
)
from tests.tiny_shop import build_tiny_tables

# Each case is (check, rows added to the tiny shop, expected violations).
VIOLATION_CASES = [
    (
        constraints.check_table_ids,
        {"labels": [{"id": 1}, {"id": None}]},
        [(model.LABELS, 4, 1, 1, False)],
    ),
    (
        constraints.check_unique_values,
        {"tenants": [tenants(4)[0] | {"slug": "s2"}]},
        [(model.TENANTS, "slug", "s2", 2, 2, 4)],
    ),
    (
        constraints.check_not_null,
        {"orders": [{"id": 9}]},
        [(model.ORDERS, "tenant_id", 6, 1, 9, False)],
    ),
    (
        constraints.check_foreign_keys,
        {
            "lookups": [{"id": 1, "kind": "size"}],
            "articles": [{"id": 9, "color_id": 1}],
        },
        [(model.ARTICLES, "color_id", 9, 1)],
    ),
    (
        constraints.check_domains,
        {"lookups": [{"id": 1, "gender": "Male", "size_uk": {"lower": 9, "upper": 4}}]},
        [(model.LOOKUPS, "gender", 1, "Male"), (model.LOOKUPS, "size_uk", 1, "[9,4)")],
    ),
    (
        audits.reconcile_order_totals,
        {"order_positions": [{"id": 9, "order_id": 4, "price": Decimal(-1)}]},
        [(4, 3, 40, 39, 2, "differs")],
    ),
    (
        audits.audit_discounts,
        {
            "articles": [
                {"id": 9, "original_price": Decimal(10), "discount_in_percent": 40}
            ]
        },
        [(9, 10, 40, None, 6, "no_reduced")],
    ),
    (
        audits.audit_address_links,
        {"orders": [{"id": 9, "customer_id": 5, "shipping_address_id": 7}]},
        [(model.ORDERS, 9, 5, 7, "other_holder", 5)],
    ),
]


def findings(result_df):
    return collect_sorted_tuples(
        result_df.filter("NOT passed") if "passed" in result_df.columns else result_df
    )


@pytest.mark.parametrize(
    "check, added, expected",
    VIOLATION_CASES,
    ids=[case[0].__name__ for case in VIOLATION_CASES],
)
def test_check_detects_injected_violation(
    spark, tiny_shop, tmp_path, check, added, expected
):
    tables = build_tiny_tables(migrated=True)
    tables |= {table: tables.get(table, []) + rows for table, rows in added.items()}
    assert findings(check(spark, write_shop(tmp_path, **tables))) == expected
    assert findings(check(spark, tiny_shop)) == []


def test_audit_detects_inconsistent_order_lines_after_migration(spark, tiny_shop):
    assert collect_sorted_tuples(audits.consistency_audit(spark, tiny_shop)) == [
        (7, 7, 3, 4, 0)
    ]
    assert audits.sampled_consistency_audit(spark, tiny_shop).count() == 7


def test_sampled_audit_classifies_each_order_line_correctly(spark, messy_shop):
    lines, orders, articles = (
        read_rows_by_id(messy_shop, table)
        for table in (model.POSITIONS, model.ORDERS, model.ARTICLES)
    )
    sample = collect_sorted_tuples(audits.sampled_consistency_audit(spark, messy_shop))
    assert len({row[0] for row in sample}) == len(sample) == 100
    for line_id, *tenant_ids, status in sample:
        parents = orders.get(lines[line_id]["order_id"]), articles.get(
            lines[line_id]["article_id"]
        )
        assert tenant_ids == [parent and parent["tenant_id"] for parent in parents]
        if None in tenant_ids:
            assert status == ("unmatched" if None in parents else "undecided")
        else:
            assert status == (
                "consistent" if tenant_ids[0] == tenant_ids[1] else "inconsistent"
            )


def test_only_identical_baskets_within_ten_minutes_are_double_submissions(
    spark, tmp_path
):
    basket = [(1, 1), (1, 1), (2, None)]
    orders = {
        1: (utc(2025, 1, 1, 0, 9), basket),
        2: (utc(2025, 1, 1, 0, 10), basket[1:]),
        3: (utc(2025, 1, 1, 0, 11), [(1, 1), (1, 1), (None, 2)]),
        4: (utc(2025, 1, 1, 0, 19), basket[::-1]),
        5: (utc(2025, 1, 1, 0, 19), basket),
        6: (utc(2025, 1, 1, 0, 29, 0, 1), basket),
    }
    lines = [
        (order_id, *line)
        for order_id, (_, order_lines) in orders.items()
        for line in order_lines
    ]
    folder = write_shop(
        tmp_path,
        orders=make_records(
            "id customer_id order_timestamp", *((n, 1, orders[n][0]) for n in orders)
        ),
        order_positions=make_records(
            "id order_id article_id amount",
            *((n, *line) for n, line in enumerate(lines)),
        ),
    )
    assert collect_sorted_tuples(double_submitted_orders(spark, folder)) == [
        (4, 1, 1, 600_000_000),
        (5, 1, 4, 0),
    ]


def test_duplicate_customers_are_matched_transitively_and_merged(
    spark, tmp_path, target
):
    # Synthetic customers. The first three match transitively; the fourth belongs to another tenant.
    folder = write_shop(
        tmp_path / "shop",
        customers=make_records(
            "id tenant_id last_name email",
            (1, 1, "Roe", "kim@mail.example"),
            (2, 1, "Doe", " KIM@mail.example"),
            (3, 1, "doe ", "none@x.invalid"),
            (4, 2, "Doe", "kim@mail.example"),
            (5, 1, "Poe", "none@x.invalid"),
        ),
        addresses=make_records(
            "id customer_id address1 zip", *((n, n, "Elm", "01") for n in range(2, 6))
        ),
        orders=make_records("id customer_id", (1, 3), (2, 3), (3, 4), (4, None)),
    )
    identity_groups = collect_sorted_tuples(
        customer_identity_groups(spark, folder), "customer_id person_id group_size"
    )
    assert identity_groups == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
    merged_df = merge_duplicate_customers(spark, folder, target)
    assert collect_sorted_tuples(merged_df) == [(2, 1, 1, 1, 0), (3, 1, 1, 1, 2)]
    shop = read_shop(spark, target)
    assert collect_sorted_tuples(shop.customers, "id") == [(1,), (4,), (5,)]
    assert collect_sorted_tuples(shop.addresses, "id customer_id") == [
        (2, 1),
        (3, 1),
        (4, 4),
        (5, 5),
    ]
    assert collect_sorted_tuples(shop.orders, "id customer_id") == [
        (1, 1),
        (2, 1),
        (3, 4),
        (4, None),
    ]


def test_clearing_dangling_references_preserves_other_values(spark, messy_shop, target):
    clear_dangling_references(spark, messy_shop, target)
    assert constraints.check_foreign_keys(spark, target).isEmpty()
    shop = read_shop(spark, target)
    rows_by_table = {
        table: {row["id"]: row for row in collect_dicts(shop[table])} for table in shop
    }
    for table, column, row_id, value in collect_sorted_tuples(
        open_snapshot(spark, target)["cleared_values"]
    ):
        assert rows_by_table[table][row_id][column] is None
        rows_by_table[table][row_id][column] = value
    for table in shop:
        assert_same_rows(rows_by_table[table].values(), stored(messy_shop, table))


def test_schema_report_lists_columns_and_relationships(spark, tiny_shop, target):
    schema_report(spark, tiny_shop, target)
    report = open_snapshot(spark, target)
    assert report["relationships"].count() == 16
    label_columns_df = report["columns"].filter(f"table_name = '{model.LABELS}'")
    assert collect_sorted_tuples(
        label_columns_df, "place column_name data_type nullable null_count"
    ) == [
        (1, "id", "bigint", False, 0),
        (2, "name", "string", True, 0),
        (3, "slug_name", "string", True, 2),
        (4, "icon", "binary", True, 2),
        (5, "tenant_id", "bigint", False, 0),
    ]
