"""Test how writes under the tenant policy affect published tables. All personal data is synthetic."""

from decimal import Decimal

import pytest

from galleria import CheckFailed, model, open_snapshot, read_shop, scope_shop
from galleria.operators.frames import literal_dataframe
from galleria.plans.dumps.onboarding import onboard_dump_as_tenant
from galleria.plans.dumps.seeds import append_labels_with_ids
from galleria.plans.generation.catalog import derive_stock
from galleria.plans.quality.audits import reconcile_order_totals
from galleria.plans.tenancy.admission import add_tenants
from galleria.plans.tenancy.export import export_tenant_folders
from galleria.plans.writes.catalog import merge_stock_writes, tenant_bulk_discount
from galleria.plans.writes.checkout import place_basket_orders
from galleria.plans.writes.customers import (
    tenant_delete_customers,
    tenant_insert_customers,
    tenant_update_customers,
)
from galleria.plans.writes.statements import tenant_delete, tenant_insert, tenant_update
from galleria.sources.snapshot import find_snapshot
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_file_mtimes,
    stored,
    collect_sorted_tuples,
    utc,
    write_shop,
)
from tests.tiny_shop import build_tiny_tables


def make_request(write_id, day, session_tenant_id, entity, op, **fields):
    metadata = {
        "write_id": write_id,
        "issued_at": utc(2026, 1, day),
        "session_tenant_id": session_tenant_id,
    }
    return {**metadata, "entity": entity, "op": op, **fields}


def make_checkout_request(write_id, day, session_tenant_id, basket_ref, **fields):
    fields |= {"basket_ref": basket_ref, "customer_id": 7}
    return make_request(write_id, day, session_tenant_id, "basket", "insert", **fields)


REQUESTS = [
    make_request(1, 1, 1, "customer", "insert", tenant_id=1, first_name="New"),
    make_request(2, 1, 1, "customer", "insert", tenant_id=2),
    make_request(3, 1, None, "customer", "insert", tenant_id=1),
    make_request(4, 1, 8, "customer", "insert", tenant_id=8),
    make_request(5, 3, 1, "customer", "update", customer_id=5, first_name="Last"),
    make_request(
        6, 2, 1, "customer", "update", customer_id=5, first_name="Late", email=""
    ),
    make_request(
        7, 4, 1, "customer", "update", customer_id=5, first_name="Gift", tenant_id=2
    ),
    make_request(8, 4, 2, "customer", "update", customer_id=5, first_name="Thief"),
    make_request(9, 5, 2, "customer", "delete", customer_id=20),
    make_request(10, 4, 2, "customer", "delete", customer_id=20),
    make_request(11, 4, 2, "customer", "delete", customer_id=13),
    make_request(12, 2, 1, "stock", "upsert", article_id=100, quantity=7),
    make_request(13, 1, 1, "stock", "delete", article_id=100),
    make_request(14, 1, 1, "stock", "delete", article_id=101),
    make_request(15, 1, 1, "stock", "delete", article_id=200),
    make_request(16, 1, 3, "stock", "upsert", article_id=351, quantity=2),
    make_checkout_request(17, 1, 1, "a", article_id=100),
    make_checkout_request(18, 2, 1, "a", article_id=200, quantity=2),
    make_checkout_request(19, 1, 1, "b", article_id=100),
    make_checkout_request(20, 1, 1, "b", article_id=999),
    make_checkout_request(21, 1, 2, "c", article_id=100),
]


@pytest.fixture(scope="module")
def busy_shop(tmp_path_factory):
    """The tiny shop with two extra unreferenced rows and every request delivered twice."""
    tables = build_tiny_tables(migrated=True)
    tables["customers"].append({"id": 20, "tenant_id": 2})
    tables["articles"].append({"id": 351, "product_id": 35})
    return write_shop(tmp_path_factory.mktemp("busy"), **tables, writes=REQUESTS * 2)


def collect_refused_requests(spark, target):
    return collect_sorted_tuples(
        open_snapshot(spark, target)["refused_requests"], "write_id outcome"
    )


def test_customer_is_inserted_exactly_once_after_interruption(
    spark, busy_shop, target, stopping_at
):
    with stopping_at("shop_customers.json"):
        tenant_insert_customers(spark, busy_shop, target)
    tenant_insert_customers(spark, busy_shop, target)
    new_customer = {
        "id": 21,
        "first_name": "New",
        "created": utc(2026, 1, 1),
        "tenant_id": 1,
    }
    new_customer = dict.fromkeys(model.COLUMNS[model.CUSTOMERS]) | new_customer
    customers = collect_dicts(read_shop(spark, target).customers)
    assert_same_rows(customers, [*stored(busy_shop, model.CUSTOMERS), new_customer])
    assert collect_refused_requests(spark, target) == [
        (2, "policy"),
        (3, "no_session"),
        (4, "unknown_tenant"),
    ]


def test_updates_apply_in_issued_at_order(spark, busy_shop, target):
    tenant_update_customers(spark, busy_shop, target)
    updated_df = read_shop(spark, target).customers.filter("updated IS NOT NULL")
    assert collect_sorted_tuples(
        updated_df, "id first_name last_name email tenant_id updated"
    ) == [(5, "Last", "No. 5", "", 1, utc(2026, 1, 3))]
    assert collect_refused_requests(spark, target) == [
        (7, "policy"),
        (8, "not_visible"),
    ]


def test_customer_is_deleted_once_and_only_if_unreferenced(spark, busy_shop, target):
    tenant_delete_customers(spark, busy_shop, target)
    assert collect_sorted_tuples(read_shop(spark, target).customers, "id") == [
        (5,),
        (7,),
        (8,),
        (12,),
        (13,),
    ]
    assert collect_refused_requests(spark, target) == [
        (9, "not_visible"),
        (11, "blocked"),
    ]


def test_stock_merge_is_idempotent(spark, busy_shop, target):
    merge_stock_writes(spark, busy_shop, target)
    merged_shop = read_shop(spark, target)
    assert collect_sorted_tuples(merged_shop.stock, "id article_id stock_count") == [
        (100, 100, 7),
        (200, 200, 5),
        (350, 350, 5),
        (400, 400, 5),
        (401, 351, 2),
    ]
    assert collect_refused_requests(spark, target) == [(15, "not_visible")]
    rerun_source = merged_shop.replace(
        {model.WRITES: f"{busy_shop}/{model.WRITES}.parquet"}
    )
    merge_stock_writes(spark, rerun_source, target)
    assert_same_rows(
        collect_dicts(read_shop(spark, target).stock), collect_dicts(merged_shop.stock)
    )


def test_orders_and_positions_are_published_atomically_and_exactly_once(
    spark, busy_shop, target, stopping_at
):
    with stopping_at("shop_order_positions.json"):
        place_basket_orders(spark, busy_shop, target)
    assert find_snapshot(spark, target) is None
    place_basket_orders(spark, busy_shop, target)
    shop = read_shop(spark, target)
    columns = "id customer_id order_timestamp total shipping_cost tenant_id"
    assert collect_sorted_tuples(shop.orders.filter("id > 5"), columns) == [
        (6, 7, utc(2026, 1, 2), 50, Decimal("3.90"), 1)
    ]
    order_lines = collect_sorted_tuples(
        shop.positions.filter("id > 7"), "id order_id article_id amount price"
    )
    assert order_lines == [(8, 6, 100, 1, 10), (9, 6, 200, 2, 40)]
    assert reconcile_order_totals(spark, shop).isEmpty()
    refused_baskets = collect_sorted_tuples(
        open_snapshot(spark, target)["refused_baskets"], "basket_ref reason"
    )
    assert refused_baskets == [("b", "missing_article"), ("c", "customer_not_visible")]


def test_insert_requests_are_not_reprocessed_in_later_runs(spark, busy_shop, target):
    writes_override = {model.WRITES: f"{busy_shop}/{model.WRITES}.parquet"}
    tenant_insert_customers(spark, busy_shop, target)
    processed_counts = [
        job(spark, read_shop(spark, target).replace(writes_override), target).count()
        for job in (place_basket_orders, tenant_insert_customers, place_basket_orders)
    ]
    assert processed_counts == [2, 0, 0]
    shop = read_shop(spark, target)
    assert (shop.customers.count(), shop.orders.count()) == (7, 6)


def test_bulk_discount_is_idempotent(spark, tiny_shop, target):
    first_run_prices = collect_sorted_tuples(
        tenant_bulk_discount(spark, tiny_shop, target), "id reduced_price"
    )
    assert first_run_prices == [(100, 6), (101, 6), (200, None), (350, None), (400, 24)]
    assert open_snapshot(spark, target).figures("hits")["rows"] == 3
    assert (
        collect_sorted_tuples(
            tenant_bulk_discount(spark, target, target), "id reduced_price"
        )
        == first_run_prices
    )


def test_insert_update_and_delete_apply_cumulatively(spark, tiny_shop, target):
    new_stock_df = literal_dataframe(
        spark, [(100, 1), (400, 2)], "article_id bigint, stock_count int"
    )
    inserted_df = tenant_insert(spark, tiny_shop, model.STOCK, new_stock_df, 1, target)
    started_at = open_snapshot(spark, target).started_at
    assert collect_sorted_tuples(inserted_df) == [
        (401, 100, 1, started_at, None),
        (402, 400, 2, started_at, None),
    ]
    assignments = ["stock_count = if(id = 401, 0, stock_count + 1)", "article_id = 101"]
    tenant_update(spark, target, model.STOCK, assignments, "id >= 200", 1, target)
    deleted_df = tenant_delete(spark, target, model.STOCK, "stock_count = 5", 1, target)
    assert collect_sorted_tuples(deleted_df, "id") == [(100,), (101,)]
    assert collect_sorted_tuples(
        read_shop(spark, target).stock, "id article_id stock_count"
    ) == [
        (200, 200, 5),
        (350, 350, 5),
        (400, 101, 6),
        (401, 101, 0),
        (402, 101, 3),
    ]


def collect_violations(exc_info):
    return {
        violation
        for (violation,) in collect_sorted_tuples(exc_info.value.hit_rows, "violation")
    } - {None}


@pytest.mark.parametrize(
    "table, schema, row, violation",
    [
        (model.STOCK, "article_id bigint", [200], "policy"),
        (model.LABELS, "tenant_id bigint", [None], "policy"),
        (model.ARTICLES, "product_id bigint", [10], "not_null"),
        (model.CUSTOMERS, "tenant_id bigint, gender string", [1, "robot"], "domain"),
    ],
)
def test_insert_violating_policy_or_constraint_publishes_nothing(
    spark, tiny_shop, target, table, schema, row, violation
):
    with pytest.raises(CheckFailed, match="refused_rows") as exc_info:
        tenant_insert(
            spark, tiny_shop, table, literal_dataframe(spark, [row], schema), 1, target
        )
    assert collect_violations(exc_info) == {violation}
    assert find_snapshot(spark, target) is None


@pytest.mark.parametrize(
    "table, assignment, violation",
    [
        (model.ORDERS, "tenant_id = 2", "policy"),
        (model.ARTICLES, "product_id = 20", "policy"),
        (model.POSITIONS, "article_id = 999", "key"),
        (model.STOCK, "id = 1", "key"),
        (model.CUSTOMERS, "gender = 'robot'", "domain"),
        (model.ARTICLES, "tenant_id = NULL", "not_null"),
    ],
)
def test_update_violating_policy_or_constraint_publishes_nothing(
    spark, tiny_shop, target, table, assignment, violation
):
    with pytest.raises(CheckFailed, match="refused_rows") as exc_info:
        tenant_update(spark, tiny_shop, table, [assignment], "true", 1, target)
    assert collect_violations(exc_info) == {violation}
    assert find_snapshot(spark, target) is None


def test_update_without_tenant_affects_no_rows(spark, tiny_shop, target):
    assert tenant_update(
        spark, tiny_shop, model.STOCK, ["id = 1"], "true", None, target
    ).isEmpty()
    assert model.STOCK not in open_snapshot(spark, target)


def test_statements_on_export_do_not_rewrite_other_tenants_partitions(
    spark, tmp_path, target
):
    tables = build_tiny_tables(migrated=True)
    tables["stock"].append({"id": 1, "article_id": 401})
    export_tenant_folders(spark, write_shop(tmp_path / "shop", **tables), target)
    mtimes_before = get_file_mtimes(target)
    tenant_update(spark, target, model.STOCK, ["stock_count = 9"], "true", 2, target)
    tenant_delete(spark, target, model.STOCK, "id = 100", 1, target)
    written_dirs = {
        path.parent.name
        for path in get_file_mtimes(target).keys() - mtimes_before.keys()
    }
    assert {name for name in written_dirs if "=" in name} == {
        "owner_id=1",
        "owner_id=2",
    }
    assert mtimes_before.items() <= get_file_mtimes(target).items()
    shop = read_shop(spark, target)
    assert shop.by_owner == set(model.PROTECTED_TABLES)
    assert dict(collect_sorted_tuples(shop.stock, "id stock_count")) == {
        1: None,
        101: 5,
        200: 9,
        350: 5,
        400: 5,
    }

    new_article_df = literal_dataframe(
        spark, [(35, 3)], "product_id bigint, tenant_id bigint"
    )
    tenant_insert(spark, target, model.ARTICLES, new_article_df, 3, target)
    tenant_3_shop = scope_shop(read_shop(spark, target), 3)
    assert collect_sorted_tuples(tenant_3_shop.articles, "id") == [(350,), (401,)]
    assert collect_sorted_tuples(tenant_3_shop.stock, "id") == [(1,), (350,)]


@pytest.mark.parametrize(
    "job, table",
    [
        (place_basket_orders, model.POSITIONS),
        (tenant_insert_customers, model.CUSTOMERS),
        (derive_stock, model.STOCK),
        (append_labels_with_ids, model.LABELS),
        (onboard_dump_as_tenant, model.ORDERS),
    ],
)
def test_append_job_writes_only_new_rows(spark, messy_shop, target, job, table):
    job(spark, messy_shop, target)
    written_count = open_snapshot(spark, target).figures(table)["rows"]
    assert (
        0
        < written_count
        == read_shop(spark, target)[table].count() - len(stored(messy_shop, table))
    )


def test_checkout_fails_on_amount_overflow(spark, tmp_path, target):
    writes = [make_checkout_request(1, 1, 1, "a", article_id=100, quantity=40_000)]
    source = write_shop(
        tmp_path / "shop", **build_tiny_tables(migrated=True), writes=writes
    )
    with pytest.raises(CheckFailed, match="1 findings in .*oversized_lines"):
        place_basket_orders(spark, source, target)
    assert find_snapshot(spark, target) is None


def test_add_tenants_is_idempotent_and_enforces_unique_slugs_and_keys(
    spark, tiny_shop, target
):
    rows = [("A", "a", None), ("B", "a", None), ("C", "s1", None), ("D", "d", "k2")]
    rows += [("E", "e", "own"), ("F", "f", "own"), (None, "g", None)]
    requests_df = literal_dataframe(
        spark, rows, "name string, slug string, tenant_key string"
    )
    requests_df = requests_df.selectExpr("name AS asker", "*")
    outcomes = collect_sorted_tuples(
        add_tenants(spark, tiny_shop, requests_df, target), "asker outcome"
    )
    expected = "not_null added slug_taken slug_taken key_taken added key_taken"
    assert [outcome for _, outcome in outcomes] == expected.split()
    added_df = read_shop(spark, target).tenants.filter(
        "created IS NOT NULL AND updated IS NULL"
    )
    assert collect_sorted_tuples(added_df, "id name active") == [
        (4, "A", True),
        (5, "E", True),
    ]
    assert (
        add_tenants(spark, target, requests_df, target)
        .filter("outcome = 'added'")
        .isEmpty()
    )


def test_delete_is_blocked_by_references_hidden_from_tenant(spark, tiny_shop, target):
    with pytest.raises(CheckFailed, match="1 findings"):
        tenant_delete(spark, tiny_shop, model.LABELS, "id = 2", 1, target)


@pytest.mark.parametrize(
    "table, assignment", [(model.TENANTS, "name = ''"), (model.STOCK, "x=1")]
)
def test_update_rejects_shared_tables_and_unknown_columns(
    spark, tiny_shop, table, assignment
):
    with pytest.raises(ValueError):
        tenant_update(spark, tiny_shop, table, [assignment], "true", 1)
