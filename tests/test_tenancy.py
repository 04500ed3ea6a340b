"""Tests for tenant isolation in DataFrames, SQL views and exports, and for tenant offboarding."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from galleria import (
    CheckFailed,
    TenantSession,
    model,
    open_snapshot,
    read_shop,
    scope_shop,
)
from galleria.operators.frames import union_tables
from galleria.plans.quality.constraints import check_foreign_keys
from galleria.plans.reports.demo import tenant_demo_session
from galleria.plans.reports.facts import order_line_facts, read_order_line_facts
from galleria.plans.reports.tenants import product_catalog, revenue_by_tenant
from galleria.plans.tenancy import isolation, lifecycle, scoping
from galleria.plans.tenancy.export import export_tenant_folders
from galleria.plans.tenancy.lifecycle import offboard_tenant, tenant_extract_closure
from galleria.plans.tenancy.views import tenant_sql
from tests.support import (
    assert_same_rows,
    collect_dicts,
    get_file_mtimes,
    get_physical_plan,
    collect_sorted_tuples,
)


def collect_protected_row_ids(shop):
    return collect_sorted_tuples(union_tables(shop.only(model.PROTECTED_TABLES), "id"))


def find_foreign_key_violations(spark, source):
    return set(collect_sorted_tuples(check_foreign_keys(spark, source)))


@pytest.mark.parametrize(
    "tenant, counts",
    [(1, [2, 2, 3, 3, 3, 3, 4, 6]), (2, [0, 1, 1, 1, 1, 1, 0, 0]), (None, [0] * 8)],
)
def test_visible_row_counts_per_tenant(spark, tiny_shop, tenant, counts):
    actual_counts = dict(
        collect_sorted_tuples(isolation.visible_counts(spark, tiny_shop, tenant))
    )
    assert actual_counts == dict(zip(model.PROTECTED_TABLES, counts))


def test_tenant_views_and_unowned_rows_cover_each_row_exactly_once(spark, messy_shop):
    shop = read_shop(spark, messy_shop)
    row_ids = collect_sorted_tuples(
        isolation.unowned_rows(spark, shop), "table_name id"
    )
    for (tenant,) in collect_sorted_tuples(shop.tenants, "id"):
        row_ids += collect_protected_row_ids(scope_shop(shop, tenant))
    assert sorted(row_ids) == collect_protected_row_ids(shop)


def test_product_catalog_hides_other_tenants_labels(spark, tiny_shop):
    catalog_rows = collect_sorted_tuples(
        product_catalog(spark, tiny_shop), "tenant_id id label_name"
    )
    assert catalog_rows == [
        (1, 10, "First"),
        (1, 40, None),
        (2, 20, None),
        (3, 35, None),
    ]


def test_scoped_view_hides_cross_tenant_order_lines(spark, tiny_shop):
    consistency_rows = collect_sorted_tuples(
        isolation.scoped_consistency(spark, tiny_shop)
    )
    assert consistency_rows == [(1, 3, 3), (2, 0, 0), (3, 0, 0)]


@pytest.mark.parametrize("fanout, first", [(False, "105"), (True, "315")])
def test_revenue_counts_each_order_once_unless_fanout_is_enabled(
    spark, tiny_shop, fanout, first
):
    assert collect_sorted_tuples(
        revenue_by_tenant(spark, tiny_shop, fanout).drop("tenant_name")
    ) == [
        (1, 3, 4, Decimal(first), 1),
        (2, 1, 0, Decimal(0), 3),
        (3, 1, 1, Decimal(40), 2),
    ]


def test_sql_is_scoped_to_current_tenant(spark, tiny_shop):
    with TenantSession(read_shop(spark, tiny_shop)) as session:

        def query_stock():
            return session.sql("SELECT id FROM shop_stock")

        assert (session.current_tenant, collect_sorted_tuples(query_stock())) == (
            None,
            [],
        )
        assert session.sql("SELECT * FROM shop_tenants").count() == 3
        session.set_tenant(2)
        tenant_2_stock_df = query_stock()
        session.sql("SET VAR tenant_setting = '3'")
        assert (session.current_tenant, collect_sorted_tuples(query_stock())) == (
            3,
            [(350,)],
        )
        assert collect_sorted_tuples(tenant_2_stock_df) == [(200,)]
        with session.all_tenants():
            assert query_stock().count() == 5
        assert query_stock().count() == 1
        session.set_tenant("1' OR true")
        assert (session.current_tenant, collect_sorted_tuples(query_stock())) == (
            None,
            [],
        )
    assert not spark.catalog.tableExists(model.STOCK)


def test_sql_supports_source_database_table_and_column_names(spark, tiny_shop):
    query = """
        SELECT t.key, c.lastName, sum(s.count)
        FROM order o
        JOIN tenants t ON t.id = o.tenant_id
        JOIN customer c ON c.id = o.customerId
        JOIN order_positions l ON l.orderId = o.id
        LEFT JOIN stock s USING (articleId)
        GROUP BY ALL"""
    with TenantSession(read_shop(spark, tiny_shop), database_names=True) as session:
        results = {}
        for tenant in ("", 1, 3):
            session.set_tenant(tenant)
            results[tenant] = collect_sorted_tuples(session.sql(query))
        assert session.sql("SELECT * FROM colors").columns == ["id", "name", "rgb"]
    tenant_1_rows = [("k1", "No. 5", 10), ("k1", "No. 7", 5)]
    assert results == {"": [], 1: tenant_1_rows, 3: [("k3", "No. 8", None)]}
    assert not spark.catalog.tableExists("customer")


def test_sessions_do_not_share_tenant_context(spark, tiny_shop):
    first_session, second_session = (
        TenantSession(read_shop(spark.newSession(), tiny_shop), [model.ORDERS])
        for _ in range(2)
    )
    first_session.set_tenant(1)
    second_session.set_tenant(3)
    assert [
        session.visible_shop().orders.count()
        for session in (first_session, second_session)
    ] == [4, 1]


@pytest.mark.parametrize("tenant, orders", [(3, [(4,)]), (None, [])])
def test_tenant_sql_preserves_open_session_state(
    spark, tiny_shop, messy_shop, tenant, orders
):
    with TenantSession(read_shop(spark, tiny_shop), [model.ORDERS]) as session:
        if tenant:
            session.set_tenant(tenant)
        assert (
            tenant_sql(
                spark, messy_shop, "SELECT id FROM shop_orders", tenant=1
            ).count()
            > 5
        )
        assert (
            collect_sorted_tuples(session.sql("SELECT id FROM shop_orders")) == orders
        )


def test_tenant_predicate_is_pushed_down_to_scan(spark, tiny_shop, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    sql_stock_df = tenant_sql(spark, tiny_shop, "SELECT * FROM shop_stock", tenant=2)
    for stock_df in (sql_stock_df, scope_shop(read_shop(spark, tiny_shop), 2).stock):
        assert "EqualTo(tenant_id,2)" in get_physical_plan(stock_df)
        assert "ReadSchema: struct<id:bigint,product_id:bigint>" in get_physical_plan(
            stock_df
        )
    assert "FileScan" not in get_physical_plan(
        tenant_sql(spark, tiny_shop, "SELECT * FROM shop_stock")
    )


@pytest.mark.parametrize("table", model.OWNER_FOREIGN_KEYS)
def test_materializing_parents_does_not_change_scoped_rows(spark, messy_shop, table):
    shop = read_shop(spark, messy_shop)
    for tenant in (1, None):
        fetched_df = scoping.fetch_scoped(shop, table, tenant)
        scoped_df = scope_shop(shop, tenant)[table]
        assert_same_rows(collect_dicts(fetched_df), collect_dicts(scoped_df))


def test_scoping_order_positions_avoids_shuffle_for_small_tenant(
    spark, medium_shop, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    shop = read_shop(spark, medium_shop)
    assert "hashpartitioning" in get_physical_plan(scope_shop(shop, 5).positions)
    assert "hashpartitioning" not in get_physical_plan(
        scoping.scope_order_positions(spark, shop, 5)
    )


def get_failed_checks(spark, source, target):
    with pytest.raises(CheckFailed):
        isolation.isolation_test_suite(spark, source, target)
    verdicts = collect_sorted_tuples(
        open_snapshot(spark, target)["verdicts"], "check_name verdict"
    )
    return {name for name, verdict in verdicts if verdict == "fail"}


def test_permissive_policy_leaks_rows_and_fails_isolation_suite(
    spark, tiny_shop, target, monkeypatch
):
    monkeypatch.setattr(
        scoping, "policy_sql", lambda tenant, owner=None: f"{tenant} IS NOT NULL"
    )
    assert scope_shop(read_shop(spark, tiny_shop), 2).products.count() == 4
    assert (
        tenant_sql(spark, tiny_shop, "SELECT * FROM shop_products", tenant=2).count()
        == 4
    )
    failed_checks = get_failed_checks(spark, tiny_shop, target)
    assert failed_checks == {"no_foreign_products", "no_row_has_two_viewers"}
    leak_counts = dict(
        collect_sorted_tuples(
            open_snapshot(spark, target)["visible_rows"], "context leaked_products"
        )
    )
    assert leak_counts == {"1": 2, "2": 3, "3": 3, "unset": 0, "cleared": 0}
    assert (2, model.PRODUCTS, 1, 2) in collect_sorted_tuples(
        isolation.isolation_probe(spark, tiny_shop)
    )


def test_isolation_suite_detects_wrong_owners_and_uncleared_tenant(
    spark, tiny_shop, target, monkeypatch
):
    original_with_owner = isolation.with_owner
    monkeypatch.setattr(
        isolation,
        "with_owner",
        lambda *args: original_with_owner(*args).withColumn("owner_id", F.lit(1)),
    )
    monkeypatch.setattr(TenantSession, "clear_tenant", lambda session: None)
    assert get_failed_checks(spark, tiny_shop, target) == {
        "cleared_session_sees_nothing",
        "no_foreign_products",
        "no_row_has_two_viewers",
        "views_agree",
    }


@pytest.fixture
def shop_with_a_shared_order(spark, tiny_shop):
    shop = read_shop(spark, tiny_shop)
    duplicate_order_df = shop.orders.filter("id = 1").withColumn("tenant_id", F.lit(2))
    return shop.replace({model.ORDERS: shop.orders.union(duplicate_order_df)})


def test_isolation_suite_detects_rows_visible_to_two_tenants(
    spark, shop_with_a_shared_order
):
    with pytest.raises(CheckFailed, match="no_row_has_two_owners"):
        isolation.isolation_test_suite(spark, shop_with_a_shared_order)


def test_export_with_duplicate_rows_is_not_published(
    spark, shop_with_a_shared_order, target
):
    with pytest.raises(CheckFailed):
        export_tenant_folders(spark, shop_with_a_shared_order, target)
    with pytest.raises(FileNotFoundError):
        read_shop(spark, target)


def test_export_is_partitioned_by_tenant(spark, messy_shop, target, stopping_at):
    with stopping_at("shop_stock.json"):
        export_tenant_folders(spark, messy_shop, target)
    export_tenant_folders(spark, messy_shop, target, compact=True)
    exported_shop = read_shop(spark, target)
    scoped_export = scope_shop(exported_shop, 2)
    scoped_source = scope_shop(read_shop(spark, messy_shop), 2)
    for table in model.SHOP_TABLES:
        assert_same_rows(
            collect_dicts(scoped_export[table]), collect_dicts(scoped_source[table])
        )
    for stock_df in (
        scoped_export.stock,
        tenant_sql(spark, exported_shop, "SELECT * FROM shop_stock", tenant=2),
    ):
        assert "PartitionFilters: [isnotnull(owner_id" in get_physical_plan(stock_df)
        assert "Join" not in get_physical_plan(stock_df)
    assert collect_protected_row_ids(
        scope_shop(exported_shop.replace({}), 2)
    ) == collect_protected_row_ids(scoped_source)
    assert scope_shop(
        exported_shop.replace({model.PRODUCTS: exported_shop.products.limit(0)}), 2
    ).stock.isEmpty()


def test_extract_introduces_no_foreign_key_violations(spark, messy_shop, target):
    included_df = tenant_extract_closure(spark, messy_shop, target)
    assert collect_protected_row_ids(read_shop(spark, target)) == collect_sorted_tuples(
        included_df, "table_name id"
    )
    assert find_foreign_key_violations(spark, target) <= find_foreign_key_violations(
        spark, messy_shop
    )


def test_extract_scans_positions_and_stock_once(
    spark, messy_shop, target, written_plans
):
    tenant_extract_closure(spark, messy_shop, target)
    extracted_shop = read_shop(spark, target)
    scoped_shop = scope_shop(read_shop(spark, messy_shop), 2)
    for table in (model.POSITIONS, model.STOCK):
        assert "".join(written_plans).count(f"{messy_shop}/{table}.parquet") == 1
        assert_same_rows(
            collect_dicts(extracted_shop[table]), collect_dicts(scoped_shop[table])
        )


def test_no_foreign_key_pulls_other_tenants_orders_positions_or_stock_into_extract():
    inbound_keys = [
        key
        for key in model.PROTECTED_FOREIGN_KEYS
        if key.parent in lifecycle._UNSHARED_TABLES
    ]
    assert inbound_keys == [model.OWNER_FOREIGN_KEYS[model.POSITIONS]]


def test_offboarding_retains_only_rows_referenced_by_other_tenants(
    spark, tiny_shop, target
):
    outcomes_df = offboard_tenant(spark, tiny_shop, target, tenant=3)
    retained_ids = [(model.ARTICLES, 350), (model.PRODUCTS, 35)]
    assert (
        collect_sorted_tuples(outcomes_df.filter("outcome = 'kept'"), "table_name id")
        == retained_ids
    )
    remaining_shop = read_shop(spark, target)
    assert collect_protected_row_ids(scope_shop(remaining_shop, 3)) == retained_ids
    assert collect_protected_row_ids(
        scope_shop(remaining_shop, 1)
    ) == collect_protected_row_ids(scope_shop(read_shop(spark, tiny_shop), 1))
    assert not find_foreign_key_violations(spark, remaining_shop)


def test_demo_publishes_each_section_in_full(spark, tiny_shop, target):
    tenant_demo_session(spark, tiny_shop, target)
    snapshot = open_snapshot(spark, target)
    products = collect_sorted_tuples(snapshot["products"], "name label_name")
    customers = collect_sorted_tuples(snapshot["customers"], "session_tenant_id id")
    assert products == [("Coat 10", "First"), ("Coat 40", None)]
    assert customers == [(1, 5), (1, 7), (1, 12), (2, 13)]
    assert collect_sorted_tuples(snapshot["order_count"], "row_count") == [(4,)]


def test_rebuilding_one_tenants_facts_preserves_other_tenants(spark, tiny_shop, target):
    order_line_facts(spark, tiny_shop, target)
    mtimes_before = get_file_mtimes(target)
    shop = read_shop(spark, tiny_shop)
    modified_shop = shop.replace(
        {model.PRODUCTS: shop.products.withColumn("name", F.lit("Renamed"))}
    )
    modified_shop = modified_shop.replace({model.ORDERS: shop.orders.filter("id = 1")})
    rebuilt_df = order_line_facts(spark, modified_shop, target, tenant=1)
    assert collect_sorted_tuples(rebuilt_df, "tenant_id product_name") == [
        (1, "Renamed"),
        (1, "Renamed"),
        (3, None),
    ]
    assert mtimes_before.items() <= get_file_mtimes(target).items()
    order_line_facts(spark, modified_shop, target, tenant=3)
    assert collect_sorted_tuples(
        read_order_line_facts(spark, target), "tenant_id position_id"
    ) == [(1, 1), (1, 2)]
