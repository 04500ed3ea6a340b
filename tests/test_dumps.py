"""Tests for dump, restore and import. All dump lines are synthetic, some deliberately malformed."""

import gzip
import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from galleria import CheckFailed, model, open_snapshot, read_shop, scope_shop
from galleria.plans.dumps import backup, sql
from galleria.plans.dumps.backup import verify_dump, write_dump
from galleria.plans.dumps.customers import merge_dump_customers
from galleria.plans.dumps.inspection import check_dump_sequences, read_dump_blocks
from galleria.plans.dumps.lookups import load_word_lists
from galleria.plans.dumps.onboarding import onboard_dump_as_tenant
from galleria.plans.dumps.restore import restore
from galleria.plans.dumps.seeds import append_labels_with_ids, load_insert_scripts
from galleria.plans.generation.catalog import build_catalog
from galleria.plans.quality.constraints import check_foreign_keys
from galleria.plans.writes.statements import tenant_delete, tenant_insert
from galleria.sources import scratch, storage
from galleria.sources.text_lines import read_dump_lines
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_dicts,
    make_dump_lines,
    get_file_mtimes,
    stored,
    collect_sorted_tuples,
    utc,
    write_files,
    write_shop,
)

DUMP_FILES = {
    "base.sql": [
        "CREATE TABLE shop.colors (id integer);",
        "COPY public.notes  FROM stdin;",
        "\\.",
        "COPY shop.colors (id, name, rgb) FROM stdin;",
        "1\tRED\t#F00",
        "\\.",
        "COPY shop.sizes (id, gender, size, size_eu) FROM stdin;",
        "1\tfemale\tXS\t[32,36)",
        "\\.",
        "COPY shop.products (id, name, labelid, gender) FROM stdin;",
        "10\tCoat\t77\tkids",
        "11\tHat\t\\N\tmale",
        "\\.",
        "COPY shop.articles (size, id, productid, colorid) FROM stdin;",
        "1\t100\t10\t1",
        "1\t101\t11\t1",
        "\\.",
        "COPY shop.customer (id, firstname, email) FROM stdin;",
        "5\tAda\t 5@MAIL.example",
        "6\tBo\tnew@mail.example",
        "7\tCy\tnone@mail.invalid",
        "\\.",
    ],
    "orders/a b+c.sql": [
        'COPY shop."order" (id, customer, ordertimestamp, total) FROM stdin;',
        "1\t6\t2018-03-14 06:52:31.5+01\t$1,234.50",
        "1\t5\t\\N\t$1.00",
        "2\t5\t2018-02-30 00:00:00+01\t1.00",
        "\\N\t5\t\\N\t\\N",
        "3\t5",
        "4\t99\t\\N\t-$5.00",
        "\\.",
        "COPY shop.order_positions (id, orderid, articleid) FROM stdin;",
        "1\t1\t100",
        "2\t1\t101",
    ],
}

INSERT_SCRIPTS = {
    "labels.sql": [
        "INSERT INTO shop.labels (name, slugname)",
        "VALUES ('O''Neil', null),",
        "       ('open, 'x'),",
        "       ('a, (b)', 'null');",
    ],
    "customers.sql": [
        "INSERT INTO shop.customer (id, firstname, dateofbirth)",
        "VALUES (5, 'Ada', '1984-02-29'),",
        "       (5, 'Again', null),",
        "       (6, 'Bo', null, 'surplus');",
    ],
    "sizes.sql": [
        "INSERT INTO shop.sizes (size, size_eu) VALUES",
        "  ('XS', '[32,36)');",
    ],
}


@pytest.fixture(scope="module")
def dump(tmp_path_factory):
    return write_files(tmp_path_factory.mktemp("dump"), DUMP_FILES)


@pytest.fixture(scope="module")
def restored(spark, dump):
    return restore(spark, dump)


@pytest.fixture(scope="module")
def messy_dump(spark, messy_shop):
    shop = read_shop(spark, messy_shop)
    return write_dump(
        shop.replace({model.POSITIONS: shop.positions.repartition(3)})
    ).folder


def test_restore_parses_column_types(restored):
    assert collect_sorted_tuples(
        restored[model.ORDERS], "id customer_id order_timestamp total created"
    ) == [
        (1, 6, utc(2018, 3, 14, 5, 52, 31, 500_000), Decimal("1234.50"), None),
        (4, 99, None, Decimal("-5.00"), None),
    ]
    assert collect_sorted_tuples(
        restored[model.LOOKUPS], "kind name size_eu.upper"
    ) == [
        ("color", "RED", None),
        ("size", "XS", 36),
    ]
    assert model.TENANTS not in restored


def test_restore_quarantines_invalid_lines(restored):
    assert collect_sorted_tuples(
        restored["quarantine"], "file_name line_no reason column_name"
    ) == [
        ("orders/a b+c.sql", 3, "repeated_id", None),
        ("orders/a b+c.sql", 4, "bad_value", "ordertimestamp"),
        ("orders/a b+c.sql", 5, "null_id", None),
        ("orders/a b+c.sql", 6, "field_count", None),
    ]
    assert ("order", True, 6, 3, 1, 2, 4) in collect_sorted_tuples(restored["summary"])


def test_restore_reports_data_quality_issues(restored):
    missing_tables = collect_sorted_tuples(restored["missing_tables"])
    assert missing_tables == [("address",), ("labels",), ("stock",), ("tenants",)]
    assert collect_sorted_tuples(restored["cut_off_blocks"]) == [
        ("orders/a b+c.sql", 9, "order_positions")
    ]
    assert collect_sorted_tuples(restored["undeclared_values"]) == [
        (model.PRODUCTS, "gender", 10, "kids")
    ]
    assert collect_sorted_tuples(restored["dangling_references"]) == [
        (model.ORDERS, "customer_id", 4, 99),
        (model.PRODUCTS, "label_id", 10, 77),
    ]


def test_restore_resumes_from_failed_stage(spark, dump, target, stopping_at):
    for output in ("as_dumped_shop_orders", "shop_customers"):
        with stopping_at(f"/{output}.json"):
            restore(spark, dump, target, multi_tenant=True)
    with pytest.raises(FileNotFoundError):
        read_shop(spark, target)
    marker_paths = Path(target, "v000001/_finished").glob("*.json")
    folders = {
        path.stem: json.loads(path.read_text())["folder"] for path in marker_paths
    }
    mtimes_before = {
        name: get_file_mtimes(f"{target}/v000001/{folder}")
        for name, folder in folders.items()
    }

    snapshot = restore(spark, dump, target, multi_tenant=True)
    assert {
        name: get_file_mtimes(snapshot.location(name)) for name in mtimes_before
    } == mtimes_before
    shop = read_shop(spark, target)
    assert collect_sorted_tuples(shop.customers, "id tenant_id") == [
        (5, 1),
        (6, 1),
        (7, 3),
    ]
    assert collect_sorted_tuples(shop.orders, "id tenant_id") == [(1, 1)]
    assert collect_sorted_tuples(snapshot["quarantine_shop_orders"], "id") == [(4,)]
    assert collect_sorted_tuples(
        snapshot["dangling_references"]
    ) == collect_sorted_tuples(check_foreign_keys(spark, shop))
    ids, keys, slugs, active_flags = zip(
        *collect_sorted_tuples(shop.tenants, "id tenant_key slug active")
    )
    assert (ids, len(set(keys)), len(set(slugs)), all(active_flags)) == (
        (1, 2, 3),
        3,
        3,
        True,
    )


def test_dump_restore_round_trip_is_lossless(spark, messy_shop, messy_dump, settings):
    settings({"spark.sql.files.maxPartitionBytes": "12000"})
    snapshot = restore(spark, messy_dump)
    for table in (model.TENANTS, *model.PROTECTED_TABLES):
        assert_same_rows(collect_dicts(snapshot[table]), stored(messy_shop, table))
    for report in ("quarantine", "cut_off_blocks", "missing_tables"):
        assert snapshot.figures(report)["rows"] == 0


def test_dump_sequence_values_match_max_ids(spark, messy_dump):
    for row in collect_dicts(check_dump_sequences(spark, messy_dump)):
        assert (row["sequence_value"], row["ids_above"]) == (row["max_id"], 0)


def test_verify_dump_detects_source_changes(spark, messy_shop, messy_dump, target):
    shop = read_shop(spark, messy_shop)
    first_id, second_id = (row["id"] for row in stored(messy_shop, model.LABELS)[:2])
    updates = {
        "name": f"if(id = {first_id}, 'new', name)",
        "id": f"if(id = {second_id}, 777, id)",
    }
    labels_df = shop.labels.withColumns(
        {name: F.expr(expr) for name, expr in updates.items()}
    )
    modified_shop = shop.only([model.LOOKUPS]).replace({model.LABELS: labels_df})
    assert (model.LABELS, 10, 1, 1, 1) in collect_sorted_tuples(
        verify_dump(spark, modified_shop, messy_dump, target)
    )
    differences = dict(
        collect_sorted_tuples(open_snapshot(spark, target)["differences"], "id outcome")
    )
    assert differences == {first_id: "changed", second_id: "unexpected", 777: "lost"}


def test_verify_dump_uses_less_storage_than_uncompressed_dump(
    spark, monkeypatch, tmp_path
):
    stock = [
        {
            "id": n,
            "article_id": 3 * n,
            "stock_count": n % 90,
            "created": utc(2025, 1, 1 + n % 28),
        }
        for n in range(30_000)
    ]
    shop = read_shop(spark, write_shop(tmp_path / "shop", stock=stock))
    shop = shop.only([model.LOOKUPS, model.STOCK])
    uncompressed_size = storage.get_size_bytes(spark, write_dump(shop).folder)
    scratch_folder = str(tmp_path / "scratch")
    scratch_sizes = []
    original_compare = backup._compare

    def measure_and_compare(*args):
        scratch_sizes.append(storage.get_size_bytes(spark, scratch_folder))
        return original_compare(*args)

    monkeypatch.setattr(scratch, "shared_folder", lambda _: scratch_folder)
    monkeypatch.setattr(backup, "_compare", measure_and_compare)
    assert (model.STOCK, len(stock), 0, 0, 0) in collect_sorted_tuples(
        verify_dump(spark, shop)
    )
    assert max(scratch_sizes) < uncompressed_size


def test_write_dump_replaces_previous_dump(spark, tiny_shop, target):
    shop = read_shop(spark, tiny_shop).only(
        [model.LOOKUPS, model.TENANTS, model.LABELS]
    )
    assert model.TENANTS in write_dump(shop, target)
    single_label_shop = shop.only([model.LOOKUPS]).replace(
        {model.LABELS: shop.labels.filter("id = 2")}
    )
    assert model.TENANTS not in write_dump(single_label_shop, target)
    data_lines_df = read_dump_lines(spark, target).filter(
        F.col("line_text").contains("\t")
    )
    assert collect_sorted_tuples(data_lines_df, "line_text") == [
        ("2\tSecond\t\\N\t\\N\t1",)
    ]


def test_empty_table_is_dumped_as_empty_block(spark, tiny_shop):
    shop = read_shop(spark, tiny_shop)
    dump_snapshot = write_dump(
        shop.only([model.LOOKUPS]).replace({model.STOCK: shop.stock.limit(0)})
    )
    blocks = collect_sorted_tuples(
        read_dump_blocks(spark, dump_snapshot.folder),
        "table_name data_lines is_terminated",
    )
    assert set(blocks) == {("colors", 0, True), ("sizes", 0, True), ("stock", 0, True)}


def test_restore_rejects_incomplete_dump_and_non_dump_paths(
    spark, tiny_shop, target, tmp_path, stopping_at
):
    shop = read_shop(spark, tiny_shop).only([model.LOOKUPS])
    with stopping_at("sequences.json"):
        write_dump(shop, target)
    shop.lookups.write.parquet(f"{tmp_path}/shop/{model.LOOKUPS}.parquet")
    for folder in (target, f"{tmp_path}/shop", f"{tmp_path}/nothing"):
        with pytest.raises(FileNotFoundError):
            restore(spark, folder)


def test_lines_are_numbered_across_splits_and_in_compressed_files(
    spark, tmp_path, settings
):
    lines = [
        "",
        *(f"line {number} " + "é" * (number % 40) for number in range(300)),
        "",
    ]
    write_files(tmp_path, {"plain %.sql": lines})
    (tmp_path / "packed.sql.gz").write_bytes(gzip.compress(b"one\ntwo"))
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    expected = make_dump_lines({"plain %.sql": lines, "packed.sql.gz": ["one", "two"]})
    assert_same_rows(collect_dicts(read_dump_lines(spark, str(tmp_path))), expected)


@pytest.mark.usefixtures("like_a_cluster")
def test_read_dump_blocks_handles_skewed_block_sizes(spark, tmp_path):
    lines = []
    for block_size in [3_000, *range(150), 0, 0, 1_000]:
        lines += [
            "COPY shop.stock (id) FROM stdin;",
            *["1"] * block_size,
            *["\\.", ""] * (block_size % 2),
        ]
    folder = write_shop(tmp_path, dump_lines=make_dump_lines({"one": lines}))
    assert_matches_sql(read_dump_blocks(spark, folder), folder, sql.READ_DUMP_BLOCKS)


def test_insert_scripts_load_into_typed_tables(spark, tmp_path, target):
    load_insert_scripts(
        spark, write_files(tmp_path / "scripts", INSERT_SCRIPTS), target
    )
    snapshot = open_snapshot(spark, target)
    assert collect_sorted_tuples(snapshot[model.LABELS], "id name slug_name") == [
        (1, "O'Neil", None),
        (2, "a, (b)", "null"),
    ]
    assert collect_sorted_tuples(
        snapshot[model.CUSTOMERS], "id first_name date_of_birth created updated"
    ) == [(5, "Ada", date(1984, 2, 29), snapshot.started_at, None)]
    assert collect_sorted_tuples(
        snapshot[model.LOOKUPS], "id kind name size_eu.lower"
    ) == [(1, "size", "XS", 32)]
    quarantined = collect_sorted_tuples(snapshot["quarantine"], "line_no reason")
    assert quarantined == [(3, "malformed"), (4, "field_count")]
    assert collect_sorted_tuples(snapshot["repeated_ids"], "table_name id line_no") == [
        ("customer", 5, 3)
    ]


def test_append_labels_retry_does_not_duplicate_rows(
    spark, tiny_shop, tmp_path, target, stopping_at
):
    scripts = write_files(tmp_path / "scripts", INSERT_SCRIPTS)
    with stopping_at("shop_labels.json"):
        append_labels_with_ids(spark, tiny_shop, target, scripts)
    append_labels_with_ids(spark, tiny_shop, target, scripts)
    assert collect_sorted_tuples(
        read_shop(spark, target).labels, "id name icon tenant_id"
    ) == [
        (1, "First", None, 1),
        (2, "Second", None, 1),
        (3, "O'Neil", None, None),
        (4, "a, (b)", None, None),
    ]


def test_ids_are_not_reused_after_restore(spark, tmp_path, target):
    lines = ["COPY shop.tenants (id) FROM stdin;", "1", "\\."]
    lines += ["COPY shop.labels (id) FROM stdin;", "3", "\\."]
    lines += ["SELECT pg_catalog.setval('shop.labels_id_seq', 9, true);"]
    lines += ["SELECT pg_catalog.setval('shop.tenants_id_seq', 0, true);"]
    report_df = restore(
        spark, write_files(tmp_path / "dump", {"a.sql": lines}), target
    )["id_counters"]
    findings = set(
        collect_sorted_tuples(report_df, "table_name restored_counter finding")
    )
    assert {
        ("labels", 9, None),
        ("tenants", 1, "behind"),
        ("stock", 0, "absent"),
    } < findings
    new_label_df = spark.range(1, 2).toDF("tenant_id")
    assert collect_sorted_tuples(
        tenant_insert(spark, target, model.LABELS, new_label_df, 1, target), "id"
    ) == [(10,)]
    tenant_delete(spark, target, model.LABELS, "id = 10", 1, target)
    dump_folder = write_dump(
        read_shop(spark, target).only([model.LOOKUPS, model.LABELS])
    ).folder
    sequences = collect_sorted_tuples(
        check_dump_sequences(spark, dump_folder), "table_name sequence_value max_id"
    )
    assert ("labels", 10, 3) in sequences


def test_build_catalog_on_restored_shop_requires_word_lists(
    spark, restored, tmp_path, target
):
    with pytest.raises(CheckFailed, match="load_word_lists"):
        build_catalog(spark, restored.folder)
    lines = [
        "CREATE TABLE names (name TEXT); -- one ('comment')",
        "INSERT INTO names VALUES ('O''Neil'), ('a, (b);",
        "c'), ('x', 'y'), (open), (null);",
        "INSERT INTO categories VALUES",
        "('Apparel', 'Coat'),",
        "('Toys', 'Ball');",
    ]
    script = write_files(tmp_path / "script", {"words.sql": lines})
    assert collect_sorted_tuples(
        load_word_lists(spark, restored.folder, script, target).filter("id > 1")
    ) == [
        ("model", 2, "O'Neil", None),
        ("model", 3, "a, (b);\nc", None),
        ("model", 4, None, None),
        ("product_type", 5, "Coat", "Apparel"),
    ]
    snapshot = open_snapshot(spark, target)
    reasons = [
        reason for (reason,) in collect_sorted_tuples(snapshot["quarantine"], "reason")
    ]
    assert reasons == ["field_count", "malformed", "undeclared_category"]
    assert snapshot["empty_lists"].isEmpty()
    assert set(
        collect_sorted_tuples(build_catalog(spark, target, keys=30), "category")
    ) == {("Apparel",)}


def test_onboarding_creates_isolated_tenant(spark, tiny_shop, dump, target):
    onboard_dump_as_tenant(spark, tiny_shop, target, dump, name="Newcomer")
    shop = read_shop(spark, target)
    tenant_shop = scope_shop(shop, 4)
    assert (4, "Newcomer", True) in collect_sorted_tuples(
        shop.tenants, "id name active"
    )
    assert collect_sorted_tuples(tenant_shop.orders, "id customer_id") == [
        (6, 15),
        (7, None),
    ]
    assert collect_sorted_tuples(tenant_shop.positions, "id order_id article_id") == [
        (8, 6, 401),
        (9, 6, 402),
    ]
    assert collect_sorted_tuples(
        tenant_shop.articles, "product_id color_id size_id"
    ) == [(41, 1, 2), (42, 1, 2)]
    assert collect_sorted_tuples(open_snapshot(spark, target)["nulled_references"]) == [
        ("order", "customer_id", 4, 7, 99),
        ("products", "label_id", 10, 41, 77),
    ]
    assert check_foreign_keys(spark, shop).isEmpty()
    assert_same_rows(
        collect_dicts(shop.orders.filter("id <= 5")), stored(tiny_shop, model.ORDERS)
    )


def test_customer_upsert_is_idempotent(spark, tiny_shop, dump, target):
    merged_df = merge_dump_customers(spark, tiny_shop, target, dump)
    assert collect_sorted_tuples(merged_df.filter("outcome != 'unchanged'")) == [
        (5, "Ada", "No. 5", "5@mail.example", "updated"),
        (14, "Bo", None, "new@mail.example", "inserted"),
    ]
    assert collect_sorted_tuples(
        open_snapshot(spark, target)["skipped_lines"], "first_name"
    ) == [("Cy",)]
    first_run_rows = collect_dicts(read_shop(spark, target).customers)
    other_tenant_rows = [
        row for row in stored(tiny_shop, model.CUSTOMERS) if row["tenant_id"] != 1
    ]
    assert all(row in first_run_rows for row in other_tenant_rows)
    merge_dump_customers(spark, target, target, dump)
    assert_same_rows(collect_dicts(read_shop(spark, target).customers), first_run_rows)
