"""Test that streams match batch results regardless of arrival order, batching and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from galleria import model, read_shop
from galleria.operators.frames import literal_dataframe
from galleria.sources.scratch import shared_folder
from galleria.streaming import sql
from galleria.streaming.dumps import (
    open_ingest_quarantine,
    open_ingested_table,
    stream_dump_ingest,
)
from galleria.streaming.orders import (
    open_completion_tables,
    stream_consistency_alerts,
    stream_daily_revenue,
    stream_order_completion,
)
from galleria.streaming.tables import BatchTable, KeyedTable, BatchKeys
from galleria.streaming.writes import (
    open_routed_tables,
    stream_route_tenant_writes,
    stream_stock_levels,
)
from tests.messy_shop import generate_messy_tables
from tests.support import (
    build_arrow_table,
    assert_matches_sql,
    make_dump_lines,
    get_file_mtimes,
    collect_sorted_tuples,
    write_files,
)

SECOND_BATCH_PATH = "_batches/000000000001.json"


class StreamingShop:
    """A messy shop dataset whose streamed tables arrive out of order, in three chunks."""

    def __init__(self, folder, *streamed_tables):
        self.folder = str(folder)
        self.rows = {
            f"shop_{name}": rows for name, rows in generate_messy_tables(seed=2).items()
        }
        self._streamed = streamed_tables
        for table, rows in self.rows.items():
            random.Random(4).shuffle(rows)
            if table not in streamed_tables:
                self._write(table, "all", rows)

    def deliver(self, *chunk_ids):
        for table in self._streamed:
            for chunk_id in chunk_ids:
                self._write(table, chunk_id, self.rows[table][chunk_id::3])

    def _write(self, table, name, rows):
        folder = Path(self.folder, f"{table}.parquet")
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(build_arrow_table(table, rows), folder / f"{name}.parquet")


@pytest.fixture
def run_with_a_stop(spark, target, stopping_at):
    """Return a runner for three micro-batches; the second fails once between write and commit."""

    def run(job, shop, failing_table):
        shop.deliver(0)
        job(spark, shop.folder, target)
        shop.deliver(1, 2)
        with stopping_at(f"{failing_table}/{SECOND_BATCH_PATH}"):
            job(spark, shop.folder, target, files_per_batch=1)
        return job(spark, shop.folder, target, files_per_batch=1)

    return run


def test_daily_revenue(spark, tmp_path, target, run_with_a_stop):
    shop = StreamingShop(tmp_path / "shop", model.ORDERS)
    revenue_df = run_with_a_stop(stream_daily_revenue, shop, "daily_revenue")
    assert_matches_sql(revenue_df, shop.folder, sql.STREAM_DAILY_REVENUE)
    undated_ids = sorted(
        (row["id"],) for row in shop.rows[model.ORDERS] if not row["order_timestamp"]
    )
    assert (
        collect_sorted_tuples(spark.read.parquet(f"{target}/undated_orders"), "id")
        == undated_ids
    )


def test_order_completion(spark, tmp_path, target, run_with_a_stop):
    shop = StreamingShop(tmp_path / "shop", model.ORDERS, model.POSITIONS)
    orders_df = run_with_a_stop(stream_order_completion, shop, "early_lines")
    assert_matches_sql(orders_df, shop.folder, sql.STREAM_ORDER_COMPLETION)
    _, early_lines = open_completion_tables(spark, target)
    assert set(collect_sorted_tuples(early_lines.read(), "order_id")) == {(-99,)}


def test_routed_writes(spark, tmp_path, target, run_with_a_stop):
    shop = StreamingShop(tmp_path / "shop", model.WRITES)
    counts_df = run_with_a_stop(stream_route_tenant_writes, shop, "denied")
    assert_matches_sql(counts_df, shop.folder, sql.STREAM_ROUTE_TENANT_WRITES)
    allowed, denied = (
        collect_sorted_tuples(table.read(), "write_id")
        for table in open_routed_tables(spark, target)
    )
    write_ids = {(row["write_id"],) for row in shop.rows[model.WRITES]}
    assert sorted(allowed + denied) == sorted(write_ids)
    assert len(allowed) == sum(
        count for (count,) in collect_sorted_tuples(counts_df, "allowed")
    )
    assert Path(target, "allowed/session_tenant_id=1").is_dir()


def test_stock_levels_stream_cleans_up_temporary_tables(
    spark, tmp_path, run_with_a_stop
):
    shop = StreamingShop(tmp_path / "shop", model.WRITES)
    mtimes_before = get_file_mtimes(shared_folder(spark))
    levels_df = run_with_a_stop(stream_stock_levels, shop, "stock_levels")
    assert_matches_sql(levels_df, shop.folder, sql.STREAM_STOCK_LEVELS)
    assert get_file_mtimes(shared_folder(spark)) == mtimes_before


def test_consistency_alerts(spark, tmp_path, target):
    shop = StreamingShop(tmp_path / "shop", model.POSITIONS)
    for chunk_ids in ([0], [1, 2], []):
        shop.deliver(*chunk_ids)
        alerts_df = stream_consistency_alerts(
            spark, shop.folder, target, files_per_batch=1
        )
    assert_matches_sql(alerts_df, shop.folder, sql.STREAM_CONSISTENCY_ALERTS)


def test_stream_reads_partitioned_source(spark, messy_shop, tmp_path):
    orders_df = read_shop(spark, messy_shop).orders.selectExpr(
        "*", "id % 2 AS delivery"
    )
    orders_df.write.partitionBy("delivery", "tenant_id").parquet(
        f"{tmp_path}/{model.ORDERS}.parquet"
    )
    revenue_df = stream_daily_revenue(spark, str(tmp_path))
    assert_matches_sql(revenue_df, messy_shop, sql.STREAM_DAILY_REVENUE)


def test_resuming_stream_on_rewritten_table_raises(spark, tiny_shop, target):
    shop = read_shop(spark, tiny_shop)
    assert stream_consistency_alerts(spark, shop, target).count() == 4
    with shop.next_version(None, "rewrite") as snapshot:
        snapshot.write(model.POSITIONS, shop.positions)
    with pytest.raises(ValueError, match="new target"):
        stream_consistency_alerts(spark, snapshot.folder, target)
    with pytest.raises(ValueError, match="new target"):
        stream_daily_revenue(spark, shop, target)


def test_last_dump_file_by_name_takes_precedence_regardless_of_arrival_order(
    spark, tmp_path, target, stopping_at
):
    # Synthetic dump files, each with one deliberately malformed line.
    header = "COPY shop.stock (id, count) FROM stdin;"
    dump_dir = write_files(
        tmp_path / "dump", {"b.sql": [header, "1\t20", "1\t21", "2\tmany", "\\."]}
    )
    stream_dump_ingest(spark, dump_dir, target)
    write_files(dump_dir, {"a.sql": [header, "1\t10", "2\t11", "3"]})
    with stopping_at(f"shop_stock/{SECOND_BATCH_PATH}"):
        stream_dump_ingest(spark, dump_dir, target)
    lineage_df = stream_dump_ingest(spark, dump_dir, target)
    assert collect_sorted_tuples(lineage_df) == [
        ("stock", 1, "b.sql", 3, 3),
        ("stock", 2, "a.sql", 3, 1),
    ]
    stock_df = open_ingested_table(spark, target, "stock").read()
    assert collect_sorted_tuples(stock_df, "id stock_count") == [(1, 21), (2, 11)]
    quarantined_rows = collect_sorted_tuples(
        open_ingest_quarantine(spark, target).read(), "file_name reason"
    )
    assert quarantined_rows == [("a.sql", "field_count"), ("b.sql", "bad_value")]


def test_dump_file_split_across_micro_batches_fails_stream(spark, tmp_path):
    lines = make_dump_lines(
        {"a.sql": ["COPY shop.stock (id) FROM stdin;", "1", "2", "\\."]}
    )
    folder = tmp_path / f"{model.DUMP_LINES}.parquet"
    folder.mkdir()
    for name, chunk in (("one", lines[:2]), ("two", lines[2:])):
        pq.write_table(
            build_arrow_table(model.DUMP_LINES, chunk), folder / f"{name}.parquet"
        )
    with pytest.raises(Exception, match="a.sql are split over several micro-batches"):
        stream_dump_ingest(spark, str(tmp_path), files_per_batch=1)


def test_late_key_lookup_prunes_unrelated_range_partitions(spark, target, monkeypatch):
    monkeypatch.setattr("galleria.streaming.tables.KEYS_PER_RANGE", 100)
    table = KeyedTable(spark, target, "id bigint", ["id"], ranged_by="id")
    for batch_id in range(3):
        table.upsert(batch_id, spark.range(1000 * batch_id, 1000 * (batch_id + 1)))
    matched_df = table.read(
        near=BatchKeys(literal_dataframe(spark, [[7], [2999]], "id bigint"), "id")
    )
    assert collect_sorted_tuples(matched_df) == [(7,), (2999,)]
    assert {Path(file).parts[-3] for file in matched_df.inputFiles()} == {
        "key_range=0",
        "key_range=29",
    }


def test_compaction_limits_number_of_attempt_directories(spark, target):
    table = BatchTable(spark, target, "id bigint, odd bigint", ["odd"], compact_after=2)
    for n in range(12):
        table.append(n, literal_dataframe(spark, [(n, n % 2)], "id bigint, odd bigint"))
    assert collect_sorted_tuples(table.read()) == [(n, n % 2) for n in range(12)]
    assert len({Path(file).parent.name for file in table.read().inputFiles()}) <= 4


def test_append_is_idempotent_per_batch_id(spark, target):
    table = BatchTable(spark, target, "id bigint")
    for batch_id, size in [(0, 2), (1, 0), (2, 1), (2, 1)]:
        table.append(batch_id, spark.range(size))
    assert collect_sorted_tuples(table.read()) == [(0,), (0,), (1,)]
    assert collect_sorted_tuples(table.read(before=2)) == [(0,), (1,)]


def test_compaction_preserves_keyed_table_contents(spark, target):
    schema = "id bigint, note string, seen bigint"
    table = KeyedTable(spark, target, schema, ["id"], summed=["seen"], compact_after=2)
    for batch_id in range(6):
        rows = [
            (None, f"batch {batch_id}", 1),
            (batch_id % 4, None if batch_id == 4 else "x", 10),
        ]
        table.upsert(batch_id, literal_dataframe(spark, rows, schema))
    expected = [
        (None, "batch 5", 6),
        (0, None, 20),
        (1, "x", 20),
        (2, "x", 10),
        (3, "x", 10),
    ]
    assert collect_sorted_tuples(table.read()) == expected
