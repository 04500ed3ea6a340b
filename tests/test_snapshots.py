"""Test snapshot publishing, resuming after failure, and the lifecycle of temporary tables."""

from types import SimpleNamespace

import pytest

from galleria import CheckFailed, Shop, model, open_snapshot, read_shop
from galleria.plans.writes.policy import append_rows
from galleria.session import run_concurrently
from galleria.shop import MissingTable
from galleria.sources import scratch
from galleria.sources.snapshot import find_snapshot, publishing
from tests.support import (
    get_file_mtimes,
    make_records,
    collect_sorted_tuples,
    write_shop,
)


def two_outputs(spark, target, source, size=2):
    with publishing(spark, target, "two_outputs", source, size=size) as snapshot:
        snapshot.write("first", spark.range(size).withColumn("created", snapshot.now))
        snapshot.write("second", spark.range(size).withColumn("created", snapshot.now))
    return snapshot


def test_readers_see_previous_version_until_new_version_is_committed(
    spark, target, tiny_shop, stopping_at
):
    old_snapshot = two_outputs(spark, target, tiny_shop, size=1)
    with stopping_at("second.json"):
        two_outputs(spark, target, tiny_shop)
    assert open_snapshot(spark, target)["first"].count() == 1
    two_outputs(spark, target, tiny_shop)
    assert open_snapshot(spark, target)["first"].count() == 2
    assert open_snapshot(spark, old_snapshot.folder)["first"].count() == 1


def test_resumed_run_reuses_completed_outputs_and_timestamp(
    spark, target, tiny_shop, stopping_at
):
    with stopping_at("second.json"):
        two_outputs(spark, target, tiny_shop)
    assert find_snapshot(spark, target) is None
    mtimes_before = get_file_mtimes(f"{target}/v000001/first")
    snapshot = two_outputs(spark, target, tiny_shop)
    assert get_file_mtimes(snapshot.location("first")) == mtimes_before
    assert collect_sorted_tuples(snapshot["second"]) == collect_sorted_tuples(
        snapshot["first"]
    )


@pytest.mark.parametrize("change", ["setting", "input", "unknown input"])
def test_changed_settings_or_changed_or_unknown_input_start_new_version(
    spark, target, tmp_path, stopping_at, change
):
    source = None if change == "unknown input" else write_shop(tmp_path / "shop")
    with stopping_at("second.json"):
        two_outputs(spark, target, source)
    if change == "input":
        write_shop(source, labels=make_records("id", (1,)))
    snapshot = two_outputs(spark, target, source, size=3 if change == "setting" else 2)
    assert snapshot.folder.endswith("v000002")


def test_failed_check_prevents_publishing(spark, target):
    with pytest.raises(CheckFailed, match="3 findings"):
        with publishing(spark, target, "checked") as snapshot:
            snapshot.require_empty("findings", spark.range(3))
    with pytest.raises(FileNotFoundError):
        open_snapshot(spark, target)


def test_new_version_reuses_unchanged_tables_and_writes_modified_tables(
    spark, target, tiny_shop
):
    source_shop = read_shop(spark, tiny_shop)
    shop = source_shop.replace({model.LABELS: source_shop.labels.filter("id = 1")})
    with shop.next_version(target, "empty_stock") as snapshot:
        snapshot.write(model.STOCK, shop.stock.filter("false"))
    new_shop = read_shop(spark, target)
    assert set(new_shop) == set(model.SHOP_TABLES)
    assert (
        new_shop.parts[model.ORDERS][0].location
        == source_shop.parts[model.ORDERS][0].location
    )
    assert (
        new_shop.stock.count(),
        new_shop.labels.count(),
        new_shop.orders.count(),
    ) == (0, 1, 5)


def test_appends_are_incremental_and_compact_at_part_limit(
    spark, target, tiny_shop, monkeypatch
):
    monkeypatch.setattr("galleria.shop.MOST_PARTS", 3)
    shop = read_shop(spark, tiny_shop)
    write_stats = []
    for label_id in range(3, 7):
        with shop.next_version(target, "append") as snapshot:
            all_labels_df = append_rows(
                snapshot, shop, model.LABELS, spark.range(label_id, label_id + 1)
            )
        shop = read_shop(spark, target)
        write_stats.append(
            (snapshot.figures(model.LABELS)["rows"], len(shop.parts[model.LABELS]))
        )
    assert write_stats == [(1, 2), (1, 3), (3, 2), (1, 3)]
    for labels_df in (all_labels_df, shop.labels, shop.as_stored(model.LABELS)):
        assert collect_sorted_tuples(labels_df, "id") == [(n,) for n in range(1, 7)]


def test_publishing_report_to_source_folder_raises(spark, tiny_shop):
    with pytest.raises(ValueError, match="would hide the shop"):
        read_shop(spark, tiny_shop).publishing(tiny_shop, "report")


def test_missing_shop_or_table_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="neither shop tables"):
        read_shop(spark, str(tmp_path))
    with pytest.raises(MissingTable, match=model.ORDERS):
        Shop(spark, {}).orders.count()


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    mtimes_before = get_file_mtimes(scratch.shared_folder(spark))
    with scratch.temporary_tables(spark):
        (inner_df,) = run_concurrently(
            spark, lambda: scratch.materialize(spark.range(5))
        )
        with scratch.temporary_tables(spark):
            scratch.materialize(inner_df)
        assert inner_df.count() == 5
        assert get_file_mtimes(scratch.shared_folder(spark)) != mtimes_before
    assert get_file_mtimes(scratch.shared_folder(spark)) == mtimes_before
    assert outer_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(make_cluster_session({}))
