"""Restore a shop from its text dump."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.draws import DEFAULT_SEED
from galleria.operators.frames import literal_columns, literal_dataframe, union_all
from galleria.plans.migration.migrate import migrate_shop
from galleria.plans.quality.constraints import check_domains, check_foreign_keys
from galleria.plans.writes.policy import with_defaults
from galleria.session import run_concurrently
from galleria.shop import Shop
from galleria.sources.copy_blocks import CopyBlocks, read_blocks
from galleria.sources.copy_rows import (
    decode_rows,
    refuse_repeated_ids,
    get_rejected_lines,
    materialize_and_count_lines,
)
from galleria.sources.dump_layout import (
    CORE_DUMP_TABLES,
    DEFAULT_SCHEMA,
    DUMP_NAMES,
    DUMP_TABLES,
)
from galleria.sources.snapshot import CheckFailed, Snapshot, publishing
from galleria.sources.text_lines import Dump, resolve_dump_location

_LINE_REPORTS = (
    "quarantine",
    "line_counts",
    "cut_off_blocks",
    "missing_tables",
    "dumped_counters",
)


def restore(
    spark: SparkSession,
    dump: Dump,
    target: str | None = None,
    multi_tenant: bool = False,
    seed: int = DEFAULT_SEED,
    schema: str = DEFAULT_SCHEMA,
) -> Snapshot:
    """Load a dump's COPY blocks into typed tables and publish them as a shop.

    Rows are deduplicated by id, keeping the first; duplicate and invalid lines go to
    ``quarantine``. Foreign key and domain constraints are checked after loading, because customers
    and addresses reference each other. Violating rows are still loaded, and are listed in
    ``dangling_references`` and ``undeclared_values``.
    ``missing_tables`` and ``cut_off_blocks`` show whether the dump was complete.

    The id counters of the database ``schema`` are restored so that later inserts never reuse an
    id. ``id_counters`` lists them and flags any that were absent or below their table's maximum id.

    With ``multi_tenant``, three tenants are added and all rows are migrated to them. Affected
    tables are first staged as ``as_dumped_<table>``; foreign keys are checked after the migration.
    """
    outputs = {table: table for table in DUMP_NAMES}
    if multi_tenant:
        staged_tables = (model.TENANTS, *model.TENANT_COLUMN_TABLES)
        outputs.update({table: f"as_dumped_{table}" for table in staged_tables})
    settings = {"multi_tenant": multi_tenant, "seed": seed, "schema": schema}
    with publishing(
        spark, target, "restore", resolve_dump_location(spark, dump), **settings
    ) as snapshot:
        shop = _load_tables(snapshot, dump, outputs, schema)
        tasks = [
            partial(
                snapshot.write, "undeclared_values", partial(check_domains, spark, shop)
            ),
            partial(_write_id_counters, snapshot, outputs),
            partial(_reconcile_row_counts, snapshot, outputs),
            partial(snapshot.write, model.LOOKUPS, shop.lookups),
        ]
        if multi_tenant:
            tasks.append(partial(_migrate_to_multi_tenant, snapshot, shop, seed))
        else:
            find_dangling_references = partial(check_foreign_keys, spark, shop)
            tasks.append(
                partial(snapshot.write, "dangling_references", find_dangling_references)
            )
        run_concurrently(spark, *tasks)
    return snapshot


def restore_dump(
    spark: SparkSession, dump: Dump, target: str | None = None
) -> DataFrame:
    """Restore a dump and return per-table counts of invalid, duplicate and loaded lines."""
    return restore(spark, dump, target)["summary"]


def restore_multi_tenant(
    spark: SparkSession, dump: Dump, target: str | None = None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Restore a single-tenant dump, split it across three tenants and return per-tenant row counts.

    Labels are excluded from the result because their tenant assignment depends on the seed.
    """
    counts_df = restore(spark, dump, target, multi_tenant=True, seed=seed)[
        "rows_per_tenant"
    ]
    return counts_df.filter(F.col("table_name") != model.LABELS).replace(
        DUMP_NAMES, subset="table_name"
    )


def to_lookup_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Convert dumped colors and sizes to the schema of the shop's lookups table."""
    return union_all(
        with_defaults(
            tables[table].select("*", *literal_columns(kind=kind)), model.LOOKUPS
        )
        for table, kind in model.LOOKUP_KINDS.items()
        if table in tables
    )


def _load_tables(
    snapshot: Snapshot, dump: Dump, outputs: Mapping[str, str], schema: str
) -> Shop:
    """Write each table under its name in ``outputs``, along with the dump validation reports."""
    if pending_tables := _get_pending_tables(snapshot, outputs):
        blocks = read_blocks(snapshot.spark, dump)
        counter_exprs = {
            dump_table: F.max(
                F.when(F.col("table_name") == dump_table, F.col("counter"))
            )
            for dump_table in DUMP_TABLES
        }
        (lines_df, data_lines), *_ = run_concurrently(
            snapshot.spark,
            lambda: materialize_and_count_lines(blocks.of(*pending_tables)),
            lambda: snapshot.write(
                "dumped_counters", blocks.id_counters(schema), figures=counter_exprs
            ),
            partial(_write_block_reports, snapshot, blocks),
        )
        checked = refuse_repeated_ids(lines_df)
        table_builders = {
            outputs[DUMP_TABLES[dump_table]]: partial(decode_rows, checked, dump_table)
            for dump_table in pending_tables
            if dump_table in CORE_DUMP_TABLES or dump_table in blocks.tables
        }
        run_concurrently(
            snapshot.spark,
            partial(
                snapshot.write_all, table_builders, figures={"max_id": F.max("id")}
            ),
            partial(_write_line_reports, snapshot, checked, data_lines),
        )
    loaded_tables = {
        table: snapshot[name] for table, name in outputs.items() if name in snapshot
    }
    return Shop(
        snapshot.spark, {**loaded_tables, model.LOOKUPS: to_lookup_rows(loaded_tables)}
    )


def _get_pending_tables(snapshot: Snapshot, outputs: Mapping[str, str]) -> list[str]:
    """Return the dump tables that still need to be read; a resumed run may skip some or all."""
    if not all(report in snapshot for report in _LINE_REPORTS):
        return list(DUMP_TABLES)
    expected_tables = (
        CORE_DUMP_TABLES if "tenants" in _get_missing_tables(snapshot) else DUMP_TABLES
    )
    return [
        dump_table
        for dump_table in expected_tables
        if outputs[DUMP_TABLES[dump_table]] not in snapshot
    ]


def _write_block_reports(snapshot: Snapshot, blocks: CopyBlocks) -> None:
    table_names_df = literal_dataframe(
        snapshot.spark,
        ([dump_table] for dump_table in DUMP_TABLES),
        "table_name string",
    )
    snapshot.write(
        "missing_tables",
        table_names_df.filter(~F.col("table_name").isin(list(blocks.tables))),
        figures={"names": F.collect_list("table_name")},
    )
    truncated_df = blocks.index.filter("NOT is_terminated")
    snapshot.write(
        "cut_off_blocks", truncated_df.select("file_name", "header_line", "table_name")
    )


def _write_line_reports(
    snapshot: Snapshot, checked: DataFrame, data_lines: Mapping[str, int]
) -> None:
    """Write the rejected lines, counting them during the write to avoid a second scan."""
    reject_conditions = {
        "invalid": "reason != 'repeated_id'",
        "repeated": "reason = 'repeated_id'",
    }
    count_exprs = {
        f"{kind}_{dump_table}": F.expr(
            f"count_if(table_name = '{dump_table}' AND {condition})"
        )
        for dump_table in DUMP_TABLES
        for kind, condition in reject_conditions.items()
    }
    snapshot.write("quarantine", get_rejected_lines(checked), figures=count_exprs)
    reject_counts = snapshot.figures("quarantine")
    rows = (
        (
            dump_table,
            data_lines.get(dump_table, 0),
            *(reject_counts[f"{kind}_{dump_table}"] for kind in reject_conditions),
        )
        for dump_table in DUMP_TABLES
    )
    schema = "table_name string, data_lines bigint, invalid_lines bigint, repeated_lines bigint"
    snapshot.write("line_counts", literal_dataframe(snapshot.spark, rows, schema))


def _get_missing_tables(snapshot: Snapshot) -> list[str]:
    return snapshot.figures("missing_tables")["names"]


def _write_id_counters(snapshot: Snapshot, outputs: Mapping[str, str]) -> None:
    """Set each loaded table's id counter to the greatest of 0, its dumped value and its max id."""
    rows = []
    for dump_table, table in DUMP_TABLES.items():
        if outputs[table] in snapshot:
            dumped_counter = snapshot.figures("dumped_counters")[dump_table]
            max_id = snapshot.figures(outputs[table])["max_id"]
            snapshot.counters[table] = max(0, dumped_counter or 0, max_id or 0)
            rows.append((dump_table, dumped_counter, max_id, snapshot.counters[table]))
    schema = "table_name string, dumped_counter bigint, max_id bigint, restored_counter bigint"
    finding_expr = """CASE WHEN dumped_counter IS NULL THEN 'absent'
                      WHEN dumped_counter < max_id THEN 'behind' END AS finding"""
    counters_df = literal_dataframe(snapshot.spark, rows, schema).selectExpr(
        "*", finding_expr
    )
    snapshot.write("id_counters", counters_df)


def _reconcile_row_counts(snapshot: Snapshot, outputs: Mapping[str, str]) -> None:
    """Reconcile each table's line counts with its loaded rows; raise ``CheckFailed`` on mismatch."""

    def get_load_stats(dump_table: str, name: str) -> tuple:
        metrics = (
            snapshot.figures(name) if name in snapshot else {"rows": 0, "max_id": None}
        )
        return (
            dump_table,
            dump_table not in _get_missing_tables(snapshot),
            metrics["rows"],
            metrics["max_id"],
        )

    load_stats_df = literal_dataframe(
        snapshot.spark,
        (
            get_load_stats(dump_table, outputs[table])
            for dump_table, table in DUMP_TABLES.items()
        ),
        "table_name string, present boolean, loaded_rows bigint, max_id bigint",
    )
    count_cols = ["data_lines", "invalid_lines", "repeated_lines"]
    summary_df = (
        load_stats_df.join(snapshot["line_counts"], "table_name", "left")
        .fillna(0, count_cols)
        .select("table_name", "present", *count_cols, "loaded_rows", "max_id")
    )
    mismatch_count = F.expr(
        "count_if(data_lines != invalid_lines + repeated_lines + loaded_rows)"
    )
    snapshot.write("summary", summary_df, figures={"unaccounted": mismatch_count})
    if snapshot.figures("summary")["unaccounted"]:
        raise CheckFailed(
            f"Lines and rows don't add up in {snapshot.location('summary')}"
        )


def _migrate_to_multi_tenant(snapshot: Snapshot, shop: Shop, seed: int) -> None:
    tables = {name: shop[name].drop("tenant_id") for name in model.PROTECTED_TABLES}
    migrate_shop(
        snapshot, Shop(shop.spark, {**tables, model.LOOKUPS: shop.lookups}), seed
    )
