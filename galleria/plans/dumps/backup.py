"""Export a shop as a text dump and verify that the dump restores correctly."""

from __future__ import annotations

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import literal_dataframe, union_tables
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.copy_blocks import read_blocks
from galleria.sources.copy_rows import decode_rows, materialize_validated_lines
from galleria.sources.copy_writer import format_sequence_line, write_blocks
from galleria.sources.dump_layout import DEFAULT_SCHEMA, DUMP_NAMES, DUMP_TABLES
from galleria.sources.scratch import materialize, create_temp_folder
from galleria.sources.snapshot import Snapshot
from galleria.sources.text_lines import Dump, resolve_dump_location


def write_dump(
    shop: Shop,
    target: str | None = None,
    schema: str = DEFAULT_SCHEMA,
    compression: str | None = None,
) -> Snapshot:
    """Publish a shop as COPY text that ``restore`` can load losslessly.

    Writes one output per protected table, one for tenants if the shop has any, ``base`` for
    colors and sizes, and ``sequences`` for each table's last issued id. The word lists used
    to generate catalogs are not shop data and are excluded.
    ``compression`` is the codec for the table files, such as gzip.
    """
    outputs: dict[str, dict[str, DataFrame]] = {}
    for table, df in _get_tables_to_dump(shop).items():
        outputs.setdefault("base" if table in model.LOOKUP_KINDS else table, {})[
            table
        ] = df

    with shop.publishing(target, "dump", schema=schema) as snapshot:

        def write_output(name: str) -> None:
            writer = partial(
                write_blocks, outputs[name], schema, compression=compression
            )
            snapshot.produce(name, writer)

        def write_sequences(location: str) -> dict[str, Any]:
            lines = [["-- The last id issued for each table"]]
            for name in outputs:
                for table, metrics in snapshot.figures(name).items():
                    if issued_ids := {metrics["max_id"], shop.counters.get(table)} - {
                        None
                    }:
                        lines.append(
                            [format_sequence_line(table, schema, max(issued_ids))]
                        )
            literal_dataframe(shop.spark, lines, "line_text string").write.text(
                location
            )
            return {"figures": {"rows": len(lines)}}

        run_concurrently(shop.spark, *(partial(write_output, name) for name in outputs))
        snapshot.produce("sequences", write_sequences)
    return snapshot


def dump_dataset(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    schema: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Dump the whole shop as COPY text, then read back the protected tables' data lines."""
    snapshot = write_dump(read_shop(spark, source), target, schema)
    data_lines = {
        table: spark.read.text(snapshot.location(table)).filter(
            F.col("value").contains("\t")
        )
        for table in model.PROTECTED_TABLES
        if table in snapshot
    }
    row_id = F.substring_index("value", "\t", 1).cast("bigint")
    return union_tables(
        data_lines, row_id.alias("id"), F.col("value").alias("line_text")
    )


def verify_dump(
    spark: SparkSession,
    source: Source,
    dump: Dump | None = None,
    target: str | None = None,
) -> DataFrame:
    """Compare a shop with the rows restored from its dump, column by column.

    Returns per-table counts of identical, changed, lost and unexpected rows, and publishes the
    non-identical ids as ``differences``. If ``dump`` is omitted, a new one is written and verified.
    """
    shop = read_shop(spark, source)
    tables = _get_tables_to_dump(shop)
    input_paths = [] if dump is None else [resolve_dump_location(spark, dump)]
    with shop.publishing(target, "verify_dump", *input_paths) as snapshot:
        if dump is None:
            dump = write_dump(
                shop, create_temp_folder(spark), compression="gzip"
            ).folder
        checked = materialize_validated_lines(read_blocks(spark, dump).of(*DUMP_TABLES))
        comparisons = {
            table: _compare(table, df, checked) for table, df in tables.items()
        }
        outcomes_df = materialize(union_tables(comparisons, "id", "outcome", "count"))
        count_exprs = (
            F.expr(f"sum(if(outcome = '{outcome}', count, 0)) AS {outcome}_rows")
            for outcome in ("identical", "changed", "lost", "unexpected")
        )
        table_names_df = literal_dataframe(
            spark, ([table] for table in tables), "table_name string"
        )
        summary_df = table_names_df.join(
            outcomes_df.groupBy("table_name").agg(*count_exprs), "table_name", "left"
        )
        differences_df = outcomes_df.filter("outcome != 'identical'").drop("count")
        snapshot.write_all(
            {"summary": summary_df.fillna(0), "differences": differences_df}
        )
    return snapshot["summary"]


def _compare(table: str, stored: DataFrame, checked: DataFrame) -> DataFrame:
    """Count mismatched rows by ``id`` and ``outcome``, with a single count for identical rows."""
    restored_df = decode_rows(checked, DUMP_NAMES[table])
    match_condition = " AND ".join(
        f"stored.{name} <=> restored.{name}" for name in model.COLUMNS[table]
    )
    return (
        stored.alias("stored")
        .join(restored_df.alias("restored"), F.expr("stored.id = restored.id"), "full")
        .selectExpr(
            "coalesce(stored.id, restored.id) AS id",
            f"""CASE WHEN restored.id IS NULL THEN 'lost'
                     WHEN stored.id IS NULL THEN 'unexpected'
                     WHEN {match_condition} THEN 'identical'
                     ELSE 'changed' END AS outcome""",
        )
        .groupBy(F.expr("if(outcome = 'identical', NULL, id) AS id"), "outcome")
        .count()
    )


def _get_tables_to_dump(shop: Shop) -> dict[str, DataFrame]:
    lookups = {table: shop.lookup(kind) for table, kind in model.LOOKUP_KINDS.items()}
    return {**lookups, **shop.only([*model.PROTECTED_TABLES, model.TENANTS])}
