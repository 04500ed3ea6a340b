"""Load seed data from INSERT scripts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.ordering import add_row_numbers
from galleria.plans.dumps.restore import to_lookup_rows
from galleria.plans.writes.policy import append_rows
from galleria.session import run_concurrently
from galleria.shop import Source, read_shop
from galleria.sources.copy_rows import refuse_repeated_ids, get_rejected_lines
from galleria.sources.dump_layout import DUMP_TABLES
from galleria.sources.insert_scripts import read_tuples, cast_tuples
from galleria.sources.scratch import materialize
from galleria.sources.snapshot import Snapshot, publishing
from galleria.sources.text_lines import (
    LINE_KEY,
    Dump,
    resolve_dump_location,
    read_dump_lines,
)

_SEEDED_TABLES = ("labels", "customer", "address")


def load_insert_scripts(
    spark: SparkSession, dump: Dump, target: str | None = None
) -> DataFrame:
    """Publish the tables populated by INSERT scripts and return each tuple's values as text.

    A tuple that is malformed or has the wrong number of fields yields a single row with a null
    column name and value. See ``write_seeded_tables`` for the published tables.
    """
    tuples = materialize(read_tuples(read_dump_lines(spark, dump)))
    with publishing(
        spark, target, "load_insert_scripts", resolve_dump_location(spark, dump)
    ) as snapshot:
        tables = write_seeded_tables(snapshot, tuples)
        if tables.keys() & model.LOOKUP_KINDS:
            snapshot.write(model.LOOKUPS, to_lookup_rows(tables))
    return tuples.selectExpr(
        *LINE_KEY,
        "table_name",
        "inline_outer(arrays_zip(names, contents)) AS (column_name, value_text)",
    )


def write_seeded_tables(snapshot: Snapshot, tuples: DataFrame) -> dict[str, DataFrame]:
    """Write materialized tuples as typed tables and return the tables by name.

    Labels, customers and addresses are always written; other tables only if they have a script.
    Missing ids are assigned in script order, starting from 1 or after the highest explicit id.
    Rejected tuples go to ``quarantine``, and later duplicates of an id go to ``repeated_ids``.
    """
    id_stats = (
        tuples.filter(F.col("table_name").isin(*DUMP_TABLES) & F.col("reason").isNull())
        .groupBy("table_name")
        .agg(
            F.zeroifnull(F.max("id")).alias("last_id"),
            F.expr("any(id IS NULL) AS lacks_ids"),
        )
    )
    validated, stats_rows = run_concurrently(
        snapshot.spark, partial(refuse_repeated_ids, tuples), id_stats.collect
    )
    last_ids = {
        row["table_name"]: row["last_id"] for row in stats_rows if row["lacks_ids"]
    }

    def build_typed_table(dump_table: str) -> DataFrame:
        rows = cast_tuples(validated, dump_table, snapshot.now)
        if dump_table in last_ids:
            numbered = add_row_numbers(
                rows.filter("id IS NULL"), LINE_KEY, "id", last_ids[dump_table]
            )
            rows = rows.filter("id IS NOT NULL").unionByName(numbered)
        return rows.drop(*LINE_KEY)

    dump_tables = [*_SEEDED_TABLES, *(row["table_name"] for row in stats_rows)]
    builders = {
        DUMP_TABLES[dump_table]: partial(build_typed_table, dump_table)
        for dump_table in dump_tables
    }
    duplicates = validated.filter("reason = 'repeated_id'")
    reports = {
        "quarantine": get_rejected_lines(tuples),
        "repeated_ids": duplicates.select("table_name", "id", *LINE_KEY, "line_text"),
    }
    written = snapshot.write_all({**builders, **reports})
    return {table: written[table] for table in builders}


def append_labels_with_ids(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dump: Dump | None = None,
) -> DataFrame:
    """Append labels from INSERT scripts, with no tenant and ids following the table's highest id.

    Scripts are read from ``dump``, which defaults to the source's dump lines. Returns all labels
    after the append. Invalid tuples go to ``quarantine`` and do not consume an id.
    """
    shop = read_shop(spark, source)
    dump = shop.dump if dump is None else dump
    location = resolve_dump_location(spark, dump)
    with shop.next_version(target, "append_labels_with_ids", location) as snapshot:
        tuples, last_id = run_concurrently(
            spark,
            lambda: materialize(read_tuples(read_dump_lines(spark, dump), ["labels"])),
            partial(shop.last_id, model.LABELS),
        )

        def build_new_labels() -> DataFrame:
            labels = cast_tuples(tuples, "labels", snapshot.now).select(
                *LINE_KEY, "name", "slug_name"
            )
            return add_row_numbers(labels, LINE_KEY, "id", last_id)

        run_concurrently(
            spark,
            partial(append_rows, snapshot, shop, model.LABELS, build_new_labels),
            partial(snapshot.write, "quarantine", get_rejected_lines(tuples)),
        )
    return (
        snapshot[model.LABELS].drop("icon").withColumn("is_new", F.col("id") > last_id)
    )
