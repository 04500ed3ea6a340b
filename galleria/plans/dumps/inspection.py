"""Inspect a dump without restoring it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.functions.copy_text import INTEGER_PATTERN, NULL_FIELD
from galleria.operators.frames import literal_map, literal_dataframe
from galleria.sources.copy_blocks import CopyBlocks, read_blocks
from galleria.sources.copy_rows import (
    ID_FIELD_SQL,
    WIDTH_SQL,
    validate_lines,
    decode_rows,
    refuse_repeated_ids,
    get_rejected_lines,
    materialize_validated_lines,
)
from galleria.sources.dump_layout import CORE_DUMP_TABLES, DEFAULT_SCHEMA
from galleria.sources.scratch import materialize
from galleria.sources.snapshot import publishing
from galleria.sources.text_lines import LINE_KEY, Dump, resolve_dump_location


def read_dump_blocks(spark: SparkSession, dump: Dump) -> DataFrame:
    """List each COPY block with its columns, line counts and whether it is terminated."""
    blocks = read_blocks(spark, dump)
    block_key = ["file_name", "header_line"]
    counts_df = (
        blocks.data_lines()
        .groupBy(*block_key)
        .agg(
            F.count("*").alias("data_lines"),
            F.expr(f"count_if({WIDTH_SQL} != size(types))").alias("wrong_width"),
        )
    )
    return (
        blocks.index.join(counts_df, block_key, "left")
        .select(
            *block_key,
            "table_name",
            "column_list",
            "data_lines",
            "wrong_width",
            "is_terminated",
        )
        .fillna(0)
    )


def decode_dump_table(
    spark: SparkSession, dump: Dump, table: str, target: str | None = None
) -> DataFrame:
    """Decode one table's valid lines into typed rows with their source location.

    Duplicates are kept. Publishes the result as ``rows`` and the invalid lines as ``quarantine``.
    """
    location = resolve_dump_location(spark, dump)
    with publishing(
        spark, target, "decode_dump_table", location, table=table
    ) as snapshot:
        checked = materialize_validated_lines(read_blocks(spark, dump).of(table))
        decoded_df = decode_rows(checked, table, keep=LINE_KEY)
        snapshot.write_all(
            {"rows": decoded_df, "quarantine": get_rejected_lines(checked)}
        )
    return snapshot["rows"]


def decode_dump_orders(
    spark: SparkSession, dump: Dump, target: str | None = None
) -> DataFrame:
    """Decode a single-tenant dump's orders, with amounts as decimals and timestamps as instants."""
    return decode_dump_table(spark, dump, "order", target).drop("tenant_id")


def decode_dump_articles(
    spark: SparkSession, dump: Dump, target: str | None = None
) -> DataFrame:
    """Decode the catalog columns of a dump's articles, with full, unescaped descriptions."""
    articles_df = decode_dump_table(spark, dump, "articles", target)
    return articles_df.drop("created", "updated", "tenant_id")


def quarantine_dump_lines(
    spark: SparkSession, dump: Dump, target: str | None = None
) -> DataFrame:
    """Publish every line that a restore would reject, with the reason, so it can be repaired."""

    def build_quarantine() -> DataFrame:
        checked = materialize(
            validate_lines(read_blocks(spark, dump).of(*CORE_DUMP_TABLES))
        )
        return get_rejected_lines(refuse_repeated_ids(checked))

    with publishing(
        spark, target, "quarantine_dump_lines", resolve_dump_location(spark, dump)
    ) as snapshot:
        return snapshot.write("quarantine", build_quarantine)


def check_dump_sequences(
    spark: SparkSession, dump: Dump, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Compare each table's dumped sequence value with its ids and compute the next safe id.

    Only sequences in the database ``schema`` are considered.
    """
    blocks = read_blocks(spark, dump)
    counters = _read_id_counters(blocks, schema)
    counter = literal_map(counters)[F.col("table_name")]
    id_above_counter = F.when(counter.isNull() | (F.col("id") > counter), F.col("id"))
    id_stats_df = (
        validate_lines(blocks.of(*CORE_DUMP_TABLES))
        .groupBy("table_name")
        .agg(
            F.max("id").alias("max_id"),
            F.count_distinct(id_above_counter).alias("ids_above"),
        )
    )
    return (
        literal_dataframe(
            spark, counters.items(), "table_name string, sequence_value bigint"
        )
        .join(id_stats_df, "table_name", "left")
        .fillna(0, ["ids_above"])
        .selectExpr("*", "try_add(greatest(sequence_value, max_id, 0), 1) AS next_id")
    )


def _read_id_counters(blocks: CopyBlocks, schema: str) -> dict[str, int | None]:
    max_counters = dict(
        blocks.id_counters(schema).groupBy("table_name").max("counter").collect()
    )
    return {table: max_counters.get(table) for table in CORE_DUMP_TABLES}


def dump_totals(
    spark: SparkSession, dump: Dump, schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return each table's ``dumped_counter``, data line count and maximum id."""
    blocks = read_blocks(spark, dump)
    counters = _read_id_counters(blocks, schema).items()
    line_stats = validate_lines(blocks.of(*CORE_DUMP_TABLES)).groupBy("table_name")
    line_stats = line_stats.agg(
        F.count("*").alias("row_count"), F.max("id").alias("max_id")
    )
    counters_df = literal_dataframe(
        spark, counters, "table_name string, dumped_counter bigint"
    )
    return counters_df.join(line_stats, "table_name", "left").fillna(0, ["row_count"])


def check_primary_keys(spark: SparkSession, dump: Dump) -> DataFrame:
    """Report duplicate and null ids in a dump, with line, variant and file counts for each.

    A line is included if it has the expected field count and a parsable id, even if other fields
    are invalid. Ids are counted first, so only the text of candidate lines is checked and shuffled.
    """
    lines_df = (
        read_blocks(spark, dump)
        .of(*CORE_DUMP_TABLES)
        .data_lines()
        .selectExpr("*", f"{ID_FIELD_SQL} AS field")
        .selectExpr("*", "try_cast(field AS bigint) AS id")
    )
    id_counts_df = lines_df.groupBy("table_name", "id").count()
    candidate_ids_df = materialize(
        id_counts_df.filter("count > 1 OR id IS NULL").toDF("table", "key", "count")
    )
    is_integer = rf"field RLIKE r'\A{INTEGER_PATTERN}\z' AND id IS NOT NULL"
    return (
        lines_df.join(
            candidate_ids_df, F.expr("table_name = table AND id <=> key"), "left_semi"
        )
        .transform(materialize)
        .filter(f"{WIDTH_SQL} = size(types) AND ({is_integer} OR field = {NULL_FIELD})")
        .groupBy("table_name", "id")
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("line_text").alias("variants"),
            F.count_distinct("file_name").alias("files"),
        )
        .filter("copies > 1 OR id IS NULL")
    )
