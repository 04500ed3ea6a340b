"""Validate the data lines of COPY blocks and decode the valid ones into typed rows.

Each line carries its header's column layout, so a single pass validates all tables, even when
column order and column names vary between files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.copy_text import (
    NULL_FIELD,
    decode_sql,
    is_safe_line_sql,
    is_valid_sql,
)
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import splittable
from galleria.sources import storage
from galleria.sources.copy_blocks import CopyBlocks
from galleria.sources.dump_layout import DUMP_TABLES, header_names_sql
from galleria.sources.scratch import materialize
from galleria.sources.text_lines import LINE_KEY

FIELDS_SQL = r"split(line_text, '\t', -1)"
WIDTH_SQL = r"(octet_length(line_text) - octet_length(replace(line_text, '\t')) + 1)"
ID_FIELD_SQL = r"substring_index(substring_index(line_text, '\t', places[0]), '\t', -1)"

QUARANTINE_COLUMNS = {
    "file_name": "string",
    "line_no": "bigint",
    "table_name": "string",
    "reason": "string",
    "column_name": "string",
    "line_text": "string",
}

_MAX_FAST_PATH_LAYOUTS = 48


def validate_lines(blocks: CopyBlocks) -> DataFrame:
    """Return the data lines, each with an ``id`` if valid or a rejection ``reason`` if not.

    The reason is the first of field_count, bad_value and null_id that applies. For bad_value,
    ``column_name`` is the leftmost invalid column.
    """
    is_invalid = f"field != {NULL_FIELD} AND NOT {is_valid_sql('field', 'code')}"
    invalid_flags = f"zip_with({FIELDS_SQL}, types, (field, code) -> {is_invalid})"
    return (
        _flag_fast_path_lines(blocks)
        .selectExpr(
            "*",
            f"try_cast({ID_FIELD_SQL} AS bigint) AS id",
            f"""CASE WHEN is_safe THEN 0
                     WHEN {WIDTH_SQL} = size(types) THEN int(array_position({invalid_flags}, true))
                END AS first_bad""",
        )
        .selectExpr(
            *LINE_KEY,
            "table_name",
            "if(first_bad = 0, id, NULL) AS id",
            """CASE WHEN first_bad IS NULL THEN 'field_count'
                    WHEN first_bad > 0 THEN 'bad_value'
                    WHEN id IS NULL THEN 'null_id' END AS reason""",
            f"if(first_bad > 0, {header_names_sql('column_list')}[first_bad - 1], NULL)"
            " AS column_name",
            "line_text",
            "places",
        )
    )


def _flag_fast_path_lines(blocks: CopyBlocks) -> DataFrame:
    """Return the data lines, with ``is_safe`` set where a whole-line match proves them valid.

    This is cheaper than per-field validation, which remains the fallback for lines with unusual
    values or less common layouts.
    """
    layout_counts_df = (
        blocks.index.filter("size(types) > 0")
        .groupBy("types")
        .agg(F.sum(F.col("last_line") - F.col("header_line")).alias("lines"))
        .orderBy(F.desc("lines"))
    )
    layouts = [row["types"] for row in layout_counts_df.take(_MAX_FAST_PATH_LAYOUTS)]
    if not layouts:
        return blocks.data_lines(is_safe=F.lit(False))
    layouts_sql = ", ".join(f"array({', '.join(map(str, codes))})" for codes in layouts)
    when_clauses = " ".join(
        f"WHEN {layout_id} THEN {is_safe_line_sql('line_text', codes)}"
        for layout_id, codes in enumerate(layouts, 1)
    )
    lines_df = blocks.data_lines(
        layout=F.expr(f"array_position(array({layouts_sql}), types)")
    )
    return lines_df.withColumn("is_safe", F.expr(f"CASE layout {when_clauses} END"))


def materialize_validated_lines(blocks: CopyBlocks) -> DataFrame:
    """Materialize ``validate_lines`` partitioned by table, so each table reads only its lines."""
    return materialize_and_count_lines(blocks)[0]


def materialize_and_count_lines(blocks: CopyBlocks) -> tuple[DataFrame, dict[str, int]]:
    """Like ``materialize_validated_lines``, but also count lines per table in the same pass."""
    count_exprs = {
        table: F.expr(f"count_if(table_name = '{table}')") for table in blocks.tables
    }
    validated_df, observation = storage.observe_metrics(
        validate_lines(blocks), count_exprs
    )
    stored_df = materialize(
        validated_df, ["table_name"] if len(count_exprs) > 1 else [], dense=True
    )
    metrics = observation.get
    return stored_df, {table: metrics[table] for table in count_exprs}


def refuse_repeated_ids(checked: DataFrame, keep_last: bool = False) -> DataFrame:
    """Flag duplicates as repeated_id, accepting the first (or last) valid line per table and id.

    Adds ``versions``, the number of valid lines for that key. ``checked`` is scanned several
    times, but only its ids are shuffled as long as the duplicate ids can be broadcast.
    """
    key = ["table_name", "id"]
    line_key = F.struct(*LINE_KEY)
    duplicates_df = materialize(
        checked.filter("id IS NOT NULL").groupBy(*key).count().filter("count > 1")
    )
    survivors_df = (
        splittable(checked.join(duplicates_df, key, "left_semi"))
        .groupBy(*key)
        .agg(
            *aliased_columns(
                winner=F.max(line_key) if keep_last else F.min(line_key),
                versions=F.count("*"),
            )
        )
    )
    reason = F.when(line_key != F.col("winner"), "repeated_id").otherwise(
        F.col("reason")
    )
    flagged_df = checked.join(materialize(survivors_df), key, "left").withColumn(
        "reason", reason
    )
    return flagged_df.drop("winner").fillna(1, ["versions"])


def get_rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the rejected lines verbatim, with their source location and rejection reason."""
    return checked.filter("reason IS NOT NULL").select(*QUARANTINE_COLUMNS)


def decode_rows(
    checked: DataFrame, dumped_table: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Decode a dump table's accepted lines into its declared columns, after the ``keep`` ones."""
    columns = model.COLUMNS[DUMP_TABLES[dumped_table]]
    field_exprs = (
        f"get(fields, places[{i}] - 1) AS {column}" for i, column in enumerate(columns)
    )
    decode_exprs = (
        f"{decode_sql(column, dtype)} AS {column}" for column, dtype in columns.items()
    )
    return (
        checked.filter(f"table_name = '{dumped_table}' AND reason IS NULL")
        .selectExpr(*keep, "places", f"{FIELDS_SQL} AS fields")
        .selectExpr(*keep, *field_exprs)
        .selectExpr(*keep, *decode_exprs)
    )
