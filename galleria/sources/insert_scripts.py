"""Read seed data from INSERT scripts: a header line followed by one VALUES tuple per line."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.copy_text import INTEGER_PATTERN, is_valid_sql, parse_sql
from galleria.sources.dump_layout import (
    DUMP_TABLES,
    TABLE_NAME_PATTERN,
    header_layout_sql,
    header_names_sql,
)
from galleria.sources.scratch import materialize
from galleria.sources.text_lines import LINE_KEY

_HEADER_PATTERN = (
    rf"\AINSERT INTO\s+{TABLE_NAME_PATTERN}\s*\(([^()]*)\)(?:\s+VALUES)?\s*\z"
)
# Possessive quantifiers prevent a stack overflow in the regex engine on long strings.
_VALUE_PATTERN = rf"{INTEGER_PATTERN}|null|'[^']*+(?:''[^']*+)*+'"
_TUPLE_PATTERN = (
    rf"\A(?:VALUES)? *\((?:{_VALUE_PATTERN})(?:, (?:{_VALUE_PATTERN}))*+\)[,;]\z"
)

_DECODE_LITERALS_SQL = r"""transform(literals, literal -> CASE
    WHEN startswith(literal, '\'')
        THEN replace(substring(literal, 2, length(literal) - 2), '\'\'', '\'')
    WHEN literal != 'null' THEN literal END)"""


def read_tuples(lines_df: DataFrame, tables: Iterable[str] | None = None) -> DataFrame:
    """Parse and validate the INSERT tuples in ``lines_df``, optionally only for ``tables``.

    ``contents`` holds the values as strings, in the order of the header's ``names``. It is null
    when the rejection ``reason`` is malformed or field_count. The other reasons are bad_value,
    with the invalid column in ``column_name``, and null_id for an explicitly null id.
    """
    headers_df = _parse_script_headers(lines_df)
    if tables is not None:
        headers_df = headers_df.filter(F.col("table_name").isin(*tables))
    text = F.col("line_text")
    literals = F.when(
        text.rlike(_TUPLE_PATTERN), F.regexp_extract_all(text, F.lit(_VALUE_PATTERN), 0)
    )
    is_invalid = f"content IS NOT NULL AND NOT {is_valid_sql('content', 'code')}"
    first_invalid = f"array_position(zip_with(contents, types, (content, code) -> {is_invalid}), true)"
    return (
        lines_df.filter("line_no > 1")
        .join(materialize(headers_df), "file_name")
        .withColumn("literals", literals)
        .selectExpr(
            "*",
            f"if(size(literals) = size(names), {_DECODE_LITERALS_SQL}, NULL) AS contents",
        )
        .selectExpr(
            "*",
            f"int({first_invalid}) AS first_bad",
            "try_cast(get(contents, places[0] - 1) AS bigint) AS id",
        )
        .selectExpr(
            *LINE_KEY,
            "table_name",
            "if(first_bad = 0, id, NULL) AS id",
            """CASE WHEN literals IS NULL THEN 'malformed'
                    WHEN contents IS NULL THEN 'field_count'
                    WHEN first_bad > 0 THEN 'bad_value'
                    WHEN places[0] > 0 AND id IS NULL THEN 'null_id' END AS reason""",
            "get(names, first_bad - 1) AS column_name",
            "line_text",
            "names",
            "contents",
            "places",
        )
    )


def read_value_lists(spark: SparkSession, script_path: str) -> DataFrame:
    """Parse the tuples of free-form INSERT statements, each with its ``table_name``.

    Tuples may share a line and strings may span lines, so each file is read whole; use this only
    for small files. ``place`` orders the tuples within a file. ``contents`` is null if
    ``tuple_text`` is malformed.
    """
    insert_regex = (
        rf"(?i:INSERT\s+INTO)\s+{TABLE_NAME_PATTERN}\s*(?:\([^()]*\)\s*)?(?i:VALUES)"
    )
    tuple_regex = rf"\(\s*(?:{_VALUE_PATTERN})(?:\s*,\s*(?:{_VALUE_PATTERN}))*+\s*\)"
    token_regex = (
        rf"{insert_regex}|{tuple_regex}(?=\s*(?:[,;]|\z))|\([^\n)]*+\)?|--[^\n]*+|;"
    )
    tokens_df = spark.read.text(script_path, wholetext=True).select(
        F.col("_metadata.file_name"),
        F.posexplode(F.regexp_extract_all("value", F.lit(token_regex), 0)).alias(
            "place", "tuple_text"
        ),
    )
    text = F.col("tuple_text")
    insert_table = F.when(
        ~text.rlike(r"\A[(-]"),
        F.translate(F.regexp_extract(text, insert_regex, 1), '"', ""),
    )
    table_name = F.last(insert_table, True).over(
        Window.partitionBy("file_name").orderBy("place")
    )
    literals = F.when(
        text.rlike(rf"\A{tuple_regex}\z"),
        F.regexp_extract_all(text, F.lit(_VALUE_PATTERN), 0),
    )
    tuples_df = tokens_df.withColumn("table_name", F.lower(table_name)).filter(
        text.startswith("(")
    )
    return tuples_df.withColumn("literals", literals).selectExpr(
        "* EXCEPT (literals)", f"{_DECODE_LITERALS_SQL} AS contents"
    )


def _parse_script_headers(lines_df: DataFrame) -> DataFrame:
    headers_df = lines_df.filter(
        (F.col("line_no") == 1) & F.col("line_text").rlike(_HEADER_PATTERN)
    )
    return headers_df.select(
        "file_name",
        F.translate(F.regexp_extract("line_text", _HEADER_PATTERN, 1), '"', "").alias(
            "table_name"
        ),
        F.regexp_extract("line_text", _HEADER_PATTERN, 2).alias("column_list"),
    ).selectExpr(
        "file_name",
        "table_name",
        f"{header_names_sql('column_list')} AS names",
        *header_layout_sql("table_name", "column_list"),
    )


def cast_tuples(tuples_df: DataFrame, dumped_table: str, now: Column) -> DataFrame:
    """Cast a table's accepted tuples to its declared columns, keeping file_name and line_no.

    An omitted ``created`` defaults to ``now``. Other omitted columns, including id, are null.
    """
    typed_columns = []
    for i, (column, data_type) in enumerate(
        model.COLUMNS[DUMP_TABLES[dumped_table]].items()
    ):
        value = F.expr(parse_sql(f"get(contents, places[{i}] - 1)", data_type))
        if column == "created":
            value = F.when(F.col("places")[i] == 0, now).otherwise(value)
        typed_columns.append(value.alias(column))
    accepted_df = tuples_df.filter(f"table_name = '{dumped_table}' AND reason IS NULL")
    return accepted_df.select(*LINE_KEY, *typed_columns)
