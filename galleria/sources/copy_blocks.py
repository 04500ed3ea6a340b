"""Index the COPY blocks of a dump and assign data lines to them.

Only headers and terminators are sorted. Data lines are matched to their block with a range
join, so neither a file nor a block has to fit in a single task.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galleria.functions.copy_text import INTEGER_PATTERN
from galleria.sources.dump_layout import (
    DUMP_TABLES,
    TABLE_NAME_PATTERN,
    header_layout_sql,
)
from galleria.sources.scratch import materialize_with_metrics
from galleria.sources.text_lines import Dump, read_dump_lines

TERMINATOR = "\\."


@dataclass(frozen=True)
class CopyBlocks:
    """A dump's ``lines`` and an ``index`` of its COPY blocks.

    The index has file_name, header_line, last_line, table_name, column_list, is_terminated, and
    the ``types`` and ``places`` columns from ``header_layout_sql``. ``tables`` holds the dump
    names of the shop tables found in headers. ``mean_length`` is the mean line count per block.
    """

    lines: DataFrame
    index: DataFrame
    tables: frozenset[str]
    mean_length: int

    def of(self, *tables: str) -> CopyBlocks:
        """Filter the blocks to the given dump tables."""
        index_df = self.index.filter(F.col("table_name").isin(*tables))
        return replace(self, index=index_df, tables=self.tables.intersection(tables))

    def data_lines(self, **block_columns: Column) -> DataFrame:
        """Return the data lines with their block's index columns and any ``block_columns``."""
        return self._join(self.lines, self.index.withColumns(block_columns), "inner")

    def outside(self, condition: Column) -> DataFrame:
        """Return the non-data lines that match ``condition``."""
        return self._join(self.lines.filter(condition), self.index, "left_anti")

    def id_counters(self, schema: str) -> DataFrame:
        """Parse ``table_name`` and ``counter`` from the setval lines of a database schema."""
        setval_pattern = (
            rf"\ASELECT pg_catalog\.setval\('{re.escape(schema)}\.(\w+)_id_seq', "
            rf"({INTEGER_PATTERN})(, true|, false)?\);"
        )
        text = F.col("line_text")
        table, counter = (
            F.regexp_extract(text, setval_pattern, group) for group in (1, 2)
        )
        setval_df = self.outside(text.startswith("SELECT ") & table.isin(*DUMP_TABLES))
        return setval_df.select(
            table.alias("table_name"), counter.try_cast("bigint").alias("counter")
        )

    def _join(self, lines_df: DataFrame, blocks_df: DataFrame, how: str) -> DataFrame:
        """Range-join lines to blocks using an equi-join on file and line-number bin.

        The bin size is the mean block length, so on average a block spans two bins and a line
        is compared with two blocks.
        """
        bin_size = self.mean_length
        binned_df = blocks_df.withColumnRenamed("file_name", "_file").selectExpr(
            "*",
            f"explode(sequence(header_line DIV {bin_size}, last_line DIV {bin_size})) AS _stretch",
        )
        join_condition = F.expr(
            f"file_name = _file AND line_no DIV {bin_size} = _stretch"
            " AND line_no > header_line AND line_no <= last_line"
        )
        return lines_df.join(binned_df, join_condition, how).drop("_file", "_stretch")


def read_blocks(spark: SparkSession, dump: Dump) -> CopyBlocks:
    """Index a dump's blocks in a single pass over its lines."""
    lines_df = read_dump_lines(spark, dump)
    table_name = F.col("table_name")
    index_df, metrics = materialize_with_metrics(
        _index_blocks(lines_df),
        mean_length=F.ceil(F.avg(F.col("last_line") - F.col("header_line") + 1)),
        tables=F.collect_set(F.when(table_name.isin(*DUMP_TABLES), table_name)),
    )
    return CopyBlocks(
        lines_df, index_df, frozenset(metrics["tables"]), metrics["mean_length"] or 1
    )


def _index_blocks(lines_df: DataFrame) -> DataFrame:
    text = F.col("line_text")
    is_marker = (text.startswith("COPY ") & text.endswith("FROM stdin;")) | (
        text == TERMINATOR
    )
    # Non-marker lines aggregate to one row per file, used to find the file's last line number.
    markers_df = lines_df.groupBy(
        "file_name",
        F.when(is_marker, F.col("line_no")).alias("header_line"),
        F.when(is_marker, text).alias("marker"),
    ).agg(F.max("line_no").alias("line_no"))
    file_window = Window.partitionBy("file_name")
    ordered_window = file_window.orderBy(F.col("header_line").asc_nulls_first())
    line_before_next_marker = F.lead("header_line").over(ordered_window) - 1
    headers_df = markers_df.withColumns(
        {
            "last_line": F.coalesce(
                line_before_next_marker, F.max("line_no").over(file_window)
            ),
            "is_terminated": F.lead("marker")
            .over(ordered_window)
            .eqNullSafe(TERMINATOR),
        }
    ).filter(F.col("marker") != TERMINATOR)
    quoted_name = F.regexp_extract("marker", rf"^COPY\s+{TABLE_NAME_PATTERN}", 1)
    return headers_df.select(
        "file_name",
        "header_line",
        "last_line",
        F.translate(quoted_name, '"', "").alias("table_name"),
        F.get(F.regexp_extract_all("marker", F.lit(r"(?s)\((.*)\)")), 0).alias(
            "column_list"
        ),
        "is_terminated",
    ).selectExpr("*", *header_layout_sql("table_name", "column_list"))
