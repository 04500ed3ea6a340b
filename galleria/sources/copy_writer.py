"""Write tables in COPY text format.

Each task writes its own file containing a complete block, with header and terminator. Dumping
a table therefore needs no shuffle, and its files can be restored in any order.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.copy_text import encode_sql
from galleria.operators.frames import literal_dataframe, union_all
from galleria.operators.ordering import MAX_ROWS_PER_TASK
from galleria.sources import storage
from galleria.sources.copy_blocks import TERMINATOR
from galleria.sources.dump_layout import DUMP_NAMES, get_column_aliases


def format_copy_header(table: str, schema: str) -> str:
    """Return the COPY header line for a table."""
    columns = ", ".join(
        get_column_aliases(table, column)[0] for column in model.COLUMNS[table]
    )
    return f'COPY {schema}."{DUMP_NAMES[table]}" ({columns}) FROM stdin;'


def format_sequence_line(table: str, schema: str, max_id: int) -> str:
    """Return the setval statement that records the last id issued for a table."""
    return f"SELECT pg_catalog.setval('{schema}.{DUMP_NAMES[table]}_id_seq', {max_id}, true);"


def encode_rows(df: DataFrame, table: str) -> DataFrame:
    """Encode each row as a tab-separated ``line_text``, in the table's declared column order."""
    fields = (
        encode_sql(column, dtype) for column, dtype in model.COLUMNS[table].items()
    )
    return df.selectExpr(rf"concat_ws('\t', {', '.join(fields)}) AS line_text")


def write_blocks(
    tables: Mapping[str, DataFrame],
    schema: str,
    location: str,
    compression: str | None = None,
) -> dict[str, Any]:
    """Write tables to one folder; return per-table ``rows`` and ``max_id`` under ``figures``."""
    block_dfs, observations = [], {}
    for table, df in tables.items():
        observed_df, observations[table] = storage.observe_metrics(
            df, {"max_id": F.max("id")}
        )
        block_dfs.append(
            _wrap_in_copy_blocks(
                encode_rows(observed_df, table), format_copy_header(table, schema)
            )
        )
    union_all(block_dfs).write.option("maxRecordsPerFile", 0).text(
        location, compression
    )
    metrics = {table: observation.get for table, observation in observations.items()}
    for table, df in tables.items():
        if not metrics[table]["rows"]:
            # An empty table may run no tasks at all, but a restore still needs a block for it.
            empty_block = [[format_copy_header(table, schema)], [TERMINATOR]]
            empty_block_df = literal_dataframe(
                df.sparkSession, empty_block, "line_text string"
            )
            empty_block_df.write.mode("append").text(location)
    return {"figures": metrics}


def _wrap_in_copy_blocks(lines_df: DataFrame, header: str) -> DataFrame:
    """Emit a header and terminator with each partition's first line, then sort them into place."""
    flagged_df = lines_df.withColumn(
        "is_first", F.monotonically_increasing_id() % MAX_ROWS_PER_TASK == 0
    )
    line_with_markers = F.array(F.col("line_text"), F.lit(TERMINATOR), F.lit(header))
    output_lines = F.when(F.col("is_first"), line_with_markers).otherwise(
        F.array("line_text")
    )
    exploded_df = flagged_df.select(
        F.posexplode(output_lines).alias("part", "line_text")
    )
    return exploded_df.sortWithinPartitions((F.col("part") + 1) % 3).select("line_text")
