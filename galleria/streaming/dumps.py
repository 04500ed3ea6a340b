"""Streaming ingestion of dump files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from galleria import model
from galleria.operators.frames import union_tables
from galleria.session import run_concurrently
from galleria.sources.copy_blocks import read_blocks
from galleria.sources.copy_rows import (
    QUARANTINE_COLUMNS,
    decode_rows,
    refuse_repeated_ids,
    get_rejected_lines,
    materialize_validated_lines,
)
from galleria.sources.dump_layout import CORE_DUMP_TABLES, DUMP_TABLES
from galleria.sources.scratch import materialize
from galleria.sources.snapshot import CheckFailed
from galleria.sources.text_lines import (
    LINE_KEY,
    resolve_dump_location,
    is_line_table,
    number_lines,
    add_split_metadata,
)
from galleria.streaming.runner import (
    create_stream_reader,
    process_batches,
    resolve_stream_folder,
    to_stream_path,
)
from galleria.streaming.tables import BatchTable, KeyedTable


def stream_dump_ingest(
    spark: SparkSession,
    dump: str,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert rows from incoming dump files into typed tables, and return each row's lineage.

    ``dump`` is a folder of text files, or a line table in which each file arrives complete. Rows
    are deduplicated by id, keeping the last by file name and line number regardless of arrival
    order; ``versions`` counts the lines per id. Invalid lines go to the quarantine table.

    Parsing a line requires its file's headers, so the job fails if a file spans multiple
    micro-batches, which can happen when ``files_per_batch`` splits a line table.
    """
    location = resolve_dump_location(spark, dump)
    folder = resolve_stream_folder(spark, target, "stream_dump_ingest", location)
    tables = {
        name: open_ingested_table(spark, folder, name) for name in CORE_DUMP_TABLES
    }
    quarantine = open_ingest_quarantine(spark, folder)
    seen_files = BatchTable(spark, f"{folder}/files", "file_name string")

    def require_whole_files(lines_df: DataFrame, batch_id: int) -> None:
        files_df = materialize(lines_df.select("file_name").distinct())
        if split_file := files_df.join(
            seen_files.read(batch_id), "file_name", "left_semi"
        ).first():
            raise CheckFailed(
                f"The lines of {split_file[0]} are split over several micro-batches"
            )
        seen_files.append(batch_id, files_df)

    def upsert(latest_df: DataFrame, batch_id: int, name: str) -> None:
        tables[name].upsert(
            batch_id, decode_rows(latest_df, name, keep=[*LINE_KEY, "versions"])
        )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_line_table(location):
            require_whole_files(batch_df, batch_id)
        lines_df = (
            batch_df if is_line_table(location) else number_lines(batch_df, location)
        )
        validated_df = materialize_validated_lines(
            read_blocks(spark, lines_df).of(*CORE_DUMP_TABLES)
        )
        latest_df = refuse_repeated_ids(validated_df, keep_last=True)
        run_concurrently(
            spark,
            partial(quarantine.append, batch_id, get_rejected_lines(validated_df)),
            *(partial(upsert, latest_df, batch_id, name) for name in tables),
        )

    reader = create_stream_reader(spark, files_per_batch)
    stream_path = to_stream_path(spark, location)
    if is_line_table(location):
        stream_df = reader.schema(model.get_schema_ddl(model.DUMP_LINES)).parquet(
            stream_path
        )
    else:
        stream_df = add_split_metadata(
            reader.text(stream_path, recursiveFileLookup=True)
        )
    process_batches(stream_df, folder, ingest_batch)
    ingested_dfs = {name: table.read() for name, table in tables.items()}
    return union_tables(ingested_dfs, "id", *LINE_KEY, "versions")


def open_ingested_table(
    spark: SparkSession, target: str, dump_table_name: str
) -> KeyedTable:
    """Open one of the typed tables under an ingest job's target."""
    table = DUMP_TABLES[dump_table_name]
    schema = f"{model.get_schema_ddl(table)}, file_name string, line_no bigint, versions bigint"
    return KeyedTable(
        spark, f"{target}/{table}", schema, ["id"], LINE_KEY, summed=["versions"]
    )


def open_ingest_quarantine(spark: SparkSession, target: str) -> BatchTable:
    """Open the quarantine table of invalid lines under an ingest job's target."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in QUARANTINE_COLUMNS.items()
    )
    return BatchTable(spark, f"{target}/quarantine", schema)
