"""Helpers to read file streams and run streaming queries over all available data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter
from pyspark.sql.types import StructType

from galleria import model
from galleria.shop import MissingTable, Shop
from galleria.sources import scratch, storage
from galleria.sources.parts import read_parts


def resolve_stream_folder(
    spark: SparkSession, target: str | None, job: str, *source_locations: str
) -> str:
    """Return the folder for a job's tables and checkpoints: the target, or a new scratch folder.

    A target is bound to the job and ``source_locations`` of its first run, because all files in
    any other location, such as a table's next version, would be processed as new data.
    """
    folder = storage.qualify_path(
        spark, str(target or scratch.allocate_scratch_path(spark, job))
    )
    metadata = {"job": job, "follows": list(source_locations)}
    metadata_path = f"{folder}/_stream.json"
    if not storage.exists(spark, metadata_path):
        storage.write_record(spark, metadata_path, metadata)
    elif (stored_metadata := storage.read_json(spark, metadata_path)) != metadata:
        raise ValueError(
            f"{folder} belongs to {stored_metadata}; give this stream a new target"
        )
    return folder


def get_source_locations(shop: Shop, *tables: str) -> list[str]:
    """Return the fully qualified source locations of the given shop tables."""
    for table in tables:
        if table not in shop:
            raise MissingTable(table)
        if table not in shop.parts:
            raise ValueError(f"{table} must be stored in files to be read as a stream")
    parts = (part for table in tables for part in shop.parts[table])
    return [storage.qualify_path(shop.spark, part.location) for part in parts]


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader, optionally limiting the number of files per micro-batch."""
    reader = spark.readStream
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def to_stream_path(spark: SparkSession, location: str) -> str:
    """Convert a single file path to a glob, as file streams require; leave folders unchanged."""
    folder, _, name = location.rpartition("/")
    return f"{folder}/{{{name}}}" if storage.is_file(spark, location) else location


def read_table_stream(
    shop: Shop, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a shop table as a stream of the Parquet files added to it."""

    def read_part(location: str, schema: StructType) -> DataFrame:
        stream_path = to_stream_path(
            shop.spark, storage.qualify_path(shop.spark, location)
        )
        reader = create_stream_reader(shop.spark, files_per_batch).schema(schema)
        return reader.parquet(stream_path).select(*schema.names)

    return read_parts(
        read_part, shop.parts[table], StructType.fromDDL(model.get_schema_ddl(table))
    )


def process_batches(
    rows: DataFrame,
    folder: str,
    handle: Callable[[DataFrame, int], None],
    mode: str = "append",
) -> None:
    """Call ``handle(batch_df, batch_id)`` for each available batch. A restart may replay one."""

    def handle_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with scratch.temporary_tables(batch_df.sparkSession):
            handle(batch_df, batch_id)

    writer = rows.writeStream.outputMode(mode).foreachBatch(handle_with_cleanup)
    _run_available_now(writer, f"{folder}/_progress/batches")


def append_to_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Append each incoming row exactly once to a Parquet table, and return that table."""
    location = f"{folder}/{name}"
    writer = rows.writeStream.format("parquet").option("path", location)
    _run_available_now(writer, f"{folder}/_progress/{name}")
    return storage.read_table(rows.sparkSession, location, rows.schema)


def _run_available_now(writer: DataStreamWriter, checkpoint_location: str) -> None:
    writer = writer.option("checkpointLocation", checkpoint_location).trigger(
        availableNow=True
    )
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
