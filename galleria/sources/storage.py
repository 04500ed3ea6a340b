"""Read and write Parquet tables and small JSON records on any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop FileSystem and Path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, including its scheme."""
    file_system, path = get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def get_absolute_path(spark: SparkSession, location: str) -> str:
    """Return the location's absolute path, without scheme or host."""
    file_system, path = get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toUri().getPath()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    file_system, path = get_filesystem_and_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether an existing location is a file rather than a folder."""
    file_system, path = get_filesystem_and_path(spark, location)
    return file_system.getFileStatus(path).isFile()


def children(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of entries matching a glob; empty if the folder does not exist."""
    file_system, path = get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        entry.getPath().getName() for entry in file_system.globStatus(path) or ()
    )


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size of a file or folder in bytes."""
    file_system, path = get_filesystem_and_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def fingerprint(spark: SparkSession, location: str) -> list[int]:
    """Return the file count, size and modification time, used to detect a replaced input."""
    file_system, path = get_filesystem_and_path(spark, location)
    summary = file_system.getContentSummary(path)
    modified_at = file_system.getFileStatus(path).getModificationTime()
    return [summary.getFileCount(), summary.getLength(), modified_at]


def read_json(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read a small JSON file."""
    file_system, path = get_filesystem_and_path(spark, location)
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_record(spark: SparkSession, location: str, record: Mapping[str, Any]) -> None:
    """Atomically write a small JSON file, failing if it already exists."""
    file_system, path = get_filesystem_and_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(record, indent=1).encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(f"{location} was written by another run")


def observe_metrics(
    rows: DataFrame, figures: Mapping[str, Column] | None = None
) -> tuple[DataFrame, Observation]:
    """Attach an Observation that collects the row count and given aggregates on the next action."""
    observation = Observation()
    aggregates = [column.alias(name) for name, column in (figures or {}).items()]
    return (
        rows.observe(observation, F.expr("count(1) AS rows"), *aggregates),
        observation,
    )


def write_table(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    figures: Mapping[str, Column] | None = None,
) -> dict[str, Any]:
    """Write Parquet to a new location; return the ``figures`` metrics and the ``rows`` count."""
    observed_df, observation = observe_metrics(rows, figures)
    observed_df.write.parquet(
        location, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    return observation.get


def read_table(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read exactly the schema's columns, in order, regardless of how the table is partitioned."""
    df = spark.read.schema(schema).parquet(location)
    return df if df.columns == schema.names else df.select(*schema.names)
