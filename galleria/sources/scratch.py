"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, is computed only once however often it is read,
and has a known size, which lets Spark decide whether to broadcast it.

Each table is written to a new, randomly named folder. The folder is deleted when the enclosing
``temporary_tables`` block exits or, outside such a block, when the application exits.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from galleria.sources import storage

# Delta encoding and Zstandard roughly halve the size of numbered text lines versus the defaults.
_DENSE_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}

_scoped_folders: ContextVar[list[str] | None] = ContextVar(
    "folders_of_block", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="galleria-"))
    return sc.getCheckpointDir()


def allocate_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under this application's subfolder of the checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_folder(spark)}/galleria-{app_id}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the ``with`` block when it exits."""
    temp_folders: list[str] = []
    token = _scoped_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for location in temp_folders:
            file_system, path = storage.get_filesystem_and_path(spark, location)
            file_system.delete(path, True)


def create_temp_folder(spark: SparkSession) -> str:
    """Create an empty folder that is cleaned up along with the intermediate tables."""
    location = allocate_scratch_path(spark, "temporary")
    file_system, path = storage.get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)
    temp_folders = _scoped_folders.get()
    if temp_folders is None:
        file_system.deleteOnExit(path)
    else:
        temp_folders.append(location)
    return location


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), dense: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back to truncate their lineage.

    ``dense`` enables stronger compression, which suits large text data.
    """
    location = create_temp_folder(rows.sparkSession)
    writer = rows.write.options(**_DENSE_PARQUET) if dense else rows.write
    writer.parquet(location, mode="append", partitionBy=list(partition_by) or None)
    return storage.read_table(rows.sparkSession, location, rows.schema)


def materialize_with_metrics(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize``, but also count ``rows`` and aggregate ``figures`` in the same pass."""
    observed_df, observation = storage.observe_metrics(rows, figures)
    return materialize(observed_df), observation.get
