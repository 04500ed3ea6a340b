"""Shared operator helpers for reading tables, building row keys and checkpointing."""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.sources.scratch import materialize_with_metrics

ROW_KEY = ["key", "variant"]
NULL_ID_SENTINEL = 2**63 - 1

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a directory."""
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def pack_with_row_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct, preceded by the ``ROW_KEY`` join key columns.

    ``key`` is the ``doc_id``, with nulls mapped to a sentinel that sorts last. ``variant`` is a
    text hash that distinguishes documents sharing an ID. Nesting the input columns prevents name
    collisions with an operator's own columns.
    """
    return docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID_SENTINEL)).alias(
            "key"
        ),
        F.xxhash64(text_or_empty()).alias("variant"),
        F.struct("*").alias("row"),
    )


def unpack_rows(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    row = F.col("row").dropFields(*extra_cols) if extra_cols else F.col("row")
    return rows.select(row.alias("row"), *extra_cols).select("row.*", *extra_cols)


def checkpoint_with_metrics(
    rows: DataFrame, **figures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a DataFrame to the shared checkpoint directory and clean up upstream shuffle files.

    Returns the checkpointed DataFrame and the values of the metrics in ``figures``.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize_with_metrics(rows, **figures)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint_with_metrics``, but return only the DataFrame."""
    return checkpoint_with_metrics(rows)[0]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal column from nested lists and dicts, sent to the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(value)), data_type)
