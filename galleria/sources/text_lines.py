"""Read dump files as rows of ``(file_name, line_no, line_text)``.

Spark's text reader does not provide line numbers, and reading whole files would limit each to one
task. Files are read in splits instead, and a line's number is its position within its split plus
the line counts of the file's preceding splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from galleria import model
from galleria.sources import storage
from galleria.sources.scratch import materialize
from galleria.sources.snapshot import is_target, open_snapshot

Dump = str | DataFrame

# Unique key of a line. Sorting by it restores the original dump order.
LINE_KEY = ("file_name", "line_no")


def resolve_dump_location(spark: SparkSession, dump: Dump) -> str | None:
    """Return the location of a dump, or None if it is a DataFrame.

    A dump job's target resolves to its published snapshot, and a folder of shop tables resolves
    to its dump lines table.
    """
    if isinstance(dump, DataFrame):
        return None
    location = storage.qualify_path(spark, str(dump))
    if is_target(spark, location):
        return open_snapshot(spark, location).folder
    if storage.children(spark, location, model.TABLE_FILE_GLOB):
        location = f"{location}/{model.DUMP_LINES}.parquet"
    if not storage.exists(spark, location):
        raise FileNotFoundError(f"There is no dump at {location}")
    return location


def is_line_table(location: str) -> bool:
    """Return whether a dump location is a Parquet table of lines rather than text files."""
    return location.endswith(".parquet")


def read_dump_lines(spark: SparkSession, dump: Dump) -> DataFrame:
    """Read lines from a text file, a folder of text files, a dump job's target or a line table."""
    location = resolve_dump_location(spark, dump)
    if location is None:
        return dump
    if is_line_table(location):
        return spark.read.schema(model.get_schema_ddl(model.DUMP_LINES)).parquet(
            location
        )
    paths = [location]
    if is_target(spark, location):
        paths = list(open_snapshot(spark, location).locations.values())
    return number_lines(
        add_split_metadata(spark.read.text(paths, recursiveFileLookup=True)), location
    )


def add_split_metadata(text_df: DataFrame) -> DataFrame:
    """Add the source file path and split offset to each line from the text reader."""
    return text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "value AS line_text",
    )


def number_lines(split_lines_df: DataFrame, root: str) -> DataFrame:
    """Assign per-file line numbers and make file names relative to ``root``.

    The input must be the output of ``add_split_metadata``, still in read order.
    """
    indexed_df = split_lines_df.withColumn("read_no", F.monotonically_increasing_id())
    lines_df = materialize(indexed_df, dense=True)
    split_stats_df = lines_df.groupBy("file", "split").agg(
        F.min("read_no").alias("first"), F.count("*").alias("size")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("size")
    offsets_df = split_stats_df.select(
        "file",
        "split",
        _get_relative_path(
            "file", storage.get_absolute_path(lines_df.sparkSession, root)
        ).alias("file_name"),
        (preceding_count + 1 - F.col("first")).alias("shift"),
    )
    joined_df = lines_df.join(materialize(offsets_df), ["file", "split"])
    return joined_df.selectExpr("file_name", "read_no + shift AS line_no", "line_text")


def _get_relative_path(uri_col: str, root: str) -> Column:
    """Return a file's path relative to ``root``, or its base name if ``root`` is the file."""
    encoded_path = F.regexp_replace(uri_col, "^[^:/]+:(//[^/]*)?", "")
    path = F.url_decode(F.replace(encoded_path, F.lit("+"), F.lit("%2B")))
    prefix = root.rstrip("/") + "/"
    relative_path = F.substr(path, F.lit(len(prefix) + 1))
    return F.when(path.startswith(prefix), relative_path).otherwise(
        F.substring_index(path, "/", -1)
    )
