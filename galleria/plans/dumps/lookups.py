"""Populate the lookups of a restored shop, since a dump contains only colors and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.operators.frames import literal_dataframe
from galleria.operators.ordering import (
    get_max_id,
    add_row_numbers_and_count,
    add_row_numbers,
)
from galleria.plans.writes.policy import append_rows
from galleria.shop import Source, read_shop
from galleria.sources.insert_scripts import read_value_lists
from galleria.sources.scratch import materialize

_LOCATION_COLUMNS = ("file_name", "place")


def load_word_lists(
    spark: SparkSession, source: Source, script: str, target: str | None = None
) -> DataFrame:
    """Append a script's model names and product types to the lookups; return all lookups.

    The script inserts (name) tuples into ``names`` and (category, name) tuples into
    ``categories``. Ids are assigned in script order, after the maximum lookup id. Tuples that are
    malformed, have the wrong field count or use an undeclared category go to ``quarantine``.
    ``empty_lists`` reports the word lists that are still empty; a catalog cannot be built until
    all are populated.
    """
    shop = read_shop(spark, source)
    with shop.next_version(target, "load_word_lists", script) as snapshot:
        words_df = materialize(_validate_words(read_value_lists(spark, script)))
        snapshot.write(
            "quarantine",
            words_df.filter("reason IS NOT NULL").select(
                *_LOCATION_COLUMNS, "reason", "tuple_text"
            ),
        )
        new_df = add_row_numbers(
            words_df.filter("reason IS NULL"),
            _LOCATION_COLUMNS,
            "id",
            get_max_id(shop.lookups),
        )
        lookups_df = append_rows(snapshot, shop, model.LOOKUPS, new_df)
        kinds_df = literal_dataframe(
            spark, ([kind] for kind in model.WORD_LISTS), "kind string"
        )
        snapshot.write("empty_lists", kinds_df.subtract(lookups_df.select("kind")))
    return lookups_df.select("kind", "id", "name", "category")


def add_lookups(
    spark: SparkSession,
    source: Source,
    kind: str,
    rows: DataFrame | str,
    target: str | None = None,
) -> DataFrame:
    """Append colors or sizes from a DataFrame or Parquet path; return them with their new ids.

    Ids are assigned in name order, continuing from the lookup's dumped id counter if it has one.
    """
    table_by_kind = {
        lookup_kind: table for table, lookup_kind in model.LOOKUP_KINDS.items()
    }
    if kind not in table_by_kind:
        raise ValueError(f"The kind is {' or '.join(table_by_kind)}, not {kind}")
    shop = read_shop(spark, source)
    location = rows if isinstance(rows, str) else None
    rows = (spark.read.parquet(location) if location else rows).withColumn(
        "kind", F.lit(kind)
    )
    with shop.next_version(target, "add_lookups", location, kind=kind) as snapshot:
        counter = shop.counters.get(table_by_kind[kind])
        existing_df = shop.lookups if counter is None else shop.lookup(kind)
        last_id = max(get_max_id(existing_df), counter or 0)
        new_df, new_count = add_row_numbers_and_count(rows, ["name"], "id", last_id)
        lookups_df = append_rows(snapshot, shop, model.LOOKUPS, new_df)
        if counter is not None:
            snapshot.counters[table_by_kind[kind]] = last_id + new_count
    return lookups_df.filter((F.col("kind") == kind) & (F.col("id") > last_id))


def _validate_words(tuples_df: DataFrame) -> DataFrame:
    words_df = tuples_df.filter("table_name IN ('names', 'categories')").selectExpr(
        "*",
        "if(table_name = 'names', 'model', 'product_type') AS kind",
        "try_element_at(contents, -1) AS name",
        "try_element_at(contents, -2) AS category",
    )
    rejection_reason = (
        F.when(F.isnull("contents"), "malformed")
        .when(F.expr("size(contents) != if(kind = 'model', 1, 2)"), "field_count")
        .when(~F.col("category").isin(*model.CATEGORIES), "undeclared_category")
    )
    return words_df.withColumn("reason", rejection_reason)
