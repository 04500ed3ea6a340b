"""Upsert customers from another shop's dump into an existing tenant."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.text import normalize_email
from galleria.operators.frames import literal_columns, aliased_columns, union_all
from galleria.operators.joins import attach
from galleria.operators.ordering import first_row_per_group, add_row_numbers
from galleria.plans.writes.policy import with_defaults
from galleria.shop import Shop, Source, read_shop
from galleria.sources.copy_blocks import read_blocks
from galleria.sources.copy_rows import (
    decode_rows,
    get_rejected_lines,
    materialize_validated_lines,
)
from galleria.sources.scratch import materialize
from galleria.sources.text_lines import LINE_KEY, Dump, resolve_dump_location

_NAME_COLUMNS = ("first_name", "last_name")


def merge_dump_customers(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    dump: Dump | None = None,
    tenant: int = 1,
) -> DataFrame:
    """Upsert a dump's customers into one tenant, matching on normalized email.

    The dump is deduplicated by email, keeping the last line. Matched customers are updated with
    its non-null names, and unmatched records are inserted. Returns the tenant's customers, each
    marked as inserted, updated or unchanged.
    Invalid lines go to ``quarantine``, and lines without a usable email to ``skipped_lines``.
    """
    shop = read_shop(spark, source)
    dump = shop.dump if dump is None else dump
    location = resolve_dump_location(spark, dump)
    with shop.next_version(
        target, "merge_dump_customers", location, tenant=tenant
    ) as snapshot:
        checked = materialize_validated_lines(read_blocks(spark, dump).of("customer"))
        dumped = decode_rows(checked, "customer", keep=LINE_KEY)
        dumped = materialize(dumped.select(*LINE_KEY, *_NAME_COLUMNS, "email"))
        dumped = dumped.withColumn("key", normalize_email("email"))
        changes_df = snapshot.write_all(
            {
                "changes": partial(
                    _compute_upserts, shop, dumped.filter("key IS NOT NULL"), tenant
                ),
                "skipped_lines": dumped.filter("key IS NULL").drop("key"),
                "quarantine": get_rejected_lines(checked),
            }
        )["changes"]
        merged_df = snapshot.write(
            model.CUSTOMERS, _apply_upserts(shop, changes_df, tenant, snapshot.now)
        )
    customers_df = attach(
        merged_df.filter(F.col("tenant_id") == tenant),
        "id",
        changes_df,
        outcome="outcome",
    )
    return customers_df.select("id", *_NAME_COLUMNS, "email", "outcome").fillna(
        "unchanged", ["outcome"]
    )


def _compute_upserts(shop: Shop, dumped: DataFrame, tenant: int) -> DataFrame:
    """Return the customers to update or insert, with their new values and ``outcome``."""
    descending_line_order = [F.desc(column) for column in LINE_KEY]
    latest_df = materialize(first_row_per_group(dumped, ["key"], descending_line_order))
    existing_df = shop.customers.filter(F.col("tenant_id") == tenant).withColumn(
        "key", normalize_email("email")
    )
    new_names_df = latest_df.select(
        "key", *aliased_columns(**{f"new_{name}": name for name in _NAME_COLUMNS})
    )
    updated_df = (
        existing_df.join(new_names_df, "key")
        .filter(
            " OR ".join(
                f"NOT nvl(new_{name}, {name}) <=> {name}" for name in _NAME_COLUMNS
            )
        )
        .withColumns({name: F.coalesce(f"new_{name}", name) for name in _NAME_COLUMNS})
    )
    unmatched_df = latest_df.join(
        existing_df.select("key").distinct(), "key", "left_anti"
    )
    inserted_df = add_row_numbers(
        unmatched_df, LINE_KEY, "id", shop.last_id(model.CUSTOMERS)
    )
    return union_all(
        df.select("id", *_NAME_COLUMNS, "email", *literal_columns(outcome=outcome))
        for outcome, df in {"updated": updated_df, "inserted": inserted_df}.items()
    )


def _apply_upserts(
    shop: Shop, changes_df: DataFrame, tenant: int, now: Column
) -> DataFrame:
    """Return the full customer table with the updates and inserts applied."""
    updated_df = attach(
        shop.customers,
        "id",
        changes_df,
        new=F.struct(*_NAME_COLUMNS, now.alias("updated")),
    )
    updated_df = updated_df.withColumns(
        {
            name: F.expr(f"if(new IS NULL, {name}, new.{name})")
            for name in (*_NAME_COLUMNS, "updated")
        }
    )
    inserted_df = changes_df.filter("outcome = 'inserted'").withColumn(
        "tenant_id", F.lit(tenant)
    )
    return updated_df.drop("new").unionByName(
        with_defaults(inserted_df, model.CUSTOMERS, now)
    )
