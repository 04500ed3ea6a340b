"""Streaming jobs over write requests, which can arrive late and contain duplicates."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.dates import utc_date
from galleria.operators.joins import attach, splittable
from galleria.plans.tenancy.scoping import with_owner
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize, materialize_with_metrics
from galleria.streaming.runner import (
    get_source_locations,
    process_batches,
    read_table_stream,
    resolve_stream_folder,
)
from galleria.streaming.tables import BatchTable, KeyedTable, BatchKeys

_DECISION_KEY = ("session_tenant_id", "issued_date", "entity")
_DECISION_COUNTS_SCHEMA = "session_tenant_id bigint, issued_date date, entity string, allowed bigint, denied bigint"

# A stock movement is either a recount, which sets the level, or a checkout, which decrements it.
_MOVEMENTS_SCHEMA = (
    "write_id bigint, issued_at timestamp, article_id bigint, recount int, taken int"
)
_STOCK_LEVELS_SCHEMA = (
    "article_id bigint, stock_level bigint, write_count bigint, last_issued_at timestamp,"
    " last_recount struct<issued_at:timestamp,write_id:bigint>"
)


def _open_seen_requests(spark: SparkSession, folder: str) -> BatchTable:
    """Open the table of processed request ids. Unlike a state store, it doesn't grow on executors."""
    return BatchTable(spark, f"{folder}/seen", "write_id bigint", ranged_by="write_id")


def _deduplicate_requests(
    batch_df: DataFrame, batch_id: int, seen_table: BatchTable
) -> DataFrame:
    """Deduplicate a micro-batch and drop requests already processed in earlier batches."""
    write_ids = BatchKeys(batch_df, "write_id")
    return batch_df.distinct().join(
        write_ids.narrow(seen_table.read(batch_id, write_ids)), "write_id", "left_anti"
    )


def stream_route_tenant_writes(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Check each request against the tenant policy, without applying it, and count the decisions.

    Each allowed request is appended once to its tenant's partition of ``allowed``; all others go
    to ``denied``. Returns the counts per session tenant, UTC date and entity.
    """
    shop = read_shop(spark, source)
    source_locations = get_source_locations(shop, model.WRITES)
    folder = resolve_stream_folder(
        spark, target, "stream_route_tenant_writes", *source_locations
    )
    allowed_table, denied_table = open_routed_tables(spark, folder)
    seen_table = _open_seen_requests(spark, folder)
    counts_table = KeyedTable(
        spark,
        f"{folder}/counts",
        _DECISION_COUNTS_SCHEMA,
        _DECISION_KEY,
        summed=["allowed", "denied"],
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        decisions_df = materialize(
            _authorize_writes(
                shop, _deduplicate_requests(batch_df, batch_id, seen_table)
            )
        )
        counts_df = (
            decisions_df.withColumn("issued_date", utc_date("issued_at"))
            .groupBy(*_DECISION_KEY)
            .agg(
                F.expr("count_if(passes) AS allowed"),
                F.expr("count_if(NOT passes) AS denied"),
            )
        )
        run_concurrently(
            spark,
            partial(allowed_table.append, batch_id, decisions_df.filter("passes")),
            partial(denied_table.append, batch_id, decisions_df.filter("NOT passes")),
            partial(seen_table.append, batch_id, decisions_df),
            partial(counts_table.upsert, batch_id, counts_df),
        )

    process_batches(
        read_table_stream(shop, model.WRITES, files_per_batch), folder, route_batch
    )
    return counts_table.read()


def open_routed_tables(
    spark: SparkSession, target: str
) -> tuple[BatchTable, BatchTable]:
    """Open the allowed and denied request tables under a routing job's target directory."""
    schema = model.get_schema_ddl(model.WRITES)
    allowed_table = BatchTable(
        spark, f"{target}/allowed", schema, partition_by=["session_tenant_id"]
    )
    return allowed_table, BatchTable(spark, f"{target}/denied", schema)


def _authorize_writes(shop: Shop, writes_df: DataFrame) -> DataFrame:
    enriched_df = attach(
        writes_df, "article_id", with_owner(shop, model.ARTICLES), of_article="owner_id"
    )
    enriched_df = attach(
        enriched_df, "customer_id", shop.customers, of_customer="tenant_id"
    )
    return enriched_df.selectExpr(
        *writes_df.columns,
        """(session_tenant_id = CASE WHEN entity = 'stock' THEN of_article
                                     WHEN entity = 'customer' AND op = 'insert' THEN tenant_id
                                     ELSE of_customer END
            AND session_tenant_id = nvl(tenant_id, session_tenant_id)) IS TRUE AS passes""",
    )


def stream_stock_levels(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain ``stock_levels`` from tenants' recounts and checkouts of their own articles.

    An article's level is its latest recount (or its stored stock if there is none) minus the
    checkouts issued after it. This only needs aggregations, so there is no per-article sort.
    All accepted requests are retained in ``movements``, because newer checkouts must be replayed
    on top of a late-arriving recount.
    """
    shop = read_shop(spark, source)
    source_locations = get_source_locations(shop, model.WRITES)
    folder = resolve_stream_folder(
        spark, target, "stream_stock_levels", *source_locations
    )
    seen_table = _open_seen_requests(spark, folder)
    key = "article_id"
    movements_table = BatchTable(
        spark, f"{folder}/movements", _MOVEMENTS_SCHEMA, ranged_by=key
    )
    levels_table = KeyedTable(
        spark, f"{folder}/stock_levels", _STOCK_LEVELS_SCHEMA, [key], ranged_by=key
    )
    owners_df = with_owner(shop, model.ARTICLES)
    owners_df = owners_df.selectExpr(
        "id AS article_id", "owner_id AS session_tenant_id"
    )

    def update_levels(batch_df: DataFrame, batch_id: int) -> None:
        new_df = _deduplicate_requests(batch_df, batch_id, seen_table).join(
            owners_df, owners_df.columns, "left_semi"
        )
        new_df = materialize(new_df.drop("session_tenant_id"))
        article_ids = BatchKeys(new_df, key)
        levels_df = levels_table.read(batch_id, article_ids)
        history_df = movements_table.read(batch_id, article_ids)
        stock_df = article_ids.narrow(shop.stock)
        run_concurrently(
            spark,
            partial(seen_table.append, batch_id, new_df),
            partial(movements_table.append, batch_id, new_df),
            lambda: levels_table.upsert(
                batch_id, _compute_stock_levels(levels_df, stock_df, new_df, history_df)
            ),
        )

    writes_stream = read_table_stream(shop, model.WRITES, files_per_batch)
    movements_stream = writes_stream.filter("entity IN ('stock', 'basket')").selectExpr(
        "write_id",
        "issued_at",
        "session_tenant_id",
        "article_id",
        "if(entity = 'stock', if(op = 'delete', 0, nvl(quantity, 0)), NULL) AS recount",
        "if(entity = 'basket', nvl(quantity, 1), NULL) AS taken",
    )
    process_batches(movements_stream, folder, update_levels)
    return levels_table.read().drop("last_recount")


def _compute_stock_levels(
    levels_df: DataFrame, stock_df: DataFrame, new_df: DataFrame, history_df: DataFrame
) -> DataFrame:
    ordering_key = "struct(issued_at, write_id)"
    batch_summary_df = new_df.groupBy("article_id").agg(
        F.expr("count(*) AS fresh_writes"),
        F.expr("max(issued_at) AS fresh_issued_at"),
        F.expr(
            f"max({ordering_key}) FILTER (WHERE recount IS NOT NULL) AS fresh_recount"
        ),
        F.expr(
            f"max_by(recount, {ordering_key}) FILTER (WHERE recount IS NOT NULL) AS counted"
        ),
    )
    opening_stock_df = stock_df.groupBy("article_id").agg(
        F.sum("stock_count").alias("opening")
    )
    has_newer_recount = (
        "fresh_recount IS NOT NULL AND (fresh_recount < last_recount) IS NOT TRUE"
    )
    articles_df, metrics = materialize_with_metrics(
        batch_summary_df.join(levels_df, "article_id", "left")
        .join(opening_stock_df, "article_id", "left")
        .selectExpr(
            "article_id",
            f"{has_newer_recount} AS is_recounted",
            f"if({has_newer_recount}, counted, coalesce(stock_level, opening, 0)) AS stock_level",
            "nvl(write_count, 0) + fresh_writes AS write_count",
            "greatest(last_issued_at, fresh_issued_at) AS last_issued_at",
            "greatest(last_recount, fresh_recount) AS last_recount",
        ),
        oldest_recount=F.expr(
            "min(if(is_recounted, unix_micros(last_recount.issued_at), NULL))"
        ),
    )
    replay_start = F.timestamp_micros(F.lit(metrics["oldest_recount"]).cast("bigint"))
    recent_df = history_df.filter(F.col("issued_at") >= replay_start)
    replayed_df = recent_df.join(articles_df.filter("is_recounted"), "article_id")
    checkout_totals_df = (
        new_df.join(articles_df, "article_id")
        .unionByName(replayed_df)
        .filter(f"last_recount IS NULL OR {ordering_key} > last_recount")
        .transform(splittable)
        .groupBy("article_id")
        .agg(F.sum("taken").alias("taken"))
    )
    updated_level = F.col("stock_level") - F.zeroifnull("taken")
    return articles_df.join(checkout_totals_df, "article_id", "left").withColumn(
        "stock_level", updated_level
    )
