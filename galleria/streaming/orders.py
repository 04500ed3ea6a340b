"""Streaming jobs over order headers and order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    micros_diff,
    utc_date,
)
from galleria.functions.money import money_or_zero, money_sum
from galleria.model import MONEY_TYPE, MONEY_SUM_TYPE
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import splittable
from galleria.plans.quality.audits import mismatched_positions
from galleria.session import run_concurrently
from galleria.shop import Source, read_shop
from galleria.sources.scratch import materialize
from galleria.streaming.runner import (
    append_to_table,
    get_source_locations,
    process_batches,
    read_table_stream,
    resolve_stream_folder,
)
from galleria.streaming.tables import BatchTable, KeyedTable, BatchKeys

_DAILY_REVENUE_SCHEMA = (
    "tenant_id bigint, order_date date,"
    f" order_count bigint, revenue {MONEY_SUM_TYPE}, late_orders bigint"
)
_ORDER_STATUS_SCHEMA = (
    f"order_id bigint, tenant_id bigint, created timestamp, total {MONEY_TYPE},"
    f" timely_lines bigint, timely_sum {MONEY_SUM_TYPE}, is_complete boolean"
)
_EARLY_LINES_SCHEMA = f"order_id bigint, line_created timestamp, price {MONEY_TYPE}"


def stream_daily_revenue(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain order counts and revenue per tenant and UTC day in the ``daily_revenue`` table.

    Orders stored more than a day after being placed are included and also counted as late. The
    state holds one row per tenant and day. Orders without a timestamp go to ``undated_orders``.
    """
    shop = read_shop(spark, source)
    source_locations = get_source_locations(shop, model.ORDERS)
    folder = resolve_stream_folder(
        spark, target, "stream_daily_revenue", *source_locations
    )
    orders_df = read_table_stream(shop, model.ORDERS, files_per_batch)
    key_cols = ["tenant_id", "order_date"]
    table = KeyedTable(
        spark, f"{folder}/daily_revenue", _DAILY_REVENUE_SCHEMA, key_cols
    )
    is_late = micros_diff("created", "order_timestamp") > MICROS_PER_DAY
    daily_revenue_df = (
        orders_df.filter("order_timestamp IS NOT NULL")
        .groupBy("tenant_id", utc_date("order_timestamp").alias("order_date"))
        .agg(
            F.count("*").alias("order_count"),
            money_or_zero(F.sum("total")).alias("revenue"),
            F.count_if(is_late).alias("late_orders"),
        )
    )

    def upsert(updates_df: DataFrame, batch_id: int) -> None:
        # Spark commits a batch's state only after all of its rows are consumed, even on replay.
        table.upsert(batch_id, materialize(updates_df))

    run_concurrently(
        spark,
        partial(process_batches, daily_revenue_df, folder, upsert, mode="update"),
        partial(
            append_to_table,
            orders_df.filter("order_timestamp IS NULL"),
            folder,
            "undated_orders",
        ),
    )
    return table.read()


def stream_order_completion(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track in ``order_status`` whether lines stored within an hour of an order sum to its total.

    Either side may arrive first. Lines that arrive before their header are buffered in
    ``early_lines``. A stream-stream join would need a watermark, which drops late rows and delays
    the latest orders, so each micro-batch is joined with its key ranges of these tables instead.
    """
    shop = read_shop(spark, source)
    source_locations = get_source_locations(shop, model.ORDERS, model.POSITIONS)
    folder = resolve_stream_folder(
        spark, target, "stream_order_completion", *source_locations
    )
    status_table, early_lines_table = open_completion_tables(spark, folder)
    headers_df = read_table_stream(shop, model.ORDERS, files_per_batch).selectExpr(
        "id AS order_id", "tenant_id", "created", "total", "true AS is_header"
    )
    lines_df = read_table_stream(shop, model.POSITIONS, files_per_batch).selectExpr(
        "order_id", "created AS line_created", "price", "false AS is_header"
    )

    def update_status(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        batch_keys = BatchKeys(batch_df, "order_id")
        header_keys = BatchKeys(batch_df.filter("is_header"), "order_id")
        new_lines_df = batch_df.filter("NOT is_header").select(
            "order_id", "line_created", "price"
        )
        orders_df = status_table.read(batch_id, batch_keys).unionByName(
            batch_df.filter("is_header").select(
                "order_id", "tenant_id", "created", "total"
            ),
            allowMissingColumns=True,
        )
        pending_lines_df = new_lines_df.unionByName(
            early_lines_table.read(batch_id, header_keys)
        )
        unmatched_df = pending_lines_df.join(
            splittable(orders_df), "order_id", "left_anti"
        )
        run_concurrently(
            spark,
            partial(
                status_table.upsert,
                batch_id,
                _add_on_time_lines(orders_df, pending_lines_df),
            ),
            partial(
                early_lines_table.append, batch_id, unmatched_df, replacing=header_keys
            ),
        )

    lines_df = lines_df.dropna(subset=["order_id", "line_created"])
    process_batches(
        headers_df.unionByName(lines_df, allowMissingColumns=True),
        folder,
        update_status,
    )
    return status_table.read().drop("created", "total")


def open_completion_tables(
    spark: SparkSession, target: str
) -> tuple[KeyedTable, BatchTable]:
    """Open the ``order_status`` and ``early_lines`` tables under a completion job's target."""
    key = "order_id"
    status_table = KeyedTable(
        spark, f"{target}/order_status", _ORDER_STATUS_SCHEMA, [key], ranged_by=key
    )
    return status_table, BatchTable(
        spark, f"{target}/early_lines", _EARLY_LINES_SCHEMA, ranged_by=key
    )


def _add_on_time_lines(orders_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    increments_df = (
        splittable(lines_df.join(orders_df, "order_id"))
        .filter(micros_diff("line_created", "created").between(0, MICROS_PER_HOUR))
        .groupBy("order_id")
        .agg(*aliased_columns(added_lines=F.count("*"), added_sum=money_sum("price")))
    )
    timely_sum = F.expr("coalesce(timely_sum + added_sum, timely_sum, added_sum)")
    return (
        orders_df.join(increments_df, "order_id", "left")
        .withColumn(
            "timely_lines", F.zeroifnull("timely_lines") + F.zeroifnull("added_lines")
        )
        .withColumn("timely_sum", timely_sum.cast(MONEY_SUM_TYPE))
        .withColumn("is_complete", F.expr("(timely_sum = total) IS TRUE"))
    )


def stream_consistency_alerts(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append incoming lines whose article and order belong to different tenants to ``alerts``."""
    shop = read_shop(spark, source)
    source_locations = get_source_locations(shop, model.POSITIONS)
    folder = resolve_stream_folder(
        spark, target, "stream_consistency_alerts", *source_locations
    )
    positions_df = read_table_stream(shop, model.POSITIONS, files_per_batch)
    return append_to_table(mismatched_positions(shop, positions_df), folder, "alerts")
