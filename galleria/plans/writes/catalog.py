"""Tenant writes to articles and stock, whose ownership is derived from the parent product."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.money import discounted_price
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import attach, splittable
from galleria.operators.ordering import first_row_per_group, add_row_numbers
from galleria.plans.tenancy.scoping import with_owner
from galleria.plans.writes.policy import delete_rows, requests, update_rows
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize


def tenant_bulk_discount(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tenant: int = 1,
    category: str = "Apparel",
    percent: int = 40,
) -> DataFrame:
    """Discount a tenant's priced articles in one category; return every article's prices.

    The discount is applied to the original price, so the job is idempotent. The ``hits`` output
    lists the updated articles, and its metrics include their count.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"A discount is between 1 and 100 percent, not {percent}")
    shop = read_shop(spark, source)
    price = F.col("original_price")
    articles = update_rows(
        shop,
        model.ARTICLES,
        tenant,
        where=(F.col("category") == category) & price.isNotNull(),
        changes={
            "discount_in_percent": F.lit(percent),
            "reduced_price": discounted_price(price, F.lit(percent)),
        },
        carry=["category"],
    )
    updated_ids = articles.filter("outcome = 'updated'").select("id")
    settings = {"tenant": tenant, "category": category, "percent": percent}
    with shop.next_version(target, "tenant_bulk_discount", **settings) as snapshot:
        snapshot.write_all(
            {model.ARTICLES: articles.drop("outcome"), "hits": updated_ids}
        )
    return attach(
        snapshot[model.ARTICLES], "id", snapshot["hits"], hit_id="id"
    ).selectExpr(
        "id",
        "original_price",
        "reduced_price",
        "discount_in_percent",
        "hit_id IS NOT NULL AS hit",
    )


def tenant_purge_articles(
    spark: SparkSession, source: Source, target: str | None = None, tenant: int = 1
) -> DataFrame:
    """Delete a tenant's inactive articles; return each as deleted, or blocked by stock or sales."""
    shop = read_shop(spark, source)
    articles = delete_rows(
        shop, model.ARTICLES, tenant, where=~F.col("currently_active")
    )
    matched = articles.filter("outcome != 'untouched'").select(
        "id", "product_id", "outcome"
    )
    with shop.next_version(target, "tenant_purge_articles", tenant=tenant) as snapshot:
        outcomes = snapshot.write("outcomes", matched)
        deleted = outcomes.filter("outcome = 'deleted'")
        snapshot.write(model.ARTICLES, shop.articles.join(deleted, "id", "left_anti"))
    return outcomes


def merge_stock_writes(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Merge stock upserts and deletes; return all stock rows as inserted, updated or untouched.

    A tenant can only modify the stock of its own articles, and only the latest accepted request
    per article is applied. The merge is idempotent.
    """
    shop = read_shop(spark, source)
    validated = validate_stock_writes(shop)
    accepted = validated.filter("outcome = 'accepted'")
    rejected = validated.filter("outcome != 'accepted'")
    with shop.next_version(target, "merge_stock_writes") as snapshot:
        changes = snapshot.write_all(
            {
                "changes": partial(stock_changes, shop, accepted),
                "refused_requests": rejected.distinct(),
            }
        )["changes"]
        stock = snapshot.write(model.STOCK, merge_stock_changes(shop, changes))
    return attach(stock, "id", changes, outcome="outcome").selectExpr(
        "id", "article_id", "stock_count", "nvl(outcome, 'untouched') AS outcome"
    )


def validate_stock_writes(shop: Shop) -> DataFrame:
    """Return stock write requests with their ``outcome``: no_session, not_visible or accepted."""
    stock_requests = requests(shop, "stock", "upsert", "delete").select(
        "write_id", "issued_at", "session_tenant_id", "op", "article_id", "quantity"
    )
    owners = with_owner(shop, model.ARTICLES)
    return splittable(
        attach(stock_requests, "article_id", owners, owner_id="owner_id")
    ).selectExpr(
        *stock_requests.columns,
        """CASE WHEN session_tenant_id IS NULL THEN 'no_session'
                WHEN owner_id = session_tenant_id THEN 'accepted'
                ELSE 'not_visible' END AS outcome""",
    )


def merge_stock_changes(shop: Shop, changes: DataFrame) -> DataFrame:
    """Apply the output of ``stock_changes`` to the stock table."""
    upserts = changes.filter("outcome != 'deleted'").drop("outcome")
    return shop.stock.join(changes, "id", "left_anti").unionByName(upserts)


def stock_changes(shop: Shop, accepted: DataFrame) -> DataFrame:
    """Return the stock rows that the requests insert, update or delete, with their new values."""
    latest = first_row_per_group(
        accepted, ["article_id"], [F.desc("issued_at"), F.desc("write_id")]
    )
    latest = materialize(latest)
    existing = latest.join(shop.stock, "article_id").selectExpr(
        "id",
        "article_id",
        "quantity AS stock_count",
        "created",
        "if(quantity <=> stock_count, updated, issued_at) AS updated",
        "if(op = 'delete', 'deleted', 'updated') AS outcome",
    )
    unmatched_upserts = latest.filter("op = 'upsert'").join(
        shop.stock.select("article_id").distinct(), "article_id", "left_anti"
    )
    new_rows = unmatched_upserts.select(
        "article_id",
        *aliased_columns(
            stock_count="quantity", created="issued_at", outcome=F.lit("inserted")
        ),
    )
    inserted = add_row_numbers(
        new_rows, ["article_id"], "id", shop.last_id(model.STOCK)
    )
    return existing.unionByName(inserted, allowMissingColumns=True)
