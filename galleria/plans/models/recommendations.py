"""Product recommendations for each customer, limited to their own tenant's catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.functions.dates import timestamp_literal
from galleria.model import GENDERS
from galleria.operators.communities import find_communities
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import prevent_broadcast, checkpoint_lookup
from galleria.operators.ordering import top_n_per_group, add_group_row_numbers
from galleria.plans.reports.sales import purchases
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.scratch import materialize

# A segment is a tenant's buyers of one gender. A community is a subset with similar purchases.
_SEGMENT_KEY = ["tenant_id", "gender"]
_COMMUNITY_KEY = [*_SEGMENT_KEY, "community"]
_OTHER_GENDER = "other"

# Weight of the segment's purchase rates as a prior, in units of a community's own members.
_PRIOR_MEMBER_COUNT = 30
_COMMUNITY_ITERATIONS = 5
_RANKS_PER_ROW = 1024


def recommend_products(
    spark: SparkSession,
    source: Source,
    cutoff: date = date(2025, 10, 1),
    count: int = 5,
) -> DataFrame:
    """Return each past buyer's top ``count`` products that they haven't bought, with scores.

    Each tenant's buyers of each gender are clustered into communities by their purchases before
    ``cutoff``. A product's score is the fraction of the customer's community that bought it.
    Scores in small communities are smoothed toward the purchase rates of the whole segment.

    Customers are never scored against the full catalog: for a customer who bought n products,
    the top n + ``count`` of a ranking always contain the best ``count`` unpurchased ones.
    """
    shop = read_shop(spark, source)
    bought = materialize(
        purchases(shop)
        .filter("customer_tenant_id = product_tenant_id")
        .filter(F.col("order_timestamp") < timestamp_literal(cutoff))
        .select(
            *aliased_columns(tenant_id="customer_tenant_id"),
            "customer_id",
            "product_id",
        )
        .distinct()
        .withColumn("weight", F.lit(1))
    )
    gender = F.when(F.col("gender").isin(*GENDERS), F.col("gender")).otherwise(
        _OTHER_GENDER
    )
    customers = shop.customers.select("id", "tenant_id", gender.alias("gender"))
    communities, segment_rankings = run_concurrently(
        spark,
        partial(
            find_communities,
            bought,
            "customer_id",
            "product_id",
            _COMMUNITY_ITERATIONS,
            within="tenant_id",
        ),
        partial(_rank_products_by_segment, shop, bought, customers),
    )
    buyers = communities.join(prevent_broadcast(customers), "id").withColumn(
        "last_rank", F.col("degree") + count
    )
    buyers = materialize(buyers.withColumnRenamed("id", "customer_id"))
    candidates = _get_top_ranked(
        _rank_products_by_community(bought, buyers, segment_rankings),
        _COMMUNITY_KEY,
        buyers,
    )
    unpurchased = candidates.join(
        prevent_broadcast(bought), ["customer_id", "product_id"], "left_anti"
    )
    recommendations = top_n_per_group(unpurchased, ["customer_id"], ["rank"], count)
    return recommendations.select("customer_id", "place", "product_id", "score")


def _rank_products_by_segment(
    shop: Shop, bought: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rank the tenant's full catalog for each segment by purchase rate (``share``)."""
    customers = prevent_broadcast(customers.withColumnRenamed("id", "customer_id"))
    buyers = bought.select("customer_id").distinct().join(customers, "customer_id")
    segment_sizes = buyers.groupBy(*_SEGMENT_KEY).agg(F.count("*").alias("size"))
    sales = bought.drop("tenant_id").join(customers, "customer_id")
    sales = sales.groupBy(*_SEGMENT_KEY, "product_id").count()
    genders = F.explode(F.lit([*GENDERS, _OTHER_GENDER]))
    purchase_rates = (
        shop.products.select(
            "tenant_id", *aliased_columns(product_id="id", gender=genders)
        )
        .join(checkpoint_lookup(segment_sizes), _SEGMENT_KEY)
        .join(prevent_broadcast(sales), [*_SEGMENT_KEY, "product_id"], "left")
        .selectExpr(*_SEGMENT_KEY, "product_id", "nvl(count, 0) / size AS share")
    )
    return materialize(
        add_group_row_numbers(
            purchase_rates, _SEGMENT_KEY, [F.desc("share"), "product_id"], "rank"
        )
    )


def _rank_products_by_community(
    bought: DataFrame, buyers: DataFrame, segment_rankings: DataFrame
) -> DataFrame:
    """Rank products for each community by ``score``, covering its members' largest ``last_rank``.

    A product that no member bought can only reach that rank if it also does in the segment.
    """
    communities = buyers.groupBy(*_COMMUNITY_KEY).agg(
        *aliased_columns(members=F.count("*"), last_rank=F.max("last_rank"))
    )
    communities = checkpoint_lookup(communities)
    member_purchases = bought.drop("tenant_id").join(
        prevent_broadcast(buyers), "customer_id"
    )
    segment_candidates = _get_top_ranked(
        segment_rankings, _SEGMENT_KEY, communities
    ).withColumn("weight", F.lit(0))
    score_expr = (
        f"(owners + {_PRIOR_MEMBER_COUNT} * share) / (members + {_PRIOR_MEMBER_COUNT})"
    )
    scored = (
        member_purchases.unionByName(segment_candidates, allowMissingColumns=True)
        .groupBy(*_COMMUNITY_KEY, "product_id")
        .agg(F.sum("weight").alias("owners"))
        .join(prevent_broadcast(segment_rankings), [*_SEGMENT_KEY, "product_id"])
        .join(communities, _COMMUNITY_KEY)
        .selectExpr(*_COMMUNITY_KEY, "product_id", f"{score_expr} AS score")
    )
    return add_group_row_numbers(
        scored, _COMMUNITY_KEY, [F.desc("score"), "product_id"], "rank"
    )


def _get_top_ranked(
    ranking: DataFrame, group_keys: Sequence[str], requests: DataFrame
) -> DataFrame:
    """Join each row of ``requests`` to its group's ranking, up to the row's ``last_rank``."""
    chunk_starts = f"sequence(1, last_rank, {_RANKS_PER_ROW})"
    chunk_ranks = f"sequence(first, least(first + {_RANKS_PER_ROW - 1}, last_rank))"
    exploded = requests.selectExpr("*", f"explode({chunk_starts}) AS first")
    exploded = exploded.selectExpr("*", f"explode({chunk_ranks}) AS rank")
    return exploded.join(prevent_broadcast(ranking), [*group_keys, "rank"])
