"""Exact co-occurrence counts for item pairs that share at least two baskets.

Enumerating all pairs is quadratic in the size of the largest basket, and nearly all of those
pairs occur only once. This module uses a set-overlap join with prefix filtering instead
(Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item's largest basket is excluded from candidate
generation. Two items that share two baskets still co-occur in the smaller one, so no qualifying
pair is lost, and one lookup per candidate accounts for the excluded basket. A single outlier
basket that is larger than all others therefore generates no candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.operators.frames import aliased_columns
from galleria.operators.joins import attach, splittable
from galleria.sources.scratch import materialize

ITEMS_PER_TILE = 256


def find_frequent_pairs(
    basket_items: DataFrame, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Return ``(item_a, item_b, together, baskets_a, baskets_b)`` for pairs with together >= 2.

    Each pair appears once, with item_a < item_b. ``basket_items`` must contain distinct
    ``(basket, item)`` rows and is scanned several times.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    with_sizes = basket_items.join(splittable(basket_sizes), "basket")
    item_stats = materialize(
        with_sizes.groupBy(F.col("item").alias("id")).agg(
            F.count("*").alias("baskets"),
            F.max(F.struct("size", "basket")).alias("largest"),
        )
    )
    prefix_rows = attach(
        basket_items, "item", item_stats, "inner", aside=F.col("largest.basket")
    )
    prefix_rows = prefix_rows.filter("basket != aside").select("basket", "item")
    candidates = _count_cooccurrences(prefix_rows, items_per_tile)
    for side in "ab":
        columns = {f"baskets_{side}": "baskets", f"largest_{side}": "largest"}
        candidates = attach(candidates, f"item_{side}", item_stats, "inner", **columns)

    # Only the smaller of the two excluded baskets can contain both items. It is known to contain
    # the item it was excluded for, so only the other item needs a lookup.
    a_is_smaller = F.col("largest_a") < F.col("largest_b")
    probes = candidates.withColumns(
        {
            "basket": F.least("largest_a", "largest_b")["basket"],
            "item": F.when(a_is_smaller, F.col("item_b")).otherwise(F.col("item_a")),
        }
    )
    joined = probes.join(
        basket_items.withColumn("extra", F.lit(1)), ["basket", "item"], "left"
    )
    pair_count = (F.col("meetings") + F.zeroifnull("extra")).alias("together")
    pairs = joined.select("item_a", "item_b", pair_count, "baskets_a", "baskets_b")
    return pairs.filter("together >= 2")


def _count_cooccurrences(basket_items: DataFrame, items_per_tile: int) -> DataFrame:
    """Count co-occurrences per item pair, tiling large baskets to spread them across tasks."""
    basket_sizes = basket_items.groupBy("basket").count().filter("count > 1")
    tile_counts = basket_sizes.select(
        "basket", F.ceil(F.col("count") / items_per_tile).alias("tiles")
    )
    tiled = (
        basket_items.join(splittable(tile_counts), "basket")
        .withColumn("tile", F.pmod(F.xxhash64("item"), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    )
    tile_pair_cols = aliased_columns(
        low=F.least("tile", "other"), high=F.greatest("tile", "other")
    )
    tile_pairs = tiled.groupBy("basket", *tile_pair_cols).agg(
        F.expr("collect_list(item) FILTER (WHERE tile <= other) AS low_items"),
        F.expr("collect_list(item) FILTER (WHERE tile >= other) AS high_items"),
    )
    return (
        tile_pairs.withColumn("one", F.explode("low_items"))
        .withColumn("two", F.explode("high_items"))
        .filter("low != high OR one < two")
        .groupBy(
            *aliased_columns(
                item_a=F.least("one", "two"), item_b=F.greatest("one", "two")
            )
        )
        .agg(F.count("*").alias("meetings"))
    )
