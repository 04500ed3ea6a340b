"""Generate a sample catalog of any size from the lookup tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria import model
from galleria.functions.draws import DEFAULT_SEED, SeededRandom
from galleria.functions.money import MAX_DISCOUNT, TAX_RATE, discounted_price
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import attach
from galleria.operators.ordering import add_row_numbers
from galleria.operators.sampling import SamplingPool
from galleria.plans.generation.keys import Keys, resolve_ids, get_key_inputs
from galleria.plans.writes.policy import append_rows, with_defaults
from galleria.session import run_concurrently
from galleria.shop import Shop, Source, read_shop
from galleria.sources.snapshot import CheckFailed, Snapshot

# Generated ranges: integer prices from 51 to 151, discounts up to 50 percent before capping,
# EANs up to eight digits, initial stock from 0 to 9, and 1 to 6 colors per product.
_PRICE_FLOOR, _PRICE_SPAN = 50, 101
_DISCOUNT_RANGE = 50
_EAN_RANGE = 10**8
_STOCK_LEVELS = 10
_EXTRA_COLORS = 5

DESCRIPTION_TEMPLATE = "New in our range: %s."


def generate_products(shop: Shop, ids: DataFrame, seed: int) -> DataFrame:
    """Generate one active product per ``id`` with a random label, type, model name and gender."""
    candidates = {
        "label": shop.labels.select(*aliased_columns(label_id="id")),
        "type": shop.lookup("product_type").select(
            *aliased_columns(type_id="id", type="name"), "category"
        ),
        "model": shop.lookup("model").select(
            *aliased_columns(model_id="id", model="name")
        ),
    }
    pools = run_concurrently(
        shop.spark,
        *(
            partial(SamplingPool, df, f"{pool_name}_id")
            for pool_name, df in candidates.items()
        ),
    )
    empty_pools = [
        name
        for name, pool in zip(candidates, pools)
        if name != "label" and not pool.size
    ]
    if empty_pools and not ids.isEmpty():
        raise CheckFailed(
            f"There are no {' and no '.join(empty_pools)} names; run load_word_lists first"
        )
    rng, products = SeededRandom(seed, "id"), ids
    for pool_name, pool in zip(candidates, pools):
        products = pool.draw_one(products, rng, pool_name)
    return products.select(
        "id",
        "label_id",
        "category",
        F.concat("type", F.lit(" "), "model").alias("name"),
        rng.one_of("gender", model.GENDERS).alias("gender"),
        F.lit(True).alias("currently_active"),
    )


def generate_prices(products: DataFrame, seed: int) -> DataFrame:
    """Add a random price to each product, and a discount and reduced price to about half."""
    rng = SeededRandom(seed, "id")
    price = F.ceil(rng.uniform("price") * _PRICE_SPAN + _PRICE_FLOOR)
    discount_percent = F.least(
        F.ceil(rng.uniform("percent") * _DISCOUNT_RANGE), F.lit(MAX_DISCOUNT)
    )
    priced_products = products.withColumns(
        {
            "original_price": price.cast(model.MONEY_TYPE),
            "discount_in_percent": F.when(
                rng.uniform("on_sale") > 0.5, discount_percent.cast("int")
            ),
        }
    )
    reduced_price = discounted_price(
        F.col("original_price"), F.col("discount_in_percent")
    )
    return priced_products.withColumn("reduced_price", reduced_price)


def generate_variants(
    shop: Shop, products: DataFrame, seed: int, description: str = DESCRIPTION_TEMPLATE
) -> DataFrame:
    """Generate one article per priced product, sampled color and size for the product's gender.

    Article ids start at 1.
    """
    rng = SeededRandom(seed, "product_id")
    color_pool = SamplingPool(
        shop.lookup("color").select(*aliased_columns(color_id="id")), "color_id"
    )
    color_count = F.round(rng.uniform("color_count") * _EXTRA_COLORS + 1).cast("int")
    products = products.withColumnRenamed("id", "product_id")
    variants = (
        color_pool.draw_distinct(products, rng, "colors", color_count)
        .filter("color_id IS NOT NULL")
        .join(
            shop.lookup("size").select("gender", *aliased_columns(size_id="id")),
            "gender",
        )
        .drop("gender", "category", "label_id")
    )
    variant_key = ["product_id", "color_id", "size_id"]
    return add_row_numbers(variants, variant_key, "id").withColumns(
        {
            "ean": (SeededRandom(seed, *variant_key).below("ean", _EAN_RANGE) + 1).cast(
                "string"
            ),
            "description": F.when(
                F.col("name").isNotNull(), F.format_string(description, "name")
            ),
            "tax_rate": F.lit(TAX_RATE),
        }
    )


def _generate_initial_stock(seed: int) -> Column:
    return SeededRandom(seed, "article_id").below("stock", _STOCK_LEVELS).cast("int")


def write_catalog(
    snapshot: Snapshot,
    shop: Shop,
    ids: DataFrame,
    seed: int,
    description: str = DESCRIPTION_TEMPLATE,
) -> Shop:
    """Write one product per id, along with its articles and stock, and return the updated shop."""
    apply_defaults = partial(with_defaults, now=snapshot.now)
    products = snapshot.write(
        model.PRODUCTS,
        lambda: apply_defaults(generate_products(shop, ids, seed), model.PRODUCTS),
    )
    priced_products = generate_prices(products, seed)
    articles = snapshot.write(
        model.ARTICLES,
        lambda: apply_defaults(
            generate_variants(shop, priced_products, seed, description), model.ARTICLES
        ),
    )
    stock_keys = articles.selectExpr("id", "id AS article_id")
    stock = snapshot.write(
        model.STOCK,
        apply_defaults(
            stock_keys.withColumn("stock_count", _generate_initial_stock(seed)),
            model.STOCK,
        ),
    )
    return shop.replace(
        {model.PRODUCTS: products, model.ARTICLES: articles, model.STOCK: stock}
    )


def build_catalog(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
    keys: Keys = None,
    description: str = DESCRIPTION_TEMPLATE,
) -> DataFrame:
    """Publish generated products with their variants and stock, and return one row per article.

    ``keys`` is a DataFrame of product ids or a row count, and defaults to the source's product
    ids. Labels and lookups come from the source. Its orders are excluded because they reference
    the articles being replaced. Output is deterministic for a given seed, regardless of input
    partitioning. Raises ``CheckFailed`` if there are no model names or no product types.
    """
    shop = read_shop(spark, source)
    shop = shop.only(
        name for name in shop if name not in (model.ORDERS, model.POSITIONS)
    )
    settings = {"seed": seed, "keys": keys, "description": description}
    with shop.next_version(
        target, "build_catalog", *get_key_inputs(keys), **settings
    ) as snapshot:
        updated_shop = write_catalog(
            snapshot, shop, resolve_ids(shop, model.PRODUCTS, keys), seed, description
        )
    products = updated_shop.products.withColumnsRenamed(
        {"id": "product_id", "name": "product_name"}
    )
    return (
        attach(
            updated_shop.articles,
            "id",
            updated_shop.stock,
            "inner",
            stock_count="stock_count",
        )
        .join(products, "product_id")
        .selectExpr(
            "id AS article_id",
            "product_id",
            "product_name",
            "label_id",
            "category",
            "gender",
            "color_id",
            "size_id",
            "original_price",
            "discount_in_percent",
            "reduced_price",
            "stock_count",
        )
    )


def derive_stock(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Append an initial stock row with a random count for each article and return the new rows."""
    shop = read_shop(spark, source)
    last_id = shop.last_id(model.STOCK)
    with shop.next_version(target, "derive_stock", seed=seed) as snapshot:
        articles = shop.articles.select(*aliased_columns(article_id="id"))
        new_stock = add_row_numbers(articles, ["article_id"], "id", last_id)
        new_stock = new_stock.withColumn("stock_count", _generate_initial_stock(seed))
        stock = append_rows(snapshot, shop, model.STOCK, new_stock, snapshot.now)
    return stock.filter(F.col("id") > last_id).select("id", "article_id", "stock_count")
