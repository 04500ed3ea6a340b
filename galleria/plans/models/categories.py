"""Product category classification based on product names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.functions.dates import timestamp_literal
from galleria.model import CATEGORIES
from galleria.operators.joins import splittable
from galleria.shop import Source, read_shop
from galleria.sources.scratch import materialize

# Unigrams, the first word, bigrams, and the first word's character trigrams, which are robust to
# typos. Every name also has the bias feature '', which captures the category priors.
_FEATURES = """array_distinct(concat(
    array('', 'first ' || words[0]),
    transform(words, word -> 'word ' || word),
    transform(words, (word, at) -> 'pair ' || word || ' ' || nvl(get(words, at + 1), '')),
    transform(sequence(1, length(words[0]) + 1), at -> 'letters ' || substring(words[0], at, 3))
))"""

# A feature seen n times gets a shrinkage factor of n / (n + _SMOOTHING_STRENGTH).
_SMOOTHING_STRENGTH = 3


def predict_product_category(
    spark: SparkSession, source: Source, cutoff: date = date(2023, 10, 1)
) -> DataFrame:
    """Return each named product's stored and predicted category, with a confidence from 0 to 1.

    Trains on products created before ``cutoff`` whose category is in ``CATEGORIES``. A name's
    scores are the weighted average of its features' category distributions in the training data.
    A feature's weight grows with its frequency and the purity of its distribution. The model is
    a table that is joined to the names, so there is no limit on vocabulary size.
    """
    products = read_shop(spark, source).products.filter("name IS NOT NULL")
    products = products.withColumn("text", F.lower(F.upper("name")))

    def extract_features(df: DataFrame) -> DataFrame:
        tokenized = df.withColumn("words", F.split(F.trim("text"), r"\s+"))
        return tokenized.withColumn("feature", F.explode(F.expr(_FEATURES))).drop(
            "words"
        )

    training = products.filter(
        F.col("category").isin(*CATEGORIES)
        & (F.col("created") < timestamp_literal(cutoff))
    )
    share_exprs = (
        f"sum(if(category = '{category}', count, 0)) / sum(count)"
        for category in CATEGORIES
    )
    purity_expr = "aggregate(shares, 0D, (total, share) -> total + share * share)"
    feature_weights = materialize(
        extract_features(training.groupBy("text", "category").count())
        .groupBy("feature")
        .agg(
            F.expr(f"array({', '.join(share_exprs)}) AS shares"),
            F.sum("count").alias("seen"),
        )
        .selectExpr(
            "feature",
            "shares",
            f"pow({purity_expr} * seen / (seen + {_SMOOTHING_STRENGTH}), 2) AS weight",
        )
    )
    uniform_prior = f"{1 / len(CATEGORIES)}D"
    score_exprs = (
        f"nvl(sum(weight * shares[{i}]) / sum(weight), {uniform_prior})"
        for i in range(len(CATEGORIES))
    )
    predictions = (
        extract_features(products.select("text").distinct())
        .join(feature_weights, "feature", "left")
        .groupBy("text")
        .agg(F.expr(f"array({', '.join(score_exprs)}) AS scores"))
    )
    best_index = F.expr("int(array_position(scores, array_max(scores)))")
    return products.join(splittable(predictions), "text").select(
        F.col("id").alias("product_id"),
        F.col("category").alias("stored_category"),
        F.element_at(F.lit(list(CATEGORIES)), best_index).alias("predicted_category"),
        F.least(F.array_max("scores"), F.lit(1.0)).alias("confidence"),
    )
