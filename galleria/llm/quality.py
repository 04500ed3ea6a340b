"""An interpretable, rule-based text quality classifier (RuleFit: Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics. Every path from a root becomes a
rule, a conjunction of threshold conditions. Lasso logistic regression weights the rules and drops
most of them, and the rest are compiled into one column expression. Scores depend only on the text.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from galleria.functions.draws import DEFAULT_SEED, SeededRandom
from galleria.llm.corpus import checkpoint, checkpoint_with_metrics, unpack_rows
from galleria.llm.text_statistics import STATISTICS, compute_text_statistics

MAX_TRAINING_ROWS = 20_000
MIN_QUALITY_SCORE = 0.7

# Matches a branch in an MLlib forest's toDebugString. Each level is indented by one more space.
_BRANCH_PATTERN = re.compile(
    r"^ {4}( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class SplitCondition(NamedTuple):
    """A decision tree split: ``statistic > threshold`` if ``above``, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}D"


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the intercept plus the weights of matching rules.

    Each rule is a SQL predicate on the ``STATISTICS``, so the model is readable and can be
    serialized as JSON.
    """

    intercept: float
    weights: dict[str, float]

    def probability(self) -> Column:
        """Return the score expression. It requires one input column per statistic."""
        terms = [
            f"IF({rule}, {weight!r}D, 0D)" for rule, weight in self.weights.items()
        ]
        while len(terms) > 1:
            terms = [
                f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)
            ]
        return 1 / (1 + F.exp(-(self.intercept + F.expr(terms[0] if terms else "0D"))))


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = MAX_TRAINING_ROWS,
    num_trees: int = 20,
    max_depth: int = 3,
    penalty: float = 0.004,
    seed: int = DEFAULT_SEED,
) -> RuleEnsemble:
    """Fit a rule ensemble on ``labels (doc_id, quality)``, where 1 is good and 0 is bad.

    At most ``training_rows`` labelled documents are used, sampled by a hash of their id. Labels
    that are null or match no document are ignored; an id with several labels gets the lowest.
    Rows that share an id are deduplicated to the one with the lowest statistics. If only one class
    is present, the model always predicts that class; with no labels, it always predicts good.
    """
    sample_key = SeededRandom(seed, "doc_id").bits("training")
    valid_labels = labels.filter(F.col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "semi"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.min("quality").cast("double").alias("label")
    )
    sampled_labels = checkpoint(valid_labels.orderBy(sample_key).limit(training_rows))
    examples = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    examples = examples.withColumn("statistics", compute_text_statistics(F.col("text")))
    examples = examples.groupBy("doc_id", "label").agg(
        F.min("statistics").alias("statistics")
    )
    examples, metrics = checkpoint_with_metrics(
        examples.repartition(1).sortWithinPartitions("statistics", "label"),
        good=F.sum("label"),
    )
    if not 0 < (metrics["good"] or 0) < metrics["rows"]:
        return RuleEnsemble(-math.inf if metrics["good"] == 0 else math.inf, {})

    examples = examples.coalesce(1)
    forest = RandomForestClassifier(
        numTrees=num_trees, maxDepth=max_depth, maxBins=64, seed=seed
    ).fit(examples.select("label", array_to_vector("statistics").alias("features")))
    rules = sorted(set(extract_rules(forest.toDebugString)))
    rule_features = F.expr(f"array({', '.join(rules or ['true'])})").cast(
        "array<double>"
    )
    lasso = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, maxIter=40, tol=1e-4
    ).fit(
        _spread(examples, "label").select(
            "label", array_to_vector(rule_features).alias("features")
        )
    )
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def extract_rules(debug_string: str) -> Iterator[str]:
    """Yield the path to each branch in a forest's debug string, keeping only the tightest bounds.

    Paths that differ only in redundant bounds yield the same rule, so they don't split its weight.
    """
    path: list[SplitCondition] = []
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        condition = SplitCondition(
            STATISTICS[int(feature)], comparison == ">", float(threshold)
        )
        path[len(indent) :] = [condition]
        tightest_bounds = {(split.statistic, split.above): split for split in path}
        yield " AND ".join(map(str, sorted(tightest_bounds.values())))


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add or replace ``score``, the predicted probability that a document is good.

    A null text is scored as empty, and identical texts get identical scores. No shuffle is needed.
    """
    statistics = compute_text_statistics(F.col("text")).alias("statistics")
    features = _spread(docs.select(F.struct("*").alias("row"), statistics), "row")
    return unpack_rows(features.withColumn("score", model.probability()), "score")


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    scored = score_quality(docs.select("text", F.struct("*").alias("row")), model)
    return unpack_rows(scored.filter(F.col("score") >= min_score))


def _spread(df: DataFrame, passthrough_col: str) -> DataFrame:
    """Select ``passthrough_col`` and expand the ``statistics`` array into named columns."""
    columns = (f"statistics[{i}] AS {name}" for i, name in enumerate(STATISTICS))
    return df.selectExpr(passthrough_col, *columns)
