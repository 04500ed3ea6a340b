"""Mix sources to target weights by entropy balancing (Hainmueller, Political Analysis 2012).

Of all sampling rates that meet the word-count targets, the mix uses those with the lowest KL
divergence from the original corpus. The rates are capped exponential tilts,
``exp(offset + slopes @ traits)``, where ``traits`` holds a 0/1 indicator per target condition.
Newton's method finds the Lagrange multipliers by minimizing the convex dual. There is one offset
per source, so offsets stay in a DataFrame and are eliminated there; only the small linear system
for the slopes is solved on the driver. Rates are then rounded to copy counts. No UDFs are used.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from galleria.functions.draws import DEFAULT_SEED, SeededRandom
from galleria.llm.corpus import (
    nested_literal,
    checkpoint,
    checkpoint_with_metrics,
    unpack_rows,
    text_or_empty,
)
from galleria.llm.words import WORD_PATTERN
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import splittable
from galleria.operators.ordering import add_row_numbers

MAX_COPIES = 3

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
WeightFunction = Callable[[DataFrame], DataFrame]
# Pairs of a document predicate and the fraction of output words that should satisfy it.
TargetShares = Sequence[tuple[Column, float]]

_TOLERANCE = 1e-7
_MOST_STEPS = 100
_NEVER = -1000.0


def weights_by_name(
    weights: Mapping[str, float], others: float = 0.0
) -> WeightFunction:
    """Assign weights by source name. Unlisted sources, including null, each get ``others``."""
    if not all(0 <= weight < math.inf for weight in (*weights.values(), others)):
        raise ValueError("A weight must be finite and not negative")

    def add_weights(sources: DataFrame) -> DataFrame:
        configured_weight = F.try_element_at(
            nested_literal(dict(weights), "map<string, double>"), "source"
        )
        return sources.withColumn(
            "weight", F.coalesce(configured_weight, F.lit(others))
        )

    return add_weights


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        numbered = add_row_numbers(
            sources, [F.asc_nulls_last("source")], "weight", after=-1
        )
        return numbered.withColumn(
            "weight", F.lit(list(weights))[F.col("weight") % len(weights)]
        )

    return add_weights


def plan_mix(
    docs: DataFrame,
    weight_fn: WeightFunction,
    scale: float = 1.0,
    max_copies: int = MAX_COPIES,
    shares: TargetShares = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row's sampling plan: doc_id, source, size, source_size, target, rate and copies.

    ``size`` is the word count, which is 0 for null text. A budget of ``scale`` times the total word
    count is split across sources by weight. Each ``target`` is capped at ``max_copies`` times the
    source's size, and the excess is redistributed to the other sources. A null source is treated
    like any other, and a null weight counts as 0. ``shares`` adjust the rates within each source;
    a ValueError is raised if they cannot be met.

    Each document's rate is rounded up or down, in a random order determined by ``seed``, so that
    every stratum (source and traits) is within half a document of its allocation. Rows with the
    same doc_id, source and text are rounded together. A source with no words gets no allocation.
    """
    doc_sizes, plan = _build_sampling_plan(
        docs, weight_fn, scale, max_copies, shares, seed
    )
    doc_plans = doc_sizes.join(plan, ["draw", "cell"])
    metric_cols = ("size", "source_size", "target", "rate", "copies")
    return doc_plans.select("doc_id", "cell.source", *metric_cols)


def mix_sources(
    docs: DataFrame,
    weight_fn: WeightFunction,
    scale: float = 1.0,
    max_copies: int = MAX_COPIES,
    shares: TargetShares = (),
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each input row unchanged, repeated by the copy count that ``plan_mix`` assigns it."""
    _, plan = _build_sampling_plan(docs, weight_fn, scale, max_copies, shares, seed)
    copy_counts = plan.filter("copies > 0").select("cell", "draw", "copies")
    keyed_rows = docs.select(
        *_sampling_key_columns(shares, seed), F.struct("*").alias("row")
    )
    sampled = keyed_rows.join(copy_counts, ["draw", "cell"])
    return unpack_rows(
        sampled.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    )


def _sampling_key_columns(shares: TargetShares, seed: int) -> list[Column]:
    """Return the join keys: ``cell``, a stratum with one sampling rate, and a random ``draw``."""
    traits = F.array(*(F.when(condition, 1).otherwise(0) for condition, _ in shares))
    cell = F.struct("source", traits.cast("array<int>").alias("traits"))
    return aliased_columns(
        cell=cell, draw=SeededRandom(seed, "doc_id", "text").bits("mix")
    )


def _build_sampling_plan(
    docs: DataFrame,
    weight_fn: WeightFunction,
    scale: float,
    max_copies: int,
    shares: TargetShares,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``size`` of each row, and ``copies`` with intermediate values per (cell, draw)."""
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = checkpoint(
        docs.select(
            "doc_id", *_sampling_key_columns(shares, seed), word_count.alias("size")
        )
    )
    cells = doc_sizes.groupBy("cell").agg(
        *aliased_columns(size=F.sum("size"), docs=F.count("*"))
    )
    sources = cells.groupBy("cell.source").agg(
        F.sum("size").alias("source_size"),
        F.sort_array(F.collect_list(F.struct("cell.traits", "size", "docs"))).alias(
            "cells"
        ),
    )
    sources, metrics = checkpoint_with_metrics(sources, words=F.sum("source_size"))
    sources = _allocate_source_targets(
        weight_fn(sources), scale * (metrics["words"] or 0), max_copies
    )
    rates = _solve_sampling_rates(
        sources, np.array([share for _, share in shares]), max_copies
    )
    key_sizes = doc_sizes.groupBy("cell", "draw").agg(F.sum("size").alias("size"))
    return doc_sizes, _round_rates_to_copies(
        splittable(key_sizes.join(checkpoint(rates), "cell"))
    ).drop("size")


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by weight, using water-filling to redistribute from capped sources."""
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = max_copies * F.col("source_size")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight >= cap
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_words) / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", F.least(words_per_weight * weight, cap))
        words_per_weight = (budget - capped_words) / uncapped_weight


def _solve_sampling_rates(
    sources: DataFrame, shares: np.ndarray, max_copies: int
) -> DataFrame:
    """Solve for each cell's ``rate`` with damped Newton steps of at most 1 per multiplier."""
    state = sources.withColumn(
        "offset", F.when(F.col("target") > 0, 0.0).otherwise(_NEVER)
    )
    slopes = np.zeros(len(shares))
    trait_indices = range(len(shares))
    for _ in range(_MOST_STEPS):
        dual = _DualProblem(slopes, max_copies)
        state, metrics = checkpoint_with_metrics(
            state.withColumns(dual.derivatives()), **dual.sums()
        )
        total_words = max(metrics["words"] or 0, 1)
        residuals = np.array(
            [metrics[f"taken{k}"] or 0 for k in trait_indices]
        ) - shares * (metrics["words"] or 0)
        if (
            max([metrics["worst_miss"] or 0, *abs(residuals) / total_words])
            <= _TOLERANCE
        ):
            return dual.rates(state)
        gradient = residuals - [metrics[f"pull{k}"] or 0 for k in trait_indices]
        hessian = _TOLERANCE * total_words * np.eye(len(trait_indices))
        for j, k in product(trait_indices, trait_indices):
            hessian[j, k] += metrics[f"bend{j}_{k}"] or 0
        step = -np.linalg.solve(hessian, gradient)
        step /= max([1, *abs(step)])
        slopes = slopes + step
        state = state.withColumn(
            "offset", _DualProblem(slopes, max_copies).next_offset(step)
        )
    raise ValueError(
        "The shares cannot be met within the sources' targets and max_copies"
    )


class _DualProblem:
    """Column expressions for the dual at fixed slopes, over a source row and its ``cells`` array."""

    def __init__(self, slopes: np.ndarray, max_copies: int):
        self._slopes = slopes.tolist()
        self._traits = range(len(slopes))
        self._max_copies = max_copies

    def derivatives(self) -> dict[str, Column]:
        """Return each source's gradient (``miss``, ``taken*``) and Hessian (``bend*``) terms.

        Cells whose rate is capped do not contribute to the Hessian.
        """

        def sum_words(*trait_indices: int, uncapped_only: bool = False) -> Column:
            def add_cell(acc: Column, cell: Column) -> Column:
                cell_words = math.prod(
                    (cell["traits"][k] for k in trait_indices), start=self._words(cell)
                )
                is_included = (
                    self._rate(cell) < self._max_copies
                    if uncapped_only
                    else F.lit(True)
                )
                return acc + F.when(is_included, cell_words).otherwise(0.0)

            return F.aggregate("cells", F.lit(0.0), add_cell)

        trait_pairs = product(self._traits, self._traits)
        return {
            "miss": sum_words() - F.col("target"),
            "bend": F.nullifzero(sum_words(uncapped_only=True)),
            **{f"taken{k}": sum_words(k) for k in self._traits},
            **{
                f"bend{j}_{k}": sum_words(j, k, uncapped_only=True)
                for j, k in trait_pairs
            },
        }

    def sums(self) -> dict[str, Column]:
        """Return aggregates for the slopes' Newton system, with offsets eliminated (Schur complement)."""
        agg_exprs = {
            "words": "sum(target)",
            "worst_miss": "max(abs(miss) / greatest(target, 1))",
        }
        for k in self._traits:
            agg_exprs[f"taken{k}"] = f"sum(taken{k})"
            agg_exprs[f"pull{k}"] = f"sum(bend{k}_{k} * miss / bend)"
            for j in self._traits:
                agg_exprs[f"bend{j}_{k}"] = (
                    f"sum(bend{j}_{k} - bend{j}_{j} * bend{k}_{k} / bend)"
                )
        return {name: F.expr(sql) for name, sql in agg_exprs.items()}

    def next_offset(self, step: np.ndarray) -> Column:
        """Return the offset after a slope update. A fully capped source restarts below the cap."""
        cross_terms = (
            delta * F.col(f"bend{k}_{k}") for k, delta in enumerate(step.tolist())
        )
        newton_step = -sum(cross_terms, F.col("miss")) / F.col("bend")
        mean_rate = F.try_divide("target", "source_size")
        restart_offset = F.ln(mean_rate) - F.array_min(
            F.transform("cells", lambda cell: self._tilt(cell))
        )
        damped_step = newton_step / F.greatest(F.abs(newton_step), F.lit(1.0))
        return F.coalesce(F.col("offset") + damped_step, restart_offset, F.lit(_NEVER))

    def rates(self, state: DataFrame) -> DataFrame:
        """Explode the solver state into one row per cell with its sampling rate."""
        cell = F.col("own")
        return state.withColumn("own", F.explode("cells")).select(
            *aliased_columns(
                cell=F.struct("source", "own.traits"), rate=self._rate(cell)
            ),
            *aliased_columns(docs=cell["docs"], cell_size=cell["size"]),
            "source_size",
            "target",
        )

    def _tilt(self, cell: Column) -> Column:
        terms = (slope * cell["traits"][k] for k, slope in enumerate(self._slopes))
        return sum(terms, F.lit(0.0))

    def _rate(self, cell: Column) -> Column:
        return F.least(
            F.exp(F.col("offset") + self._tilt(cell)), F.lit(self._max_copies)
        )

    def _words(self, cell: Column) -> Column:
        return cell["size"] * self._rate(cell)


def _round_rates_to_copies(doc_rates: DataFrame) -> DataFrame:
    """Round up for a cell's first documents until their words cover the rate's fractional part.

    The cumulative word count is computed in two levels: across buckets, then within each bucket.
    Window partitions at both levels hold about the square root of the cell's document count, so a
    large source is never processed by a single task.
    """
    doc_rates = doc_rates.withColumn("bucket", F.pmod("draw", F.ceil(F.sqrt("docs"))))
    buckets = doc_rates.groupBy("cell", "bucket").agg(F.sum("size").alias("words"))
    bucket_offset = F.sum("words").over(
        Window.partitionBy("cell").orderBy("bucket")
    ) - F.col("words")
    with_offsets = doc_rates.join(
        splittable(buckets.withColumn("before", bucket_offset)), ["cell", "bucket"]
    )
    bucket_window = Window.partitionBy("cell", "bucket").orderBy("draw")
    midpoint = F.col("before") + F.sum("size").over(bucket_window) - F.col("size") / 2
    fraction = F.col("rate") - F.floor("rate")
    should_round_up = midpoint < fraction * F.col("cell_size")
    return with_offsets.withColumn(
        "copies", F.floor("rate") + should_round_up.cast("int")
    )
