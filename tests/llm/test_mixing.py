"""Tests for source mixing: target sizes, balanced sampling rates and rounding."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from galleria.llm import mixing
from galleria.llm.mixing import (
    round_robin_weights,
    mix_sources,
    weights_by_name,
    plan_mix,
)
from galleria.llm.queries import source_mix
from tests.llm.support import collect_by_doc_id, documents, add_conflicting_columns
from tests.support import collect_dicts, stored, collect_sorted_tuples

WEIGHTS = round_robin_weights(1, 2, 3)


def reference_targets(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: i % 3 + 1 for i, name in enumerate(names)}
    targets = {}
    while weights:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped = [
            name
            for name, weight in weights.items()
            if size_per_weight * weight > 3 * sizes[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(size_per_weight * weights.pop(name), 3 * sizes[name])
    return targets


def assert_valid_mixture(docs, plan_by_doc_id):
    sizes = defaultdict(list)
    sampled_words = Counter()
    for doc in docs:
        row = plan_by_doc_id[doc["doc_id"]]
        assert (
            row["size"] == len((doc["text"] or "").encode().split())
            and 0 <= row["copies"] <= 3
        )
        sizes[doc["source"]].append(row["size"])
        sampled_words[doc["source"]] += row["size"] * row["copies"]
    targets = reference_targets(
        {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    )
    for doc in docs:
        row, source = plan_by_doc_id[doc["doc_id"]], doc["source"]
        assert row["source_size"] == sum(sizes[source])
        assert row["target"] == pytest.approx(targets[source])
        assert (
            abs(sampled_words[source] - targets[source]) <= max(sizes[source]) / 2 + 0.1
        )


def skewed_corpus(spark):
    rng = random.Random(2)
    sources = rng.choices(
        ["hot", "B", "a", "é", "😀", "￿", None], [50, 1, 9, 5, 9, 20, 6], k=900
    )
    texts = ["w " * rng.randrange(1, 80) for _ in sources]
    return documents(
        spark, [*texts, None, "", "w " * 5000], sources=[*sources, "void", "a", "hot"]
    )


def test_sampled_sizes_are_within_half_a_document_of_targets(spark):
    docs_df = skewed_corpus(spark)
    plan_by_doc_id = collect_by_doc_id(plan_mix(docs_df, WEIGHTS))
    assert_valid_mixture(collect_dicts(docs_df), plan_by_doc_id)
    mixed_df = mix_sources(add_conflicting_columns(docs_df).repartition(7), WEIGHTS)
    assert mixed_df.columns == add_conflicting_columns(docs_df).columns
    expected = Counter(
        {(doc_id, "mine"): row["copies"] for doc_id, row in plan_by_doc_id.items()}
    )
    assert Counter(collect_sorted_tuples(mixed_df, "doc_id copies")) == expected


def test_source_mix_query_returns_valid_mixture(spark, medium_shop):
    plan_by_doc_id = collect_by_doc_id(source_mix(spark, medium_shop))
    assert_valid_mixture(stored(medium_shop, "documents"), plan_by_doc_id)
    assert all(
        row["taken"] == row["copies"] * row["size"] for row in plan_by_doc_id.values()
    )


def test_share_constraint_reweights_all_sources_by_same_factor(spark):
    shares = [(F.col("doc_id") % 4 == 0, 0.5)]
    rows = collect_dicts(
        plan_mix(skewed_corpus(spark), WEIGHTS, scale=0.2, max_copies=50, shares=shares)
    )
    word_counts = Counter()
    for row in rows:
        word_counts.update(
            dict.fromkeys([row["source"], row["doc_id"] % 4], row["rate"] * row["size"])
        )
    assert word_counts[0] == pytest.approx(
        word_counts[1] + word_counts[2] + word_counts[3]
    )
    assert all(
        word_counts[row["source"]] == pytest.approx(row["target"]) for row in rows
    )
    rates = {(row["source"], row["doc_id"] % 4 == 0): row["rate"] for row in rows}
    factors = [
        rates[source, True] / rates[source, False] for source in ("hot", "a", None)
    ]
    assert factors == pytest.approx([factors[0]] * 3) and factors[0] > 2


def test_rejects_infeasible_share_constraint(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_MOST_STEPS", 3)
    with pytest.raises(ValueError, match="cannot be met"):
        plan_mix(
            documents(spark, ["a b"]), WEIGHTS, shares=[(F.col("lang") == "de", 0.5)]
        )


def test_handles_duplicate_rows_and_null_ids(spark):
    docs_df = documents(spark, ["a b", "a b", "c"], ids=[1, 1, None])
    assert (
        collect_sorted_tuples(mix_sources(docs_df, WEIGHTS, scale=2), "doc_id")
        == [(None,)] * 2 + [(1,)] * 4
    )


def test_weights_by_name(spark):
    docs_df = documents(spark, ["w"] * 40, sources=["books", "web", "spam", None] * 10)
    weight_fn = weights_by_name(
        {"books": 4, "web": 3, "spam": 0, "absent": 9}, others=1
    )
    source_counts = Counter(
        source
        for (source,) in collect_sorted_tuples(
            mix_sources(docs_df, weight_fn), "source"
        )
    )
    assert source_counts == {"books": 20, "web": 15, None: 5}
    with pytest.raises(ValueError, match="negative"):
        weights_by_name({"web": -1})
