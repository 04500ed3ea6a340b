"""Tests for the rule-ensemble quality classifier: held-out accuracy and edge cases."""

import pytest
from pyspark.sql import functions as F

from galleria.llm.quality import (
    drop_low_quality,
    fit_rules,
    extract_rules,
    score_quality,
)
from galleria.llm.queries import quality_scores
from galleria.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import stored, collect_sorted_tuples


def create_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


def test_text_statistics_match_known_values(spark):
    texts = ["AB cd.\nAB cd.\n\n#1", None, ""]
    stats_df = documents(spark, texts).select(
        "doc_id", compute_text_statistics(F.col("text"))
    )
    text_stats, null_stats, empty_stats = (
        dict(zip(STATISTICS, row[1], strict=True))
        for row in collect_sorted_tuples(stats_df)
    )
    assert set(null_stats.values()) == set(empty_stats.values()) == {0}
    expected = {"words": 5, "upper_case_share": 4 / 17, "distinct_word_share": 3 / 5}
    expected |= {"repeated_line_share": 6 / 17, "finished_line_share": 2 / 3}
    assert {name: text_stats[name] for name in expected} == pytest.approx(expected)


def test_extracts_one_rule_per_branch_without_redundant_bounds():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 6 <= 50.5)
     If (feature 6 <= 9.5)
      Predict: 0.0
     Else (feature 6 > 9.5)
      Predict: 1.0
    Else (feature 6 > 50.5)
     Predict: 1.0
  Tree 1 (weight 1.0):
    If (feature 2 <= 1.0E-4)
     Predict: 1.0
"""
    assert list(extract_rules(debug_string)) == [
        "words <= 50.5D",
        "words <= 9.5D",
        "words <= 50.5D AND words > 9.5D",
        "words > 50.5D",
        "digit_share <= 0.0001D",
    ]


def test_held_out_accuracy(spark, medium_shop):
    rows_by_id = collect_by_doc_id(quality_scores(spark, medium_shop))
    labels = [
        row
        for row in stored(medium_shop, "labels")
        if rows_by_id[row["doc_id"]]["held_out"]
    ]
    correct_count = sum(
        rows_by_id[row["doc_id"]]["predicted"] == row["quality"] for row in labels
    )
    assert correct_count >= 0.92 * len(labels) > sum(row["quality"] for row in labels)
    assert all(0 <= row["score"] <= 1 for row in rows_by_id.values())


def test_model_is_sparse_and_scores_edge_case_rows(spark):
    texts = [
        generate_text(n, 40 + n).upper() if n % 3 else generate_text(n, 40 + n)
        for n in range(90)
    ]
    labels = [
        *((n, int(n % 3 == 0)) for n in range(90)),
        (1, 1),
        (2, None),
        (None, 1),
        (900, 0),
    ]
    model = fit_rules(
        documents(spark, texts), create_labels_df(spark, labels), training_rows=60
    )
    assert 0 < len(model.weights) < 40 and any(
        "upper_case" in rule for rule in model.weights
    )

    good_text = generate_text(100, 70)
    long_text = generate_text(101, 100_000)
    docs_df = documents(
        spark,
        [good_text, good_text, good_text.upper(), long_text, None, ""],
        ids=[None, 1, 1, 2, 3, 4],
    )
    scores = collect_by_doc_id(score_quality(add_conflicting_columns(docs_df), model))
    assert (
        0 <= scores[3]["score"] == scores[4]["score"] <= 1
        and 0 <= scores[2]["score"] <= 1
    )
    filtered_df = drop_low_quality(
        add_conflicting_columns(docs_df).withColumn("score", F.lit(-1)), model
    )
    actual = collect_sorted_tuples(
        filtered_df.filter("doc_id IS NULL OR doc_id = 1"), "doc_id text row score"
    )
    assert actual == [(None, good_text, "mine", -1), (1, good_text, "mine", -1)]


@pytest.mark.parametrize("labels, score", [([], 1), ([(0, 1)], 1), ([(0, 0)], 0)])
def test_empty_or_single_class_labels_give_constant_score(spark, labels, score):
    docs_df = documents(spark, ["text"])
    assert collect_sorted_tuples(
        score_quality(docs_df, fit_rules(docs_df, create_labels_df(spark, labels))),
        "score",
    ) == [(score,)]


def test_training_rows_are_deduplicated(spark):
    texts = [
        generate_text(n, 40 + n).upper() if n % 3 else generate_text(n, 40 + n)
        for n in range(30)
    ]
    labels_df = create_labels_df(spark, ((n, int(n % 3 == 0)) for n in range(30)))
    duplicated_df = documents(
        spark, texts + texts[:1] * 500, ids=[*range(30), *[0] * 500]
    )
    assert fit_rules(duplicated_df, labels_df) == fit_rules(
        documents(spark, texts), labels_df
    )
