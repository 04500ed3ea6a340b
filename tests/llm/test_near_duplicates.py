"""Tests for the Jaccard similarity join, using a brute-force all-pairs comparison as the reference."""

import random
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from galleria.llm import near_duplicates as join
from galleria.llm import queries, sql
from galleria.llm.words import build_shingle_sets, hash_words
from tests.llm.support import (
    documents,
    generate_text,
    run_sql,
    add_conflicting_columns,
    words,
)
from tests.support import assert_same_table, collect_sorted_tuples


def reference_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_near_duplicates(texts, width, percent):
    shingle_sets, group_ids = [reference_shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        if (
            x
            and group_ids[a] != group_ids[b]
            and 100 * len(x & y) >= percent * len(x | y)
        ):
            low, high = sorted((group_ids[a], group_ids[b]))
            group_ids = [
                low if group_id == high else group_id for group_id in group_ids
            ]
    return [
        (doc_id, len(shingles), group_ids[doc_id])
        for doc_id, shingles in enumerate(shingle_sets)
    ]


def families():
    """Generate near-duplicates around the threshold, a transitive chain and short low-vocabulary texts."""
    rng = random.Random(8)
    texts = [None, "", " \n", "", "One two", "one\tTWO ", "É", "é"]
    for seed, size, num_variants in [
        (1, 120, 150),
        (2, 60, 40),
        (3, 400, 6),
        (4, 25, 30),
        (5, 9, 9),
    ]:
        for _ in range(num_variants):
            variant = words(seed, size)[: size - rng.randrange(size // 8 + 1)]
            for _ in range(rng.randrange(size // 25 + 2)):
                variant[rng.randrange(len(variant))] = rng.choice("abc")
            texts.append(" ".join(variant))
    texts += [" ".join(words(6, 500)[start : start + 60]) for start in range(0, 400, 8)]
    texts += [" ".join(words(seed, 5 + seed % 30, vocabulary=2)) for seed in range(200)]
    texts += [generate_text(7, 60_000), generate_text(7, 50_000)]
    rng.shuffle(texts)
    return texts


@settings(deadline=None)
@given(
    st.lists(st.text("aA\0é \n", max_size=60), min_size=1, max_size=5),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_and_union_sizes(texts, width):
    values, offsets = build_shingle_sets(hash_words(pa.array(texts)), width)
    hashed_sets = [
        values[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ]
    reference_sets = [reference_shingles(text, width) for text in texts]
    assert list(map(len, hashed_sets)) == list(map(len, reference_sets))
    assert len(set().union(*hashed_sets)) == len(set().union(*reference_sets))


@pytest.mark.parametrize(
    "width, percent, boundary", [(5, 75, 0), (5, 75, 3), (3, 60, 6)]
)
def test_groups_match_brute_force_for_any_boundary(
    spark, monkeypatch, width, percent, boundary
):
    monkeypatch.setattr(join, "cheapest_boundary", lambda *costs: boundary)
    monkeypatch.setattr(join, "SETS_PER_SALT", 20)
    texts = families()
    groups_df = join.near_duplicate_groups(documents(spark, texts), width, percent)
    assert collect_sorted_tuples(groups_df) == brute_force_near_duplicates(
        texts, width, percent
    )


@pytest.mark.parametrize("boundary", [0, 3])
def test_jaccard_join_returns_all_pairs_and_link_counts(spark, monkeypatch, boundary):
    monkeypatch.setattr(join, "cheapest_boundary", lambda *costs: boundary)
    monkeypatch.setattr(join, "SETS_PER_SALT", 20)
    texts = families()
    shingle_sets = [reference_shingles(text, 5) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    expected_pairs = set()
    n_links = [0] * len(shingle_sets)
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        overlap = len(x & y)
        union = len(x) + len(y) - overlap
        if x and 100 * overlap >= 75 * union:
            n_links[a] += 1
            n_links[b] += 1
            if x != y:
                expected_pairs.add(
                    (*sorted((class_ids[a], class_ids[b])), overlap, overlap / union)
                )

    result = join.jaccard_join(add_conflicting_columns(documents(spark, texts)))
    assert collect_sorted_tuples(result.pairs) == sorted(expected_pairs)
    assert collect_sorted_tuples(result.members) == list(
        zip(range(len(shingle_sets)), map(len, shingle_sets), class_ids, n_links)
    )


def test_jaccard_join_handles_duplicate_rows_null_ids_and_empty_input(spark):
    text = generate_text(1, 13)
    docs_df = documents(
        spark, [text + " end", *[text, None, "alone"] * 2], [None, *[4, 5, 6] * 2]
    )
    members_df, pairs_df = join.jaccard_join(docs_df)
    duplicate_rows = sorted([(4, 9, 4, 2), (5, 0, 5, 0), (6, 1, 6, 1)] * 2)
    assert collect_sorted_tuples(members_df) == [(None, 10, None, 2), *duplicate_rows]
    assert collect_sorted_tuples(pairs_df) == [(4, None, 9, 0.9)]
    assert [df.count() for df in join.jaccard_join(documents(spark, []))] == [0, 0]


def test_cheapest_boundary_minimizes_cost():
    assert join.cheapest_boundary([10, 100, 10_000], [500, 5000, 9000]) == 2
    assert join.cheapest_boundary([10, 100, 10_000], [5, 50, 900]) == 0


def test_drop_near_duplicates_keeps_one_row_per_group_with_all_columns(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    texts = [text_a, text_a, text_a + " end", text_b, text_b, text_c, None, ""]
    docs_df = add_conflicting_columns(
        documents(spark, texts, ids=[4, 4, 5, None, 4, None, 8, 9])
    )
    deduplicated_df = join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, text_c), *sorted([(4, text_a), (4, text_b)]), (8, None), (9, "")]
    assert collect_sorted_tuples(deduplicated_df, "doc_id text") == expected


def test_near_duplicates_query_matches_reference_sql(spark, medium_shop):
    expected = run_sql(medium_shop, "documents", sql.NEAR_DUPLICATES_SQL)
    assert_same_table(queries.near_duplicates(spark, medium_shop).toArrow(), expected)
