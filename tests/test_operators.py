"""Test the generic operators against brute-force results, with many partitions and skewed keys."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from galleria.functions.draws import SeededRandom
from galleria.operators import joins
from galleria.operators.balancing import assign_balanced_partitions
from galleria.operators.communities import find_communities
from galleria.operators.cooccurrence import find_frequent_pairs
from galleria.operators.graphs import (
    connected_components,
    compute_chain_depths,
    link_to_min_id,
)
from galleria.operators.ordering import (
    top_n_per_group,
    add_row_numbers_and_count,
    add_group_row_numbers,
    with_lag_columns,
)
from galleria.operators.sampling import (
    LiteralSamplingPool,
    SamplingPool,
    stratified_sample,
    sample_rows,
)
from tests.support import (
    assert_frequencies,
    empirical_distribution,
    get_physical_plan,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def frame(spark):
    """Return a factory for DataFrames with bigint columns and seven partitions."""

    def create_df(columns, rows):
        schema = pa.schema([(name, pa.int64()) for name in columns.split()])
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        return spark.createDataFrame(table).repartition(7)

    return create_df


@pytest.fixture
def grouped_rows():
    """Return skewed (team, id) rows: about half share one team and some have a null team."""
    rng = random.Random(3)
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-5_000, 5_000), 600)]
    return [(rng.choice([1, 1, 1, 2, 3, None]), row_id) for row_id in ids]


def group_ids_by_team(rows):
    ids_by_team = defaultdict(list)
    for team, row_id in rows:
        ids_by_team[team].append(row_id)
    return {team: sorted(ids) for team, ids in ids_by_team.items()}


def test_row_numbers_are_consecutive(frame, grouped_rows):
    numbered_df, count = add_row_numbers_and_count(
        frame("team id", grouped_rows), ["id"], "no", after=2**40
    )
    assert count == len(grouped_rows)
    sorted_ids = sorted(row_id for _, row_id in grouped_rows)
    assert collect_sorted_tuples(numbered_df, "no id") == list(
        enumerate(sorted_ids, 2**40 + 1)
    )


def test_row_numbering_handles_empty_input(frame):
    numbered_df, count = add_row_numbers_and_count(frame("id", []), ["id"], "no")
    assert (collect_sorted_tuples(numbered_df), count) == ([], 0)


def test_rows_are_numbered_within_groups(frame, grouped_rows):
    numbered_df = add_group_row_numbers(
        frame("team id", grouped_rows), ["team"], ["id"], "no"
    )
    assert set(collect_sorted_tuples(numbered_df, "team id no group_size")) == {
        (team, row_id, row_number, len(ids))
        for team, ids in group_ids_by_team(grouped_rows).items()
        for row_number, row_id in enumerate(ids, 1)
    }


def test_lag_crosses_range_partition_boundaries(frame, grouped_rows):
    lagged_df = with_lag_columns(
        frame("team id", grouped_rows), ["team"], ["id"], before="id"
    )
    id_groups = group_ids_by_team(grouped_rows).values()
    expected = [pair for ids in id_groups for pair in zip(ids, [None, *ids])]
    assert collect_sorted_tuples(lagged_df, "id before") == sorted(expected)


def test_top_n_applies_partial_limit_before_shuffle(frame, grouped_rows):
    top_df = top_n_per_group(frame("team id", grouped_rows), ["team"], ["id"], 3)
    teams = group_ids_by_team(grouped_rows)
    assert group_ids_by_team(collect_sorted_tuples(top_df, "team id")) == {
        team: teams[team][:3] for team in teams
    }
    assert "3, Partial" in get_physical_plan(top_df)


def test_pool_assigns_round_robin_in_key_order(frame):
    pool = SamplingPool(frame("member", [(9,), (2,), (5,)]), "member")
    assigned_df = pool.deal(
        frame("turn", [(position,) for position in range(1, 8)]), "turn"
    )
    assert [member for _, member in collect_sorted_tuples(assigned_df)] == [
        2,
        5,
        9,
        2,
        5,
        9,
        2,
    ]


def test_empty_pool_returns_nulls(frame):
    pool = SamplingPool(frame("member", []), "member")
    df = frame("id", [(1,)])
    rng = SeededRandom(1, "id")
    assert collect_sorted_tuples(pool.draw_one(df, rng, "one")) == [(1, None)]
    assert collect_sorted_tuples(pool.draw_distinct(df, rng, "some", F.lit(3))) == [
        (1, None)
    ]


def test_draw_numbered_matches_sorted_draw_distinct(frame, grouped_rows):
    members = [(1, member) for member in (50, 20, 30, 40, 10)] + [(2, 60), (None, 70)]
    pool = SamplingPool(frame("team member", members), "member", stratum="team")
    draw_args = (
        frame("team id", grouped_rows),
        SeededRandom(1, "id"),
        "some",
        F.pmod("id", F.lit(4)),
    )
    sampled_rows = collect_sorted_tuples(
        pool.draw_distinct(*draw_args).filter("member IS NOT NULL"), "id member"
    )
    numbered_df = pool.draw_numbered(*draw_args, ["id"], "no")
    assert collect_sorted_tuples(numbered_df, "no id member") == [
        (n, *row) for n, row in enumerate(sampled_rows, 1)
    ]


def test_draw_distinct_samples_subsets_uniformly_within_stratum(frame):
    members = [(1, member) for member in (10, 20, 30, 40, 50)] + [(2, 60), (None, 70)]
    rows = [(1, row_id) for row_id in range(3_000)] + [(2, -1), (3, -2), (None, -3)]
    pool = SamplingPool(frame("team member", members), "member", stratum="team")
    sampled_df = pool.draw_distinct(
        frame("team id", rows), SeededRandom(1, "id"), "pair", F.lit(2)
    )
    subsets = group_ids_by_team(collect_sorted_tuples(sampled_df, "id member"))
    assert [subsets.pop(row_id) for row_id in (-1, -2, -3)] == [[60], [None], [None]]
    assert_frequencies(
        map(tuple, subsets.values()),
        empirical_distribution(combinations((10, 20, 30, 40, 50), 2)),
    )


def test_sample_depends_on_seed_but_not_partitioning(frame, grouped_rows):
    df = frame("team id", grouped_rows)
    sample = collect_sorted_tuples(sample_rows(df, "id", 20, seed=1))
    assert len(set(sample)) == 20
    assert sample == collect_sorted_tuples(
        sample_rows(df.repartition(2), "id", 20, seed=1)
    )
    assert sample != collect_sorted_tuples(sample_rows(df, "id", 20, seed=2))


def test_stratified_sample_rounds_up_size_per_stratum(frame, grouped_rows):
    sampled_df = stratified_sample(
        frame("team id", grouped_rows), "team", "id", 7, seed=1
    )
    sizes = Counter(team for team, _ in grouped_rows)
    assert Counter(team for team, _ in collect_sorted_tuples(sampled_df)) == {
        t: -(-n // 7) for t, n in sizes.items()
    }


def test_samples_are_uniform_across_id_ranges_and_residues(spark):
    df = spark.range(12_000).selectExpr("id % 2 AS team", "id")
    for sampled_df in (
        sample_rows(df, "id", 3_000, 1),
        stratified_sample(df, "team", "id", 4, 1),
    ):
        buckets = (
            (row_id // 3_000, row_id % 8)
            for _, row_id in collect_sorted_tuples(sampled_df)
        )
        assert_frequencies(buckets, empirical_distribution(product(range(4), range(8))))


@pytest.mark.parametrize("edges_held", [4, 10_000])
def test_connected_components_on_path_star_and_random_graphs(frame, edges_held):
    rng = random.Random(5)
    path = rng.sample(range(1_000, 2_000), 120)
    edges = [
        *zip(path, path[1:]),
        *((-7, leaf) for leaf in range(3_000, 3_100)),
        (5_000, 5_000),
    ]
    edges += [(rng.randrange(150), rng.randrange(150)) for _ in range(80)] + edges[:5]
    groups = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    components_df = connected_components(frame("a b", edges), edges_held)
    assert collect_sorted_tuples(components_df) == sorted(
        (n, min(group), len(group)) for n, group in groups.items()
    )


def test_link_to_min_id_emits_one_edge_per_other_member(frame):
    members_df = frame("id trait", [(row_id, 1) for row_id in range(5, 300)] + [(1, 2)])
    assert collect_sorted_tuples(link_to_min_id(members_df, ["trait"])) == [
        (n, 5) for n in range(6, 300)
    ]


def test_chain_depths_handle_cycles_and_shorter_paths(frame):
    successors = {node: node + 1 for node in range(40)} | {
        40: 30,
        100: 35,
        200: 201,
        300: 300,
    }
    start_nodes = [(0, 0), (0, 3), (100, 1), (300, 2), (999, 7)]
    expected_depths = {}
    for node, depth in start_nodes:
        while node is not None and depth < expected_depths.get(node, 10**6):
            expected_depths[node] = depth
            node, depth = successors.get(node), depth + 2
    depths_df = compute_chain_depths(
        frame("id depth", start_nodes), frame("id next_id", successors.items()), 2
    )
    assert collect_sorted_tuples(depths_df) == sorted(expected_depths.items())


@pytest.mark.parametrize("items_per_tile", [4, 256])
def test_frequent_pairs_are_counted_for_any_basket_size(frame, items_per_tile):
    rng = random.Random(7)
    sizes = [60, 45, 45, *(rng.randint(1, 5) for _ in range(80))]
    baskets = [sorted(rng.sample(range(70), size)) for size in sizes]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    item_counts = Counter(item for _, item in basket_items)
    assert collect_sorted_tuples(
        find_frequent_pairs(frame("basket item", basket_items), items_per_tile)
    ) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    )


def test_single_large_basket_is_not_exploded_into_pairs(spark, frame):
    large_basket_df = spark.range(200_000).selectExpr("0L AS basket", "id AS item")
    basket_items_df = large_basket_df.union(
        frame("basket item", [(1, 4), (1, 9), (1, -1)])
    )
    assert collect_sorted_tuples(find_frequent_pairs(basket_items_df)) == [
        (4, 9, 2, 2, 2)
    ]


def test_partitions_are_balanced_and_honor_highest_weight_preferences(frame):
    preferences = [(n, 0, n) for n in range(8)] + [
        (8, 2, 1),
        (9, None, None),
        (10, None, None),
    ]
    assignments = dict(
        collect_sorted_tuples(
            assign_balanced_partitions(frame("id part weight", preferences), 3)
        )
    )
    assert Counter(assignments.values()) == {0: 4, 1: 4, 2: 3}
    assert [n for n in assignments if assignments[n] == 0] == [4, 5, 6, 7]
    assert assignments[8] == 2


def test_shared_hub_node_does_not_merge_communities(frame):
    rng = random.Random(11)
    edges = [
        (buyer, item, 1)
        for buyer in range(90)
        for item in [999, *rng.sample(range(buyer % 3 * 10, buyer % 3 * 10 + 5), 4)]
    ]
    members_df = find_communities(
        frame("buyer item weight", edges), "buyer", "item", turns=5
    )
    communities = group_ids_by_team(collect_sorted_tuples(members_df, "community id"))
    assert sorted(communities.values()) == [
        list(range(group, 90, 3)) for group in range(3)
    ]


def test_literal_pool_matches_dataframe_pool(spark):
    df = spark.range(1, 40)

    def collect_samples(pool):
        per_row_df = pool.draw_one(df, SeededRandom(5, "id"), "member")
        shared_dfs = (pool.draw_for_all(df, seed, "member") for seed in range(3))
        return [
            collect_sorted_tuples(sampled_df)
            for sampled_df in (pool.deal(df, "id"), per_row_df, *shared_dfs)
        ]

    members_df = spark.range(10, 40, 10).toDF("member")
    assert collect_samples(
        LiteralSamplingPool([30, 10, 20], "member")
    ) == collect_samples(SamplingPool(members_df, "member"))


@pytest.mark.parametrize("size, is_broadcast", [(50, True), (51, False)])
def test_lookup_is_broadcast_only_within_value_limit(
    spark, settings, monkeypatch, size, is_broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10m"})
    monkeypatch.setattr(joins, "MOST_BROADCAST_VALUES", 100)
    lookup_df = joins.checkpoint_lookup(
        spark.range(size).selectExpr("id", "2 * id AS twice")
    )
    joined_df = spark.range(1_000).join(lookup_df, "id")
    assert collect_sorted_tuples(joined_df) == [
        (number, 2 * number) for number in range(size)
    ]
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast
