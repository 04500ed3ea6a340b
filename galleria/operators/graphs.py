"""Connected components and distances along chains.

The number of iterations is logarithmic in the length of the longest path. State is materialized
after every iteration, so losing an executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.operators.frames import aliased_columns
from galleria.operators.joins import attach, splittable
from galleria.sources.scratch import materialize, materialize_with_metrics

MAX_EDGES_PER_TASK = 2_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, edge_buffer_size: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return ``(id, component, component_size)`` for each node of the undirected edges ``(a, b)``.

    A component is labeled with its minimum id. Each iteration contracts every node into the
    neighbor with the lowest random priority, which shrinks the graph by a constant factor in
    expectation (Bögeholz, Brand and Todor, ICDE 2020). Before the shuffle, each task acts as a
    map-side combiner, contracting local components among ``edge_buffer_size`` edges at a time.
    """
    contractions = []
    while True:
        combiner = _make_star_combiner(len(contractions), edge_buffer_size)
        stars = materialize(
            edges.select("a", "b").mapInArrow(
                combiner, "id bigint, hub bigint, priority bigint"
            )
        )
        contracted, metrics = materialize_with_metrics(
            stars.groupBy("id").agg(
                F.min_by("hub", "priority").alias("leader"),
                (F.min("hub") != F.max("hub")).alias("bridges"),
            ),
            bridges=F.count_if("bridges"),
        )
        contractions.append(contracted.select("id", "leader"))
        if not metrics["bridges"]:
            break
        edges = attach(
            attach(stars, "id", contracted, a="leader"), "hub", contracted, b="leader"
        )
        edges = edges.select("a", "b").filter("a != b").distinct()

    leaders = contractions.pop()
    for contraction in reversed(contractions):
        joined = attach(contraction, "leader", leaders, later="leader")
        leaders = materialize(
            joined.select("id", F.coalesce("later", "leader").alias("leader"))
        )
    component_aggs = aliased_columns(component=F.min("id"), component_size=F.count("*"))
    return leaders.join(
        splittable(leaders.groupBy("leader").agg(*component_aggs)), "leader"
    ).drop("leader")


def _make_star_combiner(
    iteration: int, edge_buffer_size: int
) -> Callable[[Batches], Batches]:
    """Build a ``mapInArrow`` function that links each node to the root of its local component.

    The helpers are nested so that they are pickled by value and can run on executors that don't
    have this package installed.
    """

    def compute_priorities(ids: np.ndarray) -> np.ndarray:
        # The SplitMix64 mixer is bijective, so no two nodes get the same priority.
        bits = ids.view(np.uint64) + np.uint64(
            (iteration + 1) * 0x9E3779B97F4A7C15 % 2**64
        )
        bits = (bits ^ (bits >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return (bits ^ (bits >> np.uint64(31))).view(np.int64)

    def build_stars(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [batch.column(name).to_numpy() for name in "ab" for batch in buffer]
        )
        priorities, first_idx, ranks = np.unique(
            compute_priorities(endpoints), return_index=True, return_inverse=True
        )
        ids = endpoints[first_idx]
        parent = np.arange(len(first_idx))
        left, right = np.split(ranks, 2)
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            is_unmerged = parent[left] != parent[right]
            left = parent[left[is_unmerged]]
            right = parent[right[is_unmerged]]
        return pa.record_batch(
            {"id": ids, "hub": ids[parent], "priority": priorities[parent]}
        )

    def combine(batches: Batches) -> Batches:
        buffer, edge_count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edge_buffer_size):
                buffer.append(batch.slice(start, edge_buffer_size))
                edge_count += buffer[-1].num_rows
                if edge_count >= edge_buffer_size:
                    yield build_stars(buffer)
                    buffer, edge_count = [], 0
        if buffer:
            yield build_stars(buffer)

    return combine


def link_to_min_id(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Build edges ``(a, b)`` that connect all ids with the same ``key_cols`` values.

    Each id is linked to its group's minimum id, giving n - 1 edges for n ids instead of all pairs.
    """
    id_bounds = df.groupBy(*key_cols).agg(
        F.min("id").alias("b"), F.max("id").alias("_highest")
    )
    joined = df.join(splittable(id_bounds.filter("b != _highest")), key_cols)
    return joined.select(F.col("id").alias("a"), "b").filter("a != b")


def compute_chain_depths(
    start_nodes: DataFrame, edges: DataFrame, edge_length: int = 1
) -> DataFrame:
    """Return the minimum ``depth`` of every id reachable from ``start_nodes (id, depth)``.

    ``edges (id, next_id)`` has at most one successor per id; cycles are allowed. Pointer jumping
    doubles the distance each edge spans per iteration, until no depth improves.
    """
    start_nodes = materialize(
        start_nodes.groupBy("id").agg(F.min("depth").alias("depth"))
    )
    successors = edges.select(
        *aliased_columns(id="next_id", next_id=F.lit(None).cast("bigint"))
    )
    nodes = (
        edges.unionByName(successors)
        .groupBy("id")
        .agg(F.max("next_id").alias("next_id"))
    )
    state = materialize(nodes.join(start_nodes, "id", "left"))
    while True:
        candidate_depths = state.dropna().groupBy(F.col("next_id").alias("id"))
        candidate_depths = candidate_depths.agg(
            (F.min("depth") + edge_length).alias("offer")
        )
        jumped = attach(state, "next_id", state, further="next_id").join(
            candidate_depths, "id", "left"
        )
        depth = F.least("depth", "offer")
        state, metrics = materialize_with_metrics(
            jumped.select(
                "id",
                *aliased_columns(
                    next_id="further",
                    depth=depth,
                    nearer=~depth.eqNullSafe(F.col("depth")),
                ),
            ),
            nearer=F.count_if("nearer"),
            open_ends=F.count("next_id"),
        )
        state = state.drop("nearer")
        edge_length = edge_length * 2
        if not (metrics["nearer"] and metrics["open_ends"]):
            break
    reachable = start_nodes.unionByName(state.select("id", "depth").dropna())
    return reachable.groupBy("id").agg(F.min("depth").alias("depth"))


def distance_to_marked_nodes(
    marked_nodes: DataFrame, edges: DataFrame, edge_length: int = 1
) -> DataFrame:
    """Return the ``depth`` of every id whose chain leads to one of ``marked_nodes (id, depth)``.

    The result is the depth of the first marked node on the chain plus the distance to it.
    ``edges`` is as in ``compute_chain_depths``. Pointer jumping doubles the distance each edge
    spans per iteration, until no more ids are resolved.
    """
    state, metrics = materialize_with_metrics(
        edges.join(marked_nodes, "id", "full"), done=F.count("depth")
    )
    resolved_count = 0
    while metrics["done"] > resolved_count:
        resolved_count = metrics["done"]
        unresolved = state.filter("depth IS NULL")
        jumped = attach(
            unresolved, "next_id", state, "inner", further="next_id", ahead="depth"
        )
        jumped = jumped.select(
            "id",
            *aliased_columns(next_id="further", depth=F.col("ahead") + edge_length),
        )
        state, metrics = materialize_with_metrics(
            state.filter("depth IS NOT NULL").unionByName(jumped), done=F.count("depth")
        )
        edge_length *= 2
    return state.select("id", "depth").dropna()
