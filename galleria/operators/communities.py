"""Community detection in weighted bipartite graphs, such as customer-purchase graphs.

Label propagation alternates between the two sides, assigning each node to the community with the
highest modularity gain (Barber and Clark, Phys. Rev. E 80, 2009). Unlike majority voting, this
prevents a hub from absorbing the whole graph. Each iteration is one join and two aggregations
over the edges, so neighbor pairs are never generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galleria.functions.draws import DEFAULT_SEED, SeededRandom
from galleria.operators.frames import aliased_columns
from galleria.operators.joins import (
    attach,
    prevent_broadcast,
    splittable,
    checkpoint_lookup,
)
from galleria.sources.scratch import materialize

_TIE_BREAK = 1e-7


def find_communities(
    edges: DataFrame, side: str, other: str, turns: int, within: str | None = None
) -> DataFrame:
    """Return ``(id, community, degree)`` for each node in the ``side`` column.

    ``edges`` must be distinct and have a ``weight`` column. ``turns`` is the number of iterations.
    Each community is labeled with the id of one of its nodes. ``within`` names a column that
    identifies independent graphs, so a small graph is split at the same resolution as it would be
    on its own.
    """
    if within:
        edges = edges.select(side, other, "weight", *aliased_columns(graph=within))
        totals = edges.groupBy("graph").agg(F.sum("weight").alias("total"))
        weighted_edges = edges.join(checkpoint_lookup(totals), "graph").drop("graph")
    else:
        total = edges.agg(F.sum("weight")).first()[0] or 1
        weighted_edges = edges.select(
            side, other, "weight", F.lit(total).alias("total")
        )
    for endpoint in (side, other):
        degrees = edges.groupBy(endpoint).agg(
            F.sum("weight").alias(f"{endpoint}_degree")
        )
        weighted_edges = weighted_edges.join(
            prevent_broadcast(splittable(degrees)), endpoint
        )
    weighted_edges = materialize(weighted_edges)

    active_side, fixed_side = (side, other) if turns % 2 else (other, side)
    singleton_cols = aliased_columns(
        community=fixed_side, volume=f"{fixed_side}_degree"
    )
    community_weights = weighted_edges.select("*", *singleton_cols)
    members = _assign_communities(community_weights, active_side)
    for _ in range(turns - 1):
        active_side, fixed_side = fixed_side, active_side
        volumes = members.groupBy("community").agg(F.sum("degree").alias("volume"))
        members = prevent_broadcast(
            members.join(prevent_broadcast(splittable(volumes)), "community")
        )
        community_weights = (
            attach(
                weighted_edges,
                fixed_side,
                members,
                "inner",
                community="community",
                volume="volume",
            )
            .groupBy(
                active_side, f"{active_side}_degree", "community", "volume", "total"
            )
            .agg(F.sum("weight").alias("weight"))
        )
        members = _assign_communities(community_weights, active_side)
    return _merge_community_fragments(members, community_weights, side)


def _assign_communities(community_weights: DataFrame, node_col: str) -> DataFrame:
    """Assign each node to the community that maximizes actual minus expected edge weight."""
    expected_weight = F.col(f"{node_col}_degree") / F.col("total") * F.col("volume")
    tie_break = SeededRandom(DEFAULT_SEED, "community").uniform("tie") * _TIE_BREAK
    best_community = F.max_by(
        "community", F.col("weight") - expected_weight + tie_break
    )
    assignments = community_weights.groupBy(*aliased_columns(id=node_col)).agg(
        *aliased_columns(community=best_community, degree=F.sum("weight"))
    )
    return materialize(assignments)


def _merge_community_fragments(
    members: DataFrame, community_weights: DataFrame, node_col: str
) -> DataFrame:
    """Merge a community into a stronger one if their shared weight is at least its internal weight.

    Nodes are reassigned independently, so a single community can converge as two fragments.
    """
    pair_cols = aliased_columns(
        low=F.least("own", "community"), high=F.greatest("own", "community")
    )
    community_edges = attach(
        community_weights,
        node_col,
        prevent_broadcast(members),
        "inner",
        own="community",
    ).groupBy(*pair_cols)
    community_edges = materialize(community_edges.agg(F.sum("weight").alias("weight")))
    internal_weights = community_edges.filter("low = high").selectExpr(
        "low AS id", "struct(weight, low) AS strength"
    )
    for endpoint in ("low", "high"):
        strength_cols = {f"{endpoint}_strength": "strength"}
        community_edges = attach(
            community_edges,
            endpoint,
            prevent_broadcast(internal_weights),
            "inner",
            **strength_cols,
        )
    weaker, stronger = (
        func("low_strength", "high_strength") for func in (F.least, F.greatest)
    )
    merge_targets = (
        community_edges.filter(
            (F.col("low") != F.col("high")) & (F.col("weight") >= weaker["weight"])
        )
        .groupBy(weaker["low"].alias("id"))
        .agg(F.max_by(stronger["low"], F.struct("weight", stronger)).alias("host"))
    )
    merged = attach(
        members, "community", prevent_broadcast(splittable(merge_targets)), host="host"
    )
    community = F.coalesce("host", "community").alias("community")
    return materialize(merged.select("id", community, "degree"))
