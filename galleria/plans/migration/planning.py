"""Purchase-based tenant assignment, which yields fewer cross-tenant orders than round-robin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from galleria.operators.balancing import assign_balanced_partitions
from galleria.operators.communities import find_communities
from galleria.operators.frames import literal_columns, aliased_columns, union_all
from galleria.operators.graphs import connected_components, link_to_min_id
from galleria.operators.joins import attach, splittable
from galleria.operators.ordering import add_row_numbers_and_count
from galleria.plans.migration.steps import unassigned
from galleria.plans.reports.sales import purchases
from galleria.shop import Source, read_shop
from galleria.sources.scratch import materialize

_BOTH_UNASSIGNED = "customer_tenant_id IS NULL AND product_tenant_id IS NULL"
_COMMUNITY_ITERATIONS = 4


def assign_customers_by_purchases(spark: SparkSession, source: Source) -> DataFrame:
    """Propose for each unassigned customer the tenant whose products they ordered most often."""
    shop = read_shop(spark, source)
    top_tenants = (
        purchases(shop)
        .filter("customer_tenant_id IS NULL AND product_tenant_id IS NOT NULL")
        .groupBy("customer_id", "product_tenant_id")
        .count()
        .groupBy("customer_id")
        .agg(
            F.expr(
                "min_by(product_tenant_id, struct(-count, product_tenant_id)) AS tenant_id"
            ),
            *aliased_columns(votes=F.max("count"), all_votes=F.sum("count")),
        )
    )
    customers = unassigned(shop.customers).select(*aliased_columns(customer_id="id"))
    return customers.join(top_tenants, "customer_id", "left").fillna(
        0, ["votes", "all_votes"]
    )


def conflict_free_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group unassigned customers and products that must share a tenant to avoid conflicts.

    Each group is a connected component of the purchase graph, identified by its lowest customer
    id, or by its only product. Components are computed over customers only; each product is then
    added to the component of its buyers.
    """
    shop = read_shop(spark, source)
    edges = purchases(shop).filter(_BOTH_UNASSIGNED)
    edges = materialize(
        edges.select(*aliased_columns(id="customer_id"), "product_id").distinct()
    )
    components = connected_components(link_to_min_id(edges, ["product_id"]))
    buyers = edges.groupBy("product_id").agg(F.min("id").alias("buyer"))
    customers = unassigned(shop.customers).withColumn("buyer", F.col("id"))
    products = unassigned(shop.products).join(buyers, F.expr("id = product_id"), "left")
    nodes = union_all(
        df.select(
            *literal_columns(node_type=node_type),
            *aliased_columns(node_id="id"),
            "buyer",
        )
        for node_type, df in {"customer": customers, "product": products}.items()
    )
    grouped = materialize(
        attach(nodes, "buyer", components, component="component").selectExpr(
            "node_type",
            "node_id",
            "if(buyer IS NULL, 'product', 'customer') AS group_type",
            "coalesce(component, buyer, node_id) AS group_id",
        )
    )
    group_sizes = grouped.groupBy("group_type", "group_id").agg(
        F.expr("count_if(node_type = 'customer') AS group_customers"),
        F.expr("count_if(node_type = 'product') AS group_products"),
    )
    with_sizes = grouped.join(splittable(group_sizes), ["group_type", "group_id"])
    return with_sizes.select(*grouped.columns, "group_customers", "group_products")


def balanced_tenant_split(
    spark: SparkSession, source: Source, passes: int = 2
) -> DataFrame:
    """Partition the unassigned customers and unassigned products evenly across all tenants.

    The goal is to minimize cross-tenant order lines. Products are sorted by co-purchase community
    and split into equal ranges. Each of the ``passes`` then moves customers, followed by products,
    to the tenant that most of their order lines link to, subject to capacity. Links to already
    assigned customers and products count too. Returns each node with its tenant and its total and
    cross-tenant order line counts.
    """
    if passes < 1:
        raise ValueError(f"It takes one pass at least, not {passes}")
    shop = read_shop(spark, source)
    tenants, num_partitions = add_row_numbers_and_count(
        shop.tenants.select("id"), ["id"], "part", after=-1
    )
    num_partitions = max(num_partitions, 1)
    edges = materialize(
        purchases(shop)
        .filter("customer_tenant_id IS NULL OR product_tenant_id IS NULL")
        .groupBy("customer_id", "customer_tenant_id", "product_id", "product_tenant_id")
        .agg(F.count("*").alias("weight"))
    )
    nodes = {
        "customer": unassigned(shop.customers),
        "product": unassigned(shop.products),
    }

    def map_to_tenants(df: DataFrame) -> DataFrame:
        tenant_lookup = tenants.withColumnRenamed("id", "tenant_id")
        return materialize(
            df.join(tenant_lookup, "part", "left").select("id", "tenant_id")
        )

    assignments = {
        "product": map_to_tenants(
            _partition_catalog(edges.filter(_BOTH_UNASSIGNED), num_partitions)
        )
    }
    for node_type, neighbor_type in [
        ("customer", "product"),
        ("product", "customer"),
    ] * passes:
        filled_edges = _fill_proposed_tenants(
            edges, neighbor_type, assignments[neighbor_type]
        )
        votes = attach(
            filled_edges, f"{neighbor_type}_tenant_id", tenants, "inner", part="part"
        )
        preferences = (
            nodes[node_type]
            .select("id")
            .join(_select_majority_partition(votes, node_type), "id", "left")
        )
        assignments[node_type] = map_to_tenants(
            assign_balanced_partitions(preferences, num_partitions)
        )

    final_edges = _fill_proposed_tenants(
        _fill_proposed_tenants(edges, "customer", assignments["customer"]),
        "product",
        assignments["product"],
    )
    return union_all(
        _add_cross_tenant_counts(assignments[node_type], node_type, final_edges)
        for node_type in nodes
    )


def _partition_catalog(edges: DataFrame, num_partitions: int) -> DataFrame:
    """Assign each purchased product an initial ``part``, keeping communities together if possible."""
    communities = find_communities(
        edges, "product_id", "customer_id", _COMMUNITY_ITERATIONS
    )
    numbered, product_count = add_row_numbers_and_count(
        communities, [F.xxhash64("community"), "id"], "place", -1
    )
    return numbered.selectExpr(
        "id", f"place * {num_partitions} DIV {max(product_count, 1)} AS part"
    )


def _fill_proposed_tenants(
    edges: DataFrame, node_type: str, assignments: DataFrame
) -> DataFrame:
    """Fill null tenant ids on the ``node_type`` side of each edge with the proposed tenant."""
    tenant_column = f"{node_type}_tenant_id"
    proposals = attach(edges, f"{node_type}_id", assignments, proposed="tenant_id")
    return proposals.withColumn(
        tenant_column, F.coalesce(tenant_column, "proposed")
    ).drop("proposed")


def _select_majority_partition(votes: DataFrame, node_type: str) -> DataFrame:
    """Select each node's partition with the most order lines. Ties are spread out by hash."""
    return (
        votes.groupBy(*aliased_columns(id=f"{node_type}_id"), "part")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("id")
        .agg(
            F.expr("max_by(part, struct(weight, xxhash64(id, part))) AS part"),
            F.max("weight").alias("weight"),
        )
    )


def _add_cross_tenant_counts(
    assignments: DataFrame, node_type: str, edges: DataFrame
) -> DataFrame:
    cross_tenant_weight = "if(customer_tenant_id != product_tenant_id, weight, 0)"
    totals = splittable(edges).groupBy(*aliased_columns(id=f"{node_type}_id"))
    totals = totals.agg(
        *aliased_columns(
            order_lines=F.sum("weight"),
            crossing_lines=F.sum(F.expr(cross_tenant_weight)),
        )
    )
    return (
        assignments.join(totals, "id", "left")
        .fillna(0, ["order_lines", "crossing_lines"])
        .withColumnRenamed("id", "node_id")
        .select(*literal_columns(node_type=node_type), "*")
    )
