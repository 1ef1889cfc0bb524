"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration merges every node into the node with the lowest hash within two hops. In expectation this removes a
constant fraction of the nodes for any graph shape, so a chain takes a logarithmic number of iterations, a star takes
one, and each iteration is cheaper than the last. High-degree nodes only go through partial aggregations and joins that
support skew splitting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflume.operators.joins import lookup
from leadflume.sources.scratch import WorkingTable, materialize


def build_star_edges(
    memberships: DataFrame, node_column: str, group_column: str
) -> DataFrame:
    """Build edges (a, b) from each group's smallest node to its members, which avoids generating all pairs."""
    centres = (
        memberships.groupBy(group_column)
        .agg(F.min(node_column).alias("a"), F.max(node_column).alias("last"))
        .where("a < last")
    )
    return lookup(memberships, centres, group_column, "inner").select(
        "a", F.col(node_column).alias("b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edges (a, b) with its `component`, a representative node. Self-loops are ignored."""
    working_table, merge_maps = WorkingTable(), []
    edges = working_table.replace(_canonicalize_edges(edges))
    while not merge_maps or not edges.isEmpty():
        merge_maps.append(
            materialize(_min_within_two_hops(edges, seed=len(merge_maps)))
        )
        edges = working_table.replace(_contract_edges(edges, merge_maps[-1]))

    components = merge_maps.pop()
    for merge_map in reversed(merge_maps):
        final_labels = components.selectExpr("node AS component", "component AS final")
        components = lookup(merge_map, final_labels, "component").selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _min_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_component = F.min_by("component", hash_node("component")).alias("component")
    directed_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_endpoint = F.when(
        hash_node("node") < hash_node("neighbour"), F.col("node")
    ).otherwise(F.col("neighbour"))
    one_hop_min = (
        directed_edges.withColumn("component", min_endpoint)
        .groupBy("neighbour")
        .agg(min_component)
    )
    return (
        lookup(directed_edges, one_hop_min, "neighbour", "inner")
        .groupBy("node")
        .agg(min_component)
    )


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, merge_map.toDF(endpoint, f"new_{endpoint}"), endpoint, "inner"
        )
    return _canonicalize_edges(edges.selectExpr("new_a AS a", "new_b AS b"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
