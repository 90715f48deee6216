"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronmart.operators.joins import skew_safe_join
from patronmart.sinks.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in an undirected edge list (node, neighbour) with its `component`.

    Each iteration maps every node to a leader, the node with the lowest hash among itself and its
    neighbours, and rewrites the edges to connect leaders. The graph shrinks by a constant factor
    each time, so even a path graph takes O(log n) iterations. Adjacency lists are never collected.
    The first iteration orders by node ID instead, which immediately contracts any star centred on
    its smallest node.
    """
    edges = _normalize_edges(links, "node", "neighbour")
    leader_mappings = []
    while not edges.isEmpty():
        leaders = _choose_leaders(edges, seed=len(leader_mappings))
        leader_mappings.append(leaders)
        for endpoint in ("low", "high"):
            edges = skew_safe_join(
                edges, leaders.toDF(endpoint, f"{endpoint}_leader"), endpoint, "left"
            )
        edges = _normalize_edges(edges, "low_leader", "high_leader")

    labels = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "component")
    )
    for leaders in reversed(leader_mappings):
        labels = skew_safe_join(
            leaders, labels.toDF("component", "later"), "component", "left"
        ).select("node", F.coalesce("later", "component").alias("component"))
    return written(labels)


def _normalize_edges(links: DataFrame, *endpoints: str) -> DataFrame:
    """Deduplicate edges as (low, high), drop self-loops and truncate the lineage."""
    edges = links.select(
        F.least(*endpoints).alias("low"), F.greatest(*endpoints).alias("high")
    )
    return written(edges.filter(F.col("low") != F.col("high")).distinct())


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def sort_key(endpoint: str) -> Column:
        priority = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(priority.alias("draw"), F.col(endpoint).alias("name"))

    min_key = F.least(sort_key("low"), sort_key("high"))
    return (
        edges.select(
            F.explode(F.array("low", "high")).alias("node"), min_key.alias("best")
        )
        .groupBy("node")
        .agg(F.min("best")["name"].alias("component"))
    )
