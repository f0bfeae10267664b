"""Distributed connected components."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxledger.functions.joins import lookup_join
from rxledger.session import materialize

_EDGE_COLUMNS = ["node", "other"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the `component` id of each `node` in the two-column edge list `edges`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each iteration merges every node
    into the node with the lowest priority value among itself and its neighbours. This shrinks any
    graph, even a long chain, by a constant fraction, so it takes O(log n) iterations.
    """
    edges = edges.toDF(*_EDGE_COLUMNS)
    mappings = []
    while not mappings or not edges.isEmpty():
        min_node = F.least(
            *(_node_priority(endpoint, len(mappings)) for endpoint in _EDGE_COLUMNS)
        )
        candidates = edges.select(
            F.explode(F.array(*_EDGE_COLUMNS)).alias("node"), min_node.alias("winner")
        )
        mapping = materialize(
            candidates.groupBy("node").agg(
                F.min_by("winner.id", "winner.draw").alias("component")
            )
        )
        mappings.append(mapping)
        for endpoint in _EDGE_COLUMNS:
            joined = lookup_join(edges, mapping.toDF(endpoint, "component"), [endpoint])
            edges = joined.withColumn(endpoint, F.col("component")).drop("component")
        non_loop_edges = edges.filter(F.col("node") != F.col("other"))
        canonical_edges = non_loop_edges.select(
            F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS)
        ).toDF(*_EDGE_COLUMNS)
        edges = materialize(canonical_edges.distinct())

    components = mappings.pop()
    if not mappings:
        return components
    for mapping in reversed(mappings):
        components = lookup_join(
            mapping, components.toDF("component", "final"), ["component"]
        ).select("node", F.coalesce("final", "component").alias("component"))
    return materialize(components)


def _node_priority(endpoint: str, iteration: int) -> Column:
    """Return a sortable (priority, id) struct for an edge endpoint.

    The first two iterations use the id instead of a hash, which immediately contracts star graphs
    centred on their lowest id.
    """
    priority = (
        F.col(endpoint) if iteration < 2 else F.xxhash64(endpoint, F.lit(iteration))
    )
    return F.struct(priority.alias("draw"), F.col(endpoint).alias("id"))
