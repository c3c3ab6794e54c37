"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every node into the node with the smallest hash among itself and its neighbours. This removes a
constant fraction of nodes regardless of topology, so even a chain converges in O(log n) iterations, and the edge list
never grows. High-degree nodes do not cause skew, because their neighbours are aggregated and their joins are salted.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kronefolio.operators.joins import skewed_join
from kronefolio.operators.shipping import register_pickle_by_value
from kronefolio.sinks.scratch import materialize

register_pickle_by_value(__name__)

# At or below this edge count, finish with union-find in a single task to avoid a long tail of small iterations.
MAX_UNION_FIND_EDGES = 100_000


def connected_components(
    edges: DataFrame, max_union_find_edges: int = MAX_UNION_FIND_EDGES
) -> DataFrame:
    """Label each ``node`` in the undirected ``src``-``dst`` edge list with its ``component``, a representative node.

    Nodes with no edge to another node are omitted.
    """
    edges = _deduplicate_edges(edges)
    node_mappings = []
    while not node_mappings or edges.count() > max_union_find_edges:
        mapping = materialize(
            _merge_targets(edges, seed=len(node_mappings)), "merged-nodes"
        )
        node_mappings.append(mapping)
        edges = _deduplicate_edges(
            _relabel(_relabel(edges, "src", mapping), "dst", mapping)
        )
    node_type = edges.schema["src"].dataType.simpleString()
    components = edges.coalesce(1).mapInPandas(
        _union_find, f"node {node_type}, component {node_type}"
    )
    for mapping in reversed(node_mappings):
        components = materialize(
            _relabel(mapping, "component", components), "components"
        )
    return components


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.where("src <> dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    return materialize(canonical_edges.distinct(), "edges")


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.struct(F.xxhash64(F.lit(seed), name), F.col(name).alias("end"))
            for name in ("src", "dst")
        )
    )
    endpoints = edges.select(
        F.explode(F.array("src", "dst")).alias("node"), min_endpoint.alias("least_end")
    )
    return endpoints.groupBy("node").agg(F.min("least_end")["end"].alias("component"))


def _relabel(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    labels = components.selectExpr(f"node AS {column}", "component AS _label")
    return (
        skewed_join(df, labels, [column])
        .withColumn(column, F.coalesce("_label", column))
        .drop("_label")
    )


def _union_find(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for src, dst in zip(batch["src"], batch["dst"]):
            parent[find_root(dst)] = find_root(src)
    if parent:
        yield pd.DataFrame(
            {"node": list(parent), "component": [find_root(node) for node in parent]}
        )
