"""Pure-Python reference for forest prediction, used to verify the distributed implementation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Row


def index_nodes(nodes_df: DataFrame) -> dict[tuple[int, int], Row]:
    return {(row.tree, row.node): row for row in nodes_df.collect()}


def find_leaves(nodes: Mapping[tuple[int, int], Row], features: Mapping) -> list[Row]:
    """Return the leaf that a feature row reaches in each tree."""
    leaves = []
    while node := nodes.get((len(leaves), 1)):
        while node.feature:
            node = nodes[
                node.tree, 2 * node.node + (features[node.feature] > node.threshold)
            ]
        leaves.append(node)
    return leaves


def reference_prediction(
    nodes: Mapping[tuple[int, int], Row], features: Mapping
) -> float:
    values = [leaf.value for leaf in find_leaves(nodes, features)]
    return sum(values) / len(values)
