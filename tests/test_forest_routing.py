"""Tests that packed routing matches node-by-node tree traversal."""

import numpy as np
import pytest

from shelfcast.forest import routing
from shelfcast.forest.routing import lay_out, iter_leaf_indices
from shelfcast.forest.splits import LEAF
from shelfcast.settings import ForestSettings
from tests.test_forest import fit_in_memory, make_rows


def test_packed_routes_match_tree_traversal_at_threshold_boundaries():
    nodes = fit_in_memory(make_rows(2000), ForestSettings(3, 9))
    routes = lay_out(nodes)
    assert [name for name, array in routes.items() if array.size >= len(nodes)] == [
        "steps"
    ]

    rng, columns = np.random.default_rng(1), []
    for feature in range(4):
        thresholds = nodes["threshold"][nodes["feature"] == feature]
        values = [
            *thresholds,
            *np.nextafter(thresholds, np.inf),
            *[np.nan, np.inf, -np.inf] * 5,
        ]
        columns.append(rng.choice(values, 1000))
    matrix = np.transpose(columns)
    nodes_by_key = {(node["tree"], node["node"]): node for node in nodes}
    for tree, leaves in enumerate(iter_leaf_indices(routes, matrix)):
        for row, leaf in zip(matrix, nodes[leaves]):
            node = nodes_by_key[tree, 1]
            while node["feature"] != LEAF:
                goes_right = row[node["feature"]] > node["threshold"]
                node = nodes_by_key[tree, 2 * node["node"] + goes_right]
            assert (leaf["tree"], leaf["node"]) == (tree, node["node"])


@pytest.mark.parametrize("n_rows", [64, 65, 3001])
def test_similar_adjacent_rows_are_routed_without_per_row_traversal(
    monkeypatch, n_rows
):
    routes = lay_out(fit_in_memory(make_rows(2000), ForestSettings(9, 9)))
    matrix = make_rows(300).to_numpy()[:, :-1].repeat(11, axis=0)[:n_rows]
    matrix[::50, 1], matrix[::70, 3] = np.nan, np.inf
    ranks = routing.rank_rows(routes, matrix)
    expected = routing.descend(routes, routes["roots"][:, None], ranks, routes["depth"])

    monkeypatch.setattr(routing, "descend", None)
    assert np.array_equal(list(iter_leaf_indices(routes, matrix)), expected)
