"""Tests that training avoids redundant data passes and threshold evaluations."""

from collections import Counter

import numpy as np
import pytest

from shelfcast.forest import growth
from shelfcast.forest.model import fit_extra_trees
from tests.support import to_sorted_tuples
from tests.test_forest import SMALL_FOREST_SETTINGS, fit_in_memory, make_rows


def test_retried_node_evaluates_only_resampled_thresholds(spark, monkeypatch):
    rows = make_rows(400)
    node_visits = Counter()
    threshold_evaluations = Counter()

    def measure_spy(blocks, other_nodes, open_nodes, original=growth._measure):
        for key, thresholds in zip(
            open_nodes[["tree", "node"]].tolist(), open_nodes["draws"]
        ):
            node_visits[key] += 1
            threshold_evaluations.update(
                (key, n, thresholds[n]) for n in np.flatnonzero(np.isfinite(thresholds))
            )
        return original(blocks, other_nodes, open_nodes)

    monkeypatch.setattr(growth, "_measure", measure_spy)
    forest = fit_extra_trees(
        spark.createDataFrame(rows),
        SMALL_FOREST_SETTINGS,
        budget=growth.ResourceBudget(task_rows=1),
    )
    assert (max(node_visits.values()), max(threshold_evaluations.values())) == (2, 1)
    fields = ["tree", "node", "n_rows", "value"]
    expected = fit_in_memory(rows, SMALL_FOREST_SETTINGS)[fields].tolist()
    assert to_sorted_tuples(forest.nodes, *fields) == list(map(pytest.approx, expected))


def test_skips_pass_when_few_nodes_remain_and_each_fits_in_a_task():
    budget = growth.ResourceBudget(task_rows=1000)
    assert not budget.is_worth_a_pass(np.array([1000, 20]), 100_000)
    assert budget.is_worth_a_pass(np.array([1001]), 100_000)
    assert budget.is_worth_a_pass(np.full(100, 1000), 100_000)
