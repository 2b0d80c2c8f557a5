"""Tests for forest training, persistence and scoring."""

import math
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.errors import ModelError, TrainingError
from shelfcast.forest import growth, measuring
from shelfcast.forest.blocks import (
    pack_blocks,
    choose_num_partitions,
    profile_rows,
    unpack_blocks,
)
from shelfcast.forest.codes import RankEncoding
from shelfcast.forest.growth import ResourceBudget
from shelfcast.forest.model import fit_tree_batches, fit_extra_trees, load_forest
from shelfcast.forest.quantiles import (
    _count_leaf_targets,
    fit_quantile_forest,
    predict_quantiles,
)
from shelfcast.forest.routing import lay_out, node_key, iter_leaf_indices, route_block
from shelfcast.forest.scoring import ForestScorer
from shelfcast.forest.splits import LEAF, NodeRanges, create_root_nodes
from shelfcast.forest.subtrees import grow_subtrees
from shelfcast.settings import ForestSettings
from tests.forests import index_nodes, find_leaves
from tests.support import assert_same_rows, table, to_sorted_tuples

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=4, max_depth=5, min_samples_split=8)


def make_rows(n_rows: int) -> pd.DataFrame:
    rng = np.random.default_rng(5)
    rows = pd.DataFrame(
        {
            "shop": rng.choice([-3.0, 1.0, 2.0**40], n_rows),
            "weekday": rng.integers(0, 7, n_rows).astype(float),
            "flat": 2024.0,
            "level": rng.exponential(10, n_rows),
        }
    )
    sales = 5 * rows.weekday + rows.level + rng.normal(size=n_rows)
    return rows.assign(sales=sales.where(rows.shop > 0, 0.1))


def fit_in_memory(rows: pd.DataFrame, settings: ForestSettings) -> np.ndarray:
    matrix = rows.to_numpy().T
    encoding = RankEncoding([np.unique(column) for column in matrix])
    feature_ranges = NodeRanges(
        matrix[:-1].min(axis=1, keepdims=True), matrix[:-1].max(axis=1, keepdims=True)
    )
    roots = create_root_nodes(
        range(settings.n_trees), len(rows), feature_ranges, settings.seed
    )
    nodes = grow_subtrees(
        roots, [encoding.encode(matrix) for _ in roots], encoding, settings
    )
    return nodes[np.argsort(node_key(nodes))]


@pytest.fixture(scope="module")
def rows():
    return make_rows(400)


@pytest.fixture(scope="module")
def train(spark, rows):
    return spark.createDataFrame(rows)


@pytest.fixture(scope="module")
def forest(train):
    return fit_extra_trees(train, SMALL_FOREST_SETTINGS)


def test_node_stats_and_splits_match_training_rows(forest, rows):
    nodes = index_nodes(forest.nodes)

    def check_subtree(tree, node_id, node_rows):
        node = nodes.pop((tree, node_id))
        assert (node.n_rows, node.value) == (
            len(node_rows),
            pytest.approx(node_rows.sales.mean()),
        )
        is_varying = node_rows.nunique() > 1
        is_splittable = is_varying["sales"] and is_varying.drop("sales").any()
        if (
            node_id >= 2**SMALL_FOREST_SETTINGS.max_depth
            or len(node_rows) < SMALL_FOREST_SETTINGS.min_samples_split
            or not is_splittable
        ):
            assert node.feature is None and node.threshold is None
        else:
            assert (
                node_rows[node.feature].min()
                <= node.threshold
                < node_rows[node.feature].max()
            )
            check_subtree(
                tree, 2 * node_id, node_rows[node_rows[node.feature] <= node.threshold]
            )
            check_subtree(
                tree,
                2 * node_id + 1,
                node_rows[node_rows[node.feature] > node.threshold],
            )

    assert (
        len({nodes[tree, 1].threshold for tree in range(SMALL_FOREST_SETTINGS.n_trees)})
        == SMALL_FOREST_SETTINGS.n_trees
    )
    for tree in range(SMALL_FOREST_SETTINGS.n_trees):
        check_subtree(tree, 1, rows)
    assert not nodes


def test_selects_candidate_split_with_lowest_squared_error():
    rows = make_rows(150_000)
    nodes = {
        node["node"]: node
        for node in fit_in_memory(rows, replace(SMALL_FOREST_SETTINGS, n_trees=1))
    }
    stack = [(1, rows.to_numpy())]
    while stack:
        node_id, node_rows = stack.pop()
        node = nodes[node_id]
        assert node["n_rows"] == len(node_rows)
        if node["feature"] != LEAF:
            left_masks = node_rows[:, :-1] <= node["draws"]
            sse_by_feature = {
                feature: sum(
                    side.sum() * node_rows[side, -1].var() for side in (mask, ~mask)
                )
                for feature, mask in enumerate(left_masks.T)
                if np.ptp(node_rows[:, feature]) > 0
            }
            assert sse_by_feature[node["feature"]] == pytest.approx(
                min(sse_by_feature.values())
            )
            goes_left = left_masks[:, node["feature"]]
            stack += [
                (2 * node_id, node_rows[goes_left]),
                (2 * node_id + 1, node_rows[~goes_left]),
            ]


def test_thresholds_are_uniform_over_node_range():
    x = np.array([0.0, 1, 2, 3, 50, 51, 52, 53])
    nodes = fit_in_memory(
        pd.DataFrame({"x": x, "sales": x}), ForestSettings(4000, 2, 2)
    )
    roots = nodes[nodes["node"] == 1]
    left_children = nodes[nodes["node"] == 2]
    left_max = x[left_children["n_rows"] - 1]
    for fractions in (
        roots["threshold"] / 53,
        left_children["threshold"][left_max > 0] / left_max[left_max > 0],
    ):
        assert (
            np.abs(np.sort(fractions) - np.linspace(0, 1, len(fractions))).max() < 0.03
        )


@pytest.mark.parametrize("max_depth", [3, 14])
def test_block_routing_matches_row_routing_in_shallow_and_deep_trees(max_depth):
    rows = make_rows(20_000)
    nodes = fit_in_memory(rows, replace(SMALL_FOREST_SETTINGS, max_depth=max_depth))
    routes = lay_out(nodes)
    features = rows.drop(columns="sales").to_numpy()
    tree_ranges = list(map(range, routes["roots"], [*routes["roots"][1:], len(nodes)]))
    results = zip(
        tree_ranges,
        route_block(routes, tree_ranges, features.T),
        iter_leaf_indices(routes, features),
    )
    for tree_range, leaf_offsets, leaves in results:
        assert np.array_equal(leaf_offsets.astype(int) + tree_range.start, leaves)
        unique_leaves, counts = np.unique(leaves, return_counts=True)
        assert np.array_equal(nodes["n_rows"][unique_leaves], counts)


@pytest.mark.parametrize(
    "budget",
    [
        ResourceBudget(task_rows=1),
        ResourceBudget(task_rows=90, batch_trees=3, coded_values=10),
    ],
)
def test_trees_are_independent_of_row_order_partitioning_and_budget(
    train, forest, budget
):
    shuffled_df = train.orderBy(F.rand(1)).repartition(5)
    assert_same_rows(
        fit_extra_trees(shuffled_df, SMALL_FOREST_SETTINGS, budget=budget).nodes,
        forest.nodes,
    )


def test_blocks_cluster_similar_rows(spark, monkeypatch):
    monkeypatch.setattr("shelfcast.forest.blocks.BLOCK_ROWS", 500)
    rows = make_rows(8000)
    train_df = spark.createDataFrame(rows)
    packed = pack_blocks(
        train_df, profile_rows(train_df), most_codes=0
    ).packed.toArrow()["packed"]
    blocks = unpack_blocks(packed, RankEncoding(), len(rows.columns))
    assert sorted(np.hstack(blocks).T.tolist()) == sorted(rows.to_numpy().tolist())
    most_split_feature = rows.columns.get_loc("level")
    assert (
        np.median([block[most_split_feature].std() for block in blocks])
        < rows.level.std() / 2
    )


@pytest.mark.parametrize(("n_more", "coded_values"), [(0, 10**6), (14, 10)])
def test_fit_on_sorted_blocks_matches_in_memory_fit(
    spark, monkeypatch, n_more, coded_values
):
    monkeypatch.setattr("shelfcast.forest.blocks.BLOCK_ROWS", 1000)
    rows = make_rows(8000)
    settings = ForestSettings(1, 4)
    for n in range(n_more):
        rows.insert(0, f"noise_{n}", np.random.default_rng(n).random(len(rows)))
    budget = ResourceBudget(task_rows=500, coded_values=coded_values)
    nodes_df = fit_extra_trees(
        spark.createDataFrame(rows), settings, budget=budget
    ).nodes
    expected = fit_in_memory(rows, settings)[["node", "n_rows", "value"]].tolist()
    assert to_sorted_tuples(nodes_df, "node", "n_rows", "value") == list(
        map(pytest.approx, expected)
    )


def build_frontier(spark, rows, depth, coded):
    """Build a frontier in which all nodes at `depth` are open.

    Return `rows` as a single block, the frontier, the encoding and the rows of each open node.
    """
    nodes = fit_in_memory(rows, replace(SMALL_FOREST_SETTINGS, max_depth=depth + 1))
    nodes = nodes[nodes["node"] < 2 << depth]
    is_open = nodes["node"] >= 1 << depth
    nodes["feature"][is_open] = LEAF
    rows_by_node = {
        (tree, 1): rows.to_numpy() for tree in range(SMALL_FOREST_SETTINGS.n_trees)
    }
    for tree, node_id, feature, threshold, *_ in nodes[
        nodes["feature"] != LEAF
    ].tolist():
        node_rows = rows_by_node[tree, node_id]
        goes_left = node_rows[:, feature] <= threshold
        rows_by_node[tree, 2 * node_id], rows_by_node[tree, 2 * node_id + 1] = (
            node_rows[goes_left],
            node_rows[~goes_left],
        )

    train_df = spark.createDataFrame(rows)
    open_nodes = nodes[is_open]
    blocks = pack_blocks(
        train_df, profile_rows(train_df), most_codes=10**6 if coded else 0
    )
    frontier_broadcast = growth._broadcast_frontier(
        blocks, [nodes[~is_open]], open_nodes
    )
    encoding = RankEncoding(blocks.distinct.value)
    open_keys = open_nodes[["tree", "node"]].tolist()
    block = np.ascontiguousarray(encoding.encode(rows.to_numpy().T))
    return (
        block,
        measuring.Frontier(*frontier_broadcast.value),
        encoding,
        [rows_by_node[key] for key in open_keys],
    )


@pytest.mark.parametrize("coded", [True, False])
@pytest.mark.parametrize("order", ["level", "flat"])
def test_block_stats_cover_all_trees_in_one_pass(spark, order, coded):
    rows = make_rows(5003).sort_values(order)
    block, frontier, encoding, rows_by_slot = build_frontier(spark, rows, 4, coded)
    thresholds = frontier.nodes["draws"]
    ((slots, stats),) = measuring.compute_block_stats(
        block, frontier, encoding.encode(thresholds.T).T, encoding
    )
    assert sorted(slots) == list(range(len(rows_by_slot)))
    for slot, (mins, maxs, counts, sums) in zip(slots, stats.swapaxes(0, 1)):
        node_rows = rows_by_slot[slot]
        left_masks = node_rows <= [*thresholds[slot], np.inf]
        is_varying = np.append(np.ptp(node_rows[:, :-1], axis=0) > 0, True)
        assert np.array_equal(
            [mins, maxs], [node_rows.min(axis=0), node_rows.max(axis=0)]
        )
        assert np.array_equal(counts[is_varying], left_masks.sum(axis=0)[is_varying])
        assert sums[is_varying] == pytest.approx(
            (node_rows[:, -1] @ left_masks)[is_varying]
        )


def test_block_spanning_many_nodes_is_yielded_in_batches(spark, monkeypatch):
    monkeypatch.setattr(measuring, "_MOST_SHARES", 16)
    block, frontier, encoding, rows_by_slot = build_frontier(
        spark, make_rows(5003), 4, coded=True
    )
    actual = [[] for _ in rows_by_slot]
    for slots, sizes, rows in measuring.iter_rows_by_node(block, frontier):
        assert len(slots) < 3 * 16
        for slot, chunk in zip(
            slots, np.split(encoding.decode(rows).T, np.cumsum(sizes))
        ):
            actual[slot] += chunk.tolist()
    assert list(map(sorted, actual)) == [
        sorted(node_rows.tolist()) for node_rows in rows_by_slot
    ]


def test_each_pass_respects_open_node_budget(train, rows, monkeypatch):
    open_node_counts = []
    settings = ForestSettings(1, 3)

    def measure_spy(blocks, other_nodes, open_nodes, original=growth._measure):
        open_node_counts.append(len(open_nodes))
        return original(blocks, other_nodes, open_nodes)

    monkeypatch.setattr(growth, "_measure", measure_spy)
    nodes_df = fit_extra_trees(
        train, settings, budget=ResourceBudget(task_rows=1, open_nodes=1)
    ).nodes
    assert set(open_node_counts) == {1}
    expected = fit_in_memory(rows, settings)[["node", "n_rows"]].tolist()
    assert to_sorted_tuples(nodes_df, "node", "n_rows") == expected


def test_different_seeds_produce_different_trees(rows):
    first, second = (
        fit_in_memory(rows, replace(SMALL_FOREST_SETTINGS, seed=seed))
        for seed in (1, 2)
    )
    assert set(first["threshold"]) & set(second["threshold"]) == {0}


def test_root_is_not_split_below_min_samples_split(spark):
    train = table(spark, "x double, sales double", [(n, n) for n in range(7)])
    assert (
        to_sorted_tuples(
            fit_extra_trees(train, SMALL_FOREST_SETTINGS).nodes, "node", "value"
        )
        == [(1, 3)] * 4
    )


@pytest.mark.parametrize(
    "lines", [[], [(1.0, None)], [(math.nan, 1.0)], [(1.0, math.inf)]]
)
def test_rejects_empty_or_invalid_training_data(spark, lines):
    with pytest.raises(TrainingError):
        fit_extra_trees(
            table(spark, "x double, sales double", lines), SMALL_FOREST_SETTINGS
        )


@pytest.mark.parametrize("most_nodes", [10_000, 60])
def test_predictions_are_mean_of_leaf_values(train, forest, most_nodes):
    nodes = index_nodes(forest.nodes)
    scorer = ForestScorer(forest, most_nodes=most_nodes)
    assert (len(scorer.groups) > 1) == (most_nodes < len(nodes))
    input_df = train.withColumn(
        "level", F.when(F.col("level") > 1, 2 * F.col("level") - 5)
    )
    for row in scorer.predict(input_df, "guess", "spread").collect():
        if row.level is None:
            assert row.guess is None and row.spread is None
        else:
            leaf_values = [leaf.value for leaf in find_leaves(nodes, row)]
            assert (row.guess, row.spread) == pytest.approx(
                (np.mean(leaf_values), np.std(leaf_values))
            )


def test_scorer_rejects_forest_with_missing_nodes(forest):
    with pytest.raises(ModelError, match="incomplete"):
        ForestScorer(replace(forest, nodes=forest.nodes.where("tree != 2")))


def test_quantile_predictions_are_mean_of_leaf_quantiles(train, rows):
    levels = {"low": 0.25, "high": 0.75}
    quantile_forest = fit_quantile_forest(train, levels, ForestSettings(3, 3, 40))
    nodes = index_nodes(quantile_forest.nodes)
    records = rows.to_dict("records")
    leaf_ids = [[leaf.node for leaf in find_leaves(nodes, row)] for row in records]
    actual = (
        predict_quantiles(train, quantile_forest, list(levels))
        .toPandas()
        .set_index("level")
    )
    for name, level in levels.items():
        tree_quantiles = [
            rows.sales.groupby(leaves).transform(
                np.quantile, level, method="inverted_cdf"
            )
            for leaves in np.transpose(leaf_ids)
        ]
        assert list(actual[name][rows.level]) == pytest.approx(
            np.mean(tree_quantiles, axis=0)
        )


def test_duplicate_leaf_targets_are_preaggregated_per_partition(train, forest):
    (tree_group,) = ForestScorer(forest, carry=("tree", "node")).groups
    counts_df = _count_leaf_targets(
        train.withColumn("sales", F.lit(2.0)).coalesce(1), tree_group
    )
    leaves_df = forest.nodes.where("feature IS NULL")
    assert to_sorted_tuples(counts_df, "tree", "node", "n") == to_sorted_tuples(
        leaves_df, "tree", "node", "n_rows"
    )


def test_interrupted_fit_resumes_without_retraining_completed_trees(
    spark, train, forest, tmp_path
):
    model_dir = str(tmp_path)
    partial_fit = fit_tree_batches(
        train,
        SMALL_FOREST_SETTINGS,
        model_dir,
        budget=ResourceBudget(batch_trees=2),
        max_batches=1,
    )
    assert partial_fit.stored_trees() == [0, 1]
    mtimes = {path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")}
    # Simulate the truncated file left by an interrupted write.
    truncated_file = tmp_path / partial_fit.missing_batches()[0] / "part-0.parquet"
    truncated_file.parent.mkdir()
    truncated_file.write_bytes(b"PAR1")

    with pytest.raises(ModelError, match="incomplete"):
        load_forest(spark, model_dir)
    with pytest.raises(ModelError, match="settings"):
        fit_extra_trees(
            train, replace(SMALL_FOREST_SETTINGS, seed=7), model_dir, resume=True
        )
    with pytest.raises(ModelError, match="training_rows"):
        fit_extra_trees(
            train.withColumn("sales", -F.col("sales")),
            SMALL_FOREST_SETTINGS,
            model_dir,
            resume=True,
        )

    assert_same_rows(
        fit_extra_trees(train, SMALL_FOREST_SETTINGS, model_dir, resume=True).nodes,
        forest.nodes,
    )
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items())


@pytest.mark.parametrize("n_rows", [50, 10**6, 10**9, 10**12])
def test_default_fit_uses_multiple_batches_at_any_scale(spark, n_rows):
    n_partitions = choose_num_partitions(spark, n_rows)
    assert n_rows / n_partitions < 10**7
    assert (
        8
        <= ResourceBudget().trees_at_once(n_rows, n_partitions, ForestSettings())
        <= 150 / 3
    )


def test_new_model_replaces_existing_model_only_when_complete(spark, train, tmp_path):
    model_dir = str(tmp_path)
    old_settings = ForestSettings(1, 1)
    new_settings = ForestSettings(2, 1)
    with pytest.raises(ModelError, match="no model"):
        load_forest(spark, model_dir)
    fit_extra_trees(train, old_settings, model_dir)
    fit_tree_batches(
        train,
        new_settings,
        model_dir,
        budget=ResourceBudget(batch_trees=1),
        max_batches=1,
    )
    assert load_forest(spark, model_dir).settings == old_settings
    fit_extra_trees(train, new_settings, model_dir, resume=True)
    assert load_forest(spark, model_dir, train.columns[:-1]).settings == new_settings
    with pytest.raises(ModelError, match="features"):
        load_forest(spark, model_dir, ["level", "shop"])
