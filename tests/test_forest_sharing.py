"""Tests that row clustering and tree batching share computation without changing results."""

import datetime

import pytest
from pyspark.sql import functions as F

from shelfcast import planner
from shelfcast.forest import growth, model
from shelfcast.forest.scoring import ForestScorer
from shelfcast.operators.features import build_examples, locality_sort_key
from shelfcast.settings import ForestSettings, RunSettings
from shelfcast.sources.scratch import materialize
from tests.forests import index_nodes, reference_prediction
from tests.support import assert_same_rows, get_physical_plan

SHALLOW_RUN_SETTINGS = RunSettings(ForestSettings(max_depth=2))


@pytest.fixture(scope="module")
def history(spark):
    return spark.range(1000).selectExpr(
        "id AS row_seq",
        "date_add(DATE '2024-01-01', int(id DIV 10)) AS date",
        "id % 2 AS store",
        "id % 5 AS item",
        "double(id % 10 + pmod(hash(id), 6)) AS sales",
    )


@pytest.fixture(scope="module")
def rows(history):
    return materialize(build_examples(history))


@pytest.fixture(scope="module")
def forest(rows):
    return planner.fit_forest(rows, RunSettings(ForestSettings(4, 6)))


@pytest.fixture
def batch_sizes(monkeypatch):
    sizes = []

    def grow_trees_spy(blocks, trees, settings, budget):
        sizes.append(len(trees))
        return growth.grow_trees(blocks, trees, settings, budget)

    monkeypatch.setattr(model, "grow_trees", grow_trees_spy)
    return sizes


def assert_scored_in_order(scored_df, prediction_col, forest, n_rows):
    scored_rows = scored_df.withColumn(
        "place", locality_sort_key(scored_df, forest.features)
    ).collect()
    sort_keys = [(row.weekday, row.place) for row in scored_rows]
    assert len(scored_rows) == n_rows and sort_keys == sorted(sort_keys)
    assert "Sort [_place" in get_physical_plan(scored_df.agg(F.max(prediction_col)))
    nodes = index_nodes(forest.nodes)
    assert [row[prediction_col] for row in scored_rows] == pytest.approx(
        [reference_prediction(nodes, row) for row in scored_rows]
    )


def test_requests_are_scored_in_locality_order(rows, forest):
    forecasts_df = planner.forecast_sales(ForestScorer(forest), rows)
    assert_scored_in_order(forecasts_df, "predicted_sales", forest, rows.count())


def test_skewed_requests_are_spread_across_partitions(rows, forest):
    skewed_df = rows.limit(1).withColumn(
        "row_seq", F.explode(F.sequence(F.lit(1), F.lit(3000)))
    )
    forecasts_df = planner.forecast_sales(ForestScorer(forest), materialize(skewed_df))
    partition_sizes = (
        forecasts_df.groupBy(F.spark_partition_id())
        .agg(F.count("predicted_sales"))
        .collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 3000
        and max(size for _, size in partition_sizes) < 1500
    )


def test_validation_rows_are_scored_in_locality_order(rows, forest):
    scored_df = planner.score_validation(ForestScorer(forest), rows)
    assert_scored_in_order(scored_df, "y_pred", forest, rows.count())


def test_fit_without_model_dir_builds_same_trees_in_fewer_batches(
    rows, batch_sizes, tmp_path
):
    transient_forest = planner.fit_forest(rows, SHALLOW_RUN_SETTINGS)
    assert batch_sizes == [75, 75]
    saved_forest = planner.fit_forest(rows, SHALLOW_RUN_SETTINGS, str(tmp_path))
    assert sorted(batch_sizes[2:]) == [36, 38, 38, 38]
    assert_same_rows(transient_forest.nodes, saved_forest.nodes)
    assert growth.SINGLE_RUN_BUDGET.trees_at_once(10**9, 120, ForestSettings()) == 75


def test_planner_is_trained_in_two_batches(spark, history, batch_sizes, tmp_path):
    planner.train_and_save_planner(history, str(tmp_path), SHALLOW_RUN_SETTINGS)
    assert batch_sizes == [75, 75]
    assert planner.load_planner(spark, str(tmp_path)).scorer.n_trees == 150
