"""Tests for forest-based jobs, using a small forest and row-by-row reference results."""

import datetime
import math
from statistics import median

import numpy as np
import pytest

from shelfcast.columns import feature_names
from shelfcast.errors import TrainingError
from shelfcast.forest.model import fit_extra_trees, load_forest
from shelfcast.planner import load_planner, train_and_save_planner, refit_planner
from shelfcast.plans import features_sql
from shelfcast.settings import ForestSettings, RunSettings
from shelfcast.sources.tables import HISTORY, REQUESTS
from tests.forests import index_nodes
from tests.support import day, make_history_df, series, run_duckdb_query

SETTINGS = RunSettings(ForestSettings(n_trees=3, max_depth=4), submission_rows=50)


def fit_forest_nodes(spark, examples):
    columns = [*feature_names(), "sales"]
    train_df = spark.createDataFrame(
        [[row[name] for name in columns] for row in examples], columns
    )
    return index_nodes(fit_extra_trees(train_df, SETTINGS.forest).nodes)


@pytest.fixture(scope="module")
def model_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("model"))


@pytest.fixture(scope="module")
def examples(awkward_dir):
    return run_duckdb_query(features_sql.TRAINING_MATRIX, awkward_dir).to_pylist()


@pytest.fixture(scope="module")
def requests(awkward_dir):
    return (
        run_duckdb_query(features_sql.REQUEST_FEATURES, awkward_dir)
        .sort_by("row_pos")
        .to_pylist()
    )


def test_refit_requires_nonempty_train_and_validation_sets(spark):
    history_rows = series(1, 1, map(float, range(60)))
    with pytest.raises(TrainingError, match="train on"):
        refit_planner(make_history_df(spark, history_rows), SETTINGS)
    with pytest.raises(TrainingError, match="validate on"):
        refit_planner(
            make_history_df(spark, [*history_rows, (day(500), 2, 2, 1.0)]), SETTINGS
        )
