"""Tests for physical plans, and for partition balance when one hot key holds a third of all rows."""

from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS
from shelfcast.operators.daily import deduplicate_by_series, add_calendar_lags
from shelfcast.operators.features import with_latest_lags
from shelfcast.operators.joins import aggregate_after_join
from shelfcast.operators.series import get_tail_lags, compute_series_lags
from shelfcast.plans import backtests, features, profiling
from tests.support import get_physical_plan, setting

N_ROWS = 240_000


@pytest.fixture
def hot_history(spark):
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with ExitStack() as stack:
        for name, value in small_partition_conf.items():
            stack.enter_context(setting(spark, name, value))
        yield spark.range(0, N_ROWS, 1, 8).selectExpr(
            "id AS row_seq",
            "date_add(DATE '2024-01-01', CAST(id DIV 1000 AS int)) AS date",
            "if(id % 3 = 0, 7, id % 10) AS store",
            "if(id % 3 = 0, 7, id % 1000) AS item",
            "CAST(id % 17 AS double) AS sales",
        )


def max_partition_fraction(df):
    partition_sizes = df.groupBy(F.spark_partition_id()).agg(
        F.count("lag_30").alias("n")
    )
    return partition_sizes.agg(F.max("n") / F.sum("n")).first()[0]


@pytest.mark.parametrize("in_order", [False, True])
def test_hot_series_lags_are_balanced_across_partitions(hot_history, in_order):
    assert (
        max_partition_fraction(compute_series_lags(hot_history, in_order=in_order))
        < 0.15
    )


def test_hot_series_requests_are_balanced_without_broadcast_join(hot_history):
    assert (
        max_partition_fraction(with_latest_lags(hot_history.drop("sales"), hot_history))
        < 0.15
    )


def test_skew_join_splits_hot_key_when_followed_by_aggregation(hot_history):
    joined = with_latest_lags(hot_history, hot_history)
    totals = aggregate_after_join(
        joined, SERIES_KEYS, F.sum(F.col("row_seq") * F.col("lag_1")).alias("sum")
    )
    assert len(totals.collect()) == 1000
    assert "skew=true" in get_physical_plan(totals)


def test_hot_series_is_reduced_before_first_shuffle(hot_history):
    def get_pre_shuffle_plan(df):
        return get_physical_plan(df).rpartition("Exchange")[2]

    assert "WindowGroupLimit" in get_pre_shuffle_plan(get_tail_lags(hot_history))
    assert "partial_max_by" in get_pre_shuffle_plan(
        add_calendar_lags(deduplicate_by_series(hot_history))
    )


@pytest.mark.parametrize(
    "job",
    [
        features.history_lag_features,
        features.calendar_day_lags,
        features.daily_gap_fill,
        backtests.time_holdout_errors,
        backtests.lead_time_safety_stock,
        profiling.series_profile,
        profiling.lag_autocorrelation,
        profiling.sales_outliers,
    ],
)
def test_unskewed_series_are_shuffled_once(spark, sample_dir, job):
    assert get_physical_plan(job(spark, sample_dir)).count("Exchange") == 1
