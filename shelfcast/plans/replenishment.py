"""Jobs that compare the baseline forecast with stock counts and derive replenishment orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DAILY_KEYS, SERIES_KEYS
from shelfcast.functions.numeric import all_not_null
from shelfcast.operators import replenishment
from shelfcast.operators.accuracy import score_with_lag_mean, series_error_stats
from shelfcast.operators.daily import get_latest_stock_counts, get_distinct_request_days
from shelfcast.operators.features import compute_series_tails
from shelfcast.operators.holdout import history_end, time_split
from shelfcast.operators.inventory import with_item_policies
from shelfcast.operators.outlook import build_forecast_inputs
from shelfcast.planner import Planner, build_baseline_planner
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize
from shelfcast.sources.tables import HISTORY, ITEM_POLICIES, REQUESTS, STOCK_COUNTS


def held_stock_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each request's costs from the latest stock count, to expose shortages."""
    plan_df = build_baseline_planner(HISTORY.read(spark, data_dir)).plan(
        REQUESTS.read(spark, data_dir)
    )
    costs_df = replenishment.compute_held_stock_costs(
        plan_df, get_latest_stock_counts(STOCK_COUNTS.read(spark, data_dir))
    )
    cost_columns = ["holding_cost", "stockout_cost", "total_cost"]
    return costs_df.select(
        "row_seq",
        *DAILY_KEYS,
        "predicted_sales",
        "count_date",
        "on_hand",
        *cost_columns,
    )


def reorder_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each requested series' reorder point and order quantity as of the end of history."""
    history_df = HISTORY.read(spark, data_dir)
    requested_series_df = (
        REQUESTS.read(spark, data_dir)
        .filter(all_not_null(SERIES_KEYS))
        .select(*SERIES_KEYS)
        .distinct()
    )
    stock_counts_df = STOCK_COUNTS.read(spark, data_dir).filter(
        F.col("date") <= history_end(history_df)
    )
    orders_df = replenishment.propose_orders(
        build_baseline_planner(history_df).plan(requested_series_df),
        get_latest_stock_counts(stock_counts_df),
    )
    metric_columns = ["predicted_sales", "safety_stock", "reorder_point"]
    return orders_df.select(
        *SERIES_KEYS, *metric_columns, "count_date", "on_hand", "order_units"
    )


def stock_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units to transfer between stores before placing external orders."""
    return replenishment.match_transfers(
        materialize(reorder_proposals(spark, data_dir))
    )


def delivery_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schedule deliveries and order dates to maintain planned inventory, carrying stock forward."""
    history_df = HISTORY.read(spark, data_dir)
    plan_df = build_baseline_planner(history_df).plan(
        _get_future_plan_days(spark, data_dir, history_df)
    )
    stock_counts_df = get_latest_stock_counts(STOCK_COUNTS.read(spark, data_dir))
    return replenishment.schedule_deliveries(plan_df, stock_counts_df)


def multi_day_cost_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the deliveries that minimise expected cost over the horizon at the service level.

    Uses per-item policies and each series' forecast error over the last 90 days. The first
    orders are placed on the last day of the history and arrive after the lead time.
    """
    history_df = HISTORY.read(spark, data_dir)
    error_stats_df = series_error_stats(
        score_with_lag_mean(time_split(history_df).filter("held_out"))
    )
    tails, materialized_stats_df = run_concurrently(
        spark,
        lambda: compute_series_tails(history_df),
        lambda: materialize(error_stats_df),
    )
    planner = Planner(build_forecast_inputs(tails, materialized_stats_df))
    forecasts_df = planner.forecast(_get_future_plan_days(spark, data_dir, history_df))
    return replenishment.optimise_deliveries(
        with_item_policies(forecasts_df, ITEM_POLICIES.read(spark, data_dir)),
        get_latest_stock_counts(STOCK_COUNTS.read(spark, data_dir)),
        today=history_end(history_df),
    )


def _get_future_plan_days(
    spark: SparkSession, data_dir: str, history_df: DataFrame
) -> DataFrame:
    request_days_df = get_distinct_request_days(REQUESTS.read(spark, data_dir))
    return request_days_df.filter(F.col("date") > history_end(history_df))
