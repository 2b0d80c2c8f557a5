"""Jobs that aggregate, cost and evaluate the baseline plan.

Requests are deduplicated by store, item and date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.columns import DAILY_KEYS, SERIES_KEYS
from shelfcast.operators import budgeting
from shelfcast.operators.daily import get_latest_reports, get_distinct_request_days
from shelfcast.planner import build_baseline_planner
from shelfcast.sources.tables import HISTORY, REPORTS, REQUESTS


def plan_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate planned demand, stock and cost by store and month, with subtotals."""
    month = F.trunc("date", "month").alias("month")
    return budgeting.rollup_costs(_build_period_plan(spark, data_dir, month))


def top_cost_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's top ten items by planned cost, to prioritise manual review."""
    return budgeting.get_top_cost_items(_build_period_plan(spark, data_dir))


def service_level_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's plan cost under alternative service levels and lead times."""
    return budgeting.compute_scenario_costs(_build_period_plan(spark, data_dir))


def budget_safety_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each store's highest safety factor within a budget of 75% of its planned cost."""
    return budgeting.find_max_safety_factor(_build_period_plan(spark, data_dir))


def plan_vs_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' realised service level and cost on planned days with reported sales."""
    planned_days = get_distinct_request_days(REQUESTS.read(spark, data_dir))
    actuals = get_latest_reports(REPORTS.read(spark, data_dir)).join(
        planned_days, list(DAILY_KEYS)
    )
    return budgeting.evaluate_plan(
        build_baseline_planner(HISTORY.read(spark, data_dir)).plan(actuals)
    )


def _build_period_plan(
    spark: SparkSession, data_dir: str, *period_cols: Column
) -> DataFrame:
    """Build the baseline plan per series and period. Each row covers `n_days` identical days."""
    request_days = get_distinct_request_days(REQUESTS.read(spark, data_dir))
    day_counts = request_days.groupBy(*SERIES_KEYS, *period_cols).agg(
        F.count("*").alias("n_days")
    )
    return build_baseline_planner(HISTORY.read(spark, data_dir)).plan(day_counts)
