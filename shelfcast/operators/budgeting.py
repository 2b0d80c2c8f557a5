"""Cost rollups and scenario analysis for a stock plan.

Plans here have a weight column `n_days`: the number of days that a row represents. A forecast that
is constant over a series then needs only one row per series, which keeps scenario expansion small.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.columns import SERIES_KEYS
from shelfcast.functions import stock
from shelfcast.functions.numeric import excess
from shelfcast.session import repartition_evenly
from shelfcast.settings import DEFAULTS, StockPolicy

_SUM_COLUMNS = (
    "predicted_sales",
    "safety_stock",
    "recommended_inventory",
    "total_expected_cost",
)


def _day_weighted_sum(value: Column) -> Column:
    return F.sum(F.col("n_days") * value)


def rollup_costs(plan: DataFrame) -> DataFrame:
    """Sum demand, stock and cost by store and `month`, with subtotals for each and a grand total."""
    level = F.lit(["store_month", "store", "month", "all"])[F.grouping_id().cast("int")]
    totals = [_day_weighted_sum(F.col(name)).alias(name) for name in _SUM_COLUMNS]
    return (
        plan.cube("store", "month")
        .agg(level.alias("level"), F.sum("n_days").alias("n_rows"), *totals)
        .select("level", "store", "month", "n_rows", *_SUM_COLUMNS)
    )


def get_top_cost_items(plan: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each store's `top_n` items by planned cost, with the cost of their safety stock."""
    safety_cost = stock.holding_cost(F.col("safety_stock"), F.col("holding_rate"))
    costs_df = plan.groupBy(*SERIES_KEYS).agg(
        F.sum("n_days").alias("n_days"),
        _day_weighted_sum(F.col("total_expected_cost")).alias("total_cost"),
        _day_weighted_sum(safety_cost).alias("safety_cost"),
    )
    rank_window = Window.partitionBy("store").orderBy(
        F.col("total_cost").desc_nulls_last(), "item"
    )
    return (
        costs_df.withColumn("cost_rank", F.row_number().over(rank_window))
        .filter(F.col("cost_rank") <= top_n)
        .select("store", "cost_rank", "item", "n_days", "total_cost", "safety_cost")
    )


def compute_scenario_costs(
    plan: DataFrame,
    service_percents: Sequence[int] = (80, 90, 95, 99),
    lead_times: Sequence[int] = (3, 7, 14),
    policy: StockPolicy = DEFAULTS.policy,
) -> DataFrame:
    """Compute each store's stock and holding cost for every service level and lead time pair."""
    scenarios = [
        F.struct(
            F.lit(percent).alias("service_percent"),
            F.lit(lead_time).alias("lead_time_days"),
            F.lit(policy.at_service_level(percent / 100).z).alias("z"),
        )
        for percent, lead_time in product(service_percents, lead_times)
    ]
    safety_stock = stock.safety_stock(
        F.col("rmse"), F.col("z"), F.col("lead_time_days")
    )
    inventory = stock.recommended_inventory(F.col("predicted_sales"), safety_stock)
    return (
        plan.select(
            "store", "n_days", "predicted_sales", "rmse", F.inline(F.array(*scenarios))
        )
        .groupBy("service_percent", "lead_time_days", "store")
        .agg(
            F.sum("n_days").alias("n_rows"),
            F.max("z").alias("z"),
            _day_weighted_sum(safety_stock).alias("safety_stock"),
            _day_weighted_sum(inventory).alias("inventory"),
        )
        .withColumn(
            "holding_cost", stock.holding_cost(F.col("inventory"), policy.holding_rate)
        )
    )


def find_max_safety_factor(
    plan: DataFrame, budget_share: float = 0.75, policy: StockPolicy = DEFAULTS.policy
) -> DataFrame:
    """Find each store's highest safety factor costing at most `budget_share` of the full plan.

    Candidates in steps of 0.01 are all costed in one pass and partially aggregated before the
    shuffle, so no iterative search is needed.
    """
    z_hundredths = F.explode(F.sequence(F.lit(0), F.lit(math.ceil(policy.z * 100))))
    safety_stock = stock.safety_stock(F.col("rmse"), F.col("z"), policy.lead_time_days)
    inventory = _day_weighted_sum(
        stock.recommended_inventory(F.col("predicted_sales"), safety_stock)
    )
    costs_df = (
        repartition_evenly(plan.select("store", "n_days", "predicted_sales", "rmse"))
        .withColumn("z", z_hundredths)
        .withColumn("z", F.least(F.col("z") / 100, F.lit(policy.z)))
        .groupBy("store", "z")
        .agg(stock.holding_cost(inventory, policy.holding_rate).alias("cost"))
    )
    full_cost = F.max_by("cost", "z").over(Window.partitionBy("store"))
    affordable_z = F.when(F.col("cost") <= F.col("budget"), F.col("z"))
    return (
        costs_df.withColumn("budget", budget_share * full_cost)
        .groupBy("store")
        .agg(
            F.max("budget").alias("budget"),
            F.max(affordable_z).alias("z"),
            F.max_by("cost", affordable_z).alias("holding_cost"),
        )
    )


def evaluate_plan(daily_df: DataFrame) -> DataFrame:
    """Compute per-series stockouts, service level and costs from plan rows with actual `sales`."""
    sales = F.col("sales")
    inventory = F.col("recommended_inventory")
    n_stockouts = F.count_if(sales > inventory)
    planned_cost = F.sum("total_expected_cost")
    stockout_cost = F.sum(stock.stockout_cost(sales, inventory, F.col("stockout_rate")))
    return daily_df.groupBy(*SERIES_KEYS).agg(
        F.count("*").alias("n_days"),
        n_stockouts.alias("n_short"),
        (1 - n_stockouts / F.count("*")).alias("service_level"),
        F.sum(sales).alias("actual_sales"),
        F.sum(excess(sales, inventory)).alias("short_units"),
        planned_cost.alias("planned_cost"),
        stock.total_cost(planned_cost, stockout_cost).alias("realised_cost"),
    )
