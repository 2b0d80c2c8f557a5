"""Replenishment orders and delivery schedules, derived from inventory plans and stock counts.

Plans have one row per store, item and day, and counts come from `daily.get_latest_stock_counts`.
Rolling stock forward looks sequential, but in terms of cumulative supply (opening stock plus all
deliveries) it is a running maximum, so a single window computes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.columns import DAILY_KEYS, SERIES_KEYS
from shelfcast.functions import stock
from shelfcast.functions.normal import normal_density, normal_quantile, normal_tail
from shelfcast.functions.numeric import EPSILON, excess, round_quantity, round_up
from shelfcast.operators.joins import join_as_of, keep_latest
from shelfcast.operators.ordering import add_running_totals
from shelfcast.sources.scratch import materialize, releasing_scratch


def compute_held_stock_costs(
    plan_df: DataFrame, stock_counts_df: DataFrame
) -> DataFrame:
    """Compute each plan row's costs from the stock count as of its date. Duplicate days are allowed."""
    on_hand = F.col("on_hand")
    holding_cost = stock.holding_cost(on_hand, F.col("holding_rate"))
    stockout_cost = stock.stockout_cost(
        F.col("predicted_sales"), on_hand, F.col("stockout_rate")
    )
    return join_as_of(
        plan_df, stock_counts_df.withColumn("count_date", F.col("date"))
    ).withColumns(
        {
            "holding_cost": holding_cost,
            "stockout_cost": stockout_cost,
            "total_cost": stock.total_cost(holding_cost, stockout_cost),
        }
    )


def propose_orders(series_plan_df: DataFrame, stock_counts_df: DataFrame) -> DataFrame:
    """Compute each series' reorder point and the order quantity needed to reach it."""
    lead_time_demand = F.col("lead_time_days") * F.col("predicted_sales")
    reorder_point = round_up(round_quantity(lead_time_demand + F.col("safety_stock")))
    latest_counts_df = keep_latest(
        stock_counts_df, SERIES_KEYS, ["date"]
    ).withColumnRenamed("date", "count_date")
    return (
        series_plan_df.join(latest_counts_df, list(SERIES_KEYS), "left")
        .withColumn("reorder_point", reorder_point)
        .withColumn(
            "order_units", round_up(excess(F.col("reorder_point"), F.col("on_hand")))
        )
    )


@releasing_scratch
def match_transfers(orders: DataFrame) -> DataFrame:
    """Fill the orders from `propose_orders` with other stores' stock above their reorder point.

    Per item, surpluses and orders are each sorted in descending order and mapped to intervals of
    cumulative units. A transfer is the overlap of a source interval and a destination interval.
    Every overlap ends at an endpoint of one of the two, so counting the preceding endpoints on each
    side identifies both stores and avoids a cross join between stores.
    """
    surplus = F.floor(F.col("on_hand") - excess(F.col("reorder_point")))
    units = F.greatest(surplus, F.col("order_units").cast("bigint"))
    candidates_df = orders.select(
        *SERIES_KEYS, (surplus > 0).alias("gives"), units.alias("units")
    )
    intervals_df = materialize(
        add_running_totals(
            candidates_df.filter(F.col("units") > 0).withColumn(
                "_falling", -F.col("units")
            ),
            group=["item", "gives"],
            order=["_falling", "store"],
            terms={"units": F.col("units"), "place": F.lit(1)},
        )
    )
    side_filters = {"from": F.col("gives"), "to": ~F.col("gives")}
    endpoint_flags = {
        side: side_filter.cast("int") for side, side_filter in side_filters.items()
    }
    endpoints_df = intervals_df.select("item", "gives", "running_units")
    segments_df = add_running_totals(
        endpoints_df, ["item"], ["running_units", "gives"], endpoint_flags
    ).select(
        "item",
        *[
            (F.col(f"running_{side}") - endpoint_flags[side] + 1).alias(side)
            for side in side_filters
        ],
    )
    for side, side_filter in side_filters.items():
        side_df = intervals_df.filter(side_filter).select(
            "item",
            F.col("running_place").alias(side),
            F.col("store").alias(f"{side}_store"),
            (F.col("running_units") - F.col("units")).alias(f"{side}_start"),
            F.col("running_units").alias(f"{side}_end"),
        )
        segments_df = segments_df.join(side_df, ["item", side])
    overlap = F.least("from_end", "to_end") - F.greatest("from_start", "to_start")
    transfers_df = segments_df.select(
        "item", "from_store", "to_store", overlap.alias("units")
    )
    return transfers_df.filter(F.col("units") > 0)


def schedule_deliveries(plan_df: DataFrame, stock_counts_df: DataFrame) -> DataFrame:
    """Schedule the deliveries that raise each day's opening stock to its recommended inventory."""
    required_supply = F.max(
        F.col("recommended_inventory") + F.col("_used_before")
    ).over(_cumulative_window())
    supply = F.when(required_supply.isNotNull(), F.greatest(required_supply, "on_hand"))
    daily_df = _derive_deliveries(
        _add_cumulative_demand(plan_df, stock_counts_df), supply
    )
    return daily_df.select(
        *DAILY_KEYS, "opening_stock", "delivery", "closing_stock", "order_date"
    )


def optimise_deliveries(
    plan_df: DataFrame, stock_counts_df: DataFrame, today: Column
) -> DataFrame:
    """Schedule all deliveries up front, in whole units, to minimise expected cost over the horizon.

    This is the static-uncertainty model of Bookbinder and Tan, Management Science 34(9), 1988,
    without a fixed ordering cost. Daily errors are independent and normal, with the series' `rmse`
    as standard deviation. End-of-day stock is charged at the holding rate; shortages are charged at
    the stockout rate and backordered.

    No order is placed before `today`. A day is `in_reach` once such an order could have arrived,
    and its probability of ending in stock must then meet the service level. Earlier days rely on
    the stock on hand, and their shortages still count towards the cost.

    A day's cost depends only on cumulative supply and is convex in it. At service levels of 0.5 or
    above, the optimal daily supplies are non-decreasing, so together they form the exact optimum.
    Below 0.5, a day's supply is raised to the previous day's where necessary.
    """
    holding_rate = F.col("holding_rate")
    stockout_rate = F.col("stockout_rate")
    critical_ratio = stockout_rate / (stockout_rate + holding_rate)
    critical_ratio = F.least(
        F.greatest(critical_ratio, F.lit(EPSILON)), F.lit(1 - EPSILON)
    )
    daily_df = _add_cumulative_demand(plan_df, stock_counts_df).withColumns(
        {
            "_spread": F.sqrt(
                F.sum(F.col("rmse") * F.col("rmse")).over(_cumulative_window())
            ),
            "_service_z": normal_quantile(F.col("service_level")),
            "_balance_z": normal_quantile(critical_ratio),
        }
    )

    def required_units(z_col: str) -> Column:
        target_supply = F.col("_used") + F.col(z_col) * F.col("_spread")
        return excess(round_quantity(target_supply - F.col("on_hand")))

    min_units = F.greatest(
        F.ceil(required_units("_service_z")), F.floor(required_units("_balance_z"))
    )
    daily_df = daily_df.withColumn("_lower", F.col("on_hand") + min_units)
    daily_df = _add_expected_shortage(daily_df, F.col("_lower")).withColumnRenamed(
        "_short", "_short_if_lower"
    )
    daily_df = _add_expected_shortage(daily_df, F.col("_lower") + 1)
    marginal_saving = (holding_rate + stockout_rate) * (
        F.col("_short_if_lower") - F.col("_short")
    )
    optimal_supply = F.col("_lower") + (marginal_saving > holding_rate + EPSILON).cast(
        "int"
    )
    daily_df = daily_df.withColumn(
        "in_reach", F.datediff("date", today) >= F.col("lead_time_days")
    )
    optimal_supply = F.when(F.col("in_reach"), optimal_supply).otherwise(
        F.col("on_hand")
    )

    daily_df = _add_expected_shortage(
        _derive_deliveries(daily_df, F.max(optimal_supply).over(_cumulative_window())),
        F.col("_supply"),
    )
    expected_stock = excess(F.col("_supply") + F.col("_short"), F.col("_used"))
    holding_cost = stock.holding_cost(expected_stock, holding_rate)
    stockout_cost = stockout_rate * F.col("_short")
    return daily_df.select(
        *DAILY_KEYS,
        "predicted_sales",
        "opening_stock",
        "delivery",
        "closing_stock",
        "order_date",
        "in_reach",
        "service_level",
        (1 - F.col("_risk")).alias("covered_chance"),
        holding_cost.alias("expected_holding_cost"),
        stockout_cost.alias("expected_stockout_cost"),
        stock.total_cost(holding_cost, stockout_cost).alias("total_expected_cost"),
    )


def _series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEYS).orderBy("date")


def _cumulative_window(frame_end: int = Window.currentRow) -> WindowSpec:
    return _series_window().rowsBetween(Window.unboundedPreceding, frame_end)


def _add_cumulative_demand(plan_df: DataFrame, stock_counts_df: DataFrame) -> DataFrame:
    """Add the series' initial stock `on_hand` and cumulative demand including and excluding each day.

    The stock counts are unioned with the plan and share its shuffle, so no join is needed to find
    the latest count on or before the first planned day.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    is_plan_row = F.col("on_hand").isNull()
    eligible_count_date = F.when(
        ~is_plan_row & (F.col("date") <= F.col("_first_day")), F.col("date")
    )
    demand = excess(F.col("predicted_sales"))
    return (
        plan_df.unionByName(stock_counts_df, allowMissingColumns=True)
        .withColumn(
            "_first_day", F.min(F.when(is_plan_row, F.col("date"))).over(series_window)
        )
        .withColumn(
            "_opening", F.max_by("on_hand", eligible_count_date).over(series_window)
        )
        .filter(is_plan_row)
        .withColumns(
            {
                "on_hand": F.coalesce("_opening", F.lit(0.0)),
                "_used": F.sum(demand).over(_cumulative_window()),
                "_used_before": F.coalesce(
                    F.sum(demand).over(_cumulative_window(-1)), F.lit(0.0)
                ),
            }
        )
    )


def _derive_deliveries(daily_df: DataFrame, supply: Column) -> DataFrame:
    """Derive each day's stock levels, delivery quantity and order date from cumulative supply."""
    previous_supply = F.when(
        F.col("date") == F.col("_first_day"), F.col("on_hand")
    ).otherwise(F.lag("_supply").over(_series_window()))
    order_date = F.when(F.col("delivery") > 0, F.date_sub("date", "lead_time_days"))
    return (
        daily_df.withColumn("_supply", supply)
        .withColumn("_supply_before", previous_supply)
        .withColumns(
            {
                "opening_stock": round_quantity(
                    F.col("_supply_before") - F.col("_used_before")
                ),
                "delivery": round_quantity(F.col("_supply") - F.col("_supply_before")),
                "closing_stock": round_quantity(F.col("_supply") - F.col("_used")),
            }
        )
        .withColumn("order_date", order_date)
    )


def _add_expected_shortage(daily_df: DataFrame, supply: Column) -> DataFrame:
    """Add the stockout probability `_risk` and expected shortage `_short` for a cumulative `supply`."""
    margin = F.col("_margin")
    stddev = F.col("_spread")
    z = F.col("_z")
    is_deterministic = stddev < EPSILON
    stockout_probability = F.when(
        is_deterministic, (margin < -EPSILON).cast("double")
    ).otherwise(normal_tail(z))
    expected_shortage = stddev * normal_density(z) - margin * F.col("_risk")
    return (
        daily_df.withColumn("_margin", supply - F.col("_used"))
        .withColumn("_z", F.try_divide(margin, stddev))
        .withColumn("_risk", stockout_probability)
        .withColumn(
            "_short",
            excess(F.when(is_deterministic, -margin).otherwise(expected_shortage)),
        )
    )
