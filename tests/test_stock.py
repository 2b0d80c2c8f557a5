"""Tests for stock levels, costs and orders against hand-computed values and brute-force search."""

import logging
import math
import random
from collections import Counter
from itertools import combinations_with_replacement
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from shelfcast.columns import PLAN_METRIC_COLUMNS
from shelfcast.operators.inventory import (
    check_template_length,
    fill_template_labels,
    add_stock_and_costs,
    build_stock_labels,
    with_policy,
)
from shelfcast.operators.local_models import fit_intermittent_demand
from shelfcast.operators.profiling import classify_demand
from shelfcast.operators.replenishment import (
    compute_held_stock_costs,
    match_transfers,
    optimise_deliveries,
)
from shelfcast.plans.replenishment import multi_day_cost_optimum
from shelfcast.settings import ForestSettings, RunSettings, StockPolicy
from tests.awkward import N_DAYS
from tests.support import day, make_history_df, series, table, to_sorted_tuples

DAYS_SCHEMA = "store bigint, item bigint, date date"


def test_recommended_stock_is_forecast_plus_safety_stock_rounded_up(spark):
    cases = [(20.0, 0.0), (20.0, 2.0), (20.2, 0.0), (21.0, None)]
    plan = add_stock_and_costs(
        with_policy(table(spark, "predicted_sales double, rmse double", cases))
    )
    assert to_sorted_tuples(plan, *PLAN_METRIC_COLUMNS) == [
        (20, 0, 20, 10, 0, 10),
        pytest.approx((20, 8.730979, 29, 14.5, 0, 14.5)),
        (20.2, 0, 21, 10.5, 0, 10.5),
        (21, None, None, None, None, None),
    ]


def test_on_hand_stock_below_forecast_incurs_stockout_cost(spark):
    plan = table(
        spark,
        f"{DAYS_SCHEMA}, predicted_sales double",
        [(1, 1, day(n), 20.0) for n in (0, 9)],
    )
    counts = table(
        spark,
        f"{DAYS_SCHEMA}, on_hand double",
        [(1, 1, day(1), 17.0), (1, 1, day(10), 99.0)],
    )
    costs = compute_held_stock_costs(with_policy(plan), counts)
    assert to_sorted_tuples(
        costs, "date", "holding_cost", "stockout_cost", "total_cost"
    ) == [
        (day(0), None, None, None),
        (day(9), 8.5, 6, 14.5),
    ]


def test_submissions_align_on_row_position_not_id(spark):
    schema = "row_pos bigint, id bigint, predicted_sales double, recommended_inventory double"
    plan = table(spark, schema, [(0, 7, 1.5, 4.0), (1, 3, 2.5, 5.0), (2, 5, 3.5, 6.0)])
    template = table(
        spark, "row_pos bigint, id bigint, note string", [(0, 3, "a"), (1, 7, "b")]
    )
    assert to_sorted_tuples(fill_template_labels(template, plan)) == [
        (0, 3, "a", 1.5),
        (1, 7, "b", 2.5),
    ]
    assert to_sorted_tuples(build_stock_labels(plan, 2)) == [(0, 7, 4), (1, 3, 5)]


def test_template_length_mismatch_logs_warning(caplog):
    with caplog.at_level(logging.WARNING):
        check_template_length(3, 3)
        assert not caplog.records
        check_template_length(2, 3)
    assert "2 lines for 3 requests" in caplog.text


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (StockPolicy, {"service_level": 95}),
        (StockPolicy, {"holding_rate": 0}),
        (ForestSettings, {"max_depth": 40}),
        (ForestSettings, {"min_samples_split": 1}),
        (RunSettings, {"lags": (1, 1)}),
        (RunSettings, {"train_fraction": 1}),
    ],
)
def test_invalid_settings_raise_value_error(kind, values):
    with pytest.raises(ValueError):
        kind(**values)


@pytest.mark.parametrize(
    ("policy", "on_hand"),
    [
        (StockPolicy(lead_time_days=1), 0.0),
        (StockPolicy(lead_time_days=1, service_level=0.6, stockout_rate=9.0), 7.5),
        (StockPolicy(lead_time_days=3), 1.0),
    ],
)
def test_optimised_deliveries_match_brute_force_minimum_cost(spark, policy, on_hand):
    forecasts, rmse = [2.3, 0.0, 4.1, 1.0], 1.2

    def compute_daily_cost(day_index, supply):
        demand = NormalDist(
            sum(forecasts[: day_index + 1]), rmse * math.sqrt(day_index + 1)
        )
        can_deliver = day_index + 1 >= policy.lead_time_days
        if (
            demand.cdf(supply) < policy.service_level
            if can_deliver
            else supply > on_hand
        ):
            return math.inf
        margin = supply - demand.mean
        shortage = demand.variance * demand.pdf(supply) - margin * (
            1 - demand.cdf(supply)
        )
        return (
            policy.holding_rate * (margin + shortage) + policy.stockout_rate * shortage
        )

    min_cost = min(
        sum(
            compute_daily_cost(day_index, on_hand + units)
            for day_index, units in enumerate(cumulative_units)
        )
        for cumulative_units in combinations_with_replacement(range(16), len(forecasts))
    )
    plan_rows = [(1, 1, day(n), forecast, rmse) for n, forecast in enumerate(forecasts)]
    plan = with_policy(
        table(spark, f"{DAYS_SCHEMA}, predicted_sales double, rmse double", plan_rows),
        policy,
    )
    count_rows = [(1, 1, day(0), on_hand), (1, 1, day(2), 50.0)]
    counts = table(spark, f"{DAYS_SCHEMA}, on_hand double", count_rows)
    deliveries = optimise_deliveries(plan, counts, today=F.lit(day(-1))).collect()
    assert sum(row.total_expected_cost for row in deliveries) == pytest.approx(
        min_cost, abs=1e-4
    )


def test_optimal_deliveries_are_integers_balance_stock_and_meet_service_level(
    spark, awkward_dir
):
    plan = multi_day_cost_optimum(spark, awkward_dir).toPandas().sort_values("date")
    assert len(plan) > 0 and not plan.drop(columns="order_date").isna().any(axis=None)
    assert (plan.delivery >= 0).all() and (plan.delivery % 1 == 0).all()
    assert (plan.order_date.notna() == (plan.delivery > 0)).all()
    assert (plan.covered_chance >= plan.service_level - 1e-6)[plan.in_reach].all()
    assert plan.order_date.dropna().min() >= day(N_DAYS - 1)
    assert plan.expected_stockout_cost[~plan.in_reach].max() > 1
    consumed = plan.opening_stock + plan.delivery - plan.closing_stock
    assert list(consumed) == pytest.approx(
        list(plan.predicted_sales.clip(lower=0)), abs=1e-5
    )
    prev_closing_stock = plan.groupby(["store", "item"]).closing_stock.shift().dropna()
    assert list(plan.opening_stock[prev_closing_stock.index]) == pytest.approx(
        list(prev_closing_stock)
    )


def compute_transfers(spark, stores):
    """Return the transfers between `stores`, given as one (item, on_hand, reorder_point) tuple each."""
    rows = [
        (n, *store, float(max(math.ceil(store[2] - store[1]), 0)))
        for n, store in enumerate(stores)
    ]
    schema = "store bigint, item bigint, on_hand double, reorder_point double, order_units double"
    return to_sorted_tuples(match_transfers(table(spark, schema, rows)))


def test_largest_surplus_fills_largest_order_first(spark):
    stores = [
        (1, 15.5, 10.0),
        (1, 13.0, 10.0),
        (1, 4.0, 10.0),
        (1, 6.0, 10.0),
        (2, 0.0, 9.0),
    ]
    assert compute_transfers(spark, stores) == [
        (1, 0, 2, 5),
        (1, 1, 2, 1),
        (1, 1, 3, 2),
    ]


def test_transfers_do_not_exceed_surplus_or_order_quantity(spark):
    rng = random.Random(1)
    stores = [(rng.randrange(4), float(rng.randint(0, 20)), 10.0) for _ in range(80)]
    sent = Counter()
    received = Counter()
    units_by_item = Counter()
    for item, from_store, to_store, units in compute_transfers(spark, stores):
        sent[from_store] += units
        received[to_store] += units
        units_by_item[item] += units
    assert all(units <= stores[store][1] - 10 for store, units in sent.items())
    assert all(units <= 10 - stores[store][1] for store, units in received.items())
    for item in range(4):
        gaps = [on_hand - 10 for store_item, on_hand, _ in stores if store_item == item]
        assert units_by_item[item] == min(
            sum(max(sign * gap, 0) for gap in gaps) for sign in (1, -1)
        )


def test_classifies_each_demand_pattern(spark):
    cases = {
        "smooth": [4.0, 5.0, 6.0, 5.0],
        "erratic": [1.0, 1.0, 1.0, 20.0],
        "intermittent": [0.0, 5.0, 0.0, 5.0],
        "lumpy": [0.0, 1.0, 0.0, 20.0],
        "dormant": [0.0, -1.0, 0.0, 0.0],
    }
    rows = [
        row
        for item, sales in enumerate(cases.values())
        for row in series(1, item, sales)
    ]
    patterns = classify_demand(make_history_df(spark, rows))
    assert to_sorted_tuples(patterns, "item", "pattern") == list(enumerate(cases))


def test_intermittent_forecast_matches_hand_computed_values(spark):
    fitted = fit_intermittent_demand(
        make_history_df(spark, series(1, 1, [0.0, 4.0, 0.0, 0.0, 6.0, 0.0]))
    )
    size = 0.9 * 4 + 0.1 * 6
    interval = 0.9 * 2 + 0.1 * 3
    expected = (2, size, interval, 0.95 * size / interval)
    assert to_sorted_tuples(fitted.drop("store", "item")) == [pytest.approx(expected)]
