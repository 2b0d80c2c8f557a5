"""DuckDB reference queries for the jobs in `budgeting`, computed at daily granularity."""

from shelfcast.plans.common_sql import WITH_COMMON

PLAN_COST_ROLLUP = f"""{WITH_COMMON}
SELECT ['store_month', 'store', 'month', 'all'][grouping(store, month) + 1] AS level, store, month,
    count(*) AS n_rows, sum(predicted_sales) AS predicted_sales, sum(safety_stock) AS safety_stock,
    sum(recommended_inventory) AS recommended_inventory,
    sum(total_expected_cost) AS total_expected_cost
FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM planned_days)
GROUP BY CUBE (store, month) HAVING n_rows > 0
"""

TOP_COST_ITEMS = f"""{WITH_COMMON}
SELECT store,
    row_number() OVER (
        PARTITION BY store ORDER BY sum(total_expected_cost) DESC NULLS LAST, item
    )::INT AS cost_rank,
    item, count(*) AS n_days, sum(total_expected_cost) AS total_cost,
    0.5 * sum(safety_stock) AS safety_cost
FROM planned_days GROUP BY store, item QUALIFY cost_rank <= 10
"""

SERVICE_LEVEL_SCENARIOS = f"""{WITH_COMMON},
scenario_days AS (
    SELECT *, unnest([3, 7, 14]) AS lead_time_days
    FROM (SELECT store, predicted_sales, rmse, unnest([80, 90, 95, 99]) AS service_percent
        FROM planned_days)
)
SELECT service_percent, lead_time_days, store, count(*) AS n_rows, z,
    sum(z * rmse * sqrt(lead_time_days)) AS safety_stock,
    sum(ceil(predicted_sales + z * rmse * sqrt(lead_time_days))) AS inventory,
    0.5 * inventory AS holding_cost
FROM scenario_days JOIN normal_quantiles ON chance = service_percent / 100
GROUP BY service_percent, lead_time_days, store, z
"""

BUDGET_SAFETY_FACTOR = f"""{WITH_COMMON},
costs AS (
    SELECT store, factor, 0.5 * sum(ceil(predicted_sales + factor * rmse * sqrt(7))) AS cost
    FROM (SELECT store, predicted_sales, rmse, unnest(range(166)) / 100 AS factor FROM planned_days)
    GROUP BY ALL
)
SELECT store, budget, max(factor) FILTER (cost <= budget) AS z,
    arg_max(cost, factor) FILTER (cost <= budget) AS holding_cost
FROM costs JOIN (SELECT store, 0.75 * cost AS budget FROM costs WHERE factor = 1.65) USING (store)
GROUP BY ALL
"""

PLAN_VS_ACTUALS = f"""{WITH_COMMON}
SELECT store, item, count(*) AS n_days, count(*) FILTER (sales > recommended_inventory) AS n_short,
    1 - n_short / n_days AS service_level, sum(sales) AS actual_sales,
    sum(if(sales <= recommended_inventory, 0, sales - recommended_inventory)) AS short_units,
    sum(total_expected_cost) AS planned_cost, planned_cost + 2 * short_units AS realised_cost
FROM planned_days JOIN kept_reports USING (store, item, date) GROUP BY store, item
"""
