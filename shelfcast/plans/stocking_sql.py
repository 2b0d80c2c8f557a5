"""DuckDB SQL reference queries for the jobs in `stocking`, using brute-force enumeration."""

from shelfcast.plans.common_sql import WITH_COMMON

ITEM_POLICY_PLAN = f"""{WITH_COMMON}
SELECT row_seq, store, item, coalesce(own_level, 0.95) AS service_level,
    coalesce(own_lead_time, 7) AS lead_time_days, coalesce(own_holding, 0.5) AS holding_rate,
    coalesce(own_stockout, 2) AS stockout_rate, predicted_sales,
    coalesce(z, 1.65) * rmse * sqrt(lead_time_days) AS safety_stock,
    ceil(predicted_sales + safety_stock) AS recommended_inventory,
    holding_rate * recommended_inventory
        + stockout_rate * greatest(predicted_sales - recommended_inventory, 0)
        AS total_expected_cost
FROM forecasts LEFT JOIN own_policies USING (item) LEFT JOIN normal_quantiles ON chance = own_level
"""

RISK_STOCKOUT_COST = f"""{WITH_COMMON},
demands AS (
    SELECT store, item, round(predicted_sales + error, 6) - recommended_inventory AS above
    FROM (SELECT DISTINCT store, item, predicted_sales, recommended_inventory FROM baseline_plan)
    JOIN examples USING (store, item) WHERE is_recent
),
risks AS (
    SELECT store, item, count(*) AS n, avg((above > 0)::INT) AS stockout_chance,
        2 * avg(greatest(above, 0)) AS risk_cost
    FROM demands GROUP BY ALL
)
SELECT row_seq, store, item, predicted_sales, recommended_inventory, coalesce(n, 0) AS n_errors,
    stockout_chance, risk_cost AS expected_stockout_cost,
    risk_cost + 0.5 * recommended_inventory AS total_expected_cost
FROM baseline_plan LEFT JOIN risks USING (store, item)
"""

COST_MINIMISING_STOCK = f"""{WITH_COMMON},
demands AS (
    SELECT store, item,
        (coalesce(t.lag_1, (FROM sales_median)) + coalesce(t.lag_7, (FROM sales_median))
            + coalesce(t.lag_30, (FROM sales_median))) / 3 AS forecast,
        error
    FROM tails t JOIN examples USING (store, item) WHERE is_recent
),
stocks AS (
    SELECT store, item, unnest(range(greatest(max(forecast + error), 0)::BIGINT + 2)) AS stock
    FROM demands GROUP BY store, item
),
allowed AS (
    SELECT store, item, count(*) AS n_errors, forecast, stock,
        coalesce(own_holding, 0.5) * stock + coalesce(own_stockout, 2)
            * avg(greatest(round(forecast + error, 6) - stock, 0)) AS expected_cost,
        count(*) FILTER (round(forecast + error, 6) <= stock) / count(*) AS covered_share
    FROM demands JOIN stocks USING (store, item) LEFT JOIN own_policies USING (item)
    GROUP BY store, item, forecast, stock, own_level, own_holding, own_stockout
    HAVING covered_share >= coalesce(own_level, 0.95)
    QUALIFY expected_cost <= min(expected_cost) OVER (PARTITION BY store, item) + 1e-9
)
SELECT * FROM allowed QUALIFY stock = min(stock) OVER (PARTITION BY store, item)
"""
