"""DuckDB reference queries for the jobs in `baseline`."""

from shelfcast.plans.common_sql import WITH_COMMON

BASELINE_SERIES_ERRORS = f"{WITH_COMMON} SELECT * FROM series_errors"

BASELINE_HOLDOUT_ERRORS = f"""{WITH_COMMON}
SELECT count(*) AS n_rows, count(DISTINCT (store, item)) AS n_series,
    sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
    (SELECT median(rmse) FROM series_errors) AS fallback_rmse,
    (SELECT median(mae) FROM series_errors) AS fallback_mae
FROM examples WHERE validates
"""

REQUEST_SAFETY_STOCK = f"""{WITH_COMMON}
SELECT row_seq, id, store, item, own_errors, rmse, mae, safety_stock FROM baseline_plan
"""

BASELINE_INVENTORY_PLAN = f"""{WITH_COMMON}
SELECT row_seq, id, store, item, date, predicted_sales, safety_stock, recommended_inventory,
    expected_holding_cost, expected_stockout_cost, total_expected_cost
FROM baseline_plan
"""

BASELINE_SUBMISSIONS = f"""{WITH_COMMON}
SELECT 'submission' AS output, row_pos, t.id, predicted_sales AS label
FROM template_lines t LEFT JOIN baseline_plan USING (row_pos)
UNION ALL
SELECT 'submission_optimized', row_pos, id, recommended_inventory
FROM baseline_plan WHERE row_pos < 40000
"""
