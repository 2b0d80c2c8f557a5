"""DuckDB SQL reference queries for the jobs in `refresh`, written as full rebuilds."""

from shelfcast.plans.common_sql import WITH_COMMON

HISTORY_UPSERT = f"""{WITH_COMMON}
SELECT *, CASE WHEN report_id IS NULL THEN 'kept' WHEN previous_sales IS NULL THEN 'inserted'
    WHEN sales = previous_sales THEN 'confirmed' ELSE 'updated' END AS change
FROM merged_days
"""

_OLD_AND_NEW_STATES_CTE = """
states AS (
    SELECT 'old' AS state, * FROM kept_days
    UNION ALL SELECT 'new', store, item, date, sales FROM merged_days
)"""

LAG_FEATURE_REFRESH = f"""{WITH_COMMON}, {_OLD_AND_NEW_STATES_CTE},
state_lags AS (
    SELECT *, lag(sales, 1) OVER w AS lag_1, lag(sales, 7) OVER w AS lag_7,
        lag(sales, 30) OVER w AS lag_30
    FROM states WINDOW w AS (PARTITION BY state, store, item ORDER BY date)
),
changed AS (
    SELECT * EXCLUDE state FROM state_lags WHERE state = 'new'
    EXCEPT SELECT * EXCLUDE state FROM state_lags WHERE state = 'old'
)
SELECT c.*, if(d.sales IS NULL, 'inserted', 'updated') AS change
FROM changed c LEFT JOIN kept_days d USING (store, item, date)
"""

FORECAST_REFRESH = f"""{WITH_COMMON}, {_OLD_AND_NEW_STATES_CTE},
ends AS (SELECT state, store, item, list(sales ORDER BY date DESC) AS s FROM states GROUP BY ALL),
state_forecasts AS (
    SELECT row_seq, id, store, item, date, state,
        (coalesce(s[1], m) + coalesce(s[7], m) + coalesce(s[30], m)) / 3 AS forecast
    FROM (SELECT *, unnest(['old', 'new']) AS state FROM requests)
    LEFT JOIN ends USING (state, store, item)
    LEFT JOIN (SELECT state, median(sales) AS m FROM states GROUP BY state) USING (state)
)
SELECT row_seq, id, store, item, date, max(forecast) FILTER (state = 'old') AS old_forecast,
    max(forecast) FILTER (state = 'new') AS new_forecast
FROM state_forecasts GROUP BY ALL
HAVING abs(old_forecast - new_forecast) > 1e-9 OR old_forecast IS NULL AND new_forecast IS NOT NULL
"""
