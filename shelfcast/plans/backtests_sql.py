"""DuckDB reference queries for the exact (non-approximate) jobs in `backtests`."""

from shelfcast.plans.common_sql import WITH_COMMON

TIME_HOLDOUT_ERRORS = f"""{WITH_COMMON}
SELECT store, item, count(*) FILTER (NOT is_recent) AS n_earlier,
    count(*) FILTER (is_recent) AS n_rows, sqrt(avg(error * error) FILTER (is_recent)) AS rmse,
    avg(abs(error)) FILTER (is_recent) AS mae
FROM examples GROUP BY ALL HAVING n_rows > 0
"""

HORIZON_ERROR_BACKTEST = f"""{WITH_COMMON},
origins AS (SELECT max(date) - unnest([90, 180, 270]) AS origin FROM kept_days),
known AS (
    SELECT origin, store, item, list(sales ORDER BY date DESC) AS s
    FROM kept_days JOIN origins ON date <= origin GROUP BY ALL HAVING count(*) >= 30
),
compared AS (
    SELECT origin, (date - origin)::INT AS horizon_days, sales - forecast AS error
    FROM (SELECT * EXCLUDE s, (s[1] + s[7] + s[30]) / 3 AS forecast FROM known)
    JOIN kept_days USING (store, item) WHERE date - origin BETWEEN 1 AND 90
)
SELECT origin, horizon_days, count(*) AS n_series, sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae
FROM compared GROUP BY ALL
"""

LEAD_TIME_SAFETY_STOCK = f"""{WITH_COMMON},
origins AS (
    SELECT store, item, origin, sum(sales) FILTER (shift <= 0) / 3 AS forecast,
        sum(sales) FILTER (shift = 1) AS next_day, sum(sales) FILTER (shift > 0) AS next_week
    FROM (
        SELECT *, origin + shift AS date FROM (
            SELECT store, item, date AS origin, unnest([-29, -6, 0, 1, 2, 3, 4, 5, 6, 7]) AS shift
            FROM kept_days)
    ) JOIN kept_days USING (store, item, date)
    GROUP BY ALL HAVING count(*) = 10
)
SELECT store, item, count(*) AS n_origins, sqrt(avg((next_day - forecast) ** 2)) AS daily_rmse,
    sqrt(avg((next_week - 7 * forecast) ** 2)) AS lead_rmse,
    1.65 * daily_rmse * sqrt(7) AS rule_safety_stock, 1.65 * lead_rmse AS measured_safety_stock
FROM origins GROUP BY store, item
"""

SAFETY_FACTOR_CALIBRATION = f"""{WITH_COMMON},
scales AS (
    SELECT store, item, sqrt(avg(error * error)) AS scale
    FROM examples WHERE NOT is_recent GROUP BY ALL HAVING scale >= 1e-9
),
scores AS (
    SELECT store, error / scale AS score,
        cume_dist() OVER (PARTITION BY store ORDER BY score) AS share
    FROM examples JOIN scales USING (store, item) WHERE is_recent
)
SELECT store, count(*) AS n_scores, avg((score <= 1.65)::INT) AS covered_share,
    min(score) FILTER (share >= 0.95) AS calibrated_z
FROM scores GROUP BY store
"""
