"""DuckDB SQL reference queries for the per-series jobs in `rivals`."""

from shelfcast.plans.common_sql import WITH_COMMON

RECURSIVE_BASELINE_FORECAST = f"""{WITH_COMMON},
walk(store, item, step, newest_first) AS (
    SELECT store, item, 0, list(coalesce(sales, (FROM sales_median)) ORDER BY age)
    FROM (SELECT store, item, unnest(range(1, 31)) AS age FROM tails)
    LEFT JOIN series_rows USING (store, item, age) GROUP BY store, item
    UNION ALL
    SELECT store, item, step + 1,
        [(newest_first[1] + newest_first[7] + newest_first[30]) / 3] || newest_first[1:29]
    FROM walk WHERE step < 90
)
SELECT store, item, step, (FROM history_end) + step AS date, newest_first[1] AS forecast
FROM walk WHERE step > 0
"""

SMOOTHING_FORECAST = f"""{WITH_COMMON},
trials AS (
    SELECT store, item, len(days) AS n_days, alpha, list_reduce(days, lambda so_far, today: [
        so_far[1] + alpha * (today[1] - so_far[1]), so_far[2] + (today[1] - so_far[1]) ** 2
    ]) AS state, sqrt(state[2] / (n_days - 1)) AS rmse
    FROM (
        SELECT store, item, list([sales, 0] ORDER BY date) AS days,
            unnest(range(1, 10)) / 10 AS alpha
        FROM kept_days GROUP BY store, item HAVING count(*) > 1)
),
best AS (SELECT * FROM trials QUALIFY rmse <= min(rmse) OVER (PARTITION BY store, item) + 1e-9)
SELECT store, item, n_days, alpha, rmse, state[1] AS forecast, 1.65 * rmse * sqrt(7) AS safety_stock
FROM best QUALIFY alpha = min(alpha) OVER (PARTITION BY store, item)
"""

INTERMITTENT_DEMAND_FORECAST = f"""{WITH_COMMON},
selling AS (
    SELECT *, n - lag(n, 1, 0) OVER (PARTITION BY store, item ORDER BY date) AS wait
    FROM (SELECT *, row_number() OVER (PARTITION BY store, item ORDER BY date) AS n FROM kept_days)
    WHERE sales > 0
),
smoothed AS (
    SELECT store, item, count(*) AS selling_days,
        list_reduce(list(sales ORDER BY n), lambda a, b: a + 0.1 * (b - a)) AS sale_size,
        list_reduce(list(wait::DOUBLE ORDER BY n), lambda a, b: a + 0.1 * (b - a)) AS sale_interval
    FROM selling GROUP BY store, item
)
SELECT *, 0.95 * sale_size / sale_interval AS forecast FROM smoothed
"""

# The normal equations, with the matrix [[a, b, c], [b, d, e], [c, e, f]] and the right-hand side
# [p, q, r], are solved by cofactors.
SERIES_LAG_REGRESSION = f"""{WITH_COMMON},
moments AS (
    SELECT store, item, count(*) AS n, n * var_pop(lag_1) + 1 AS a,
        n * covar_pop(lag_1, lag_7) AS b, n * covar_pop(lag_1, lag_30) AS c,
        n * var_pop(lag_7) + 1 AS d, n * covar_pop(lag_7, lag_30) AS e,
        n * var_pop(lag_30) + 1 AS f, n * covar_pop(lag_1, sales) AS p,
        n * covar_pop(lag_7, sales) AS q, n * covar_pop(lag_30, sales) AS r
    FROM examples GROUP BY store, item
),
weights AS (
    SELECT store, item, a * (d * f - e * e) + b * (c * e - b * f) + c * (b * e - c * d) AS det,
        (p * (d * f - e * e) + q * (c * e - b * f) + r * (b * e - c * d)) / det AS weight_1,
        (p * (c * e - b * f) + q * (a * f - c * c) + r * (b * c - a * e)) / det AS weight_7,
        (p * (b * e - c * d) + q * (b * c - a * e) + r * (a * d - b * b)) / det AS weight_30
    FROM moments
),
models AS (
    SELECT store, item, count(*) AS n_rows, avg(rest) AS intercept, weight_1, weight_7, weight_30,
        stddev_pop(rest) AS rmse
    FROM (
        SELECT *, sales - weight_1 * lag_1 - weight_7 * lag_7 - weight_30 * lag_30 AS rest
        FROM examples JOIN weights USING (store, item))
    GROUP BY ALL
)
SELECT store, item, n_rows,
    if(abs(COLUMNS('intercept|weight|rmse')) <= 1e-9, 0, COLUMNS('intercept|weight|rmse'))
FROM models
"""
