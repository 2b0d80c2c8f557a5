"""DuckDB SQL reference queries for the exact (non-approximate) jobs in `profiling`."""

from shelfcast.plans.common_sql import WITH_COMMON

SERIES_PROFILE = f"""{WITH_COMMON}
SELECT store, item, min(date) AS first_date, max(date) AS last_date, count(*) AS n_days,
    last_date - first_date + 1 - n_days AS missing_days, coalesce(max(gap), 0) AS longest_gap,
    count(*) FILTER (sales = 0) AS zero_days, sum(sales) AS total_sales, avg(sales) AS mean_sales,
    stddev_pop(sales) AS sd_sales, median(sales) AS median_sales
FROM (
    SELECT *, date - lag(date) OVER (PARTITION BY store, item ORDER BY date) - 1 AS gap
    FROM kept_days)
GROUP BY store, item
"""

DEMAND_PATTERNS = f"""{WITH_COMMON}
SELECT store, item, count(*) AS n_days, count(*) FILTER (sales > 0) AS selling_days,
    n_days / nullif(selling_days, 0) AS mean_interval,
    var_pop(sales) FILTER (sales > 0) / (avg(sales) FILTER (sales > 0)) ** 2 AS size_variation,
    CASE WHEN selling_days = 0 THEN 'dormant'
        WHEN size_variation > 0.49 + 1e-9 THEN if(mean_interval > 1.32, 'lumpy', 'erratic')
        ELSE if(mean_interval > 1.32, 'intermittent', 'smooth') END AS pattern
FROM kept_days GROUP BY store, item
"""

MONTHLY_SALES_ROLLUP = f"""{WITH_COMMON},
totals AS (
    SELECT CASE WHEN store IS NOT NULL THEN 'store' WHEN item IS NOT NULL THEN 'item'
        ELSE 'chain' END AS level, store, item, month, count(*) AS n_rows, sum(sales) AS total_sales
    FROM (SELECT *, date_trunc('month', date)::DATE AS month FROM kept_days)
    GROUP BY GROUPING SETS ((store, month), (item, month), (month))
)
SELECT t.*, p.total_sales AS previous_year_sales
FROM totals t LEFT JOIN totals p ON p.store IS NOT DISTINCT FROM t.store
    AND p.item IS NOT DISTINCT FROM t.item AND p.month = t.month - INTERVAL 1 YEAR
"""

SEASONAL_INDICES = f"""{WITH_COMMON},
slotted AS (
    SELECT item, 'weekday' AS season, (isodow(date) - 1)::INT AS slot, sales FROM kept_days
    UNION ALL SELECT item, 'month', month(date)::INT, sales FROM kept_days
)
SELECT item, season, slot, count(*) AS n_rows, avg(sales) AS mean_sales,
    mean_sales / nullif(overall, 0) AS seasonal_index
FROM slotted JOIN (SELECT item, avg(sales) AS overall FROM kept_days GROUP BY item) USING (item)
GROUP BY item, season, slot, overall
"""

LAG_AUTOCORRELATION = f"""{WITH_COMMON},
shifted AS (
    SELECT store, item, date + lag_days AS date, lag_days, sales AS earlier
    FROM (SELECT *, unnest(range(1, 31))::INT AS lag_days FROM kept_days)
)
SELECT store, item, lag_days, count(*) AS n_pairs,
    CASE WHEN n_pairs < 3 OR min(sales) = max(sales) OR min(earlier) = max(earlier) THEN NULL
        WHEN abs(corr(sales, earlier)) <= 1e-9 THEN 0 ELSE corr(sales, earlier) END AS correlation
FROM kept_days JOIN shifted USING (store, item, date) GROUP BY store, item, lag_days
"""

SALES_OUTLIERS = f"""{WITH_COMMON},
centred AS (SELECT *, median(sales) OVER (PARTITION BY store, item) AS median_sales FROM kept_days)
SELECT *, median(abs(sales - median_sales)) OVER (PARTITION BY store, item) AS deviation,
    (sales - median_sales) / nullif(deviation, 0) AS score
FROM centred QUALIFY deviation > 0 AND abs(sales - median_sales) > 6 * deviation
"""
