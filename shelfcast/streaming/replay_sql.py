"""DuckDB reference queries that compute each replay's expected final table from the full feeds."""

from shelfcast.plans.common_sql import WITH_COMMON
from shelfcast.plans.loading_sql import WITH_UPLOADS

STREAM_HISTORY_UPSERT = (
    f"{WITH_COMMON} SELECT * EXCLUDE previous_sales FROM merged_days"
)

STREAM_SERIES_FORECASTS = f"""{WITH_COMMON}
SELECT store, item, last_date, s[1] AS lag_1, s[7] AS lag_7, s[30] AS lag_30,
    (lag_1 + lag_7 + lag_30) / 3 AS forecast
FROM (
    SELECT store, item, max(date) AS last_date, list(sales ORDER BY date DESC) AS s
    FROM merged_days GROUP BY ALL)
"""

STREAM_STORE_DAILY_SALES = f"""{WITH_COMMON}
SELECT store, date, count(*) AS n_items, sum(sales) AS total_sales FROM kept_reports GROUP BY ALL
"""

STREAM_FORECAST_ERRORS = f"""{WITH_COMMON}
SELECT store, date_trunc('week', date)::DATE AS week_start, count(*) AS n_rows,
    sqrt(avg((sales - predicted_sales) ** 2)) AS rmse, avg(abs(sales - predicted_sales)) AS mae,
    count(*) FILTER (sales > recommended_inventory) AS n_short
FROM kept_reports JOIN planned_days USING (store, item, date)
WHERE predicted_sales IS NOT NULL GROUP BY ALL
"""

STREAM_SHORTAGE_ALERTS = f"""{WITH_COMMON}
SELECT store, item, date, sales, on_hand, sales - on_hand AS short_units,
    2 * short_units AS stockout_cost
FROM kept_reports JOIN kept_counts USING (store, item, date) WHERE sales > on_hand
"""

STREAM_REPORT_DELAYS = """
WITH delays AS (
    SELECT DISTINCT report_id, timezone('UTC', reported_at) AS issued,
        CASE WHEN store IS NOT NULL AND item IS NOT NULL AND NOT isnan(sales)
            THEN issued::DATE - date END AS delay
    FROM sales_reports
)
SELECT date_trunc('hour', issued) AS hour_start, count(*) AS n_reports,
    count(*) - count(delay) AS n_unusable, count(*) FILTER (delay > 1) AS n_late,
    max(delay)::INT AS max_delay_days
FROM delays GROUP BY ALL
"""

STREAM_CSV_INTAKE = f"""{WITH_UPLOADS}
SELECT upload_id, count(line_no) FILTER (problem IS NULL) AS n_accepted,
    count(*) FILTER (problem = 'header') AS n_header,
    count(*) FILTER (problem = 'shape') AS n_shape,
    count(*) FILTER (problem = 'value') AS n_value, min(date) AS first_date, max(date) AS last_date,
    sum(sales) AS total_sales
FROM files LEFT JOIN judged_lines USING (upload_id, kind) WHERE kind = 'history' GROUP BY upload_id
"""
