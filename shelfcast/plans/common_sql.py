"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

WITH_COMMON = """
WITH RECURSIVE
history AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(sales) THEN sales END AS sales) FROM sales_history
),
history_end AS (SELECT max(date) FROM history),
sales_median AS (SELECT median(sales) FROM history),
requests AS (SELECT *, row_number() OVER (ORDER BY row_seq) - 1 AS row_pos FROM forecast_requests),
template_lines AS (
    SELECT *, row_number() OVER (ORDER BY row_seq) - 1 AS row_pos FROM submission_template
),

series_rows AS (
    SELECT *, lag(sales, 1) OVER w AS lag_1, lag(sales, 7) OVER w AS lag_7,
        lag(sales, 30) OVER w AS lag_30,
        count(*) OVER (PARTITION BY store, item) - row_number() OVER w + 1 AS age
    FROM history WHERE store IS NOT NULL AND item IS NOT NULL
    WINDOW w AS (PARTITION BY store, item ORDER BY date NULLS LAST, row_seq)
),
lagged AS (SELECT * FROM series_rows WHERE lag_1 + lag_7 + lag_30 IS NOT NULL),
examples AS (
    SELECT *, sales - (lag_1 + lag_7 + lag_30) / 3 AS error,
        row_number() OVER (ORDER BY store, item, date, row_seq) - 1 AS row_pos,
        row_pos >= 9 * count(*) OVER () // 10 AS validates,
        date > (FROM history_end) - 90 AS is_recent
    FROM lagged WHERE date IS NOT NULL AND sales IS NOT NULL
),
tails AS (
    SELECT store, item, count(*) AS n_rows, max(sales) FILTER (age = 1) AS lag_1,
        max(sales) FILTER (age = 7) AS lag_7, max(sales) FILTER (age = 30) AS lag_30
    FROM series_rows GROUP BY ALL
),
request_lags AS (
    SELECT r.*, coalesce(t.lag_1, (FROM sales_median)) AS lag_1,
        coalesce(t.lag_7, (FROM sales_median)) AS lag_7,
        coalesce(t.lag_30, (FROM sales_median)) AS lag_30,
        (t.lag_1 IS NULL)::INT + (t.lag_7 IS NULL)::INT + (t.lag_30 IS NULL)::INT AS n_filled
    FROM requests r LEFT JOIN tails t USING (store, item)
),

series_errors AS (
    SELECT store, item, count(*) AS n_rows, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae
    FROM examples WHERE validates GROUP BY ALL
),
forecasts AS (
    SELECT r.*, (lag_1 + lag_7 + lag_30) / 3 AS predicted_sales, e.rmse IS NOT NULL AS own_errors,
        coalesce(e.rmse, (SELECT median(rmse) FROM series_errors)) AS rmse,
        coalesce(e.mae, (SELECT median(mae) FROM series_errors)) AS mae
    FROM request_lags r LEFT JOIN series_errors e USING (store, item)
),
baseline_plan AS (
    SELECT *, 1.65 * rmse * sqrt(7) AS safety_stock,
        ceil(predicted_sales + safety_stock) AS recommended_inventory,
        0.5 * recommended_inventory AS expected_holding_cost,
        2 * CASE WHEN predicted_sales <= recommended_inventory THEN 0
            ELSE predicted_sales - recommended_inventory END AS expected_stockout_cost,
        expected_holding_cost + expected_stockout_cost AS total_expected_cost
    FROM forecasts
),
planned_days AS (
    SELECT DISTINCT * EXCLUDE (row_seq, row_pos, id) FROM baseline_plan
    WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL
),

kept_days AS (
    SELECT store, item, date, sales FROM history
    WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL AND sales IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, item, date ORDER BY row_seq DESC) = 1
),
kept_reports AS (
    SELECT store, item, date, sales, report_id FROM sales_reports
    WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL AND NOT isnan(sales)
    QUALIFY row_number() OVER (
        PARTITION BY store, item, date ORDER BY reported_at DESC, report_id DESC) = 1
),
kept_counts AS (
    SELECT store, item, date, greatest(c.on_hand, 0) AS on_hand FROM stock_counts c
    WHERE store IS NOT NULL AND item IS NOT NULL AND date IS NOT NULL AND NOT isnan(c.on_hand)
    QUALIFY row_number() OVER (PARTITION BY store, item, date ORDER BY count_id DESC) = 1
),
merged_days AS (
    SELECT store, item, date, coalesce(r.sales, d.sales) AS sales, d.sales AS previous_sales,
        report_id
    FROM kept_days d FULL JOIN kept_reports r USING (store, item, date)
),
own_policies AS (
    SELECT item,
        CASE WHEN service_level > 0 AND service_level < 1 AND NOT isnan(service_level)
            THEN service_level END AS own_level,
        CASE WHEN lead_time_days > 0 THEN lead_time_days END AS own_lead_time,
        CASE WHEN holding_rate > 0 AND NOT isnan(holding_rate) THEN holding_rate END AS own_holding,
        CASE WHEN stockout_rate > 0 AND NOT isnan(stockout_rate) THEN stockout_rate END
            AS own_stockout
    FROM item_policies
),

-- Normal quantiles, by Newton's method on the power series of the distribution function.
newton(chance, step, z) AS (
    SELECT chance, 0, 0::DOUBLE FROM (
        SELECT own_level AS chance FROM own_policies WHERE own_level IS NOT NULL
        UNION SELECT unnest([80, 90, 95, 99]) / 100)
    UNION ALL
    SELECT chance, step + 1, z + (chance - 0.5) * sqrt(2 * pi()) * exp(z * z / 2) - z * list_reduce(
        [1::DOUBLE] || range(201, 1, -2)::DOUBLE[], lambda rest, k: 1 + rest * z * z / k)
    FROM newton WHERE step < 30
),
normal_quantiles AS (SELECT chance, z FROM newton WHERE step = 30)
"""

CALENDAR_PARTS = """
    year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    (isodow(date) - 1)::INT AS weekday"""
