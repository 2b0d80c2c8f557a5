"""DuckDB reference queries for the jobs in `features`."""

from shelfcast.plans.common_sql import CALENDAR_PARTS, WITH_COMMON

HISTORY_LAG_FEATURES = f"""{WITH_COMMON}
SELECT row_seq, date, store, item, sales, {CALENDAR_PARTS}, lag_1, lag_7, lag_30
FROM history LEFT JOIN (SELECT row_seq, lag_1, lag_7, lag_30 FROM series_rows) USING (row_seq)
"""

TRAINING_MATRIX = f"""{WITH_COMMON}
SELECT row_seq, row_pos, if(validates, 'validation', 'train') AS split, date, store, item,
    {CALENDAR_PARTS}, lag_1, lag_7, lag_30, sales
FROM examples
"""

GLOBAL_SALES_MEDIAN = f"""{WITH_COMMON}
SELECT count(sales) AS n_values, median(sales) AS median_sales FROM history
"""

SERIES_SALES_ARRAYS = f"""{WITH_COMMON}
SELECT store, item, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
    list(sales ORDER BY age DESC) AS sales_values
FROM series_rows GROUP BY ALL
"""

SERIES_TAIL_LAGS = f"{WITH_COMMON} SELECT * FROM tails"

REQUEST_FEATURES = f"""{WITH_COMMON}
SELECT row_seq, row_pos, id, date, store, item, {CALENDAR_PARTS}, lag_1, lag_7, lag_30, n_filled
FROM request_lags
"""

REQUEST_LAGS_AS_OF = f"""{WITH_COMMON},
numbered AS (
    SELECT store, item, date, sales,
        row_number() OVER (PARTITION BY store, item ORDER BY age DESC) AS n
    FROM series_rows WHERE date IS NOT NULL
),
seen AS (
    SELECT r.*, coalesce(n, 0) AS n_seen
    FROM requests r
    ASOF LEFT JOIN (SELECT store, item, date, max(n) AS n FROM numbered GROUP BY ALL) h
        ON h.store = r.store AND h.item = r.item AND h.date < r.date
)
SELECT row_seq, id, store, item, date, n_seen, lag_1, lag_7, lag_30 FROM seen
LEFT JOIN (SELECT store, item, n AS n_seen, sales AS lag_1 FROM numbered)
    USING (store, item, n_seen)
LEFT JOIN (SELECT store, item, n + 6 AS n_seen, sales AS lag_7 FROM numbered)
    USING (store, item, n_seen)
LEFT JOIN (SELECT store, item, n + 29 AS n_seen, sales AS lag_30 FROM numbered)
    USING (store, item, n_seen)
"""

CALENDAR_DAY_LAGS = f"""{WITH_COMMON}
SELECT * FROM kept_days
LEFT JOIN (SELECT store, item, date + 1 AS date, sales AS lag_1 FROM kept_days)
    USING (store, item, date)
LEFT JOIN (SELECT store, item, date + 7 AS date, sales AS lag_7 FROM kept_days)
    USING (store, item, date)
LEFT JOIN (SELECT store, item, date + 30 AS date, sales AS lag_30 FROM kept_days)
    USING (store, item, date)
"""

DAILY_GAP_FILL = f"""{WITH_COMMON},
calendar AS (
    SELECT store, item, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM kept_days GROUP BY store, item
)
SELECT c.*, d.sales, c.date = d.date AS observed, (c.date - d.date)::INT AS gap_days
FROM calendar c ASOF JOIN kept_days d ON c.store = d.store AND c.item = d.item AND c.date >= d.date
"""

SORTED_HISTORY_EXPORT = f"""{WITH_COMMON}
SELECT
    row_number() OVER (ORDER BY store NULLS LAST, item NULLS LAST, date NULLS LAST, row_seq) - 1
        AS row_pos,
    row_number() OVER (ORDER BY row_seq) - 1 AS file_pos, row_seq, store, item, date, sales
FROM history
"""
