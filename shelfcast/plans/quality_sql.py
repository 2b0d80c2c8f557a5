"""DuckDB SQL reference queries for the jobs in `quality`."""

from shelfcast.plans.common_sql import WITH_COMMON

INPUT_QUALITY_REPORT = f"""{WITH_COMMON},
history_checks AS (
    SELECT store IS NULL OR item IS NULL AS null_key, date IS NULL AS null_date,
        NOT null_key AND NOT null_date
            AND row_seq > min(row_seq) OVER (PARTITION BY store, item, date) AS repeated_day,
        sales IS NULL AS null_sales, sales < 0 AS negative_sales,
        NOT null_key
            AND date < max(date) OVER (PARTITION BY store, item ORDER BY row_seq) AS late_row
    FROM history
),
request_checks AS (
    SELECT store IS NULL OR item IS NULL AS null_key, date IS NULL AS null_date,
        NOT null_key AND NOT null_date
            AND row_seq > min(row_seq) OVER (PARTITION BY store, item, date) AS repeated_day,
        NOT null_key AND n_rows IS NULL AS unknown_series, date <= last_date AS inside_history,
        id IS NULL AS null_id,
        NOT null_id AND row_seq > min(row_seq) OVER (PARTITION BY id) AS repeated_id
    FROM requests LEFT JOIN (
        SELECT store, item, count(*) AS n_rows, max(date) AS last_date FROM history GROUP BY ALL
    ) USING (store, item)
),
template_checks AS (
    SELECT id IS NULL AS null_id,
        NOT null_id AND row_seq > min(row_seq) OVER (PARTITION BY id) AS repeated_id
    FROM template_lines
),
counts AS (
    SELECT 'sales_history' AS table_name, count(nullif(COLUMNS(*), false)) FROM history_checks
    UNION ALL BY NAME
    SELECT 'forecast_requests' AS table_name, count(nullif(COLUMNS(*), false)) FROM request_checks
    UNION ALL BY NAME
    SELECT 'submission_template' AS table_name, count(nullif(COLUMNS(*), false))
    FROM template_checks
)
SELECT * FROM counts UNPIVOT (n_rows FOR check_name IN (COLUMNS(* EXCLUDE table_name)))
"""

TEMPLATE_ALIGNMENT_CHECK = f"""{WITH_COMMON},
first_uses AS (SELECT id, min(row_pos) AS found_pos FROM requests GROUP BY id)
SELECT row_pos, r.id AS request_id, t.id AS template_id,
    CASE WHEN r.row_seq IS NULL THEN 'no_request' WHEN t.row_seq IS NULL THEN 'no_template'
        WHEN r.id IS NULL OR t.id IS NULL THEN 'null_id'
        WHEN found_pos IS NOT NULL THEN 'moved' ELSE 'unknown_id' END AS problem,
    found_pos
FROM requests r FULL JOIN template_lines t USING (row_pos) LEFT JOIN first_uses f ON f.id = t.id
WHERE (r.id = t.id) IS NOT TRUE
"""

RUN_STAGE_COUNTS = f"""{WITH_COMMON}
SELECT 'history' AS stage, count(*) AS n_rows FROM history
UNION ALL SELECT 'requests', count(*) FROM requests
UNION ALL SELECT 'template', count(*) FROM template_lines
UNION ALL SELECT 'lagged', count(*) FROM lagged
UNION ALL SELECT 'set_aside', count(*) FROM lagged WHERE date IS NULL OR sales IS NULL
UNION ALL SELECT 'train', count(*) FROM examples WHERE NOT validates
UNION ALL SELECT 'validation', count(*) FROM examples WHERE validates
UNION ALL SELECT 'validated_series', count(*) FROM series_errors
"""
