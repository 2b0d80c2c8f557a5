"""DuckDB SQL reference queries for the jobs in `loading`."""

WITH_UPLOADS = r"""
WITH
files AS (
    SELECT upload_id, kind,
        regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS texts
    FROM csv_uploads
),
split_lines AS (
    SELECT *, CASE WHEN line <> '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*')
        THEN [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
            FOR f IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^",]*),', 1)] END AS fields
    FROM (
        SELECT upload_id, kind, generate_subscripts(texts, 1) AS line_no, unnest(texts) AS line
        FROM files)
),
data_lines AS (
    SELECT * FROM split_lines
    JOIN (SELECT upload_id, fields AS names FROM split_lines WHERE line_no = 1) USING (upload_id)
    WHERE line_no > 1 AND line <> ''
),
cells AS (
    SELECT upload_id, kind, line_no, name, list_position(names, name) AS place,
        len(fields) = len(names) AS fits, trim(fields[place], ' ') AS trimmed,
        CASE WHEN trimmed NOT IN ('', 'NA', 'N/A', 'NaN', 'null', 'NULL') THEN trimmed END AS cell,
        cell IS NULL OR CASE name
            WHEN 'date' THEN regexp_full_match(cell, '\d{4}-\d\d-\d\d')
                AND coalesce(year(TRY_CAST(cell AS DATE)), 0) > 0
            WHEN 'sales' THEN regexp_full_match(cell, '-?\d+(\.\d+)?')
            ELSE regexp_full_match(cell, '\d{1,18}') END AS readable
    FROM (
        SELECT *, unnest(['date', 'store', 'item', if(kind = 'history', 'sales', 'id')]) AS name
        FROM data_lines)
),
judged_lines AS (
    SELECT upload_id, kind, line_no,
        CASE WHEN count(place) < 4 THEN 'header' WHEN bool_and(fits) IS NOT TRUE THEN 'shape'
            WHEN NOT bool_and(readable) THEN 'value' END AS problem,
        if(problem IS NULL, max(cell) FILTER (name = 'id'), NULL)::BIGINT AS id,
        if(problem IS NULL, max(cell) FILTER (name = 'date'), NULL)::DATE AS date,
        if(problem IS NULL, max(cell) FILTER (name = 'store'), NULL)::BIGINT AS store,
        if(problem IS NULL, max(cell) FILTER (name = 'item'), NULL)::BIGINT AS item,
        if(problem IS NULL, max(cell) FILTER (name = 'sales'), NULL)::DOUBLE AS sales
    FROM cells GROUP BY upload_id, kind, line_no
)
"""

LOAD_HISTORY_CSV = f"""{WITH_UPLOADS}
SELECT upload_id, line_no, date, store, item, sales, problem
FROM judged_lines WHERE kind = 'history'
"""

LOAD_REQUESTS_CSV = f"""{WITH_UPLOADS}
SELECT upload_id, line_no,
    CASE WHEN problem IS NULL
        THEN row_number() OVER (PARTITION BY problem ORDER BY upload_id, line_no) - 1
    END AS row_pos,
    id, date, store, item, problem
FROM judged_lines WHERE kind = 'requests'
"""

LOAD_TEMPLATE_CSV = f"""{WITH_UPLOADS}
SELECT upload_id, line_no,
    row_number() OVER (PARTITION BY upload_id ORDER BY line_no) - 1 AS row_pos,
    if('label' IN d.names, d.names, d.names || ['label']) AS names,
    if('label' IN d.names, d.fields, d.fields || ['']) AS fields
FROM data_lines d WHERE kind = 'template' AND len(d.fields) = len(d.names)
"""
