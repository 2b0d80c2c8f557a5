"""DuckDB SQL reference queries for the jobs in `replenishment`."""

from shelfcast.plans.common_sql import WITH_COMMON

HELD_STOCK_COSTS = f"""{WITH_COMMON}
SELECT row_seq, p.store, p.item, p.date, predicted_sales, c.date AS count_date, on_hand,
    0.5 * on_hand AS holding_cost,
    2 * if(predicted_sales <= on_hand, 0, predicted_sales - on_hand) AS stockout_cost,
    holding_cost + stockout_cost AS total_cost
FROM baseline_plan p
LEFT JOIN kept_counts c ON c.store = p.store AND c.item = p.item AND c.date <= p.date
QUALIFY row_number() OVER (PARTITION BY row_seq ORDER BY c.date DESC) = 1
"""

REORDER_PROPOSALS = f"""{WITH_COMMON},
last_counts AS (
    SELECT store, item, max(date) AS count_date, arg_max(on_hand, date) AS on_hand
    FROM kept_counts WHERE date <= (FROM history_end) GROUP BY ALL
)
SELECT DISTINCT store, item, predicted_sales, safety_stock,
    ceil(round(7 * predicted_sales + safety_stock, 6)) AS reorder_point, count_date, on_hand,
    if(reorder_point <= on_hand, 0, ceil(reorder_point - on_hand)) AS order_units
FROM baseline_plan LEFT JOIN last_counts USING (store, item)
WHERE store IS NOT NULL AND item IS NOT NULL
"""

# Explode surpluses and shortages into one row per unit, then join them on item and row number.
STOCK_TRANSFERS = f"""
WITH orders AS ({REORDER_PROPOSALS}),
amounts AS (
    SELECT item, store, true AS gives, floor(on_hand - greatest(reorder_point, 0))::BIGINT AS amount
    FROM orders WHERE reorder_point IS NOT NULL
    UNION ALL SELECT item, store, false, order_units::BIGINT FROM orders
),
single_units AS (
    SELECT *, row_number() OVER (PARTITION BY item, gives ORDER BY amount DESC, store) AS number
    FROM (SELECT *, unnest(range(amount)) FROM amounts)
)
SELECT item, a.store AS from_store, b.store AS to_store, count(*) AS units
FROM single_units a JOIN single_units b USING (item, number)
WHERE a.gives AND NOT b.gives GROUP BY ALL
"""

DELIVERY_SCHEDULE = f"""{WITH_COMMON},
ahead AS MATERIALIZED (
    SELECT store, item, date, recommended_inventory AS wanted, greatest(predicted_sales, 0) AS used,
        row_number() OVER (PARTITION BY store, item ORDER BY date) AS turn
    FROM planned_days WHERE date > (FROM history_end)
),
walk(store, item, turn, opening) AS (
    SELECT a.store, a.item, 1::BIGINT, coalesce(arg_max(on_hand, c.date), 0)
    FROM ahead a
    LEFT JOIN kept_counts c ON c.store = a.store AND c.item = a.item AND c.date <= a.date
    WHERE turn = 1 GROUP BY a.store, a.item
    UNION ALL
    SELECT store, item, turn + 1, if(opening > wanted, opening, wanted) - used
    FROM walk JOIN ahead USING (store, item, turn)
)
SELECT store, item, date, round(opening, 6) AS opening_stock,
    round(if(opening > wanted, 0, wanted - opening), 6) AS delivery,
    round(if(opening > wanted, opening, wanted) - used, 6) AS closing_stock,
    CASE WHEN delivery > 0 THEN date - 7 END AS order_date
FROM walk JOIN ahead USING (store, item, turn)
"""
