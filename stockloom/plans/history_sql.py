"""DuckDB reference queries for :mod:`stockloom.plans.history`.

Unlike the Spark plans, they build a dense table with a row for every SKU in every feed snapshot.
"""

from stockloom.functions.duckdb_sql import kept, seconds, style
from stockloom.plans.export_sql import MISSING_REPORT_SQL, cells_sql, long_stock_sql

HISTORY_LINES_SQL = "(SELECT DISTINCT * FROM stock_history)"
HISTORY_CELLS_SQL = cells_sql(HISTORY_LINES_SQL)
LONG_HISTORY_SQL = long_stock_sql(HISTORY_CELLS_SQL)

_SNAPSHOTS_SQL = """
SELECT feed_id, counted_at,
    (row_number() OVER (PARTITION BY feed_id ORDER BY counted_at))::INT AS snapshot_no,
    count(*) OVER (PARTITION BY feed_id) - snapshot_no AS snapshots_left
FROM stock_history GROUP BY feed_id, counted_at
"""
_SKU_WINDOW_SQL = "OVER (PARTITION BY feed_id, sku ORDER BY counted_at)"

SNAPSHOT_LEVELS_SQL = f"""
FROM (
    SELECT feed_id, counted_at, snapshot_no, {style("sku")} AS sku, {kept("quantity")} AS quantity
    FROM ({LONG_HISTORY_SQL}) JOIN ({_SNAPSHOTS_SQL}) USING (feed_id, counted_at) GROUP BY ALL
)
SELECT * WHERE sku != '' AND quantity IS DISTINCT FROM 0
"""

ALL_LEVELS_SQL = f"""
WITH levels AS ({SNAPSHOT_LEVELS_SQL})
SELECT feed_id, sku, counted_at, snapshots_left,
    if(levels.snapshot_no IS NULL, 0, levels.quantity) AS quantity
FROM (SELECT DISTINCT feed_id, sku FROM levels)
JOIN ({_SNAPSHOTS_SQL}) USING (feed_id)
LEFT JOIN levels USING (feed_id, sku, counted_at)
"""

LEVEL_TRANSITIONS_SQL = f"""
SELECT feed_id, counted_at, sku, lag(counted_at) {_SKU_WINDOW_SQL} AS previous_at,
    lag(quantity) {_SKU_WINDOW_SQL} AS old_quantity, quantity AS new_quantity, snapshots_left
FROM ({ALL_LEVELS_SQL})
"""

SNAPSHOT_CHANGES_SQL = f"""
SELECT * EXCLUDE (snapshots_left), CASE
    WHEN old_quantity IS NULL OR new_quantity IS NULL THEN 'unreadable'
    WHEN old_quantity > 0 AND NOT new_quantity > 0 THEN 'sold_out'
    WHEN new_quantity > 0 AND NOT old_quantity > 0 THEN 'in_stock'
    WHEN new_quantity > old_quantity THEN 'up'
    ELSE 'down'
END AS change
FROM ({LEVEL_TRANSITIONS_SQL}) WHERE previous_at IS NOT NULL AND old_quantity IS DISTINCT FROM new_quantity
"""

STOCKOUT_SPELLS_SQL = f"""
WITH readable AS (
    SELECT *, lag(quantity) {_SKU_WINDOW_SQL} AS quantity_before,
        lead(if(quantity > 0, counted_at, NULL) IGNORE NULLS) {_SKU_WINDOW_SQL} AS ended_at
    FROM ({ALL_LEVELS_SQL}) WHERE quantity IS NOT NULL
)
SELECT feed_id, sku, counted_at AS started_at, ended_at, quantity_before,
    (count(*) OVER (PARTITION BY feed_id, sku, ended_at))::INT AS snapshots_out
FROM readable WHERE quantity <= 0 QUALIFY quantity_before > 0
"""

DAYS_OF_COVER_SQL = f"""
SELECT *, quantity * observed_days / nullif(units_gone, 0) AS cover_days
FROM (
    SELECT feed_id, sku, max(new_quantity) FILTER (snapshots_left = 0) AS quantity,
        coalesce(sum(old_quantity - new_quantity) FILTER (counts), 0) AS units_gone,
        coalesce(sum({seconds("previous_at", "counted_at")}) FILTER (counts), 0) / 86400
            AS observed_days
    FROM (
        SELECT *, old_quantity > 0 AND new_quantity BETWEEN 0 AND old_quantity AS counts
        FROM ({LEVEL_TRANSITIONS_SQL})
    )
    GROUP BY ALL
)
WHERE quantity > 0
"""

SUSPECT_SNAPSHOTS_SQL = f"""
SELECT feed_id, counted_at, lag(counted_at) OVER in_order AS previous_at, len(lines) AS line_count,
    lag(len(lines)) OVER in_order AS previous_line_count,
    CASE
        WHEN line_count < previous_line_count / 2 THEN 'cut_short'
        WHEN lines = lag(lines) OVER in_order THEN 'unchanged'
    END AS problem
FROM (
    SELECT feed_id, counted_at,
        list_sort(list([coalesce(c, '') FOR c IN [style_no, size_f, xs, s, m, l, xl, xxl]]))
            AS lines
    FROM {HISTORY_LINES_SQL} GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY feed_id ORDER BY counted_at)
QUALIFY problem IS NOT NULL
"""

QUANTITY_SPIKES_SQL = f"""
SELECT feed_id, sku, counted_at, quantity, median(quantity) OVER same_sku AS median_quantity,
    (count(*) OVER same_sku)::INT AS observations
FROM ({SNAPSHOT_LEVELS_SQL}) WHERE quantity > 0
WINDOW same_sku AS (PARTITION BY feed_id, sku)
QUALIFY observations >= 5 AND quantity >= 100 AND quantity >= 20 * median_quantity
"""

MISSING_ITEM_AGE_SQL = f"""
SELECT feed_id, sku, missing_type, report.quantity,
    (count(*) FILTER (in_stock))::INT AS snapshots_in_stock,
    min(counted_at) FILTER (in_stock) AS first_in_stock_at,
    (count(*) FILTER (in_streak))::INT AS streak_length,
    min(counted_at) FILTER (in_streak) AS streak_since
FROM ({MISSING_REPORT_SQL}) report
LEFT JOIN (
    SELECT feed_id, sku, counted_at, coalesce(quantity > 0, false) AS in_stock,
        bool_and(in_stock) OVER (PARTITION BY feed_id, sku ORDER BY counted_at DESC) AS in_streak
    FROM ({ALL_LEVELS_SQL})
) USING (feed_id, sku)
GROUP BY ALL
"""

OVERDUE_SHEETS_SQL = f"""
WITH sheets AS (
    SELECT *, lag(counted_at) OVER (PARTITION BY feed_id ORDER BY counted_at) AS previous_at,
        (SELECT max(received_at) FROM stock_history) AS newest_at
    FROM (
        SELECT DISTINCT feed_id, least(h.counted_at, min(received_at)) AS counted_at
        FROM stock_history h GROUP BY feed_id, h.counted_at
    )
)
SELECT feed_id, last_counted_at, usual / 86400 AS usual_days, waited / 86400 AS waited_days
FROM (
    SELECT feed_id, max(counted_at) AS last_counted_at,
        coalesce(median({seconds("previous_at", "counted_at")}), 7 * 86400) AS usual,
        min({seconds("counted_at", "newest_at")}) AS waited
    FROM sheets GROUP BY feed_id
)
WHERE waited > 1.5 * usual
"""
