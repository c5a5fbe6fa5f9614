"""DuckDB reference SQL for the final results of :mod:`stockloom.streaming.stock_monitors`."""

from stockloom.functions.duckdb_sql import style, units
from stockloom.plans.export_sql import CATALOG_VARIANTS_SQL
from stockloom.plans.history_sql import HISTORY_CELLS_SQL
from stockloom.plans.stock_audits_sql import STYLE_PARENT

_IS_LATE = "received_at > counted_at + INTERVAL 24 HOURS"
_IS_UNREADABLE = "coalesce(cell != '' AND quantity IS NULL, false)"

STREAM_UNKNOWN_PRODUCTS_SQL = f"""
SELECT feed_id, parent_sku, min(received_at) AS first_received_at,
    first(style_no ORDER BY received_at, row_ord) AS style_no,
    count(DISTINCT row_ord) AS sighting_count
FROM (SELECT *, {STYLE_PARENT} AS parent_sku FROM ({HISTORY_CELLS_SQL}))
ANTI JOIN ({CATALOG_VARIANTS_SQL}) USING (feed_id, parent_sku)
WHERE style_no != '' AND quantity > 0
GROUP BY feed_id, parent_sku
"""

STREAM_SELLOUT_ALERTS_SQL = f"""
SELECT *, lag(counted_at) OVER along_style AS previous_at
FROM (
    SELECT feed_id, {style("style_no")} AS style, counted_at, CASE
        WHEN bool_or(quantity > 0) THEN 'in_stock'
        WHEN NOT bool_or({_IS_UNREADABLE}) THEN 'sold_out'
    END AS state
    FROM ({HISTORY_CELLS_SQL}) WHERE NOT {_IS_LATE} GROUP BY ALL
)
WHERE style != '' AND state IS NOT NULL
WINDOW along_style AS (PARTITION BY feed_id, style ORDER BY counted_at)
QUALIFY state != lag(state) OVER along_style
"""

STREAM_DAILY_INTAKE_SQL = f"""
SELECT wholesaler_id, counted_at::DATE AS count_date, count(DISTINCT row_ord) AS line_count,
    count(DISTINCT row_ord) FILTER ({_IS_LATE}) AS late_lines,
    count(DISTINCT row_ord) FILTER ({_IS_UNREADABLE}) AS unreadable_lines, {units()} AS units
FROM ({HISTORY_CELLS_SQL}) LEFT JOIN feeds USING (feed_id) GROUP BY ALL
"""
