"""DuckDB SQL for the exact values that :mod:`stockloom.plans.profiles` estimates."""

from stockloom.functions.duckdb_sql import style
from stockloom.plans.history_sql import HISTORY_CELLS_SQL, LONG_HISTORY_SQL

DISTINCT_STYLE_COUNTS_SQL = f"""
SELECT wholesaler_id, week_start, count(DISTINCT style) AS styles
FROM (
    SELECT *, {style("style_no")} AS style, date_trunc('week', counted_at)::DATE AS week_start
    FROM stock_history LEFT JOIN feeds USING (feed_id)
)
WHERE style != ''
GROUP BY wholesaler_id, ROLLUP (week_start)
"""

SORTED_QUANTITIES_SQL = f"""
SELECT wholesaler_id, size_label, list(quantity ORDER BY quantity) AS quantities
FROM ({LONG_HISTORY_SQL}) LEFT JOIN feeds USING (feed_id) WHERE quantity > 0 GROUP BY ALL
"""

APPROX_FREQUENT_BAD_CELLS_SQL = f"""
SELECT cell, count(*) AS count_estimate
FROM ({HISTORY_CELLS_SQL}) WHERE cell != '' AND quantity IS NULL GROUP BY cell
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
"""
