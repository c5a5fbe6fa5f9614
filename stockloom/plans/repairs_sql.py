"""DuckDB SQL equivalents of the queries in :mod:`stockloom.plans.repairs`."""

from stockloom.functions.duckdb_sql import normalize_sku_sql, style
from stockloom.plans.export_sql import (
    CATALOG_VARIANTS_SQL,
    EXPORT_COLUMNS_SQL,
    INVENTORY_EXPORT_SQL,
    MISSING_REPORT_SQL,
)
from stockloom.plans.history_sql import SNAPSHOT_LEVELS_SQL

EXPORT_WITH_CONFIRMED_MATCHES_SQL = f"""
WITH pairs AS (
    SELECT feed_id, {normalize_sku_sql("stock_sku")} AS wholesaler_sku, {normalize_sku_sql("catalog_sku")} AS sku,
        sum(if(same_item, 1, -1)) AS majority
    FROM match_reviews WHERE same_item IS NOT NULL GROUP BY ALL
), recovered AS (
    FROM (SELECT feed_id, wholesaler_sku, quantity FROM ({MISSING_REPORT_SQL}))
    JOIN pairs USING (feed_id, wholesaler_sku)
    JOIN ({CATALOG_VARIANTS_SQL}) USING (feed_id, sku)
    WHERE majority > 0 AND sku != ''
    QUALIFY 1 = row_number()
        OVER (PARTITION BY feed_id, wholesaler_sku ORDER BY majority DESC, sku, row_ord)
)
FROM (
    SELECT *, false AS confirmed FROM ({INVENTORY_EXPORT_SQL})
    UNION ALL SELECT feed_id, {EXPORT_COLUMNS_SQL}, true FROM recovered
)
QUALIFY 1 = row_number()
    OVER (PARTITION BY feed_id, sku ORDER BY quantity DESC NULLS FIRST, confirmed, wholesaler_sku)
"""

UNREADABLE_COUNT_STAND_INS_SQL = f"""
SELECT feed_id, sku, handle, wholesaler_sku, arg_max(level, counted_at) AS stand_in,
    max(counted_at) FILTER (level IS NOT NULL) AS counted_at
FROM (
    SELECT e.*, sheet.counted_at, if(known.sku IS NULL, 0, known.quantity) AS level
    FROM ({INVENTORY_EXPORT_SQL}) e
    LEFT JOIN (SELECT DISTINCT feed_id, counted_at FROM stock_history) sheet USING (feed_id)
    LEFT JOIN ({SNAPSHOT_LEVELS_SQL}) known ON known.feed_id = e.feed_id
        AND known.counted_at = sheet.counted_at AND known.sku = {style("e.wholesaler_sku")}
    WHERE e.quantity IS NULL
)
GROUP BY feed_id, sku, handle, wholesaler_sku
"""
