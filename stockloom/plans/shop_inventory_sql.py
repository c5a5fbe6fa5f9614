"""DuckDB SQL equivalents of the queries in :mod:`stockloom.plans.shop_inventory`."""

from stockloom.functions.duckdb_sql import normalize_sku_sql
from stockloom.plans.export_sql import INVENTORY_EXPORT_SQL

_CURRENT_LEVELS_SQL = f"""
FROM (SELECT * REPLACE ({normalize_sku_sql("sku")} AS sku) FROM shop_levels) WHERE sku != ''
QUALIFY row_number() OVER (PARTITION BY feed_id, sku ORDER BY updated_at DESC, level_id DESC) = 1
"""

UPSERT_SHOP_LEVELS_SQL = f"""
SELECT feed_id, sku, available::DOUBLE AS old_quantity,
    coalesce(incoming.quantity, available) AS quantity,
    CASE
        WHEN level_id IS NULL THEN 'inserted'
        WHEN incoming.quantity IS NULL THEN 'untouched'
        WHEN incoming.quantity = available THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM ({_CURRENT_LEVELS_SQL})
FULL JOIN (FROM ({INVENTORY_EXPORT_SQL}) WHERE sku != '' AND quantity IS NOT NULL) incoming
    USING (feed_id, sku)
"""

OVERSOLD_SKUS_SQL = f"""
SELECT feed_id, sku, available, if(quantity > 0, quantity, 0) AS supply,
    available - supply AS excess, parent_sku IS NOT NULL AS exported, updated_at
FROM ({_CURRENT_LEVELS_SQL}) LEFT JOIN ({INVENTORY_EXPORT_SQL}) USING (feed_id, sku)
WHERE feed_id IN (SELECT feed_id FROM stock_sheet) AND available > supply
    AND NOT (exported AND quantity IS NULL)
"""

OVERCOMMITTED_STOCK_SQL = f"""
SELECT wholesaler_id, sku, count(*) FILTER (available > 0) AS shops_offering,
    (sum(available) FILTER (available > 0))::BIGINT AS offered,
    greatest(max(quantity), 0) AS supply, offered - supply AS excess
FROM ({INVENTORY_EXPORT_SQL})
FULL JOIN ({_CURRENT_LEVELS_SQL}) USING (feed_id, sku)
JOIN feeds USING (feed_id)
WHERE wholesaler_id IS NOT NULL
GROUP BY wholesaler_id, sku
HAVING shops_offering >= 2 AND count(quantity) > 0 AND excess > 0
"""
