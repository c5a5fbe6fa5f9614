"""DuckDB reference queries for :mod:`stockloom.plans.catalog_changes`."""

from stockloom.functions.duckdb_sql import normalize_sku_sql
from stockloom.layout import CATALOG_COLUMNS
from stockloom.plans.export_sql import (
    INVENTORY_EXPORT_SQL,
    LONG_STOCK_SQL,
    MISSING_REPORT_SQL,
    catalog_lines_sql,
    export_sql,
    reconciled_sql,
    variants_sql,
)

_CATALOG_COLUMNS_SQL = ", ".join(CATALOG_COLUMNS)
_LINE_STATES_SQL = """
SELECT *, false AS is_delete FROM shop_catalog
UNION ALL BY NAME SELECT DISTINCT * FROM catalog_edits
"""
_LINE_WINDOW_SQL = (
    "OVER (PARTITION BY feed_id, row_ord ORDER BY edited_at NULLS FIRST, edit_id)"
)

APPLY_CATALOG_EDITS_SQL = f"""
SELECT feed_id, row_ord, {_CATALOG_COLUMNS_SQL}, edit_id AS last_edit_id FROM ({_LINE_STATES_SQL})
QUALIFY lead(true) {_LINE_WINDOW_SQL} IS NULL AND NOT is_delete
"""

RECONCILED_AFTER_EDITS_SQL = reconciled_sql(
    LONG_STOCK_SQL, variants_sql(catalog_lines_sql(f"({APPLY_CATALOG_EDITS_SQL})"))
)

CATALOG_ROW_VERSIONS_SQL = f"""
WITH changes AS (
    SELECT *, if(is_delete, NULL, [{_CATALOG_COLUMNS_SQL}]) AS state FROM ({_LINE_STATES_SQL})
    QUALIFY state IS DISTINCT FROM lag(state) {_LINE_WINDOW_SQL}
)
SELECT feed_id, row_ord, (count(state) {_LINE_WINDOW_SQL})::INT AS version_no, {_CATALOG_COLUMNS_SQL},
    edited_at AS valid_from, lead(edited_at) {_LINE_WINDOW_SQL} AS valid_to
FROM changes QUALIFY NOT is_delete
"""

EXPORT_CHANGES_AFTER_EDITS_SQL = f"""
SELECT feed_id, sku,
    CASE WHEN was.sku IS NULL THEN 'added' WHEN now.sku IS NULL THEN 'removed' ELSE 'changed' END
        AS change,
    was.handle AS old_handle, now.handle AS new_handle,
    was.quantity AS old_quantity, now.quantity AS new_quantity,
    report.missing_type IS NOT NULL AS was_reported
FROM ({INVENTORY_EXPORT_SQL}) was
FULL JOIN ({export_sql(RECONCILED_AFTER_EDITS_SQL)}) now USING (feed_id, sku)
LEFT JOIN ({MISSING_REPORT_SQL}) report USING (feed_id, sku)
WHERE was IS DISTINCT FROM now
"""

SKU_SUCCESSORS_SQL = f"""
WITH RECURSIVE renames AS (
    SELECT feed_id, edited_at, edit_id, if(is_delete, NULL, {normalize_sku_sql("sku")}) AS new_sku,
        lag(new_sku) {_LINE_WINDOW_SQL} AS old_sku
    FROM ({_LINE_STATES_SQL})
    QUALIFY old_sku != '' AND new_sku != '' AND old_sku != new_sku
), retired AS (
    SELECT feed_id, old_sku AS sku, edited_at AS retired_at, new_sku AS successor
    FROM renames r
    WHERE NOT EXISTS (
        FROM renames later
        WHERE later.feed_id = r.feed_id AND r.old_sku IN (later.old_sku, later.new_sku)
            AND (later.edited_at, later.edit_id) > (r.edited_at, r.edit_id)
    )
), paths AS (
    SELECT feed_id, sku, retired_at, successor AS reached, 1 AS hops FROM retired
    UNION ALL
    SELECT p.feed_id, p.sku, p.retired_at, r.successor, hops + 1
    FROM paths p JOIN retired r ON r.feed_id = p.feed_id AND r.sku = p.reached
)
SELECT feed_id, sku, retired_at, arg_max(reached, hops) AS final_sku, max(hops) AS hops
FROM paths GROUP BY ALL
"""
