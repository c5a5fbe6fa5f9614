"""DuckDB reference queries for :mod:`stockloom.plans.catalog_audits`."""

from stockloom.plans.export_sql import (
    CATALOG_LINES_SQL,
    CATALOG_VARIANTS_SQL,
    INVENTORY_EXPORT_SQL,
    MISSING_REPORT_SQL,
    match_keys_sql,
)

CATALOG_DROPPED_SKUS_SQL = f"""
WITH variants AS ({CATALOG_VARIANTS_SQL}), dropped AS (
    SELECT *, count(*) OVER (PARTITION BY feed_id, sku) AS dropped_rows
    FROM ({match_keys_sql(CATALOG_LINES_SQL)}) ANTI JOIN variants USING (feed_id, sku)
    WHERE sku != ''
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY feed_id, sku)
)
SELECT d.feed_id, d.sku, d.row_ord, dropped_rows, v.row_ord AS kept_row_ord, v.sku AS kept_sku,
    report.quantity AS reported_quantity
FROM dropped d
JOIN variants v USING (feed_id, handle, title, option1_value)
LEFT JOIN ({MISSING_REPORT_SQL}) report ON report.feed_id = d.feed_id AND report.sku = d.sku
"""

CATALOG_SKU_CONFLICTS_SQL = f"""
SELECT feed_id, sku, count(*) AS variant_count, min(row_ord) AS first_row_ord,
    arg_min(handle, row_ord) AS first_handle, list_sort(list(DISTINCT handle)) AS handles
FROM ({CATALOG_VARIANTS_SQL}) WHERE sku != '' GROUP BY feed_id, sku HAVING count(*) >= 2
"""

UNSTOCKED_VARIANTS_SQL = f"""
WITH exported AS ({INVENTORY_EXPORT_SQL})
SELECT feed_id, row_ord, handle, sku, parent_sku, CASE
    WHEN sku = '' THEN 'no_sku'
    WHEN feed_id NOT IN (SELECT feed_id FROM stock_sheet) THEN 'no_sheet'
    WHEN EXISTS (FROM exported e WHERE e.feed_id = v.feed_id AND e.parent_sku = v.parent_sku)
        THEN 'variant'
    ELSE 'product'
END AS reason
FROM ({CATALOG_VARIANTS_SQL}) v ANTI JOIN exported USING (feed_id, sku)
"""

PRODUCT_FAMILIES_SQL = f"""
WITH RECURSIVE listings AS (
    SELECT DISTINCT feed_id, handle, sku FROM ({CATALOG_VARIANTS_SQL}) WHERE handle != ''
), links AS (
    SELECT DISTINCT feed_id, a.handle AS relative, b.handle AS linked
    FROM listings a JOIN listings b USING (feed_id, sku) WHERE sku != ''
), reach AS (
    SELECT feed_id, handle, handle AS relative FROM listings
    UNION
    SELECT feed_id, handle, linked FROM reach JOIN links USING (feed_id, relative)
)
SELECT feed_id, handle, min(relative) AS family_handle, count(*) AS family_size
FROM reach GROUP BY ALL
"""
