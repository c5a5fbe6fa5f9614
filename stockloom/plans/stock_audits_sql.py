"""DuckDB SQL equivalents of the queries in :mod:`stockloom.plans.stock_audits`."""

from stockloom.functions.duckdb_sql import (
    is_blank_sql,
    kept,
    normalize_sku_sql,
    number,
    parent,
    style,
)
from stockloom.plans.export_sql import (
    CATALOG_VARIANTS_SQL,
    LONG_STOCK_SQL,
    MATCHES_SQL,
    RECONCILED_SQL,
    SHEET_CELLS_SQL,
    match_keys_sql,
)

STYLE_PARENT = parent(normalize_sku_sql("style_no"))

_SKIP_REASON_CASES = f"""
    WHEN {is_blank_sql("style_no")} THEN 'no_style'
    WHEN size_label != 'SIZE F' AND size_f != '' THEN 'hidden'
"""

STOCK_TOTAL_MISMATCHES_SQL = f"""
SELECT * EXCLUDE (total), CASE
    WHEN {is_blank_sql("total")} THEN 'no_total'
    WHEN stated_total IS NULL THEN 'unreadable_total'
    WHEN abs(stated_total - cell_sum) > 0.000001 THEN 'differs'
END AS problem
FROM (
    SELECT feed_id, row_ord, style_no, total, {number("total")} AS stated_total,
        coalesce(sum(quantity), 0) AS cell_sum,
        (count(*) FILTER (cell != '' AND quantity IS NULL))::INT AS unreadable_cells
    FROM ({SHEET_CELLS_SQL}) GROUP BY ALL
)
WHERE problem IS NOT NULL
"""

STOCK_CELL_FAULTS_SQL = f"""
SELECT feed_id, row_ord, style_no, size_label, cell, CASE {_SKIP_REASON_CASES}
    WHEN quantity IS NULL THEN 'unreadable'
    WHEN quantity < 0 THEN 'negative'
    WHEN quantity != floor(quantity) THEN 'fraction'
END AS fault
FROM ({SHEET_CELLS_SQL})
WHERE cell != '' AND quantity IS DISTINCT FROM 0 AND fault IS NOT NULL
"""

REPEATED_SKU_CONFLICTS_SQL = f"""
SELECT feed_id, sku, count(*) AS line_count, count(*) - count(quantity) AS unreadable_lines,
    min(row_ord) AS first_row_ord, sum(quantity) AS summed_quantity,
    {kept("quantity")} AS kept_quantity
FROM ({match_keys_sql(LONG_STOCK_SQL)}) WHERE NOT one_size
GROUP BY feed_id, sku HAVING count(*) FILTER (quantity IS DISTINCT FROM 0) >= 2
"""

PARENT_COLLISIONS_SQL = f"""
SELECT feed_id, parent_sku, count(DISTINCT style) AS style_count, count(*) AS line_count,
    count(*) FILTER (size_f != '') AS one_size_lines,
    min(style) AS first_style, max(style) AS last_style
FROM (
    SELECT *, {STYLE_PARENT} AS parent_sku, {style("style_no")} AS style
    FROM stock_sheet WHERE style_no != ''
)
GROUP BY feed_id, parent_sku HAVING style_count >= 2
"""

STOCK_UNIT_BALANCE_SQL = f"""
SELECT feed_id, CASE {_SKIP_REASON_CASES}
    WHEN size_label = 'SIZE F' AND NOT is_matched THEN 'unknown_one_size'
    WHEN exported IS NULL THEN 'superseded'
    WHEN exported THEN 'exported'
    ELSE 'reported'
END AS fate, count(*) AS cell_count, sum(quantity) AS units
FROM ({SHEET_CELLS_SQL})
LEFT JOIN (
    SELECT row_ord, size_label, count(catalog_row_ord) > 0 AS is_matched
    FROM ({MATCHES_SQL}) GROUP BY ALL
) USING (row_ord, size_label)
LEFT JOIN (SELECT row_ord, size_label, exported FROM ({RECONCILED_SQL})) USING (row_ord, size_label)
WHERE quantity > 0
GROUP BY ALL
"""

PHANTOM_ZERO_EXPORTS_SQL = f"""
WITH reconciled AS ({RECONCILED_SQL}), matches AS ({MATCHES_SQL})
SELECT feed_id, sku, handle, row_ord AS stock_row_ord,
    (
        SELECT min(quantity) FROM matches rival
        WHERE rival.feed_id = r.feed_id AND rival.sku = r.sku AND rival.quantity < 0
    ) AS hidden_quantity,
    (
        SELECT coalesce(sum(quantity), 0) FROM reconciled sibling
        WHERE sibling.feed_id = r.feed_id AND sibling.parent_sku = r.parent_sku AND sibling.reported
    ) AS missing_units
FROM reconciled r WHERE exported AND one_size AND {is_blank_sql("size_f")}
"""

AMBIGUOUS_ONE_SIZE_ITEMS_SQL = f"""
SELECT feed_id, line.row_ord, parent_sku, quantity, arg_min(sku, v.row_ord) AS chosen_sku,
    arg_min(handle, v.row_ord) AS handle, count(DISTINCT sku) - 1 AS other_skus
FROM (
    SELECT feed_id, row_ord, {STYLE_PARENT} AS parent_sku, {number("size_f")} AS quantity
    FROM stock_sheet WHERE style_no != '' AND size_f != ''
) line
JOIN ({CATALOG_VARIANTS_SQL}) v USING (feed_id, parent_sku)
GROUP BY ALL HAVING other_skus > 0
"""
