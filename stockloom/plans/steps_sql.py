"""DuckDB SQL equivalents of the queries in :mod:`stockloom.plans.steps`."""

from stockloom.functions.duckdb_sql import (
    is_blank_sql,
    normalize_sku_sql,
    strip_whitespace_sql,
    strip_annotation_sql,
)
from stockloom.plans.export_sql import (
    CATALOG_LINES_SQL,
    CATALOG_VARIANTS_SQL,
    INVENTORY_EXPORT_SQL,
    LONG_STOCK_SQL,
    MATCHES_SQL,
    MISSING_REPORT_SQL,
    RECONCILED_SQL,
    SHEET_CELLS_SQL,
    STOCK_TO_LONG_SQL,
    distinct_lines_sql,
    match_keys_sql,
)

_CELL = "feed_id, row_ord, size_label"
_SIZES = ("xs", "s", "m", "l", "xl", "xxl")


def _fill_blanks_sql(*columns: str) -> str:
    return ", ".join(
        f"if({is_blank_sql(name)}, '0', {name}) AS {name}" for name in columns
    )


SCAN_STOCK_SHEET_SQL = "SELECT * FROM stock_sheet"

FILL_BLANK_CELLS_SQL = (
    f"SELECT * REPLACE ({_fill_blanks_sql('size_f', *_SIZES)}) FROM stock_sheet"
)

FILTER_SIZED_STYLES_SQL = f"SELECT * FROM stock_sheet WHERE {is_blank_sql('size_f')}"

SELECT_SIZE_COLUMNS_SQL = f"""
SELECT feed_id, row_ord, style_no AS wholesaler_sku, {_fill_blanks_sql(*_SIZES)}
FROM ({FILTER_SIZED_STYLES_SQL})
"""

UNPIVOT_SIZES_SQL = (
    f"SELECT {_CELL}, sku, cell FROM ({LONG_STOCK_SQL}) WHERE NOT one_size"
)

UNPIVOT_ONE_SIZE_SQL = (
    f"SELECT {_CELL}, sku, cell FROM ({LONG_STOCK_SQL}) WHERE one_size"
)

UNION_STOCK_ROWS_SQL = STOCK_TO_LONG_SQL

STRIP_ANNOTATION_SQL = f"""
SELECT feed_id, row_ord, style_no, {strip_annotation_sql("style_no")} AS bare_style FROM stock_sheet
"""

BUILD_VARIANT_SKU_SQL = f"""
SELECT feed_id, row_ord, style_no, size_label,
    {strip_whitespace_sql(strip_annotation_sql("style_no") + " || '-' || size_label")} AS sku
FROM ({SHEET_CELLS_SQL})
WHERE style_no != '' AND size_label != 'SIZE F'
"""

PARSE_QUANTITY_SQL = f"""
SELECT cell, count(*) AS cell_count, quantity FROM ({SHEET_CELLS_SQL}) WHERE cell != '' GROUP BY ALL
"""

SCAN_CATALOG_SQL = CATALOG_LINES_SQL

CONFORM_COLUMNS_SQL = f"""
SELECT * REPLACE (
    NULL::VARCHAR AS option2_name, NULL::VARCHAR AS option2_value,
    NULL::VARCHAR AS option3_name, NULL::VARCHAR AS option3_value
)
FROM ({CATALOG_LINES_SQL})
"""

NORMALIZE_SKU_SQL = f"""
SELECT feed_id, row_ord, sku, {normalize_sku_sql("sku")} AS normalized_sku FROM ({CATALOG_LINES_SQL})
"""

DERIVE_PARENT_SKU_SQL = f"""
SELECT feed_id, row_ord, sku, parent_sku FROM ({match_keys_sql(CATALOG_LINES_SQL)})
"""

DEDUP_CATALOG_VARIANTS_SQL = distinct_lines_sql(CATALOG_LINES_SQL)

FIRST_VARIANT_PER_PARENT_SQL = f"""
SELECT feed_id, parent_sku, * EXCLUDE (feed_id, parent_sku) FROM ({CATALOG_VARIANTS_SQL})
QUALIFY row_ord = min(row_ord) OVER (PARTITION BY feed_id, parent_sku)
"""

ROUTE_BY_SIZE_KIND_SQL = f"""
SELECT {_CELL}, one_size, if(one_size, NULL, k.sku) AS sku, parent_sku,
    if(one_size, k.sku, NULL) AS wholesaler_sku, quantity
FROM ({match_keys_sql(LONG_STOCK_SQL)}) k
"""

UNION_JOIN_RESULTS_SQL = f"""
SELECT DISTINCT {_CELL}, one_size, sku, parent_sku,
    if(one_size, wholesaler_sku, NULL) AS wholesaler_sku, quantity
FROM ({MATCHES_SQL})
"""

JOIN_ONE_SIZE_ON_PARENT_SQL = f"SELECT * FROM ({UNION_JOIN_RESULTS_SQL}) WHERE one_size"

JOIN_SIZED_ON_SKU_SQL = f"""
SELECT {_CELL}, sku, quantity, catalog_row_ord, handle FROM ({MATCHES_SQL}) WHERE NOT one_size
QUALIFY row_number() OVER (PARTITION BY {_CELL} ORDER BY catalog_row_ord) = 1
"""

MATCH_INDICATOR_SQL = f"""
SELECT *, if(catalog_row_ord IS NULL, 'missing', 'both') AS source_data
FROM ({JOIN_SIZED_ON_SKU_SQL})
"""

COALESCE_WHOLESALER_SKU_SQL = f"""
SELECT feed_id, sku, row_ord, size_label, one_size, parent_sku, wholesaler_sku, quantity
FROM ({RECONCILED_SQL})
"""

MAX_QUANTITY_PER_SKU_SQL = f"""
SELECT * REPLACE (if(one_size, wholesaler_sku, NULL) AS wholesaler_sku)
FROM ({COALESCE_WHOLESALER_SKU_SQL})
"""

FILTER_MATCHED_SQL = INVENTORY_EXPORT_SQL

CLASSIFY_MISSING_TYPE_SQL = f"""
SELECT feed_id, sku, parent_sku, source_data, missing_type FROM ({RECONCILED_SQL})
"""

FILTER_MISSING_IN_STOCK_SQL = MISSING_REPORT_SQL

SORT_BY_SKU_SQL = f"""
SELECT feed_id, sku, row_number() OVER (PARTITION BY feed_id ORDER BY sku NULLS LAST) AS position
FROM ({RECONCILED_SQL})
"""

SORT_BY_QUANTITY_SQL = f"""
SELECT feed_id, sku, quantity,
    row_number() OVER (PARTITION BY feed_id ORDER BY quantity NULLS LAST, sku) AS position
FROM ({INVENTORY_EXPORT_SQL})
"""

SORT_MISSING_BY_PARENT_SQL = f"""
SELECT feed_id, sku, parent_sku,
    row_number() OVER (PARTITION BY feed_id ORDER BY parent_sku, sku) AS position
FROM ({MISSING_REPORT_SQL})
"""

FORMAT_RUN_TIMESTAMP_SQL = """
SELECT DISTINCT request_id, feed_id, strftime(set_at, '%Y-%m-%d %H:%M:%S') AS log_time
FROM refresh_requests
"""
