"""DuckDB reference queries for :mod:`stockloom.plans.export`.

The queries implement the business rules literally, using fan-out joins and plain window functions,
so that they share no optimizations with the Spark plans.
"""

from stockloom.functions.duckdb_sql import (
    is_blank_sql,
    normalize_sku_sql,
    number,
    parent,
    strip_whitespace_sql,
    strip_annotation_sql,
)
from stockloom.layout import (
    CATALOG_COLUMNS,
    EXPORT_COLUMNS,
    OPTION_COLUMNS,
    REPORT_COLUMNS,
)

EXPORT_COLUMNS_SQL = ", ".join(EXPORT_COLUMNS)
REPORT_COLUMNS_SQL = ", ".join(REPORT_COLUMNS)

_VARIANT_COLUMNS_SQL = ", ".join(f"v.{name}" for name in ("handle", *OPTION_COLUMNS))


def cells_sql(sheet_table: str) -> str:
    """Build a query that unpivots a sheet's seven quantity columns, keeping the source columns."""
    return f"""
    SELECT *, {number("cell")} AS quantity
    FROM (
        SELECT *,
            unnest(['SIZE F', 'XS', 'S', 'M', 'L', 'XL', 'XXL']) AS size_label,
            unnest([size_f, xs, s, m, l, xl, xxl]) AS cell
        FROM {sheet_table}
    )
    """


def long_stock_sql(cells_query: str) -> str:
    """Build the long-format stock query from a query with one row per cell."""
    return f"""
    SELECT * REPLACE (
            if({is_blank_sql("cell")}, '0', cell) AS cell, if({is_blank_sql("cell")}, 0, quantity) AS quantity
        ),
        size_label = 'SIZE F' AS one_size,
        if(
            size_label = 'SIZE F',
            style_no,
            {strip_whitespace_sql(strip_annotation_sql("style_no") + " || '-' || size_label")}
        ) AS sku
    FROM ({cells_query})
    WHERE style_no != '' AND (size_label = 'SIZE F' OR {is_blank_sql("size_f")})
    """


def catalog_lines_sql(catalog_table: str) -> str:
    """Build a query that replaces nulls in the catalog columns with empty strings."""
    select_list = ", ".join(
        f"coalesce({name}, '') AS {name}" for name in CATALOG_COLUMNS
    )
    return f"SELECT feed_id, row_ord, {select_list} FROM {catalog_table}"


def distinct_lines_sql(lines_query: str) -> str:
    """Build a query that deduplicates catalog lines, keeping the first occurrence."""
    return f"""
    SELECT * FROM ({lines_query})
    QUALIFY row_ord = min(row_ord) OVER (PARTITION BY feed_id, handle, title, option1_value)
    """


def match_keys_sql(source_query: str) -> str:
    """Build a query that derives the join keys: the normalized SKU and its parent SKU."""
    return f"""
    SELECT *, {parent("sku")} AS parent_sku
    FROM (SELECT * REPLACE ({normalize_sku_sql("sku")} AS sku) FROM ({source_query}))
    """


def variants_sql(lines_query: str) -> str:
    """Build a query that turns catalog lines into deduplicated variants with join keys."""
    return match_keys_sql(distinct_lines_sql(lines_query))


def matches_sql(stock_query: str, variants_query: str) -> str:
    """Build a query that left joins long-format stock to its matching catalog variants."""
    return f"""
    WITH stock AS ({match_keys_sql(stock_query)}), variants AS ({variants_query})
    SELECT stock.* REPLACE (v.sku AS sku), stock.sku AS wholesaler_sku,
        v.row_ord AS catalog_row_ord, {_VARIANT_COLUMNS_SQL}
    FROM stock
    LEFT JOIN (
        FROM variants QUALIFY row_ord = min(row_ord) OVER (PARTITION BY feed_id, parent_sku)
    ) v ON v.feed_id = stock.feed_id AND v.parent_sku = stock.parent_sku
    WHERE one_size
    UNION ALL
    SELECT stock.*, stock.sku, v.row_ord, {_VARIANT_COLUMNS_SQL}
    FROM stock LEFT JOIN variants v ON v.feed_id = stock.feed_id AND v.sku = stock.sku
    WHERE NOT one_size
    """


def reconciled_sql(
    stock_query: str, variants_query: str, sheet_key: str = "feed_id"
) -> str:
    """Build a query that keeps one match per sheet and SKU and adds its ``missing_type``."""
    return f"""
    SELECT *,
        if(catalog_row_ord IS NULL, 'missing', 'both') AS source_data,
        if(count(catalog_row_ord) OVER (PARTITION BY {sheet_key}, parent_sku) > 0, 'SIZE', 'SKU')
            AS missing_type,
        catalog_row_ord IS NOT NULL AS exported,
        coalesce(catalog_row_ord IS NULL AND sku IS NOT NULL AND quantity > 0, false) AS reported
    FROM (
        FROM ({matches_sql(stock_query, variants_query)})
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {sheet_key}, sku
            ORDER BY quantity DESC NULLS FIRST, one_size, row_ord, catalog_row_ord
        )
    )
    """


def export_sql(reconciled_query: str) -> str:
    """Build a query that selects the inventory export from reconciled stock."""
    return (
        f"SELECT feed_id, {EXPORT_COLUMNS_SQL} FROM ({reconciled_query}) WHERE exported"
    )


def report_sql(reconciled_query: str) -> str:
    """Build a query that selects the missing report from reconciled stock."""
    return (
        f"SELECT feed_id, {REPORT_COLUMNS_SQL} FROM ({reconciled_query}) WHERE reported"
    )


SHEET_CELLS_SQL = cells_sql("stock_sheet")
LONG_STOCK_SQL = long_stock_sql(SHEET_CELLS_SQL)
CATALOG_LINES_SQL = catalog_lines_sql("shop_catalog")

STOCK_TO_LONG_SQL = (
    f"SELECT feed_id, row_ord, size_label, sku, cell, quantity FROM ({LONG_STOCK_SQL})"
)

CATALOG_VARIANTS_SQL = variants_sql(CATALOG_LINES_SQL)

MATCHES_SQL = matches_sql(LONG_STOCK_SQL, CATALOG_VARIANTS_SQL)
RECONCILED_SQL = reconciled_sql(LONG_STOCK_SQL, CATALOG_VARIANTS_SQL)

RECONCILE_STOCK_SQL = (
    f"SELECT feed_id, {EXPORT_COLUMNS_SQL}, source_data FROM ({RECONCILED_SQL})"
)

RECONCILED_ROWS_SQL = f"""
SELECT feed_id, sku, row_ord, size_label, one_size, wholesaler_sku, quantity, catalog_row_ord,
    {_VARIANT_COLUMNS_SQL}, source_data, parent_sku
FROM ({RECONCILED_SQL}) v
"""

INVENTORY_EXPORT_SQL = export_sql(RECONCILED_SQL)

MISSING_REPORT_SQL = report_sql(RECONCILED_SQL)

MISSING_REPORT_WITH_ONE_SIZE_SQL = f"""
WITH kept AS (
    FROM (SELECT * REPLACE (coalesce(sku, wholesaler_sku) AS sku) FROM ({MATCHES_SQL}))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY feed_id, sku
        ORDER BY quantity DESC NULLS FIRST, one_size, row_ord, catalog_row_ord
    )
)
SELECT feed_id, parent_sku, wholesaler_sku, quantity, sku,
    if(count(catalog_row_ord) OVER (PARTITION BY feed_id, parent_sku) > 0, 'SIZE', 'SKU')
        AS missing_type,
    one_size
FROM kept
QUALIFY catalog_row_ord IS NULL AND quantity > 0
"""

GROUP_FILL_HANDLE_SQL = f"""
SELECT feed_id, sku, parent_sku, quantity, handle,
    coalesce(
        last_value(handle IGNORE NULLS) OVER (siblings ROWS UNBOUNDED PRECEDING),
        first_value(handle IGNORE NULLS)
            OVER (siblings ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
    ) AS filled_handle
FROM ({RECONCILED_SQL})
WHERE sku IS NOT NULL
WINDOW siblings AS (PARTITION BY feed_id, parent_sku ORDER BY quantity NULLS LAST, sku)
"""
