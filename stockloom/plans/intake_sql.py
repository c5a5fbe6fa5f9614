"""DuckDB SQL equivalents of the queries in :mod:`stockloom.plans.intake`."""

from stockloom.functions.duckdb_sql import number
from stockloom.layout import CATALOG_HEADERS
from stockloom.plans.export_sql import (
    export_sql,
    long_stock_sql,
    reconciled_sql,
    variants_sql,
)

_CELL_PATTERN = r'("([^"]|"")*"|[^",\r\n]*)'
_RECORD_PATTERN = f"{_CELL_PATTERN}(,{_CELL_PATTERN})*"

VALIDATED_FILES_SQL = rf"""
WITH texts AS (
    SELECT DISTINCT file_id, feed_id, tab_name, received_at,
        regexp_replace(coalesce(csv_text, ''), '^\x{{FEFF}}', '') AS body
    FROM tab_files
), parsed AS (
    SELECT *, [
        [
            if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(',' || record, ',{_CELL_PATTERN}', 1)
        ]
        FOR record IN regexp_extract_all(body, '("[^"]*"|[^"\r\n])+')
    ] AS records, records[1] AS header
    FROM texts
)
SELECT *, CASE
    WHEN tab_name IS NULL OR tab_name NOT IN ('stock', 'catalog') THEN 'unknown_tab'
    WHEN regexp_full_match(body, '(\r?\n)*') THEN 'empty'
    WHEN NOT regexp_full_match(body, '{_RECORD_PATTERN}(\r?\n{_RECORD_PATTERN})*') THEN 'bad_csv'
    WHEN list_contains(header, '') OR list_unique(header) < len(header) THEN 'bad_header'
    WHEN tab_name = 'stock' AND (header[1:2] != ['STYLE NO', 'SIZE F'] OR header[-1] != 'TOTAL')
        THEN 'bad_header'
    WHEN tab_name = 'catalog'
        AND NOT list_has_all(header, ['Handle', 'Title', 'Option1 Name', 'Option1 Value', 'SKU'])
        THEN 'bad_header'
    WHEN list_max([len(record) FOR record IN records]) > len(header) THEN 'long_record'
    ELSE 'ok'
END AS status
FROM parsed
"""

_ACCEPTED_FILES_SQL = f"SELECT * FROM ({VALIDATED_FILES_SQL}) WHERE status = 'ok'"

LATEST_ACCEPTED_FILES_SQL = f"""
{_ACCEPTED_FILES_SQL}
QUALIFY 1 = row_number()
    OVER (PARTITION BY feed_id, tab_name ORDER BY received_at DESC, file_id DESC)
"""


def _records_sql(files_sql: str, tab_name: str) -> str:
    return f"""
    SELECT file_id, feed_id, header,
        unnest(range(1, len(records))) AS row_ord, unnest(records[2:]) AS cells
    FROM ({files_sql}) WHERE tab_name = '{tab_name}'
    """


def _file_long_stock_sql(files_sql: str) -> str:
    cells_sql = f"""
    SELECT file_id, feed_id, row_ord, cells[1] AS style_no, cells[2] AS size_f,
        header[place] AS size_label, cells[place] AS cell, {number("cells[place]")} AS quantity
    FROM (SELECT *, unnest(range(2, len(header))) AS place FROM ({_records_sql(files_sql, "stock")}))
    """
    return long_stock_sql(cells_sql)


def _cell(header: str) -> str:
    return f"if('{header}' IN header, coalesce(cells[list_position(header, '{header}')], ''), NULL)"


def _file_catalog_lines_sql(files_sql: str) -> str:
    columns_sql = ", ".join(
        f"{_cell(header)} AS {name}" for name, header in CATALOG_HEADERS.items()
    )
    return f"SELECT file_id, feed_id, row_ord, {columns_sql} FROM ({_records_sql(files_sql, 'catalog')})"


VALIDATE_TAB_FILES_SQL = f"""
SELECT file_id, feed_id, status, if(status = 'ok', len(records) - 1, NULL) AS record_count
FROM ({VALIDATED_FILES_SQL})
"""

LOAD_STOCK_FILES_SQL = f"""
SELECT file_id, feed_id, row_ord AS record_no, size_label, sku, cell, quantity
FROM ({_file_long_stock_sql(_ACCEPTED_FILES_SQL)})
"""

LOAD_CATALOG_FILES_SQL = f"""
SELECT * RENAME (row_ord AS record_no) FROM ({_file_catalog_lines_sql(_ACCEPTED_FILES_SQL)})
"""

RECONCILED_FILES_SQL = reconciled_sql(
    _file_long_stock_sql(LATEST_ACCEPTED_FILES_SQL),
    variants_sql(_file_catalog_lines_sql(LATEST_ACCEPTED_FILES_SQL)),
)

EXPORT_FROM_FILES_SQL = export_sql(RECONCILED_FILES_SQL)

EXPORT_CHOSEN_COLUMNS_SQL = f"""
SELECT r.feed_id, sku, {_cell("Title")} AS title, {_cell("Bin")} AS bin,
    {_cell("Option2 Value")} AS option2_value, {_cell("Vendor")} AS vendor, quantity
FROM ({RECONCILED_FILES_SQL}) r
JOIN ({_records_sql(LATEST_ACCEPTED_FILES_SQL, "catalog")}) c
    ON c.feed_id = r.feed_id AND c.row_ord = r.catalog_row_ord
"""
