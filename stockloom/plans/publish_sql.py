"""DuckDB SQL equivalents of the queries in :mod:`stockloom.plans.publish`."""

from collections.abc import Iterable, Sequence

from stockloom.layout import CATALOG_HEADERS, EXPORT_COLUMNS, REPORT_COLUMNS
from stockloom.plans.export_sql import INVENTORY_EXPORT_SQL, MISSING_REPORT_SQL

_LOCATION_SQL = "coalesce(nullif(location_name, ''), 'quantity')"
_FORMATTED_QUANTITY_SQL = (
    "rtrim(rtrim(quantity::VARCHAR::DECIMAL(38, 18)::VARCHAR, '0'), '.')"
)


def _csv_record_sql(field_exprs: Iterable[str]) -> str:
    return " || ',' || ".join(rf"""if(
            regexp_matches({expr}, '[",\r\n]'),
            '"' || replace({expr}, '"', '""') || '"',
            coalesce({expr}, '')
        )""" for expr in field_exprs)


def _format_column_sql(column: str) -> str:
    return _FORMATTED_QUANTITY_SQL if column == "quantity" else column


def _documents_sql(
    source_sql: str, columns: Sequence[str], order_by: str, feeds_sql: str
) -> str:
    header_exprs = (
        _LOCATION_SQL if name == "quantity" else f"'{CATALOG_HEADERS.get(name, name)}'"
        for name in columns
    )
    return f"""
    WITH published AS ({source_sql})
    SELECT feed_id, 0::BIGINT AS record_no, {_csv_record_sql(header_exprs)} AS record
    FROM ({feeds_sql}) FULL JOIN (SELECT DISTINCT feed_id FROM published) USING (feed_id)
    UNION ALL
    SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY {order_by}),
        {_csv_record_sql(map(_format_column_sql, columns))}
    FROM published
    """


def _csv_dump_sql(source_sql: str, columns: Sequence[str]) -> str:
    select_exprs = (
        f"nullif({_format_column_sql(name)}, '') AS \"{CATALOG_HEADERS.get(name, name)}\""
        for name in columns
    )
    return f"SELECT feed_id::VARCHAR AS feed_id, {', '.join(select_exprs)} FROM ({source_sql})"


def export_documents_sql(feeds_sql: str) -> str:
    """Build SQL for the export CSV records; each feed in ``feeds_sql`` gets at least a header."""
    return _documents_sql(
        INVENTORY_EXPORT_SQL, EXPORT_COLUMNS, "quantity NULLS LAST, sku", feeds_sql
    )


def missing_documents_sql(feeds_sql: str) -> str:
    """Build SQL for missing report CSV records; each feed in ``feeds_sql`` gets at least a header."""
    return _documents_sql(
        MISSING_REPORT_SQL, REPORT_COLUMNS, "parent_sku, sku", feeds_sql
    )


PUBLISH_EXPORT_FILES_SQL = export_documents_sql("FROM feeds")

PUBLISH_MISSING_FILES_SQL = missing_documents_sql("FROM feeds")

SINK_EXPORT_OVERWRITE_SQL = _csv_dump_sql(INVENTORY_EXPORT_SQL, EXPORT_COLUMNS)

SINK_MISSING_OVERWRITE_SQL = _csv_dump_sql(MISSING_REPORT_SQL, REPORT_COLUMNS)
