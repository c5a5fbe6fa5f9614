"""DuckDB reference SQL for the final results of the :mod:`stockloom.streaming.outputs` jobs."""

from stockloom.plans.catalog_changes_sql import RECONCILED_AFTER_EDITS_SQL
from stockloom.plans.export_sql import (
    CATALOG_VARIANTS_SQL,
    cells_sql,
    long_stock_sql,
    reconciled_sql,
    report_sql,
)
from stockloom.plans.refresh_sql import with_totals_sql

_CURRENT_SHEETS = """(
    SELECT DISTINCT * FROM stock_history
    QUALIFY counted_at = max(counted_at) OVER (PARTITION BY feed_id)
)"""

REFRESH_ON_REQUEST_SQL = with_totals_sql("""
SELECT feed_id, count(DISTINCT request_id) AS requests_served,
    last(request_id ORDER BY set_at, request_id) AS last_request_id
FROM refresh_requests WHERE flag = 'TRUE' GROUP BY feed_id
""")

STREAM_CURRENT_EXPORT_SQL = f"""
SELECT feed_id, sku, handle, quantity, wholesaler_sku, counted_at
FROM ({reconciled_sql(long_stock_sql(cells_sql(_CURRENT_SHEETS)), CATALOG_VARIANTS_SQL)})
WHERE exported
"""

STREAM_CATALOG_UPSERT_SQL = report_sql(RECONCILED_AFTER_EDITS_SQL)
