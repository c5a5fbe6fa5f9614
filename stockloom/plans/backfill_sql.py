"""DuckDB reference query for :mod:`stockloom.plans.backfill`."""

from stockloom.functions.duckdb_sql import units
from stockloom.plans.export_sql import CATALOG_VARIANTS_SQL, reconciled_sql
from stockloom.plans.history_sql import HISTORY_LINES_SQL, LONG_HISTORY_SQL

BACKFILL_RECONCILIATION_SQL = f"""
SELECT feed_id, counted_at, line_count, count(*) FILTER (exported) AS export_rows,
    count(*) FILTER (exported AND quantity IS NULL) AS unreadable_rows,
    {units("exported")} AS export_units,
    count(*) FILTER (reported AND missing_type = 'SIZE') AS missing_sizes,
    count(*) FILTER (reported AND missing_type = 'SKU') AS missing_skus,
    {units("reported")} AS missing_units
FROM (SELECT feed_id, counted_at, count(*) AS line_count FROM {HISTORY_LINES_SQL} GROUP BY ALL)
LEFT JOIN ({reconciled_sql(LONG_HISTORY_SQL, CATALOG_VARIANTS_SQL, "feed_id, counted_at")})
    USING (feed_id, counted_at)
GROUP BY ALL
"""
