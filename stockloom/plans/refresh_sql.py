"""DuckDB SQL equivalents of the queries in :mod:`stockloom.plans.refresh`."""

from stockloom.functions.duckdb_sql import units
from stockloom.plans.export_sql import RECONCILED_SQL
from stockloom.plans.operations_sql import (
    LAST_KEYS_SQL,
    NEXT_KEY_SQL,
    PENDING_REQUESTS_SQL,
)
from stockloom.plans.publish_sql import export_documents_sql, missing_documents_sql


def with_totals_sql(feeds_sql: str) -> str:
    """Build SQL that adds output totals to ``feeds_sql``, which has one row per feed."""
    return f"""
    SELECT served.*, count(*) FILTER (exported) AS export_rows,
        {units("exported")} AS export_units, count(*) FILTER (reported) AS missing_rows
    FROM ({feeds_sql}) served LEFT JOIN ({RECONCILED_SQL}) USING (feed_id)
    GROUP BY ALL
    """


_UNFINISHED_RUNS_SQL = f"""
SELECT feed_id, row_ord AS stopped_row_ord, s.job_key AS stopped_job_key, {NEXT_KEY_SQL} AS job_key
FROM (
    FROM run_log WHERE message = 'Started app'
    QUALIFY row_ord = max(row_ord) OVER (PARTITION BY feed_id)
) s
LEFT JOIN ({LAST_KEYS_SQL}) USING (feed_id)
WHERE NOT EXISTS (
    FROM run_log f
    WHERE f.feed_id = s.feed_id AND f.message = 'Finished app' AND f.row_ord > s.row_ord
        AND f.job_key IS NOT DISTINCT FROM s.job_key
        AND f.start_time IS NOT DISTINCT FROM s.start_time
)
"""

PENDING_RUNS_SQL = f"""
SELECT feed_id, request_id, {NEXT_KEY_SQL} AS job_key
FROM ({PENDING_REQUESTS_SQL}) LEFT JOIN ({LAST_KEYS_SQL}) USING (feed_id)
"""

_PENDING_SHOPS_SQL = f"FROM ({PENDING_REQUESTS_SQL}) LEFT JOIN feeds USING (feed_id)"

REFRESH_PENDING_FEEDS_SQL = with_totals_sql(PENDING_RUNS_SQL)

PUBLISH_REFRESHED_FEEDS_SQL = f"""
SELECT feed_id, document, record_no, record, request_id, job_key
FROM (
    SELECT *, 'export' AS document FROM ({export_documents_sql(_PENDING_SHOPS_SQL)})
    UNION ALL
    SELECT *, 'missing' FROM ({missing_documents_sql(_PENDING_SHOPS_SQL)})
)
JOIN ({PENDING_RUNS_SQL}) USING (feed_id)
"""

RERUN_UNFINISHED_FEEDS_SQL = f"""
SELECT * EXCLUDE (export_units) FROM ({with_totals_sql(_UNFINISHED_RUNS_SQL)})
"""
