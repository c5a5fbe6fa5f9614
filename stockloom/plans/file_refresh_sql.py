"""DuckDB reference query for :mod:`stockloom.plans.file_refresh`."""

from stockloom.plans.intake_sql import VALIDATED_FILES_SQL, RECONCILED_FILES_SQL
from stockloom.plans.refresh_sql import PENDING_RUNS_SQL

ISOLATE_FAILED_REFRESHES_SQL = f"""
WITH newest AS (
    SELECT feed_id, tab_name, status AS file_status FROM ({VALIDATED_FILES_SQL})
    QUALIFY 1 = row_number()
        OVER (PARTITION BY feed_id, tab_name ORDER BY received_at DESC, file_id DESC)
), runs AS (
    SELECT feed_id, request_id, job_key,
        coalesce(max(file_status) FILTER (tab_name = 'stock'), 'no_file') AS of_stock,
        coalesce(max(file_status) FILTER (tab_name = 'catalog'), 'no_file') AS of_catalog
    FROM ({PENDING_RUNS_SQL}) LEFT JOIN newest USING (feed_id)
    GROUP BY ALL
), totals AS (
    SELECT feed_id, count(*) FILTER (exported) AS exports, count(*) FILTER (reported) AS reports
    FROM ({RECONCILED_FILES_SQL}) GROUP BY feed_id
)
SELECT feed_id, request_id, job_key, if(of_stock = 'ok', of_catalog, of_stock) AS status,
    CASE
        WHEN of_stock = 'bad_header' THEN 'Started transform'
        WHEN of_stock != 'ok' THEN 'Started app'
        WHEN of_catalog != 'ok' THEN 'Started export'
        ELSE 'Finished app'
    END AS last_message,
    if(status = 'ok', coalesce(exports, 0), NULL) AS export_rows,
    if(status = 'ok', coalesce(reports, 0), NULL) AS missing_rows,
    if(status = 'ok', 'FALSE', 'TRUE') AS flag
FROM runs LEFT JOIN totals USING (feed_id)
"""
