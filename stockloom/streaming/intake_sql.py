"""DuckDB reference SQL for the final result of the :mod:`stockloom.streaming.intake` job."""

from stockloom.plans.intake_sql import VALIDATED_FILES_SQL, LATEST_ACCEPTED_FILES_SQL

STREAM_FILE_INTAKE_SQL = f"""
SELECT tabs.*, file_id AS current_file_id, len(records) - 1 AS record_count
FROM (
    SELECT feed_id, tab_name, count(*) AS file_count,
        count(*) FILTER (status != 'ok') AS rejected_files
    FROM ({VALIDATED_FILES_SQL}) WHERE tab_name IN ('stock', 'catalog') GROUP BY ALL
) tabs
LEFT JOIN ({LATEST_ACCEPTED_FILES_SQL}) USING (feed_id, tab_name)
"""
