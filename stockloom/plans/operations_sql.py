"""DuckDB SQL equivalents of the queries in :mod:`stockloom.plans.operations`."""

from stockloom.functions.duckdb_sql import seconds

LAST_KEYS_SQL = """
SELECT feed_id, arg_max(job_key, row_ord) AS last_key
FROM run_log WHERE job_key IS NOT NULL GROUP BY feed_id
"""
NEXT_KEY_SQL = "if(last_key IS NULL OR last_key >= 9, 1, last_key + 1)"


def _parse_timestamp_sql(column: str) -> str:
    parsed_sql = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"if(strftime({parsed_sql}, '%Y-%m-%d %H:%M:%S') = {column}, {parsed_sql}, NULL)"


PENDING_REQUESTS_SQL = """
SELECT feed_id, request_id, set_at FROM refresh_requests
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY set_at DESC, request_id DESC) = 1
    AND flag = 'TRUE'
"""

REQUEST_WAITS_SQL = f"""
WITH writes AS (
    SELECT *, lead(set_at) OVER in_order AS next_at, row_number() OVER in_order AS place,
        count(*) FILTER (flag IS DISTINCT FROM 'TRUE') OVER in_order AS stretch
    FROM (SELECT DISTINCT * FROM refresh_requests)
    WINDOW in_order AS (PARTITION BY feed_id ORDER BY set_at, request_id)
)
SELECT feed_id, arg_min(request_id, place) AS request_id, min(set_at) AS requested_at,
    count(*) AS click_count, arg_max_null(next_at, place) AS cleared_at,
    {seconds("requested_at", "cleared_at")} AS wait_seconds
FROM writes WHERE flag = 'TRUE' GROUP BY feed_id, stretch
"""

SHEET_AGE_AT_REQUEST_SQL = f"""
SELECT request_id, r.feed_id, set_at, max(s.counted_at) AS counted_at,
    {seconds("max(s.counted_at)", "set_at")} / 3600 AS age_hours
FROM refresh_requests r
LEFT JOIN (
    SELECT feed_id, counted_at, max(received_at) AS complete_at FROM stock_history GROUP BY ALL
) s ON s.feed_id = r.feed_id AND complete_at <= set_at
WHERE flag = 'TRUE'
GROUP BY request_id, r.feed_id, set_at
"""

NEXT_JOB_KEY_SQL = f"""
SELECT feed_id, last_key, coalesce(last_key >= 9, false) AS clears_log, {NEXT_KEY_SQL} AS job_key
FROM (SELECT feed_id FROM feeds UNION SELECT feed_id FROM run_log)
LEFT JOIN ({LAST_KEYS_SQL}) USING (feed_id)
"""

ROTATE_RUN_LOG_SQL = f"""
SELECT * FROM run_log WHERE feed_id NOT IN (SELECT feed_id FROM ({LAST_KEYS_SQL}) WHERE last_key >= 9)
"""

APPEND_RUN_LOG_SQL = f"""
WITH runs AS (
    SELECT feed_id, last_key FROM ({PENDING_REQUESTS_SQL}) LEFT JOIN ({LAST_KEYS_SQL}) USING (feed_id)
), entries AS (
    SELECT feed_id, false AS is_new, row_ord, job_key, start_time, end_time, message
    FROM run_log WHERE feed_id NOT IN (SELECT feed_id FROM runs WHERE last_key >= 9)
    UNION ALL
    SELECT feed_id, true, unnest([0, 1, 2, 3, 4]), {NEXT_KEY_SQL},
        '2024-04-01 00:00:0' || unnest([0, 1, 1, 3, 0]),
        '2024-04-01 00:00:0' || unnest([0, 1, 2, 3, 4]),
        unnest([
            'Started app', 'Started transform', 'Finished transform', 'Started export',
            'Finished app'
        ])
    FROM runs
)
SELECT feed_id, row_number() OVER (PARTITION BY feed_id ORDER BY is_new, row_ord) AS entry_no,
    job_key, start_time, end_time, message
FROM entries
"""

RUN_HISTORY_SQL = f"""
WITH starts AS (
    SELECT feed_id, job_key, start_time, min(row_ord) AS start_row_ord
    FROM run_log WHERE message = 'Started app' GROUP BY ALL
), runs AS (
    SELECT s.*, min(f.row_ord) AS finish_row_ord, arg_min_null(f.end_time, f.row_ord) AS end_time
    FROM starts s
    LEFT JOIN run_log f ON f.feed_id = s.feed_id AND f.message = 'Finished app'
        AND f.job_key IS NOT DISTINCT FROM s.job_key
        AND f.start_time IS NOT DISTINCT FROM s.start_time AND f.row_ord > start_row_ord
    GROUP BY ALL
)
SELECT feed_id, start_row_ord, job_key, finish_row_ord IS NOT NULL AS finished,
    {_parse_timestamp_sql("start_time")} AS started_at, {_parse_timestamp_sql("end_time")} AS finished_at,
    date_diff('second', started_at, finished_at) AS duration_seconds,
    EXISTS (
        FROM starts other
        WHERE other.feed_id = runs.feed_id AND other.start_row_ord > runs.start_row_ord
            AND other.start_row_ord < runs.finish_row_ord
    ) AS overlapped
FROM runs
"""
