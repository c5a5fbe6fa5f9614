"""DuckDB reference SQL for the final results of :mod:`stockloom.streaming.request_monitors`."""

_ON_TIME_WRITES = "SELECT DISTINCT * FROM refresh_requests WHERE received_at <= set_at + INTERVAL 1 HOUR"

STREAM_REQUEST_BURSTS_SQL = f"""
WITH requests AS (
    SELECT *, set_at > lag(set_at) OVER in_order + INTERVAL 120 SECONDS AS after_pause
    FROM ({_ON_TIME_WRITES}) WHERE flag = 'TRUE'
    WINDOW in_order AS (PARTITION BY feed_id ORDER BY set_at, request_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER in_order AS burst FROM requests
    WINDOW in_order AS (PARTITION BY feed_id ORDER BY set_at, request_id)
)
SELECT feed_id, min(set_at) AS started_at, max(set_at) AS ended_at,
    first(request_id ORDER BY set_at, request_id) AS first_request_id, count(*) AS request_count
FROM numbered GROUP BY feed_id, burst
"""

STREAM_UNANSWERED_REQUESTS_SQL = f"""
WITH writes AS ({_ON_TIME_WRITES})
SELECT request_id, feed_id, set_at, set_at + INTERVAL 210 SECONDS AS deadline_at
FROM writes request
WHERE flag = 'TRUE' AND NOT EXISTS (
    FROM writes answer
    WHERE answer.feed_id = request.feed_id AND answer.flag = 'FALSE'
        AND answer.set_at BETWEEN request.set_at AND request.set_at + INTERVAL 210 SECONDS
)
"""
