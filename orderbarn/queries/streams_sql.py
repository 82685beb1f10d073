"""DuckDB SQL equivalents of the ``queries.streams`` queries."""

from orderbarn.queries.dashboard_sql import build_summary_sql, utc_day
from orderbarn.queries.documents_sql import (
    LOAD_ORDER_ITEMS,
    LOAD_ORDERS,
    PARSE_ORDERS,
    VALIDATE_ORDERS,
)

STREAM_INGEST_DOCUMENTS = LOAD_ORDERS

STREAM_ORDER_SUMMARY = build_summary_sql(f"({LOAD_ORDERS})", f"({LOAD_ORDER_ITEMS})")

STREAM_JOB_STATUS = """
SELECT j.job_id, count(captured_at) AS captures, min(captured_at) AS first_capture,
       CASE WHEN captures = 0 THEN 'no_capture'
            WHEN epoch_us(first_capture) - epoch_us(requested_at) <= 300000000 THEN 'in_time' ELSE 'late' END AS status
FROM collect_jobs j
LEFT JOIN (SELECT DISTINCT page_id, job_id, captured_at FROM detail_pages
           UNION ALL SELECT DISTINCT doc_id, job_id, captured_at FROM order_documents) c
       ON c.job_id = j.job_id AND captured_at >= requested_at
WHERE run_kind = 'generic'
GROUP BY j.job_id, requested_at
"""

STREAM_LOGIN_REDIRECTS = f"""
SELECT lower(p.platform) AS platform, {utc_day("captured_at")} AS capture_day, count(*) AS pages,
       count(*) FILTER (url ILIKE '%login%') AS redirects,
       count(DISTINCT user_id) FILTER (url ILIKE '%login%' AND user_id != '') AS owners_affected
FROM (SELECT DISTINCT * FROM list_pages) p
GROUP BY 1, 2
"""

STREAM_COLLECTION_SESSIONS = """
WITH captures AS (
    SELECT nullif(user_id, '') AS user_id, job_id, captured_at
    FROM (SELECT DISTINCT page_id, user_id, job_id, captured_at FROM detail_pages
          UNION ALL SELECT DISTINCT page_id, user_id, job_id, captured_at FROM list_pages
          UNION ALL SELECT DISTINCT doc_id, user_id, job_id, captured_at FROM order_documents)
), paused AS (
    SELECT *,
        epoch_us(captured_at) - epoch_us(lag(captured_at) OVER (PARTITION BY user_id ORDER BY captured_at)) AS pause
    FROM captures
)
SELECT user_id, min(captured_at) AS started_at, max(captured_at) AS ended_at, count(*) AS captures,
       count(DISTINCT job_id) AS jobs
FROM (SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY user_id ORDER BY captured_at) AS number
      FROM paused)
GROUP BY user_id, number
"""

STREAM_OVERDUE_PAYMENTS = f"""
WITH changes AS (
    SELECT order_id, status, captured_at, doc_id, nullif(user_id, '') AS user_id, platform, total_amount
    FROM ({PARSE_ORDERS})
    JOIN (SELECT DISTINCT doc_id, captured_at, user_id, platform FROM order_documents) USING (doc_id)
    SEMI JOIN (FROM ({VALIDATE_ORDERS}) WHERE verdict = 'accepted') USING (doc_id)
    QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY order_id ORDER BY captured_at, doc_id)
)
SELECT order_id, captured_at AS unpaid_since, captured_at + INTERVAL 72 HOURS AS due_at, user_id, platform,
       total_amount::VARCHAR::DECIMAL(10, 2) AS total_amount, lead(captured_at) OVER onward AS ended_at,
       lead(status) OVER onward AS next_status
FROM changes
WINDOW onward AS (PARTITION BY order_id ORDER BY captured_at, doc_id)
QUALIFY status = '入金待ち' AND coalesce(ended_at, (SELECT max(captured_at) FROM order_documents)) > due_at
"""
