"""Reference SQL (DuckDB) for the session sums, over a view named session_events."""

SESSION_SUMS = r"""
WITH o AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 3
                 THEN 1 ELSE 0 END AS opens
  FROM session_events WINDOW w AS (PARTITION BY session_key ORDER BY ts_ms, seq)
),
s AS (
  SELECT *, sum(opens) OVER (PARTITION BY session_key ORDER BY ts_ms, seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM o
)
SELECT session_key, min(ts_ms) AS session_start, max(ts_ms) + 3 AS session_end,
       sum(n)::BIGINT AS total, count(*)::BIGINT AS events, arg_min(ts_ms, seq) AS first_ts_ms
FROM s GROUP BY session_key, sid
"""

SESSION_SUMS_HOT_KEY = SESSION_SUMS.replace("FROM session_events", "FROM hot_session_events")
