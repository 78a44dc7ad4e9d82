"""Reference SQL (DuckDB) for the stream jobs, stating their per-batch rules plainly.

Micro-batches are UTC hours of the arrival timestamp (or seq div 65536 for session
events); a batch's watermark comes from the largest event time of strictly earlier
batches only.
"""

from eventlens.plans.orders_sql import _DECODED, _DETAILS

TUMBLING_TYPE_COUNTS_STREAM = "WITH " + _DETAILS + r""",
b AS (SELECT *, epoch_us("timestamp") // 3600000000 AS hb FROM details),
bm AS (SELECT hb, max(event_ms) AS m FROM b GROUP BY hb),
wm AS (SELECT hb, max(m) OVER (ORDER BY hb ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - 10000 AS wm FROM bm)
SELECT order_type, (event_ms // 10000) * 10000 AS window_start,
       (event_ms // 10000) * 10000 + 10000 AS window_end, count(*)::BIGINT AS n
FROM b JOIN wm USING (hb)
WHERE wm IS NULL OR (event_ms // 10000) * 10000 + 10000 > wm
GROUP BY 1, 2, 3
"""

_TEXTS_GIVEN = r"""
  WHERE (topic = 'orders' AND order_id IS NOT NULL)
     OR (topic = 'order-details' AND order_type IS NOT NULL AND order_detail IS NOT NULL)"""

_JOIN_KEPT = r""",
strict AS (
  SELECT *, epoch_us("timestamp") // 3600000000 AS hb FROM valid""" + _TEXTS_GIVEN + r"""
),
bm AS (
  SELECT hb, max(CASE WHEN topic = 'orders' THEN event_ms END) AS mo,
             max(CASE WHEN topic = 'order-details' THEN event_ms END) AS md
  FROM strict GROUP BY hb
),
all_hours AS (
  SELECT DISTINCT epoch_us("timestamp") // 3600000000 AS hb FROM valid
),
marks AS (
  SELECT h.hb, (SELECT max(mo) FROM bm WHERE bm.hb < h.hb) AS mo,
               (SELECT max(md) FROM bm WHERE bm.hb < h.hb) AS md
  FROM all_hours h
)"""

ORDER_TYPE_COUNTS_STREAM = "WITH " + _DECODED + _JOIN_KEPT + r""",
kept AS (
  SELECT s.* FROM strict s JOIN marks m USING (hb)
  WHERE m.mo IS NULL OR m.md IS NULL
     OR (s.event_ms // 5000) * 5000 + 5000 > least(m.mo, m.md) - 60000
)
SELECT d.order_type, (o.event_ms // 10000) * 10000 AS window_start,
       (o.event_ms // 10000) * 10000 + 10000 AS window_end, count(*)::BIGINT AS pairs
FROM kept o JOIN kept d
  ON o.topic = 'orders' AND d.topic = 'order-details' AND o.id = d.id
 AND o.event_ms // 5000 = d.event_ms // 5000
GROUP BY 1, 2, 3
"""

ORDER_DETAIL_JOIN_STREAM = "WITH " + _DECODED + _JOIN_KEPT.replace(_TEXTS_GIVEN, "") + r""",
kept AS (
  SELECT v.*, epoch_us(v."timestamp") // 3600000000 AS hb2 FROM valid v
  JOIN marks m ON m.hb = epoch_us(v."timestamp") // 3600000000
  WHERE m.mo IS NULL OR m.md IS NULL
     OR (v.event_ms // 5000) * 5000 + 5000 > least(m.mo, m.md) - 60000
)
SELECT o.id, o.create_time, o.order_id, d.order_type, d.order_detail, 1 AS one,
       (o.event_ms // 5000) * 5000 AS window_start
FROM kept o JOIN kept d
  ON o.topic = 'orders' AND d.topic = 'order-details' AND o.id = d.id
 AND o.event_ms // 5000 = d.event_ms // 5000
"""

_HOURLY_DETAILS = "WITH " + _DETAILS + r""",
b AS (SELECT *, epoch_us("timestamp") // 3600000000 AS hb,
             (event_ms // 10000) * 10000 AS window_start FROM details),
bm AS (SELECT hb, max(event_ms) AS m FROM b GROUP BY hb),
wm AS (SELECT hb, max(m) OVER (ORDER BY hb ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  - 10000 AS wm FROM bm)"""

ORDER_IDS_WITH_LATE_STREAM = _HOURLY_DETAILS + r"""
SELECT order_type, window_start, window_start + 10000 AS window_end,
       list(id ORDER BY "timestamp", "partition", "offset") AS ids, count(*)::BIGINT AS n_ids
FROM b JOIN wm USING (hb)
WHERE wm IS NULL OR wm < window_start + 20000
GROUP BY 1, 2, 3
"""

TOO_LATE_DETAILS_STREAM = _HOURLY_DETAILS + r"""
SELECT "partition", "offset", "timestamp" AS arrival, id, create_time, order_type, order_detail
FROM b JOIN wm USING (hb) WHERE wm >= window_start + 20000
"""

SESSION_SUMS_STREAM = r"""
WITH b AS (SELECT *, seq // 65536 AS sb FROM session_events),
bm AS (SELECT sb, max(ts_ms) AS m FROM b GROUP BY sb),
wm AS (SELECT sb, max(m) OVER (ORDER BY sb ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                  AS wm FROM bm),
kept AS (SELECT b.* FROM b JOIN wm USING (sb) WHERE wm IS NULL OR ts_ms + 3 > wm),
o AS (
  SELECT *, CASE WHEN lag(ts_ms) OVER w IS NULL OR ts_ms - lag(ts_ms) OVER w > 3
                 THEN 1 ELSE 0 END AS opens
  FROM kept WINDOW w AS (PARTITION BY session_key ORDER BY ts_ms, seq)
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

REPLAY_TABLE_STREAM = r"""
SELECT seq, session_key, ts_ms, n, make_timestamp(ts_ms * 1000) AS event_time
FROM session_events
"""

RESUME_TOPIC_AFTER_STOP = r"""
SELECT topic, "partition", "offset", "timestamp", key, value FROM feed_records
WHERE topic = 'order-details'
"""

LAND_ORDER_FEED_STREAM = "WITH " + _DECODED.replace(
    "topic IN ('orders', 'order-details')",
    "topic IN ('orders', 'order-details', 'order-details-replay')") + r""",
deliveries AS (
  SELECT v.*, CASE WHEN topic = 'orders' THEN 'order' ELSE 'detail' END AS kind, f.value
  FROM valid v JOIN feed_records f USING (topic, "partition", "offset")
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY kind, value
                               ORDER BY "timestamp", topic, "partition", "offset") AS delivery
  FROM deliveries
)
SELECT kind, topic, "partition", "offset", "timestamp" AS arrival, id, create_time,
       make_timestamp(event_ms * 1000) AS event_time, order_id, order_type, order_detail
FROM numbered WHERE delivery = 1
"""
