"""Reference SQL (DuckDB) for the order-feed jobs, over a view named feed_records.

Each constant states what one job returns, written the plain way: global window
functions in arrival order and a direct join. Tests run these on small tables and
compare them with the Spark jobs.
"""

# Decoding shared by all statements: a record is valid when its value is a JSON
# object with an id that is a string or number and a createTime that is a real
# 'yyyy-MM-dd HH:mm:ss' local time at UTC+8.
_DECODED = r"""
raw AS (
  SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS txt
  FROM feed_records WHERE topic IN ('orders', 'order-details')
),
parsed AS (SELECT *, try_cast(txt AS JSON) AS j FROM raw),
fields AS (
  SELECT topic, "partition", "offset", "timestamp",
    CASE WHEN json_type(j->'id') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE')
         THEN j->>'id' END AS id,
    CASE WHEN json_type(j->'createTime') = 'VARCHAR' THEN j->>'createTime' END AS create_time,
    CASE WHEN json_type(j->'orderId') = 'VARCHAR' THEN j->>'orderId' END AS order_id,
    CASE WHEN json_type(j->'orderType') = 'VARCHAR' THEN j->>'orderType' END AS order_type,
    CASE WHEN json_type(j->'orderDetail') = 'VARCHAR' THEN j->>'orderDetail' END AS order_detail
  FROM parsed WHERE json_type(j) = 'OBJECT'
),
valid AS (
  SELECT *, epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) - 28800000 AS event_ms
  FROM fields
  WHERE id IS NOT NULL
    AND regexp_full_match(create_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(create_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL
)"""

_DETAILS = _DECODED + r""",
details AS (SELECT * FROM valid WHERE topic = 'order-details' AND order_type IS NOT NULL)"""

_TAGGED = _DETAILS + r""",
wm AS (
  SELECT *, max(event_ms) OVER (ORDER BY "timestamp", "partition", "offset"
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 10000 AS watermark_ms,
         (event_ms // 10000) * 10000 AS window_start
  FROM details
),
tagged AS (
  SELECT *, CASE WHEN watermark_ms IS NULL OR watermark_ms < window_start + 10000 THEN 'on_time'
                 WHEN watermark_ms < window_start + 20000 THEN 'late_accepted'
                 ELSE 'too_late' END AS status
  FROM wm
)"""

ORDER_DETAIL_WINDOW_JOIN = "WITH " + _DECODED + r"""
SELECT o.id, o.create_time, o.order_id, d.order_type, d.order_detail, 1 AS one,
       (o.event_ms // 5000) * 5000 AS window_start
FROM valid o JOIN valid d
  ON o.topic = 'orders' AND d.topic = 'order-details' AND o.id = d.id
 AND o.event_ms // 5000 = d.event_ms // 5000
"""

_MARKED = _DECODED + r""",
both_sides AS (
  SELECT * FROM valid
  WHERE (topic = 'orders' AND order_id IS NOT NULL)
     OR (topic = 'order-details' AND order_type IS NOT NULL AND order_detail IS NOT NULL)
),
marks AS (
  SELECT *,
    max(CASE WHEN topic = 'orders' THEN event_ms END) OVER w AS max_orders,
    max(CASE WHEN topic = 'order-details' THEN event_ms END) OVER w AS max_details
  FROM both_sides
  WINDOW w AS (ORDER BY "timestamp", topic, "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""

ORDER_TYPE_COUNTS = "WITH " + _MARKED + r""",
kept AS (
  SELECT * FROM marks
  WHERE max_orders IS NULL OR max_details IS NULL
     OR (event_ms // 5000) * 5000 + 5000 > least(max_orders, max_details) - 60000
)
SELECT d.order_type, (o.event_ms // 10000) * 10000 AS window_start,
       (o.event_ms // 10000) * 10000 + 10000 AS window_end, count(*)::BIGINT AS pairs
FROM kept o JOIN kept d
  ON o.topic = 'orders' AND d.topic = 'order-details' AND o.id = d.id
 AND o.event_ms // 5000 = d.event_ms // 5000
GROUP BY 1, 2, 3
"""

TUMBLING_TYPE_COUNTS = "WITH " + _DETAILS + r"""
SELECT order_type, (event_ms // 10000) * 10000 AS window_start,
       (event_ms // 10000) * 10000 + 10000 AS window_end, count(*)::BIGINT AS n
FROM details GROUP BY 1, 2, 3
"""

TUMBLING_ID_LISTS = "WITH " + _DETAILS + r"""
SELECT order_type, (event_ms // 10000) * 10000 AS window_start,
       (event_ms // 10000) * 10000 + 10000 AS window_end,
       list(id ORDER BY "timestamp", "partition", "offset") AS ids, count(*)::BIGINT AS n_ids
FROM details GROUP BY 1, 2, 3
"""

ASSIGN_TUMBLING_WINDOWS = "WITH " + _DETAILS + r"""
SELECT "partition", "offset", event_ms, (event_ms // 10000) * 10000 AS window_start,
       (event_ms // 10000) * 10000 + 10000 AS window_end
FROM details
"""

RUNNING_WATERMARK = "WITH " + _TAGGED + r"""
SELECT "partition", "offset", event_ms, watermark_ms FROM tagged
"""

LATENESS_STATUS = "WITH " + _TAGGED + r"""
SELECT "partition", "offset", id, order_type, window_start, watermark_ms, status FROM tagged
"""

ORDER_IDS_WITH_LATE = "WITH " + _TAGGED + r"""
SELECT order_type, window_start, window_start + 10000 AS window_end,
       list(id ORDER BY "timestamp", "partition", "offset") AS ids, count(*)::BIGINT AS n_ids
FROM tagged WHERE status <> 'too_late' GROUP BY 1, 2, 3
"""

TOO_LATE_DETAILS = "WITH " + _TAGGED + r"""
SELECT "partition", "offset", "timestamp" AS arrival, id, create_time, order_type, order_detail
FROM tagged WHERE status = 'too_late'
"""

ORDER_ID_LIST_REVISIONS = "WITH " + _TAGGED + r""",
accepted AS (
  SELECT *, row_number() OVER (PARTITION BY order_type, window_start
                               ORDER BY "timestamp", "partition", "offset") AS pos
  FROM tagged WHERE status <> 'too_late'
),
emits AS (
  SELECT order_type, window_start, pos FROM accepted WHERE status = 'late_accepted'
  UNION ALL
  SELECT order_type, window_start, max(pos) FROM accepted WHERE status = 'on_time'
  GROUP BY 1, 2
),
numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY order_type, window_start ORDER BY pos) - 1)::INT
            AS revision
  FROM emits
)
SELECT n.order_type, n.window_start, n.window_start + 10000 AS window_end, n.revision,
       list(a.id ORDER BY a.pos) AS ids, count(*)::BIGINT AS n_ids
FROM numbered n JOIN accepted a
  ON a.order_type = n.order_type AND a.window_start = n.window_start AND a.pos <= n.pos
GROUP BY 1, 2, 3, 4
"""

LABELLED_OUTPUT = "WITH " + _TAGGED + r"""
SELECT 'count' AS label, order_type, window_start, count(*)::BIGINT AS id_count
FROM tagged WHERE status <> 'too_late' GROUP BY 2, 3
UNION ALL
SELECT 'late', order_type, window_start, count(*)::BIGINT
FROM tagged WHERE status = 'too_late' GROUP BY 2, 3
"""

FEED_LATE_AUDIT = "WITH " + _DECODED + r""",
marks AS (
  SELECT *, max(event_ms) OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM valid
)
SELECT topic, "partition", "offset", "timestamp" AS arrival, id, create_time
FROM marks WHERE (event_ms // 5000) * 5000 + 5000 <= max_before - 60000
"""

ORDER_PAIRING_AUDIT = "WITH " + _MARKED + r""",
r AS (
  SELECT topic, "partition", "offset", id, (event_ms // 5000) * 5000 AS window_start,
         coalesce((event_ms // 5000) * 5000 + 5000 <= least(max_orders, max_details) - 60000
                  AND max_orders IS NOT NULL AND max_details IS NOT NULL, false) AS late
  FROM marks
),
p AS (
  SELECT r.*, CASE WHEN late THEN 0 ELSE (
           SELECT count(*) FROM r o WHERE o.topic <> r.topic AND o.id = r.id
              AND o.window_start = r.window_start AND NOT o.late) END AS pairs,
         (SELECT count(*) FROM r o WHERE o.topic <> r.topic AND o.id = r.id) AS others
  FROM r
)
SELECT topic, "partition", "offset", id, window_start, pairs,
       CASE WHEN late THEN 'late' WHEN pairs > 0 THEN 'paired'
            WHEN others > 0 THEN 'elsewhere' ELSE 'missing' END AS outcome
FROM p
"""

WATERMARK_DELAY_LOSSES = "WITH " + _DECODED + r""",
marks AS (
  SELECT *, max(event_ms) OVER (PARTITION BY topic ORDER BY "timestamp", "partition", "offset"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM valid
),
needs AS (
  SELECT topic, CASE WHEN max_before >= (event_ms // 5000) * 5000 + 5000
                     THEN (max_before - (event_ms // 5000) * 5000 - 5000) // 1000 + 1
                     ELSE 0 END AS delay_s
  FROM marks
)
SELECT topic, delay_s, count(*) AS records,
       (SELECT count(*) FROM needs more
        WHERE more.topic = needs.topic AND more.delay_s > needs.delay_s) AS late_records
FROM needs GROUP BY topic, delay_s
"""

ORDER_TYPE_COUNTS_JOIN_LATE = """
SELECT '' AS id, '' AS create_time, '' AS order_id, '' AS order_type, '' AS order_detail,
       1 AS one, 0::BIGINT AS window_start
WHERE false
"""
