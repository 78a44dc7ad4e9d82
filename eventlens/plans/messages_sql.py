"""Reference SQL (DuckDB) for decoding, topic reads and the feed producer.

Views: feed_records and order_ticks. A field's text is its string, or a number's
decimal text; anything else is null.
"""

from eventlens.plans.orders_sql import _DECODED


def _text(field: str) -> str:
    return (f"CASE WHEN json_type(j->'{field}') IN ('VARCHAR', 'UBIGINT', 'BIGINT', 'HUGEINT', "
            f"'DOUBLE') THEN j->>'{field}' END")


_PARSED = r"""
parsed AS (
  SELECT topic, "partition", "offset", value, try_cast(decode(value) AS JSON) AS j
  FROM feed_records
),
objects AS (
  SELECT *, CASE WHEN json_type(j) = 'OBJECT' THEN j END AS o FROM parsed
)"""

DECODE_JSON_BY_NAME = "WITH " + _PARSED + f"""
SELECT "partition", "offset",
  {_text('id').replace('j->', 'o->')} AS id,
  {_text('createTime').replace('j->', 'o->')} AS create_time,
  {_text('orderType').replace('j->', 'o->')} AS order_type,
  {_text('orderDetail').replace('j->', 'o->')} AS order_detail,
  CASE WHEN o IS NOT NULL THEN list_sort(json_keys(o)) END AS field_names
FROM objects WHERE topic = 'order-details'
"""

PROJECT_ORDER_FIELDS = "WITH " + _PARSED + f"""
SELECT "partition", "offset",
  {_text('id').replace('j->', 'o->')} AS id,
  {_text('createTime').replace('j->', 'o->')} AS create_time,
  {_text('orderId').replace('j->', 'o->')} AS order_id,
  1 AS one
FROM objects WHERE topic = 'orders'
"""

DECODE_TYPED_ORDERS = "WITH " + _DECODED + r"""
SELECT "partition", "offset", id, create_time, order_id,
       make_timestamp(event_ms * 1000) AS event_time
FROM valid WHERE topic = 'orders'
"""

DECODE_TYPED_DETAILS = "WITH " + _DECODED + r"""
SELECT "partition", "offset", id, create_time, order_type, order_detail,
       make_timestamp(event_ms * 1000) AS event_time
FROM valid WHERE topic = 'order-details'
"""

DECODE_AS_TEXT = r"""
SELECT topic, "partition", "offset", decode(value) AS text FROM feed_records
"""

PARSE_CREATE_TIME = "WITH " + _PARSED + r"""
SELECT topic, "partition", "offset", o->>'createTime' AS create_time,
  CASE WHEN regexp_full_match(o->>'createTime', '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN epoch_ms(try_strptime(o->>'createTime', '%Y-%m-%d %H:%M:%S')) - 28800000 END
       AS event_ms
FROM objects
WHERE topic IN ('orders', 'order-details') AND json_type(o->'createTime') = 'VARCHAR'
"""

READ_TOPIC_EARLIEST = r"""
SELECT topic, "partition", "offset", "timestamp", key, value FROM feed_records
WHERE topic = 'order-details'
"""

READ_TOPIC_FROM_OFFSETS = r"""
SELECT topic, "partition", "offset", "timestamp", key, value FROM feed_records
WHERE topic = 'order-details' AND "offset" >= 100
"""

READ_TOPIC_PATTERN = r"""
SELECT topic, "partition", "offset", "timestamp", key, value FROM feed_records
WHERE regexp_full_match(topic, 'order-details.*')
"""

WRITE_TOPIC_MESSAGES = r"""
SELECT topic || '-copy' AS topic, decode(value) AS value FROM feed_records
WHERE topic IN ('orders', 'order-details') AND value IS NOT NULL
"""

DETAIL_WORD_COUNTS = "WITH " + _DECODED + r"""
SELECT word, count(*)::BIGINT AS n FROM (
  SELECT unnest(list_filter(regexp_split_to_array(lower(replace(order_detail, chr(304), 'i' || chr(775))), '[^A-Za-z0-9_]+'),
                            lambda x: x <> '')) AS word
  FROM valid WHERE topic = 'order-details' AND order_detail IS NOT NULL
) GROUP BY word
"""

ENCODE_ORDER_FEED = r"""
WITH t AS (
  SELECT tick_id, created_at,
         strftime(make_timestamp(epoch_us(created_at) + 28800000000), '%Y-%m-%d %H:%M:%S') AS ct,
         CASE tick_id % 3 WHEN 0 THEN 'a' WHEN 1 THEN 'b' ELSE 'c' END AS kind
  FROM order_ticks
)
SELECT 'orders' AS topic, tick_id,
       '{"id":"' || tick_id || '","createTime":"' || ct || '","orderId":"' || tick_id || '"}'
         AS value,
       created_at AS send_at
FROM t
UNION ALL
SELECT 'order-details', tick_id,
       '{"id":"' || tick_id || '","createTime":"' || ct || '","orderType":"' || kind
         || '","orderDetail":"detail-' || tick_id || '"}',
       CASE WHEN tick_id % 100 = 0 THEN created_at + INTERVAL 60 SECOND ELSE created_at END
FROM t
"""
