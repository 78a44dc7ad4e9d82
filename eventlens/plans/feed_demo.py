"""The order-feed producer: scheduled orders published as two JSON topics.

Each order tick becomes one message on ``orders`` and one on ``order-details``.
Every hundredth detail is sent a minute late, which is what the late-aware jobs
downstream must cope with. The jobs here publish the feed and run the join-and-count
and the late-aware lists on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import DEFAULT_OFFSET, format_local_time
from eventlens.plans import orders as O
from eventlens.session import scratch_path
from eventlens.sinks.topics import write_topic_folders

ORDERS = "orders"
DETAILS = "order-details"

# Order types by tick_id modulo 3 (0, 1, 2), and the lateness of delayed details.
ORDER_TYPES = ("a", "b", "c")
DELAY_EVERY = 100
DELAY_S = 60


def encode_order_feed(ticks: DataFrame, offset: str = DEFAULT_OFFSET) -> DataFrame:
    """topic, tick_id, value (exact JSON text) and send_at for every tick and topic."""
    i = F.col("tick_id").cast("string")
    t = format_local_time(F.col("created_at"), offset)
    kind = F.pmod(F.col("tick_id"), F.lit(3))
    order_type = (F.when(kind == 0, F.lit(ORDER_TYPES[0])).when(kind == 1, F.lit(ORDER_TYPES[1]))
                  .otherwise(F.lit(ORDER_TYPES[2])))
    order_json = F.to_json(F.struct(i.alias("id"), t.alias("createTime"), i.alias("orderId")))
    detail_json = F.to_json(F.struct(i.alias("id"), t.alias("createTime"),
                                     order_type.alias("orderType"),
                                     F.concat(F.lit("detail-"), i).alias("orderDetail")))
    delayed = F.pmod(F.col("tick_id"), F.lit(DELAY_EVERY)) == 0
    detail_at = F.when(delayed, F.col("created_at") + F.expr(f"INTERVAL {DELAY_S} SECONDS")) \
        .otherwise(F.col("created_at"))
    orders = ticks.select(F.lit(ORDERS).alias("topic"), "tick_id", order_json.alias("value"),
                          F.col("created_at").alias("send_at"))
    details = ticks.select(F.lit(DETAILS).alias("topic"), "tick_id", detail_json.alias("value"),
                           detail_at.alias("send_at"))
    return orders.unionByName(details)


def publish_order_feed(ticks: DataFrame, path: str | None = None) -> DataFrame:
    """Write the messages as keyless records into a folder per topic below ``path``.

    Returns the written messages with the columns of :func:`encode_order_feed`.
    """
    feed = encode_order_feed(ticks)
    target = path or scratch_path(ticks.sparkSession, "order-feed")
    written = write_topic_folders(feed, target, timestamp="send_at")
    return written.select("topic", "tick_id", F.col("value").cast("string").alias("value"),
                          F.col("timestamp").alias("send_at"))


def feed_as_records(feed: DataFrame) -> DataFrame:
    """Encoded messages as topic records that arrive at their send time.

    Ties in arrival go orders first, then by tick id: partition 0, offset = tick id,
    and ``_topic_rank`` orders the two topics.
    """
    return feed.select(
        "topic", F.lit(0).cast("int").alias("partition"), F.col("tick_id").alias("offset"),
        F.col("send_at").alias("timestamp"), F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.when(F.col("topic") == ORDERS, 0).otherwise(1).alias("_topic_rank"))


def order_type_counts_from_ticks(ticks: DataFrame) -> DataFrame:
    records = feed_as_records(encode_order_feed(ticks))
    return O.order_type_counts(records,
                               arrival_order=("timestamp", "_topic_rank", "partition", "offset"))


def order_ids_with_late_from_ticks(ticks: DataFrame) -> DataFrame:
    """Late-aware per-type id lists on the published details; too-late rows set aside."""
    records = feed_as_records(encode_order_feed(ticks))
    return O.order_ids_with_late(records)
