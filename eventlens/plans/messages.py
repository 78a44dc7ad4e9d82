"""Message decoding jobs: schemaless field picks, typed rows with quarantine, raw text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.json import (DETAIL_FIELDS, ORDER_FIELDS, computed_once,
                                      decode_messages, field_names, picked_string, picked_text,
                                      snake, value_text, with_fields)
from eventlens.functions.time import parse_local_time_ms
from eventlens.sinks.tables import materialize, split_quarantine

ORDERS = "orders"
DETAILS = "order-details"


def decode_json_by_name(records: DataFrame, topic: str = DETAILS) -> DataFrame:
    """Fields picked by exact name from each record's JSON tree, with all its field names.

    A string is returned as is, a number as its decimal text; anything else is null.
    Records that are not a JSON object (tombstones, truncated text) give nulls.
    """
    names = ["id", "createTime", "orderType", "orderDetail"]
    df = with_fields(records.where(F.col("topic") == topic), names)
    return df.select("partition", "offset",
                     *[picked_text(n).alias(snake(n)) for n in names],
                     field_names().alias("field_names"))


def project_order_fields(records: DataFrame, topic: str = ORDERS) -> DataFrame:
    """id, createTime and orderId of each order record as text, plus the constant 1."""
    names = ["id", "createTime", "orderId"]
    df = with_fields(records.where(F.col("topic") == topic), names)
    return df.select("partition", "offset", *[picked_text(n).alias(snake(n)) for n in names],
                     F.lit(1).cast("int").alias("one"))


def decode_typed(records: DataFrame, topic: str, fields, name: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows of one topic, staged once; invalid records quarantined with a reason."""
    decoded = decode_messages(records.where(F.col("topic") == topic), fields)
    return split_quarantine(decoded.drop("key", "value"), name)


def decode_typed_orders(records: DataFrame) -> DataFrame:
    valid, _ = decode_typed(records, ORDERS, ORDER_FIELDS, "typed-orders")
    return valid.select("partition", "offset", "id", "create_time", "order_id", "event_time")


def decode_typed_details(records: DataFrame) -> DataFrame:
    valid, _ = decode_typed(records, DETAILS, DETAIL_FIELDS, "typed-details")
    return valid.select("partition", "offset", "id", "create_time", "order_type",
                        "order_detail", "event_time")


def feed_quarantine(records: DataFrame, topics=(ORDERS, DETAILS)) -> DataFrame:
    """The invalid records of the topics as received, each with the reason, as a table.

    The table is written under the checkpoint folder and read back.
    """
    decoded = decode_messages(records.where(F.col("topic").isin(*topics)), ())
    return materialize(decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", "key", "value", "reason"), "feed-quarantine")


def decode_as_text(records: DataFrame) -> DataFrame:
    """Each value as UTF-8 text (invalid bytes become U+FFFD); nothing else changes."""
    return records.select("topic", "partition", "offset", value_text(F.col("value")).alias("text"))


def parse_create_time(records: DataFrame, topics=(ORDERS, DETAILS)) -> DataFrame:
    """The createTime text of each message read at UTC+8 (null when not a real time)."""
    df = with_fields(records.where(F.col("topic").isin(*topics)), ["createTime"])
    df = df.withColumn("create_time", picked_string("createTime"))
    df = computed_once(df.select("topic", "partition", "offset", "create_time"), ["create_time"])
    return df.where("create_time is not null").select("topic", "partition", "offset", "create_time",
                     parse_local_time_ms(F.col("create_time")).alias("event_ms"))
