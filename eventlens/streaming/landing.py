"""Land a live order feed in one table of typed messages, each message once.

Brokers deliver messages again after failures, and replay topics repeat them on purpose.
The stream keeps one small flag per message, by a digest of its bytes, in Spark's state
store, and the file sinks commit each micro-batch once. So neither the size of the batches
nor a crash changes what lands.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.json import DETAIL_FIELDS, decode_messages
from eventlens.plans.orders import DETAILS, ORDERS
from eventlens.streaming.runner import ROCKSDB, run_query, settings

REPLAYED_DETAILS = "order-details-replay"
FEED_TOPICS = (ORDERS, DETAILS, REPLAYED_DETAILS)

MESSAGES = ("kind STRING, topic STRING, partition INT, offset BIGINT, arrival TIMESTAMP, id STRING, "
            "create_time STRING, event_time TIMESTAMP, order_id STRING, order_type STRING, "
            "order_detail STRING")
QUARANTINE = ("topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, "
              "value BINARY, reason STRING")
_ARRIVAL = ["arrival", "topic", "partition", "offset"]


def first_deliveries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of the deliveries in a partition, the earliest one of each message."""
    def firsts(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("message", *_ARRIVAL)])
        message = rows["message"].combine_chunks()
        new = pc.not_equal(message[1:], message[:-1])
        return rows.filter(pa.concat_arrays([pa.array([True]), new]))

    # Batch by batch first, so that a message delivered very often takes little memory.
    found = [firsts(pa.Table.from_batches([batch])) for batch in batches if batch.num_rows]
    if found:
        yield from firsts(pa.concat_tables(found)).to_batches()


def typed_messages(records: DataFrame) -> DataFrame:
    """Raw records of the feed's topics with kind, typed fields and the reason if invalid."""
    kind = F.when(F.col("topic") == ORDERS, F.lit("order")).otherwise(F.lit("detail"))
    return decode_messages(records.where(F.col("topic").isin(*FEED_TOPICS)),
                           ("orderId", *DETAIL_FIELDS)).withColumn("kind", kind)


def landed_messages(records: DataFrame) -> DataFrame:
    """The first delivery of each valid message of a stream of raw records.

    Records must come in arrival order from batch to batch; within one, any order will do.
    """
    columns = [field.split()[0] for field in MESSAGES.split(", ")]
    is_order = (F.col("topic") == ORDERS).cast("string").cast("binary")
    message = F.unhex(F.sha2(F.concat(is_order, F.col("value")), 256))
    # Deliveries of one message meet before they are decoded, which takes most of the time.
    met = records.withColumn("message", message).repartition("message")
    valid = typed_messages(met).where("reason is null").withColumnRenamed("timestamp", "arrival")
    return (valid.select(*columns, "message").mapInArrow(first_deliveries, f"{MESSAGES}, message BINARY")
            .dropDuplicates(["message"]).select(*columns))


def land_order_feed(records: DataFrame, folder: str, stop_after_batches: int | None = None) -> None:
    """Land a stream of raw topic records in the tables messages and quarantine of ``folder``.

    Runs until the input that is there now is used up. Called again on the same folder, also
    after a crash, it goes on where the last commit was. Invalid records go to the quarantine
    as received, each delivery, with the reason. Read both tables with
    :func:`read_landed`, since files of an unfinished batch may lie beside the committed ones.
    """
    invalid = typed_messages(records.repartition("partition", "offset")).where("reason is not null").select(
        "topic", "partition", "offset", "timestamp", "key", "value", "reason")
    with settings(records.sparkSession, ROCKSDB):
        for name, rows in (("messages", landed_messages(records)), ("quarantine", invalid)):
            run_query(rows.writeStream.format("parquet").option("path", f"{folder}/{name}")
                      .option("checkpointLocation", f"{folder}/checkpoints/{name}"),
                      stop_after_batches)


def read_landed(spark: SparkSession, folder: str, name: str = "messages") -> DataFrame:
    """What has been committed to one of the tables of :func:`land_order_feed`."""
    schema = MESSAGES if name == "messages" else QUARANTINE
    return spark.read.schema(schema).parquet(f"{folder}/{name}")
