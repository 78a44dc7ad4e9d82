"""Topic sinks: keyless string messages to Kafka topics or to a folder per topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_kafka(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send rows of (topic, value) as keyless messages with Spark's Kafka sink."""
    (messages.select("topic", F.col("value").cast("string").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).save())


def write_topic_folders(messages: DataFrame, path: str, timestamp: str | None = None) -> DataFrame:
    """Write rows of (topic, value) into ``path/topic=<name>/`` and read them back.

    The folder keeps Kafka's record columns with a null key, so the topic readers
    work on it unchanged.
    """
    ts = F.col(timestamp) if timestamp else F.current_timestamp()
    cols = [F.col("topic"), F.lit(None).cast("binary").alias("key"),
            F.col("value").cast("binary").alias("value"), ts.alias("timestamp")]
    if "tick_id" in messages.columns:
        cols.append(F.col("tick_id"))
    messages.select(*cols).write.partitionBy("topic").parquet(path)
    return messages.sparkSession.read.parquet(path)


def read_topic_folders(spark, path: str) -> DataFrame:
    """Messages written by :func:`write_topic_folders`, as (topic, value text)."""
    return spark.read.parquet(path).select("topic", F.col("value").cast("string").alias("value"))
