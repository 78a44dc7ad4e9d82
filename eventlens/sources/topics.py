"""Topic records: Kafka topics, or folders of Parquet holding Kafka's record columns.

A record has ``topic, partition, offset, timestamp, key, value`` exactly as a Kafka
consumer sees them. With ``bootstrap_servers`` the reader uses Spark's Kafka source
(its connector jar must be on the class path); otherwise it reads a Parquet folder of
the same columns, with the topic, pattern and offset choices applied as filters that
reach the Parquet scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_COLUMNS = ("topic", "partition", "offset", "timestamp", "key", "value")


def _record_columns(df: DataFrame) -> DataFrame:
    return df.select(*RECORD_COLUMNS)


def kafka_options(bootstrap_servers: str, topics: Iterable[str] | None = None,
                  pattern: str | None = None,
                  start_offsets: Mapping[str, Mapping[int, int]] | None = None) -> dict:
    """Options for Spark's Kafka source that select topics and starting offsets."""
    opts = {"kafka.bootstrap.servers": bootstrap_servers}
    if pattern is not None:
        opts["subscribePattern"] = pattern
    else:
        opts["subscribe"] = ",".join(topics or [])
    if start_offsets:
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in start_offsets.items()})
    else:
        opts["startingOffsets"] = "earliest"
    return opts


def read_topics(spark: SparkSession, path: str | None = None, *,
                topics: Iterable[str] | None = None, pattern: str | None = None,
                start_offsets: Mapping[int, int] | None = None, default_start: int = 0,
                bootstrap_servers: str | None = None) -> DataFrame:
    """Every record of the chosen topics from the earliest (or given) offsets.

    ``topics`` names topics exactly; ``pattern`` is a regular expression that must
    match the whole topic name. ``start_offsets`` maps partition to its first offset
    (inclusive); partitions not named start at ``default_start``. Nothing is decoded,
    filtered or deduplicated beyond that.
    """
    topic_list = list(topics) if topics is not None else None
    if bootstrap_servers:
        per_topic = None
        if start_offsets and topic_list:
            per_topic = {t: dict(start_offsets) for t in topic_list}
        reader = spark.read.format("kafka").options(
            **kafka_options(bootstrap_servers, topic_list, pattern, per_topic))
        return _record_columns(reader.load())

    df = spark.read.parquet(path)
    if topic_list is not None:
        df = df.where(F.col("topic").isin(topic_list))
    if pattern is not None:
        df = df.where(F.col("topic").rlike("^(?:" + pattern + ")$"))
    if start_offsets or default_start:
        first = F.lit(int(default_start))
        if start_offsets:
            mapping = F.create_map(*[x for p, o in sorted(start_offsets.items())
                                     for x in (F.lit(int(p)), F.lit(int(o)))])
            first = F.coalesce(mapping[F.col("partition")], first)
        df = df.where(F.col("offset") >= first)
    return _record_columns(df)


def stream_topics(spark: SparkSession, bootstrap_servers: str, *,
                  topics: Iterable[str] | None = None, pattern: str | None = None,
                  start_offsets: Mapping[str, Mapping[int, int]] | None = None) -> DataFrame:
    """The same topics as an unbounded stream from a Kafka cluster.

    Offsets are tracked in the query's checkpoint, so a restart on the same
    checkpoint location continues from the committed position.
    """
    reader = spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, topics, pattern, start_offsets))
    return _record_columns(reader.load())
