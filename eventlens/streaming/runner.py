"""Running stream jobs to the end of their input, restartable at any micro-batch.

Queries with state keep it in Spark's state store and append their rows to a table. Jobs without
state can use ``foreachBatch``: each micro-batch gets its batch id and writes its outputs under
``<tables>/batches/batch_id=<id>``. Every write replaces that batch's folder, so a batch that
Spark re-runs after a failure or a restart rewrites the same files: outputs are exactly once even
though a batch may run twice. Spark's own checkpoint records which input files each batch
consumed, so a restart continues at the next unconsumed slice.
"""

from __future__ import annotations

import re
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# State on disk, of which a batch saves only its changes; a join keeps both sides in one store.
ROCKSDB = {"spark.sql.streaming.stateStore.providerClass":
           "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
           "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
           "spark.sql.streaming.join.stateFormatVersion": "3"}
# A row is late by the watermark of the batch it comes in, not by the one before. Spark
# offers this for queries with a single stateful operator.
ONE_WATERMARK = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


@contextmanager
def settings(spark: SparkSession, *values: Mapping[str, str]) -> Iterator[None]:
    """Session settings for the queries started inside; they are put back afterwards."""
    wanted = {key: value for part in values for key, value in part.items()}
    before = {key: spark.conf.get(key, None) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


# Several tasks read the one file of a large slice, each a part of this size at least.
PARTS_OF_SLICES = {"spark.sql.files.openCostInBytes": str(2**18)}
ROWS_PER_STATE_PARTITION = 500_000
PYTHON_ROWS_PER_STATE_PARTITION = 20_000  # of one micro-batch, for Python state functions


def largest(rows: DataFrame, group: Column) -> int:
    """The number of rows of the largest group; 0 without rows."""
    return rows.groupBy(group).count().agg(F.max("count")).first()[0] or 0


def state_partitions(spark: SparkSession, rows: int, each: int = ROWS_PER_STATE_PARTITION) -> dict[str, str]:
    """As many state partitions as ``rows`` of input need, at most the session's number.

    Each one costs every micro-batch some files, and a checkpoint keeps its number for life.
    """
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return {"spark.sql.shuffle.partitions": str(min(most, 1 + rows // each))}


def appended(spark: SparkSession, rows: DataFrame, folder: str, name: str, schema: StructType | str,
             stop_after_batches: int | None = None, partitions: Mapping[str, str] | None = None,
             partition_by: Sequence[str] = ()) -> DataFrame:
    """Run a query with one stateful operator to the end of its input, and read what it wrote.

    The rows are appended to the table ``name`` of ``folder``, which can have partition columns
    (``partition_by``); the query goes on from its checkpoint there if it has run before. The
    slices it replays are in ``folder``/source; their rows give the number of state
    ``partitions``, if none is given.
    """
    if partitions is None:
        partitions = state_partitions(spark, spark.read.parquet(f"{folder}/source").count())
    with settings(spark, ONE_WATERMARK, ROCKSDB, partitions):
        run_query(rows.writeStream.format("parquet").partitionBy(*partition_by)
                  .option("path", f"{folder}/{name}")
                  .option("checkpointLocation", f"{folder}/checkpoints/{name}"), stop_after_batches)
    return spark.read.schema(schema).parquet(f"{folder}/{name}")


class BatchTables:
    """Per-batch Parquet tables of outputs under one folder.

    A batch writes all its parts in one job, into ``<name>/batch_id=<id>/_kind=<part>``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, batch_id: int | None = None) -> str:
        if batch_id is None:
            return f"{self.root}/batches"
        return f"{self.root}/batches/batch_id={batch_id}"

    def write(self, batch_id: int, parts: dict[str, DataFrame]) -> None:
        """Write every part of a batch in one job, replacing what the batch wrote before."""
        merged = None
        for kind, df in parts.items():
            tagged = df.withColumn("_kind", F.lit(kind))
            merged = tagged if merged is None else merged.unionByName(
                tagged, allowMissingColumns=True)
        # Few files for a small batch, many tasks for a large one.
        (merged.hint("rebalance").write.mode("overwrite").partitionBy("_kind")
         .parquet(self.path(batch_id)))

    def read_all(self, kind: str, schema: StructType | str) -> DataFrame:
        """One part of every batch, with its ``batch_id``."""
        full = self.spark.createDataFrame([], schema).schema.add("batch_id", "long").add(
            "_kind", "string")
        try:
            df = self.spark.read.schema(full).parquet(self.path())
        except AnalysisException:
            return self.spark.createDataFrame([], full).drop("_kind")
        return df.where(F.col("_kind") == kind).drop("_kind")


def run_foreach_batch(stream: DataFrame, process: Callable[[DataFrame, int], None],
                      checkpoint: str, stop_after_batches: int | None = None,
                      timeout_s: float | None = None) -> None:
    """Run ``process`` on every micro-batch until the input is used up.

    With ``stop_after_batches`` the query is stopped once that many batches have
    committed (a restart on the same checkpoint then continues from there).
    """
    writer = (stream.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint))
    run_query(writer, stop_after_batches, timeout_s)


def run_query(writer, stop_after_batches: int | None = None, timeout_s: float | None = None):
    if stop_after_batches is None:
        query = writer.trigger(availableNow=True).start()
        if timeout_s is None:
            query.awaitTermination()
        else:
            query.awaitTermination(timeout_s)
        if query.isActive:
            query.stop()
            raise TimeoutError("stream did not finish in time")
        if query.exception() is not None:
            raise query.exception()
        return query
    query = writer.trigger(processingTime="0 seconds").start()
    deadline = float("inf") if timeout_s is None else time.time() + timeout_s
    while time.time() < deadline:
        progress = query.lastProgress
        if progress is not None and progress["batchId"] + 1 >= stop_after_batches:
            break
        if not query.isActive:
            break
        status = query.status
        if (progress is not None and not status["isDataAvailable"]
                and not status["isTriggerActive"]):
            # Fewer slices than requested: everything is consumed already.
            break
        time.sleep(0.05)
    query.stop()
    return query



def run_until_consumed(writer, slices: int, timeout_s: float | None = None):
    """Run a query until its file source has consumed ``slices`` files, then stop it.

    For queries that keep running batches without input (processing-time timers),
    where neither the batch count nor an idle status tells that the input is used up.
    """
    query = writer.trigger(processingTime="0 seconds").start()
    deadline = float("inf") if timeout_s is None else time.time() + timeout_s
    try:
        while time.time() < deadline and query.isActive:
            progress = query.lastProgress
            if progress is not None and progress["sources"]:
                # The file source reports its position as {"logOffset": n}.
                found = re.search(r"logOffset\D*(\d+)", str(progress["sources"][0]["endOffset"]))
                if found and int(found.group(1)) + 1 >= slices:
                    break
            time.sleep(0.05)
        else:
            if query.isActive:
                raise TimeoutError("stream did not consume its input in time")
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
