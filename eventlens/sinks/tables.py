"""Table sinks: staged Parquet tables, labelled outputs and quarantines.

Staging writes a result once to shared storage and reads it back. It cuts the
lineage (a lost executor re-reads the table instead of recomputing the whole plan)
and lets a multi-pass job read cheap, narrow, typed columns instead of decoding the
raw messages again in every pass.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.session import scratch_path


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "errorifexists") -> str:
    """Write a DataFrame as Parquet, optionally partitioned, and return the path."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def materialize(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write to a fresh folder under the shared checkpoint folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def split_quarantine(decoded: DataFrame, name: str,
                     reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Stage decoded records once, split into valid rows and quarantined rows.

    One write, partitioned by outcome: readers of the valid side prune the
    quarantine away at the file listing. Quarantined rows keep their reason and, where
    ``decoded`` has them, the key and value they came with.
    """
    original = [c for c in ("key", "value") if c in decoded.columns]
    decoded = decoded.select(
        *[c for c in decoded.columns if c not in original],
        *[F.when(F.col(reason_col).isNotNull(), F.col(c)).alias(c) for c in original])
    outcome = F.when(F.col(reason_col).isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    staged = materialize(decoded.withColumn("_outcome", outcome), name, ["_outcome"])
    valid = staged.where(F.col("_outcome") == "valid").drop(
        "_outcome", reason_col, *original)
    quarantined = staged.where(F.col("_outcome") == "quarantine").drop("_outcome")
    return valid, quarantined


def write_labelled(df: DataFrame, path: str, label_col: str = "label") -> DataFrame:
    """Deliver several outputs into one table partitioned by their label."""
    write_table(df, path, [label_col])
    return df.sparkSession.read.parquet(path)


def input_position(records: DataFrame) -> str:
    """A name for how far each topic partition has been read; it changes with any new record."""
    ends = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.min("offset").alias("first"), F.max("offset").alias("last"))
    mark = ends.agg(F.count(F.lit(1)).alias("parts"), F.sum("n").alias("n"), F.bit_xor(
        F.xxhash64("topic", "partition", "n", "first", "last")).alias("hash")).first()
    return f"{mark['parts']}-{mark['n'] or 0}-{(mark['hash'] or 0) % 2**64:016x}"


def append_outputs(outputs: Mapping[str, DataFrame], folder: str, run: str | None = None,
                   file_format: str = "parquet") -> dict[str, DataFrame]:
    """Append each output of a job to the table of its name below ``folder``.

    Every run adds one partition ``run=<name>`` per table and changes no earlier one, so
    a table collects the rows of all runs. A partition appears whole, by a rename once it is
    written. With ``run``, a name for the input (see :func:`input_position`), a repeated or
    restarted run writes only the partitions that are missing. Returns the rows of this run.
    """
    run, written = run or uuid.uuid4().hex[:12], {}
    for name, df in outputs.items():
        spark = df.sparkSession
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        table = f"{folder.rstrip('/')}/{name}"
        done = hadoop(f"{table}/run={run}")
        files = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(done):
            attempt = f"{table}/_attempt-{uuid.uuid4().hex[:12]}"  # readers skip such names
            df.write.format(file_format).save(attempt)
            if not files.rename(hadoop(attempt), done):
                raise RuntimeError(f"{attempt} could not be renamed to {done.toString()}")
        written[name] = spark.read.schema(df.schema).format(file_format).load(done.toString())
    return written
