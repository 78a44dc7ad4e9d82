"""Tables written once under the shared checkpoint folder and read again."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh shared folder and return the written table.

    The lineage ends there, so a lost executor costs the reread of a file and not the
    work before it, and Spark knows the real size of the table when it plans a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROWS_TO_PYTHON = 1000


def limit_batches(spark: SparkSession) -> None:
    """Hand at most ROWS_TO_PYTHON rows at once to Python functions of this session.

    Texts and token ids are long, and both sides hold a whole batch in memory. A lower
    setting of the session stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= ROWS_TO_PYTHON:
        spark.conf.set(key, ROWS_TO_PYTHON)


BROADCAST_ROWS = 2_000_000


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Mark a staged table of a few narrow columns for a broadcast if it has at most
    BROADCAST_ROWS rows, some 100 MB; a larger one is left to a shuffled join."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def text_key(text: Column) -> Column:
    """A digest that tells texts apart; null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def one_of_each(docs: DataFrame, groups: Callable[[DataFrame], DataFrame], largest: bool) -> DataFrame:
    """The rows of ``docs``, all columns, without all but one of each group.

    ``groups`` gets rows of (doc_id, text), in which doc_id is a number of the row's own, and
    returns (row, group). So rows without doc_id, and rows that repeat one, are judged by their
    own texts. The row with the smallest doc_id stays, or with the largest one; one without
    doc_id only if the group has no other.
    """
    rows = staged(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")),
                  "numbered-documents")
    found = staged(groups(rows.select(F.col("row").alias("doc_id"), F.col("doc.text").alias("text"))),
                   "grouped-rows")
    shared = staged(found.groupBy("group").agg(F.count("*").alias("n")).where("n > 1").select("group"),
                    "shared-groups")
    members = staged(found.join(broadcast_if_small(shared), "group"), "group-members")
    doc_id = F.col("doc.doc_id")
    ids = rows.select("row", F.struct(doc_id.isNull(), F.bitwise_not(doc_id) if largest else doc_id,
                                      "row").alias("rank"))
    stays = staged(ids.join(broadcast_if_small(members), "row").groupBy("group")
                   .agg(F.min("rank")["row"].alias("stays")), "staying-rows")
    gone = staged(members.join(broadcast_if_small(stays), "group").where("row != stays").select("row"),
                  "dropped-rows")
    return (rows.join(broadcast_if_small(gone), "row", "left_anti")
            .select(*[F.col("doc")[c].alias(c) for c in docs.columns]))


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
