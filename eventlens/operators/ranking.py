"""Ranks, sorts and per-group top-n that stay parallel with skewed values.

A ranking window without a partition (``rank().over(orderBy(x))``) moves every row
into one task. Here the rank of a value is computed on the table of distinct values
(which has no hot rows) as a prefix sum of counts, then joined back; a value held by
a third of all rows is collapsed by the partial aggregation before any shuffle, and
adaptive execution splits the join partition it lands in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.watermark import prefix_before


def rank_desc(df: DataFrame, value: str, out: str = "rank",
              buckets: int | None = None) -> DataFrame:
    """Add ``out`` = 1 + number of rows with a strictly larger ``value``.

    Null values come last, ranked 1 + the number of non-null rows.
    """
    counts = (df.where(F.col(value).isNotNull()).groupBy(value)
              .agg(F.count(F.lit(1)).alias("_count")))
    # Distinct values in descending order: bucket on the negated value.
    above = prefix_before(counts, {"_above": F.col("_count")}, [F.col(value).desc()],
                          -F.col(value).cast("double"), buckets, how="sum")
    ranked = above.select(value, (F.col("_above") + F.lit(1)).cast("bigint").alias(out))
    non_null = counts.agg(F.sum("_count")).first()[0] or 0
    joined = df.join(ranked, value, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(non_null + 1).cast("bigint")))


def top_n_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    out: str = "pos") -> DataFrame:
    """The first ``n`` rows of each group in ``order``, numbered 1..n in ``out``.

    Spark plans a partial group limit before the shuffle, so a hot group sends at
    most ``n`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= n)
            .withColumn(out, F.col(out).cast("int")))


def global_sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """A total order over all rows, range-partitioned across tasks (never one task)."""
    return df.orderBy(*order)
