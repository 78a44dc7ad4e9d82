"""Watermarks on tables: the largest event time seen before each row, in arrival order.

A global running maximum in arrival order would need every row in one task. Instead
rows are cut into buckets of consecutive arrival order whose bounds are quantiles of
the arrival time, so every bucket holds about the same number of rows however bursty
the arrivals are:

1. each bucket's maximum (a tiny aggregate, one row per bucket);
2. a prefix maximum over those bucket rows (at most ``buckets`` rows, broadcast);
3. inside each bucket, a running maximum over strictly earlier rows (a window
   partitioned by bucket, so buckets sort in parallel);
4. the watermark is the larger of the two, minus the delay.

This matches the rule "largest event time among strictly earlier records minus the
delay" exactly, as long as the arrival order is a total order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.session import default_parallelism

ROWS_PER_BUCKET = 2_000_000


def arrival_buckets(df: DataFrame, arrival: Column, buckets: int | None = None,
                    out: str = "_bucket") -> DataFrame:
    """Add a bucket index of consecutive arrival ranges with about equal row counts.

    Bounds are approximate quantiles of ``arrival`` (numeric), found in one
    distributed pass; only ``buckets`` numbers come back to the driver. By default there are
    as many as keep each near ROWS_PER_BUCKET rows or below, and some for every task.
    """
    if buckets is None:
        buckets = max(4 * default_parallelism(df.sparkSession), df.count() // ROWS_PER_BUCKET)
    keyed = df.withColumn("_arrival_key", arrival.cast("double"))
    splits = [float("-inf"), float("inf")]
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        bounds = keyed.approxQuantile("_arrival_key", probs, 1.0 / (4 * buckets))
        inner = sorted(set(b for b in bounds if b is not None))
        splits = [float("-inf")] + inner + [float("inf")]
    if len(splits) < 3:
        return keyed.withColumn(out, F.lit(0)).drop("_arrival_key")
    bucketed = Bucketizer(splits=splits, inputCol="_arrival_key", outputCol=out,
                          handleInvalid="keep").transform(keyed)
    return bucketed.withColumn(out, F.col(out).cast("int")).drop("_arrival_key")


def prefix_before(df: DataFrame, values: Mapping[str, Column], order: Sequence[Column | str],
                  arrival: Column, buckets: int | None = None, how: str = "max") -> DataFrame:
    """For each row, the maximum (or sum) of each value over all strictly earlier rows.

    ``order`` must be a total order of the rows (ties would make "earlier" ambiguous);
    ``arrival`` is a numeric column that never decreases along ``order`` and is used to
    cut buckets. Adds one column per entry of ``values``. With ``how="max"`` a row with
    no earlier value gets null; with ``how="sum"`` it gets 0.
    """
    if how not in ("max", "sum"):
        raise ValueError("how must be 'max' or 'sum'")
    agg = F.max if how == "max" else F.sum
    staged = arrival_buckets(df, arrival, buckets, out="_bucket")
    for name, expr in values.items():
        staged = staged.withColumn("_v_" + name, expr)

    per_bucket = staged.groupBy("_bucket").agg(
        *[agg("_v_" + name).alias("_m_" + name) for name in values])
    # One row per bucket: a single ordered window over the few bucket rows.
    before_bucket = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        "_bucket", *[agg("_m_" + name).over(before_bucket).alias("_c_" + name)
                     for name in values])

    in_bucket = (Window.partitionBy("_bucket").orderBy(*order)
                 .rowsBetween(Window.unboundedPreceding, -1))
    within = staged.select(
        "*", *[agg("_v_" + name).over(in_bucket).alias("_w_" + name) for name in values])
    joined = within.join(F.broadcast(carry), "_bucket", "left")
    for name in values:
        c, w = F.col("_c_" + name), F.col("_w_" + name)
        if how == "max":
            joined = joined.withColumn(name, F.greatest(c, w))
        else:
            joined = joined.withColumn(name, F.coalesce(c, F.lit(0)) + F.coalesce(w, F.lit(0)))
    drop = ["_bucket"] + [p + name for name in values for p in ("_v_", "_c_", "_w_")]
    return joined.drop(*drop)


def max_before(df: DataFrame, values: Mapping[str, Column], order: Sequence[Column | str],
               arrival: Column, buckets: int | None = None) -> DataFrame:
    """For each row, the maximum of each value over all strictly earlier rows (or null)."""
    return prefix_before(df, values, order, arrival, buckets, "max")


def watermark_before(df: DataFrame, event_ms: str, order: Sequence[str], arrival: Column,
                     delay_ms: int, out: str = "watermark_ms",
                     buckets: int | None = None) -> DataFrame:
    """Largest event time among strictly earlier rows minus ``delay_ms``; null for the first."""
    with_max = max_before(df, {"_max_before": F.col(event_ms)}, order, arrival, buckets)
    return (with_max.withColumn(out, F.col("_max_before") - F.lit(delay_ms))
            .drop("_max_before"))
