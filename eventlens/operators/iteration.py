"""Feedback loops on tables: apply a step to each row until it leaves the loop.

A recursive CTE or a driver loop of one step per pass would need as many Spark
passes as the deepest row has steps. Here each pass runs up to K steps per row
inside one JVM expression (two nested ``aggregate`` loops), rows that
left the loop are written out, and only the rows still looping go on to the next
pass with a larger K. Passes grow as log(depth); no depth cap cuts a row short.
Between passes the looping rows are checkpointed to the shared checkpoint folder,
so the lineage stays short and a lost executor only repeats one pass.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.session import checkpoint_root, scratch_path

MOST_STEPS = 1 << 24  # of one row in one pass

Step = Callable[[Column], Column]


def _run_steps(value: Column, steps: Column, step: Step, keep_going: Step, k: int) -> Column:
    init = F.struct(value.alias("v"), steps.alias("steps"), F.lit(False).alias("done"))

    def merge(acc: Column, _slot: Column) -> Column:
        nxt = step(acc["v"])
        moved = F.struct(nxt.alias("v"), (acc["steps"] + 1).alias("steps"),
                         (~F.coalesce(keep_going(nxt), F.lit(False))).alias("done"))
        return F.when(acc["done"], acc).otherwise(moved)

    # Two nested loops of equal length, so k steps need no array of k slots.
    slots = F.array_repeat(F.lit(0), math.isqrt(k - 1) + 1)
    return F.aggregate(slots, init, lambda acc, _slot: F.when(acc["done"], acc).otherwise(
        F.aggregate(slots, acc, merge)))


def iterate_until(df: DataFrame, value: str, step: Step, keep_going: Step,
                  keep: Sequence[str] = (), first_pass_steps: int = 64) -> DataFrame:
    """Loop each row's ``value`` through ``step`` until ``keep_going`` is false.

    The step runs before the test, so every row takes at least one step. Returns the
    ``keep`` columns, ``final_value`` and ``steps`` (the number of steps taken). Rows
    with a null value are left out. However deep a row is, it runs until it leaves the loop.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    out_path = scratch_path(spark, "iteration-results")
    current = df.where(F.col(value).isNotNull()).select(
        *keep, F.col(value).alias("_v"), F.lit(0).cast("bigint").alias("_steps"))
    k = max(1, int(first_pass_steps))
    while True:
        ran = current.select(*keep, _run_steps(F.col("_v"), F.col("_steps"), step, keep_going,
                                               k).alias("_acc"))
        ran = ran.select(*keep, F.col("_acc.v").alias("_v"),
                         F.col("_acc.steps").alias("_steps"), F.col("_acc.done").alias("_done"))
        ran = ran.checkpoint(eager=True)
        (ran.where(F.col("_done")).select(*keep, F.col("_v").alias("final_value"),
                                          F.col("_steps").alias("steps"))
         .write.mode("append").parquet(out_path))
        current = ran.where(~F.col("_done")).select(*keep, "_v", "_steps")
        if current.isEmpty():
            return spark.read.parquet(out_path)
        k = min(4 * k, MOST_STEPS)
