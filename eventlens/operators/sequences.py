"""Per-key sequence operators that stay parallel when one key is hot.

A per-key ordered window (``partitionBy(key).orderBy(time)``) sends every row of a key to
one task. Most keys are small enough for that. A key with more than ``hot_rows`` rows is
cut into parts of consecutive time instead, each with about that many rows or fewer, and
what the first rows of a part need from earlier ones comes from a table with one row per
part. Rows with the same key and the same time always share a part.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.operators.watermark import ROWS_PER_BUCKET, arrival_buckets

# Rows that one task sorts, where no key has to be cut.
ROWS_PER_TASK = 100_000


def _join_on(rows: DataFrame, table: DataFrame, names: Sequence[str], how: str) -> DataFrame:
    """Join by columns of the same names, where null equals null; ``table``'s go away."""
    table = table.withColumnsRenamed({c: f"_on_{c}" for c in names})
    same = reduce(Column.__and__, [rows[c].eqNullSafe(table[f"_on_{c}"]) for c in names])
    return rows.join(table, same, how).drop(*[f"_on_{c}" for c in names])


def with_parts(df: DataFrame, keys: Sequence[str], time_units: Column,
               hot_rows: int = ROWS_PER_BUCKET,
               part_rows: int | None = None) -> tuple[DataFrame, bool]:
    """Add ``_t``, the time, and ``_part``: -1, or the part of a hot key that a row is in.

    Also tells whether any key can be hot, which takes more than ``hot_rows`` rows in all. Parts
    have about ``part_rows`` rows or fewer, by default ``hot_rows``, and a key with more is hot.
    At most one key in ``part_rows`` rows is, so the table of hot keys is small enough for a
    broadcast.
    """
    part_rows = part_rows or hot_rows
    n = df.count()
    if n <= hot_rows:
        # Shuffled before the time is added, so that only the table's own columns move.
        together = df.repartition(2 + n // ROWS_PER_TASK, *keys)
        return together.withColumn("_t", time_units).withColumn("_part", F.lit(-1)), False
    df = df.withColumn("_t", time_units)
    hot = (df.groupBy(*keys).agg(F.count("*").alias("_n")).where(F.col("_n") > part_rows)
           .select(*keys, F.lit(True).alias("_hot")))
    parts = arrival_buckets(df, F.col("_t"), -(-n // part_rows), out="_part")
    return (_join_on(parts, F.broadcast(hot), keys, "left")
            .withColumn("_part", F.when(F.col("_hot"), F.col("_part")).otherwise(-1))
            .drop("_hot")), True


def _with_previous(rows: DataFrame, split: bool, keys: Sequence[str], order: Sequence[Column],
                   carry: Sequence[str]) -> DataFrame:
    """Add ``_prev``, a struct of the previous row's ``carry`` columns and ``_t``."""
    in_part = Window.partitionBy(*keys, "_part").orderBy(*order)
    # Lagged one by one, since a struct of them would be shuffled beside the columns themselves.
    previous = F.struct(*[F.lag(c).over(in_part).alias(c) for c in (*carry, "_t")])
    lagged = rows.withColumn("_prev", F.when(F.lag(F.lit(True)).over(in_part), previous))
    if not split:
        return lagged
    row = F.struct(*carry, "_t")
    last = (rows.where("_part >= 0").groupBy(*keys, "_part")
            .agg(F.max_by(row, F.struct(*order)).alias("_last")))
    before = last.select(*keys, "_part", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_part")).alias("_before"))
    return (_join_on(lagged, before, [*keys, "_part"], "left")
            .withColumn("_prev", F.coalesce("_prev", "_before")).drop("_before"))


def with_previous(df: DataFrame, keys: Sequence[str], time_units: Column,
                  order: Sequence[Column], carry: Sequence[str],
                  hot_rows: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_t``, the row's time, and ``_prev``: ``carry`` and ``_t`` of the row before it.

    "Before" is per key in ``order``, which must start with the time; the first row of a
    key has a null ``_prev``.
    """
    rows, split = with_parts(df, keys, time_units, hot_rows)
    return _with_previous(rows, split, keys, order, carry).drop("_part")


def _opened(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], gap: int) -> DataFrame:
    """Add ``_open``: the time of a row that opens a session in its part, else null."""
    lagged = _with_previous(rows, False, keys, order, [])
    previous = F.col("_prev")["_t"]
    return lagged.withColumn("_open", F.when(
        previous.isNull() | (F.col("_t") - previous > F.lit(gap)), F.col("_t"))).drop("_prev")


def _handed_on(rows: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """One row per part of a hot key but its first, with what the earlier parts hand on to it.

    That is the last time before the part, ``_t``, and the start of its session, ``_handed``.
    """
    times = rows.where("_part >= 0").select(*keys, "_part", "_t")
    parts = _opened(times, keys, [F.col("_t")], gap).groupBy(*keys, "_part").agg(
        F.min("_t").alias("_first"), F.max("_t").alias("_last"), F.max("_open").alias("_latest"))
    in_key = Window.partitionBy(*keys).orderBy("_part")
    parts = parts.withColumn("_before", F.lag("_last").over(in_key))
    # A part opens no session if its only one goes on from the part before.
    opens = (F.col("_before").isNull() | (F.col("_latest") > F.col("_first"))
             | (F.col("_first") - F.col("_before") > F.lit(gap)))
    start = F.max(F.when(opens, F.col("_latest"))).over(
        in_key.rowsBetween(Window.unboundedPreceding, -1))
    return parts.select(*keys, "_part", F.col("_before").alias("_t"), start.alias("_handed")).where(
        "_t is not null")


def gap_sessions(df: DataFrame, keys: Sequence[str], time_units: Column,
                 order: Sequence[Column], gap: int, out: str = "session_start",
                 hot_rows: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add the start time of each row's session.

    Per key, rows sorted by time form sessions: a row more than ``gap`` after the
    previous row opens a new session; rows exactly ``gap`` apart share one. A row
    without a time has no session start. ``order`` must start with the time.

    What a part of a hot key needs from earlier ones comes as a row in front of its own, so
    the table is shuffled once and not joined.
    """
    # Both windows below hold the rows of a part, so parts are half as large.
    rows, split = with_parts(df, keys, time_units, hot_rows, max(1, hot_rows // 2))
    if split:
        rows = rows.unionByName(_handed_on(rows, keys, gap), allowMissingColumns=True)
        order = [F.col("_t"), *order]
    opened = _opened(rows, keys, order, gap)
    if split:
        opened = opened.withColumn("_open", F.coalesce("_handed", "_open"))
    so_far = (Window.partitionBy(*keys, "_part").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    started = opened.withColumn(out, F.max("_open").over(so_far))
    if split:
        started = started.where("_handed is null").drop("_handed")
    return (started.withColumn(out, F.when(F.col("_t").isNotNull(), F.col(out)))
            .drop("_t", "_part", "_open"))
