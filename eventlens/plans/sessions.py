"""Device session sums: keyed counts summed over event-time sessions.

``session_events`` holds ``seq`` (arrival sequence), ``session_key``, ``ts_ms``
(event time in epoch milliseconds) and ``n``. Per key, events sorted by time form
sessions that close after a gap; events exactly one gap apart share a session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.sequences import gap_sessions

# Default session gap: a session closes after 3 ms without events.
SESSION_GAP_MS = 3


def session_sums(events: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """One row per session: bounds, summed n, event count, first-arriving event time.

    A hot key's rows are labelled with their sessions in many tasks, and the sums per
    session then use partial aggregation.
    """
    labelled = gap_sessions(events, ["session_key"], F.col("ts_ms"),
                            [F.col("ts_ms"), F.col("seq")], gap_ms,
                            out="session_start")
    sessions = labelled.groupBy("session_key", "session_start").agg(
        F.sum("n").alias("total"), F.count(F.lit(1)).alias("events"),
        F.min_by("ts_ms", "seq").alias("first_ts_ms"), F.max("ts_ms").alias("_last"))
    return sessions.select(
        "session_key", F.col("session_start").cast("bigint").alias("session_start"),
        (F.col("_last") + F.lit(gap_ms)).cast("bigint").alias("session_end"),
        F.col("total").cast("bigint").alias("total"), "events",
        F.col("first_ts_ms").cast("bigint").alias("first_ts_ms"))
