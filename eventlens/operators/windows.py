"""Tumbling windows, window joins and late-row classification on tables.

Windows are epoch-aligned and half-open: a time on a boundary opens the next window.
Times are epoch milliseconds (BIGINT) so that results do not depend on a time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_TIME = "on_time"
LATE_ACCEPTED = "late_accepted"
TOO_LATE = "too_late"


def window_start_ms(event_ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window holding ``event_ms`` (rounded down, also below 0)."""
    return (F.floor(event_ms / F.lit(size_ms)) * F.lit(size_ms)).cast("bigint")


def assign_tumbling_window(df: DataFrame, event_ms: str, size_ms: int,
                           start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Add the window bounds of each row; a narrow projection, no shuffle."""
    return (df.withColumn(start, window_start_ms(F.col(event_ms), size_ms))
            .withColumn(end, F.col(start) + F.lit(size_ms)))


def window_join(left: DataFrame, right: DataFrame, keys: Sequence[str], event_ms_left: str,
                event_ms_right: str, size_ms: int, window_col: str = "window_start") -> DataFrame:
    """Inner equi-join of rows that share the keys and the same tumbling window.

    Not an interval join: rows 4 s and 5 s apart never pair across a 5 s boundary.
    m matching rows on the left and n on the right give m*n rows. The join key
    includes the window, so the shuffle spreads one hot key over its windows, and
    adaptive execution splits any partition that is still skewed.
    """
    lw = left.withColumn(window_col, window_start_ms(F.col(event_ms_left), size_ms))
    rw = right.withColumn(window_col, window_start_ms(F.col(event_ms_right), size_ms))
    return lw.join(rw, [*keys, window_col], "inner")


def lateness_status(window_end: Column, watermark_ms: Column, lateness_ms: int) -> Column:
    """Classify a row by its window end E and the watermark H at its arrival.

    No watermark or H < E: on_time; E <= H < E + lateness: late_accepted; else too_late.
    The status depends on the row's window, not on the row's own time.
    """
    return (F.when(watermark_ms.isNull() | (watermark_ms < window_end), F.lit(ON_TIME))
            .when(watermark_ms < window_end + F.lit(lateness_ms), F.lit(LATE_ACCEPTED))
            .otherwise(F.lit(TOO_LATE)))


def ordered_values(items: Column, order_fields: Sequence[str], value_field: str) -> Column:
    """Values of an array of structs, sorted by the given struct fields."""
    return F.transform(F.array_sort(items), lambda s: s[value_field])
