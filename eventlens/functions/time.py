"""Event-time columns: strict local-time parsing, formatting and calendar fields.

All functions are zone-explicit: results never depend on the session or machine
time zone. Local times use a fixed offset (no daylight saving).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The order feeds write creation times as local text at this fixed offset.
DEFAULT_OFFSET = "+08:00"
# The only accepted creation-time layout: four-digit year, two-digit fields.
CREATE_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CREATE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _offset_seconds(offset: str) -> int:
    sign = -1 if offset.startswith("-") else 1
    hours, minutes = offset.lstrip("+-").split(":")
    return sign * (int(hours) * 3600 + int(minutes) * 60)


def parse_local_time(text: Column, offset: str = DEFAULT_OFFSET) -> Column:
    """Read 'yyyy-MM-dd HH:mm:ss' text at a fixed offset as an instant (TIMESTAMP).

    Other layouts ('2024-6-3 ...', ISO 'T', missing seconds, empty) and impossible
    times (30 February, 31 June, hour 24) give null, never an adjusted value.
    """
    well_formed = text.rlike(CREATE_TIME_PATTERN)
    parsed = F.try_to_timestamp(F.concat(text, F.lit(offset)),
                                F.lit(CREATE_TIME_FORMAT + "XXX"))
    return F.when(well_formed, parsed)


def parse_local_time_ms(text: Column, offset: str = DEFAULT_OFFSET) -> Column:
    """Same as :func:`parse_local_time`, as epoch milliseconds (BIGINT)."""
    return F.unix_millis(parse_local_time(text, offset))


def local_date(ts: Column, offset: str = DEFAULT_OFFSET) -> Column:
    """Calendar date of an instant at a fixed offset."""
    shifted_s = F.floor((F.unix_micros(ts) + F.lit(_offset_seconds(offset) * 1_000_000))
                        / F.lit(1_000_000))
    return F.date_from_unix_date(F.floor(shifted_s / F.lit(86400)).cast("int"))


def format_local_time(ts: Column, offset: str = DEFAULT_OFFSET) -> Column:
    """Show an instant as local 'yyyy-MM-dd HH:mm:ss' text, truncated to the second."""
    shifted_s = F.floor((F.unix_micros(ts) + F.lit(_offset_seconds(offset) * 1_000_000))
                        / F.lit(1_000_000))
    day = F.date_from_unix_date(F.floor(shifted_s / F.lit(86400)).cast("int"))
    second_of_day = F.pmod(shifted_s, F.lit(86400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        day.cast("string"), F.lit(" "),
        two(F.floor(second_of_day / 3600)), F.lit(":"),
        two(F.floor(F.pmod(second_of_day, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(second_of_day, F.lit(60))),
    )


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 UTC, rounded down."""
    return F.floor(F.unix_micros(ts) / F.lit(1_000_000)).cast("bigint")


def month_before(date: Column) -> Column:
    """The date one month earlier, clamped to the end of a shorter month."""
    return F.add_months(date, -1)
