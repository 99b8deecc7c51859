"""Column builders for post times.

Posts carry their time as text such as ``Mon Mar 02 08:30:00 +0530 2026``:
weekday, month, day (one or two digits), time, offset, year, in US English.
Two values come out of it:

* ``ts``, the instant (the written time minus the offset), used for ordering
  and for UTC windows;
* ``local_ts``, the wall clock as written, with no zone, used for hours of
  the day and day labels, so that a post written at 08:30 in +0530 counts in
  hour 8.

Both are computed without reference to the session time zone.  The weekday is
ignored, even when it contradicts the date.  Anything else (null, empty,
ISO-8601, an impossible date such as Feb 30) gives null in both, never an
error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A written time: weekday, month, day, time, offset, year.
_WRITTEN_TIME = r"^[A-Za-z]{3} [A-Za-z]{3} \d{1,2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4}$"
_INSTANT_PATTERN = "MMM d HH:mm:ss Z yyyy"
_WALL_CLOCK_PATTERN = "MMM d HH:mm:ss yyyy"

# English day and month names, upper case; Spark numbers weekdays from Sunday = 1.
WEEKDAY_NAMES = ["SUNDAY", "MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY"]
MONTH_NAMES = [
    "JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
    "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_created_at(created_at: Column | str) -> Column:
    """The written time without its weekday ('MMM d HH:mm:ss Z yyyy'); null if not of that shape.

    One regular-expression match per row decides the shape; the weekday is
    then cut off by position.
    """
    created_at = _col(created_at)
    matched = F.regexp_extract(created_at, _WRITTEN_TIME, 0)
    return F.when(matched != F.lit(""), F.substring(matched, 5, 64))


def instant_from_normalized(normalized: Column | str) -> Column:
    return F.try_to_timestamp(_col(normalized), F.lit(_INSTANT_PATTERN))


def wall_clock_from_normalized(normalized: Column | str, instant: Column | str) -> Column:
    # to_timestamp_ntz raises on bad input under ANSI mode, so it only runs
    # where the instant parsed, which proves the date and time are valid.
    normalized = _col(normalized)
    without_offset = F.concat(
        F.substring_index(normalized, " ", 3), F.lit(" "), F.substring_index(normalized, " ", -1)
    )
    return F.when(_col(instant).isNotNull(), F.to_timestamp_ntz(without_offset, F.lit(_WALL_CLOCK_PATTERN)))


def hour_of_day(local_ts: Column | str) -> Column:
    return F.hour(_col(local_ts))


def hour_in_range(local_ts: Column | str, lo: int, hi: int) -> Column:
    """lo <= hour <= hi, with no wrap past midnight; null hours fail.

    Written as one set membership so the hour, and the parse beneath it, is
    evaluated once per row even when the optimizer inlines it into a filter.
    """
    return hour_of_day(local_ts).isin(list(range(lo, hi + 1)))


def minute_of_hour(local_ts: Column | str) -> Column:
    return F.minute(_col(local_ts))


def minute_of_day(local_ts: Column | str) -> Column:
    local_ts = _col(local_ts)
    return F.hour(local_ts) * 60 + F.minute(local_ts)


def day_label(local_ts: Column | str) -> Column:
    """Upper-case English weekday and month of the wall clock, such as 'FRIDAY MARCH'."""
    local_ts = _col(local_ts)
    weekday = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(local_ts))
    month = F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(local_ts))
    return F.when(local_ts.isNotNull(), F.concat(weekday, F.lit(" "), month))
