"""Time handling: the raw tables carry times as zone-less text ``yyyy-MM-dd HH:mm:ss``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The exact shape of a stored time; anything else (blanks around it, a date alone,
# a 'T' separator) is treated as unparseable rather than guessed at.
TIME_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

SECONDS_PER_DAY = 86_400
MICROS_PER_DAY = SECONDS_PER_DAY * 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: str | Column) -> Column:
    """Parse stored time text into ``TIMESTAMP_NTZ``; null, empty or malformed text is null.

    A zone-less type keeps every day exactly 86,400 s long, whatever the session zone.
    """
    c = _col(c)
    return F.when(c.rlike(TIME_TEXT_PATTERN), c.try_cast("timestamp_ntz"))


def _zone_free_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp, read from its fields.

    ``timestamp_diff`` on zone-less values still consults the session zone when a
    wall-clock time does not exist there (a daylight-saving gap, e.g. midnight of a
    spring-forward day), so the difference is built from the calendar day and the
    time of day, which no zone affects.
    """
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date"))
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.date_part(F.lit("SECOND"), ts)
    return days.cast("decimal(20,6)") * SECONDS_PER_DAY + seconds


def day_fraction_between(start: str | Column, end: str | Column) -> Column:
    """``(end - start)`` in fractional days (every day 86,400 s); negative when ``end``
    is earlier."""
    diff = _zone_free_seconds(_col(end)) - _zone_free_seconds(_col(start))
    return diff.cast("double") / F.lit(float(SECONDS_PER_DAY))


def purchase_month(ts: str | Column) -> Column:
    """Calendar month 1-12."""
    return F.month(_col(ts))


def purchase_weekday(ts: str | Column) -> Column:
    """Day of week with Monday 0 through Sunday 6 (``dayofweek`` would start at Sunday 1)."""
    return F.weekday(_col(ts))


def purchase_hour(ts: str | Column) -> Column:
    return F.hour(_col(ts))


def month_start(ts: str | Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")
