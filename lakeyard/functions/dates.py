"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeyard.functions.text import trim_whitespace


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_key(key: Column | str) -> Column:
    """An integer YYYYMMDD key as a date; null when it is not a real date."""
    text = _col(key).cast("string")
    return F.when(F.length(text) == 8, F.try_to_date(text, "yyyyMMdd"))


def date_key(d: Column | str) -> Column:
    """A date as an integer YYYYMMDD key."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def month_start(d: Column | str) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(_col(d), "month")


def week_start(d: Column | str) -> Column:
    """The Monday on or before a date (ISO weeks start on Monday)."""
    return F.trunc(_col(d), "week")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday, Monday = 1 to Sunday = 7 (``dayofweek`` counts from Sunday)."""
    return (F.weekday(_col(d)) + 1).cast("int")


def parse_utc_timestamp(text: Column | str) -> Column:
    """ISO-8601 text with an offset (``Z``, ``+hh:mm``, ``+hhmm`` or ``+hh``; ``T``
    or a space) as a UTC instant; null when missing or not in that form.

    The text is trimmed first. Seconds may be missing; digits beyond
    microseconds are cut off. A value without an offset is not accepted, since
    its instant is unknown.
    """
    t = trim_whitespace(_col(text))
    form = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?([zZ]|[+-]\d{2}(:?\d{2})?)$"
    with_seconds = F.regexp_replace(F.upper(t), r"^(.{16})([Z+-])", "$1:00$2")
    return F.when(t.rlike(form), with_seconds.try_cast("timestamp"))


def hour_start_ntz(c: Column | str) -> Column:
    """The start of the hour of a zone-less timestamp, computed from its
    fields (``date_trunc`` would pass through the session time zone)."""
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def ntz_as_utc_instant(c: Column | str) -> Column:
    """A zone-less timestamp read as UTC wall-clock time, as an instant,
    whatever the session time zone."""
    c = _col(c)
    return F.make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
                            F.date_part(F.lit("SECOND"), c), F.lit("UTC"))


def utc_instant_as_ntz(c: Column | str) -> Column:
    """An instant as zone-less UTC wall-clock time, whatever the session time
    zone."""
    c = _col(c)
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return epoch + F.make_dt_interval(secs=(F.unix_micros(c) / 1_000_000).cast("decimal(18,6)"))
