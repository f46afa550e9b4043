"""Date and timestamp functions for transaction dates.

Parsing is strict and zone-free: the text must match one accepted layout as a
whole, and the parts are assembled with ``try_make_timestamp_ntz`` so that no
session time zone, daylight-saving gap or lenient resolver can shift a value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, tried in this order:
#   yyyy-MM-dd HH:mm:ss with an optional fraction of 1 to 6 digits
#   yyyy-MM-dd (midnight)
#   M/d/yyyy (month first, 1 or 2 digits, midnight)
# \z ends the text; $ would also match before a final line break.
ISO = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?)?\z"
US_DATE = r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"

# Full English weekday names, as a date dimension stores them.
WEEKDAYS = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int(c: Column) -> Column:
    return c.cast("int")


def _valid_time(hour: Column, minute: Column, second: Column) -> Column:
    # make_timestamp rolls second 60 over to the next minute; that is not a real time.
    return (hour < 24) & (minute < 60) & (second < 60)


def _ymd_hms(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    ok = (y >= 1) & _valid_time(h, mi, s)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, s))


def parse_timestamp(c: Column | str) -> Column:
    """Parse text into a zone-less timestamp; text in no accepted layout, or an
    impossible date or time, gives null. No trimming is done.

    The layout is checked once with a pattern. Text in an ISO layout is then cast,
    which knows no year 0 here; other text is split on ``/``.
    """
    col = _col(c)
    zero = F.lit(0)
    midnight = zero.cast("decimal(16,6)")
    iso = F.when(~col.startswith("0000"), col.try_cast("timestamp_ntz"))
    us = F.split(col, "/")
    us_day = _ymd_hms(_int(us[2]), _int(us[0]), _int(us[1]), zero, zero, midnight)
    return F.when(col.rlike(ISO), iso).when(col.rlike(US_DATE), us_day)


def timestamp_to_date(c: Column | str) -> Column:
    """Calendar date of a zone-less timestamp (no time-zone shift)."""
    return F.to_date(_col(c))


def date_to_timestamp(c: Column | str) -> Column:
    """Midnight of a date as a zone-less timestamp."""
    return _col(c).cast("timestamp_ntz")


def date_parts(c: Column | str) -> dict[str, Column]:
    """Year, month (1-12) and day of month of a date, as int columns."""
    d = _col(c)
    return {
        "Year": F.year(d).cast("int"),
        "Month": F.month(d).cast("int"),
        "Day": F.dayofmonth(d).cast("int"),
    }


def weekday_name(c: Column | str) -> Column:
    """Full English weekday name (``Friday``, never ``Fri``)."""
    return F.date_format(_col(c), "EEEE")
