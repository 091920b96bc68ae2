"""Wall-clock time parsing and calendar parts.

Meter times are wall-clock texts without a zone. They are parsed without any
time-zone conversion, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verdant.functions.text import strip_ws

# Accepted wall-clock layouts (checked on the trimmed text) and how each is rewritten
# to ISO "yyyy-MM-dd HH:mm:ss" before a strict cast. Formats: yyyy-MM-dd HH:mm:ss,
# yyyy-MM-ddTHH:mm:ss, yyyy-MM-dd HH:mm, yyyy-MM-dd, MM/dd/yyyy HH:mm:ss,
# MM/dd/yyyy HH:mm, MM/dd/yyyy.
_ISO_SECONDS = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:[0-5]\d$"
_ISO_MINUTES = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}$"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
_US_SECONDS = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:[0-5]\d$"
_US_MINUTES = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"
_US_DATE = r"^\d{2}/\d{2}/\d{4}$"


def parse_wallclock(c: Column) -> Column:
    """Parse a trimmed wall-clock text in one of the accepted layouts to ``timestamp_ntz``.

    Null when the text has another shape or names no real calendar time (such as
    February 30 or hour 25): the rewritten ISO text goes through a strict cast.
    The text is trimmed once and each layout costs one pattern test, so the
    common layout is decided by the first test.
    """
    t = strip_ws(c)

    def sub(pos: int, n: int) -> Column:
        return F.substring(t, pos, n)

    us_date = F.concat(sub(7, 4), F.lit("-"), sub(1, 2), F.lit("-"), sub(4, 2))
    iso = (
        F.when(t.rlike(_ISO_SECONDS), F.concat(sub(1, 10), F.lit(" "), sub(12, 8)))
        .when(t.rlike(_ISO_MINUTES), F.concat(t, F.lit(":00")))
        .when(t.rlike(_ISO_DATE), F.concat(t, F.lit(" 00:00:00")))
        .when(t.rlike(_US_SECONDS), F.concat(us_date, F.lit(" "), sub(12, 8)))
        .when(t.rlike(_US_MINUTES), F.concat(us_date, F.lit(" "), sub(12, 5), F.lit(":00")))
        .when(t.rlike(_US_DATE), F.concat(us_date, F.lit(" 00:00:00")))
    )
    return iso.try_cast("timestamp_ntz")


def month_start(date_col: Column) -> Column:
    """First day of the calendar month of a date or wall-clock timestamp."""
    return F.trunc(F.to_date(date_col), "month")


def calendar_parts(ts: Column) -> dict[str, Column]:
    """Date, hour, month, year and weekday (Monday 0) of a wall-clock timestamp."""
    d = F.to_date(ts)
    return {
        "date": d,
        "hour": F.hour(ts),
        "month": F.month(d),
        "year": F.year(d),
        "day_of_week": F.weekday(d),
    }


def utc_date(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
