"""Date and period expressions.

All parsing is strict and total: malformed text gives NULL instead of an error, so the
functions are safe under ANSI mode and never need a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy, yyyy-MM or yyyy-MM-dd, surrounding white space allowed.
_RELEASE_DATE = r"^\s*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?\s*$"

# Event time: yyyy-MM-dd, optionally T or a space and HH:mm[:ss[.fraction]], then an optional
# Z or +hh:mm / -hh:mm zone.
_EVENT_TIME = (
    r"^(\d{4}-\d{2}-\d{2})"
    r"(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?"
    r"(Z|[+-]\d{2}:\d{2})?\z"
)

# Release periods: four spans of thirty years from 1920, and the label for everything else.
PERIOD_START = 1920
PERIOD_WIDTH = 30
PERIOD_COUNT = 4
PERIOD_OTHER = "inconnue"


def period_labels(start: int = PERIOD_START, width: int = PERIOD_WIDTH, count: int = PERIOD_COUNT) -> list[str]:
    """The period labels in order, e.g. ``1920-1950``."""
    return [f"{start + i * width}-{start + (i + 1) * width}" for i in range(count)]


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, 29).otherwise(28))
        .when(month.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )


def date_text_year(text: Column | str) -> Column:
    """Year (int) of ``yyyy``, ``yyyy-MM`` or ``yyyy-MM-dd`` text with a real calendar date.

    Years run 0001-9999; a missing month or day is not checked. Anything else, NULL included,
    gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    year = F.regexp_extract(text, _RELEASE_DATE, 1)
    month = F.regexp_extract(text, _RELEASE_DATE, 2)
    day = F.regexp_extract(text, _RELEASE_DATE, 3)
    y = year.try_cast("int")
    m = month.try_cast("int")
    d = day.try_cast("int")
    month_ok = (month == "") | m.between(1, 12)
    day_ok = (day == "") | (m.between(1, 12) & (d >= 1) & (d <= _days_in_month(y, m)))
    return F.when(text.rlike(_RELEASE_DATE) & (y >= 1) & month_ok & day_ok, y)


def release_year(text: Column | str) -> Column:
    """Four-character release year of a release date, as text; NULL when the date is not valid."""
    return F.lpad(date_text_year(text).cast("string"), 4, "0")


def period_bucket(
    year: Column | str,
    start: int = PERIOD_START,
    width: int = PERIOD_WIDTH,
    count: int = PERIOD_COUNT,
    other: str = PERIOD_OTHER,
) -> Column:
    """Label of the ``width``-year period holding ``year`` (lower bound included).

    Years outside the ``count`` periods from ``start``, and NULL, give ``other``.
    """
    year = F.col(year) if isinstance(year, str) else year
    out = F.lit(other)
    for label, lo in reversed([(lbl, start + i * width) for i, lbl in enumerate(period_labels(start, width, count))]):
        out = F.when((year >= lo) & (year < lo + width), F.lit(label)).otherwise(out)
    return out


def parse_event_time(text: Column | str) -> Column:
    """Instant of an ISO-like event time; text without a zone is UTC.

    Accepts ``yyyy-MM-dd``, optionally followed by ``T`` or a space and ``HH:mm``, ``:ss`` and a
    fraction, then optionally ``Z`` or ``+hh:mm``/``-hh:mm``. Anything else - epoch numbers,
    other layouts, impossible dates - gives NULL. The result does not depend on the session
    time zone.
    """
    text = F.col(text) if isinstance(text, str) else text
    date = F.regexp_extract(text, _EVENT_TIME, 1)
    hhmm = F.regexp_extract(text, _EVENT_TIME, 2)
    secs = F.regexp_extract(text, _EVENT_TIME, 3)
    zone = F.regexp_extract(text, _EVENT_TIME, 4)
    canonical = F.concat(
        date,
        F.lit("T"),
        F.when(hhmm == "", F.lit("00:00")).otherwise(hhmm),
        F.when(secs == "", F.lit(":00")).otherwise(secs),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(text.rlike(_EVENT_TIME), canonical.try_cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """Calendar year of an instant in UTC."""
    return F.year(utc_date(ts))
