"""Column expressions shared by the operators: dates and periods, join keys, list-literal
line-ups, strict JSON decoding and feature vectors. All are built-in Spark SQL functions."""

from cadence.functions.dates import (
    date_text_year,
    parse_event_time,
    period_bucket,
    period_labels,
    release_year,
    utc_date,
    utc_year,
)

__all__ = [
    "date_text_year",
    "parse_event_time",
    "period_bucket",
    "period_labels",
    "release_year",
    "utc_date",
    "utc_year",
]
