"""Column functions on small hand-made inputs, including malformed ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cadence.functions import (
    parse_event_time,
    period_bucket,
    release_year,
    utc_date,
    utc_year,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {kind}")


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1987", "1987"),
        ("1987-03", "1987"),
        ("1987-03-09", "1987"),
        (" 1987-03-09\t", "1987"),
        ("2020-02-29", "2020"),
        ("2019-02-29", None),
        ("1987-13-01", None),
        ("2019-13-01", None),
        ("0000", None),
        ("0001", "0001"),
        ("02-30", None),
        ("23/10/1999", None),
        ("n/a", None),
        ("junk", None),
        ("", None),
        ("1987-3-09", None),
        ("19870", None),
        (None, None),
    ],
)
def test_release_year(spark, text, expected):
    got = one_column(spark, [text]).select(release_year("x")).first()[0]
    assert got == expected


def test_period_bucket_bounds(spark):
    years = [1919, 1920, 1949, 1950, 1979, 1980, 2009, 2010, 2039, 2040, None]
    got = [r[0] for r in one_column(spark, years, "int").select(period_bucket("x")).collect()]
    assert got == [
        "inconnue",
        "1920-1950",
        "1920-1950",
        "1950-1980",
        "1950-1980",
        "1980-2010",
        "1980-2010",
        "2010-2040",
        "2010-2040",
        "inconnue",
        "inconnue",
    ]


# Line-up texts written for the test, covering list literals and things that are not.
LINEUPS = [
    ("['A']", ["A"], 1, "A"),
    ("['A', 'B']", ["A", "B"], 2, "A"),
    ("['A, B']", ["A, B"], 1, "A, B"),
    ("[\"O'Neil\", 'B']", ["O'Neil", "B"], 2, "O'Neil"),
    ("[]", [], 0, None),
    ("[ 'x' ,\"y\" ]", ["x", "y"], 2, "x"),
    ("['Pharin\\xa0Dadexwen']", ["Pharinxa0Dadexwen"], 1, "Pharinxa0Dadexwen"),
    ("['It\\'s']", ["It's"], 1, "It's"),
    ("['  spaced  ']", ["  spaced  "], 1, "  spaced  "),
    ("plain", None, 1, "plain"),
    ("", None, 1, ""),
    ("[None]", None, 1, "[None]"),
    ("('a', 'b')", None, 1, "('a', 'b')"),
    ("['a',]", None, 1, "['a',]"),
    ("['unclosed]", None, 1, "['unclosed]"),
    (None, None, 1, None),
]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-05", dt.datetime(2024, 1, 5)),
        ("2024-01-05T10:00", dt.datetime(2024, 1, 5, 10, 0)),
        ("2024-01-05T10:00Z", dt.datetime(2024, 1, 5, 10, 0)),
        ("2024-01-05 10:00:07", dt.datetime(2024, 1, 5, 10, 0, 7)),
        ("2024-01-05T10:00:07.123Z", dt.datetime(2024, 1, 5, 10, 0, 7, 123000)),
        ("2024-01-01T01:30:00+02:00", dt.datetime(2023, 12, 31, 23, 30)),
        ("2023-12-31T23:30:00-01:00", dt.datetime(2024, 1, 1, 0, 30)),
        ("1704067200000", None),
        ("not-a-date", None),
        ("", None),
        ("05/01/2024 10:00", None),
        ("2024-02-30", None),
        ("2024-01-05T25:00", None),
        (None, None),
    ],
)
def test_parse_event_time(spark, text, expected):
    row = one_column(spark, [text]).select(
        F.date_format(parse_event_time("x"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")
    ).first()
    got = dt.datetime.strptime(row[0], "%Y-%m-%d %H:%M:%S.%f") if row[0] else None
    assert got == expected


def test_event_time_ignores_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = one_column(spark, ["2024-01-01T02:00:00", "2023-12-31T23:30:00-01:00"])
        years = [r[0] for r in df.select(utc_year(parse_event_time("x"))).collect()]
        dates = [r[0] for r in df.select(utc_date(parse_event_time("x"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert years == [2024, 2024]
    assert dates == [dt.date(2024, 1, 1), dt.date(2024, 1, 1)]
