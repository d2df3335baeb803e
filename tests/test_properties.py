"""Property tests on generated inputs."""

from __future__ import annotations

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from cadence.plans import catalogue

# Generated artist names: letters from several scripts, quotes, commas, ampersands and spaces.
NAME_CHARS = st.sampled_from(list("abcXYZ éΣжか'\",&-"))
NAMES = st.lists(st.text(NAME_CHARS, min_size=0, max_size=12), min_size=0, max_size=6)


def test_cleaning_is_a_fixed_point(spark, tables_root):
    clean = catalogue.silver_catalogue(spark, os.path.join(tables_root, "odd"))
    assert clean.count() == clean.distinct().count() == clean.dropna().count()


def python_release_year(text):
    """The release-year rule in plain Python, for comparison."""
    import calendar
    import re

    if text is None:
        return None
    m = re.fullmatch(r"[ \t\n\r\f\v]*(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?[ \t\n\r\f\v]*", text, re.ASCII)
    if not m:
        return None
    year, month, day = int(m.group(1)), m.group(2), m.group(3)
    if year < 1:
        return None
    if month is not None and not 1 <= int(month) <= 12:
        return None
    if day is not None and not 1 <= int(day) <= calendar.monthrange(year, int(month))[1]:
        return None
    return m.group(1)


DATE_TEXT = st.builds(
    lambda pad1, y, m, d, pad2, form: pad1
    + {0: f"{y:04d}", 1: f"{y:04d}-{m:02d}", 2: f"{y:04d}-{m:02d}-{d:02d}", 3: f"{d:02d}/{m:02d}/{y:04d}"}[form]
    + pad2,
    st.sampled_from(["", " ", "\t"]),
    st.integers(0, 9999),
    st.integers(0, 14),
    st.integers(0, 32),
    st.sampled_from(["", " ", "x"]),
    st.integers(0, 3),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(DATE_TEXT, st.none(), st.text(max_size=8)), min_size=1, max_size=40))
def test_release_year_matches_the_rule(spark, texts):
    from cadence.functions import release_year

    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "x string").select(release_year("x")).collect()]
    assert got == [python_release_year(t) for t in texts]


def python_event_time(text):
    """The event-time rule in plain Python: UTC instant (naive) or None."""
    import datetime as dt
    import re

    if text is None:
        return None
    m = re.fullmatch(r"(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,9})?)?)?(Z|[+-]\d{2}:\d{2})?", text, re.ASCII)
    if not m:
        return None
    date, hhmm, secs, zone = m.groups()
    try:
        base = dt.datetime.fromisoformat(f"{date}T{hhmm or '00:00'}{secs or ':00'}")
    except ValueError:
        return None
    offset = dt.timedelta(0)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        offset = sign * dt.timedelta(hours=int(zone[1:3]), minutes=int(zone[4:6]))
    return base - offset


EVENT_TEXT = st.builds(
    lambda y, mo, d, sep, h, mi, s, frac, zone: f"{y:04d}-{mo:02d}-{d:02d}"
    + ("" if sep is None else f"{sep}{h:02d}:{mi:02d}" + ("" if s is None else f":{s:02d}" + frac))
    + zone,
    st.integers(1900, 2100),
    st.integers(1, 13),
    st.integers(1, 31),
    st.sampled_from([None, "T", " "]),
    st.integers(0, 24),
    st.integers(0, 60),
    st.one_of(st.none(), st.integers(0, 59)),
    st.sampled_from(["", ".5", ".123", ".123456"]),
    st.sampled_from(["", "Z", "+02:00", "-05:30", "+14:00"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.one_of(EVENT_TEXT, st.none(), st.text(max_size=10)), min_size=1, max_size=40))
def test_event_time_matches_the_rule(spark, texts):
    import datetime as dt

    from pyspark.sql import functions as F

    from cadence.functions import parse_event_time

    rows = spark.createDataFrame([(t,) for t in texts], "x string").select(
        F.unix_micros(parse_event_time("x")).alias("us")
    ).collect()
    epoch = dt.datetime(1970, 1, 1)
    got = [None if r[0] is None else epoch + dt.timedelta(microseconds=r[0]) for r in rows]
    assert got == [python_event_time(t) for t in texts]


LIBRARY = st.lists(
    st.tuples(
        st.sampled_from(["L1", "L2"]),
        st.sampled_from(["a.csv", "b.csv", "c.csv", "c copy.csv"]),
        st.integers(0, 3),
        st.one_of(st.none(), st.sampled_from(["x", "y", "z", "w"])),
    ),
    min_size=1,
    max_size=40,
)


def python_snapshot_diff(rows):
    """Added and removed ids between consecutive files per listener, in plain Python."""
    files = {}
    for listener, name, day, sid in rows:
        files.setdefault(listener, {}).setdefault((day, name), set())
        if sid is not None:
            files[listener][(day, name)].add(sid)
    out = set()
    for listener, by_file in files.items():
        previous = set()
        for key in sorted(by_file):
            current = by_file[key]
            out |= {(listener, key[1], sid, "added") for sid in current - previous}
            out |= {(listener, key[1], sid, "removed") for sid in previous - current}
            previous = current
    return out


@settings(max_examples=15, deadline=None)
@given(LIBRARY)
def test_snapshot_diff_matches_sets(spark, rows):
    import datetime as dt

    from cadence.operators.library import snapshot_diff
    from cadence.schemas import SAVED_TRACKS

    # A file's arrival time is fixed by its name and day, so one file never has two times.
    when = lambda name, day: dt.datetime(2025, 5, 1 + day, 8, 0)
    df = spark.createDataFrame(
        [("t", "a", "al", sid, listener, f"{day}-{name}", when(name, day)) for listener, name, day, sid in rows],
        SAVED_TRACKS,
    )
    got = {(r.listener_id, r.source_file, r.spotify_id, r.change) for r in snapshot_diff(df).collect()}
    renamed = [(listener, f"{day}-{name}", day, sid) for listener, name, day, sid in rows]
    assert got == python_snapshot_diff(renamed)
