"""Edge cases of cleaning, joins, marts, page flattening and clustering, on made-up rows."""

from __future__ import annotations

import datetime as dt
import math

from cadence.operators import catalogue as cat
from cadence.operators import kmeans
from cadence.schemas import AUDIO_FEATURE_PAGES, SAVED_TRACK_PAGES, SAVED_TRACKS, TRACKS
from cadence.sources.pages import flatten_audio_feature_pages, flatten_saved_track_pages

FEATURES9 = (0.5, 0.1, 0.6, 0.7, 0.0, 0.1, -5.0, 0.05, 120.0)


def track(id_, name="Song", artists="['Ana', 'Bo']", date="2001-02-03", mode=1, explicit=0, energy=0.7, year=2001):
    feats = list(FEATURES9)
    feats[3] = energy
    return (id_, name, artists, year, date, 50, explicit, 5, mode, 200000, *feats)


def test_cleaning_order(spark):
    raw = spark.createDataFrame(
        [
            track("a", mode=None),  # NULL in a dropped column: kept
            track("b", energy=math.nan),  # NaN feature: dropped
            track("c", explicit=0),
            track("c", explicit=1),  # differs only in a dropped column: merged
            track("d", date="2019-13-01"),  # impossible date: dropped
            track("e", date=" 2005 ", year=1900),  # year disagrees, date wins
            track("f", name=""),  # empty text stays
        ],
        TRACKS,
    )
    clean = {r.id: r for r in cat.clean_catalogue(raw).collect()}
    assert sorted(clean) == ["a", "c", "e", "f"]
    assert clean["e"].release_year == "2005"
    assert clean["f"].name == ""
    assert "mode" not in cat.clean_catalogue(raw).columns


def clean_rows(spark, rows):
    return cat.clean_catalogue(spark.createDataFrame(rows, TRACKS))


def saved_rows(spark, rows):
    t = dt.datetime(2025, 5, 4)
    return spark.createDataFrame([(ti, ar, "al", sid, "L", "f.csv", t) for ti, ar, sid in rows], SAVED_TRACKS)


def test_flatten_pages(spark):
    fetched = dt.datetime(2025, 5, 4, 10)
    item = lambda tid, artists, album: ("2025-05-01T00:00:00Z", (tid, f"name-{tid}", artists, album, 180000, f"uri:{tid}"))
    pages = spark.createDataFrame(
        [
            ("L", fetched, "h1", 50, 0, 3, "next", [item("a", [("Ana",), ("Bo",)], ("Alb",)), item("b", [], None), ("x", None)]),
            ("L", fetched, "h2", 50, 50, 3, None, [item(None, None, ("Local",))]),
            ("L", fetched, "h3", 50, 100, 3, None, []),
        ],
        SAVED_TRACK_PAGES,
    )
    rows = {r.title: r for r in flatten_saved_track_pages(pages).collect()}
    assert set(rows) == {"name-a", "name-b", "name-None"}
    assert rows["name-a"].artist == "Ana" and rows["name-a"].album == "Alb"
    assert rows["name-b"].artist is None and rows["name-b"].album is None
    assert rows["name-None"].spotify_id is None

    record = (0.5, 0.6, 1, -5.0, 1, 0.1, 0.2, 0.0, 0.1, 0.9, 120.0, "a", "uri:a", 200000, 4)
    feature_pages = spark.createDataFrame([(fetched, [record, None]), (fetched, [])], AUDIO_FEATURE_PAGES)
    assert flatten_audio_feature_pages(feature_pages).count() == 1


def test_kmeans_degenerate_inputs(spark):
    empty = spark.createDataFrame([], "listener_id string, id string, features array<double>")
    assert kmeans.fit_lloyd(empty, 2, 2).count() == 0
    one = spark.createDataFrame([("L", "a", [1.0, 2.0]), ("L", "b", [1.0, 2.0])], "listener_id string, id string, features array<double>")
    rows = kmeans.fit_lloyd(one, 2, 2).collect()
    assert [(r.centre, r.features, r.n_vectors) for r in rows] == [(0, [1.0, 2.0], 2)]
    assert kmeans.fit_mllib(one.select("features"), 2) == [[1.0, 2.0]]
    assert kmeans.fit_mllib(empty.select("features"), 2) == []
