"""Snapshot, deduplication and song-store operators on small made-up libraries."""

from __future__ import annotations

import datetime as dt

import numpy as np

from cadence.operators import library as lib
from cadence.operators.catalogue import popularity_drivers
from cadence.operators.features import complete_catalogue
from cadence.operators.songs import new_songs
from cadence.plans.api import changed_snapshots
from cadence.schemas import FEATURES, SAVED_TRACKS, SONGS

D1 = dt.datetime(2025, 5, 1, 8, 0)
D2 = dt.datetime(2025, 5, 2, 8, 0)
D3 = dt.datetime(2025, 5, 3, 8, 0)


def saved(spark, rows):
    return spark.createDataFrame(rows, SAVED_TRACKS)


def row(listener, file, when, sid, title="t", artist="a", album="al"):
    return (title, artist, album, sid, listener, file, when)


def test_history_of_saved_tracks(spark):
    rows = [
        row("L", "s1.csv", D1, "x"),
        row("L", "s1.csv", D1, "x"),
        row("L", "s1.csv", D1, "y"),
        # a copy of a file that arrives at the same time breaks no run
        row("L", "s1 copy.csv", D1, "x"),
        row("L", "s1 copy.csv", D1, "y"),
        row("L", "s2.csv", D2, "y"),
        row("L", "s2.csv", D2, None),
        row("L", "s3.csv", D3, "x"),
        row("L", "s3.csv", D3, ""),
        row("M", "s2.csv", D2, "x"),
        row("M", "s3.csv", D3, None),
    ]
    found = {tuple(r) for r in lib.saved_track_history(saved(spark, rows)).collect()}
    assert found == {
        ("L", "x", D1, "s1 copy.csv", D2, 2),
        ("L", "x", D3, "s3.csv", None, 1),
        ("L", "y", D1, "s1 copy.csv", D3, 3),
        ("M", "x", D2, "s2.csv", D3, 1),
    }


def test_completed_catalogue_keeps_values_and_fills_gaps(spark):
    columns = "id string, name string, artists string, key int, mode int, year int, " + ", ".join(
        f"{c} {'int' if c == 'duration_ms' else 'double'}" for c in FEATURES
    )
    known = {"id": "x", "name": "n", "key": None, "mode": 0, "year": 2000, **dict.fromkeys(FEATURES, 1), "energy": float("nan"), "tempo": None}
    known = {c: float(v) if c in FEATURES and c != "duration_ms" and v is not None else v for c, v in known.items()}
    tracks = spark.createDataFrame([known, known, {"id": "", "name": "no id"}], columns)
    record = {"key": 7, "mode": 1, **{c: 5 if c == "duration_ms" else 5.0 for c in FEATURES}, "tempo": float("nan")}
    latest = spark.createDataFrame([{"id": i, **record} for i in ("x", "new", "never saved", "")], columns)
    rows = [row("L", "s1.csv", D1, "new", title="old"), row("L", "s2.csv", D2, "new", title=None), row("M", "s2.csv", D2, "new", title="b"), row("L", "s2.csv", D2, "x")]
    found = complete_catalogue(tracks, saved(spark, rows), latest).collect()
    assert sorted((r.id, r.source) for r in found) == [("", "catalogue"), ("new", "api"), ("x", "catalogue"), ("x", "catalogue")]
    one = next(r for r in found if r.id == "x")
    assert (one.key, one.mode, one.energy, one.tempo, one.valence, one.year) == (7, 0, 5.0, None, 1.0, 2000)
    new = next(r for r in found if r.id == "new")
    assert (new.name, new.artists, new.key, new.duration_ms, new.year) == ("b", "a", 7, 5, None)


def test_snapshot_diff(spark):
    rows = [
        row("L", "s1.csv", D1, "x"),
        row("L", "s1.csv", D1, "y"),
        row("L", "s1.csv", D1, None),
        # same ids reordered and a track retitled: no change
        row("L", "s2.csv", D2, "y", title="renamed"),
        row("L", "s2.csv", D2, "x"),
        row("L", "s2.csv", D2, "x"),
        # an identical copy landed under another name: no change
        row("L", "s2 copy.csv", D2, "x"),
        row("L", "s2 copy.csv", D2, "y"),
        # y removed, z added
        row("L", "s3.csv", D3, "x"),
        row("L", "s3.csv", D3, "z"),
        row("M", "m1.csv", D2, "x"),
    ]
    got = sorted((r.listener_id, r.source_file, r.spotify_id, r.change) for r in lib.snapshot_diff(saved(spark, rows)).collect())
    assert got == [
        ("L", "s1.csv", "x", "added"),
        ("L", "s1.csv", "y", "added"),
        ("L", "s3.csv", "y", "removed"),
        ("L", "s3.csv", "z", "added"),
        ("M", "m1.csv", "x", "added"),
    ]


def test_latest_library_breaks_time_ties_by_file_name(spark):
    rows = [row("L", "a.csv", D2, "x"), row("L", "b.csv", D2, "y"), row("L", "b.csv", D2, "y"), row("L", "c.csv", D1, "z")]
    got = sorted(r.spotify_id for r in lib.latest_library(saved(spark, rows)).collect())
    assert got == ["y", "y"]


def test_dedupe_saved_tracks_order(spark):
    rows = [
        row("L", "f", D1, None, title="Song ", artist="ANA"),
        row("L", "f", D1, "b", title=" song", artist="Ana"),
        row("L", "f", D1, "a", title="SONG", artist="ana "),
        row("L", "f", D1, None, title=None, artist="x"),
        row("L", "f", D1, None, title=None, artist="x"),
        row("L", "f", D1, "z", title="\tsong", artist="ana"),
    ]
    got = {(r.join_name, r.join_artist, r.spotify_id) for r in lib.dedupe_saved_tracks(saved(spark, rows)).collect()}
    assert got == {("song", "ana", "a"), (None, "x", None), ("\tsong", "ana", "z")}


def test_missing_and_listener_counts(spark):
    rows = [row("L", "f", D1, "x"), row("L", "g", D2, "x"), row("M", "f", D1, "x"), row("M", "f", D1, ""), row("M", "f", D1, None)]
    tracks = spark.createDataFrame([("y",)], "id string")
    missing = {r.spotify_id: (r.n_rows, r.n_listeners) for r in lib.missing_from_catalogue(saved(spark, rows), tracks).collect()}
    assert missing == {"x": (3, 2)}
    counts = {r.spotify_id: r.approx_listeners for r in lib.listeners_per_track(saved(spark, rows)).collect()}
    assert counts == {"x": 2}


def test_changed_snapshots_null_counts_as_a_value(spark):
    flat = spark.createDataFrame(
        [
            ("L", D1, "t", "a", "al", "x"),
            ("L", D2, "t", "a", "al", "x"),
            ("L", D2, "t", "a", "al", None),
            ("L", D3, "t", "a", "al", None),
            ("L", D3, "t", "a", "al", "x"),
            ("L", D3, "t", "a", "al", "x"),
        ],
        "listener_id string, fetched_at timestamp, title string, artist string, album string, spotify_id string",
    )
    got = sorted({r.run_date for r in changed_snapshots(flat).collect()})
    assert got == ["2025-05-01", "2025-05-02"]


def test_new_songs_never_updates_and_rerun_adds_nothing(spark):
    store = spark.createDataFrame([(1, "Old title", "a", "al", "x")], SONGS)
    incoming = saved(
        spark,
        [
            row("L", "b.csv", D2, "x", title="New title"),
            row("L", "b.csv", D2, "y", title="later"),
            row("L", "a.csv", D2, "y", title="first"),
            row("L", "a.csv", D2, ""),
            row("L", "a.csv", D2, None),
        ],
    )
    added = new_songs(store, incoming).collect()
    assert [(r.title, r.spotify_id) for r in added] == [("first", "y")]
    grown = store.unionByName(spark.createDataFrame([(2, "first", "a", "al", "y")], SONGS))
    assert new_songs(grown, incoming).count() == 0


def test_sketch_counts_within_error(spark, tables_root):
    import os

    from cadence.plans import tables

    saved_df = tables.saved_tracks(spark, os.path.join(tables_root, "sf0.01"))
    exact = {r.spotify_id: r.approx_listeners for r in lib.listeners_per_track(saved_df).collect()}
    sketch = {r.spotify_id: r.approx_listeners for r in lib.listeners_per_track_sketch(saved_df).collect()}
    assert set(exact) == set(sketch)
    errors = [abs(sketch[k] - v) / v for k, v in exact.items()]
    assert max(errors) <= 0.2
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_popularity_drivers_match_least_squares(spark):
    rng = np.random.default_rng(5)
    x = rng.random((60, 3)) * [1, 1000, 5]
    y = np.round(x @ [30, 0.02, -4] + rng.normal(0, 3, 60)).astype(int)
    rows = [(int(p), *map(float, f)) for p, f in zip(y, x)]
    clean = spark.createDataFrame(rows, "popularity int, valence double, duration_ms double, energy double")
    found = popularity_drivers(clean, ["valence", "duration_ms", "energy"]).collect()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    expected = np.linalg.lstsq(np.column_stack([z, np.ones(60)]), y, rcond=None)[0][:3]
    assert [r.feature for r in found] == ["valence", "duration_ms", "energy"]
    assert np.allclose([r.weight for r in found], expected, rtol=1e-6)
    assert np.allclose([r.correlation for r in found], [np.corrcoef(c, y)[0, 1] for c in x.T])
    few = popularity_drivers(clean.limit(1), ["valence", "energy"]).collect()
    assert [(r.correlation, r.weight) for r in few] == [(None, None)] * 2
