"""Recommendations from overlapping libraries, and how recommenders are measured. All libraries are made up."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest

from cadence.operators import shared
from cadence.operators.evaluation import popular_unknown_tracks, recall_of_hidden
from cadence.operators.kmeans import materialize
from cadence.operators.shared import common_items, holdings, shared_library_tracks
from cadence.plans import tables

IDS = "listener_id string, spotify_id string"


def made_up_libraries(seed: int) -> dict[str, set[str]]:
    rng = random.Random(seed)
    out = {f"l{k}": {f"t{int(rng.expovariate(0.05))}" for _ in range(rng.choice([1, 5, 30]))} | {"everyone's"} for k in range(40)}
    return out | {"alone": {"nobody else's"}, "large": {f"t{k}" for k in range(200)}}


def pairs(libraries: dict[str, set[str]]) -> list[tuple[str, str]]:
    return [(a, t) for a, ids in libraries.items() for t in ids]


@pytest.mark.parametrize("block", [3, 256])
def test_shared_tracks_match_brute_force(spark, block):
    libraries = made_up_libraries(block)
    expected = set()
    for a, own in libraries.items():
        score, supporters = Counter(), Counter()
        for b, other in libraries.items():
            if a != b and own & other:
                for t in other - own:
                    score[t] += len(own & other)
                    supporters[t] += 1
        for rank, t in enumerate(sorted(score, key=lambda t: (-score[t], t))[:10], 1):
            expected.add((a, rank, t, score[t], supporters[t]))
    found = shared_library_tracks(spark.createDataFrame(pairs(libraries), IDS), block=block)
    assert set(map(tuple, found.collect())) == expected


def test_popular_tracks_and_recall_match_a_plain_count(spark):
    libraries = made_up_libraries(1)
    holders = Counter(t for ids in libraries.values() for t in ids)
    ranking = sorted(holders, key=lambda t: (-holders[t], t))
    expected = {(a, rank, t) for a, own in libraries.items() for rank, t in enumerate([t for t in ranking if t not in own][:10], 1)}
    found = popular_unknown_tracks(spark.createDataFrame(pairs(libraries), IDS))
    assert set(map(tuple, found.collect())) == expected

    hidden = [(a, t) for a, _, t in expected if a in ("l1", "l2", "alone")] + [("l3", "never offered")]
    none = spark.createDataFrame([], IDS)
    rows = recall_of_hidden({"popular": found.union(found), "none": none}, spark.createDataFrame(hidden, IDS)).collect()
    assert {tuple(r) for r in rows} == {("popular", 31, 30, 30 / 31), ("none", 31, 0, 0.0)}
    assert recall_of_hidden({"none": none}, none).first()["recall"] is None


def test_overlaps_leave_tasks_as_lists_and_not_as_pairs(spark):
    # Made up: 60 listeners who all hold the same four tracks, which lie in two ranges.
    rows = spark.range(60).selectExpr("cast(id as int) as listener", "explode(array(0, 1, 2, 3)) as track")
    found = common_items(holdings(rows, "listener", "track", span=2), 60, block=7).collect()
    assert len(found) == 60 * 2
    assert all(r.others == [b for b in range(60) if b != r.a] and set(r.shared) == {2} for r in found)


def test_ranges_of_ids_do_not_change_scores(spark):
    rows = spark.createDataFrame(pairs(made_up_libraries(7)), IDS)
    whole, parts = (set(map(tuple, shared_library_tracks(rows, span=s).collect())) for s in (1000, 50))
    assert whole == parts and whole


def test_overlaps_are_not_stored_where_one_range_holds_all_ids(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(shared, "materialize", lambda df, name: stored.append(name) or materialize(df, name))
    rows = spark.createDataFrame(pairs(made_up_libraries(7)), IDS)
    assert shared_library_tracks(rows).count() and "library_overlaps" not in stored
