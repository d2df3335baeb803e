"""k-means and nearest-track search against brute-force Python versions, on generated vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest

from cadence.operators import kmeans


def lloyd_brute_force(rows, k, rounds=20):
    """Per listener: first k distinct vectors by (id, vector), then Lloyd rounds."""
    out = {}
    for listener in sorted({r[0] for r in rows}):
        mine = sorted([(r[1], tuple(r[2])) for r in rows if r[0] == listener])
        centres = []
        for _, v in mine:
            if v not in centres:
                centres.append(v)
            if len(centres) == k:
                break
        counts = [0] * len(centres)
        for _ in range(rounds):
            groups = [[] for _ in centres]
            for _, v in mine:
                d = [sum((a - b) ** 2 for a, b in zip(v, c)) for c in centres]
                groups[d.index(min(d))].append(v)
            new = [
                tuple(sum(x[i] for x in g) / len(g) for i in range(len(v))) if g else c
                for g, c in zip(groups, centres)
            ]
            counts = [len(g) for g in groups]
            if new == centres:
                break
            centres = new
        out[listener] = (centres, counts)
    return out


def vectors_frame(spark, rows):
    return spark.createDataFrame(rows, "listener_id string, id string, features array<double>")


def make_rows(seed=7, dim=3):
    rnd = random.Random(seed)
    rows = []
    # A dominant listener with two well separated groups and exact repeats.
    for i in range(300):
        base = 0.0 if i % 2 else 50.0
        v = [base + rnd.random() for _ in range(dim)]
        rows.append(("big", f"t{i:04d}", v))
        if i % 10 == 0:
            rows.append(("big", f"t{i:04d}", v))
    for j in range(12):
        rows += [(f"l{j:02d}", f"u{j}{i}", [rnd.uniform(0, 10) for _ in range(dim)]) for i in range(rnd.randint(1, 15))]
    rows += [("same", "a", [1.0] * dim), ("same", "b", [1.0] * dim)]  # one distinct vector only
    return rows


def test_lloyd_matches_brute_force(spark):
    rows = make_rows()
    got = kmeans.fit_lloyd(vectors_frame(spark, rows), k=2, dim=3).collect()
    expected = lloyd_brute_force(rows, 2)
    by_listener = {}
    for r in got:
        by_listener.setdefault(r["listener_id"], {})[r["centre"]] = (r["features"], r["n_vectors"])
    assert set(by_listener) == set(expected)
    for listener, (centres, counts) in expected.items():
        assert len(by_listener[listener]) == len(centres)
        for c, (centre, n) in enumerate(zip(centres, counts)):
            feats, got_n = by_listener[listener][c]
            assert feats == pytest.approx(list(centre), rel=1e-9, abs=1e-9)
            assert got_n == n


def test_farthest_seeding_is_spread(spark):
    rows = make_rows(seed=3)
    df = vectors_frame(spark, rows)
    found = kmeans.fit_farthest(df, k=2, dim=3).collect()
    means = sorted(r["features"][0] for r in found if r["listener_id"] == "big")
    assert means[0] == pytest.approx(0.5, abs=0.2) and means[1] == pytest.approx(50.5, abs=0.2)


def brute_nearest(centres, candidates, excluded, n):
    out = {}
    for listener, cs in centres.items():
        scored = []
        for cid, payload, feats in candidates:
            if (listener, cid) in excluded:
                continue
            d = min(sum((a - b) ** 2 for a, b in zip(feats, c)) for c in cs)
            scored.append((d, cid, payload))
        scored.sort(key=lambda t: (t[0], t[1]))
        out[listener] = scored[:n]
    return out
