"""Vector search and near-duplicate vectors against numpy over all pairs."""

from __future__ import annotations

import numpy as np

from cadence.llm.binary_codes import link_similar_vectors
from cadence.llm.multi_index import nearest_neighbours

VECTORS = "vec_id long, embedding array<float>, rank string"


def made_up_vectors(n: int = 600, size: int = 16) -> np.ndarray:
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, size))
    x = centres[rng.integers(0, 20, n)] + rng.normal(scale=0.5, size=(n, size))
    x[n // 2 : n // 2 + 60] = x[:60] + rng.normal(scale=0.05, size=(60, size))
    x[-5:] = x[0]
    return x.astype(np.float32)


def odd_rows(size: int = 16) -> list[tuple]:
    return [(9001, None, "x"), (9002, [0.0] * size, "x"), (9003, [float("nan")] * size, "x"), (9004, [1.0, None] * (size // 2), "x"), (9005, [float("inf")] * size, "x")]


def test_nearest_neighbours_find_what_numpy_finds(spark):
    x = made_up_vectors()
    rows = spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(x)] + odd_rows(), VECTORS)
    found = {}
    for r in nearest_neighbours(rows, rows.where("vec_id % 20 = 0")).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.distance, r.id))
    assert set(found) == set(range(0, 600, 20))
    hits = 0
    for query, got in found.items():
        distance = np.sqrt(((x.astype(np.float64) - x[query].astype(np.float64)) ** 2).sum(1))
        true = [k for k in np.lexsort((np.arange(len(x)), distance)) if k != query][:10]
        got.sort()
        assert [r for r, _, _ in got] == list(range(1, 11))
        assert all(abs(d - distance[k]) < 1e-9 for _, d, k in got)
        assert [(d, k) for _, d, k in got] == sorted((d, k) for _, d, k in got)
        hits += len(set(true) & {k for _, _, k in got})
    assert hits >= 0.9 * 10 * len(found)


def test_nearest_neighbours_in_several_steps(spark):
    """More entries than one step visits, with a third of them copies of one vector."""
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 8)).round(4)
    x[::3] = x[0]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {}
    for r in nearest_neighbours(rows, rows.where("vec_id % 100 = 0"), k=5, sample=1600).collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.id, r.distance))
    hits = 0
    for query in range(0, 3000, 100):
        distance = np.sqrt(((x - x[query]) ** 2).sum(1))
        true = [int(k) for k in np.lexsort((np.arange(len(x)), distance)) if k != query][:5]
        got = sorted(found[query])
        assert [r for r, _, _ in got] == [1, 2, 3, 4, 5]
        assert len({k for _, k, _ in got}) == 5
        assert all(abs(d - distance[k]) < 1e-9 for _, k, d in got)
        if query % 3 == 0:
            assert [k for _, k, _ in got] == true
        hits += len(set(true) & {k for _, k, _ in got})
    assert hits >= 0.9 * 5 * 30


def test_nearest_neighbours_of_few_rows(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0], "x"), (2, [1.0, 1.0], "x"), (3, [1.0, 1.0], "x"), (4, None, "x")], VECTORS)
    found = nearest_neighbours(rows, rows.where("vec_id < 3")).collect()
    assert sorted((r.query_id, r["rank"], r.id) for r in found) == [(1, 1, 2), (1, 2, 3), (2, 1, 3), (2, 2, 1)]
    assert nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


def test_similar_vectors_match_all_cosines(spark):
    x = made_up_vectors()
    rows = spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(x)] + odd_rows(), VECTORS)
    found = {r.id: (r.n_links, r.component) for r in link_similar_vectors(rows).collect()}
    y = x.astype(np.float64)
    y /= np.sqrt((y**2).sum(1))[:, None]
    linked = y @ y.T >= 0.9
    np.fill_diagonal(linked, False)
    reach = np.arange(len(x))
    while True:
        least = np.minimum(reach, np.where(linked, reach[None, :], len(x)).min(1))
        if (least == reach).all():
            break
        reach = least
    true = {k: (int(linked[k].sum()), int(reach[k])) for k in range(len(x))}
    missed = sum(n - found[k][0] for k, (n, _) in true.items())
    assert all(found[k][0] <= n for k, (n, _) in true.items())
    assert missed <= 0.01 * linked.sum()
    assert sum(found[k][1] != c for k, (_, c) in true.items()) <= 3
    assert all(found[k] == (0, k) for k in range(9001, 9006))


def test_similar_vectors_of_an_empty_table(spark):
    assert link_similar_vectors(spark.createDataFrame([], VECTORS)).count() == 0
