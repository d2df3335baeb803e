"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, and each half is quantised with its own centroids, so that K + K
centroids make K * K cells. A query visits cells in the order of the summed distance of its halves
to the two centroids, taken from a heap, and the entries of these cells are ranked by exact distance.

The search goes in steps, each over eight times as many entries as the one before. After a step a
query knows the distance of the last of its k neighbours so far; the next step leaves out all cells
that hold nothing nearer, and returns only entries that are.

Centroids are fitted on a sample of ``sample`` vectors, one centroid for 80 of them. The same sample
shows what share of all entries a query has to visit to find its true neighbours; clustered vectors
need few, vectors without structure many. Every vector is indexed.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.frames import stored
from cadence.llm.vectors import matrix, packs, usable_vectors
from cadence.session import ship_package


def _distances(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distances of all rows to all centres."""
    return np.maximum((x**2).sum(1)[:, None] - 2 * x @ centres.T + (centres**2).sum(1), 0)


def fit_centroids(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centres of the rows of ``x``, started from rows spread over it."""
    centres = x[np.random.default_rng(5).permutation(len(x))[:k]].copy()
    for _ in range(rounds):
        nearest = _distances(x, centres).argmin(1)
        order = np.argsort(nearest, kind="stable")
        filled, first = np.unique(nearest[order], return_index=True)
        centres[filled] = np.add.reduceat(x[order], first) / np.diff(first, append=len(x))[:, None]
    return centres


class MultiIndex:
    """Centroids of both halves; per cell the number of entries and how far they lie from the centroids."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.halves = (left, right)
        self.counts = np.zeros((len(left), len(right)), np.int64)
        self.reach = np.zeros((2, len(left), len(right)))

    def split(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the halves of each row to their centroids.

        Summed row by row, so that a row has the same distances whatever rows come with it.
        """
        half = (x.shape[1] + 1) // 2
        parts = zip((x[:, :half], x[:, half:]), self.halves)
        return tuple(np.stack([((part - centre) ** 2).sum(1) for centre in centres], 1) for part, centres in parts)

    def limits(self, left: np.ndarray, right: np.ndarray, goals: list[int]) -> list[float]:
        """The summed distances up to which a query opens cells to meet ``goals`` entries."""
        found, seen, total = [], 0, 0.0
        for total, count in self._traverse(left, right):
            seen += count
            while len(found) < len(goals) and seen >= goals[len(found)]:
                found.append(total)
            if len(found) == len(goals):
                break
        return found + [total] * (len(goals) - len(found))

    def _traverse(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[float, int]]:
        """Cells that hold entries in order of summed distance: the sum and the number of entries."""
        a, b = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
        counts = self.counts[a][:, b].tolist()
        left, right = left[a].tolist(), right[b].tolist()
        heap = [(left[0] + right[0], 0, 0)]
        while heap:
            total, i, j = heapq.heappop(heap)
            if counts[i][j]:
                yield total, counts[i][j]
            # Pair (i, j) opens (i, j + 1), and (i + 1, 0) when it is the first of its row.
            if j + 1 < len(right):
                heapq.heappush(heap, (left[i] + right[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(left):
                heapq.heappush(heap, (left[i + 1] + right[0], i + 1, 0))

    def opened(self, left: np.ndarray, right: np.ndarray, above: float, upto: float, bound: float) -> np.ndarray:
        """Left centroids of the cells with a summed distance in (above, upto] that can hold an entry within ``bound``."""
        total = left[:, None] + right
        least = np.maximum(np.sqrt(left)[:, None] - self.reach[0], 0) ** 2 + np.maximum(np.sqrt(right) - self.reach[1], 0) ** 2
        return np.flatnonzero(((total > above) & (total <= upto) & (self.counts > 0) & (least <= bound**2 + 1e-9 * (1 + total))).any(1))


def fit_index(sample: np.ndarray, k: int, recall: float, queries: int = 200) -> tuple[MultiIndex, float]:
    """An index, and the share of all entries that a query should visit.

    The share is the smallest at which ``queries`` vectors of the sample find ``recall`` of their
    ``k`` nearest sample vectors, and a tenth more to be safe.
    """
    cells, half = max(1, len(sample) // 80), (sample.shape[1] + 1) // 2
    right = fit_centroids(sample[:, half:], cells) if half < sample.shape[1] else np.zeros((1, 0))
    index = MultiIndex(fit_centroids(sample[:, :half], cells), right)
    own = [_distances(part, centres).argmin(1) for part, centres in zip((sample[:, :half], sample[:, half:]), index.halves)]
    asked = sample[:queries]
    near = np.argsort(_distances(asked, sample), axis=1, kind="stable")[:, 1 : k + 1]
    left, right = index.split(asked)
    totals = left[:, own[0]] + right[:, own[1]]
    shares = [np.searchsorted(np.sort(row), row[to], side="right") / len(sample) for row, to in zip(totals, near)]
    return index, min(1.0, 1.1 * float(np.quantile(np.concatenate(shares), recall))) if near.size else 1.0


def nearest_neighbours(
    df: DataFrame,
    queries: DataFrame,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample: int = 10_000,
    recall: float = 0.95,
) -> DataFrame:
    """For each row of ``queries`` (same columns as ``df``), the ``k`` rows of ``df`` with the
    smallest Euclidean distance among those visited: ``(query_id, rank, id, distance)``.

    Equal distances rank by id. Rows with the query's own id are no neighbours of it. A repeated row
    is a candidate each time, and a repeated query is answered once. Rows without an id or a usable
    vector (null, zero, holding null or non-finite values, of another length than most of ``df``) take no
    part; if no others are left, a query has no rows. Other columns are ignored.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = usable_vectors(df, id_column, vector_column).where("id is not null")
    asked = usable_vectors(queries, id_column, vector_column).where("id is not null").dropDuplicates(["id"])
    entries = rows.count()
    drawn = rows.orderBy(F.xxhash64("id", "vector")).limit(sample).select("vector").toArrow()["vector"].combine_chunks()
    if not entries:
        return spark.createDataFrame([], "query_id long, rank int, id long, distance double")
    x = matrix(drawn)
    asked = asked.where(F.size("vector") == x.shape[1])
    index, share = fit_index(x, k, recall)
    goals = [100 * k]
    while goals[-1] < share * entries:
        goals.append(8 * goals[-1])
    goals[-1] = max(goals[0], math.ceil(share * entries))
    model = spark.sparkContext.broadcast(index)

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                vectors = matrix(batch.column("vector"))
                half = len(model.value.halves[0][0])
                gaps = [_distances(part, c) for part, c in zip((vectors[:, :half], vectors[:, half:]), model.value.halves)]
                cells = [pa.array(gap.argmin(1).astype(np.int32)) for gap in gaps]
                yield pa.RecordBatch.from_arrays(
                    [*cells, *(pa.array(np.sqrt(gap.min(1))) for gap in gaps), *batch.columns],
                    ["left", "right", "left_gap", "right_gap", "id", "vector"],
                )

    schema = "left int, right int, left_gap double, right_gap double, id long, vector array<double>"
    indexed = stored(rows.mapInArrow(assign, schema), "multi-index")
    for cell in indexed.groupBy("left", "right").agg(F.count("*"), F.max("left_gap"), F.max("right_gap")).collect():
        index.counts[cell[0], cell[1]] = cell[2]
        index.reach[:, cell[0], cell[1]] = cell[3:]
    filled = spark.sparkContext.broadcast(index)
    blocks = stored(packs(indexed.drop("left_gap", "right_gap"), ["left"], 1024), "multi-index-blocks")

    def plan(batches):
        for batch in batches:
            halves = zip(*filled.value.split(matrix(batch.column("vector")))) if batch.num_rows else ()
            limits = [[-1.0, *filled.value.limits(left, right, goals)] for left, right in halves]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(limits, pa.list_(pa.float64()))], ["id", "vector", "limits"])

    def visit(batches):
        for batch in batches:
            lefts = []
            if batch.num_rows:
                spans = (batch.column(c).to_pylist() for c in ("above", "upto", "bound"))
                lefts = [filled.value.opened(*row) for row in zip(*filled.value.split(matrix(batch.column("vector"))), *spans)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lefts, pa.list_(pa.int32()))], [*batch.schema.names, "lefts"])

    def rank(batches):
        for batch in batches:
            for cell, entries, asked in zip(batch.column("left").to_pylist(), batch.column("rows"), batch.column("asked")):
                ids, x = entries.values.field("id").to_numpy(), matrix(entries.values.field("vector"))
                own, q = asked.values.field("id").to_numpy(), matrix(asked.values.field("vector"))
                above, upto, bound = (asked.values.field(c).to_numpy()[:, None] for c in ("above", "upto", "bound"))
                left, right = filled.value.split(q)
                total = left[:, [cell]] + right[:, entries.values.field("right").to_numpy()]
                rough = _distances(q, x)
                # Rounding may swap near-equal distances here, so those just behind the last also go on.
                slack = 1e-9 * (1 + (q**2).sum(1) + (x**2).sum(1).max())[:, None]
                rough[(own[:, None] == ids) | (total <= above) | (total > upto) | (rough > bound**2 + slack)] = np.inf
                last = np.partition(rough, min(k, len(ids)) - 1, axis=1)[:, [min(k, len(ids)) - 1]]
                at, to = np.nonzero((rough <= last + slack) & np.isfinite(rough))
                exact = np.sqrt(((q[at] - x[to]) ** 2).sum(1))
                order = np.lexsort((ids[to], exact, at))
                at, to, exact = at[order], to[order], exact[order]
                best = np.arange(len(at)) - np.searchsorted(at, at) < k
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own[at[best]]), pa.array(ids[to[best]]), pa.array(exact[best])], ["query_id", "id", "distance"]
                )

    asked = asked.repartition(spark.sparkContext.defaultParallelism, "id")
    asked = stored(asked.mapInArrow(plan, "id long, vector array<double>, limits array<double>"), "multi-index-queries")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    found = None
    for step in range(len(goals)):
        span = asked.select("id", "vector", F.col("limits")[step].alias("above"), F.col("limits")[step + 1].alias("upto"))
        if found is None:
            span = span.withColumn("bound", F.lit(float("inf")))
        else:
            last = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("distance").alias("bound"))
            span = span.join(last, "id", "left").withColumn("bound", F.coalesce("bound", F.lit(float("inf"))))
        visits = span.mapInArrow(visit, "id long, vector array<double>, above double, upto double, bound double, lefts array<int>")
        visits = packs(visits.select(F.explode("lefts").alias("left"), "id", "vector", "above", "upto", "bound"), ["left"], 256)
        met = blocks.join(visits.select("left", F.col("rows").alias("asked")), "left").select("left", "rows", "asked")
        nearer = met.mapInArrow(rank, "query_id long, id long, distance double")
        nearer = nearer if found is None else nearer.union(found.select("query_id", "id", "distance"))
        found = stored(nearer.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k), "nearest")
    return found.select("query_id", "rank", "id", "distance")
