"""k-means taste centres, fitted for every listener at once.

Identical vectors of a listener are first collapsed into one weighted point. Each Lloyd round joins
every listener's (at most k) centres, packed into one row, to the listener's points and sums each
centre's points map-side, so no listener is ever held by one task; adaptive skew-join handling
splits the points of a dominant one. The new centres are stored in the shared folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import squared_distance
from cadence.session import run_dir


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the session's shared folder and read it back.

    This cuts the lineage of iterative jobs (later steps, and tasks recomputed after a lost
    executor, start from the stored rows), costs one job, and gives the planner the real size
    of the result for its join choices.
    """
    path = f"{run_dir(df.sparkSession, name)}/data"
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def weighted_points(vectors: DataFrame, group: str = "listener_id") -> DataFrame:
    """Identical vectors of a group collapsed to one point: weight ``w``, smallest id ``first_id``."""
    return vectors.groupBy(group, "features").agg(F.count(F.lit(1)).alias("w"), F.min("id").alias("first_id"))


def first_distinct_centres(points: DataFrame, k: int, group: str = "listener_id") -> DataFrame:
    """Per group, the first ``k`` distinct vectors when rows are ordered by id, then vector.

    The k smallest are picked by k successive min-aggregations, never by sorting a group in one
    task. Groups with fewer distinct vectors get fewer centres.
    """
    picked, last = None, None
    for c in range(k):
        order = F.struct("first_id", "features")
        remaining = points if last is None else points.join(last, group).where(order > F.col("last"))
        last = materialize(remaining.groupBy(group).agg(F.min(order).alias("last")))
        best = last.select(group, F.lit(c).alias("centre"), F.col("last.features").alias("features"))
        picked = best if picked is None else picked.unionByName(best)
    return picked


def farthest_point_centres(points: DataFrame, k: int, dim: int, group: str = "listener_id") -> DataFrame:
    """Per group, a deterministic k-means++-like seeding: the first vector (by id, vector), then
    repeatedly the vector farthest from the centres chosen so far (ties to the greatest id,
    vector). Groups with fewer distinct vectors get fewer centres."""
    picked = first_distinct_centres(points, 1, group)
    for c in range(1, k):
        packed = pack_centres(picked, group)
        scored = points.join(packed, group).withColumn("d", nearest_distance(F.col("features"), F.col("cs"), k, dim))
        best = (
            scored.where(F.col("d") > 0)
            .groupBy(group)
            .agg(F.max(F.struct("d", "first_id", "features")).alias("b"))
            .select(group, F.lit(c).alias("centre"), F.col("b.features").alias("features"))
        )
        picked = materialize(picked.unionByName(best))
    return picked


def pack_centres(
    centres: DataFrame, group: str = "listener_id", fields: tuple[str, ...] = ("centre", "features")
) -> DataFrame:
    """One row per group holding its centres, ordered by centre index, in array ``cs``.

    The array holds at most k entries, so it is bounded whatever the data size.
    """
    return centres.groupBy(group).agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("cs"))


def _distances(features: Column, cs: Column, k: int, dim: int) -> list[Column]:
    return [squared_distance(features, F.get(cs, j)["features"], dim) for j in range(k)]


def nearest_index(features: Column, cs: Column, k: int, dim: int) -> Column:
    """Position in ``cs`` of the nearest packed centre; ties go to the earlier centre."""
    dists = _distances(features, cs, k, dim)
    best_i, best_d = F.lit(0), dists[0]
    for j in range(1, k):
        better = dists[j].isNotNull() & (dists[j] < best_d)
        best_i = F.when(better, F.lit(j)).otherwise(best_i)
        best_d = F.when(better, dists[j]).otherwise(best_d)
    return best_i


def nearest_distance(features: Column, cs: Column, k: int, dim: int) -> Column:
    """Smallest squared distance to any packed centre."""
    dists = _distances(features, cs, k, dim)
    return F.least(*dists) if k > 1 else dists[0]


def lloyd(
    points: DataFrame,
    centres: DataFrame,
    k: int,
    dim: int,
    rounds: int = 20,
    group: str = "listener_id",
    rounds_per_job: int = 5,
) -> DataFrame:
    """Run ``rounds`` Lloyd rounds for every group of :func:`weighted_points`; returns
    (group, centre, features, n_vectors) with n_vectors assigned in the last round.

    Each round assigns every vector (repeats counted) to its nearest centre, ties to the lower
    index, and moves each centre to the mean of its vectors; a centre with none stays. A group
    in which no vector changed its centre is final, as further rounds would repeat the last
    one, and leaves the iteration. ``rounds_per_job`` rounds are planned as one job, in which they share
    one exchange of the points; its result is stored.
    """
    fields = ("centre", "features", "n")
    packed = pack_centres(centres.select(group, "centre", "features", F.lit(0).cast("long").alias("n")), group, fields)
    active = materialize(packed.withColumn("before", F.lit(None).cast(packed.schema["cs"].dataType)), "lloyd_centres")
    settled: list[DataFrame] = []
    for first in range(0, rounds, rounds_per_job):
        after = active
        for _ in range(first, min(first + rounds_per_job, rounds)):
            after = _lloyd_round(points, after, k, dim, group)
        after = materialize(after, "lloyd_centres")
        settled.append(after.where(~F.col("moved")))
        active = after.where("moved")
        if active.isEmpty():
            break
    out = active.select(group, "cs")
    for part in settled:
        out = out.unionByName(part.select(group, "cs"))
    return out.select(group, F.inline("cs")).select(group, "centre", "features", F.col("n").alias("n_vectors"))


def _lloyd_round(points: DataFrame, packed: DataFrame, k: int, dim: int, group: str) -> DataFrame:
    """One round over the groups in ``packed``: their new centres ``cs``, the ones ``before``, and
    whether any vector ``moved`` to another centre since the previous round."""
    j, earlier = (nearest_index(F.col("features"), F.col(c), k, dim) for c in ("cs", "before"))
    moved = F.col("before").isNull() | (j != earlier)
    assigned = points.join(packed.select(group, "cs", "before"), group).select(
        group, "cs", "w", "features", j.alias("j"), moved.alias("moved")
    )
    sums = []
    for j in range(k):
        mine = F.col("j") == j
        sums.append(F.sum(F.when(mine, F.col("w")).otherwise(F.lit(0))).alias(f"n{j}"))
        sums += [
            F.sum(F.when(mine, F.col("features")[i] * F.col("w")).otherwise(F.lit(0.0))).alias(f"s{j}_{i}")
            for i in range(dim)
        ]
    per_group = assigned.groupBy(group).agg(F.any_value("cs").alias("before"), F.bool_or("moved").alias("moved"), *sums)
    entries = []
    for j in range(k):
        old = F.get(F.col("before"), j)
        n = F.col(f"n{j}")
        mean = F.array(*[F.col(f"s{j}_{i}") / n for i in range(dim)])
        features = F.when(n > 0, mean).otherwise(old["features"])
        entries.append(
            F.when(old.isNotNull(), F.struct(old["centre"].alias("centre"), features.alias("features"), n.alias("n")))
        )
    return per_group.select(
        group, F.filter(F.array(*entries), lambda e: e.isNotNull()).alias("cs"), "before", "moved"
    )


def fit_lloyd(vectors: DataFrame, k: int, dim: int, rounds: int = 20, group: str = "listener_id") -> DataFrame:
    """Deterministic centres per group: first-k-distinct seeding, then Lloyd rounds."""
    points = materialize(weighted_points(vectors, group), "kmeans_points")
    return lloyd(points, first_distinct_centres(points, k, group), k, dim, rounds, group)


def fit_farthest(vectors: DataFrame, k: int, dim: int, rounds: int = 20, group: str = "listener_id") -> DataFrame:
    """Spread-out centres per group: farthest-point seeding, then Lloyd rounds."""
    points = materialize(weighted_points(vectors, group), "kmeans_points")
    return lloyd(points, farthest_point_centres(points, k, dim, group), k, dim, rounds, group)


def fit_mllib(vectors: DataFrame, k: int = 2, seed: int = 42, max_iter: int = 20) -> list[list[float]]:
    """Centres of one set of vectors with MLlib's k-means (k-means|| initialisation).

    Returns at most k centres to the driver (a bounded result). With no vectors there are no
    centres; with at most k distinct vectors those vectors are the centres.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    few = vectors.select("features").distinct().limit(k + 1).collect()
    if len(few) <= k:
        return sorted([list(r["features"]) for r in few])
    data = vectors.select(array_to_vector("features").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(data)
    return [list(map(float, c)) for c in model.clusterCenters()]
