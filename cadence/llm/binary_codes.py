"""Near-duplicate vectors found through binary codes with correction factors.

A vector is normalised and randomly rotated, and only the signs of its components are kept. The
product of such a code with another rotated vector, divided by the code's stored correction
factor, is an unbiased estimate of the cosine, and its error has a known bound. Pairs whose upper
bound stays below the threshold are dropped; all others are computed again from the vectors.

Pairs meet in buckets of further sign bits, over enough tables that a pair at the very threshold
shares none with a probability of ``missed`` only (closer pairs far less). The number of bits grows
with the table, so buckets keep their size. Large buckets are compared pack by pack. A pair is
counted in the first table where it meets, so no pair ever leaves a task: tasks return sums and
the components that their pairs span.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.frames import connected_components, stored
from cadence.llm.vectors import matrix, packs, usable_vectors
from cadence.session import ship_package


def rotation(size: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(rotated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sign codes of rotated unit vectors, packed into bytes, and their correction factors: the
    product of each vector with its own code."""
    return np.packbits(rotated > 0, axis=1), np.abs(rotated).sum(1) / math.sqrt(rotated.shape[1])


def estimate(codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray, confidence: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated cosines of coded vectors with rotated ones, and the bound of each code's error;
    ``confidence`` is the bound in standard deviations."""
    size = rotated.shape[1]
    signs = np.unpackbits(codes, axis=1, count=size).astype(np.float32) * 2 - 1
    products = signs @ rotated.T.astype(np.float32) / math.sqrt(size) / factors[:, None]
    return products, confidence * np.sqrt(np.maximum(1 - factors**2, 0)) / factors / math.sqrt(max(size - 1, 1))


def tables_for(entries: int, threshold: float, missed: float) -> tuple[int, int]:
    """Bits per bucket and number of tables."""
    bits = int(np.clip(round(math.log2(max(entries, 1) / 500)), 1, 30))
    agree = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, max(1, math.ceil(math.log(missed) / math.log(1 - agree)))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest index that each of ``n`` nodes reaches over the links ``a - b``."""
    root = np.arange(n)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_similar_vectors(
    df: DataFrame,
    threshold: float = 0.9,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    confidence: float = 4.0,
    missed: float = 0.002,
    seed: int = 23,
) -> DataFrame:
    """Links between the rows of ``df`` whose cosine is at least ``threshold``: per row its ``id``,
    ``n_links`` (other rows linked directly) and ``component`` (smallest id reachable, its own
    included).

    Equal vectors count as one while searching, and repeated rows are linked with each other. Null and
    zero vectors and those with null or non-finite components have no links. A row without an id
    has links, but never names a component. Other columns are ignored.
    """
    spark = df.sparkSession
    ship_package(spark)
    rows = usable_vectors(df, id_column, vector_column).withColumn("node", F.xxhash64("vector"))
    distinct = stored(rows.groupBy("node").agg(F.count("*").alias("copies"), F.first("vector").alias("vector")), "distinct-vectors")
    first = distinct.select(F.size("vector").alias("n")).first()
    size, (bits, tables) = first["n"] if first else 1, tables_for(distinct.count(), threshold, missed)

    def buckets(x: np.ndarray) -> np.ndarray:
        planes = np.random.default_rng(seed).standard_normal((size, tables * bits))
        return ((x @ planes > 0).reshape(len(x), tables, bits) @ (1 << np.arange(bits))).astype(np.int32)

    def code(batches):
        turn = rotation(size)
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch.column("vector"))
                codes, factors = encode(x @ turn / np.linalg.norm(x, axis=1)[:, None])
                columns = [*batch.columns, pa.array([c.tobytes() for c in codes]), pa.array(factors), pa.array(list(buckets(x)))]
                yield pa.RecordBatch.from_arrays(columns, ["node", "copies", "vector", "code", "factor", "buckets"])

    coded = distinct.mapInArrow(code, "node long, copies long, vector array<double>, code binary, factor double, buckets array<int>")
    spread = coded.select("node", "copies", "vector", "code", "factor", F.posexplode("buckets").alias("table", "bucket"))
    gathered = stored(packs(spread, ["table", "bucket"], 1024), "vector-packs")
    left, right = gathered.alias("p"), gathered.alias("q")
    same = (F.col("p.table") == F.col("q.table")) & (F.col("p.bucket") == F.col("q.bucket")) & (F.col("p.pack") <= F.col("q.pack"))
    met = left.join(right, same).select(
        "p.table", (F.col("p.pack") == F.col("q.pack")).alias("same"), F.col("p.rows").alias("a"), F.col("q.rows").alias("b")
    )

    def compare(batches):
        turn = rotation(size)
        for batch in batches:
            for table, same, *sides in zip(*(batch.column(c) for c in ("table", "same", "a", "b"))):
                rows = [side.values for side in sides]
                a, b = (matrix(r.field("vector")) for r in rows)
                a, b = (x / np.linalg.norm(x, axis=1)[:, None] for x in (a, b))
                codes = np.frombuffer(b"".join(rows[0].field("code").to_pylist()), dtype=np.uint8).reshape(len(a), -1)
                products, bound = estimate(codes, rows[0].field("factor").to_numpy(), b @ turn, confidence)
                i, j = np.nonzero(products + bound[:, None] >= threshold)
                if same.as_py():
                    i, j = i[i < j], j[i < j]
                exact = np.concatenate([np.einsum("ij,ij->i", a[i[k : k + 65536]], b[j[k : k + 65536]]) for k in range(0, len(i), 65536)] or [np.zeros(0)])
                i, j = i[exact >= threshold], j[exact >= threshold]
                if not len(i):
                    continue
                earlier = table.as_py()
                before_a, before_b = buckets(a)[:, :earlier], buckets(b)[:, :earlier]
                new = np.ones(len(i), dtype=bool)
                for t in range(earlier):
                    new &= before_a[i, t] != before_b[j, t]
                i, j = i[new], j[new]
                nodes = np.concatenate([r.field("node").to_numpy() for r in rows])
                copies = np.concatenate([r.field("copies").to_numpy() for r in rows])
                j = j + len(a)
                links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
                root = _roots(len(nodes), i, j)
                linked = links > 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(nodes[linked]), pa.array(links[linked].astype(np.int64)), pa.array(nodes[root[linked]])], ["node", "links", "root"]
                )

    found = stored(met.mapInArrow(compare, "node long, links long, root long"), "vector-links")
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = distinct.select("node", "copies").join(links, "node", "left").join(parts, "node", "left")
    joined = rows.select("id", "node").join(joined, "node").withColumn("part", F.coalesce("component", "node"))
    least = joined.groupBy("part").agg(F.min("id").alias("component"))
    linked = joined.drop("component").join(least, "part").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component"
    )
    whole = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("v"))
    alone = whole.select("id", F.xxhash64("v").alias("node"), "v").join(distinct.select("node"), "node", "left_anti")
    return linked.union(alone.select("id", F.lit(0).cast("long"), "id"))
