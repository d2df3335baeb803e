"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Every row becomes a leaf. The leaves of a group, in order, are cut into runs of ``fanout`` nodes; the
digest of a run is a node of the next level, until one node, the group's root, remains. The group
roots form a tree of their own, which ends in the root of the dataset.

A level is one aggregation: the children of a run are spread over ``fanout`` columns, one for each
slot. All columns together give the run's digest; all but a child's own give its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.frames import numbered, stored

_STEP = "array<struct<before: string, after: string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts, one after the other; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row. Each value is written as its length in bytes, a colon and the value, and null as
    a hyphen, so different rows never give the same input."""
    texts = [v.cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step["before"], node, step["after"]))


def proof_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf up and left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""))


def _climb(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """Per level the runs ``(tree, run, slot_0, slot_1, ...)`` of digests, and each tree's root
    ``(tree, height, digest)``. ``leaves`` has ``(tree, position, members, digest)``."""
    levels, tops = [], []
    nodes = leaves.select("tree", "position", "members", "digest")
    most = leaves.agg(F.max("members")).first()[0] or 0
    while True:
        tops.append(nodes.where("members = 1").select("tree", F.lit(len(levels)).alias("height"), "digest"))
        if most <= 1:
            return levels, reduce(DataFrame.union, tops)
        slots = [F.max(F.when(F.col("position") % fanout == k, F.col("digest"))).alias(f"slot_{k}") for k in range(fanout)]
        run = F.floor(F.col("position") / fanout).alias("run")
        runs = stored(nodes.where("members > 1").groupBy("tree", "members", run).agg(*slots), "manifest-runs")
        levels.append(runs)
        parents = F.ceil(F.col("members") / fanout).alias("members")
        nodes = runs.select("tree", F.col("run").alias("position"), parents, digest(*[F.col(f"slot_{k}") for k in range(fanout)]).alias("digest"))
        most = -(-most // fanout)


def _siblings(slot: Column, fanout: int) -> Column:
    """The run's digests before and after a slot."""
    sides = [F.concat_ws("", *[F.when(side, F.col(f"slot_{k}")) for k, side in enumerate(sides)]) for sides in ([slot > k for k in range(fanout)], [slot < k for k in range(fanout)])]
    return F.array(F.struct(sides[0].alias("before"), sides[1].alias("after")))


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with their ``path`` and ``top``. ``tops`` has ``(tree, height, path, top)``: the path from
    each tree's root on, and a value that all its leaves get."""
    alone = leaves.where("members = 1").join(tops.select("tree", "path", "top"), "tree")
    if not levels:
        return alone
    roots = tops.select("tree", F.lit(0).cast("long").alias("run"), "height", "path", "top")
    paths = roots.where(F.col("height") == len(levels)).drop("height")
    slot = F.explode(F.sequence(F.lit(0), F.lit(fanout - 1))).alias("slot")
    for level in reversed(range(1, len(levels))):
        below = levels[level].join(paths, ["tree", "run"]).select("*", slot)
        own = F.array(*[F.col(f"slot_{k}") for k in range(fanout)])[F.col("slot")]
        below = below.where(own.isNotNull()).select(
            "tree", (F.col("run") * fanout + F.col("slot")).alias("run"), F.concat(_siblings(F.col("slot"), fanout), "path").alias("path"), "top"
        )
        paths = below.union(roots.where(F.col("height") == level).drop("height"))
    rows = leaves.where("members > 1").withColumn("run", F.floor(F.col("position") / fanout))
    rows = rows.join(levels[0].drop("members").join(paths, ["tree", "run"]), ["tree", "run"])
    path = F.concat(_siblings(F.col("position") % fanout, fanout), "path")
    return rows.select(*leaves.columns, path.alias("path"), "top").union(alone.select(*leaves.columns, "path", "top"))


def build_manifest(
    rows: DataFrame, columns: Sequence[str], id_column: str = "doc_id", group_column: str = "lang", fanout: int = 8, keep: Sequence[str] = ()
) -> DataFrame:
    """Leaf, roots and proof of every row: ``(id, leaf, subroot, root, path)`` and the columns ``keep``.

    A leaf is the digest of the values of ``columns``. A group's leaves follow each other by id, null
    first, and groups by their name's bytes, null first. ``subroot`` is the group's root and ``root`` the dataset's.
    ``path`` holds, from the leaf up, the digests of the siblings before and after the row's own node, as
    :func:`folded` and :func:`proof_digest` take them. The last run of a level may be short, even one node.

    Rows with equal ids are ordered by their digests; equal rows are leaves of their own, next to each other. A
    table of one row has that leaf as its root; an empty table gives no rows. Other columns are ignored.
    """
    group = F.col(group_column).cast("string")
    # The hyphen of null sorts before the equals sign of every name.
    tree = F.coalesce(F.concat(F.lit("="), group), F.lit("-"))
    leaves = rows.select(
        tree.alias("tree"), F.col(id_column).alias("id"), row_digest([F.col(c) for c in columns]).alias("digest"), F.struct(F.lit(0), *keep).alias("kept")
    )
    leaves = stored(leaves, "manifest-leaves")
    leaves = stored(numbered(leaves, "tree", [F.col("id"), F.col("digest")]), "manifest-order")
    levels, tops = _climb(leaves, fanout)
    subroots = tops.select(F.lit("").alias("all"), "tree", "height", "digest")
    subroots = numbered(stored(subroots, "manifest-subroots"), "all", [F.col("tree")])
    subroots = stored(subroots.withColumnsRenamed({"tree": "name", "all": "tree", "height": "own_height"}), "manifest-subroot-order")
    upper, root = _climb(subroots, fanout)
    root = root.select("tree", "height", F.array().cast(_STEP).alias("path"), F.col("digest").alias("top"))
    roots = F.struct(F.col("digest").alias("subroot"), F.col("top").alias("root"))
    tops = _with_paths(subroots, upper, root, fanout).select(F.col("name").alias("tree"), F.col("own_height").alias("height"), "path", roots.alias("top"))
    found = _with_paths(leaves, levels, stored(tops, "manifest-tops"), fanout)
    return found.select("id", F.col("digest").alias("leaf"), "top.subroot", "top.root", "path", *[F.col("kept")[c].alias(c) for c in keep])
