"""Recommendations from what listeners with overlapping libraries save.

The overlap of two libraries is the number of ids they share, and a track's score is the sum of the overlaps
with all who hold it. Written out as pairs, these products are many times larger than the libraries. So
listeners and ids are numbered, listeners are dealt into blocks and ids into ranges, and each task adds up
the rows of one block over one range in memory. Only sums leave it. Where one range holds all ids, overlaps are
used where they are found, so that only the best tracks leave a task; a table of overlaps would grow with the
square of the listeners.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.operators.kmeans import materialize
from cadence.operators.library import latest_library
from cadence.session import ship_package

_BLOCK = 256  # members whose sums one task holds
_BLOCKS = 128  # at most so many tasks each get a copy of all libraries
_SPAN = 1 << 22  # items that one task looks at


def library_ids(saved: DataFrame) -> DataFrame:
    """The distinct ids ``(listener_id, spotify_id)`` of each listener's latest snapshot file."""
    rows = latest_library(saved).where(F.col("spotify_id").isNotNull() & (F.col("spotify_id") != ""))
    return rows.select("listener_id", "spotify_id").distinct()


def numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """The different values of ``column`` with their place in its order, from 0.

    Values are sorted in ranges, of which only the sizes are added up in order."""
    values = rows.select(column).distinct().repartitionByRange(column).sortWithinPartitions(column)
    values = materialize(values.withColumn("_at", F.monotonically_increasing_id()), f"numbered-{column}")
    values = values.withColumn("_range", F.shiftright("_at", 33))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = values.groupBy("_range").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    sizes = sizes.select("_range", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    found = values.join(F.broadcast(sizes), "_range").select(column, (F.col("_at") + F.col("_shift")).cast("int").alias(number))
    return materialize(found, f"numbered-{column}")


def holdings(rows: DataFrame, member: str, item: str, span: int = _SPAN) -> DataFrame:
    """The items of every member, both as numbers: ``(member, range, items)`` with ``span`` items to a range."""
    packed = rows.groupBy(F.col(member).alias("member"), F.floor(F.col(item) / span).cast("int").alias("range"))
    return materialize(packed.agg(F.collect_list(item).alias("items")), "holdings")


def _for_blocks(held: DataFrame, members: int, block: int) -> DataFrame:
    last = F.lit((members - 1) // block)
    return held.select(F.explode(F.sequence(F.lit(0), last)).alias("block"), "range", "member", "items")


def _lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of a column of lists, and the sizes of the lists."""
    sizes = [np.diff(chunk.offsets.to_numpy()) for chunk in column.chunks]
    parts = [chunk.flatten().to_numpy() for chunk in column.chunks]
    return np.concatenate(parts or [np.zeros(0, np.int32)]), np.concatenate(sizes or [np.zeros(0, np.int32)])


def _runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions of runs, of which each begins at ``first`` and has ``sizes`` entries."""
    ends = np.cumsum(sizes, dtype=np.int64)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + sizes, sizes)


def _overlaps(table: pa.Table, number: int, block: int):
    """For each member ``a`` of a block that shares items with others: ``(a, others, shared)``."""
    own = table.column("member").to_numpy()
    items, sizes = _lists(table.column("items"))
    low = items.min()
    order = np.argsort(items, kind="stable")
    holders = np.repeat(own, sizes)[order]
    n_holders = np.bincount(items - low)
    first, begin = np.cumsum(n_holders) - n_holders, np.cumsum(sizes) - sizes
    for row in np.flatnonzero(own // block == number):
        mine = items[begin[row] : begin[row] + sizes[row]] - low
        shared = np.bincount(holders[_runs(first[mine], n_holders[mine])])
        shared[own[row]] = 0
        others = np.flatnonzero(shared)
        if len(others):
            yield own[row], others, shared[others]


def common_items(held: DataFrame, members: int, block: int = _BLOCK) -> DataFrame:
    """How many items of a range members share: ``(block, a, others, shared)``, per member ``a`` and range a list
    of all ``others`` with a common item and their numbers of common items. ``held`` comes from :func:`holdings`."""

    def count(key, table):
        found_a, *found = list(zip(*_overlaps(table, key[0].as_py(), block))) or [()] * 3
        ends = np.cumsum([0, *map(len, found[0])]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(ends, np.concatenate(x or [np.zeros(0, np.int32)]).astype(np.int32)) for x in found]
        blocks = pa.array([key[0].as_py()] * len(found_a), pa.int32())
        return pa.Table.from_arrays([blocks, pa.array(found_a, pa.int32()), *lists], ["block", "a", "others", "shared"])

    ship_package(held.sparkSession)
    rows = _for_blocks(held, members, block).groupBy("block", "range")
    return rows.applyInArrow(count, "block int, a int, others array<int>, shared array<int>")


def summed_by_member(table: pa.Table, members: int):
    """Per member ``a`` of rows of :func:`common_items`, over all ranges: ``(a, others, shared)``."""
    a = table.column("a").to_numpy()
    (others, sizes), (shared, _) = _lists(table.column("others")), _lists(table.column("shared"))
    first = np.cumsum(sizes, dtype=np.int64) - sizes
    for one in np.unique(a):
        rows = np.flatnonzero(a == one)
        at = _runs(first[rows], sizes[rows])
        total = np.bincount(others[at], weights=shared[at], minlength=members)
        found = np.flatnonzero(total)
        yield one, found, total[found]


def _best_offers(table: pa.Table, overlaps, members: int, n: int) -> pa.Table:
    """For each member of ``overlaps`` ``(a, others, shared)``, the ``n`` best items of one range that others hold."""
    own = table.column("member").to_numpy()
    found, sizes = _lists(table.column("items"))
    low = found.min() if len(found) else 0
    first, n_items = np.zeros(members, np.int64), np.zeros(members, np.int64)
    first[own], n_items[own] = np.cumsum(sizes) - sizes, sizes
    out = [np.zeros((4, 0), np.int64)]
    for a, others, shared in overlaps:
        offered = found[_runs(first[others], n_items[others])] - low
        if not len(offered):
            continue
        score = np.bincount(offered, weights=np.repeat(shared, n_items[others]), minlength=found.max() - low + 1)
        score[found[first[a] : first[a] + n_items[a]] - low] = 0
        top = np.flatnonzero(score)
        if len(top) > n:
            top = top[score[top] >= np.partition(score[top], len(top) - n)[len(top) - n]]
        top = top[np.argsort(-score[top], kind="stable")[:n]]
        out.append(np.stack([np.full(len(top), a), top + low, score[top].astype(np.int64), np.bincount(offered)[top] if len(top) else top]))
    return pa.Table.from_arrays([pa.array(x) for x in np.concatenate(out, axis=1)], ["member", "item", "score", "n_supporters"])


def shared_library_tracks(libraries: DataFrame, n: int = 10, block: int = _BLOCK, span: int = _SPAN) -> DataFrame:
    """For every listener the ``n`` tracks outside their library with the highest score.

    ``libraries`` has one row per listener and id. A track's supporters are the listeners who hold it and share
    an id with the listener; ``score`` sums up how many they share. Ties go to the smallest id. The result is the
    same for any ``block`` of listeners and ``span`` of ids that tasks look at.
    """
    libraries = materialize(libraries, "library_ids")
    listeners, ids = numbered(libraries, "listener_id", "member"), numbered(libraries, "spotify_id", "item")
    members, items = listeners.count(), ids.count()
    held = holdings(libraries.join(listeners, "listener_id").join(ids, "spotify_id"), "member", "item", span)

    kind = "member long, item long, score long, n_supporters long"
    if items <= span:
        block = max(block, -(-members // _BLOCKS))

        def best_of_all(key, table):
            return _best_offers(table, _overlaps(table, key[0].as_py(), block), members, n)

        ship_package(held.sparkSession)
        found = _for_blocks(held, members, block).groupBy("block").applyInArrow(best_of_all, kind)
    else:

        def best(key, near, table):
            return _best_offers(table, summed_by_member(near, members), members, n)

        near = materialize(common_items(held, members, block), "library_overlaps")
        near = near.withColumn("range", F.explode(F.sequence(F.lit(0), F.lit((items - 1) // span))))
        offers = near.groupBy("block", "range").cogroup(_for_blocks(held, members, block).groupBy("block", "range"))
        found = offers.applyInArrow(best, kind)
    order = Window.partitionBy("member").orderBy(F.desc("score"), "item")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return top.join(listeners, "member").join(ids, "item").select("listener_id", "rank", "spotify_id", "score", "n_supporters")
