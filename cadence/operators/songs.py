"""Insert-only maintenance of the keyed song store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SONG_COLUMNS = ["title", "artist", "album", "spotify_id"]


def new_songs(store: DataFrame, incoming: DataFrame) -> DataFrame:
    """Incoming saved tracks whose ``spotify_id`` the store lacks, one per id.

    NULL and empty ids are skipped. The surviving row per id has the earliest
    ``file_modified``, then the smallest ``source_file``, title, artist, album (a missing
    value sorts after any present one). Stored songs are never updated, even when their title
    differs.
    """
    candidates = incoming.where(F.col("spotify_id").isNotNull() & (F.col("spotify_id") != ""))
    order = []
    for c in ("file_modified", "source_file", "title", "artist", "album"):
        order += [F.col(c).isNull().alias(f"{c}_missing"), F.col(c)]
    best = F.min(F.struct(*order)).alias("b")
    survivors = candidates.groupBy("spotify_id").agg(best).select(
        "b.title", "b.artist", "b.album", "spotify_id"
    )
    stored = store.select("spotify_id")
    return survivors.join(stored, "spotify_id", "left_anti").select(*SONG_COLUMNS)


def with_surrogate_ids(added: DataFrame, next_id: int) -> DataFrame:
    """Give rows the ``id`` values from ``next_id`` upwards without gaps or a global sort.

    ``added`` has a column ``place``, stored from Spark's monotonically increasing id: partition index
    in the high bits, row number within the partition in the low ones. The rows of earlier partitions
    are counted, so only one row per partition is put in order.
    """
    part = F.shiftright("place", 33).alias("part")
    counts = added.groupBy(part).agg(F.count("*").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    row = F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    placed = added.select("*", part).join(counts, "part")
    return placed.select((F.lit(next_id) + F.col("before") + row).alias("id"), *SONG_COLUMNS)
