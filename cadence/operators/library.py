"""Operators on listeners' saved-track libraries (snapshot files of whole libraries).

Libraries are heavily skewed - a few listeners own most rows - so nothing here groups all of a
listener's rows into one task: per-listener results are found with partial aggregations and
joins on wider keys, and adaptive execution splits skewed join partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.functions import normalize_key


def saved_keys(saved: DataFrame) -> DataFrame:
    """Add the normalised join keys ``join_name`` (title) and ``join_artist`` (artist)."""
    return saved.withColumns({"join_name": normalize_key("title"), "join_artist": normalize_key("artist")})


def dedupe_saved_tracks(saved: DataFrame) -> DataFrame:
    """One saved track per normalised (title, artist), NULL keys grouping together.

    The kept row has the smallest ``spotify_id`` (NULLs last), then title, then artist. A
    min-aggregation over a struct keeps the choice deterministic and combines map-side, so
    repeated snapshots shrink before the shuffle.
    """
    best = F.min(
        F.struct(
            F.col("spotify_id").isNull().alias("id_missing"),
            F.col("spotify_id"),
            F.col("title"),
            F.col("artist"),
        )
    ).alias("best")
    return (
        saved_keys(saved)
        .groupBy("join_name", "join_artist")
        .agg(best)
        .select("join_name", "join_artist", "best.title", "best.artist", "best.spotify_id")
    )


def latest_files(saved: DataFrame) -> DataFrame:
    """Each listener's latest snapshot file: greatest ``file_modified``, then ``source_file``.

    One row per listener, computed by a partial max-aggregation.
    """
    return (
        saved.groupBy("listener_id")
        .agg(F.max(F.struct("file_modified", "source_file")).alias("latest"))
        .select("listener_id", "latest.file_modified", "latest.source_file")
    )


def latest_library(saved: DataFrame) -> DataFrame:
    """Rows of each listener's latest snapshot file, repeats within the file kept.

    A left-semi join against :func:`latest_files` on (listener, file time, file name).
    """
    return saved.join(latest_files(saved), ["listener_id", "file_modified", "source_file"], "left_semi")


def first_library(saved: DataFrame) -> DataFrame:
    """Rows of each listener's first snapshot file: smallest ``file_modified``, then ``source_file``."""
    first = saved.groupBy("listener_id").agg(F.min(F.struct("file_modified", "source_file")).alias("first"))
    first = first.select("listener_id", "first.file_modified", "first.source_file")
    return saved.join(first, ["listener_id", "file_modified", "source_file"], "left_semi")


def liked_tracks(library: DataFrame, tracks: DataFrame) -> DataFrame:
    """Catalogue rows attached to saved rows by exact id (``spotify_id = id``).

    An inner equi-join: NULL ids match nothing and repeats on either side multiply. Popular
    tracks shared by every listener make hot join keys; adaptive skew-join handling splits them.
    """
    lib = library.where(F.col("spotify_id").isNotNull())
    joined = lib.join(tracks, lib["spotify_id"] == tracks["id"], "inner")
    saved_cols = [c for c in ("listener_id", "title", "artist", "album") if c in library.columns]
    return joined.select(*saved_cols, *[tracks[c] for c in tracks.columns])


def missing_from_catalogue(saved: DataFrame, tracks: DataFrame) -> DataFrame:
    """Saved ids absent from the catalogue, with saved-row and distinct-listener counts.

    Counts are pre-aggregated per (id, listener) then per id before the anti join, so the join
    sees one row per distinct id.
    """
    per_listener = (
        saved.where(F.col("spotify_id").isNotNull() & (F.col("spotify_id") != ""))
        .groupBy("spotify_id", "listener_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    per_id = per_listener.groupBy("spotify_id").agg(
        F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_listeners")
    )
    known = tracks.select(F.col("id").alias("spotify_id"))
    return per_id.join(known, "spotify_id", "left_anti")


def listeners_per_track(saved: DataFrame) -> DataFrame:
    """Distinct listeners per saved id (non-NULL, non-empty), as ``approx_listeners``.

    Counted exactly with a two-level aggregation - distinct (id, listener) pairs, then a count
    per id - which combines map-side at both levels and keeps far less state per id than a
    per-id sketch when most ids have few listeners.
    """
    pairs = (
        saved.where(F.col("spotify_id").isNotNull() & (F.col("spotify_id") != ""))
        .select("spotify_id", "listener_id")
        .distinct()
    )
    return pairs.groupBy("spotify_id").agg(F.count("listener_id").cast("long").alias("approx_listeners"))


def listeners_per_track_sketch(saved: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct listeners per id, for ids with very many listeners."""
    return (
        saved.where(F.col("spotify_id").isNotNull() & (F.col("spotify_id") != ""))
        .groupBy("spotify_id")
        .agg(F.approx_count_distinct("listener_id", rsd).alias("approx_listeners"))
    )


def never_saved(clean: DataFrame, saved: DataFrame) -> DataFrame:
    """Catalogue rows whose id no listener saved (left anti join on exact id).

    Saved ids repeat in every snapshot, so they are reduced to distinct ids first (combined
    map-side); the join reuses that hash partitioning instead of shuffling every saved row.
    """
    ids = saved.where(F.col("spotify_id").isNotNull()).select(F.col("spotify_id").alias("id")).distinct()
    return clean.join(ids, "id", "left_anti")


def ids_for_lookup(saved: DataFrame) -> DataFrame:
    """Every non-NULL, non-empty saved id, one row per saved row (no trimming or case change)."""
    return saved.where(F.col("spotify_id").isNotNull() & (F.col("spotify_id") != "")).select("spotify_id")


def snapshot_diff(saved: DataFrame) -> DataFrame:
    """Per listener, ids added and removed between consecutive snapshot files.

    Files are ordered by (file_modified, source_file); each file's id set (distinct non-NULL
    ids) is compared with the previous file's, the first file with an empty set. Rows carry the
    later file. The window orders one row per file (not per saved row); set differences are
    anti joins on (listener, file, id).
    """
    file_key = ["listener_id", "source_file", "file_modified"]
    files = saved.select(*file_key).distinct()
    w = Window.partitionBy("listener_id").orderBy("file_modified", "source_file")
    pairs = files.select(
        *file_key,
        F.lag("file_modified").over(w).alias("p_modified"),
        F.lag("source_file").over(w).alias("p_source"),
    ).where(F.col("p_modified").isNotNull())
    ids = saved.where(F.col("spotify_id").isNotNull()).select(*file_key, "spotify_id").distinct()
    # The previous file's ids, labelled with the file that follows it.
    prev_ids = pairs.join(
        ids.select(
            "listener_id",
            F.col("file_modified").alias("p_modified"),
            F.col("source_file").alias("p_source"),
            "spotify_id",
        ),
        ["listener_id", "p_modified", "p_source"],
    ).select(*file_key, "spotify_id")
    key = [*file_key, "spotify_id"]
    added = ids.join(prev_ids, key, "left_anti").withColumn("change", F.lit("added"))
    removed = prev_ids.join(ids, key, "left_anti").withColumn("change", F.lit("removed"))
    return added.unionByName(removed).select(*file_key, "spotify_id", "change")


def saved_track_history(saved: DataFrame) -> DataFrame:
    """From when until when each id was in each listener's library.

    One row per listener, id and unbroken run of the listener's files (ordered by time, then name) that
    hold the id: ``saved_from`` and ``first_file`` are those of the run's first file, ``removed_at`` is the
    time of the file after it, NULL while the id is still saved, and ``n_files`` counts the run's files.

    Only files are ordered per listener. Runs are found per listener and id, so a large library is spread
    over tasks by its ids. Rows without a listener count as those of one more listener.
    """
    file_key = ["listener_id", "source_file", "file_modified"]
    in_order = Window.partitionBy("listener_id").orderBy("file_modified", "source_file")
    files = saved.select(*file_key).distinct()
    files = files.select(
        *[F.col(c).alias(f"_{c}") for c in file_key],
        F.row_number().over(in_order).alias("n"),
        F.lead("file_modified").over(in_order).alias("next_modified"),
    )
    ids = saved.where(F.col("spotify_id").isNotNull() & (F.col("spotify_id") != "")).select(*file_key, "spotify_id").distinct()
    held = ids.join(files, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in file_key]))
    # Within a run, file numbers and row numbers rise together.
    run = F.col("n") - F.row_number().over(Window.partitionBy("listener_id", "spotify_id").orderBy("n"))
    runs = held.withColumn("run", run).groupBy("listener_id", "spotify_id", "run").agg(
        F.min(F.struct("n", "file_modified", "source_file")).alias("first"),
        F.max(F.struct("n", "next_modified")).alias("last"),
        F.count("*").alias("n_files"),
    )
    return runs.select(
        "listener_id",
        "spotify_id",
        F.col("first.file_modified").alias("saved_from"),
        F.col("first.source_file").alias("first_file"),
        F.col("last.next_modified").alias("removed_at"),
        "n_files",
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Stack tables matching columns by name, not position; nothing is deduplicated."""
    return reduce(lambda a, b: a.unionByName(b), dfs)
