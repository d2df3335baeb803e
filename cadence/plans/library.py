"""Jobs over listeners' saved-track snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence.operators import library as lib
from cadence.operators.charts import weekly_chart
from cadence.operators.features import liked_latest
from cadence.plans import tables
from cadence.plans.catalogue import silver_catalogue
from cadence.session import run_dir
from cadence.sinks.files import write_parquet
from cadence.sources.files import read_parquet


def dedupe_saved_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One saved track per normalised title and artist."""
    return lib.dedupe_saved_tracks(tables.saved_tracks(spark, tables_dir))


def latest_library_per_listener(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each listener's latest snapshot file."""
    latest = lib.latest_library(tables.saved_tracks(spark, tables_dir))
    return latest.select("listener_id", "source_file", "title", "artist", "album", "spotify_id")


def liked_tracks_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue features attached to each listener's latest snapshot."""
    return liked_latest(tables.saved_tracks(spark, tables_dir), tables.tracks(spark, tables_dir))


def saved_tracks_missing_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved ids the catalogue lacks, with row and listener counts."""
    return lib.missing_from_catalogue(tables.saved_tracks(spark, tables_dir), tables.tracks(spark, tables_dir))


def approx_distinct_listeners_per_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct listeners per saved id."""
    return lib.listeners_per_track(tables.saved_tracks(spark, tables_dir))


def never_saved_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean catalogue tracks no listener saved."""
    return lib.never_saved(silver_catalogue(spark, tables_dir), tables.saved_tracks(spark, tables_dir))


def saved_track_ids_for_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty saved ids, one per saved row, for an audio-feature lookup."""
    return lib.ids_for_lookup(tables.saved_tracks(spark, tables_dir))


def saved_track_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids added and removed between each listener's consecutive snapshot files."""
    return lib.snapshot_diff(tables.saved_tracks(spark, tables_dir))


def saved_track_history(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every stay of a track in a listener's library, stored as the table ``out`` (replaced on a rerun)."""
    out = out or f"{run_dir(spark, 'silver')}/saved_track_history"
    history = lib.saved_track_history(tables.saved_tracks(spark, tables_dir))
    write_parquet(history, out)
    return read_parquet(spark, out, history.schema)


def weekly_saved_tracks_chart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Week by week, the ten tracks that most listeners had in their library."""
    return weekly_chart(tables.saved_tracks(spark, tables_dir))


def union_snapshot_batches(earlier: DataFrame, newer: DataFrame) -> DataFrame:
    """Earlier and newer batches of saved-track rows combined by column name."""
    cols = ["title", "artist", "album", "spotify_id", "listener_id", "source_file", "file_modified"]
    return lib.union_by_name(earlier, newer).select(*cols)
