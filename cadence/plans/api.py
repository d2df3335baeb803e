"""Jobs over landed API pages: flattening, latest audio features, exports and snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cadence.functions import utc_date
from cadence.operators import features as feat
from cadence.operators import library as lib
from cadence.operators.kmeans import materialize
from cadence.plans import tables
from cadence.schemas import SAVED_TRACK_CSV_HEADER
from cadence.session import run_dir
from cadence.sinks.files import export_dated_csv, write_csv, write_parquet
from cadence.sources import pages
from cadence.sources.files import read_parquet


def flatten_saved_track_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per saved item of the landed saved-track pages."""
    return pages.flatten_saved_track_pages(tables.saved_track_pages(spark, tables_dir))


def flatten_audio_feature_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per audio-feature record of the landed audio-feature pages."""
    return pages.flatten_audio_feature_pages(tables.audio_feature_pages(spark, tables_dir))


def latest_audio_features_per_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recently fetched audio-feature record of each track id."""
    return feat.latest_audio_features(tables.audio_feature_pages(spark, tables_dir))


def liked_tracks_api_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's current library with the latest API audio features of its tracks."""
    latest = feat.latest_audio_features(tables.audio_feature_pages(spark, tables_dir))
    return feat.library_with_api_features(tables.saved_tracks(spark, tables_dir), latest)


def export_audio_features(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Latest API audio features of every saved id, exported as one CSV folder."""
    out = out or f"{run_dir(spark, 'api')}/audio_features_csv"
    latest = feat.latest_audio_features(tables.audio_feature_pages(spark, tables_dir))
    result = materialize(feat.features_for_ids(latest, lib.ids_for_lookup(tables.saved_tracks(spark, tables_dir))), "api_features")
    write_csv(result, out)
    return result


def complete_catalogue(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The catalogue completed from the audio-features API, stored as the table ``out`` (replaced on a rerun)."""
    out = out or f"{run_dir(spark, 'silver')}/complete_catalogue"
    latest = feat.latest_audio_features(tables.audio_feature_pages(spark, tables_dir))
    completed = feat.complete_catalogue(tables.tracks(spark, tables_dir), tables.saved_tracks(spark, tables_dir), latest)
    write_parquet(completed, out)
    return read_parquet(spark, out, completed.schema)


def changed_snapshots(flat: DataFrame, fetched: DataFrame | None = None) -> DataFrame:
    """Daily per-listener snapshots whose id set differs from the listener's previous day.

    A snapshot is every item of one listener's pages fetched on one UTC date. Id sets treat
    NULL as one value. Set sizes and the size of the intersection with the previous snapshot
    are counted with aggregations and one join on (listener, day, id); a snapshot is
    unchanged when all three sizes are equal. ``fetched`` holds the listener and time of every page,
    so that a day on which a library was empty counts; without it only days with items do.
    """
    run_date = F.date_format(utc_date("fetched_at"), "yyyy-MM-dd").alias("run_date")
    rows = flat.withColumn("run_date", run_date).select(
        "listener_id", "run_date", "title", "artist", "album", "spotify_id"
    )
    id_key = F.coalesce(F.concat(F.lit("i:"), F.col("spotify_id")), F.lit("null"))
    ids = rows.select("listener_id", "run_date", id_key.alias("k")).distinct()
    fetched = flat if fetched is None else fetched
    empty = fetched.select("listener_id", run_date, F.lit(None).cast("string").alias("k")).distinct()
    days = ids.union(empty).groupBy("listener_id", "run_date").agg(F.count("k").alias("n"))
    w = Window.partitionBy("listener_id").orderBy("run_date")
    days = days.withColumn("prev_date", F.lag("run_date").over(w)).withColumn("prev_n", F.lag("n").over(w))
    prev_ids = ids.select("listener_id", F.col("run_date").alias("prev_date"), "k")
    common = (
        days.select("listener_id", "run_date", "prev_date")
        .join(prev_ids, ["listener_id", "prev_date"])
        .join(ids, ["listener_id", "run_date", "k"], "left_semi")
        .groupBy("listener_id", "run_date")
        .agg(F.count(F.lit(1)).alias("common"))
    )
    status = days.join(common, ["listener_id", "run_date"], "left").select(
        "listener_id",
        "run_date",
        (
            F.col("prev_date").isNull()
            | (F.col("n") != F.col("prev_n"))
            | (F.coalesce(F.col("common"), F.lit(0)) != F.col("n"))
        ).alias("changed"),
    )
    written = status.where("changed").select("listener_id", "run_date")
    return rows.join(written, ["listener_id", "run_date"], "left_semi")


def export_saved_track_snapshots(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write one CSV per listener and day for snapshots whose id set changed; returns their rows."""
    out = out or f"{run_dir(spark, 'api')}/saved_tracks"
    landed = tables.saved_track_pages(spark, tables_dir)
    result = materialize(changed_snapshots(pages.flatten_saved_track_pages(landed), landed), "snapshots")
    export_dated_csv(
        result.select("title", "artist", "album", "spotify_id", "listener_id", "run_date"),
        out,
        ["listener_id", "run_date"],
        header=SAVED_TRACK_CSV_HEADER,
    )
    return result
