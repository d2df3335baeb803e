"""Audio features from the API and listeners' liked-track feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.functions import complete, feature_vector
from cadence.operators.library import latest_library, liked_tracks
from cadence.schemas import AUDIO_FEATURE, FEATURES
from cadence.sources.pages import flatten_audio_feature_pages

_FIELDS = [f.name for f in AUDIO_FEATURE.fields]


def latest_audio_features(pages: DataFrame) -> DataFrame:
    """The most recently fetched record per track id.

    Ties on ``fetched_at`` go to the record whose fields, in API order and with NULL lowest,
    are greatest. A max-aggregation over one struct, combined map-side, picks the record.
    """
    records = flatten_audio_feature_pages(pages).where(F.col("id").isNotNull())
    best = F.max(F.struct("fetched_at", F.struct(*_FIELDS).alias("f"))).alias("best")
    return records.groupBy("id").agg(best).select(*[F.col("best.f")[c].alias(c) for c in _FIELDS])


def features_for_ids(latest: DataFrame, ids: DataFrame) -> DataFrame:
    """Latest records of the ids listed in ``ids.spotify_id`` (distinct ids, exact match)."""
    wanted = ids.select(F.col("spotify_id").alias("id")).distinct()
    return latest.join(wanted, "id", "left_semi").select(*_FIELDS)


def complete_catalogue(tracks: DataFrame, saved: DataFrame, latest: DataFrame) -> DataFrame:
    """The catalogue with its gaps filled from API records, and saved tracks it lacks added.

    ``latest`` has one API record per id. A missing or NaN key, mode or feature of a catalogue row takes the
    record's value; existing values stay, and so do repeated rows. Ids that were saved and have a record but no
    catalogue row get one, titled as in the latest file that holds them. ``source`` tells the two kinds apart.
    Empty ids match nothing.
    """
    measured = ["key", "mode", *FEATURES]
    latest = latest.where("id != ''").select(F.col("id").alias("api_id"), F.struct(*measured).alias("api"))

    def filled(name: str) -> Column:
        number = F.col(name)
        return F.coalesce(F.when(~F.isnan(number), number), F.when(~F.isnan(F.col("api")[name]), F.col("api")[name]), number)

    known = tracks.join(latest, F.col("id") == F.col("api_id"), "left")
    known = known.select(*[filled(c).cast(tracks.schema[c].dataType).alias(c) if c in measured else c for c in tracks.columns], F.lit("catalogue").alias("source"))

    # Tracks in very many libraries shrink to one row per file before their files are compared.
    wanted = latest.join(tracks.select(F.col("id").alias("api_id")), "api_id", "left_anti")
    held = saved.join(wanted, F.col("spotify_id") == F.col("api_id"), "left_semi")
    title = F.struct(F.col("title").isNull(), "title", F.col("artist").isNull(), "artist")
    held = held.groupBy("spotify_id", "file_modified", "source_file").agg(F.min(title).alias("saved"))
    held = held.groupBy("spotify_id").agg(F.max(F.struct("file_modified", "source_file", "saved")).alias("last"))
    added = held.join(wanted, F.col("spotify_id") == F.col("api_id"))
    found = {"id": F.col("spotify_id"), "name": F.col("last.saved.title"), "artists": F.col("last.saved.artist")}
    found |= {c: F.col("api")[c] for c in measured}
    added = added.select(*[found.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in tracks.schema], F.lit("api").alias("source"))
    return known.unionByName(added)


def library_with_api_features(saved: DataFrame, latest: DataFrame) -> DataFrame:
    """Each listener's latest library rows joined to the latest API record of their id."""
    lib = latest_library(saved).where(F.col("spotify_id").isNotNull())
    joined = lib.join(latest, lib["spotify_id"] == latest["id"], "inner")
    return joined.select("listener_id", "title", "artist", "album", *[latest[c] for c in _FIELDS])


def liked_latest(saved: DataFrame, tracks: DataFrame) -> DataFrame:
    """Liked tracks: catalogue rows attached to each listener's latest snapshot."""
    return liked_tracks(latest_library(saved), tracks)


def liked_vectors(liked: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """``listener_id``, ``id`` and the unscaled feature vector of each complete liked row."""
    return liked.where(complete(features)).select("listener_id", "id", feature_vector(features).alias("features"))


def taste_profile(vectors: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per listener: number of liked vectors and the mean of each feature (partial aggregation)."""
    aggs = [F.count(F.lit(1)).alias("n_vectors")]
    aggs += [F.avg(F.col("features")[i]).alias(f"avg_{f}") for i, f in enumerate(features)]
    return vectors.groupBy("listener_id").agg(*aggs)
