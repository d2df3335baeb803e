"""Flatten landed API pages into rows.

Pages are stored one per row with their items in an array; flattening is an ``inline`` /
``explode`` inside each task, so it needs no shuffle however many pages there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.schemas import AUDIO_FEATURE


def flatten_saved_track_pages(pages: DataFrame) -> DataFrame:
    """One row per saved item whose track is present, across all pages.

    Repeats stay (a page landed twice gives its items twice). ``artist`` is the first credited
    artist (NULL when there is none); ``album`` is NULL when the album is absent.
    """
    items = pages.select("listener_id", "fetched_at", F.explode("items").alias("item"))
    track = F.col("item.track")
    return items.where(track.isNotNull()).select(
        "listener_id",
        "fetched_at",
        F.col("item.added_at").alias("added_at"),
        track["name"].alias("title"),
        F.get(track["artists"], 0)["name"].alias("artist"),
        track["album"]["name"].alias("album"),
        track["id"].alias("spotify_id"),
        track["duration_ms"].alias("duration_ms"),
    )


def flatten_audio_feature_pages(pages: DataFrame) -> DataFrame:
    """One row per non-NULL audio-feature record, with the ``fetched_at`` of its page."""
    records = pages.select("fetched_at", F.explode(F.array_compact("audio_features")).alias("f"))
    return records.select("fetched_at", *[F.col("f")[c.name].alias(c.name) for c in AUDIO_FEATURE.fields])
