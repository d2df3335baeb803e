"""Typed access to the source tables of a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadence import schemas
from cadence.sources.files import read_table


def tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw catalogue, read with its declared 19-column schema."""
    return read_table(spark, tables_dir, "tracks", schemas.TRACKS)


def saved_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed saved-track snapshot rows."""
    return read_table(spark, tables_dir, "saved_tracks", schemas.SAVED_TRACKS)


def saved_track_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages of the saved-tracks API."""
    return read_table(spark, tables_dir, "saved_track_pages", schemas.SAVED_TRACK_PAGES)


def audio_feature_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed pages of the audio-features API."""
    return read_table(spark, tables_dir, "audio_feature_pages", schemas.AUDIO_FEATURE_PAGES)


def songs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed song store."""
    return read_table(spark, tables_dir, "songs", schemas.SONGS)


def transaction_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw records of the transaction topic."""
    return read_table(spark, tables_dir, "transaction_log", schemas.TOPIC_RECORD)
