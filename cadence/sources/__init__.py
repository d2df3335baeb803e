"""Readers: Parquet and CSV files, catalog tables, JDBC, landed API pages and streams."""

from cadence.sources.files import (
    CSV_OPTIONS,
    read_catalog_table,
    read_csv,
    read_csv_multiline,
    read_parquet,
    read_stream_output,
    read_table,
)
from cadence.sources.pages import flatten_audio_feature_pages, flatten_saved_track_pages

__all__ = [
    "CSV_OPTIONS",
    "flatten_audio_feature_pages",
    "flatten_saved_track_pages",
    "read_catalog_table",
    "read_csv",
    "read_csv_multiline",
    "read_parquet",
    "read_stream_output",
    "read_table",
]
