"""Checkpointed Structured Streaming jobs (append mode, Parquet file sinks)."""
from cadence.streaming.transactions import (
    ingest_transactions,
    land_decoded_transactions,
    quarantine_stream,
    valid_records,
)

__all__ = [
    "ingest_transactions",
    "quarantine_stream",
    "valid_records",
]
