"""Streaming jobs for the transaction topic.

Both jobs take any stream of topic records (``key``, ``value``, ``partition``, ``offset``,
``timestamp``...): :func:`cadence.sources.streams.stream_kafka` in production, or a folder of
landed records. Each job has its own output folder and its own checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cadence.operators.transactions import decode_payload, decode_transactions, passing, quarantined
from cadence.streaming.runner import start_parquet_sink


def ingest_transactions(
    records: DataFrame, out: str, checkpoint: str, partitioned: bool = True, available_now: bool = True
) -> StreamingQuery:
    """Decode records, add event year and 30-year period, append to Parquet with one folder
    per period. Every record is kept, redeliveries included."""
    decoded = decode_transactions(records)
    by = ("periode_30_ans",) if partitioned else ()
    return start_parquet_sink(decoded, out, checkpoint, partition_by=by, available_now=available_now)


def land_decoded_transactions(records: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode records keeping the timestamp as its JSON text; append to one unpartitioned folder."""
    return start_parquet_sink(decode_payload(records), out, checkpoint, available_now=available_now)


def quarantine_stream(
    records: DataFrame, quarantine: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append records failing validation, with their reason, to a quarantine folder."""
    return start_parquet_sink(quarantined(records), quarantine, checkpoint, available_now=available_now)


def valid_records(records: DataFrame) -> DataFrame:
    """Records that pass validation, to be decoded downstream."""
    return passing(records)
