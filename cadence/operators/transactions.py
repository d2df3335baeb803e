"""Decoding, validating and summarising records of the transaction topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.functions import parse_event_time, period_bucket, utc_year
from cadence.functions.json import bad_field_type, decode_object, utf8_text
from cadence.operators.rows import keep_where
from cadence.schemas import TRANSACTION
from cadence.session import spread

PAYLOAD_FIELDS = [f.name for f in TRANSACTION.fields]


def decode_payload(records: DataFrame, keep: tuple[str, ...] = (), fields: Sequence[str] = PAYLOAD_FIELDS) -> DataFrame:
    """The 18 payload fields of each record or those named by ``fields``, ``timestamp`` kept as its JSON text.

    A record whose value is NULL, not UTF-8, or not exactly one JSON object gives all fields
    NULL; a field whose JSON type doesn't fit is NULL alone; unknown fields are ignored.
    ``keep`` names record columns (such as ``partition``, ``offset``) to carry along.
    """
    schema = T.StructType([TRANSACTION[f] for f in fields])
    parsed = spread(records).select(*keep, decode_object(utf8_text("value"), schema).alias("_p"))
    return parsed.select(*keep, *[F.col("_p")[f].alias(f) for f in fields])


def with_event_period(decoded: DataFrame) -> DataFrame:
    """Parse ``timestamp`` text to an instant and add ``annee`` (its UTC year) and
    ``periode_30_ans``; unparseable times give NULL and ``inconnue``."""
    ts = parse_event_time("timestamp")
    return decoded.withColumn("timestamp", ts).withColumns(
        {"annee": utc_year("timestamp"), "periode_30_ans": period_bucket(utc_year("timestamp"))}
    )


def decode_transactions(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decoded transactions with parsed time, event year and 30-year period."""
    return with_event_period(decode_payload(records, keep))


def dedupe_transactions(records: DataFrame, fields: Sequence[str] | None = None) -> DataFrame:
    """One decoded record per ``transaction_id`` (NULL ids dropped): the earliest append time,
    then smallest partition, then offset. A min-aggregation over one struct, combined
    map-side, so redeliveries collapse before the shuffle.

    With ``fields``, only these payload fields are decoded and shuffled, ``timestamp`` as its text."""
    place = ("_append", "partition", "offset")
    records = records.select(F.col("timestamp").alias("_append"), "partition", "offset", "value")
    if fields is None:
        decoded = decode_transactions(records, keep=place)
    else:
        decoded = decode_payload(records, place, list(dict.fromkeys(["transaction_id", *fields])))
    decoded = keep_where(decoded.withColumn("_has_id", F.col("transaction_id").isNotNull()), "_has_id")
    fields = [c for c in decoded.columns if c not in ("_append", "partition", "offset")]
    best = F.min(F.struct("_append", "partition", "offset", F.struct(*fields).alias("r"))).alias("b")
    return decoded.groupBy("transaction_id").agg(best).select(*[F.col("b.r")[c].alias(c) for c in fields])


def transactions_per_period(decoded: DataFrame) -> DataFrame:
    """Records per (period, event year), redeliveries counted each time."""
    return decoded.groupBy("periode_30_ans", "annee").agg(F.count(F.lit(1)).alias("n_records"))


def checked(records: DataFrame) -> DataFrame:
    """Records with their ``payload`` and the first ``reason`` they fail decoding or validation, NULL
    when they pass.

    ``null_value``; ``malformed_json`` (not UTF-8 text holding exactly one JSON object);
    ``bad_field_type`` (a declared field present with the wrong JSON type); ``bad_timestamp``
    (a timestamp string that does not parse).
    """
    # Text and decoded payload first, as columns; the checks below only read them.
    staged = spread(records).withColumn("_text", utf8_text("value"))
    staged = staged.withColumn("payload", decode_object(F.col("_text"), TRANSACTION))
    reason = (
        F.when(F.col("value").isNull(), F.lit("null_value"))
        .when(F.col("payload").isNull(), F.lit("malformed_json"))
        .when(bad_field_type(F.col("_text"), F.col("payload"), TRANSACTION), F.lit("bad_field_type"))
        .when(
            F.col("payload.timestamp").isNotNull() & parse_event_time(F.col("payload.timestamp")).isNull(),
            F.lit("bad_timestamp"),
        )
    )
    return staged.withColumn("reason", reason).drop("_text")


def failures(rows: DataFrame) -> DataFrame:
    """Failing rows of :func:`checked`: partition, offset, append time, key and value as text, reason."""
    text = [F.col(c).cast("string").alias(c) for c in ("key", "value")]
    failing = keep_where(rows.withColumn("_failed", F.col("reason").isNotNull()), "_failed")
    return failing.select("partition", "offset", "timestamp", *text, "reason")


def valid_transactions(rows: DataFrame) -> DataFrame:
    """Payloads of the passing rows of :func:`checked`, with parsed time, event year and period."""
    return with_event_period(rows.where(F.col("reason").isNull()).select("payload.*"))


def quarantined(records: DataFrame) -> DataFrame:
    """Failing records only, in the columns of :func:`failures`."""
    return failures(checked(records))


def passing(records: DataFrame) -> DataFrame:
    """Records that pass validation, in their original columns, ready for decoding."""
    rows = checked(records)
    return keep_where(rows.withColumn("_passed", F.col("reason").isNull()), "_passed").select(records.columns)
