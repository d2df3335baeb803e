"""Transaction jobs: decoding, deduplication, period counts, quarantine and period reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadence.operators import transactions as tx
from cadence.operators.baskets import bought_together, purchases
from cadence.operators.kmeans import materialize
from cadence.plans import tables
from cadence.schemas import TRANSACTION
from cadence.session import run_dir
from cadence.sinks.files import write_parquet
from cadence.sources.files import read_parquet

DEFAULT_PERIOD = "2010-2040"

# Decoded transactions as stored: payload fields with a parsed timestamp, event year, period.
DECODED = T.StructType(
    [T.StructField(f.name, T.TimestampType()) if f.name == "timestamp" else f for f in TRANSACTION.fields]
    + [T.StructField("annee", T.IntegerType()), T.StructField("periode_30_ans", T.StringType())]
)

QUARANTINE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


def dedupe_redelivered_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded record per transaction id, redeliveries removed."""
    return tx.dedupe_transactions(tables.transaction_log(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every product the ten others that most of its buyers bought too."""
    fields = ["user_id", "product_id", "transaction_type", "status"]
    return bought_together(purchases(tx.dedupe_transactions(tables.transaction_log(spark, tables_dir), fields)))


def transactions_per_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded records per 30-year period and event year."""
    return tx.transactions_per_period(tx.decode_transactions(tables.transaction_log(spark, tables_dir)))


def quarantine_undecodable_transactions(
    spark: SparkSession, tables_dir: str, out: str | None = None, decoded: str | None = None
) -> DataFrame:
    """Write records that fail decoding or validation, with the reason, to the quarantine table
    ``out``, and all others decoded to ``decoded``; returns the stored quarantine table.

    Records are decoded and checked once; both tables are written from the stored outcome, which
    holds raw values of failing records only."""
    base = run_dir(spark, "bronze")
    out = out or f"{base}/transactions_quarantine"
    rows = tx.checked(tables.transaction_log(spark, tables_dir))
    raw = {c: F.when(F.col("reason").isNotNull(), F.col(c)) for c in ("key", "value")}
    rows = materialize(rows.withColumns(raw), "checked-transactions")
    write_parquet(tx.failures(rows), out)
    write_parquet(tx.valid_transactions(rows), decoded or f"{base}/transactions")
    return read_parquet(spark, out, QUARANTINE)


def read_decoded(spark: SparkSession, path: str) -> DataFrame:
    """Decoded transactions stored by the streaming ingest, partitioned by period."""
    return spark.read.schema(DECODED).parquet(path)


def transactions_of_period(spark: SparkSession, bronze: str, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Decoded transactions of one period; the partition filter reads only that folder."""
    return read_decoded(spark, bronze).where(F.col("periode_30_ans") == F.lit(period))
