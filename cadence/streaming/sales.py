"""Daily sales totals that stay right while transactions stream in.

A transaction counts once, by the copy that was appended first. A stream stores what every record adds to the
totals. After each batch, its records are compared with the earlier copies of the same transactions. Where
one of them was appended first, however late it came, the totals are corrected: minus the values counted so
far, plus the new ones. They are never computed from the whole history again.

All of it runs inside the JVM, and no state is held in memory, so memory does not grow with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.functions import parse_event_time
from cadence.operators.rows import keep_where
from cadence.operators.transactions import decode_payload
from cadence.session import run_dir
from cadence.sources.files import read_parquet, read_stream_output
from cadence.streaming.runner import run_to_completion, start_parquet_sink

GROUP = ["event_date", "currency", "transaction_type", "status"]
_PLACE = ["appended", "partition", "offset"]
_NUMBERS = ["amount", "amounts", "tax", "taxes"]
_VALUES = "event_date date, currency string, transaction_type string, status string, amount double, amounts long, tax double, taxes long"
_COPIES = f"transaction_id string, appended long, partition int, offset long, {_VALUES}, batch long"
_TOTALS = f"{_VALUES}, n long"


def counted_values(records: DataFrame) -> DataFrame:
    """What each topic record with a transaction id adds to the totals, with its place in the topic."""
    source = records.select(F.unix_micros("timestamp").alias("appended"), "partition", "offset", "value")
    if source.isStreaming:  # a batch may arrive in fewer files than there are cores
        source = source.repartition(source.sparkSession.sparkContext.defaultParallelism)
    fields = ["transaction_id", "timestamp", "amount", "currency", "transaction_type", "status", "tax_amount"]
    rows = decode_payload(source, tuple(_PLACE), fields)
    rows = keep_where(rows.withColumn("_has_id", F.col("transaction_id").isNotNull()), "_has_id")
    amounts = [
        x
        for column, value, count in (("amount", "amount", "amounts"), ("tax_amount", "tax", "taxes"))
        for x in (F.coalesce(column, F.lit(0.0)).alias(value), F.col(column).isNotNull().cast("long").alias(count))
    ]
    day = F.to_date(parse_event_time("timestamp")).alias("event_date")
    return rows.select("transaction_id", *_PLACE, day, F.upper("currency").alias("currency"), "transaction_type", "status", *amounts)


def corrections(copies: DataFrame, done: int | None) -> DataFrame:
    """What the copies of batches after ``done`` change in the totals of those up to it; ``n`` is 1 for values
    to add and -1 for values to take away."""
    copy = F.struct(*_PLACE, F.struct(*GROUP, *_NUMBERS).alias("values"))
    known = F.lit(False) if done is None else F.col("batch") <= done
    if done is not None:
        arrived = copies.where(~known).select("transaction_id").distinct()
        copies = copies.join(arrived, "transaction_id", "left_semi")
    first = copies.groupBy("transaction_id").agg(F.min(copy).alias("now"), F.min(F.when(known, copy)).alias("before"))
    first = first.where(~F.col("now.values").eqNullSafe(F.col("before.values")))
    sides = F.array(F.struct(F.lit(1).alias("n"), F.col("now.values").alias("v")), F.struct(F.lit(-1).alias("n"), F.col("before.values").alias("v")))
    changes = first.select(F.explode(sides).alias("c")).where("c.v is not null")
    numbers = [(F.col("c.v")[x] * F.col("c.n")).alias(x) for x in _NUMBERS]
    return changes.select(*[F.col("c.v")[x].alias(x) for x in GROUP], *numbers, F.col("c.n").cast("long").alias("n"))


class DailySales:
    """A stored table of daily totals and what keeps it current, in one folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or run_dir(spark, "daily_sales")

    def _states(self) -> DataFrame:
        """One row for each complete version of the totals: the last batch that it includes."""
        path = f"{self.folder}/versions"
        self.spark.createDataFrame([], "batch long").write.mode("ignore").parquet(path)
        return read_parquet(self.spark, path)

    def _version(self, batch: int | None) -> DataFrame:
        if batch is None:
            return self.spark.createDataFrame([], _TOTALS)
        return read_parquet(self.spark, f"{self.folder}/totals/upto_{batch}")

    def refresh(self) -> None:
        """Bring the totals up to date with the batches finished since the last refresh.

        The new version is complete before it is named; a refresh that breaks off is simply repeated."""
        done = self._states().agg(F.max("batch")).first()[0]
        copies = read_stream_output(self.spark, f"{self.folder}/copies", _COPIES)
        newest = copies.agg(F.max("batch")).first()[0]
        if newest is None or newest == done:
            return
        changes = corrections(copies.where(F.col("batch") <= newest), done)
        totals = self._version(done).unionByName(changes).groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in [*_NUMBERS, "n"]])
        totals.where("n > 0").write.mode("overwrite").parquet(f"{self.folder}/totals/upto_{newest}")
        self.spark.createDataFrame([(newest,)], "batch long").coalesce(1).write.mode("append").parquet(f"{self.folder}/versions")

    def follow(self, records: DataFrame, available_now: bool = True, pause_s: float = 1.0) -> None:
        """Count a stream of topic records, refreshing the totals after each batch. Ends with the input
        if ``available_now``; otherwise runs on. A restart with the same folder goes on where the last run ended."""
        # A batch that is repeated after a failure has the time of its first attempt.
        copies = counted_values(records).withColumn("batch", F.unix_millis(F.current_timestamp()))
        query = start_parquet_sink(copies, f"{self.folder}/copies", f"{self.folder}/checkpoint", partition_by=["batch"], available_now=available_now)
        seen = None
        while not query.awaitTermination(pause_s):
            finished = (query.lastProgress or {}).get("batchId")
            if finished != seen:
                self.refresh()
                seen = finished
        run_to_completion(query)
        self.refresh()

    def totals(self) -> DataFrame:
        """The current totals: per event date (UTC), currency, type and status the number of transactions and
        the sums of amount and tax, null where no transaction has one. Null is a value of its own."""
        rows = self._version(self._states().agg(F.max("batch")).first()[0])
        return rows.select(
            *GROUP,
            F.col("n").alias("n_transactions"),
            F.when(F.col("amounts") > 0, F.col("amount")).alias("total_amount"),
            F.when(F.col("taxes") > 0, F.col("tax")).alias("total_tax"),
        )
