"""Daily sales totals: however the stream is cut, they equal a batch run. All transactions are made up."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from cadence.operators.transactions import dedupe_transactions
from cadence.schemas import TOPIC_RECORD
from cadence.streaming import sales

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def made_up_records(seed: int, n: int = 120) -> list[tuple]:
    rng = random.Random(seed)
    out = []
    for offset in range(n):
        value = {
            "transaction_id": rng.choice([None, *[f"t{k}" for k in range(40)]]),
            "timestamp": rng.choice([None, "2025-03-01T23:30:00-02:00", "2025-03-02", "junk", "1999-12-31T00:00:00Z"]),
            "currency": rng.choice(["eur", "EUR", "usd", None]),
            "transaction_type": rng.choice(["purchase", "refund"]),
            "amount": rng.choice([None, 12.5, -3, 7.25]),
            "tax_amount": rng.choice([None, 1.5]),
        }
        text = "not json" if rng.random() < 0.03 else json.dumps(value)
        # Copies differ and are not appended in the order in which they arrive.
        appended = START + dt.timedelta(seconds=rng.randrange(50))
        out.append((None, text.encode(), "transaction_log", offset % 3, offset, appended, 0))
    return out


def rows(frame) -> list[tuple]:
    return sorted((tuple(r) for r in frame.collect()), key=str)


def expected(spark, records: list[tuple]) -> list[tuple]:
    kept = dedupe_transactions(spark.createDataFrame(records, TOPIC_RECORD))
    keys = [F.to_date("timestamp").alias("event_date"), F.upper("currency").alias("currency"), "transaction_type", "status"]
    return rows(kept.groupBy(*keys).agg(F.count("*"), F.sum("amount"), F.sum("tax_amount")))


def test_only_transactions_whose_first_copy_changes_are_corrected(spark):
    values = dict(event_date=dt.date(2025, 3, 1), currency="EUR", transaction_type="purchase", status=None, amounts=1, tax=0.0, taxes=0)
    copies = [("a", 5, 1.0, 1), ("b", 5, 2.0, 1), ("c", 5, 3.0, 1), ("a", 4, 7.0, 2), ("b", 6, 8.0, 2), ("d", 9, 4.0, 2)]
    rows = spark.createDataFrame([values | dict(transaction_id=i, appended=at, partition=0, offset=at, amount=x, batch=b) for i, at, x, b in copies], sales._COPIES)
    found = sales.corrections(rows, 1)
    assert sorted((r.amount, r.n) for r in found.collect()) == [(-1.0, -1), (4.0, 1), (7.0, 1)]
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
