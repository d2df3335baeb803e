"""Decoding, validation and deduplication of topic records, on made-up records."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from cadence.functions.json import bad_field_type
from cadence.operators.transactions import (
    decode_payload,
    decode_transactions,
    dedupe_transactions,
    passing,
    quarantined,
    transactions_per_period,
)
from cadence.schemas import TOPIC_RECORD, TRANSACTION

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def good(**changes):
    """A well-formed transaction payload (invented values), with some fields changed."""
    payload = {
        "transaction_id": "tx-1",
        "timestamp": "2024-02-17T05:28:02.333Z",
        "user_id": "usr_1",
        "user_name": "Someone",
        "product_id": "p-1",
        "amount": 12.5,
        "currency": "EUR",
        "transaction_type": "purchase",
        "status": "completed",
        "location": {"city": "Lyon", "country": "FR"},
        "payment_method": "card",
        "product_category": "music",
        "quantity": 2,
        "shipping_address": None,
        "device_info": {"os": "linux", "browser": None, "ip_address": "10.0.0.1"},
        "customer_rating": 4,
        "discount_code": None,
        "tax_amount": 2.5,
    }
    payload.update(changes)
    return json.dumps({k: v for k, v in payload.items() if v is not ...}).encode()


def records(spark, values):
    rows = [(None, v, "transaction_log", 0, i, T0 + dt.timedelta(seconds=i), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD)


CASES = [
    (good(), None),
    (None, "null_value"),
    (b"ping", "malformed_json"),
    (b"", "malformed_json"),
    (good()[:40], "malformed_json"),
    (good() + b" " + good(), "malformed_json"),
    (b"[" + good() + b"]", "malformed_json"),
    (b"\xff\xfe{}", "malformed_json"),
    (good(amount="12,50"), "bad_field_type"),
    (good(quantity="2"), "bad_field_type"),
    (good(quantity=2.5), "bad_field_type"),
    (good(customer_rating="five"), "bad_field_type"),
    (good(user_id=123), "bad_field_type"),
    (good(location="Paris"), "bad_field_type"),
    (good(location={"city": 5, "country": "FR"}), "bad_field_type"),
    (good(timestamp=1704067200000), "bad_field_type"),
    (good(timestamp="not-a-date"), "bad_timestamp"),
    (good(timestamp="1704067200000"), "bad_timestamp"),
    (good(timestamp=...), None),
    (good(timestamp=None), None),
    (good(extra_field={"x": 1}, schema_version=3), None),
    (good(user_name="Zoë \"quoted\" : 5"), None),
    (good(amount=-3), None),
    (good(user_name={"a": "b"}), "bad_field_type"),
    (good(location=[1]), "bad_field_type"),
    (good(quantity=3000000000), "bad_field_type"),
    (good(amount=...)[:-1] + b', "amount": 1e400}', "bad_field_type"),
    # Escaped and repeated keys.
    (good(user_id=...)[:-1] + b', "user\\u005fid": 5}', "bad_field_type"),
    (good(user_id=...)[:-1] + b', "user\\u005fid": "u"}', None),
    (good()[:-1] + b', "user_id": 5}', "bad_field_type"),
    (good(user_id=5)[:-1] + b', "user_id": "u"}', None),
    (good()[:-1] + b', "other": {"a": 1, "a": 2}}', None),
]


def test_quarantine_reasons(spark):
    df = records(spark, [v for v, _ in CASES])
    got = {r["offset"]: r["reason"] for r in quarantined(df).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert got.get(i) == reason, (i, CASES[i])
    assert passing(df).count() == sum(1 for _, r in CASES if r is None)


def test_decode_nulls_one_field_at_a_time(spark):
    df = records(
        spark,
        [good(amount="12,50", user_id=123, location={"city": 5, "country": "FR"}), b"ping", None, good() + b" x"],
    )
    rows = decode_payload(df).collect()
    first = rows[0]
    assert first["amount"] is None
    assert first["user_id"] is None
    assert first["location"]["city"] is None and first["location"]["country"] == "FR"
    assert first["transaction_id"] == "tx-1" and first["quantity"] == 2
    for r in rows[1:]:
        assert all(v is None for v in r)


def test_decode_adds_year_and_period(spark):
    df = records(
        spark,
        [
            good(timestamp="2024-01-01T01:30:00+02:00"),
            good(timestamp="1919-12-31"),
            good(timestamp="1920-01-01"),
            good(timestamp="junk"),
            b"ping",
        ],
    )
    got = [(r["annee"], r["periode_30_ans"]) for r in decode_transactions(df).orderBy("offset").collect()]
    assert got == [(2023, "2010-2040"), (1919, "inconnue"), (1920, "1920-1950"), (None, "inconnue"), (None, "inconnue")]
    counts = {(r[0], r[1]): r[2] for r in transactions_per_period(decode_transactions(df)).collect()}
    assert counts[("inconnue", None)] == 2


def test_dedupe_keeps_earliest_append(spark):
    rows = [
        (None, good(amount=1.0), "t", 1, 5, T0 + dt.timedelta(seconds=5), 0),
        (None, good(amount=2.0), "t", 0, 9, T0 + dt.timedelta(seconds=1), 0),
        (None, good(amount=3.0), "t", 0, 3, T0 + dt.timedelta(seconds=1), 0),
        (None, good(transaction_id=None), "t", 0, 4, T0, 0),
        (None, b"ping", "t", 0, 6, T0, 0),
    ]
    out = dedupe_transactions(spark.createDataFrame(rows, TOPIC_RECORD)).collect()
    assert len(out) == 1
    assert out[0]["amount"] == 3.0
    assert out[0]["annee"] == 2024


def test_decode_plan_has_no_python(spark):
    plan = decode_transactions(records(spark, [good()])).select(F.col("amount"))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan


def test_quarantine_hands_on_every_other_record(spark, tables_root, tmp_path):
    from cadence.plans import tables, transactions

    folder = f"{tables_root}/sf0.001"
    failed = transactions.quarantine_undecodable_transactions(spark, folder, f"{tmp_path}/failed", f"{tmp_path}/decoded")
    decoded = transactions.read_decoded(spark, f"{tmp_path}/decoded")
    assert 0 < failed.count() and failed.count() + decoded.count() == tables.transaction_log(spark, folder).count()


def test_dedupe_carries_only_the_fields_asked_for(spark):
    rows = [
        (None, good(amount=1.0, status="failed"), "t", 1, 5, T0 + dt.timedelta(seconds=5), 0),
        (None, good(amount=2.0), "t", 0, 9, T0, 0),
        (None, good(transaction_id=None), "t", 0, 4, T0, 0),
    ]
    out = dedupe_transactions(spark.createDataFrame(rows, TOPIC_RECORD), ["user_id", "status"])
    assert [r.asDict() for r in out.collect()] == [{"transaction_id": "tx-1", "user_id": "usr_1", "status": "completed"}]
    assert "shipping_address" not in out._jdf.queryExecution().executedPlan().toString()


def test_type_check_parses_a_text_twice_whatever_the_number_of_fields(spark):
    check = bad_field_type(F.col("text"), F.col("payload"), TRANSACTION)
    assert str(check).count("from_json") == 2
