"""Inputs that look almost right: decoding, patterns, damaged files and missing settings. All are made up."""

from __future__ import annotations

import datetime as dt
import gzip
from types import SimpleNamespace

import pytest
from pyspark.sql import types as T
from cadence.functions.json import decode_object, is_single_object
from cadence.plans.api import changed_snapshots
from cadence.session import shared_dir

PAYLOAD = T.StructType([T.StructField("id", T.StringType()), T.StructField("amount", T.DoubleType())])


def test_only_one_strict_json_object_decodes(spark):
    cases = {
        '{"id":"a","amount":1.5}': (True, "a", 1.5),
        ' {"id":"a"} ': (True, "a", None),
        '{"id":"a"}] junk': (False, None, None),
        '{"id":"a"} {"id":"b"}': (False, None, None),
        "{'id':'a'}": (False, None, None),
        '{"id":"a","amount":"NaN"}': (True, "a", None),
        '{"id":"a","amount":"Infinity"}': (True, "a", None),
        '{"id":"a","id":"b","amount":2}': (True, "b", 2.0),
        '{"id":"a","amount"': (False, None, None),
        '{"\\u0069d":5,"amount":1}': (True, None, 1.0),
        '{"\\u0069d":"a"}': (True, "a", None),
        '{"id":"b","id":5}': (True, None, None),
        '{"id":{"x":1,"x":2},"amount":3}': (True, None, 3.0),
        '{"id":"a","amount":1e400}': (True, "a", None),
        "{}": (True, None, None),
    }
    rows = spark.createDataFrame([(t,) for t in cases], "text string")
    found = rows.select("text", is_single_object("text").alias("single"), decode_object("text", PAYLOAD).alias("d")).select("text", "single", "d.*")
    assert {r.text: (r.single, r.id, r.amount) for r in found.collect()} == cases


def test_a_library_emptied_for_a_day_is_written_again(spark):
    days = [dt.datetime(2024, 5, d, 12) for d in (1, 2, 3, 4)]
    pages = spark.createDataFrame([("l", d) for d in days], "listener_id string, fetched_at timestamp")
    items = spark.createDataFrame([("l", days[k], "t", "a", "b", "x") for k in (0, 2, 3)], "listener_id string, fetched_at timestamp, title string, artist string, album string, spotify_id string")
    assert sorted(r.run_date for r in changed_snapshots(items, pages).collect()) == ["2024-05-01", "2024-05-03"]


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)
