"""Round trips of the file, catalog and JDBC readers and writers, in fresh folders."""

from __future__ import annotations

import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F
from cadence.plans import catalogue
from cadence.sources.files import read_csv_multiline

DERBY = "org.apache.derby.jdbc.EmbeddedDriver"


def fresh() -> str:
    return tempfile.mkdtemp(prefix="run-io-")


# Catalogue rows invented for the test, with awkward text.
AWKWARD = [
    ("id1", 'x ""y"", z', "['Ana', \"O'Neil\"]", 50, 1, 200000, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, -5.0, 1e-7, 120.0, "1999"),
    ("id2", "line\nbreak\ttab", "['Μαρία']", 1, 0, 1, 0.0, 1.0, 0.5, 0.25, 0.125, 0.0625, -60.0, 0.1 + 0.2, 0.0, "2001"),
    ("id3", "  padded  ", "[]", 0, 11, 300000, 1 / 3, 2 / 3, 0.0, 1.0, 0.0, 0.0, 0.0, 0.0, 200.0, "1920"),
    ("id4", "", "['かな, é']", 100, 5, 123456, 0.5, 0.5, 0.5, 0.5, 0.5, 0.5, -0.0, 0.5, 60.0, "2025"),
]


def test_partitioned_catalogue_prunes_other_periods(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.001")
    out = os.path.join(fresh(), "by_period")
    catalogue.ingest_catalogue_by_period(spark, tables_dir, out)
    folders = sorted(f for f in os.listdir(out) if f.startswith("periode_30_ans="))
    periods = catalogue.read_periods(spark, out).select("periode_30_ans").distinct().collect()
    assert folders == sorted(f"periode_30_ans={r[0]}" for r in periods)
    one = catalogue.catalogue_of_period(spark, tables_dir, "1980-2010", bronze=out)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(periode_30_ans" in plan and "1980-2010" in plan
    assert one.where(F.col("periode_30_ans") != "1980-2010").count() == 0


def test_csv_with_inferred_types(spark):
    path = os.path.join(fresh(), "inferred.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # Invented rows: a quoted comma, a doubled quote, an int and a double column.
        fh.write('id,name,popularity,energy\n"a1","x, ""y""",64,0.5\n"b2",plain,87,1e-3\n')
    df = read_csv_multiline(spark, path)
    assert dict(df.dtypes) == {"id": "string", "name": "string", "popularity": "int", "energy": "double"}
    assert sorted(tuple(r) for r in df.collect()) == [("a1", 'x, "y"', 64, 0.5), ("b2", "plain", 87, 0.001)]
