"""Physical plans and properties of jobs whose output has no single exact answer."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pytest

from cadence.plans import catalogue, library


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def small(tables_root):
    return os.path.join(tables_root, "sf0.01")


def test_scan_reads_only_needed_columns(spark, small):
    plan = plan_of(library.saved_track_ids_for_lookup(spark, small))
    assert "ReadSchema: struct<spotify_id:string>" in plan
    assert "PushedFilters: [IsNotNull(spotify_id), Not(EqualTo(spotify_id,))]" in plan


def test_quartiles_within_rank_tolerance(spark, tables_root):
    tables_dir = os.path.join(tables_root, "sf0.01")
    got = {r.feature: r for r in catalogue.catalogue_feature_percentiles(spark, tables_dir).collect()}
    clean = catalogue.silver_catalogue(spark, tables_dir).toPandas()
    n = len(clean)
    for feature, row in got.items():
        values = sorted(clean[feature].astype(float))
        for q, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            rank = math.ceil(q * n)
            lo, hi = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
            assert values[lo - 1] <= value <= values[hi - 1], (feature, q)
