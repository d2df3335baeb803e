"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, Row

SQL_DIR = Path(__file__).resolve().parent.parent / "cadence" / "plans" / "sql"
TABLES = ["tracks", "saved_tracks", "saved_track_pages", "audio_feature_pages", "songs", "transaction_log"]


def normalise(value):
    """A hashable, comparable form: instants to naive UTC, sequences and structs to tuples,
    decimals to floats, NaN to a marker."""
    if value is None or isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        return "nan" if math.isnan(f) else f + 0.0
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Row):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalise(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, bytes | bytearray):
        return bytes(value)
    return value


def _exact_part(value):
    """The value with every float replaced by a placeholder (for bucketing)."""
    if isinstance(value, float):
        return "<f>"
    if isinstance(value, tuple):
        return tuple(_exact_part(v) for v in value)
    return value


def _floats(value) -> list[float]:
    if isinstance(value, float):
        return [value]
    if isinstance(value, tuple):
        return [f for v in value for f in _floats(v)]
    return []


def _close(a: list[float], b: list[float], rel: float) -> bool:
    return all(abs(x - y) <= rel * max(1.0, abs(x), abs(y)) for x, y in zip(a, b))


def same_rows(got: list[tuple], expected: list[tuple], rel: float = 1e-9) -> tuple[bool, list, list]:
    """Multiset equality, exact on non-float values and within ``rel`` on floats."""
    buckets: dict = {}
    for r in got:
        buckets.setdefault(_exact_part(r), [[], []])[0].append(_floats(r))
    for r in expected:
        buckets.setdefault(_exact_part(r), [[], []])[1].append(_floats(r))
    only_got, only_expected = [], []
    for key, (a, b) in buckets.items():
        a.sort()
        b.sort()
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            only_got += [(key, x) for x in a[:3]]
            only_expected += [(key, y) for y in b[:3]]
    return not only_got and not only_expected, only_got[:5], only_expected[:5]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def diff(spark_df: DataFrame, tables_dir: str, sql: str, rel: float = 1e-9) -> str | None:
    """None when both sides hold the same multiset of rows and the same column names."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = spark_df.collect()
    if [c.lower() for c in cols] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark={spark_df.columns} duckdb={cols}"
    ok, only_spark, only_duck = same_rows(
        [normalise(tuple(r)) for r in got], [normalise(tuple(r)) for r in expected], rel
    )
    if ok:
        return None
    return (
        f"rows differ: spark={len(got)} duckdb={len(expected)}\n"
        f"only in spark: {only_spark}\nonly in duckdb: {only_duck}"
    )


def sql_for(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
