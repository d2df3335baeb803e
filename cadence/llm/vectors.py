"""Vectors in bounded packs: what the two embedding operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` of the rows whose vector can be compared.

    Left out are null, empty and zero vectors, those that hold a null or non-finite component, and
    those whose length is not the table's most frequent one (the shorter, if two are).
    """
    rows = df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    rows = rows.where(F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)))
    usual = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (usual["n"] if usual else 0))


def packs(df: DataFrame, by: list[str], size: int) -> DataFrame:
    """Rows of ``df`` gathered by the columns ``by`` into arrays ``rows`` of about ``size`` rows.

    A key with more rows gets several packs, told apart by ``pack``; which rows meet in one is
    decided by a hash of their content.
    """
    counts = df.groupBy(*by).agg(F.ceil(F.count("*") / size).alias("packs"))
    own = [c for c in df.columns if c not in by]
    numbered = df.join(counts, by).withColumn("pack", F.expr(f"cast(pmod(xxhash64({', '.join(own)}), packs) as int)"))
    return numbered.groupBy(*by, "pack").agg(F.collect_list(F.struct(*own)).alias("rows"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists of numbers as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
