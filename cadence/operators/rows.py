"""Row filters on computed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, flag: str) -> DataFrame:
    """Rows whose boolean column ``flag`` is true, without ``flag``.

    Spark pushes a filter below the projections that compute its column and substitutes the
    computation into the filter, so an expensive column (a parsed JSON payload) would be
    computed twice - or, when many checks read it, once per check. Filtering on the output of
    a one-element generator keeps the filter above the computation.
    """
    others = [c for c in df.columns if c != flag]
    gated = df.select(*others, F.explode(F.array(flag)).alias(flag))
    return gated.where(F.col(flag)).drop(flag)
