"""Small helpers shared by the corpus operators: reading tables, cutting lineage, components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadence.session import run_dir, shared_dir, table_path


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: later steps start from the files, so a
    lost executor costs no recomputation of what came before."""
    path = run_dir(df.sparkSession, name)
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_input(df: DataFrame, names: Sequence[str], column: str) -> tuple[DataFrame, int]:
    """Columns ``names`` of ``df`` for a task that reads ``column``, and where that one is. It is added at the end
    only if ``names`` lacks it, as texts sent to a task twice take twice the memory."""
    if column in names:
        return df.select(*names), list(names).index(column)
    return df.select(*names, F.col(column).alias("__input")), len(names)


def numbered(rows: DataFrame, group: str, order: Sequence[Column]) -> DataFrame:
    """``rows`` with their ``position`` (from 0) in their group and the group's ``members``.

    Rows are dealt to tasks by ranges of group and order, so a group of any size is sorted by many
    tasks; only the number of rows per group and range is summed up in order. ``rows`` should be
    stored, and ``order`` should leave no ties but between equal rows.
    """
    keys = [F.col(group), *order]
    rows = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    rows = stored(rows.withColumn("__at", F.monotonically_increasing_id()), "numbered-rows")
    rows = rows.withColumn("__range", F.shiftright("__at", 33))
    ranges = rows.groupBy(group, "__range").agg(F.min("__at").alias("__first"), F.count("*").alias("__rows"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        group,
        "__range",
        (F.coalesce(F.sum("__rows").over(earlier), F.lit(0)) - F.col("__first")).alias("__shift"),
        F.sum("__rows").over(whole).alias("members"),
    )
    return rows.join(ranges, [group, "__range"]).withColumn("position", F.col("__at") + F.col("__shift")).drop("__at", "__range", "__shift")


def connected_components(links: DataFrame) -> DataFrame:
    """Connected components of the undirected links ``(a, b)``: one row ``(node, component)`` per
    node that has a link to another node, ``component`` being the smallest node it reaches.

    Alternates the large-star and small-star steps: every round each node hands its neighbours
    to the smallest node it knows. Both steps are a minimum per node and a join, so a node with
    very many neighbours is never gathered in one task. Rounds grow with the logarithm of the
    longest path; each one is checkpointed in the shared folder.
    """
    shared_dir(links.sparkSession)
    pairs = (
        links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
        .where("hi != lo")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))).first()
        if state == before:
            return pairs.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
                pairs.select("lo", "lo").distinct()
            )
        before = state
        both = pairs.select(F.col("hi").alias("node"), F.col("lo").alias("other")).union(pairs.select("lo", "hi"))
        roots = both.groupBy("node").agg(F.min("other").alias("root"))
        roots = roots.select("node", F.least("root", "node").alias("root"))
        large = (
            both.where("other > node").join(roots, "node").select(F.col("other").alias("hi"), F.col("root").alias("lo"))
        ).distinct()
        least = large.groupBy("hi").agg(F.min("lo").alias("root"))
        pairs = (
            large.join(least, "hi")
            .select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
            .where("hi != lo")
            .union(least)
            .distinct()
            .checkpoint()
        )
