"""Mixing sources to target weights by Efraimidis-Spirakis sampling.

A source whose target is more than its size is taken whole as often as it fits. What then remains
of the target is filled by weighted sampling without replacement: each document draws the key
``-ln(u) / quality``, and documents are taken in order of their keys until the source's word budget
is used. ``u`` is a hash of the document, so runs agree.

The order is never built as a whole. Keys fall into many small ranges; the sums of words per range
show in which range a source's budget ends, and only that range is sorted. This gives one last
key per source, and every document is then judged by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.frames import stored

WORD = r"[^\x20\x09-\x0D]+"


def text_quality(text: Column) -> Column:
    """A weight from 0.1 to 1 that grows with the share of lower-case letters and spaces, which
    tables, code and character noise have few of."""
    plain = F.regexp_count(text, F.lit(r"[\p{Ll} ]{8}")) * 8 / F.greatest(F.length(text), F.lit(1))
    return 0.1 + 0.9 * F.least(F.coalesce(plain, F.lit(0.0)), F.lit(1.0))


def key_range(key: Column, ranges: int) -> Column:
    """The range of a key, ``ranges`` to each unit of its logarithm. Quality only shifts the logarithms of
    keys, so whatever the quality of a source's texts, no range expects more than 0.37 / ``ranges`` of them."""
    return F.floor(F.ln(F.greatest(key, F.lit(2.0**-60))) * ranges)


def share_out(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Divide ``total`` by weight, no part above ``most`` times its size; what a full part cannot
    take is divided again among the others."""
    parts = [0.0] * len(sizes)
    free = set(range(len(sizes)))
    while free:
        left = total - sum(parts[k] for k in range(len(sizes)) if k not in free)
        unit = left / sum(weights[k] for k in free)
        full = {k for k in free if unit * weights[k] > most * sizes[k]}
        for k in full or free:
            parts[k] = most * sizes[k] if full else unit * weights[k]
        free = free - full if full else set()
    return parts


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """``docs`` with how often the mix takes each row: ``size`` (words), ``source_size``, ``target``
    (words wanted of its source), ``copies`` and ``taken`` (words taken, repeats counted).

    Sources sorted by code point, null last, have the weights in turn, repeated as needed. Together
    they give ``share`` times all words, none more than ``most`` times its own. The words taken from a
    source differ from its target by half of one document at most (more only if rows repeat in
    every column that matters, as these are taken alike). Null, empty and blank texts have size 0 and
    are never sampled, only taken with whole sources. One row per source passes through the driver.
    Added columns replace input columns of the same name.
    """
    spark = docs.sparkSession
    text, source = F.col(text_column), F.col(source_column)
    draw = (F.shiftrightunsigned(F.xxhash64(id_column, text_column), 11) + F.lit(0.5)) / F.lit(2.0**53)
    key, size = -F.ln(draw) / text_quality(text), F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")
    drawn = stored(docs.select(source.alias("source"), key.alias("key"), size.alias("size")), "drawn-keys")

    sums = sorted(drawn.groupBy("source").agg(F.sum("size").alias("n"), F.count("*").alias("rows")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["n"] for r in sums]
    targets = share_out(sizes, [weights[k % len(weights)] for k in range(len(sums))], share * sum(sizes), most) if sums else []
    parts = []
    for row, target in zip(sums, targets):
        epochs = int(target // row["n"]) if row["n"] else 0
        parts.append((row["source"], row["n"], float(target), epochs, float(target - epochs * row["n"])))
    plan = spark.createDataFrame(parts, "name string, source_size long, target double, epochs int, rest double")

    ranges = 1 << max(6, (max([r["rows"] for r in sums], default=0) // 4000).bit_length())
    placed = drawn.where("size > 0").withColumn("range", key_range(F.col("key"), ranges))
    order = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("source", "range").agg(F.sum("size").alias("words"))
    totals = totals.withColumn("before", F.coalesce(F.sum("words").over(order), F.lit(0)))
    ends = totals.join(plan, F.col("source").eqNullSafe(F.col("name"))).where("before < rest and before + words >= rest")
    ends = ends.select(F.col("name"), F.col("range").alias("last"), "before", "rest")
    inside = placed.join(ends, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("last")))
    order = Window.partitionBy("source").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    inside = inside.withColumn("sum", F.col("before") + F.coalesce(F.sum("size").over(order), F.lit(0)))
    # A document goes in if more than half of it fits.
    cut = inside.groupBy("name").agg(F.max(F.when(F.col("sum") + F.col("size") / 2 <= F.col("rest"), F.col("key"))).alias("cut"), F.min("last").alias("last"))
    plan = stored(plan.join(cut.select(F.col("name").alias("n"), "cut", "last"), F.col("name").eqNullSafe(F.col("n")), "left").drop("n"), "mixing-plan")

    added = ["size", "source_size", "target", "copies", "taken"]
    others = [c for c in docs.columns if c not in added]
    rows = docs.select(*others, source.alias("__source"), size.alias("size"), key.alias("__key"))
    rows = rows.join(plan.select(F.struct(plan.columns).alias("__plan")), F.col("__source").eqNullSafe(F.col("__plan.name")))
    earlier = key_range(F.col("__key"), ranges) < F.col("__plan.last")
    sampled = (F.col("size") > 0) & (F.coalesce(earlier, F.lit(False)) | F.coalesce(F.col("__key") <= F.col("__plan.cut"), F.lit(False)))
    rows = rows.withColumn("copies", F.col("__plan.epochs") + sampled.cast("int")).withColumn("taken", F.col("copies") * F.col("size"))
    return rows.select(*others, "size", "__plan.source_size", "__plan.target", "copies", "taken")
