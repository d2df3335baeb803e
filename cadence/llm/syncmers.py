"""Document fingerprints from closed syncmers.

A text is read as a sequence of words. Of its runs of ``k`` words, those are anchors whose smallest inner
run of ``s`` words, by hash, is the first or the last one. Whether a run is an anchor depends on its own words
alone. So two texts choose the same anchors wherever they agree, whatever stands around, and an edit
changes only the anchors that touch it. Anchors stay in text order and can be matched by place.

Everything is column work: texts never leave Spark's own operators, and each is handled in one row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadence.llm.frames import numbered, stored

#: A word ends at white space; ideographs, which no space divides, are words of their own.
WORD = r"[^\s\p{IsIdeographic}]+|\p{IsIdeographic}"


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often, or in whatever function, it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def anchors(text: Column, k: int = 5, s: int = 2) -> Column:
    """The anchors of a text, 32-bit hashes in text order.

    A non-empty text without anchors, as most short ones are, has one: the hash of the whole text. Null and
    empty texts have none.
    """

    def inner_runs(words: Column) -> Column:
        found = words
        for n in range(1, s):
            found = F.zip_with(found, F.slice(words, n + 1, F.size(words)), lambda a, b: F.xxhash64(a, b))
        return found

    def least_of(inner: Column) -> Column:
        # The least of 1, 2, 4, ... inner runs, until two of these spans cover all of a k-word run.
        found, span, runs = inner, 1, k - s + 1
        while span < runs:
            step = min(span, runs - span)
            found = _once(found, lambda m: F.zip_with(m, F.slice(m, step + 1, F.size(m)), lambda a, b: F.least(a, b)))
            span += step
        return found

    def chosen(words: Column, inner: Column, least: Column) -> Column:
        at_edge = F.filter(
            F.sequence(F.lit(0), F.size(words) - k), lambda i: F.get(least, i) == F.least(F.get(inner, i), F.get(inner, i + (k - s)))
        )
        return F.transform(at_edge, lambda i: F.hash(*[F.get(words, i + n) for n in range(k)]))

    words = F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))
    found = _once(words, lambda w: F.when(F.size(w) >= k, _once(inner_runs(w), lambda g: _once(least_of(g), lambda m: chosen(w, g, m)))))
    whole = F.when(F.length(text) > 0, F.array(F.hash(text))).otherwise(F.array().cast("array<int>"))
    return _once(found, lambda a: F.when(F.size(a) > 0, a).otherwise(whole))


def fingerprint(anchors: Column) -> Column:
    """The different anchors in text order, eight hex digits each."""
    digits = F.transform(F.array_distinct(anchors), lambda a: F.lpad(F.hex(a.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.lower(F.array_join(digits, ""))


def likeness(first: Column, second: Column) -> Column:
    """Share of common anchors among all of two texts: 1 for equal texts, empty ones included."""
    everything = F.size(F.array_union(first, second))
    return F.when(everything > 0, F.size(F.array_intersect(first, second)) / everything).otherwise(1.0)


def shared_stretch(first: Column, second: Column) -> Column:
    """Between which of the first text's anchors, counted from 1, lies all that it shares with the second;
    both 0 if nothing does."""
    common = F.array_intersect(first, second)
    return F.struct(
        *[F.coalesce(F.array_position(first, F.try_element_at(common, F.lit(end))), F.lit(0)).alias(n) for end, n in ((1, "from"), (-1, "to"))]
    )


def with_next(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every row's ``(id, text)`` with ``next_start``, the beginning of the next row's text, as long as half of
    the row's own, and ``next_anchors``, those of the next row's whole text.

    Next is the row with the next smaller id, after the smallest (or null) the greatest. Where rows
    share an id, they have the same next row, and the one with the least hash of its text is next to others.
    Only ids and lengths are sorted; texts are sent to the row that needs them.
    """
    # As part of a struct, a null id equals another. The texts are dealt out once, for both uses below.
    key = F.struct(F.col(id_column).alias("id")).alias("key")
    rows = rows.select(key, F.col(text_column).alias("text"))
    mark = F.xxhash64("text")
    ids = rows.groupBy("key").agg(F.max(F.length("text")).alias("n"), F.min(mark).alias("mark"))
    ids = stored(ids.withColumn("all", F.lit(0)), "text-lengths")
    ids = stored(numbered(ids, "all", [F.desc_nulls_last("key.id")]), "text-order")
    later = ids.select("key", "mark", F.pmod(F.col("position") - 1, "members").alias("position"))
    earlier = ids.select("position", F.col("key").alias("reader"), F.floor(F.col("n") / 2).cast("int").alias("half"))
    links = stored(later.join(earlier, "position").drop("position"), "text-links")
    rows = rows.repartition("key")
    # Compared by XOR, the mark is no join key, for which all texts would be dealt out again.
    sent = rows.join(links, "key").where(mark.bitwiseXOR(F.col("mark")) == 0)
    sent = sent.select("reader", F.substring("text", F.lit(1), F.col("half")).alias("start"), anchors(F.col("text")).alias("anchors"))
    sent = sent.groupBy("reader").agg(F.first("start").alias("next_start"), F.first("anchors").alias("next_anchors"))
    return rows.join(sent.withColumnRenamed("reader", "key"), "key").select("key.id", "text", "next_start", "next_anchors")


def compare_with_edits(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edited version of each, whose second half is the beginning of the
    next document (see :func:`with_next`).

    Returns ``(id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next, stretch)``.
    Nulls count as empty texts. Rows that are equal give equal results; other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("__id"), F.coalesce(text_column, F.lit("")).alias("text"))
    rows = with_next(rows, "__id", "text").withColumn("anchors", anchors(F.col("text")))
    n = F.length("text")
    own = F.substring("text", F.lit(1), n - F.floor(n / 2).cast("int"))
    cut = F.substring("next_start", F.lit(1), F.floor(n / 2).cast("int"))
    rows = rows.withColumn("edited", F.concat(own, cut)).withColumn("edited_anchors", anchors(F.col("edited")))
    first, edited = F.col("anchors"), F.col("edited_anchors")
    return rows.select(
        "id",
        n.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(first).alias("fingerprint"),
        fingerprint(edited).alias("edited_fingerprint"),
        likeness(first, edited).alias("near_edited"),
        likeness(first, F.col("next_anchors")).alias("near_next"),
        shared_stretch(first, edited).alias("stretch"),
    )
