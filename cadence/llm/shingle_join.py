"""Exact Jaccard similarity join of texts on word shingles, by grouped prefixes.

Two sets whose Jaccard similarity reaches a threshold share at least one of their few rarest
elements, their prefix. The join works on prefixes only:

1. Texts with one and the same shingle set count once.
2. Sets of equal size and equal prefix form a group. Groups meet through the elements that their
   prefixes share, and size and position bounds discard most pairs of groups.
3. What is left is expanded to members and verified on the whole sets.

Thousands of near copies of one text would still give millions of such pairs, all inside one
connected component. So a first pass verifies each set against one companion only, the set that
shares most of its own prefix with others: among edited copies, that is the one nearest the original.
Pairs within a component found that way need no further look, and the second pass takes every other
pair whose signatures allow a link. A signature holds, for 256 classes of elements, whether a set has
an odd number of them; two sets differ in at least as many elements as their signatures in bits. In both
passes the sizes of 256 such classes must allow a link too, before any whole set is sent anywhere.
No bound on group or list sizes is needed, and no link between components is missed.

"Rarest" is judged by a table of 2**20 counters over all shingles of all texts. Different shingles
may share a counter; that can only make prefixes less selective, as any fixed order is valid.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.bytehash import mix, shingle_hashes, text_chunks, word_hashes
from cadence.llm.frames import connected_components, stored
from cadence.llm.membership import Membership, membership
from cadence.session import ship_package

_COUNTERS = 1 << 20
_PART = 1 << 14
_SIGNATURE_WORDS = 4
_CLASSES = 256


def _texts(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row index and shingle hashes, repeats included, of every text."""
    for row, data, offsets in text_chunks(column):
        words, first = word_hashes(data, offsets)
        for k in range(len(first) - 1):
            yield row + k, shingle_hashes(words[first[k] : first[k + 1]], width)


def _count_shingles(docs: DataFrame, width: int) -> np.ndarray:
    """Occurrences of all shingles, summed by the lowest 20 bits of their hashes."""

    def count(batches):
        total = np.zeros(_COUNTERS, dtype=np.int64)
        for batch in batches:
            for _, shingles in _texts(batch.column(0), width):
                np.add.at(total, (shingles & np.uint64(_COUNTERS - 1)).astype(np.int64), 1)
        parts = total.reshape(-1, _PART)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())],
            ["part", "counts"],
        )

    def add(key, table):
        total = np.zeros(_PART, dtype=np.int64)
        for counts in table["counts"]:
            total += np.frombuffer(counts.as_buffer(), dtype=np.int64)
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "counts": pa.array([total.tobytes()], pa.binary())})

    schema = "part int, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).collect()
    out = np.zeros((_COUNTERS // _PART, _PART), dtype=np.int64)
    for row in rows:
        out[row["part"]] = np.frombuffer(row["counts"], dtype=np.int64)
    return np.minimum(out.ravel(), 2**31 - 1).astype(np.uint32)


def _prefix_length(size: int, percent: int) -> int:
    return size - -(-percent * size // 100) + 1


def _profiles(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: size, two-part hash and signature of its shingle set, and the set's rarest elements."""
    counts = docs.sparkSession.sparkContext.broadcast(_count_shingles(docs, width))

    def profile(batches):
        for batch in batches:
            sizes, keys, prefixes, signatures, classes = [], [], [], [], []
            for _, shingles in _texts(batch.column("text"), width):
                found = np.unique(shingles)
                rare = counts.value[(found & np.uint64(_COUNTERS - 1)).astype(np.int64)].astype(np.uint64)
                order = (np.minimum(rare, 0xFFFFFF) << np.uint64(40)) | (found >> np.uint64(24))
                top = np.argsort(order, kind="stable")[: _prefix_length(len(found), percent) if len(found) else 0]
                sizes.append(len(found))
                keys.append(mix(found).sum(dtype=np.uint64).tobytes() + np.bitwise_xor.reduce(found * np.uint64(0x9E3779B97F4A7C15)).tobytes() if len(found) else None)
                prefixes.append(found[top].view(np.int64))
                classes.append(np.minimum(np.bincount((found >> np.uint64(20)).astype(np.int64) % _CLASSES, minlength=_CLASSES), 255).astype(np.uint8).tobytes())
                odd = np.bincount((found >> np.uint64(32)).astype(np.int64) % (64 * _SIGNATURE_WORDS), minlength=64 * _SIGNATURE_WORDS) & 1
                signatures.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    batch.column("mark"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(prefixes, pa.list_(pa.int64())),
                    pa.array(signatures, pa.list_(pa.int64())),
                    pa.array(classes, pa.binary()),
                ],
                ["id", "mark", "size", "key", "prefix", "signature", "classes"],
            )

    return docs.mapInArrow(profile, "id long, mark long, size long, key binary, prefix array<long>, signature array<long>, classes binary")


def _whole_sets(docs: DataFrame, width: int, wanted: Membership) -> DataFrame:
    """The full shingle set of each document whose mark may be wanted."""
    bitmap = docs.sparkSession.sparkContext.broadcast(wanted.words)

    def collect(batches):
        for batch in batches:
            chosen = batch.filter(pa.array(Membership(bitmap.value).has(batch.column("mark").to_numpy())))
            if chosen.num_rows:
                sets = [np.unique(s).view(np.int64) for _, s in _texts(chosen.column("text"), width)]
                yield pa.RecordBatch.from_arrays([chosen.column("mark"), pa.array(sets, pa.list_(pa.int64()))], ["mark", "shingles"])

    return docs.mapInArrow(collect, "mark long, shingles array<long>")


def _may_link(p: str, q: str, percent: int) -> str:
    """SQL condition: the signatures of ``p`` and ``q`` leave room for a link.

    ``ones`` are the bits set in all signatures of a row's sets, ``any`` those set in some."""
    apart = " + ".join(
        f"bit_count(({p}.ones[{k}] & ~{q}.any[{k}]) | ({q}.ones[{k}] & ~{p}.any[{k}]))" for k in range(_SIGNATURE_WORDS)
    )
    return f"{100 + percent} * ({p}.size + {q}.size - ({apart})) >= {2 * percent} * ({p}.size + {q}.size)"


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` that the sizes of their sets' classes leave room for a link: two sets
    differ in at least as many elements as these sizes do, summed over the classes."""

    def keep(batches):
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), dtype=np.uint8).reshape(-1, _CLASSES).astype(np.int32) for c in ("x", "y"))
                both = batch.column("both").to_numpy()
                near = (100 + percent) * (both - np.abs(x - y).sum(axis=1)) >= 2 * percent * both
                yield batch.select(["a", "b"]).filter(pa.array(near))

    rows = pairs.join(sets.select(F.col("key").alias("a"), F.col("size").alias("m"), F.col("classes").alias("x")), "a")
    rows = rows.join(sets.select(F.col("key").alias("b"), F.col("size").alias("n"), F.col("classes").alias("y")), "b")
    return rows.select("a", "b", (F.col("m") + F.col("n")).alias("both"), "x", "y").mapInArrow(keep, "a binary, b binary")


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of the pairs ``(a, b)`` of set keys whose sets are similar enough. Whole sets are made only
    for documents in pairs that are plausible."""
    pairs = stored(_plausible(pairs, sets, percent), "shingle-pairs")
    named = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    named = stored(sets.select("key", "mark").join(named, "key"), "shingle-named")
    found = _whole_sets(docs, width, membership(named, "mark")).join(named, "mark")
    whole = stored(found.groupBy("key").agg(F.first("shingles").alias("shingles")), "shingle-sets")
    shared = F.size(F.array_intersect("x", "y"))
    union = F.size("x") + F.size("y") - shared
    return (
        pairs.join(whole.select(F.col("key").alias("a"), F.col("shingles").alias("x")), "a")
        .join(whole.select(F.col("key").alias("b"), F.col("shingles").alias("y")), "b")
        .where(100 * shared >= percent * union)
        .select("a", "b")
    )


def link_similar_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Components of documents whose sets of ``width``-word shingles have a Jaccard similarity of
    at least ``percent`` / 100.

    Returns ``(id, size, component)`` per row of ``docs``: the number of distinct shingles, and the
    smallest id reachable through links, the document's own included.

    Words are runs of characters other than ASCII white space, A-Z lower-cased. A text shorter
    than ``width`` words is one shingle. Null, empty and blank texts have size 0 and are linked
    with nothing. Repeated rows are linked with each other; a row without an id joins its component,
    but never names it (alone, its component is null). Other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    row_id, text = F.col(id_column).cast("long"), F.col(text_column)
    docs = docs.select(row_id.alias("id"), F.xxhash64(row_id, text).alias("mark"), text.alias("text"))
    profiles = stored(_profiles(docs, width, percent), "shingle-profiles")
    sets = profiles.where("size > 0").groupBy("key", "size").agg(
        F.min("mark").alias("mark"), F.first("prefix").alias("prefix"), F.first("signature").alias("signature"), F.first("classes").alias("classes")
    )
    sets = stored(sets.withColumn("group", F.xxhash64("size", "prefix")), "shingle-groups")
    groups = sets.groupBy("group", "size").agg(F.min("key").alias("lead"), F.count("*").alias("members"), F.first("prefix").alias("prefix"))
    postings = groups.select("group", "size", "lead", F.posexplode("prefix").alias("pos", "token"))
    lists = postings.groupBy("token").agg(F.count("*").alias("n")).where("n > 1")
    postings = stored(postings.join(lists, "token"), "shingle-postings")
    shared = postings.groupBy("group").agg(F.count("*").alias("shared"))
    central = postings.join(shared, "group").groupBy("token").agg(F.max(F.struct("shared", "lead", "size")).alias("hub"))

    several = groups.where("members > 1").select("group", F.col("lead").alias("b"))
    near = f"100 * least(hub.size, size) >= {percent} * greatest(hub.size, size) and hub.lead != lead"
    hubs = postings.join(central, "token").where(near).groupBy("lead").agg(F.max(F.struct("n", "hub")).alias("top"))
    first = hubs.select(F.col("lead").alias("a"), F.col("top.hub.lead").alias("b")).union(
        sets.join(several, "group").where("key != b").select(F.col("key").alias("a"), "b")
    )
    involved = sets.join(postings.select("group").union(several.select("group")).distinct(), "group", "left_semi")
    links = stored(_verified(first.distinct(), sets, docs, width, percent), "shingle-links")
    so_far = connected_components(links)
    labelled = involved.join(so_far, involved["key"] == so_far["node"], "left").select(
        "group", "key", "size", "signature", F.coalesce("component", "key").alias("part")
    )
    labelled = stored(labelled, "shingle-parts")
    words = [F.col("signature")[k] for k in range(_SIGNATURE_WORDS)]
    spread = labelled.groupBy("group").agg(
        F.min("part").alias("low"),
        F.max("part").alias("high"),
        F.array(*[F.bit_and(w) for w in words]).alias("ones"),
        F.array(*[F.bit_or(w) for w in words]).alias("any"),
    )
    open_postings = postings.join(spread, "group").select("token", "group", "size", "pos", "low", "high", "ones", "any")
    open_lists = open_postings.groupBy("token").agg(F.min("low").alias("l"), F.max("high").alias("h")).where("l != h")
    open_postings = open_postings.join(open_lists.select("token"), "token")
    p, q = open_postings.alias("p"), open_postings.alias("q")
    # The first shared element bounds the overlap by what follows it in both orders.
    bound = f"{100 + percent} * (1 + least(p.size - p.pos, q.size - q.pos) - 1) >= {percent} * (p.size + q.size)"
    across = (
        p.join(q, F.col("p.token") == F.col("q.token"))
        .where("p.group < q.group and least(p.low, q.low) != greatest(p.high, q.high)")
        .where(bound)
        .where(_may_link("p", "q", percent))
        .select(F.col("p.group").alias("g"), F.col("q.group").alias("h"))
        .distinct()
        .union(spread.where("low != high").select("group", "group"))
    )
    member = F.struct("key", "part", "size", F.col("signature").alias("ones"), F.col("signature").alias("any"))
    left = labelled.select(F.col("group").alias("g"), member.alias("a"))
    right = labelled.select(F.col("group").alias("h"), member.alias("b"))
    apart = "a.part != b.part and (g != h or a.key < b.key)"
    rest = across.join(left, "g").join(right, "h").where(apart).where(_may_link("a", "b", percent))
    rest = rest.select(F.col("a.key").alias("a"), F.col("b.key").alias("b"))
    parts = connected_components(links.union(_verified(rest, sets, docs, width, percent)))

    named = profiles.where("size > 0").join(parts, F.col("key") == F.col("node"), "left")
    named = named.select("id", "size", F.coalesce("component", "key").alias("key"))
    least = named.groupBy("key").agg(F.min("id").alias("component"))
    return (
        named.join(least, "key")
        .select("id", "size", "component")
        .union(profiles.where("size = 0").select("id", "size", F.col("id").alias("component")))
    )
