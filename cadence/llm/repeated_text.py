"""Removal of long repeated byte strings, found through a column-wise suffix array.

A string of ``length`` bytes counts as repeated when it also starts anywhere else in the
collection. Finding these strings takes three steps:

1. *Anchors.* Of each window of ``length`` bytes, the smallest hash among its ``core``-byte strings
   is the anchor. Equal windows have equal anchors, at the same place. Neighbouring windows with one
   anchor form a segment. A core seen once rules out all windows of its segment, and segments
   that are equal as a whole are repeated throughout. Only segments that share a core but
   differ elsewhere, at the edges of repeated passages, need a closer look.
2. *Suffix order.* Those segments are sorted together, collection by collection, by column-wise
   construction: every round inserts one more symbol of each segment, from the last to the
   first, and updates the collection's Burrows-Wheeler transform and common-prefix lengths. As
   equal windows have their anchor at the same place, segments are aligned on it and only
   suffixes of one column are compared. A segment is shorter than twice ``length``, so the number
   of rounds does not depend on the texts. Neighbours that share ``length`` bytes are repeated.
3. *Cutting.* The windows found are joined to the texts and merged into spans.

One collection holds some thousand segments in memory; the collections themselves pass through
Spark's shuffle files, from which they are read in sequence. If very many different segments
share one core, their windows are counted by hash instead, as a collection has to hold all
segments of a core.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.bytehash import Ranges, text_chunks
from cadence.llm.frames import stored
from cadence.llm.membership import Membership, membership
from cadence.session import ship_package

_HIGH = np.uint64(0xFFFFFFFF00000000)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` neighbours, in a few passes at any width."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    padded[: len(values)] = values
    blocks = padded.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def segments(data: np.ndarray, length: int, core: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor: first window, number of windows, the anchor's distance
    from the first, hash of the core and hash of all bytes that the run's windows cover."""
    if len(data) < length:
        empty = np.zeros(0, dtype=np.int64)
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    ranges = Ranges(data)
    cores = ranges.fixed(core)
    # The leftmost of equal hashes wins, so the choice depends on a window's content alone.
    ranked = (cores & _HIGH) | np.arange(len(cores), dtype=np.uint64)
    anchor = (sliding_minimum(ranked, length - core + 1) & ~_HIGH).astype(np.int64)
    start = np.flatnonzero(np.diff(anchor, prepend=-1))
    count = np.diff(start, append=len(anchor))
    return start, count, anchor[start] - start, cores[anchor[start]], ranges.hash(start, start + count + length - 1)


def repeated_windows(texts: list[bytes], anchor: np.ndarray, length: int) -> list[np.ndarray]:
    """Per text, the positions of ``length``-byte strings that another text has at the same distance
    from its ``anchor`` position.

    Column by column from the right, each text gets one more symbol in front of its suffix. Stably
    sorting the texts by that symbol (the column's Burrows-Wheeler transform) keeps all suffixes
    in order, and the prefix that two neighbours share is one longer than the least shared between
    their former places.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    sizes = np.array([len(t) for t in texts])
    zero = np.cumsum(sizes) - sizes + anchor
    right = sizes - anchor
    entering = np.argsort(-right, kind="stable")
    enters_at = -right[entering]
    state, common = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
    found_text, found_at = [], []
    for column in range(int(right.max()) - 1, -int(anchor.max()) - 1, -1):
        new = entering[slice(*np.searchsorted(enters_at, [-column - 1, -column]))]
        if len(new):
            state = np.concatenate([new, state])
            common = np.concatenate([np.zeros(len(new), dtype=np.int32), common])
        going = np.flatnonzero(anchor[state] >= -column)
        symbol = data[zero[state[going]] + column]
        by_symbol = np.argsort(symbol, kind="stable")
        order, symbol = going[by_symbol], symbol[by_symbol]
        least = np.minimum.reduceat(np.append(common, np.int32(0)), order + 1)
        common = np.zeros(len(order), dtype=np.int32)
        common[1:] = np.where(symbol[1:] == symbol[:-1], least[:-1] + 1, 0)
        state = state[order]
        shared = common >= length
        if shared.any():
            shared[:-1] |= shared[1:]
            found_text.append(state[shared])
            found_at.append(column + anchor[found_text[-1]])
    if not found_text:
        return [np.zeros(0, dtype=np.int64)] * len(texts)
    text, at = np.concatenate(found_text), np.concatenate(found_at)
    order = np.lexsort((at, text))
    return np.split(at[order], np.searchsorted(text[order], np.arange(1, len(texts))))


def _merge(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Union of byte ranges as ordered ranges that neither overlap nor touch."""
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    first = np.flatnonzero(np.append(True, start[1:] > reach[:-1])) if len(start) else np.zeros(0, dtype=np.int64)
    return start[first], reach[np.append(first[1:], len(start)) - 1] if len(start) else reach


_SEGMENT = "key binary, core long, whole long, start int, windows int, anchor int, piece binary"


def _segments(docs: DataFrame, length: int, core: int, shared: Membership | None = None, mixed: Membership | None = None) -> DataFrame:
    """Segments of all texts; given bitmaps of cores, only those whose core may be shared, with
    their bytes where segments of that core may differ."""
    send = docs.sparkSession.sparkContext.broadcast
    shared, mixed = (b and send(b.words) for b in (shared, mixed))

    def cut(batches):
        for batch in batches:
            keys = batch.column("key")
            for row, data, offsets in text_chunks(batch.column("text")):
                rows, parts, pieces = [], [], []
                for k in range(len(offsets) - 1):
                    text = data[offsets[k] : offsets[k + 1]]
                    start, count, anchor, cores, whole = segments(text, length, core)
                    if shared:
                        kept = Membership(shared.value).has(cores)
                        start, count, anchor, cores, whole = (x[kept] for x in (start, count, anchor, cores, whole))
                        unsure = Membership(mixed.value).has(cores)
                        pieces += [text[s : s + n + length - 1].tobytes() if u else None for s, n, u in zip(start, count, unsure)]
                    rows.append(np.full(len(start), row + k))
                    parts.append((cores.view(np.int64), whole.view(np.int64), start, count, anchor))
                cores, whole, start, count, anchor = (np.concatenate(p) for p in zip(*parts))
                if not shared:
                    yield pa.RecordBatch.from_arrays([pa.array(cores), pa.array(whole)], ["core", "whole"])
                elif len(start):
                    columns = [keys.take(pa.array(np.concatenate(rows))), cores, whole]
                    columns += [x.astype(np.int32) for x in (start, count, anchor)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c) if isinstance(c, np.ndarray) else c for c in columns] + [pa.array(pieces, pa.binary())],
                        ["key", "core", "whole", "start", "windows", "anchor", "piece"],
                    )

    return docs.mapInArrow(cut, _SEGMENT if shared else "core long, whole long")


def _edges(pieces: DataFrame, length: int, at_once: int) -> DataFrame:
    """Repeated windows of segments that share a core but differ: ``(core, whole, at)`` arrays.

    All segments of a core go through one collection, along with those of other cores.
    """

    def collections(batches):
        held, size, last = [], 0, None
        for batch in batches:
            for core, *rest in zip(*(batch.column(c).to_pylist() for c in ("core", "whole", "piece", "anchor"))):
                if core != last and len(held) >= at_once:
                    yield held
                    held = []
                held.append((core, *rest))
                last = core
        if held:
            yield held

    def sort(batches):
        for held in collections(batches):
            found = repeated_windows([h[2] for h in held], np.array([h[3] for h in held]), length)
            hits = [k for k, at in enumerate(found) if len(at)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([held[k][0] for k in hits], pa.int64()),
                    pa.array([held[k][1] for k in hits], pa.int64()),
                    pa.array([found[k].astype(np.int32) for k in hits], pa.list_(pa.int32())),
                ],
                ["core", "whole", "at"],
            )

    spread = pieces.repartition(F.col("core")).sortWithinPartitions("core")
    return spread.mapInArrow(sort, "core long, whole long, at array<int>")


def _counted_edges(pieces: DataFrame, length: int) -> DataFrame:
    """The same as :func:`_edges` by counting window hashes, for cores with very many segments."""
    at = F.explode(F.expr(f"sequence(0, length(piece) - {length})")).alias("p")
    windows = pieces.select("core", "whole", "piece", at)
    windows = windows.select("core", "whole", "p", F.md5(F.expr(f"substring(piece, p + 1, {length})")).alias("window"))
    often = windows.groupBy("core", "window").agg(F.count("*").alias("n")).where("n > 1").select("core", "window")
    return windows.join(often, ["core", "window"]).groupBy("core", "whole").agg(F.collect_set("p").alias("at"))


def find_repeats(docs: DataFrame, length: int = 200, core: int = 48, at_once: int = 10_000, most: int = 100_000) -> DataFrame:
    """Repeated byte ranges ``(key, start, end)`` of the distinct texts in ``(key, text)``.

    ``at_once`` is the number of segments from which a collection is closed; ``most`` the number
    of different segments of one core that a collection may still hold.
    """
    cores = _segments(docs, length, core).groupBy("core").agg(
        F.count("*").alias("n"), F.min("whole").alias("low"), F.max("whole").alias("high")
    )
    cores = stored(cores.where("n > 1").select("core", (F.col("low") != F.col("high")).alias("mixed")), "repeated-cores")
    shared, mixed = membership(cores, "core"), membership(cores.where("mixed"), "core")
    found = stored(_segments(docs, length, core, shared, mixed).join(cores, "core"), "repeated-segments")

    pieces = found.where("mixed").groupBy("core", "whole").agg(F.count("*").alias("n"), F.first("piece").alias("piece"), F.first("anchor").alias("anchor"))
    pieces = stored(pieces, "repeated-pieces")
    large = pieces.groupBy("core").agg(F.count("*").alias("n")).where(F.col("n") > most).select("core")
    alone = pieces.where("n = 1").select("core", "whole")
    edges = _edges(pieces.join(large, "core", "left_anti"), length, at_once).union(
        _counted_edges(pieces.join(large, "core", "left_semi"), length)
    )
    edges = alone.join(edges, ["core", "whole"])
    often = pieces.where("n > 1").select("core", "whole")
    same = found.where("not mixed").union(found.join(often, ["core", "whole"], "left_semi").select(found.columns))
    everywhere = same.select("key", F.col("start"), F.expr(f"start + windows + {length - 1}").alias("end"))
    somewhere = found.join(edges, ["core", "whole"]).select("key", F.explode("at").alias("p"), "start")
    somewhere = somewhere.select("key", F.expr("start + p").alias("start"), F.expr(f"start + p + {length}").alias("end"))
    return everywhere.union(somewhere)


def cut_repeats(docs: DataFrame, text_column: str = "text", length: int = 200, keep_text: bool = True) -> DataFrame:
    """Remove every byte of ``docs``' texts that a repeated string of ``length`` bytes covers.

    All columns stay; added are ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed),
    ``kept_sha256`` of the bytes left and, with ``keep_text``, ``kept`` (those bytes as text; a
    character of which only some bytes were repeated is dropped from it). Strings are judged on the
    input, every occurrence goes, and overlaps within one text count. Null texts count as empty;
    texts shorter than ``length`` stay whole. Rows with equal texts, repeated rows included, lose all of
    it if it has ``length`` bytes. Added columns
    replace input columns of the same name.
    """
    ship_package(docs.sparkSession)
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = docs.select(F.unhex(F.md5(text.cast("binary"))).alias("key"), text.alias("text"))
    spans = find_repeats(keyed.where(F.octet_length("text") >= length), length)
    spans = spans.groupBy(F.col("key").alias("__found")).agg(F.collect_set(F.struct("start", "end")).alias("__spans"))
    added = "n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept string" * keep_text
    names = [part.split()[0] for part in added.split(", ")]
    others = [c for c in docs.columns if c not in names]
    joined = docs.select(*others, F.unhex(F.md5(text.cast("binary"))).alias("__key"), text.alias("__text"))
    joined = joined.join(spans, F.col("__key") == F.col("__found"), "left").drop("__found", "__key")

    def cut(batches):
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("__text"), batch.column("__spans")):
                data = text.as_buffer().to_pybytes()
                size, runs = len(data), 0
                if spans.is_valid:
                    ranges = spans.values
                    start, end = _merge(*(ranges.field(k).to_numpy().astype(np.int64) for k in (0, 1)))
                    runs = len(start)
                    edges = [0, *np.column_stack([start, end]).ravel().tolist(), size]
                    data = b"".join(data[a:b] for a, b in zip(edges[0::2], edges[1::2]))
                row = (size, size - len(data), runs, hashlib.sha256(data).hexdigest())
                rows.append(row + (data.decode("utf-8", "ignore"),) * keep_text)
            new = [pa.array(c) for c in zip(*rows)] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(c) for c in others] + new, others + names)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name in others)
    return joined.mapInArrow(cut, f"{fields}, {added}")
