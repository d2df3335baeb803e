"""Phrases of two to four words that hold together, mined per language.

Phrases are counted in tries whose leaves are hash containers, as in a HAT-trie. Each task reads its texts
into a trie of word ids: a window of up to four words goes to the container of its prefix, which
counts what follows. A prefix is one word, but the containers of the most frequent words are burst: behind
such a word the trie branches once more. When a trie is full, its subtrees are written out as sorted runs.

Runs are dealt out by prefix and merged there: all windows that begin with a phrase meet in one place, and
only phrases that reach the least count leave it. Which words are burst follows from their counts,
so it is the same in all tasks, and no place gets much more than its share.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm.bytehash import Ranges, mix, text_chunks
from cadence.llm.frames import stored
from cadence.session import ship_package

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK, _BREAK = np.zeros(256, dtype=bool), np.zeros(256, dtype=bool)
_BLANK[[32, 9]] = True
_BREAK[[*b".,;:!?", 10, 11, 12, 13]] = True
_BITS = 20  # of a word id: three of them fit into a 64-bit number
_MASK = (1 << _BITS) - 1
_LENGTHS = (2, 3, 4)


def _words(column: pa.Array) -> Iterator[tuple[pa.DictionaryArray, np.ndarray]]:
    """The words of some texts at a time, A-Z lower-cased, and the number of the piece each stands in."""
    for _, data, offsets in text_chunks(column):
        edges = np.zeros(len(data) + 1, dtype=bool)
        edges[offsets] = True
        inside = ~(_BLANK[data] | _BREAK[data])
        before = np.concatenate([[False], inside[:-1]]) & ~edges[:-1]
        starts = np.flatnonzero(inside & ~before)
        if len(starts):
            ends = np.concatenate([np.searchsorted(np.flatnonzero(inside), starts[1:]), [inside.sum()]])
            text = pa.py_buffer(_LOWER[data[inside]].tobytes())
            words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32).tobytes()), text)
            yield words.dictionary_encode(), np.cumsum(_BREAK[data] | edges[:-1])[starts]


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Array]]:
    for batch in batches:
        for lang in pc.unique(batch.column("lang")).to_pylist():
            yield lang, batch.filter(pc.equal(batch.column("lang"), lang)).column("text")


def count_words(docs: DataFrame) -> DataFrame:
    """``(lang, word, n)`` over all texts of ``docs`` ``(lang, text)``."""

    def count(batches):
        for lang, texts in _by_language(batches):
            for words, _ in _words(texts):
                n = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), words.dictionary, pa.array(n)], ["lang", "word", "n"])

    return docs.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class PhraseTrie:
    """Counts of word windows under their prefixes, for one task and language."""

    def __init__(self, burst: frozenset[str], places: int):
        self.burst, self.places = burst, places
        self.clear()

    def clear(self) -> None:
        self.ids: dict[str, int] = {}
        self.bursts = np.zeros(1, dtype=bool)
        self.containers: defaultdict[int, Counter] = defaultdict(Counter)
        self.size = 0

    def add(self, words: pa.DictionaryArray, pieces: np.ndarray) -> None:
        """Count the window that begins at every word and ends after four words or with the piece."""
        known = len(self.ids)
        local = np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in words.dictionary.to_pylist()], dtype=np.int64)
        new = list(self.ids)[known:] if len(self.ids) > known else []
        self.bursts = np.concatenate([self.bursts, np.array([w in self.burst for w in new], dtype=bool)])
        own = np.concatenate([local[words.indices.to_numpy()], [0] * 3])
        pieces = np.concatenate([pieces, [-1] * 3])
        n = len(own) - 3
        w = [own[:n], *[np.where(pieces[k : n + k] == pieces[:n], own[k : n + k], 0) for k in (1, 2, 3)]]
        w = [x[w[1] > 0] for x in w]
        # One word of prefix; behind a burst word two, behind two of them three.
        second = self.bursts[w[0]]
        third = second & self.bursts[w[1]]
        self._count(w[0][third] << _BITS | w[1][third], np.zeros(int(third.sum()), dtype=np.int64))
        deep = third & (w[2] > 0)
        prefix = np.where(second, w[0] << _BITS | w[1], w[0])
        prefix = np.where(deep, prefix << _BITS | w[2], prefix)
        rest = np.where(second, w[2] << _BITS | w[3], (w[1] << _BITS | w[2]) << _BITS | w[3])
        rest = np.where(deep, w[3], rest)
        kept = ~third | deep
        self._count(prefix[kept], rest[kept])

    def _count(self, prefix: np.ndarray, rest: np.ndarray) -> None:
        order = np.argsort(prefix, kind="stable")
        prefix, rest = prefix[order], rest[order].tolist()
        cuts = np.flatnonzero(np.diff(prefix, prepend=-1)).tolist()
        for key, start, end in zip(prefix[cuts].tolist(), cuts, [*cuts[1:], len(rest)]):
            container = self.containers[key]
            before = len(container)
            container.update(rest[start:end])
            self.size += len(container) - before

    def runs(self) -> Iterator[tuple[int, bytes]]:
        """All subtrees as sorted runs, one for each place; the trie is empty afterwards."""
        if not self.containers:
            return
        names = pa.array(["", *self.ids])
        data = np.frombuffer("".join(self.ids).encode(), dtype=np.uint8)
        ends = np.concatenate([[0, 0], np.cumsum([len(w.encode()) for w in self.ids])])
        hashes = Ranges(data).hash(ends[:-1], ends[1:])
        prefix = np.repeat(np.fromiter(self.containers, np.int64), [len(c) for c in self.containers.values()])
        rest = np.fromiter((k for c in self.containers.values() for k in c), np.int64, self.size)
        counts = np.fromiter((n for c in self.containers.values() for n in c.values()), np.int64, self.size)
        depth = 1 + (prefix > _MASK) + (prefix >> _BITS > _MASK)
        place = np.zeros(len(prefix), dtype=np.uint64)
        for shift in (2, 1, 0):
            word = prefix >> (shift * _BITS) & _MASK
            place = np.where(word > 0, mix(place + hashes[word]), place)
        place = (place % np.uint64(self.places)).astype(np.int64)
        after = [rest >> (2 * _BITS), rest >> _BITS & _MASK, rest & _MASK]
        at = [prefix >> (k * _BITS) & _MASK for k in (0, 1, 2)]
        first = np.choose(depth - 1, [at[0], at[1], at[2]])
        second = np.choose(depth - 1, [after[0], at[0], at[1]])
        third = np.choose(depth - 1, [after[1], after[1], at[0]])
        fourth = after[2]
        rank = np.empty(len(names), dtype=np.int64)
        rank[pc.sort_indices(names).to_numpy()] = np.arange(len(names))
        order = np.lexsort((rank[third] << _BITS | rank[fourth], rank[first] << _BITS | rank[second], place))
        first, second, third, fourth, depth, counts, place = (x[order] for x in (first, second, third, fourth, depth, counts, place))
        pair = pc.binary_join_element_wise(names.take(pa.array(first)), names.take(pa.array(second)), " ")
        table = pa.table([pair, names.take(pa.array(third)), names.take(pa.array(fourth)), pa.array(depth.astype(np.int8)), pa.array(counts)], ["pair", "third", "fourth", "depth", "n"])
        cuts = np.flatnonzero(np.diff(place, prepend=-1)).tolist()
        self.clear()
        for start, end in zip(cuts, [*cuts[1:], len(place)]):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_table(table.slice(start, end - start))
            yield int(place[start]), sink.getvalue().to_pybytes()


def merged(runs: Sequence[bytes], least: int) -> pa.Table:
    """``(phrase, words, a)`` of all phrases counted ``least`` times in the runs of one place."""
    rows = pa.concat_tables([pa.ipc.open_stream(r).read_all() for r in runs])
    rows = rows.group_by(["pair", "third", "fourth", "depth"]).aggregate([("n", "sum")]).rename_columns(["pair", "third", "fourth", "depth", "n"])
    found = []
    for length, columns in zip(_LENGTHS, (["pair"], ["pair", "third"], ["pair", "third", "fourth"])):
        # Pairs of burst words are counted at their own place, not again behind each third word.
        mine = pc.less_equal(rows.column("depth"), length)
        if length > 2:
            mine = pc.and_(mine, pc.not_equal(rows.column(columns[-1]), ""))
        sums = rows.filter(mine).group_by(columns).aggregate([("n", "sum")])
        sums = sums.filter(pc.greater_equal(sums.column("n_sum"), least))
        phrase = pc.binary_join_element_wise(*[sums.column(c) for c in columns], " ") if length > 2 else sums.column("pair")
        found.append(pa.table([phrase, pa.array([length] * len(sums), pa.int32()), sums.column("n_sum")], ["phrase", "words", "a"]))
    return pa.concat_tables(found)


def frequent_phrases(docs: DataFrame, words: DataFrame, least: int, most_held: int, places: int | None = None) -> DataFrame:
    """``(lang, phrase, words, a)`` of all phrases of two to four words that occur ``least`` times."""
    total = words.agg(F.sum("n")).first()[0] or 0
    places = places or max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total >> 20)
    # Fewer words than there are places can have more than their share each.
    burst = words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") * places > total).select("word")
    burst = docs.sparkSession.sparkContext.broadcast(frozenset(r["word"] for r in burst.collect()))

    def count(batches):
        tries: dict[str, PhraseTrie] = {}

        def written(some):
            for lang in some:
                for place, run in tries[lang].runs():
                    yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([place], pa.int64()), pa.array([run], pa.binary())], ["lang", "place", "run"])

        for lang, texts in _by_language(batches):
            trie = tries.setdefault(lang, PhraseTrie(burst.value, places))
            for found, pieces in _words(texts):
                if len(trie.ids) + len(found.dictionary) > _MASK:
                    yield from written([lang])
                trie.add(found, pieces)
                if sum(t.size for t in tries.values()) > most_held:
                    yield from written(list(tries))
        yield from written(list(tries))

    def merge(key, table):
        found = merged(table.column("run").to_pylist(), least)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * len(found), pa.string()))

    runs = docs.mapInArrow(count, "lang string, place long, run binary")
    return runs.groupBy("lang", "place").applyInArrow(merge, "lang string, phrase string, words int, a long")


def mine_collocations(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    least: int = 30,
    most: int = 2000,
    most_held: int = 800_000,
    places: int | None = None,
) -> DataFrame:
    """The ``most`` phrases of each language that hold together best: ``(lang, rank, phrase, a, l, r, n, score)``.

    A-Z is lower-cased; words are divided by spaces and tabs, and no phrase reaches across ``.,;:!?``, a line
    break or the end of a text. ``a`` counts a phrase, ``n`` all words of its language. Cut in two, a phrase has parts that
    occur ``l`` and ``r`` times; its score is ``2,000,000 * a / (l + r)``, rounded down, at the cut where that is
    least, the first of equal ones. Phrases with ``a < least`` do not count, nor do those of which 80 % or more stand in one longer phrase.
    Ranks follow the score, then ``a``, then the phrase's bytes.

    Null languages count as ``und``; null and empty texts have no words; repeated rows count each time. Other columns
    are ignored. ``most_held`` bounds the different windows that a task keeps in memory.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    words = stored(count_words(docs), "word-counts")
    phrases = stored(frequent_phrases(docs, words, least, most_held, places), "phrase-counts")
    known = phrases.select("lang", "phrase", "a").union(words.where(F.col("n") >= least).select("lang", "word", "n"))

    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - words)"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("a").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("a").alias("r")), ["lang", "rest"])
    score = F.expr("cast(2000000 as decimal(10, 0)) * cast(a as decimal(20, 0)) div cast(l + r as decimal(20, 0))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    parts = "flatten(transform(sequence(2, words - 1), n -> transform(sequence(1, words - n + 1), i -> array_join(slice(split(phrase, ' '), i, n), ' '))))"
    inside = phrases.where("words > 2").select("lang", "a", F.explode(F.expr(parts)).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where("longer is null or 100 * longer < 80 * a")

    # The first of each of 64 shares, then the first of those, so that no task sorts a whole language.
    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    for part in (["lang", F.pmod(F.hash("phrase"), F.lit(64))], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order))).where(F.col("rank") <= most)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return kept.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
