"""Toxicity of texts by a small convolutional network.

Words are hashed to embeddings. Filters of several widths run over the whole text, each keeps its
largest response, and a logistic layer turns these maxima into a score. All labelled texts take part:
tasks train the network in numpy on a share of them each, and the result is the mean of their networks. The
score's midpoint and, per language, the score from which a text is rejected come from all of them too: each
half of the texts is scored by the network of the other half, which has not seen them.
"""

from __future__ import annotations

import copy
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.bytehash import text_chunks, word_hashes
from cadence.llm.frames import stored, with_input
from cadence.llm.membership import Membership, membership
from cadence.session import ship_package

_WIDTHS = (1, 2, 3)
_GAP = max(_WIDTHS) - 1
_SLICE = "part int, data binary"
_SLICES = 64
_CHUNK = 1 << 18  # bytes of text that are hashed at a time; hashing takes many times their memory
_STEPS = 1000  # scores are told apart by thousandths of their logit


def word_rows(column: pa.Array, buckets: int):
    """Texts as runs of embedding rows, chunk by chunk: ``(rows, first, last)``. Row 0 is padding and
    stands between texts, so that no filter sees two of them."""
    for _, data, offsets in text_chunks(column, _CHUNK):
        words, first = word_hashes(data, offsets)
        sizes = np.diff(first)
        ends = np.cumsum(np.maximum(sizes, 1) + _GAP)
        begin = ends - np.maximum(sizes, 1) - _GAP
        rows = np.zeros(ends[-1] + 1, dtype=np.int64)
        rows[np.arange(len(words)) + np.repeat(begin - first[:-1], sizes)] = 1 + (words % np.uint64(buckets - 1)).astype(np.int64)
        yield rows, begin, begin + np.maximum(sizes, 1)


class TextNetwork:
    """Hashed embeddings, filters of widths 1 to 3, max pooling and a logistic layer."""

    def __init__(self, buckets: int = 1 << 17, size: int = 12, filters: int = 8, seed: int = 3):
        random = np.random.default_rng(seed)
        self.embedding = random.normal(0, 0.01, (buckets, size)).astype(np.float32)
        self.embedding[0] = 0
        self.filters = [random.normal(0, 0.4, (w, size, filters)).astype(np.float32) for w in _WIDTHS]
        self.bias = np.zeros((len(_WIDTHS), filters), dtype=np.float32)
        self.out = random.normal(0, 0.3, len(_WIDTHS) * filters).astype(np.float32)
        self.offset = np.zeros(1, dtype=np.float32)
        self.shift = 0.0  # moves the score's midpoint

    def _responses(self, rows: np.ndarray, k: int, table: list[np.ndarray] | None = None) -> np.ndarray:
        """Responses of the filters of one width at every position."""
        n = len(rows) - _GAP
        parts = (table[j][rows[j : j + n]] if table else self.embedding[rows[j : j + n]] @ w for j, w in enumerate(self.filters[k]))
        return sum(parts) + self.bias[k]

    def tables(self) -> list[list[np.ndarray]]:
        """Every embedding multiplied with every filter row, which turns filters into look-ups."""
        return [[self.embedding @ part for part in w] for w in self.filters]

    def scores(self, rows: np.ndarray, first: np.ndarray, last: np.ndarray, tables: list[list[np.ndarray]]) -> np.ndarray:
        """A score from 0 to 1 for each text."""
        bounds = np.column_stack([first, last]).ravel()
        padded = np.append(rows, np.zeros(_GAP + 1, dtype=rows.dtype))
        best = [np.maximum.reduceat(self._responses(padded, k, tables[k]), bounds)[0::2] for k in range(len(_WIDTHS))]
        logit = np.maximum(np.concatenate(best, axis=1), 0) @ self.out + self.offset[0] - self.shift
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -40, 40)))

    def values(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.out, self.offset]

    def take(self, flat: np.ndarray) -> None:
        """Set all values from one array."""
        for value in self.values():
            value[...] = flat[: value.size].reshape(value.shape)
            flat = flat[value.size :]

    def begin(self, counts: np.ndarray, n: np.ndarray, least: int = 5) -> None:
        """Start from the numbers of texts of each class that hold each word; ``n`` are the classes' sizes.

        Words of fewer than ``least`` texts are left out, as they would only be learned by heart. The
        others begin with how unevenly they are spread over the classes as their first component.
        """
        n = n[:, None]
        share = counts.sum(0) / n.sum()
        spread = np.sqrt(share * (1 - share) * (1 / n).sum() + 1e-4)
        self.embedding[:, 0] = 0.1 * (counts[1] / n[1] - counts[0] / n[0]) / spread
        self.known = counts.sum(0) >= least
        self.known[0] = False
        self.embedding[~self.known] = 0

    def fit(self, texts: list[np.ndarray], labels: np.ndarray, n: np.ndarray, epochs: int = 5, rate: float = 0.05, batch: int = 32) -> None:
        """Adagrad on the logistic loss; both classes, of ``n`` texts in all, weigh the same.

        At each step half of the words are hidden, so that a score does not hang on one word.
        """
        weight = (0.5 * n.sum() / n)[labels]
        values = self.values()
        sums = [np.full_like(v, 1e-4) for v in values]
        random = np.random.default_rng(9)
        orders = (random.permutation(len(texts)) for _ in range(epochs))
        for chosen in (part for order in orders for part in np.array_split(order, max(1, len(texts) // batch))):
            grads = [None, *(np.zeros_like(v) for v in values[1:])]
            touched, pushes = [], []
            for t in chosen:
                shown = self.known[texts[t]] & (random.random(len(texts[t])) < 0.5)
                rows = np.append(texts[t] * shown, np.zeros(_GAP, dtype=np.int64))
                found = [self._responses(rows, k) for k in range(len(_WIDTHS))]
                at = [r.argmax(0) for r in found]
                top = np.concatenate([r[a, np.arange(len(a))] for r, a in zip(found, at)])
                pooled = np.maximum(top, 0)
                p = 1 / (1 + np.exp(-np.clip(pooled @ self.out + self.offset[0], -40, 40)))
                error = (p - labels[t]) * weight[t] / len(chosen)
                grads[-1] += error
                grads[-2] += error * pooled
                back = (error * self.out * (top > 0)).reshape(len(_WIDTHS), -1)
                grads[-3] += back
                for k, w in enumerate(self.filters):
                    for j in range(len(w)):
                        seen = rows[at[k] + j]
                        grads[1 + k][j] += self.embedding[seen].T * back[k]
                        touched.append(seen)
                        pushes.append(back[k][:, None] * w[j].T)
            seen, inverse = np.unique(np.concatenate(touched), return_inverse=True)
            push = np.zeros((len(seen), self.embedding.shape[1]), dtype=np.float32)
            np.add.at(push, inverse, np.concatenate(pushes))
            push[seen == 0] = 0
            sums[0][seen] += push**2
            self.embedding[seen] -= rate * push / np.sqrt(sums[0][seen])
            for value, total, grad in zip(values[1:], sums[1:], grads[1:]):
                total += grad**2
                value -= rate * grad / np.sqrt(total)


def best_threshold(scores: np.ndarray, hits: np.ndarray, sizes: np.ndarray) -> float:
    """The score that parts the labels with the highest F1; in the middle of the gap it lies in. ``sizes`` texts
    have each of the different ``scores``, and ``hits`` of them are toxic."""
    order = np.argsort(-scores, kind="stable")
    scores, hits = scores[order], np.cumsum(hits[order])
    k = int((2 * hits / (np.cumsum(sizes[order]) + max(hits[-1], 1))).argmax())
    return float((scores[k] + (scores[k + 1] if k + 1 < len(scores) else 0.0)) / 2)


def labelled_texts(docs: DataFrame, labels: DataFrame, buckets: int) -> DataFrame:
    """``(key, rows, lang, toxic)`` of every different text that has a label: its hash and its embedding rows.

    Hashes and labels alone choose one document for each text; only chosen texts are encoded and shuffled."""
    docs = docs.where("text is not null").select("doc_id", "text", "lang", F.xxhash64("text").alias("key"))
    rows = docs.select("doc_id", "key", "lang").join(labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.avg("toxic").alias("toxic")), "doc_id")
    found = rows.groupBy("key").agg(F.min("doc_id").alias("doc_id"), F.min("lang").alias("lang"), F.round(F.avg("toxic")).cast("int").alias("toxic"))
    mark = F.xxhash64("doc_id", "key").alias("mark")
    found = stored(found.select("key", mark, "lang", "toxic"), "toxicity-chosen")
    bitmap = docs.sparkSession.sparkContext.broadcast(membership(found, "mark").words)

    def encode(batches):
        for batch in batches:
            batch = batch.filter(pa.array(Membership(bitmap.value).has(batch.column("mark").to_numpy())))
            done = 0
            for rows, first, last in word_rows(batch.column("text"), buckets):
                texts = pa.array([rows[a:b].astype(np.int32) for a, b in zip(first, last)], pa.list_(pa.int32()))
                own = batch.slice(done, len(first))
                yield pa.RecordBatch.from_arrays([*own.columns[:2], texts], ["key", "mark", "rows"])
                done += len(first)

    coded = docs.select("key", mark, "text").mapInArrow(encode, "key long, mark long, rows array<int>")
    return coded.join(found, ["key", "mark"]).dropDuplicates(["key", "mark"]).select("key", "rows", "lang", "toxic")


def _texts(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    return [x.values.to_numpy().astype(np.int64) for x in table["rows"]], table["toxic"].to_numpy()


def _sliced(values: np.ndarray, half: int) -> pa.Table:
    parts = [x.tobytes() for x in np.array_split(values.ravel(), _SLICES)]
    return pa.table({"part": pa.array(range(half * _SLICES, (half + 1) * _SLICES), pa.int32()), "data": pa.array(parts, pa.binary())})


def _summed(slices: DataFrame, kind: type) -> np.ndarray:
    """Per half, the sum of arrays of one size that tasks return by :func:`_sliced`, added up slice by slice."""

    def add(key, table):
        # In a fixed order, so that a rerun gives the same sum.
        total = sum(np.frombuffer(x, dtype=kind).astype(np.float64) for x in sorted(table["data"].to_pylist()))
        return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "data": pa.array([total.tobytes()], pa.binary())})

    found = slices.groupBy("part").applyInArrow(add, _SLICE).collect()
    found = [np.frombuffer(r["data"]) for r in sorted(found, key=lambda r: r["part"])]
    return np.concatenate(found).reshape(len(found) // _SLICES, -1)


def train(docs: DataFrame, labels: DataFrame, share: int = 6000, buckets: int = 1 << 17) -> tuple[TextNetwork, dict[str | None, float]]:
    """Fit on every different text of ``docs`` ``(doc_id, text, lang)`` that ``labels`` ``(doc_id, toxic)`` cover.

    However often a text is repeated it counts once, with the label that most of its copies have. Texts are
    dealt by their hashes into two halves, and these into shares of about ``share``. From one and the same start
    for its half, a network is trained on each share in a task of its own. Their mean is the half's network, and
    the mean of both halves is the result.

    Returns the network and the rejecting score by language; key None holds for all others. These come from the
    scores that all texts get from the network of the half they are not in. Rows without text or label are not
    used. If a half lacks one kind of label, all texts form one half, which scores itself. Without both kinds of
    labels the network is untrained and nothing is rejected.
    """
    spark = docs.sparkSession
    ship_package(spark)
    coded = stored(labelled_texts(docs, labels, buckets).withColumn("half", F.pmod("key", F.lit(2)).cast("int")), "toxicity-texts")
    sizes = {(r["half"], r["toxic"]): r["n"] for r in coded.groupBy("half", "toxic").agg(F.count("*").alias("n")).collect()}
    shown = np.array([[sizes.get((half, x), 0) for x in (0, 1)] for half in (0, 1)])
    if not shown.all():
        coded, shown = coded.withColumn("half", F.lit(0)), shown.sum(0, keepdims=True)
    network = TextNetwork(buckets)
    if not shown.all():
        network.shift = 40.0
        return network, {None: 1.1}
    shares = -(-int(shown.sum(1).max()) // share)

    def count(batches):
        total = np.zeros((len(shown), 2, buckets))
        for batch in batches:
            for half, text, label in zip(batch.column("half").to_numpy(), *_texts(pa.Table.from_batches([batch]))):
                total[half, label, np.unique(text)] += 1
        for half, counts in enumerate(total):
            yield from _sliced(counts, half).to_batches()

    halves = [copy.deepcopy(network) for _ in shown]
    for own, counts, n in zip(halves, _summed(coded.select("half", "rows", "toxic").mapInArrow(count, _SLICE), np.float64), shown):
        own.begin(counts.reshape(2, -1), n)
    start = spark.sparkContext.broadcast(halves)

    def fit(key, table):
        half = key[0].as_py()
        own = copy.deepcopy(start.value[half])
        own.fit(*_texts(table.sort_by("key")), shown[half])
        return _sliced(np.concatenate([np.ones(1, np.float32), *[v.ravel() for v in own.values()]]), half)

    dealt = coded.select("half", F.pmod(F.shiftright("key", 8), F.lit(shares)).alias("share"), "key", "rows", "toxic")
    total = _summed(dealt.groupBy("half", "share").applyInArrow(fit, _SLICE), np.float32)
    means = total[:, 1:] / total[:, :1]
    for own, mean in zip(halves, means):
        own.take(mean)
    network.take(means.mean(0))

    def scored(half: int) -> DataFrame:
        """The texts of one half by the network of the other."""
        model = spark.sparkContext.broadcast(halves[len(halves) - 1 - half])

        def score(batches):
            tables = model.value.tables()
            for batch in batches:
                scores = [model.value.scores(t, np.array([0]), np.array([len(t)]), tables)[0] for t in _texts(pa.Table.from_batches([batch]))[0]]
                odds = 1 / np.clip(np.array(scores, dtype=float), 1e-15, 1 - 1e-15) - 1
                places = pa.array(np.round(-np.log(odds) * _STEPS).astype(np.int64))
                yield pa.RecordBatch.from_arrays([places, batch.column("lang"), batch.column("toxic")], ["place", "lang", "toxic"])

        return coded.where(F.col("half") == half).select("rows", "lang", "toxic").mapInArrow(score, "place long, lang string, toxic int")

    checked = reduce(DataFrame.union, [scored(half) for half in range(len(halves))])
    # As many rows as there are different scores, however many texts there are.
    found = stored(checked.groupBy("lang", "place").agg(F.sum("toxic").alias("hits"), F.count("*").alias("n")), "toxicity-scores")

    def limit(rows: DataFrame, shift: float) -> float:
        table = rows.groupBy("place").agg(F.sum("hits").alias("hits"), F.sum("n").alias("n")).orderBy("place").toArrow()
        place, hits, n = (table[c].to_numpy().astype(np.float64) for c in ("place", "hits", "n"))
        return best_threshold(1 / (1 + np.exp(shift - place / _STEPS)), hits, n)

    middle = np.clip(limit(found, 0.0), 1e-6, 1 - 1e-6)
    network.shift = float(np.log(middle / (1 - middle)))
    limits = {None: 0.5}
    known = found.where("lang is not null").groupBy("lang").agg(F.sum("hits").alias("hits")).where("hits >= 20")
    for row in known.orderBy("lang").collect():
        limits[row["lang"]] = limit(found.where(F.col("lang") == row["lang"]), network.shift)
    return network, limits


def score_toxicity(
    docs: DataFrame, network: TextNetwork, limits: dict[str | None, float], text_column: str = "text", lang_column: str = "lang"
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, of the whole text alone), ``predicted`` (1 from 0.5) and
    ``rejected`` (from the limit of the row's language; unknown and null languages use the general one).

    Null and empty texts are scored as texts without words. All rows stay; added columns replace input
    columns of the same name.
    """
    ship_package(docs.sparkSession)
    model = docs.sparkSession.sparkContext.broadcast(network)
    others = [c for c in docs.columns if c not in ("score", "predicted", "rejected")]
    rows, at = with_input(docs, others, text_column)

    def score(batches):
        tables = model.value.tables()
        for batch in batches:
            found = [model.value.scores(*chunk, tables) for chunk in word_rows(batch.column(at), len(model.value.embedding))]
            scores = np.concatenate(found) if found else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(others)], pa.array(scores)], [*others, "score"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.schema if f.name in others)
    scored = rows.mapInArrow(score, fields + "score double")
    limit = F.lit(limits[None])
    for lang in sorted(x for x in limits if x is not None):
        limit = F.when(F.col(lang_column) == lang, limits[lang]).otherwise(limit)
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")).withColumn("rejected", F.col("score") >= limit)
