"""Texts as pieces of a SentencePiece vocabulary, with the n best segmentations, and back.

All segmentations of a word form a lattice. A forward pass gives the lowest cost of reaching each
position. This is exactly what is still missing to a path that grows backwards from the word's end,
so an A* search led by it yields the best segmentation first, then the second, and so on.

Most words only need their best segmentation and the gap to the second. Both come from a forward
and a backward pass, which run over many words at once; the search is left to the words that change.

No piece reaches from one word into the next. A text's best segmentation is therefore made of its
words' best ones, and its next best ones differ only in the words where a change costs least.

Blanks are kept as they are, a blank is put before the text, and characters without a piece are
spelled in bytes, so that decoding gives back every text exactly.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate, chain, count, islice, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from cadence.llm.frames import with_input
from cadence.session import ship_package

_WORD = re.compile(r" *[^ \n]+| +|\n+")
_CACHED = 5 << 20
_AT_ONCE = 1 << 20
_ROWS = 256
_LONG = 64
_FAR = 1 << 60
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_ALTERNATIVES = "array<struct<extra: double, changes: array<struct<at: int, dropped: int, pieces: array<int>>>>>"


def default_model() -> str:
    """The vocabulary file ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class Vocabulary:
    """Pieces with their costs, in millionths so that sums are exact.

    A cost is a piece's negative log-probability. Vocabularies of merges hold ranks instead; there
    the piece of rank ``r`` is taken to have a probability in proportion to ``1 / (r + 2)``. A byte
    costs 10 more than the rarest piece.
    """

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(len(model))
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {k for k in ids if model.is_control(k) or model.is_unknown(k) or model.is_unused(k) or model.is_byte(k)}
        names = {k: model.id_to_piece(k).replace("▁", " ") for k in ids if k not in special}
        scores = {k: model.get_score(k) for k in names}
        if all(score.is_integer() for score in scores.values()):
            scores = {k: -math.log(rank + 2) for rank, k in enumerate(names)}
        whole = {name: (round(-1e6 * scores[k]), (k,)) for k, name in names.items() if _WORD.fullmatch(name)}
        self.byte_cost = max(cost for cost, _ in whole.values()) + 10_000_000
        # Beginnings of pieces are in the table too, without a cost: a search ends where none is left.
        self.costs = {name[:k]: None for name in whole for k in range(1, len(name))} | whole
        self._index()
        self.spelling = [b""] * len(model)
        for k, name in names.items():
            self.spelling[k] = name.encode()
        for b, k in enumerate(self.bytes):
            self.spelling[k] = bytes([b])

    def _index(self) -> None:
        """Hashes of all pieces and their beginnings, sorted, for look-ups of many strings at once."""
        hashes = {"": 0}
        for name in sorted(self.costs, key=len):
            hashes[name] = (hashes[name[:-1]] + ord(name[-1])) * int(_FACTOR) % 2**64
        keys = np.array([hashes[name] for name in self.costs], dtype=np.uint64)
        order = np.argsort(keys)
        found = [self.costs[name] or (-1, (0,)) for name in self.costs]
        self.keys = keys[order]
        self.key_costs = np.array([cost for cost, _ in found])[order]
        self.key_pieces = np.array([ids[0] for _, ids in found])[order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def _arcs(self, chars: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, ...]:
        """Start, end, cost and id of every piece in the characters of several words, of which ``left``
        are left in the word from each position."""
        at, keys, size, found = np.arange(len(chars)), np.zeros(len(chars), dtype=np.uint64), 0, []
        while len(at):
            keys = (keys + chars[at + size]) * _FACTOR
            size += 1
            near = self.maybe[(keys >> np.uint64(44)).astype(np.int64)]
            at, keys = at[near], keys[near]
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[place] == keys
            at, keys, place = at[hit], keys[hit], place[hit]
            whole = self.key_costs[place] >= 0
            found.append((at[whole], at[whole] + size, self.key_costs[place[whole]], self.key_pieces[place[whole]]))
            more = left[at] > size
            at, keys = at[more], keys[more]
        return tuple(np.concatenate(column) for column in zip(*found))

    def best(self, words: list[str]) -> tuple[list[tuple[int, ...]], list[int]]:
        """The best segmentation of each word, and what the second costs more."""
        encoder = Encoder(self, 1)
        found = [tuple(pieces.tolist()) for pieces in encoder.segment([[word] for word in words])[0]]
        return found, encoder.gaps[[encoder.numbers[word] for word in words]].tolist()

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The pieces of all words' best segmentations in a row, how many each word has, and what its second
        best costs more. Words that need bytes have no pieces here."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        chars = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
        ends, word = np.cumsum(sizes), np.repeat(np.arange(len(words)), sizes)
        start, end, cost, piece = self._arcs(chars, ends[word] - np.arange(len(chars)))
        owner = word[start]
        first, last = ends - sizes + np.arange(len(words)), ends + np.arange(len(words))
        start, end = start + owner, end + owner  # a word has one more position than characters

        def sweep(source: np.ndarray, target: np.ndarray, begin: np.ndarray, steps: np.ndarray) -> np.ndarray:
            """Lowest cost from ``begin`` to each position, taking the arcs by their targets' distance."""
            total = np.full(len(chars) + len(words), _FAR)
            total[begin] = 0
            order = np.argsort(steps, kind="stable")
            for arcs in np.split(order, np.flatnonzero(np.diff(steps[order])) + 1):
                np.minimum.at(total, target[arcs], total[source[arcs]] + cost[arcs])
            return total

        before, after = sweep(start, end, first, end - first[owner]), sweep(end, start, last, last[owner] - start)
        back = np.full(len(before), -1)
        tight = np.flatnonzero((before[start] + cost == before[end]) & (before[end] < _FAR))
        back[end[tight]] = tight
        used, at = np.zeros(len(start), dtype=bool), last[before[last] < _FAR]
        while len(at):
            used[back[at]] = True
            at = start[back[at]]
            at = at[back[at] >= 0]
        gaps = np.full(len(words), _FAR)
        np.minimum.at(gaps, owner[~used], (before[start] + cost + after[end])[~used])
        gaps = np.where(gaps < _FAR, gaps - before[last], _FAR)
        path = np.flatnonzero(used)
        path = path[np.argsort(start[path])]
        return piece[path], np.bincount(owner[path], minlength=len(words)), gaps

    def n_best(self, word: str, n: int) -> list[tuple[int, tuple[int, ...]]]:
        """The ``n`` cheapest segmentations of ``word`` (fewer if there are no more), cheapest first."""
        best = [0] + [1 << 62] * len(word)
        arcs: list[list[tuple[int, int, tuple[int, ...]]]] = [[] for _ in best]
        costs, size = self.costs, len(word)
        for start in range(size):
            so_far, end = best[start], start + 1
            while end <= size and (part := word[start:end]) in costs:
                if found := costs[part]:
                    arcs[end].append((start, *found))
                    if so_far + found[0] < best[end]:
                        best[end] = so_far + found[0]
                end += 1
            if not costs.get(word[start]):
                spelled = word[start].encode()
                cost = self.byte_cost * len(spelled)
                arcs[start + 1].append((start, cost, tuple(self.bytes[b] for b in spelled)))
                best[start + 1] = min(best[start + 1], so_far + cost)
        # Whole cost, position (so that equals go depth first), order of entry, cost so far, pieces.
        queue, entered, out = [(best[-1], len(word), 0, 0, None)], 0, []
        while queue and len(out) < n:
            _, at, _, cost, path = heapq.heappop(queue)
            if at == 0:
                pieces = []
                while path:
                    pieces.extend(path[0])
                    path = path[1]
                out.append((cost, tuple(pieces)))
            for start, step, ids in arcs[at]:
                entered += 1
                heapq.heappush(queue, (best[start] + step + cost, start, entered, step + cost, (ids, path)))
        return out


class Encoder:
    """Segments texts, remembering the words it has seen within a bound on their characters.

    Words are numbered, so that all else about them is kept in arrays: where the pieces of each begin, how many
    they are, and what its second best segmentation costs more."""

    def __init__(self, vocabulary: Vocabulary, n: int):
        self.vocabulary, self.n = vocabulary, n
        self.nearest = lru_cache(1 << 12)(partial(vocabulary.n_best, n=n))
        self._forget()

    def _forget(self) -> None:
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.pieces = np.zeros(0, dtype=np.int32)
        self.first, self.sizes, self.gaps = (np.zeros(0, dtype=np.int64) for _ in range(3))
        self.cached = 0

    def encode(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray | None, list | None]]:
        """Pieces of each text's best segmentation, and what the next best ones change."""
        row = 0
        while row < len(texts):
            held, size = [], 0
            while row < len(texts) and size < _AT_ONCE:
                held.append(texts[row] and _WORD.findall(" " + texts[row]))
                size += len(texts[row] or "")
                row += 1
            pieces, cuts, gaps = self.segment([words or [] for words in held])
            for words, *found in zip(held, pieces, cuts, gaps):
                if words is None:
                    yield None, None
                else:
                    yield found[0], self._alternatives(words, *found) if self.n > 1 and words else []

    def segment(self, texts: list[list[str]]) -> tuple[list[np.ndarray], list[np.ndarray], list[np.ndarray]]:
        """For texts given as words: their pieces, where each word's pieces begin and the last one's end, and
        what each word's second best segmentation costs more."""
        if self.cached > _CACHED:
            self._forget()
        known = len(self.numbers)
        numbers = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(texts)), dtype=np.int64)
        self._learn(list(islice(reversed(self.numbers), len(self.numbers) - known))[::-1])
        sizes, gaps = self.sizes[numbers], self.gaps[numbers]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        pieces = self.pieces[np.arange(ends[-1]) + np.repeat(self.first[numbers] - ends[:-1], sizes)]
        bounds = list(pairwise(accumulate(map(len, texts), initial=0)))
        return [pieces[ends[a] : ends[b]] for a, b in bounds], [ends[a : b + 1] - ends[a] for a, b in bounds], [gaps[a:b] for a, b in bounds]

    def _learn(self, new: list[str]) -> None:
        """Add the segmentations of words that have just been numbered."""
        if not new:
            return
        lengths = np.fromiter(map(len, new), dtype=np.int64, count=len(new))
        short = np.flatnonzero(lengths <= _LONG)
        sizes, gaps = np.zeros((2, len(new)), dtype=np.int64)
        pieces = []
        if len(short):
            found, sizes[short], gaps[short] = self.vocabulary.segment([new[k] for k in short.tolist()])
            pieces.append(found)
        at = len(self.pieces) + sizes.sum()
        first = np.cumsum(sizes) - sizes + len(self.pieces)
        for k in np.flatnonzero(sizes == 0).tolist():  # long words, and those that need bytes
            (least, found), *second = self.vocabulary.n_best(new[k], 2)
            first[k], sizes[k], gaps[k] = at, len(found), second[0][0] - least if second else _FAR
            pieces.append(found)
            at += len(found)
        self.pieces = np.concatenate([self.pieces, *pieces]).astype(np.int32)
        self.first, self.sizes, self.gaps = (np.concatenate(x) for x in ((self.first, first), (self.sizes, sizes), (self.gaps, gaps)))
        self.cached += int(lengths.sum())

    def _alternatives(self, words: list[str], pieces: np.ndarray, cuts: np.ndarray, gaps: np.ndarray) -> list:
        """The n - 1 next best: only the n - 1 words with the smallest gaps can change in them."""
        chosen = range(len(gaps))
        if len(gaps) >= self.n:
            most = np.partition(gaps, self.n - 2)[self.n - 2]
            below = np.flatnonzero(gaps < most).tolist()
            chosen = sorted(below + np.flatnonzero(gaps == most)[: self.n - 1 - len(below)].tolist())
        found = [(0, ())]
        for k in chosen:
            nearest = self.nearest(words[k])
            at, end = int(cuts[k]), int(cuts[k + 1])
            own = tuple(pieces[at:end].tolist())
            least, others = nearest[0][0], [x for x in nearest if x[1] != own][: self.n - 1]
            changes = [(cost - least, (at, end - at, ids)) for cost, ids in others]
            longer = [(extra + more, (*made, change)) for extra, made in found for more, change in changes]
            found = heapq.nsmallest(self.n, found + longer, key=lambda x: x[0])
        return [
            {"extra": extra / 1e6, "changes": [{"at": at, "dropped": size, "pieces": ids} for at, size, ids in made]}
            for extra, made in found[1:]
        ]


def _append(docs: DataFrame, inputs: str, new: dict[str, str], work) -> DataFrame:
    """``docs`` with columns that ``work`` makes from column ``inputs``, a few rows at a time, as the results
    take much more memory than the texts while they are Python objects."""
    ship_package(docs.sparkSession)
    others = [f for f in docs.schema if f.name not in new]
    names = [f.name for f in others]
    rows, at = with_input(docs, names, inputs)

    def run(batches):
        made = work()
        for batch in (b.slice(k, _ROWS) for b in batches for k in range(0, b.num_rows, _ROWS)):
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(names)], *made(batch.column(at))], [*names, *new])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in others] + [f"`{c}` {kind}" for c, kind in new.items()]
    return rows.mapInArrow(run, ", ".join(fields))


def encode_texts(docs: DataFrame, model_file: str, n: int = 4, text_column: str = "text") -> DataFrame:
    """``docs`` with ``pieces``, the ids of each text's cheapest segmentation, and ``alternatives``.

    Alternatives are the next ``n - 1`` segmentations, cheapest first: ``extra`` is what each costs more,
    ``changes`` the pieces to put in place of ``dropped`` ones from position ``at`` of ``pieces``. An
    empty text has no pieces, a null text null ones. Rows stay as they are; the two columns replace
    others of that name. The model file is read on the driver only.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model_file))
    kind = pa.list_(pa.struct([("extra", pa.float64()), ("changes", pa.list_(pa.struct([("at", pa.int32()), ("dropped", pa.int32()), ("pieces", pa.list_(pa.int32()))])))]))

    def work():
        encoder = Encoder(vocabulary.value, n)

        def encode(texts):
            found = list(encoder.encode(texts.to_pylist()))
            return pa.array([p for p, _ in found], pa.list_(pa.int32())), pa.array([a for _, a in found], kind)

        return encode

    return _append(docs, text_column, {"pieces": "array<int>", "alternatives": _ALTERNATIVES}, work)


def decode_pieces(docs: DataFrame, model_file: str, pieces_column: str = "pieces", text_column: str = "text") -> DataFrame:
    """``docs`` with the text that each row's pieces spell, in ``text_column``. Null pieces give a null
    text; bytes that form no character become U+FFFD."""
    spelling = docs.sparkSession.sparkContext.broadcast(np.array(Vocabulary(model_file).spelling, dtype=object))

    def work():
        def decode(rows):
            spell = spelling.value
            texts = [b"".join(spell[row.values.to_numpy()].tolist())[1:].decode(errors="replace") if row.is_valid else None for row in rows]
            return (pa.array(texts, pa.string()),)

        return decode

    return _append(docs, pieces_column, {text_column: "string"}, work)
