"""Near-duplicate joins and repeated-text removal against brute-force versions. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from cadence.llm.frames import connected_components
from cadence.llm.repeated_text import cut_repeats
from cadence.llm.shingle_join import link_similar_texts

DOCS = "doc_id long, text string, size string"


def components(links: dict[int, set[int]]) -> dict[int, int]:
    out = {}
    for start in sorted(links):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in out:
                out[node] = start
                todo.extend(links[node])
    return out


def made_up_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    for _ in range(80):
        copy = rng.choice(texts).split()
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy))
    return texts + ["One two", "one TWO", "one", "", "  \n ", "tab\tand\x0bblank"]


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_texts_match_all_pairs(spark, width, percent):
    texts = dict(enumerate(made_up_texts(width)))
    sets = {}
    for k, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        sets[k] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    links = {a: {b for b in sets if b != a and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0} for a in sets}
    found = link_similar_texts(spark.createDataFrame([(k, t, "x") for k, t in texts.items()], DOCS), width=width, percent=percent)
    expected = components(links)
    assert {(r.id, r["size"], r.component) for r in found.collect()} == {(k, len(sets[k]), expected[k]) for k in sets}


def test_similar_texts_of_odd_rows(spark):
    long = " ".join(f"n{k}" for k in range(20_000))
    rows = [(1, None, "x"), (2, "a b c", "x"), (2, "a b c", "x"), (None, "a b c", None), (None, "alone here", "x"), (7, long, "x"), (5, long + " end", "x")]
    found = sorted(map(tuple, link_similar_texts(spark.createDataFrame(rows, DOCS)).collect()), key=str)
    assert found == sorted([(1, 0, 1), (2, 1, 2), (2, 1, 2), (None, 1, 2), (None, 1, None), (7, 19_996, 5), (5, 19_997, 5)], key=str)
    assert link_similar_texts(spark.createDataFrame([], DOCS)).count() == 0


def test_connected_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(10, 60)] + [(100, k) for k in range(101, 160)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(k, 10) for k in range(10, 61)} | {(k, 100) for k in range(100, 160)}


def brute_force_cut(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k : k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(d), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return out


def test_cut_repeats_matches_brute_force(spark):
    rng = random.Random(4)

    def noise(n: int) -> str:
        return "".join(rng.choices("abcdefghij é", k=n))

    passages = [noise(n) for n in (199, 205, 300, 450)]
    texts = [noise(rng.randint(0, 400)) + rng.choice(passages) + noise(rng.randint(0, 300)) for _ in range(30)]
    texts += ["z" * 500, "ab" * 150, texts[0], None, "", None, noise(200), passages[1][3:] + "!", "short"]
    docs = spark.createDataFrame([(k, t, "kept as it is") for k, t in enumerate(texts)], "doc_id long, text string, n_words string")
    found = {r.doc_id: r for r in cut_repeats(docs).collect()}
    assert [tuple(found[k][c] for c in ("n_bytes", "n_removed", "n_spans", "kept_sha256")) for k in range(len(texts))] == brute_force_cut(texts, 200)
    assert found[len(texts) - 1].kept == "short" and found[0].n_words == "kept as it is"


def test_cut_repeats_of_an_empty_table(spark):
    assert cut_repeats(spark.createDataFrame([], DOCS)).count() == 0


def test_columns_named_like_inner_ones_survive_cutting(spark):
    docs = spark.createDataFrame([(k, "same text " * 40, "a", "b") for k in range(2)], "doc_id long, text string, key string, spans string")
    assert [(r.key, r.spans, r.kept) for r in cut_repeats(docs).collect()] == [("a", "b", "")] * 2
