"""Phrase mining against a plain count of all phrases. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cadence.llm.collocations import mine_collocations

DOCS = "text string, lang string, phrase string, n string"


def expected(rows: list[tuple], least: int, most: int) -> list[tuple]:
    out = []
    counts: dict[str, Counter] = {}
    for text, lang, *_ in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        kept = []
        for p, a in candidates.items():
            if any(len(q) > len(p) and 100 * c >= 80 * a and any(q[i : i + len(p)] == p for i in range(len(q))) for q, c in candidates.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = ["the", "The", "of", "été", "a", *[f"w{k}" for k in range(25)]]
    weights = [30, 10, 15, 5, 5, *[1] * 25]
    fixed = ["new york city", "of the w1 w2", "ice cream", "the of the of"]
    rows = []
    for _ in range(150):
        parts = [rng.choice(fixed) if rng.random() < 0.2 else rng.choices(words, weights)[0] + rng.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(rng.randrange(60))]
        rows.append((" ".join(parts), rng.choice(["en", "en", "de", None]), "x", "y"))
    return [*rows, (None, "en", "x", "y"), ("", None, "x", "y"), ("  \t.", "fr", "x", "y"), ("b" * 70_000 + " c", "en", "x", "y"), rows[0], rows[0]]


@pytest.mark.parametrize("held,places,most", [(800_000, None, 2000), (50, 7, 9), (300, 40, 2000)])
def test_collocations_match_a_plain_count(spark, held, places, most):
    rows = made_up(held)
    found = mine_collocations(spark.createDataFrame(rows, DOCS).repartition(3), least=5, most=most, most_held=held, places=places)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(rows, 5, most)


def test_collocations_of_an_empty_table(spark):
    assert mine_collocations(spark.createDataFrame([], DOCS)).count() == 0
