"""Closed syncmers against their definition, and what they promise. All texts are made up."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from cadence.llm.syncmers import anchors, compare_with_edits

DOCS = "doc_id long, text string, anchors string, id string"


def made_up(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["ab", "cde", "f", "été", "g.", "漢字"]) + str(rng.randrange(50)) for _ in range(n))


def test_anchors_are_the_runs_whose_least_inner_run_is_at_an_edge(spark):
    texts = [made_up(n, n) for n in (5, 6, 9, 40, 300)]
    for k, s in ((5, 2), (7, 3), (4, 1)):
        found = spark.createDataFrame([(t,) for t in texts], "text string").select("text", anchors(F.col("text"), k, s))
        found = dict(map(tuple, found.collect()))
        words = spark.createDataFrame([(t,) for t in texts], "text string").select(
            "text", F.expr(r"transform(regexp_extract_all(text, '[^\\s\\p{IsIdeographic}]+|\\p{IsIdeographic}', 0), w -> xxhash64(w))")
        )
        for text, hashes in words.collect():
            starts = range(len(hashes) - k + 1)
            runs = spark.createDataFrame([(i, j, hashes[i + j : i + j + s], hashes[i : i + k]) for i in starts for j in range(k - s + 1)] or [(0, 0, [0] * s, [0] * k)], "i int, j int, inner array<long>, run array<long>")
            mixed = F.col("inner")[0] if s == 1 else None
            for n in range(1, s):
                mixed = F.xxhash64(F.col("inner")[0] if mixed is None else mixed, F.col("inner")[n])
            rows = runs.select("i", "j", mixed.alias("h"), F.hash(*[F.col("run")[n] for n in range(k)]).alias("anchor")).collect()
            expected = []
            for i in starts:
                inner = {r.j: r.h for r in rows if r.i == i}
                if min(inner.values()) in (inner[0], inner[k - s]):
                    expected.append(next(r.anchor for r in rows if r.i == i))
            assert found[text] == expected or (not expected and len(found[text]) == 1)


def test_edits_and_order_of_documents(spark):
    rows = [(k * 3, made_up(30 + 13 * k, k), "x", "y") for k in range(30)] + [(91, made_up(43, 1), "x", "y"), (-5, None, None, None), (1, "", "x", "y"), (2, "odd one", "x", "y"), (4, "b" * 70_001, "x", "y")]
    found = {r["id"]: r for r in compare_with_edits(spark.createDataFrame(rows, DOCS).repartition(3)).collect()}
    order = sorted(rows, key=lambda r: -r[0])
    assert len(found) == len(rows)
    for row, after in zip(order, order[1:] + order[:1]):
        text, follower = row[1] or "", after[1] or ""
        half = len(text) // 2
        edited, r = text[: len(text) - half] + follower[:half], found[row[0]]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (text == edited)
        if len(text) > 400 and len(follower) > half:
            assert 0.2 < r["near_edited"] < 0.5 and r["near_next"] < 0.1
            assert r["stretch"]["from"] == 1 and r["stretch"]["to"] < 0.6 * len(r["fingerprint"]) / 8
    assert found[91]["fingerprint"] == found[3]["fingerprint"]
    assert found[-5]["near_edited"] == 1.0 and found[-5]["fingerprint"] == ""


def test_fingerprints_of_repeated_rows_and_of_an_empty_table(spark):
    rows = [(1, "one two", "x", "y")] * 3 + [(None, "three four", "x", "y"), (None, None, "x", "y"), (7, "five six", "x", "y")]
    found = compare_with_edits(spark.createDataFrame(rows, DOCS)).collect()
    assert len(found) == len(rows) and len({tuple(r) for r in found if r["id"] == 1}) == 1
    assert {r["edited_sha256"] for r in found if r["id"] == 7} == {hashlib.sha256(b"fiveone ").hexdigest()}
    assert compare_with_edits(spark.createDataFrame([], DOCS)).count() == 0
