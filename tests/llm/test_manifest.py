"""Merkle manifest against a plain tree of hashlib digests. All rows are made up."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from cadence.llm.manifest import build_manifest, folded, proof_digest

SCHEMA = "doc_id long, text string, lang string, position string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    texts = [None if v is None else str(v) for v in row]
    return sha(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def proofs(leaves: list[str], fanout: int) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of every leaf from the bottom up."""
    found, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for k, at in enumerate(places):
            run = at // fanout * fanout
            found[k] += nodes[run:at] + nodes[at + 1 : run + fanout]
            places[k] = at // fanout
        nodes = [sha(*nodes[k : k + fanout]) for k in range(0, len(nodes), fanout)]
    return nodes[0], found


def expected(rows: list[tuple], fanout: int) -> list[tuple]:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r[:3]))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [proofs([leaf(r[:3]) for r in groups[g]], fanout) for g in names]
    root, upper = proofs([t[0] for t in trees], fanout)
    return [
        (row[0], leaf(row[:3]), subroot, root, sha(*own, *above))
        for name, (subroot, siblings), above in zip(names, trees, upper)
        for row, own in zip(groups[name], siblings)
    ]


def made_up(sizes: dict) -> list[tuple]:
    return [(k * 7 % 1009 if lang != "xx" else None, f"text {k} é{k % 3}" if k % 11 else None, lang, "p") for lang, n in sizes.items() for k in range(n)]


@pytest.mark.parametrize(
    "sizes,fanout",
    [({"en": 131, None: 9, "de": 8, "é": 1, "": 2, "xx": 3}, 8), ({"a": 5, "b": 1, "c": 17}, 2), ({f"l{k}": k for k in range(1, 12)}, 3)],
)
def test_manifest_matches_a_plain_tree(spark, sizes, fanout):
    rows = made_up(sizes)
    rows += rows[:2]
    found = build_manifest(spark.createDataFrame(rows, SCHEMA), ["doc_id", "text", "lang"], fanout=fanout, keep=["text"])
    path = F.col("path")
    found = found.select("id", "leaf", "subroot", "root", proof_digest(path), folded(F.col("leaf"), path).alias("again"), folded(F.lit("0"), path).alias("other")).collect()
    assert sorted([tuple(r)[:5] for r in found], key=str) == sorted(expected(rows, fanout), key=str)
    assert all(r.again == r.root != r.other for r in found)


def test_manifest_of_one_row_and_of_none(spark):
    one = build_manifest(spark.createDataFrame([(1, "a", None, None)], SCHEMA), ["text"]).first()
    assert one["leaf"] == one["subroot"] == one["root"] == sha("1:a") and one["path"] == []
    assert build_manifest(spark.createDataFrame([], SCHEMA), ["text"]).count() == 0
