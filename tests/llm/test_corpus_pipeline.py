"""Each stage of the corpus pipeline on a small corpus. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(5000)}" for _ in range(n))


def corpus(spark, texts):
    rows = [(k, t, "en", "ab"[k % 2], None if t is None else len(t), "kept", "too") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_toxic_documents_go_and_clean_ones_stay(spark, tmp_path):
    texts = [words(k, 30) + " nastyone" * (k % 4 == 0) for k in range(600)] + [None, ""]
    docs = corpus(spark, texts)
    labels = [(k, int(k % 4 == 0)) for k in range(400)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rows = pipeline.reject_toxic(spark, docs, str(tmp_path))
    assert rows.schema.simpleString() == docs.schema.simpleString()
    kept = {r.doc_id for r in rows.collect()}
    toxic = set(range(400, 600, 4))
    assert len(kept & toxic) <= 5 and len(set(range(400, 600)) - toxic - kept) <= 8


def test_one_of_similar_documents_stays(spark):
    long = words(1, 100)
    docs = corpus(spark, [long, long, long + " more", words(2, 100), None, ""])
    kept = [r.doc_id for r in pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert len(kept) == 4 and {3, 4, 5} <= set(kept)


def test_repeated_passages_are_cut(spark):
    shared = words(3, 60)
    docs = corpus(spark, [f"one {shared} end", f"two {shared} fin", words(4, 60), None])
    rows = {r.doc_id: r for r in pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert [rows[k].text for k in (2, 3)] == [words(4, 60), None]
    assert all(shared not in rows[k].text and rows[k].n_chars == len(rows[k].text) for k in (0, 1))
    assert {(r["size"], r["score"]) for r in rows.values()} == {("kept", "too")}


def test_sources_are_mixed_by_repeating_rows(spark):
    docs = corpus(spark, [words(k, 50) for k in range(200)])
    rows = pipeline.mix_by_source(spark, docs, "").collect()
    taken = {s: sum(r.source == s for r in rows) for s in "ab"}
    # All words times 1.5, shared 3 to 1, but no source more than twice: 200 and 100 documents.
    assert taken == {"a": pytest.approx(200, abs=1), "b": pytest.approx(100, abs=1)}
    assert {(r["size"], r["score"]) for r in rows} == {("kept", "too")}


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_every_document_is_encoded(spark):
    docs = corpus(spark, [words(1, 20), "", None, words(1, 20)])
    rows = pipeline.encode_pieces(spark, docs, "")
    found = {r.doc_id: r for r in rows.collect()}
    assert "text" not in rows.columns and set(found) == {0, 1, 2, 3}
    assert [v for v in found[0] if isinstance(v, list)] == [v for v in found[3] if isinstance(v, list)] != []
