"""Filtering, extraction, mixing, encoding and quotation linking. All texts, addresses and messages are made up."""

from __future__ import annotations

import itertools
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.llm import pieces
from cadence.llm.frames import with_input
from cadence.llm.main_text import extract_main_text, main_text
from cadence.llm.mixing import key_range, mix_sources, share_out
from cadence.llm.quotes import link_quotations, quote_levels
from cadence.llm.toxicity import best_threshold, labelled_texts, score_toxicity, train
from cadence.llm.url_filter import judge_urls

DOCS = "doc_id long, text string, lang string, score string"


def made_up_labelled(n: int, seed: int) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        words = [f"word{rng.randrange(400)}" for _ in range(rng.randint(5, 60))]
        toxic = k % 4 == 0
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["nastyone", "nastytwo", "nastythree"])
        rows.append((k, " ".join(words), rng.choice(["en", "de", None]), int(toxic)))
    return rows


def test_toxicity_on_held_out_texts(spark):
    rows = spark.createDataFrame(made_up_labelled(800, 1), "doc_id long, text string, lang string, toxic int")
    network, limits = train(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    held = made_up_labelled(200, 2)
    odd = [(1000, None, "en", "x"), (1001, "", None, "x"), (1002, "nastyone " * 50_000, "xx", "x")]
    docs = spark.createDataFrame([(k, t, lang, "x") for k, t, lang, _ in held] + odd, DOCS)
    found = {r.doc_id: r for r in score_toxicity(docs, network, limits).collect()}
    right = sum(found[k].predicted == toxic for k, _, _, toxic in held)
    assert right >= 190 and len(found) == 203
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found.values())
    assert found[1000].score == found[1001].score < 0.5 <= found[1002].score


def test_toxicity_learns_beside_a_text_with_very_many_copies(spark):
    rows = spark.createDataFrame(made_up_labelled(400, 1), "doc_id long, text string, lang string, toxic int")
    copies = rows.orderBy(F.xxhash64("text")).limit(1).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(500))))
    copied = rows.union(copies.withColumn("doc_id", F.col("n") + 1000).drop("n"))
    network, limits = train(copied.drop("toxic"), copied.select("doc_id", "toxic"), share=400)
    alone, same = train(rows.drop("toxic"), rows.select("doc_id", "toxic"), share=400)
    assert limits == same and limits[None] == 0.5
    assert network.shift == alone.shift and (network.embedding == alone.embedding).all()


def test_toxicity_learns_from_every_labelled_text(spark):
    rows = spark.createDataFrame(made_up_labelled(900, 1), "doc_id long, text string, lang string, toxic int")
    rare = [(1000 + k, f"a made up text {k} " + "rareslur" * (k % 2), "en", k % 2) for k in range(40)]
    rows = rows.union(spark.createDataFrame(rare, rows.schema))
    network, limits = train(rows.drop("toxic"), rows.select("doc_id", "toxic"), share=100)
    coded = labelled_texts(rows.drop("toxic"), rows.select("doc_id", "toxic"), 1 << 17)
    assert coded.count() == 940
    docs = spark.createDataFrame([(k, t, lang, "x") for k, t, lang, _ in made_up_labelled(200, 2)] + [(999, "some rareslur", "en", "x")], DOCS)
    found = {r.doc_id: r.predicted for r in score_toxicity(docs, network, limits).collect()}
    assert sum(found[k] == (k % 4 == 0) for k in range(200)) >= 185 and found[999] == 1


def test_toxicity_limits_come_from_every_labelled_text(spark):
    # A language gets its own limit from 20 toxic texts; it has 40 here.
    rows = spark.createDataFrame(made_up_labelled(160, 1), "doc_id long, text string, lang string, toxic int").withColumn("lang", F.lit("de"))
    _, limits = train(rows.drop("toxic"), rows.select("doc_id", "toxic"))
    assert set(limits) == {None, "de"}


def test_a_score_limit_counts_every_text_of_a_score():
    scores, toxic, texts = np.array([0.2, 0.9, 0.6, 0.4]), np.array([0, 50, 30, 20]), np.array([900, 50, 30, 200])
    assert best_threshold(scores, toxic, texts) == 0.5
    assert best_threshold(scores, toxic, np.array([900, 50, 30, 20])) == pytest.approx(0.3)


def test_toxicity_without_labels_rejects_nothing(spark):
    network, limits = train(spark.createDataFrame([], DOCS), spark.createDataFrame([], "doc_id long, toxic int"))
    docs = spark.createDataFrame([(1, "some text", "en", "x")], DOCS)
    assert [(r.predicted, r.rejected) for r in score_toxicity(docs, network, limits).collect()] == [(0, False)]
    assert score_toxicity(docs.limit(0), network, limits).count() == 0


PARAGRAPHS = ["A first paragraph of the article, long enough to be text.", "A second one &amp; its <b>bold</b>\n words follow here.", "The third paragraph closes the article with more words."]
PAGE = """<html><head><title>Title</title><style>p {color: red}</style></head><body>
<nav><ul><li><a href="/">Home</a></li><li><a href="/about">About us</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site, please accept them all now.</div>
<div id="content">%s</div>
<div class="comments"><p>A reader's comment that is quite long, longer than the paragraphs of the text.</p></div>
<form><label>Search</label><input></form><footer>All rights reserved by the made up company.</footer>
<script>var x = "<p>not text</p>";</script></body></html>"""


def test_main_text_leaves_the_article(spark):
    page = PAGE % "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    expected = "\n\n".join([PARAGRAPHS[0], "A second one & its bold words follow here.", PARAGRAPHS[2]])
    assert main_text(page) == expected
    rows = [(1, page, "x"), (2, None, "x"), (3, "", None), (4, "<div><p>never closed", "x"), (4, "<div><p>never closed", "x"), (5, "<!-- " * 1000, "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == sorted(
        [(1, expected, len(expected)), (2, "", 0), (3, "", 0), (4, "never closed", 12), (4, "never closed", 12), (5, "", 0)]
    )


ARTICLE = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
TEXT = "\n\n".join([PARAGRAPHS[0], "A second one & its bold words follow here.", PARAGRAPHS[2]])


@pytest.mark.parametrize("wrapper", ['div class="content-sidebar-wrap"', 'div class="has-sidebar"', 'div id="search-page"', 'div class="no-comments"', "form"])
@pytest.mark.parametrize("part", ["div", "article", "main"])
def test_main_text_in_wrappers_named_after_other_things(wrapper, part):
    content = f"<{wrapper}><{part}>{ARTICLE}</{part}><div class='sidebar'>Beside the text.</div></{wrapper.split()[0]}>"
    assert main_text(PAGE % content) == TEXT
    assert main_text(f"<body><{wrapper}>{PAGE % f'<{part}>{ARTICLE}</{part}>'}</{wrapper.split()[0]}></body>") == TEXT


def test_main_text_without_articles_of_others():
    comments = "".join(f'<li class="comment"><article>Comment {k}, one of very many.</article></li>' for k in range(40))
    teasers = '<div class="related"><article>Another story that might be of interest.</article></div>'
    for part in ("div", "article", "main"):
        assert main_text(PAGE % f'<{part}>{ARTICLE}{teasers}<ol class="comment-list">{comments}</ol></{part}>') == TEXT


@pytest.mark.parametrize("part", ["div", "article"])
def test_main_text_keeps_short_lines_between_hidden_elements(part):
    share, advert = '<div class="share">Share this</div>', '<div class="ad">Buy now</div>' * 3
    title = '<h1><a href="/1">Title</a></h1>' + share + '<p>By <a href="/ann">Ann Example</a></p>' + share
    links = '<div class="ad">Buy now</div><h3>Popular</h3>' + '<li><a href="/2">Another story</a></li>' * 5
    page = PAGE % f"<{part}>{title}{ARTICLE * 5}{advert}<p>The end.</p></{part}>{links}"
    assert main_text(page) == "\n\n".join(["Title", "By Ann Example", *[TEXT] * 5, "The end."])


def test_share_out_reshares_what_full_sources_cannot_take():
    assert share_out([100, 100, 100], [3, 1, 2], 300, 2.0) == [150.0, 50.0, 100.0]
    assert share_out([10, 100, 100], [3, 1, 2], 315, 2.0) == pytest.approx([20.0, 295 / 3, 590 / 3])
    assert share_out([0, 0], [1, 1], 0, 2.0) == [0, 0]


@pytest.mark.parametrize("quality", [0.1, 0.4, 1.0])
def test_no_range_of_sampling_keys_is_crowded(spark, quality):
    drawn = (F.col("id") + 0.5) / 20_000
    keys = spark.range(20_000).select(key_range(-F.ln(drawn) / quality, 64).alias("range"))
    assert keys.groupBy("range").count().agg(F.max("count")).first()[0] <= 0.38 / 64 * 20_000


def test_mixing_meets_targets(spark):
    rng = random.Random(8)
    rows = [(k, " ".join(["word"] * rng.randint(0, 40)), rng.choice(["a", "b", "b", "b", "c", None]), k) for k in range(3000)]
    rows += [(5000, None, "a", 0), (5001, "", "b", 0), (5002, "only", "tiny", 0), (5002, "only", "tiny", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(5)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows)
    assert sorted(found, key=str) == sorted(mix_sources(docs.repartition(3)).collect(), key=str)
    sizes = {s: sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in ("a", "b", "c", "tiny", None)}
    targets = dict(zip(sizes, share_out(list(sizes.values()), [3, 1, 2, 3, 1], 1.5 * sum(sizes.values()), 2.0)))
    for source, target in targets.items():
        own = [r for r in found if r.source == source]
        assert abs(sum(r.taken for r in own) - target) <= 40
        assert all(r.target == pytest.approx(target) and r.source_size == sizes[source] and r.taken <= 2 * r["size"] for r in own)
    assert mix_sources(docs.limit(0)).count() == 0


def test_urls_are_judged_by_rules_and_models(spark):
    good = [f"https://news.example.org/fr/story-{k}" for k in range(60)]
    bad = [f"http://win{k}.casino.net/cheap-pills?x={k}" for k in range(60)]
    odd = [None, "", "no scheme", "HTTP://A.ORG", "x://Sub.Example.NET/en/a#b", "x://example.net/en", "x://notexample.com/de/", "x://q.example.com/de/?z"]
    others = ["https://news.example.info/fr/story-7", "http://win7.casino.info/cheap-pills"]
    rows = list(enumerate(good + bad + odd + others + others))
    pages = spark.createDataFrame(rows, "page_id long, url string")
    found = {r.id: r for r in judge_urls(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()}
    assert len(found) == len(rows)
    assert all(found[k].verdict == ("allow" if k < 60 else "block") and found[k].rule for k in range(120))
    got = [(found[120 + k].host, found[120 + k].path, found[120 + k].rule) for k in range(8)]
    assert got == [("", "", None)] * 3 + [
        ("a.org", "", None), ("sub.example.net", "/en/a", "example.net/en/"), ("example.net", "/en", "net/"),
        ("notexample.com", "/de/", None), ("q.example.com", "/de/", "example.com/de/"),
    ]
    assert [found[k].verdict for k in range(128, 132)] == ["allow", "block"] * 2
    assert judge_urls(pages.limit(0), ["net/"], ["org/fr/"]).count() == 0


@pytest.fixture(scope="module")
def vocabulary() -> pieces.Vocabulary:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return pieces.Vocabulary(pieces.default_model())


def all_costs(vocabulary: pieces.Vocabulary, word: str) -> list[int]:
    costs = []
    for cuts in itertools.product([False, True], repeat=len(word) - 1):
        edges = [0, *(k + 1 for k, cut in enumerate(cuts) if cut), len(word)]
        parts = [vocabulary.costs.get(word[a:b]) for a, b in itertools.pairwise(edges)]
        if all(parts):
            costs.append(sum(cost for cost, _ in parts))
    return sorted(costs)


def test_n_best_segmentations_match_all_segmentations(vocabulary):
    for word in (" lattice", " unbelievable", "aaaaaaaa", " Straße", "x"):
        found = vocabulary.n_best(word, 6)
        assert [cost for cost, _ in found] == all_costs(vocabulary, word)[:6]
        assert len(set(found)) == len(found)
        assert all(b"".join(vocabulary.spelling[k] for k in ids).decode() == word for _, ids in found)
        (best,), (gap,) = vocabulary.best([word])
        assert best in [ids for cost, ids in found if cost == found[0][0]]
        assert len(found) < 2 or gap == found[1][0] - found[0][0]


def test_words_are_segmented_once(vocabulary, monkeypatch):
    segment, learned = vocabulary.segment, []
    monkeypatch.setattr(vocabulary, "segment", lambda words: learned.extend(words) or segment(words))
    texts = [" ".join(f"word{k}" for k in range(a, a + 1000)) for a in range(0, 250_000, 1000)]
    encoder = pieces.Encoder(vocabulary, 1)
    first, second = ([ids.tolist() for ids, _ in encoder.encode(texts)] for _ in range(2))
    assert first == second and len(learned) == len(set(learned)) == 250_000


def test_texts_survive_encoding(spark, vocabulary):
    texts = ["Plain words.", " two  blanks ", "line\n\nbreak\r\n\tend", "▁ literal ▁", "🙂 \x00 日本語 é", "", None, "y" * 50_000, "<s> </s> <0x41>", "\ufffd"]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] * 2, "doc_id long, text string, pieces string")
    model = pieces.default_model()
    found = pieces.decode_pieces(pieces.encode_texts(docs, model), model, text_column="decoded").collect()
    assert len(found) == 2 * len(texts) and all(r.decoded == r.text for r in found)
    ids, changed = found[0].pieces, found[0].alternatives
    assert [a.extra for a in changed] == sorted(a.extra for a in changed) and len(changed) == 3
    for other in changed:
        new = list(ids)
        for change in reversed(other.changes):
            new[change.at : change.at + change.dropped] = change.pieces
        assert new != ids and b"".join(vocabulary.spelling[k] for k in new)[1:].decode() == texts[0]
    assert pieces.encode_texts(docs.limit(0), model).count() == 0


def test_quote_levels():
    text = "I agree.\n\nOn Monday Ann wrote:\n> Shall we\n> meet? At noon.\n>> Are you free?\n\nSee you."
    assert quote_levels(text) == ("I agree.\nSee you.", [(0, "i agree."), (1, "shall we meet?"), (1, "at noon."), (2, "are you free?"), (0, "see you.")])


def test_conversations_are_rebuilt_from_quotes(spark):
    rows = [
        ("a1", 1, "Are you free?", "user"),
        ("b1", 2, "Are you free?", "user"),
        ("a2", 3, "Shall we meet? At noon.\n> Are you free?", "assistant"),
        ("a3", 4, "Yes.\n> Shall we\n> meet?\n>> Are you free?", "user"),
        ("a4", 5, "No!\n>  At NOON.", "user"),
        ("c1", 6, "> Never written by anyone.\nHello.", "user"),
        ("c1", 6, "> Never written by anyone.\nHello.", "user"),
        ("d1", None, None, None),
        (None, 7, "> Yes.", "user"),
        ("e1", 8, "", "user"),
        ("e2", 0, "> Yes.\nToo early.", "user"),
    ]
    found = link_quotations(spark.createDataFrame(rows, "message_id string, sent int, text string, role string")).collect()
    got = [(r.conversation, r.depth, r.message_id, r.reply_to, r.text) for r in found]
    assert got == [
        (None, 0, None, None, ""),
        ("a1", 0, "a1", None, "Are you free?"),
        ("b1", 0, "b1", None, "Are you free?"),
        ("b1", 1, "a2", "b1", "Shall we meet? At noon."),
        ("b1", 2, "a3", "a2", "Yes."),
        ("b1", 2, "a4", "a2", "No!"),
        ("c1", 0, "c1", None, "Hello."),
        ("c1", 0, "c1", None, "Hello."),
        ("d1", 0, "d1", None, None),
        ("e1", 0, "e1", None, ""),
        ("e2", 0, "e2", None, "Too early."),
    ]


def test_a_sentence_shared_by_very_many_messages(spark):
    n = 3000
    said = [(f"m{k:05}", 2 * k, "Thanks.", "user") for k in range(n)]
    replies = [(f"r{k:05}", 2 * k + 1, "Welcome.\n> Thanks.", "user") for k in range(n)]
    found = link_quotations(spark.createDataFrame(said + replies, "message_id string, sent int, text string, role string"))
    assert found.where("depth = 1 and substring(reply_to, 2) = substring(message_id, 2)").count() == n
    assert found.where(F.col("depth") > 1).isEmpty()


def test_addresses_of_any_length_are_judged(spark):
    urls = [f"https://a.example.net/en/{k}" for k in range(20)] + [f"https://b.net/x/{k}" for k in range(20)]
    rows = [(k, u) for k, u in enumerate([*urls, "https://c.org/" + "é-page/" * 30_000, "", None])]
    found = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), ["net/"], ["example.net/en/"]).collect()
    assert len(found) == len(rows) and all(r.verdict in ("allow", "block") for r in found)


def test_columns_named_like_inner_ones_are_kept(spark):
    names = ["name", "last", "cut", "rest", "epochs", "root", "parent", "key", "level"]
    extra = ", ".join(f"{n} string" for n in names)
    docs = spark.createDataFrame([(k, f"some words {k}", "web", *names) for k in range(9)], f"doc_id long, text string, source string, {extra}")
    mixed = mix_sources(docs).collect()
    linked = link_quotations(docs, "doc_id", "doc_id").collect()
    for rows in (mixed, linked):
        assert len(rows) == 9 and all(r[n] == n for r in rows for n in names)


@pytest.mark.parametrize("piece", ["<div class=menu>x", "<b></i>", "<nav><p>x"])
def test_broken_pages_take_time_in_proportion(piece):
    times = []
    for n in (4_000, 32_000):
        start = time.process_time()
        main_text(piece * n)
        times.append(time.process_time() - start)
    assert times[1] < 30 * max(times[0], 0.02)


def test_tasks_get_a_text_column_once(spark):
    docs = spark.createDataFrame([(1, "a", "b")], "doc_id long, text string, other string")
    rows, at = with_input(docs, ["doc_id", "text"], "text")
    assert (rows.columns, at) == (["doc_id", "text"], 1)
    rows, at = with_input(docs, ["doc_id", "text"], "other")
    assert rows.first()[at] == "b" and rows.columns[:2] == ["doc_id", "text"]
