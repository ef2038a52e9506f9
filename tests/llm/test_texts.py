"""Operators on single texts: page text, token ids, token files, fingerprints, toxicity.

All texts, insults included, are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftpanel.llm import bpe, fingerprints, html_text, token_files, toxicity
from driftpanel.session import new_run_folder

ODD_TEXTS = [None, "", " ", "a", "a   b \n\n c", "x <|endoftext|> y", "it's I'LL 12 ½²", "日本語 🎉́", "\x00 \x1c b", "na" * 3000, "a b\tc\r\nd"]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def expected_ids(vocabulary, texts):
    return [e.ids for e in Tokenizer.from_file(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_token_ids_match_the_library(spark, corpus, vocabulary):
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice(" \n\taébc1'sß<|.") for _ in range(rng.randint(0, 60))) for _ in range(200)]
    docs = corpus(texts).withColumnRenamed("lang", "token_ids")
    coded = bpe.encode_documents(docs, vocabulary)
    got = {r.doc_id: r.token_ids for r in coded.collect()}
    assert [got[i] for i in range(len(texts))] == expected_ids(vocabulary, texts)
    stored = coded.select("doc_id", bpe.decode_ids(F.when(F.col("doc_id") > 0, F.col("token_ids")), vocabulary).alias("again"))
    assert {r.doc_id: r.again for r in stored.collect()} == {i: t or "" for i, t in enumerate(texts)}
    digests = {r.doc_id: r for r in bpe.token_digests(docs, vocabulary).collect()}
    for i, ids in enumerate(expected_ids(vocabulary, texts)):
        assert digests[i].n_tokens == len(ids)
        assert digests[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert digests[i].decoded_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest()
    assert bpe.token_digests(corpus([]), vocabulary).count() == 0


def test_token_files_give_back_every_document(spark, corpus, vocabulary):
    docs = corpus(ODD_TEXTS)
    got = sorted(token_files.stored_tokens(docs, vocabulary).collect())
    start = 0
    for row, ids in zip(got, expected_ids(vocabulary, ODD_TEXTS), strict=True):
        whole = np.array([*ids, 0], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(whole), zlib.crc32(whole.tobytes()))
        start += len(whole)
    folder = new_run_folder(spark, "no-tokens")
    assert token_files.write_token_files(corpus([]), vocabulary, folder).count() == 0


def test_any_id_of_a_token_file_can_be_read_alone():
    rng = np.random.default_rng(5)
    ids = (rng.integers(0, 2**32, 3000, np.uint64) >> rng.integers(0, 32, 3000).astype(np.uint64)).astype("<u4")
    file = token_files.TokenFile(pa.BufferReader(token_files.pack(ids, [7, 9], [1000, 3000])))
    assert all(file.ids(i, i + 1)[0] == ids[i] for i in range(0, 3000, 11))
    assert [(k, s, x.tolist()) for k, s, x in file.documents()] == [(7, 0, ids[:1000].tolist()), (9, 1000, ids[1000:].tolist())]


PAGE = """<html><head><title>T</title><script>var t="</p>";</script></head><body>
<header><a href=/>Home</a></header><nav><ul><li><a href=a>One</a><li><a href=b>Two</a></ul></nav>
<div class="cookie-notice">We use cookies to make this page better for you and for us.</div>
<article><h1>Head &amp; line</h1><section><p>First  <b>bold</b> text,<br>second line.<p>Another paragraph of text.</section>
<section><h2>More</h2><ul><li>Item one<li>Item two</ul></section><div class="comments"><p>I liked it very much, thanks a lot!</p></div></article>
<aside>Read this other story too</aside><footer>&copy; 2020</footer></body></html>"""


def test_page_text_is_the_article_alone(spark):
    assert html_text.main_text(PAGE).split("\n\n") == [
        "Head & line", "First bold text, second line.", "Another paragraph of text.", "More", "Item one", "Item two"
    ]
    pages = spark.createDataFrame([(1, "u", None), (2, "u", ""), (3, None, PAGE), (4, "u", "plain &lt;text&gt;"), (5, "u", "<div" * 50 + "<p>x")], "page_id long, url string, html string")
    got = {r.page_id: r for r in html_text.page_texts(pages).collect()}
    assert got[1].text == got[2].text == "" and got[4].text == "plain <text>" and len(got) == 5
    assert got[3].n_chars == len(html_text.main_text(PAGE))


@pytest.mark.parametrize(
    "wrapped",
    [
        '<div class="content has-sidebar">{}</div>', '<article class="post tag-search">{}</article>', '<article class="category-social">{}</article>',
        "<form action=/>{}</form>", '<div id="overlay"><main>{}</main></div>', '<div class="search"><article>{}</article></div>',
    ],
)
def test_wrappers_do_not_hide_the_article(wrapped):
    article = "<p>First paragraph of the story, long enough.</p><p>Second paragraph of the story.</p>"
    around = '<div class="site-nav">Go to <a href=a>One</a></div>{}<div class="comments-area"><p>{}</p></div>'
    page = "<html><body>" + around.format(wrapped.format(article), "I liked it very much. " * 20) + "</body></html>"
    assert html_text.main_text(page) == "First paragraph of the story, long enough.\n\nSecond paragraph of the story."


def test_menus_and_footers_without_names_stay_out():
    """Pages of plain div elements: density alone tells the article from what stands around it."""
    story = [f"Paragraph {i} of the story goes on for quite some words, so that it is dense text." for i in range(9)]
    menu = "<div><ul>" + "".join(f"<li><a href=/{i}>Topic {i}</a></li>" for i in range(7)) + "</ul></div>"
    footer = "<div>Printed and published by the makers of this site, all rights reserved.</div>"
    whole = "<div><h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in story) + "</div>"
    parts = "<div><h1>Title</h1>" + "".join("<div>" + "".join(f"<p>{p}</p>" for p in story[i : i + 3]) + "</div>" for i in (0, 3, 6)) + "</div>"
    loose = "<h1>Title</h1>" + "".join(f"<p>{p}</p>" for p in story)
    for article, after in ((whole, footer), (parts, footer), (loose, menu)):
        for page in (f"<html><body>{menu}{article}{after}</body></html>", f"<body><div>{menu}{article}{after}</div></body>"):
            assert html_text.main_text(page).split("\n\n") == ["Title", *story]


def test_deeply_nested_pages_take_time_in_proportion():
    assert html_text.main_text("<div>" * 20_000 + "</span>" * 20_000 + "<p>deep") == "deep"


def test_fingerprints_follow_edits(spark, corpus):
    rng = random.Random(8)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(900)) for _ in range(6)]
    changed = texts[0][:400] + "xx" + texts[0][400:]
    own, near, far, same = fingerprints.fingerprints([texts[0], changed, texts[1], texts[0]])
    assert (own == same).all() and (own == near).mean() > 0.6 > 0.4 > (own == far).mean()
    docs = corpus([*texts, None, "", texts[0]])
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(docs).collect()}
    every = [*texts, "", "", texts[0]]
    for i, text in enumerate(every):
        following = every[i - 1]
        edited = text[: len(text) - len(text) // 3] + following[: len(text) // 3]
        assert got[i].n_chars == len(text) and got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0].fingerprint == got[8].fingerprint and got[8].near_doc == 0 and got[0].near_next == 1.0
    assert got[3].near_edited > 0.5 > got[3].near_next
    assert fingerprints.document_fingerprints(corpus([])).count() == 0


def test_near_document_is_found_behind_a_loosely_similar_one(spark):
    rng = np.random.default_rng(11)
    rows = rng.integers(0, 16, (60, fingerprints.SLOTS), np.uint8)
    # All share just the first band, as texts on one template do; each odd one is a close copy of
    # the one before.
    rows[:, :8] = 3
    rows[1::2] = rows[::2]
    rows[1::2, 10::4] = 15 - rows[1::2, 10::4]
    for count in (10, 60):
        prints = spark.createDataFrame(list(enumerate(fingerprints._hex(rows[:count]))), "doc_id long, fingerprint string")
        got = {r.doc_id: r.near_doc for r in fingerprints.near_document(prints).collect()}
        assert got == {i: i - 1 if i % 2 else None for i in range(count)}
    assert 1 - (1 - 0.75**fingerprints.BAND_DIGITS) ** (fingerprints.SLOTS // fingerprints.BAND_DIGITS) >= 0.9


def test_toxicity_on_held_out_and_altered_insults(spark, corpus):
    rng = random.Random(9)
    words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    texts, labels = [], []
    for i in range(400):
        text = rng.choices(words, k=30)
        if i % 4 == 0:
            text[rng.randrange(30)] = rng.choice(["grumblefink", "zwackhead"])
        texts.append(" ".join(text))
        labels.append((i, 0, int(i % 4 == 0)))
    texts += [" ".join([*words[:20], "grum-blexfink"]), None, ""]
    scores = {r.doc_id: r for r in toxicity.toxicity_scores(corpus(texts), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    held = [r for r in scores.values() if r.held_out and r.doc_id < 400]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scores.values())
    assert len(held) > 50 and all(r.predicted == (r.doc_id % 4 == 0) for r in held)
    assert scores[400].predicted == 1 and scores[401].score == scores[402].score < 0.3
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert {r.predicted for r in toxicity.toxicity_scores(corpus(["a", None]), none).collect()} == {0}


def test_insults_of_a_small_group_are_found():
    rng = random.Random(10)
    texts, toxic, small = [], [], []
    for i in range(1600):
        # One text in twelve is of the small group, and one toxic text in nine.
        few = i % 12 == 0
        words = ["".join(rng.choice("xyzuvw" if few else "aeiolnrst") for _ in range(rng.randint(2, 8))) for _ in range(30)]
        toxic.append(i % 4 == 0 if not few else i % 48 == 0)
        small.append(few)
        if toxic[-1]:
            words[3] = "quobbel" + rng.choice(["ka", "mi", "po"]) if few else "grumblefink"
        elif few and i % 5 == 0:
            words[3] = "quobbel"
        texts.append(words)
    toxic, small = np.array(toxic), np.array(small)
    learned = np.arange(1600) % 5 < 3
    model = toxicity.train([t for t, known in zip(texts, learned, strict=True) if known], toxic[learned])
    found = model.scores(toxicity.TextKernel(model.words).describe(texts)) >= toxicity.TOXIC
    for group in (small, ~small):
        assert found[group & toxic & ~learned].mean() >= 0.9
        assert found[group & ~toxic & ~learned].mean() <= 0.1
