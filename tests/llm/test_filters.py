"""Filters and extraction on made-up rows, with nulls, empty texts and repeats among them."""

from __future__ import annotations

import os
import random

import pytest

from revlens.llm.decontaminate import find_items
from revlens.llm.fertility import fertility_verdicts
from revlens.llm.language import identify_languages
from revlens.llm.perplexity import kneser_ney, rate_perplexity
from revlens.llm.style_tree import branches, main_text
from revlens.llm.toxicity import score_severity
from revlens.llm.url_rules import judge_urls


def sentence(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 7))) for _ in range(n))


def test_urls(spark):
    urls = ["http://org/", "http://org", "http://evil.com/x.org/foo", "x", None, "HTTP://A.EXAMPLE.ORG/es/1", "http://example.org/en/12",
            "http://exämple.com/fr/ü", "http://m.casino.net", "http://xexample.org/es/", "http://a.net/" + "x" * 3000 + ".exe"]
    found = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).collect()}
    assert [found[i] for i in range(len(urls))] == [
        ("org", "org/", "allow"), ("org", None, "allow"), ("evil.com", None, "allow"), ("", None, "allow"), ("", None, "allow"),
        ("a.example.org", "example.org/es/", "block"), ("example.org", "example.org/en/1", "block"), ("exämple.com", "com/fr/", "allow"),
        ("m.casino.net", None, "block"), ("xexample.org", "org/", "allow"), ("a.net", None, "block")]


def test_main_text(spark):
    page = ('<html><head><title>t</title></head><body><header><h1>Site</h1></header><div id="cookie-notice">We use</div><article><h1>A &amp; B</h1>'
            '<p>One <b>bo</b>ld\n two<p>Three<br>four<aside>x</aside><ul><li>l1<li>l2</ul><form><input>f</form></div><p>end</p></article>'
            '<div class="comments"><p>c</p></div><footer>f</footer>')
    rows = [(1, "http://a.org/1", page), (2, "http://a.org/2", None), (3, None, "")]
    # without an article, what every page of the site repeats is cut
    rows += [(10 + i, "http://b.org/x", f"<body><div><p>same words</p></div><section><p>own words {i}</p></section>") for i in range(6)]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "A & B\nOne bold two\nThree four\nl1\nl2\nend" and found[2] == found[3] == ""
    assert [found[10 + i] for i in range(6)] == [f"own words {i}" for i in range(6)]
    assert branches(None) == []


def test_articles_are_never_lost(spark):
    article = "<article><p>own text</p><section class='related-work'><p>and theirs</p></section></article>"
    pages = [f"<div class='content no-sidebar'>{article}</div>", f"<form action='/'>{article}<p>send</p></form>", f"<main>{article}</main>",
             "<body><div><p>mirrored</p></div></body>", "<body><div><p>mirrored</p></div></body>",
             f"<div class='site-comments'>{article}</div><p>left</p>"]
    rows = [(i, "http://c.org/" if i in (3, 4) else f"http://d{i}.org/", html) for i, html in enumerate(pages)]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(6)] == ["own text\nand theirs"] * 3 + ["mirrored"] * 2 + ["left"]


def test_blocks_without_an_article_go_by_how_much_they_vary(spark):
    rng = random.Random(5)
    own = {i: sentence(rng, 30) for i in range(40)}
    rows = [(i, f"http://h{i % 4}.org/{i}", f"<body><div class='top'><p>Welcome to h{i % 4}</p></div><div class='text'><p>{text}</p></div></body>") for i, text in own.items()]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == own


def test_short_items_have_their_edits_too(spark):
    items = [(1, "quick brown fox"), (2, "over 9 dogs"), (3, "zebra"), (4, "thirty bytes of made up words!")]
    docs = [(1, "the quick brwon fix"), (2, "the quick brXwn fox ran"), (3, "jumps over 9 dgs today"), (4, "a zebra"), (5, "a zebre"),
            (6, "so thirty bites of mad up wordz! end")]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found} == {(2, 1, 1), (3, 2, 1), (4, 3, 0), (6, 4, 3)}


def test_items_are_found_within_the_edit_budget(spark):
    rng = random.Random(2)
    items = [(i, sentence(rng, 30, "abcdefghijklmö")) for i in range(20)]
    docs = []
    for i, text in items:
        letters = list(text)
        for at in rng.sample(range(len(letters)), len(letters) * (0, 4, 40)[i % 3] // 100):
            letters[at] = "x"
        docs.append((i, sentence(rng, 20) + "  " + "".join(letters).replace(" ", " \n") + " " + sentence(rng, 5)))
    docs += [(100, None), (101, ""), (102, sentence(rng, 500))]
    found = find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items + [(50, None), (51, "ab")], "item_id long, text string"))
    short = {(i, 51) for i, text in docs if "ab" in (text or "").split()}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i, _ in items if i % 3 < 2} | short


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 40) + (" badword vileword" if i % 5 == 0 else "")) for i in range(300)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)] + [(900, 1), (3, None)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["toxic"] for r in score_severity(docs, labels).collect()}
    assert all(found[i] == (i % 5 == 0) for i in range(200, 300)) and not found[900] and not found[901]
    assert score_severity(docs, labels.limit(0)).where("severity > 0").count() == 0


def test_probabilities_of_a_context_sum_to_one(spark):
    start = (97 << 24) | (98 << 16) | (99 << 8)
    grams = spark.createDataFrame([("x", start | w, {97: 3, 98: 1}.get(w, 0)) for w in range(256)], "lang string, gram long, n long")
    assert kneser_ney(grams).agg({"p": "sum"}).first()[0] == pytest.approx(1)


def test_perplexity_tells_noise_from_trusted_text(spark):
    rng = random.Random(6)
    rows = [(i, sentence(rng, 200, "abc"), "en") for i in range(150)] + [(200, sentence(rng, 60, "#$%&XYZ"), "en"), (201, None, "en"), (202, "abc", None)]
    labels = spark.createDataFrame([(i, 1) for i in range(100)], "doc_id long, quality int")
    found = {r["doc_id"]: r["kept"] for r in rate_perplexity(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), labels).collect()}
    assert not found[200] and not found[201] and sum(found[i] for i in range(100, 150)) >= 45


def test_language_from_text_and_from_other_evidence(spark):
    rng = random.Random(7)
    docs = spark.createDataFrame([(sentence(rng, 50, letters), lang) for lang, letters in (("xx", "abcd"), ("yy", "efgh")) for _ in range(20)], "text string, lang string")
    pages = [(i, f"http://{lang}.org/", f'<html lang="{lang}"><article>{sentence(rng, 40, letters)}</article>')
             for i, (lang, letters) in enumerate([("xx", "abcd"), ("yy", "efgh")] * 10)] + [(50, "http://yy.org/", '<html lang="yy">'), (51, None, None)]
    found = {r["page_id"]: r["lang"] for r in identify_languages(spark, spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert all(found[i] == ("xx", "yy")[i % 2] for i in range(20)) and found[50] == "yy" and len(found) == 22


def test_tokenizer_rules(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 80), "en") for i in range(60)] + [(100, "☃" * 5 + " ⚕⚗⚘ " * 30 + sentence(rng, 30), "en"), (101, None, None), (102, "a\na\n \nb\na", "en"), (103, sentence(rng, 10) + " " + "same line of words here " * 30, "en")]
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r["doc_id"]: r for r in fertility_verdicts(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), model).collect()}
    assert sum(found[i]["kept"] for i in range(60)) >= 57
    assert found[101]["n_words"] == 0 and found[102]["n_dup_lines"] == 2 and found[103]["n_repeat_words"] == 150
    assert not any(found[i]["kept"] for i in (101, 102, 103))


def test_copies_do_not_close_the_bands(spark):
    rng = random.Random(9)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    others = [(i, sentence(rng, 80), "en") for i in range(60)]
    copied = sentence(rng, 80)
    for copies in ([copied] * 100, [f"{copied} {sentence(rng, 1)}" for _ in range(100)]):
        rows = others + [(100 + i, text, "en") for i, text in enumerate(copies)]
        found = fertility_verdicts(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"), model).collect()
        assert len(found) == 160 and sum(r["kept"] for r in found if r["doc_id"] < 60) >= 57
