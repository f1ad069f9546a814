"""Extraction, archives, fingerprints, BPE and decontamination against plain versions."""

from __future__ import annotations

import base64
import hashlib
import re
import struct

import pytest
from tokenizers import Tokenizer

from sensorflow.llm import decontamination, digests, html_text, tokens, warc
from tests.llm.helpers import documents, sentence

PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p{{}}</style></head><body class="has-sidebar">
<header><h2>My site</h2></header><nav><ul><li><a href="/">Home</a></li><li><a href="/a">About us</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site.</div>
{open}<h1>The&nbsp;title &amp; more</h1><p>First  <b>long</b> paragraph {words}.<p>Yes.</p><ul><li>one</li><li>two</li></ul>
<script>var x = "</p>";</script><form><input><button>Send</button></form><p>Last {words}</p>{close}
<div id="comments"><p>Great post {words}</p></div><aside>Read more</aside><footer>&copy; 2020</footer></body></html>"""


@pytest.mark.parametrize("open_tag, close_tag", [("<article>", "</article>"), ("<div>", "</div>"), ("<main><div>", "</div></main>")])
def test_main_text_keeps_the_article_only(open_tag, close_tag):
    words = sentence(1, 80)
    expected = f"The title & more First long paragraph {words}. Yes. one two Last {words}"
    assert html_text.main_text(PAGE.format(open=open_tag, close=close_tag, words=words)) == expected


@pytest.mark.parametrize("page", [
    "<div class='post'><div>{long}</div><div>{short}</div></div>",
    "<div>{long}</div><div>{short}</div>",
    "<div><blockquote>{long}</blockquote><p>{short}</p></div>",
    "<div><table><tr><td>{long}</td></tr></table><p>{short}</p></div>",
    "<article>{long}</article><article>{short}</article>",
])
@pytest.mark.parametrize("around", ["{}", "<html><body>{}</body></html>"])
def test_main_text_keeps_all_parts_of_an_article(page, around):
    paragraphs = [sentence(i, 40) for i in range(10)]
    long, short = ("".join(f"<p>{x}</p>" for x in part) for part in (paragraphs[:9], paragraphs[9:]))
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/a'>About us</a></li></ul>"
    html = around.format(menu + page.format(long=long, short=short) + "<div>&copy; 2020 Site</div>")
    assert html_text.main_text(html) == " ".join(paragraphs)


@pytest.mark.parametrize("html, text", [(None, ""), ("", ""), ("plain  words", "plain words"), ("<p>a<br>b", "a b"),
                                        ("<nav>x</nav>", ""), ("<p>5 < 6 &lt; 7", "5 < 6 < 7"), ("<script>x", "")])
def test_main_text_of_odd_pages(html, text):
    assert html_text.main_text(html) == text


def test_pages_with_extra_columns(spark):
    pages = spark.createDataFrame([(1, "u", "<p>hé", "x"), (2, None, None, None)], "page_id int, url string, html string, text string")
    assert sorted(map(tuple, html_text.extract(pages).collect())) == [(1, "u", "hé", 2), (2, None, "", 0)]


def test_archives_hold_every_payload_once(spark, tmp_path):
    pages = [(1, "http://a", "<p>same"), (2, "http://b\r\nX: 1", "<p>same"), (3, None, "ü" * 5000), (4, "http://d", None), (5, "http://e", "")]
    index = warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), f"file://{tmp_path}/w")
    rows = {r.page_id: r for r in warc.read_records(index, f"file://{tmp_path}/w").collect()}
    assert len(rows) == 5
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert rows[page_id].payload_bytes == len(payload)
        assert rows[page_id].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert {i: (r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("revisit", 5), 5: ("response", None)}


def test_byte_ranges_are_joined():
    assert warc.ranges([(0, 10), (10, 5), (10_000_000, 5)]) == [(0, 15), (10_000_000, 10_000_005)]
    assert warc.ranges([]) == []


def test_each_document_is_edited_with_its_successor(spark):
    texts = ["", None, "short", *[sentence(i, 20 * i + 1) for i in range(12)], "é" * 300]
    rows = {r.doc_id: r for r in digests.fingerprints(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert rows[i].n_chars == len(text)
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    assert rows[0].fingerprint == rows[1].fingerprint == ""
    assert rows[13].near_edited > 0.3 > rows[13].near_next


def test_fingerprints_of_one_document_and_of_none(spark):
    one = documents(spark, [sentence(5)])
    assert digests.fingerprints(one).first().near_next == 1.0
    assert digests.fingerprints(one.where("false")).count() == 0


def test_entropy_levels_match_their_definition():
    import numpy as np

    data = np.frombuffer(sentence(3, 60).encode(), np.uint8)
    for i, level in enumerate(digests.entropy_levels(data)):
        share = np.bincount(data[i:i + 64])[np.bincount(data[i:i + 64]) > 0] / 64
        assert abs(-(share * np.log2(share)).sum() / 6 * 255 - level) <= 1.01


def test_trie_encoding_equals_the_library(spark):
    texts = ["", None, "It's  a <|endoftext|> test\n\n 12345 ünï 中文 🎉", "a" * 3000, " ", " x  y", *[sentence(i) for i in range(30)]]
    library = Tokenizer.from_file(tokens.tokenizer_file())
    rows = {r.doc_id: r for r in tokens.encode_documents(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert struct.unpack(f"<{rows[i].n_tokens}I", rows[i].ids) == tuple(ids)
        assert rows[i].decoded == (text or "")


def plain_hits(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, marked, found = split(text), set(), set()
    for item_id, item in items:
        item = split(item)
        for i in range(max(len(item) - 10, 0) + 1 if item else 0):
            window = item[i:i + 10]
            for at in range(len(words) - len(window) + 1):
                if words[at:at + len(window)] == window:
                    marked.update(range(at, at + len(window)))
                    found.add(str(item_id))
    return len(words), sorted(marked), sorted(found)


@pytest.mark.parametrize("block_bytes", [64_000_000, 200])
def test_contamination_equals_a_plain_search(spark, block_bytes):
    items = [(1, sentence(1, 25)), (2, "Two Words"), (3, ""), (4, None), (10, sentence(1, 25)), (None, sentence(9, 12))]
    texts = [f"x {sentence(1, 25).upper()}! y", "two—words, two words.", "twowords", None, "", sentence(9, 12), sentence(2, 400) + " two\nwords"]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = {r.doc_id: r for r in decontamination.find_items(documents(spark, texts), benchmark, block_bytes=block_bytes).collect()}
    for i, text in enumerate(texts):
        n_words, marked, found = plain_hits(text, [x for x in items if x[0]])
        if i == 5:  # an item without an id marks words but isn't listed
            marked = list(range(12))
        assert (rows[i].n_words, rows[i].hits, rows[i]["items"]) == (n_words, marked, found)
    span = rows[0].spans[0]
    assert texts[0][span.start:span.end] == sentence(1, 25).upper()
