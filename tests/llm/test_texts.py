"""Tokenization, packing, fingerprints, secrets, quality, page text and archives on small tables."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from made_up import ODD_TEXTS, made_up_words
from postpulse.llm import bpe, html_text
from postpulse.llm.bpe import VOCABULARY_FILE, ByteBpe, encode_texts, read_vocabulary
from postpulse.llm.html_text import extract_text, main_text
from postpulse.llm.packing import OpenSequences, pack_documents
from postpulse.llm.quality import fit_quality, text_statistics
from postpulse.llm.secret_scan import find_secrets, mask, scan_secrets
from postpulse.llm.warc import read_chunks, write_archives
from postpulse.llm.winnowing import GRAM, WINDOW, compare_with_edits

TEXTS = [*ODD_TEXTS, "Don't stop, we'll see 12ab's", " ".join(made_up_words(4, 3000)), "É" * 700]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def test_tokens_equal_those_of_the_library(docs_of, library):
    for r in encode_texts(docs_of(enumerate(TEXTS)), decode=True).collect():
        text = TEXTS[r.row.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert r.decoded == text
    assert encode_texts(docs_of([])).count() == 0


def test_tokens_of_texts_with_more_words_than_are_kept(library, monkeypatch):
    monkeypatch.setattr(bpe, "_MOST_KNOWN", 10)
    codec, words = ByteBpe(read_vocabulary()), made_up_words(5, 200)
    for text in (" ".join(words[:100]), " ".join(words[50:]), " ".join(words)):
        ids, _ = codec.encode(pa.array([text]))
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing(docs_of, library):
    rows = pack_documents(docs_of(enumerate(TEXTS * 3)), capacity=64).collect()
    pieces, places = {}, {}
    for r in sorted(rows, key=lambda r: r.start):
        assert r.start == sum(map(len, pieces.setdefault(r.row.doc_id, [])))
        pieces[r.row.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
        places.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    for i, text in enumerate(TEXTS * 3):
        assert sum(pieces[i], []) == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(len(p) == 64 for p in pieces[i][1:])
    for own in map(sorted, places.values()):
        assert [a for a, _ in own] == [0, *(b for _, b in own[:-1])] and own[-1][1] <= 64


def test_best_fit_takes_the_least_room_and_closes_the_fullest():
    sequences = OpenSequences(10, 2, 0)
    assert [sequences.place(n) for n in (6, 7, 3)] == [(0, 0), (1, 0), (1, 7)]
    assert [sequences.place(n) for n in (8, 9, 1)] == [(2, 0), (3, 0), (2, 8)]  # 3 was the fullest and closed


def test_fingerprints(docs_of):
    words = made_up_words(8, 60)
    texts = [" ".join(words), " ".join(words[20 : 20 + GRAM + WINDOW - 1]), "x y", "x y", None, "abcdefgh"]
    rows = {r.id: r for r in compare_with_edits(docs_of(enumerate(texts))).collect()}
    assert rows[0].near_next > 0  # a shared run of this length always shares a hash
    assert rows[2].fingerprint == rows[3].fingerprint and rows[2].near_next == 1.0
    assert rows[4].fingerprint == [] and rows[4].edited == ""
    assert rows[5].edited == "abcdef" + texts[0][:2]
    assert rows[3].edited == "x y"  # a quarter of three characters is none
    quarter = len(texts[0]) // 4
    assert rows[0].edited == texts[0][:-quarter] + texts[1][:quarter]
    assert compare_with_edits(docs_of([])).count() == 0


# invented credentials
def test_secret_spans():
    text = 'é api_key = "abcd1234efgh" x token: short AKIAABCDEFGHIJKL012 ' + "0f" * 16
    assert [(s.kind, text[s.start : s.end]) for s in find_secrets(text)] == [
        ("assign", 'api_key = "abcd1234efgh'),
        ("access", "AKIAABCDEFGHIJKL012"),
        ("hex", "0f" * 16),
    ]
    assert mask("token=abcdefgh1 end", find_secrets("token=abcdefgh1 end")) == "token=[secret] end"
    assert find_secrets(None) == [] and mask(None, []) is None


# invented credentials
def test_secrets_found_through_assignments():
    text = 'K = "q8Zr2Lm9" + "Xw4Tn7Vb"\ndb_pwd = K\ntitle = "A long and harmless title"\nnote: see below\nhome = "q8Zr2Lm9Xw4T"'
    assert [(s.kind, text[s.start : s.end]) for s in find_secrets(text)] == [("literal", "q8Zr2Lm9"), ("literal", "Xw4Tn7Vb")]


# invented credentials
def test_only_literals_are_secrets():
    code = """auth_key = settings.AUTH_KEY
private_key = load_private_key(path9)
db_pwd = os.environ["DB_PWD_2"]
auth_secret_name: production
auth_key = client2.auth_key9, 5
salt_key = oauth2_key9 if x else y
"""
    assert find_secrets(code) == []
    text = "DB_PWD=q8Zr2Lm9Xw4T\nauth_key: Hn5Kd8Vc2Qs7  # made up\r\n"
    assert [text[s.start : s.end] for s in find_secrets(text)] == ["q8Zr2Lm9Xw4T", "Hn5Kd8Vc2Qs7"]


# invented credentials
def test_fixed_patterns_equal_a_plain_scan():
    chance = random.Random(9)
    parts = ["password", "API_KEY", "token", "'", '"', " ", "=", ":", "\n", "AKIA", "A1B2C3D4E5F6", "0123456789abcdef" * 2, "Zz9", "é", "x.y-z/", "secret"]
    assign = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    for _ in range(400):
        text = "".join(chance.choices(parts, k=30))
        plain = [("assign", *m.span()) for m in assign.finditer(text) if len(m[1]) >= 8]
        plain += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        plain += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert sorted(plain) == sorted(s[:3] for s in find_secrets(text) if s.kind != "literal")


# invented credentials
def test_secrets_of_a_very_long_text():
    pair = 'token = "q8Zr2Lm9Xw4T"\ndb_pwd = "Hn5Kd8Vc2Qs7"\n'
    text = "plain words " * 100_000 + "\n" + pair * 5_000 + "a: b " * 50_000
    found = find_secrets(text)
    assert len(found) == 10_000
    assert {text[s.value_start : s.end] for s in found} == {"q8Zr2Lm9Xw4T", "Hn5Kd8Vc2Qs7"}


def test_secret_scan_of_a_table(docs_of):
    found = {r.row.doc_id: r for r in scan_secrets(docs_of(enumerate(ODD_TEXTS)), masked=True).collect()}
    assert [found[i].masked for i in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert all(r.spans == [] for r in found.values())


def test_quality_on_held_out_texts(spark, docs_of):
    good = [" ".join(made_up_words(i, 80)) + "." for i in range(60)]
    bad = [" | ".join(made_up_words(100 + i, 60)) if i % 2 else "again and " * (20 + i) for i in range(60)]
    texts = [t for pair in zip(good, bad) for t in pair] + ODD_TEXTS
    docs = docs_of(enumerate(texts))
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(80)] + [(3, None)], "doc_id long, quality int")
    model = fit_quality(docs, labels)
    scores = {r.doc_id: r.score for r in text_statistics(docs).select("row.doc_id", model.score().alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i % 2 == 0) for i in range(80, 120))
    assert all(0 <= s <= 1 for s in scores.values()) and len(scores) == len(texts)
    nothing = fit_quality(docs, labels.limit(0))
    assert text_statistics(docs).select(nothing.score()).distinct().collect() == [(0.5,)]


PAGE = """<html><head><title>T</title></head><body><header><h1>Site</h1></header>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies to serve you better.</div>
<article><h1>Title &amp; more</h1><p>First <a href="x">link</a>\n paragraph<br>with several words.</p><p>Hi.</p>
<p><b>Left open.<p>Next &lt;one&gt;.</p><script>var a="</p>";</script></article>
<section id="comments"><article><p>Great post, I liked it very much indeed.</p></article></section>
<form><label>Name</label><input name="n"></form><aside>Related things</aside><footer>&copy; 2020</footer></body></html>"""


def test_main_text(spark):
    want = "Title & more\nFirst link paragraph with several words.\nHi.\nLeft open.\nNext <one>."
    assert main_text(PAGE) == want
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<p"), (5, "<nav>x</nav>")], "page_id long, html string")
    assert {r.row.page_id: r.text for r in extract_text(pages).collect()} == {1: want, 2: "", 3: "", 4: "", 5: ""}


def test_main_text_of_broken_pages():
    long = "words of the story " * 30
    assert main_text(f"<p class='x' data-a='1 > 0'>{long}</p>") == long.strip()
    assert main_text(f'<p title="open>{long}</p>') == long.strip()  # the quote never ends
    assert main_text(f"<p>{long}and 1 < 2") == f"{long}and 1 < 2"
    assert main_text(f"<p>{long}</p>" + "<a " * 300_000) == long.strip()  # no tag is ever closed
    assert main_text(f"<p>{long}</p>" + "<svg " * 300_000) == long.strip()
    assert main_text("<div>" * 100_000 + long + "</section>" * 100_000) == long.strip()


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body>{}</body></html>",
        "<head><title>T</title>{}",
        "<body><form id='aspnetForm'><nav>Home</nav><main>{}</main><div class='footer'>Imprint</div></form></body>",
        "<body><form id='aspnetForm'><div id='header'>Site</div><div>{}</div><div id='footer'>Imprint</div></form></body>",
        "<div class='content-sidebar-wrap'><main>{}</main><div class='sidebar'>Latest news</div></div>",
        "<div class='content-sidebar-wrap'><article>{}</article><aside>Latest news</aside></div>",
        "<div class='layout has-sidebar'><div>{}</div><div class='sidebar'>Latest news</div></div>",
        "<main class='sidebar-right'>{}</main><div class='related'><article>Another story</article></div>",
    ],
)
def test_main_text_inside_wrappers(page):
    text = "words of the story " * 30
    assert main_text(page.format(f"<h1>Title</h1><p>{text}</p><p>Hi.</p>")) == f"Title\n{text.strip()}\nHi."


@pytest.mark.parametrize(
    "mark, shown",
    [
        ("<svg class='icon' data-a='1 > 0'/>", ""),
        ("<svg/>", ""),
        ("<svg><path d='M0'/><text>drawn</text></svg>", ""),
        ("<math/>", ""),
        ("<math><mi>x</mi><mo>=</mo><mn>2</mn></math>", "x=2"),
        ("<button-group>one</button-group>", "one"),
        ("<select-menu>one</select-menu>", "one"),
        ("<title-bar>one</title-bar>", "one"),
        ("<button\n>Send</button>", ""),
        ("<button>Send", "Send"),
        ("<button>Send<button>Stop</button>", "Send"),
    ],
)
def test_text_after_elements_without_text(mark, shown):
    text = "words of the story " * 30
    assert main_text(f"<p>{text}{mark}</p><p>{text}</p>") == f"{text}{shown}".strip() + f"\n{text.strip()}"


@pytest.mark.parametrize("name", ["social-impact", "share-price", "related-work"])
def test_long_sections_of_an_article_stay(name):
    text = ("words of the story " * 30).strip()
    page = f"<article><h1>Title</h1><p>{text}</p><section class='{name}'><h2>More</h2><p>{text}</p></section><div class='social-share'>Share this</div></article>"
    assert main_text(page) == f"Title\n{text}\nMore\n{text}"


def test_pages_whose_containers_say_nothing():
    """Notices go by what they say, and captions of link lists by their neighbours; short paragraphs stay."""
    text = ("words of the story " * 20).strip()
    links = "<p><a href='/1'>First story</a></p><p><a href='/2'>Second story</a></p>"
    notice = "<div>We use cookies to serve you better.</div>"
    body = f"<h2>Title</h2><p>{text}</p><p>No.</p><p>Why not?</p><p>{text} All rights reserved, it said.</p><p>The end.</p>"
    page = f"<div>{notice}<div>{links}<p>Topics</p>{links}</div><div>{body}</div><div>{links}<p>© 2020 Made-up Press</p></div></div>"
    assert main_text(page) == f"Title\n{text}\nNo.\nWhy not?\n{text} All rights reserved, it said.\nThe end."
    assert main_text(f"<article><p>{text}</p><p>Photo: © A. Name</p></article>") == f"{text}\nPhoto: © A. Name"


def test_tree_uses_sizes_and_neighbours():
    def used(tree):
        return {html_text.FEATURES[tree[0]], *used(tree[2]), *used(tree[3])} if isinstance(tree, tuple) else set()

    tree = html_text.block_tree()
    assert {"words", "links", "links_before", "links_after"} <= used(tree)
    assert all(html_text.is_main_text(block, tree) == label for *block, label in html_text.labelled_features())


def test_lone_notices_and_forms_are_no_main_text():
    assert main_text("<div id='root'></div><div class='cookie-banner'>We use cookies to serve you better.</div>") == ""
    assert main_text("<form><label>Name</label><input name='n'></form>") == ""


def test_archives_give_pages_back(spark, scratch):
    long = "é" * 900 + "WARC/1.1\r\nWARC/1.1\r\n\r\n\r\nend\r\n"  # holds the separators of the format
    pages = [(1, "http://x/a b", long), (2, None, None), (3, "http://x/3", long), (4, "http://x/4", "short"), (5, "http://x/5", "short"), (6, "u", "WARC/1.1\r\n")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    write_archives(table, f"{scratch}/archives", chunk_bytes=500)
    chunks = read_chunks(spark, f"{scratch}/archives")
    found = {r.record_id: r for r in chunks.where("last").collect()}
    for i, _, html in pages:
        payload = (html or "").encode()
        record = found[f"urn:page:{i}"]
        assert (record.bytes, record.sha1) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert record.refers_to == ("urn:page:3" if i == 1 else None)
        assert record.record_type == ("revisit" if i == 1 else "response")
    assert chunks.where("record_id = 'urn:page:3'").count() > 3
