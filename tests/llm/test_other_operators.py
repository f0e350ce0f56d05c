"""Model, mixing, search, archives and page text, on small made-up rows."""

import base64
import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm.html_text import extract_text, main_text
from feedlens.llm.knn_join import top_products
from feedlens.llm.mixing import fit_budget, mix_sources
from feedlens.llm.quality_model import isotonic, quality_scores
from feedlens.llm.warc import read_archives, write_archives


def test_quality_scores_on_held_out_labels(spark):
    rng = random.Random(1)
    def text(good):
        words = ["".join(rng.choice("aeiourstln") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(5, 80))]
        return " ".join(words) + "." if good else " ".join(w.upper() + "!!" for w in words)
    rows = [(k, text(k % 4 != 0)) for k in range(600)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 != 0)) for k in range(600)] + [(1000, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(docs, labels, lambda c: F.col(c) % 5 == 0).collect()}
    held = [k for k in range(0, 600, 5)]
    assert np.mean([(scores[k] >= 0.3) == (k % 4 != 0) for k in held]) > 0.95
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert {r.score for r in quality_scores(docs, labels.where("false")).collect()} == {0.5}


def test_isotonic_pools_neighbours_out_of_order():
    assert isotonic(np.array([1.0, 3.0, 2.0, 4.0]), np.array([1.0, 1.0, 3.0, 1.0])).tolist() == [1.0, 2.25, 2.25, 4.0]


def test_budget_is_met_exactly_where_lengths_allow():
    lengths, counts = np.array([0, 3, 7, 50, 900]), np.array([4, 10, 10, 30, 20])
    for budget in (0, 3, 10, 157, 5000, 19000, 10**6):
        take = fit_budget(lengths, counts, budget)
        assert (take <= counts).all() and (take >= 0).all()
        assert (lengths * take).sum() == min(budget, (lengths * counts).sum())


def test_budget_favours_no_length():
    rng = np.random.default_rng(9)
    for scale in (50, 3000):
        lengths, counts = np.unique(rng.lognormal(np.log(scale), 1, 800).astype(int) + 1, return_counts=True)
        for share in (0.1, 0.35, 0.8):
            budget = int(share * (lengths * counts).sum())
            take = fit_budget(lengths, counts, budget, 0.3)
            assert abs(budget - (lengths * take).sum()) <= 2
            left = counts - take
            means = [np.average(lengths, weights=w) for w in (take, left)]
            spread = np.sqrt(np.average((lengths - np.average(lengths, weights=counts)) ** 2, weights=counts))
            assert abs(means[0] - means[1]) < spread * np.sqrt(1 / take.sum() + 1 / left.sum())


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(k, " ".join("w" * rng.randrange(1, 40)), ["a", "b", "c", None][min(3, k % 7)]) for k in range(700)] + [(900, None, "a"), (901, "", "only empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert len(got) == len(rows) and (got.repeats <= 3).all() and (got.taken == got.repeats * got["size"]).all()
    by = got.groupby("source", dropna=False).agg(size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by.target <= 3 * by["size"]).all() and abs(by.target.sum() - got["size"].sum()) < 1e-6 * got["size"].sum()
    assert ((by.target - by.taken).abs() <= 1).all()
    again = mix_sources(docs.repartition(5)).toPandas()
    assert got.set_index("doc_id").repeats.sort_index().equals(again.set_index("doc_id").repeats.sort_index())


def test_top_products_match_brute_force(spark):
    rng = np.random.default_rng(4)
    rows = {k: rng.integers(-50, 50, 8).tolist() for k in range(200)} | {k: [9] * 8 for k in range(200, 230)} | {300: None}
    vectors = spark.createDataFrame(list(rows.items()), "vec_id long, v array<long>")
    got = top_products(vectors, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect()
    expected = []
    for q in (k for k in rows if k % 10 == 0 and rows[k]):
        best = sorted((-int(np.dot(rows[q], v)), k) for k, v in rows.items() if v and k != q)[:5]
        expected += [(q, n, k, -s) for n, (s, k) in enumerate(best, 1)]
    assert [tuple(r) for r in got] == expected
    assert top_products(vectors.where("false"), F.lit(True)).count() == 0


def test_archives_round_trip_in_small_ranges(spark, workdir):
    rng = random.Random(6)
    html = [None, "", "short", "short", "x" * 200, "x" * 200, "é" * 90, *["".join(chr(rng.randrange(32, 900)) for _ in range(5000)) for _ in range(20)]]
    pages = spark.createDataFrame([(k, None if k == 3 else f"http://a/{k} b", h) for k, h in enumerate(html)], "page_id long, url string, html string")
    write_archives(pages.repartition(3), f"{workdir}/warc")
    got = {r.record_id: r for r in read_archives(spark, f"{workdir}/warc", 1000).collect()}
    assert len(got) == len(html)
    for k, h in enumerate(html):
        row, raw = got[f"urn:page:{k}"], (h or "").encode()
        assert (row.payload_bytes, row.payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", "urn:page:4") if k == 5 else ("response", None))
        assert row.payload == (None if k == 5 else raw)


def _member(kind, payload, content_type="application/http; msgtype=response", **fields):
    """A record as another crawler may write it; made up for the test."""
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" if content_type.startswith("application/http") else b""
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:{kind}>", "Content-Type": content_type, "Content-Length": len(http + payload)}
    head = "WARC/1.0\r\n" + "".join(f"{k}: {v}\r\n" for k, v in (named | {k.replace("_", "-"): v for k, v in fields.items()}).items())
    return gzip.compress(head.encode() + b"\r\n" + http + payload + b"\r\n\r\n")


def test_archives_of_other_crawlers(spark, workdir):
    sha1 = base64.b32encode(hashlib.sha1(b"body").digest()).decode()
    members = [
        _member("warcinfo", b"software: x\r\n\r\nmore", "application/warc-fields"),
        _member("request", b"", "application/http; msgtype=request"),
        _member("response", b"body", WARC_Payload_Digest=f"sha1:{sha1}"),
        _member("metadata", b"no digest", "text/plain"),
        _member("resource", b"body", "text/plain", WARC_Payload_Digest="other:xyz"),
    ]
    os.makedirs(f"{workdir}/crawl")
    with open(f"{workdir}/crawl/a.warc.gz", "wb") as out:
        out.write(b"".join(members))
    got = {r.record_type: (r.payload, r.payload_digest) for r in read_archives(spark, f"{workdir}/crawl", 100).collect()}
    assert got == {
        "warcinfo": (b"software: x\r\n\r\nmore", hashlib.sha256(b"software: x\r\n\r\nmore").hexdigest()), "request": (b"", hashlib.sha256(b"").hexdigest()),
        "response": (b"body", f"sha1:{sha1}"), "metadata": (b"no digest", hashlib.sha256(b"no digest").hexdigest()), "resource": (b"body", "other:xyz"),
    }
    with open(f"{workdir}/crawl/b.warc.gz", "wb") as out:
        out.write(_member("response", b"changed", WARC_Payload_Digest=f"sha1:{sha1}"))
    with pytest.raises(Exception, match="does not match its digest"):
        read_archives(spark, f"{workdir}/crawl").collect()


PAGE = """<html><head><title>T</title><style>p{}</style></head><body><header><h1>Site name</h1></header>
<nav><ul><li><a href=/a>Home</a><li><a href=/b>News</a></ul></nav><div class="cookie-notice"><p>We use cookies.</p></div>
<article><h1>Head&amp;line</h1><p>First  <b>bold</b>text
goes on.<p>Short.</p><div class="ad-slot">Buy now</div><form><input><label>Mail</label></form><blockquote>Said &eacute;.</blockquote>
<script>var a="<p>no</p>";</script><aside>Related</aside><p>Last</article>
<section id="comments"><article><p>Nice article, I liked reading every single word of it, and here is a long reply.</p></article></section>
<div class="sidebar"><p>Popular</p></div><footer>&copy; 2024</footer></body></html>"""


def test_main_text_keeps_the_article_only():
    assert main_text(PAGE) == "Head&line First boldtext goes on. Short. Said é. Last"
    assert main_text(None) == main_text("") == main_text("<p") == ""
    long = "A long paragraph of plain text that nothing around it marks as the article. " * 4
    assert main_text(f"<div><a href=x>Menu</a></div><div><p>{long}</p><p>{long}</p></div>") == " ".join((long * 2).split())


def test_names_and_styles_around_an_article_do_not_hide_it():
    text = "The article itself, in a sentence that is long enough to be told from menus and labels."
    for around in ('style="overflow:hidden"', 'class="content has-sidebar"', 'class="content-sidebar-wrap"', 'data-role="hidden nav"', 'title="a hidden gem" id=share-enabled'):
        assert main_text(f"<div {around}><article><p>{text}</p></article><div class=sidebar>Popular</div></div>") == text
        assert main_text(f"<article {around}><p>{text}</p></article>") == text
    assert main_text(f'<div class="content has-sidebar"><p>{text}</p></div>') == text
    assert main_text(f"<article><p>{text}</p><p hidden>{text}</p></article>") == text
    teaser = "<div class=related-posts><article><p>Another article</p></article></div>"
    assert main_text(f"<div class=content-sidebar-wrap><main><p>{text}</p></main>{teaser}</div>") == text


def test_extract_text_returns_every_page(spark):
    pages = spark.createDataFrame([(1, "u", PAGE), (2, None, None), (2, None, None)], "page_id long, url string, html string")
    assert sorted(len(r.text) for r in extract_text(pages).collect()) == [0, 0, len(main_text(PAGE))]
