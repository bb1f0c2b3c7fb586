"""Page texts, web archives and the quality network, on rows made up for the tests."""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import functions as F

from dealerlens.llm import main_text, quality_model, web_archive

STORY = "The river rose slowly, and by noon, as everyone had feared, it stood at the doors. " * 3
PAGE = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style></head>
<body class="with-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav>
<div class="cookie-notice"><p>We use cookies, many, many.</p></div>
<main><article><header><h1>Flood &amp; rain</h1></header><script>if (a < b) "</p>"</script>
<p title="a > b">{STORY}<br>{STORY}<div class="ad">Buy,&nbsp;now</div><p>Short.<p>1 &lt; 2 <!-- <p>x -->
<aside><p>Also read</p></aside><ul><li>One<li>Two</ul><form><p>Mail</p></form>
<section id="comments"><p>{STORY} first!</p></section></article></main>
<footer><p>&copy; site</p></footer></body></html>"""


def test_article_without_what_surrounds_it():
    once = " ".join(STORY.split())
    assert main_text.main_text(PAGE) == "\n\n".join(
        ["Flood & rain", f"{once} {once}", "Short.", "1 < 2", "One", "Two"])


def test_pages_without_article_elements():
    body = f"<div class=menu>a, b, c, d</div><div><h2>T</h2><p>{STORY}</p><p>End.</div><div>x</div>"
    assert main_text.main_text(body) == "\n\n".join(["T", " ".join(STORY.split()), "End."])


def test_short_parts_of_pages_without_article_elements():
    once = " ".join(STORY.split())
    links = "<div><a href=/a>More, and more</a> <a href=/b>Even more</a></div>"
    first, last = f"<h2>Flood</h2><p>{STORY}</p><p>{STORY}</p>", "<h2>After</h2><p>It fell.</p>"
    for name in ("div", "section"):
        for inner in ("", "<div>"):
            page = (f"<body><div><{name}>{inner}{first}{inner.replace('<', '</')}</{name}>{links}"
                    f"<{name}>{last}</{name}><{name}>The end.</{name}></div><nav>Home page</nav></body>")
            assert main_text.main_text(page) == "\n\n".join(
                ["Flood", once, once, "After", "It fell.", "The end."])


def test_marked_parts_are_judged_by_what_they_hold():
    once = " ".join(STORY.split())
    side = f"<div class=sidebar><p>{STORY[:60]}</p></div><div id=comments><article><p>{STORY * 9}</p></article></div>"
    for outer in ("layout has-sidebar", "content with-comments", "widget", "page-header"):
        for inner in ("article class='post comments-open'", "main", "div"):
            body = f"<div class='{outer}'><{inner}><p>{STORY}</p><p>End.</p></{inner.split()[0]}></div>{side}"
            assert main_text.main_text(f"<body>{body}</body>") == f"{once}\n\nEnd.", (outer, inner)
    article = (f"<article><p>{STORY}</p><p class=notice>Mind the step.</p><p class=ad>Buy now.</p>"
               "<section id='related-work'><p>Others did.</p></section>"
               "<div class='related-posts'><p>Read on.</p></div></article>")
    assert main_text.main_text(f"<body>{article}<article><p>Later.</p></article></body>") == "\n\n".join(
        [once, "Mind the step.", "Others did.", "Later."])


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "plain words"), (4, "<p>open <b"), (4, "<p>open <b"),
             (None, "<script>never closed"), (6, "<!-- " + "x" * 90000), (7, "<p>" * 3000 + "deep")]
    found = main_text.extract_main_text(spark.createDataFrame(
        [(i, None, h, "t", 0) for i, h in pages],
        "page_id long, url string, html string, text string, n_chars int"))
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in found.collect()) == [
        (0, "", 0), (1, "", 0), (2, "", 0), (3, "plain words", 11), (4, "open", 4), (4, "open", 4),
        (6, "", 0), (7, "deep", 4)]


def test_archives_give_every_page_back(spark, scratch_dir):
    html = [PAGE + str(i) for i in range(40)] + [PAGE, PAGE, "", None, "é\r\n\r\nWARC/1.1\r\n", PAGE]
    pages = spark.createDataFrame(
        [(100 - i, f"http://a/ü {i}\n", h, "x") for i, h in enumerate(html)] + [(None, None, "new", "x")],
        "page_id long, url string, html string, file string")
    files = web_archive.write_archives(pages, f"file://{scratch_dir}/archives")
    found = {r.page_id: r for r in web_archive.read_archives(files).collect()}
    assert len(found) == len(html) + 1 == files.agg(F.sum("records")).first()[0]
    first = {}
    for i, h in enumerate(html):
        first[h or ""] = 100 - i  # ids fall, so the last is the smallest
    for i, h in enumerate(html):
        payload, r = (h or "").encode(), found[100 - i]
        original = first[h or ""]
        assert r.payload_bytes == len(payload)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (r.record_type, r.refers_to) == (
            ("response", None) if original == 100 - i else ("revisit", original))
        assert r.payload is None if r.refers_to else bytes(r.payload) == payload
    assert web_archive.read_archives(web_archive.write_archives(
        pages.limit(0), f"file://{scratch_dir}/none")).count() == 0


def test_each_archive_is_read_by_its_own_task(spark, scratch_dir):
    names = spark.range(40).selectExpr("concat('file:///none/', id) AS file").checkpoint()
    plan = web_archive.read_archives(names)._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning(file" in plan and ", 40)" in plan and "REPARTITION_BY_NUM" in plan


def test_network_learns_from_training_ids_only(spark):
    # Made-up texts: good ones of small letters, bad ones full of symbols.
    rng = np.random.default_rng(3)
    words = lambda: ["".join(map(chr, rng.integers(97, 123, 6))) for _ in range(60)]
    rows = [(i, (" " if i % 2 else "*** ").join(words()), i % 2) for i in range(200)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(None, None, 0.1), (500, "", 0.1)],
                                 "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, good if i < 150 else 1 - good) for i, _, good in rows]
                                   + [(None, 1), (7, None)], "doc_id long, quality int")
    found = quality_model.score_documents(docs, labels, F.col("doc_id") >= 150).collect()
    assert len(found) == 202 and all(0 <= r.score <= 1 for r in found)
    assert all((r.score > 0.5) == (r.doc_id % 2 == 1) for r in found if r.doc_id is not None and r.doc_id < 200)
    assert all(r.held_out == (r.doc_id is not None and r.doc_id >= 150) for r in found)
    assert quality_model.score_documents(docs.limit(0), labels).count() == 0
