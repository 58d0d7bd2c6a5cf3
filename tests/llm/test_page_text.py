"""Main text of made-up pages: held-out composed pages, and pages written out by hand."""

import random

import numpy as np

from quotehouse.llm import page_text
from quotehouse.llm.page_text import block_features, decode, fit_trees, log_odds, main_texts

STORY = "The river rose again on Monday, and the bridge was closed until the evening. "
PAGES = {
    1: ("""<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
        <nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- x --><div class="ad">Buy now.</div>
        <article><h1>High &amp; dry</h1><p><b>""" + STORY + """<br><p>""" + STORY * 2 + """</p><p>Short.</p></article>
        <footer>&copy; site</footer></body></html>""",
        "High & dry\n" + STORY.strip() + "\n" + (STORY * 2).strip() + "\nShort."),
    2: ("<body><div id=header>Paper</div><div class='cookie-notice'><p>We use cookies on this site.</p></div><div class=container>"
        f"<div class=post-content><h1>Flood</h1><p>{STORY * 3}</p><div class='share'><a href=x>Share</a></div><ul><li>one item, short<li>two</ul>"
        f"<p>{STORY}</p></div><div class=sidebar><h3>Popular</h3><ul><li><a href=x>Other story</a></ul></div></div>"
        f"<section id=comments><div class=comment><p>{STORY} I disagree.</p></div></section><form><p>Subscribe to letters</p></form></body>",
        f"Flood\n{(STORY * 3).strip()}\none item, short\ntwo\n{STORY.strip()}"),
    3: (None, ""), 4: ("", ""), 5: ("<nav>", ""),
}


def test_pages(spark):
    pages = spark.createDataFrame([(i, h, "clash") for i, (h, _) in PAGES.items()], "page_id long, html string, text string")
    found = {r.page_id: r.main_text for r in main_texts(pages).collect()}
    assert found == {i: text for i, (_, text) in PAGES.items()}
    assert main_texts(pages.limit(0)).count() == 0


def test_open_heads_end_where_the_body_begins():
    head = "<html><head><meta charset=utf-8><title>T</title><noscript><p>No</p></noscript><style>p{}</style>"
    for body in (f"<body><h1>High</h1><p>{STORY}", f"<h1>High</h1><p>{STORY}", f"<img src=x><h1>High</h1>{STORY}"):
        for end in ("</head>", "", "\n"):
            blocks = page_text.parse_page(head + end + body)
            for b in blocks:
                b.kept = True
            assert page_text.kept_text(blocks) == f"High\n{STORY.strip()}"


def test_share_among_siblings_leaves_out_the_parents_own_text():
    for n in (10, 49, 50, 200):
        features = block_features(page_text.parse_page(f"<div>{STORY * 9}" + "<p>four</p>" * n + "</div>"))
        assert np.allclose(features[2:, 6], 1 / n)


def test_held_out_pages(spark):
    rng, right, total = random.Random(99), 0, 0
    for _ in range(100):
        parser = page_text._MarkedParser()
        parser.feed(page_text.composed_page(rng))
        parser.close()
        decode(parser.blocks, log_odds(fit_trees(spark), block_features(parser.blocks)))
        right += sum(b.kept == m for b, m in zip(parser.blocks, parser.main))
        total += len(parser.blocks)
        assert all(b.parent.kept for b in parser.blocks[1:] if b.kept)
    assert right / total > 0.97
    blank = np.zeros_like(block_features(page_text.parse_page("")))
    assert np.isfinite(log_odds(fit_trees(spark), blank)).all()
