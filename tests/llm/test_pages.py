"""Forms of web pages that articles must survive; all pages are made up."""

from __future__ import annotations

import pytest

from marginlens.llm.extraction import main_text
from marginlens.llm.queries import page_texts

LONG = " ".join(["A paragraph of the article about a river and its bridges."] * 4)
FORMS = {
    "hidden icon in a line": ('<p>Start <i aria-hidden="true"></i> rest.</p>', "Start rest."),
    "hidden words in a line": ('<p>Start <span hidden>x <span>y</span> z</span>rest.</p><p>Next.</p>', "Start rest.\n\nNext."),
    "hidden element that never ends": ("<article><p>One <b hidden>x</p><p>Two</p></article>", "One\n\nTwo"),
    "wrapper named after its sidebar": (
        f'<nav>Menu</nav><div class="layout sidebar-right"><div class="entry"><p>{LONG}</p></div><div class="sidebar">Ads</div></div>', LONG
    ),
    "wrapper named after its comments": (
        f'<a href="#">Skip</a><div id="post-and-comments"><p>{LONG}</p><div class="comments"><p>Nice!</p></div></div>', LONG
    ),
    "form around the page": (f'<form><div class="menu">Menu</div><div><p>{LONG}</p><input></div></form>', LONG),
    "article inside a marked wrapper": (f'<p>{LONG}</p><div class="widget"><article><p>Told here.</p></article></div>', f"{LONG}\n\nTold here."),
    "subject like a share price": (
        f'<article><p>{LONG}</p><p class="share-price">Up 5 %</p><div class="share-buttons">Tweet</div></article>', f"{LONG}\n\nUp 5 %"
    ),
    "formula": ("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>", "So x=2 holds."),
    "attribute of any length": (f'<article><p>Before</p><div data-x="{"a>b " * 9000}"><p>After</p></div></article>', "Before\n\nAfter"),
    "quote that never ends": ('<article><p>One</p><p title="x>Two</p></article>', "One\n\nTwo"),
    "comments longer than the article": (f'<div class="post"><p>Short.</p></div><div class="comments"><p>{LONG}</p></div>', "Short."),
    "only furniture by tag": ("<nav>Menu</nav><footer>Imprint</footer>", ""),
}


@pytest.mark.parametrize("form", FORMS)
def test_article_text(form):
    page, want = FORMS[form]
    assert main_text(f"<html><body>{page}</body></html>", None) == want


def test_query_returns_every_page(spark, tmp_path):
    pages = [(1, "https://a.example/1", f"<body><p>{LONG}</p>\n<p>é&amp;\tx</p></body>", 5), (2, None, None, 5), (2, None, None, 5), (3, "x", "", 5)]
    spark.createDataFrame(pages, "page_id long, url string, html string, n_chars int").write.parquet(f"{tmp_path}/pages.parquet")
    found = sorted((r["page_id"], r["text"], r["n_chars"]) for r in page_texts(spark, str(tmp_path)).collect())
    assert found == [(1, f"{LONG}\n\né& x", len(LONG) + 6), (2, "", 0), (2, "", 0), (3, "", 0)]
