"""The block labeller on made-up pages that it was not trained on."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from marginflow.llm import html_text
from marginflow.llm.page_grammar import PageWriter


@pytest.fixture(scope="module")
def labeller():
    return html_text.train_labeller()


def test_unseen_pages(labeller):
    writer = PageWriter(12345)
    pages = [html_text.page_blocks(writer.page()) for _ in range(300)]
    right = [(mains == np.array([b.main for b in p])) for p, mains in zip(pages, labeller.label(pages))]
    assert np.concatenate(right).mean() > 0.99


def test_text_of_a_page(spark, labeller):
    page = ('<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>'
            '<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav><!-- <p>no --><div class="ad">Buy now</div>'
            '<article><h1>Ein &amp; zwei</h1><p><b>First   line<br>goes\non &lt;here&gt;.<p>Sec<i>ond</i> one &eacute;&#33;</p>'
            '</article><div class="comments"><p>Great post, thanks</p></div><footer>&copy; me</footer>')
    rows = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<"), (5, "<div class='")], "page_id long, html string")
    got = {r[0]: r[1] for r in rows.select("page_id", html_text.main_text(rows.html, labeller)).collect()}
    assert got[1] == "Ein & zwei First line goes on <here>. Second one é!"
    assert got[2] == got[3] == "" and len(got) == 5


@pytest.mark.parametrize("head", [
    "<head><title>T</title><body>", "<head><meta charset=utf-8><title>T</title><style>p{}</style>",
    "<head><title>T</title><noscript><link href=x><body>", "<head><head><title>T</title>\n<body class=a>",
    "<title>T</title><body>", "<head><script>var a = 1</script></head><body>"])
def test_head_may_lack_its_end_tag(head):
    blocks = html_text.page_blocks(f"<!DOCTYPE html><html>{head}<article><h1>One</h1><p>Two</article>")
    assert [b.text for b in blocks] == ["One", "Two"]
    assert [b.text for b in html_text.page_blocks(f"{head}Plain <b>text</b>")] == ["Plain text"]


def test_text_of_a_page_without_head_end(spark, labeller):
    page = ("<!DOCTYPE html><html><head><title>T</title><body><nav><ul><li><a href=/a>Home</a></ul></nav>"
            "<article><h1>A title</h1><p>The first lines of a story.<p>And its end.</article><footer>&copy; me</footer>")
    rows = spark.createDataFrame([(page,)], "html string")
    assert rows.select(html_text.main_text(rows.html, labeller)).first()[0] == \
        "A title The first lines of a story. And its end."


# Pages written by hand for the test, none of them by the writer that the labeller learns from: html and its article.
WRITTEN = {
    "table": ("<nav><ul><li><a href=a>Home</a><li><a href=b>News</a></ul></nav><article><h1>Rainfall in spring</h1>"
              "<p>The valley saw more rain than in any year since records began.</p><table><tr><th>Month</th><th>Rain</th></tr>"
              "<tr><td>March</td><td>82 mm</td></tr><tr><td>April</td><td>97 mm</td></tr></table><p>Farmers expect a late "
              "harvest.</p></article><footer>&copy; 2024 Valley News. All rights reserved</footer>",
              "Rainfall in spring The valley saw more rain than in any year since records began. Month Rain March 82 mm "
              "April 97 mm Farmers expect a late harvest."),
    "linked list": ("<header><a href=/>Valley News</a></header><article><h1>Places to visit</h1><p>Five places are worth a trip "
                    "this summer.</p><ul><li><a href=1>The old mill</a></li><li><a href=2>The lake shore</a></li><li><a href=3>"
                    "The castle ruin</a></li></ul></article><aside><h3>Related</h3><ul><li><a href=4>More news</a></ul></aside>",
                    "Places to visit Five places are worth a trip this summer. The old mill The lake shore The castle ruin"),
    "short article": ("<nav><a href=a>Home</a> <a href=b>Contact</a></nav><article><h1>Closed on Monday</h1><p>The library stays "
                      "closed.</p></article><footer>Imprint</footer>", "Closed on Monday The library stays closed."),
    "table layout": ("<table><tr><td><ul><li><a href=a>Home</a></li><li><a href=b>Products</a></li><li><a href=c>Contact</a></li>"
                     "</ul></td><td><h1>How we bake bread</h1><p>Our dough rests for a whole day before it goes into the oven.</p>"
                     "<p>Then it bakes for an hour at high heat, until the crust is dark.</p></td></tr></table>",
                     "How we bake bread Our dough rests for a whole day before it goes into the oven. Then it bakes for an hour "
                     "at high heat, until the crust is dark."),
    "terms and caption": ("<div class=menu><a href=a>Start</a></div><div class=content><h2>Terms of sailing</h2><dl><dt>Port</dt>"
                          "<dd>The left side of a ship</dd><dt>Starboard</dt><dd>The right side of a ship</dd></dl><figure>"
                          "<img src=x><figcaption>A ship in the harbour</figcaption></figure></div><div class=footer>Copyright"
                          " 2020</div>", "Terms of sailing Port The left side of a ship Starboard The right side of a ship "
                          "A ship in the harbour"),
    "rule and stray quote": ('<article><h1>Notes</h1>one<hr>two<p title=5">First text<p a"b>Last text</article>',
                             "Notes one two First text Last text"),
}


@pytest.mark.parametrize("kind", WRITTEN)
def test_whole_article_of_written_pages(labeller, kind):
    html, article = WRITTEN[kind]
    blocks = html_text.page_blocks(f"<!DOCTYPE html><html><head><title>x</title></head><body>{html}</body></html>")
    assert " ".join(b.text for b, main in zip(blocks, labeller.label([blocks])[0]) if main) == article


@pytest.mark.parametrize("html", ["<div>x" * 100_000, "<b>" * 50_000 + "<td>x</td>" * 50_000, "<a " * 200_000,
                                  "<p>x</q>" * 100_000, '<i a="' * 50_000])
def test_time_grows_with_the_page(html):
    start = time.process_time()
    html_text.page_blocks(html)
    assert time.process_time() - start < 20


def test_empty_table(spark, labeller):
    assert spark.createDataFrame([], "html string").select(html_text.main_text(F.col("html"), labeller)).collect() == []


def test_gradient_matches_differences():
    """Back-propagation through all steps against a numeric derivative."""
    rng = np.random.default_rng(1)
    x = rng.normal(size=(5, 2, 3))
    w = rng.normal(size=(3 + html_text.HIDDEN, 4 * html_text.HIDDEN)) * 0.3
    states, memory = html_text.run_lstm(x, w)
    grad = html_text.lstm_gradient(x, w, memory, np.ones_like(states))
    for at in ((0, 0), (2, 30), (10, 50), (20, 90)):
        step = np.zeros_like(w)
        step[at] = 1e-4
        slope = (html_text.run_lstm(x, w + step)[0].sum() - html_text.run_lstm(x, w - step)[0].sum()) / 2e-4
        assert slope == pytest.approx(grad[at], rel=1e-2, abs=1e-3)
