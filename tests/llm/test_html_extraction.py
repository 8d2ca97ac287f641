import html
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from fanlens.llm.html_extraction import content, extract, main_text

LONG = "The river rose again last night, and the people who live by the old bridge had to leave their houses."


@pytest.mark.parametrize("seed", range(40))
def test_cut_is_the_cheapest_labelling(seed):
    rng = random.Random(seed)
    n = rng.randint(1, 9)
    costs = [rng.choice([-3.0, -1.0, 0.0, 0.5, 2.0]) for _ in range(n)]
    edges = [(a, b, rng.choice([0.25, 1.0, 2.0])) for a in range(n) for b in range(a) if rng.random() < 0.5]

    def cost(labels):
        return sum(abs(c) for c, x in zip(costs, labels) if (c > 0) != x and c) + sum(w for a, b, w in edges if labels[a] != labels[b])

    assert cost(content(costs, edges)) == pytest.approx(min(map(cost, itertools.product([False, True], repeat=n))))


def page(article, before="", after=""):
    """A made-up page around an article."""
    return f"""<!DOCTYPE html><html class="no-sidebar"><head><title>Title</title><style>p {{}}</style><script>var a = "<p>no</p>";</script></head>
        <body class="header-fixed"><header><img alt="x">Daily News</header><nav><ul><li><a href="/">Home</a><li><a href="/w">World</a></ul></nav>
        {before}{article}{after}<footer>All rights reserved. {LONG}</footer></body></html>"""


@pytest.mark.parametrize("before, after", [
    (f'<div class="cookie-notice">{LONG}</div>', ""), (f'<div class="ad">{LONG}</div>', f"<aside><p>{LONG}</p></aside>"),
    ("", f'<section id="comments"><article><p>{LONG}</p></article></section>'), (f"<form><p>{LONG}</p><input></form>", f"<!-- <p>{LONG}</p> -->"),
    ('<div class="sidebar-wrapper">', "</div>")])
def test_only_the_article_stays(before, after):
    article = f"<article><header><h1>Flood&nbsp;news</h1></header><p>{LONG}<p>A <b>sh</b>ort\n &lt;one&gt;<br>here<ul><li>Yes</ul></article>"
    assert main_text(page(article, before, after)) == f"Flood news\n{LONG}\nA short <one> here\nYes"


def test_pages_without_an_article_element():
    body = f"<div><div><h2>Flood news</h2><p>{LONG}</p><p>{LONG}</p><p>More soon.</p><p>{LONG}</p></div></div>"
    assert main_text(page(body)) == f"Flood news\n{LONG}\n{LONG}\nMore soon.\n{LONG}"
    assert LONG in main_text(LONG)


def test_broken_and_long_pages():
    for text in ("", "<", "<p", "</", "<!--", "<!-->" + LONG, "<![CDATA[", "&", "<script>" * 50_000, "<!--" * 50_000, "<a " * 50_000,
                 "<p class='" * 50_000, "</div>" * 50_000, "<" * 200_000):
        assert main_text(text) in ("", LONG)
    assert main_text("<main>" + "<div><p>word" * 50_000) == "\n".join(["word"] * 50_000)
    assert main_text("<main>" + f"<nav>{LONG}</nav><p>{LONG}</p>" * 5_000) == "\n".join([LONG] * 5_000)


def test_equals_the_articles_of_the_sample_pages(spark, sf001):
    """Articles of these pages hold nothing but headlines and paragraphs, so patterns can find them."""
    pages = spark.read.parquet(f"{sf001}/pages.parquet")
    df = pages.select("html", "page_id").union(spark.createDataFrame([(None, -1), ("", -2)], "html string, page_id bigint"))
    for source, _, text in df.withColumn("text", extract(F.col("html"))).collect():
        found = re.search("<article>(.*)</article>", source or "", re.S)
        parts = re.split("</?(?:p|h1)>", found[1] if found else "")
        plain = [" ".join(html.unescape(re.sub("<[^>]*>", "", x.replace("<br>", " "))).split()) for x in parts]
        assert text == "\n".join(filter(None, plain))
    assert df.limit(0).select(extract(F.col("html"))).collect() == []
