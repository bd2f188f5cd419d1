"""Article text of web pages, on pages made up for the tests and on the sample pages."""

import html
import os
import re

import pytest
from pyspark.sql import Row

from costlens.llm.main_text import extracted_pages, main_text, main_text_of

STORY = "The harbour was quiet when the first boats came back that morning, loaded with cod and stories of the storm."
MENU = "<nav><ul>" + "".join(f"<li><a href=/{k}>Section {k}</a></li>" for k in range(8)) + "</ul></nav>"


def test_an_article_loses_everything_around_and_between():
    page = f"""<html><head><title>x</title><style>p{{}}</style></head><body class="with-sidebar"><header><h2>Site name</h2></header>{MENU}
        <div id="cookie-notice">We use cookies.</div><main><article><header><h1>Boats&nbsp;return</h1></header><p>{STORY}<br>
        &amp; more <b>tales</b><div class="ad">Buy nets!</div><p>Short.<script>var t = "</p>";</script><form>Your mail <input></form>
        <section class="comments"><article><p>{STORY} says a reader</p></article></section></article></main>
        <div class="sidebar"><p>{STORY} elsewhere</p></div><footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == f"Boats return {STORY} & more tales Short."


def test_without_article_elements_the_densest_region_is_found():
    links = "".join(f"<div><a href=/{k}>Read on {k}</a></div>" for k in range(30))
    page = f"<body><div>Home</div>{links}<div id=text><h1>Boats return</h1><p>{STORY}</p><p>Short.</p><p>{STORY}</p></div>{links}</body>"
    assert main_text(page) == f"Boats return {STORY} Short. {STORY}"


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("  ", ""), ("plain text", "plain text"), ("<p>a<p>b", "a b"), (MENU, ""), ("<", "<"), ("a &lt;b&gt; &#8364; &unknown; \x00", "a <b> € &unknown; \x00"),
    ("<div class=ad>x", ""), ("<div class=ad><article>text</article></div>", "text"), ("</div></p>a</b>", "a"), ("<article>" * 3000 + "deep", "deep"),
    ("<!-- c --><article><p>" + "word " * 50_000, ("word " * 50_000).strip()),
])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_sample_pages_give_their_article_whole(spark, sf001):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(os.path.join(sf001, "pages.parquet")).collect()}
    found = extracted_pages(spark, sf001).collect()
    assert len(found) == len(pages)
    for row in found:
        inner = re.search("<article>(.*)</article>", pages[row["page_id"]], re.S).group(1)
        assert row["text"] == " ".join(html.unescape(re.sub("<[^>]*>", " ", inner)).split())
        assert row["n_chars"] == len(row["text"])


def test_an_empty_table_and_other_columns_pass(spark):
    pages = spark.createDataFrame([Row(html="<p>a", text="mine")])
    assert pages.withColumn("found", main_text_of(pages["html"])).first() == Row(html="<p>a", text="mine", found="a")
    assert pages.limit(0).select(main_text_of(pages["html"])).isEmpty()
