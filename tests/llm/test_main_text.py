"""Main text of made-up web pages."""

import html
import re

from pyspark.sql import functions as F

from tidemark.llm.corpus import table
from tidemark.llm.main_text import extract_main_text, main_text, page_texts

COMMENT = "I have read this twice and still think that the author is wrong about nearly all of it. " * 20
PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p {{ }}</style><body class="has-sidebar">
<header><h1>The Daily Page</h1></header><div class="main-menu"><a href="/">Home</a> <a href="/x">More</a></div>
<div id="cookie-notice">We use cookies to make this page work as well as it can for you.</div>
<div class="content"><h2>Rain &amp; wind</h2><p>It rained   all <b>day</b>, and<br>the wind was strong.
<p>Ships stayed in the harbour until the late evening, when it calmed down.<ul><li>One<li>Two</ul>
<div class="ad">Buy umbrellas now</div><script>var a = "</p>";</script></div>
<aside>Weather in other places</aside><section class="comments"><p>{COMMENT}</p></section>
<form><p>Your address</p><input name="mail"></form><footer>&copy; All rights reserved</footer></body></html>"""


def test_only_the_article_stays():
    assert main_text(PAGE).split("\n") == [
        "Rain & wind",
        "It rained all day, and the wind was strong.",
        "Ships stayed in the harbour until the late evening, when it calmed down.",
        "One",
        "Two",
    ]


def test_article_elements_are_taken_whole():
    page = "<body><form><article><header><h1>A</h1></header><section><p>long text " + "word " * 200
    page += "</p><p>more words here</p></section><section><p>b</p></section><footer>c</footer></article></form>"
    assert main_text(page).split("\n")[0] == "A" and main_text(page).split("\n")[-2:] == ["more words here", "b"]


def test_broken_and_empty_pages():
    assert main_text("") == main_text("<script>x") == main_text("<nav>a</nav>") == ""
    assert main_text("1 < 2 &amp; 3&nbsp;> 2") == "1 < 2 & 3 > 2"
    assert main_text("<p>x</div></b><p>y") == "x\ny"
    assert main_text("<div>" * 50_000 + "deep") == "deep"


def test_pages_give_all_text_of_their_article_element(spark, sf001):
    """Here every page marks its article, so a plain search can find the same text."""
    pages = {row["page_id"]: row["html"] for row in table(spark, sf001, "pages").collect()}
    found = page_texts(spark, sf001).collect()
    assert len(found) == len(pages)
    for row in found:
        article = re.search(r"(?s)<article>(.*)</article>", pages[row["page_id"]]).group(1)
        blocks = [re.sub(r"<[^>]+>", "", part.replace("<br>", " ")) for part in re.split(r"</?(?:p|h1)>", article)]
        lines = [" ".join(html.unescape(block).split()) for block in blocks]
        assert row["text"] == "\n".join(filter(None, lines))
        assert row["n_chars"] == len(row["text"])


def test_null_pages_and_empty_tables(spark):
    pages = spark.createDataFrame([(None,), ("",), ("<p>a",), ("<p>a",)], "html string").withColumn("text", F.lit("mine"))
    out = pages.select(extract_main_text("html").alias("found"))
    assert sorted(row["found"] for row in out.collect()) == ["", "", "a", "a"]
    assert pages.limit(0).select(extract_main_text("html")).count() == 0
