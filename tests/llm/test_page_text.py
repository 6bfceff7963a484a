"""Main text of web pages.  All pages are made up for the tests."""

import random

from warung.llm.page_text import Page, main_texts

SCHEMA = "page_id int, url string, html string, nodes string"


def blocks(html):
    return [text for _, text in Page(html).main_blocks()]


def test_article_without_its_surroundings():
    html = """<!DOCTYPE html><head><title>T</title><style>p{}</style><script>var t="</p>";</script><body class="has-sidebar">
      <header>Site</header><nav><ul><li><a href="/x">Home</a></ul></nav><div id="cookieNotice">We use cookies</div><h1>Top &amp; more</h1>
      <div class="wrap sidebar-left"><article><header><h2>Caf&eacute;\n </h2></header><p><b>one<br>two&nbsp;<i>th</i>ree<p>a &lt; b<!-- no -->
      <ul><li>x<li>y</ul><table><tr><td>1<td>2</table><aside>See also</aside><form>Mail <input name="m"></form>
      <section class="comments"><article>First!</article></section></article></div><div>Buy now</div><footer>&copy; me"""
    assert blocks(html) == ["Top & more", "Café", "one two three", "a < b", "x", "y", "1", "2"]


def test_pages_without_an_article_and_broken_markup():
    assert blocks("just text") == ["just text"]
    assert blocks("<div>a</div>b<div class='ad'>c</div><p>d &amp e &#233; &am") == ["a", "b", "d & e é &am"]
    assert blocks("<p>a</i></div></p>b<b") == ["a", "b"]
    pick = random.Random(1)
    pieces = ["<![if x]>", "<![CDATA[", "]]>", "<!--", "-->", "<p", ">", "</", "<script>", "&#xD800;", "&#0;", "<a b='", '"', "<?x", "<!", "é", " ", "t"]
    for _ in range(3000):
        "\n".join(blocks("".join(pick.choices(pieces, k=pick.randint(1, 12))))).encode()


def test_parts_that_hardly_vary_on_a_site_go(spark):
    page = lambda i, title: (f"<article><h1>{title}</h1><p>Story {i} of the day.</p><div class=x><p>Get our app!</p></div>"
                             f"<div class=y><p>Written by {i}.</p></div></article>")
    rows = [(i, "https://a.example/" + str(i), page(i, "Same title"), "own") for i in range(8)]
    # On the second host the same article stands on every page, which tells nothing about noise.
    rows += [(20 + i, "https://b.example/" + str(i), page(0, "T"), "own") for i in range(8)]
    rows += [(40, None, page(0, "T"), None), (41, "https://a.example/", None, None), (42, "no url", "", None), (40, None, page(0, "T"), None)]
    found = {r.page_id: r for r in main_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    assert found[3].text == "Same title\n\nStory 3 of the day.\n\nWritten by 3." and found[3].nodes == "own"
    assert found[23].text == found[40].text == "T\n\nStory 0 of the day.\n\nGet our app!\n\nWritten by 0."
    assert found[41].text == found[42].text == ""


def test_long_page_and_empty_table(spark):
    long = "<article>" + "<p>word &amp; word</p>" * 30_000 + "</article>"
    pages = spark.createDataFrame([(1, "http://c.example", long, None)], SCHEMA)
    assert len(main_texts(pages).first().text.split("\n\n")) == 30_000
    assert main_texts(pages.limit(0)).count() == 0
