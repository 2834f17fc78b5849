"""Main text of made-up pages."""

from ticketlake.llm.html_text import extract_text

SCHEMA = "page_id long, url string, html string, host string, blocks int"


def texts(spark, pages):
    rows = [(k, url, html, "clash", 1) for k, (url, html) in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(pages)
    return [x.text for x in sorted(found, key=lambda x: x.page_id)]


def test_what_a_site_repeats_goes(spark):
    """Nothing here is named as a menu or a notice; it only recurs."""
    page = '<div class="x1"><ul><li><a href="/{0}">To {0}</a><li><a>More {0}</a></ul></div><div><p>We moved!</div><div><div><p>Read {0}.</p><p>Same line.</p><div>Call us: 123</div>Long story {0}{0}{0}</div></div>'
    pages = [("http://Site.example/a?b", page.format(f"nr {k}")) for k in range(20)]
    pages += [("http://small.example", page.format("alone"))]
    got = texts(spark, pages)
    assert got[3] == "Read nr 3.\nSame line.\nLong story nr 3nr 3nr 3"
    assert got[20] == "To alone\nMore alone\nWe moved!\nRead alone.\nSame line.\nCall us: 123\nLong story alonealonealone"


def test_copies_of_an_article_are_no_template(spark):
    page = "<article><h1>Soup</h1><ul><li>Water</ul><p>Boil.</article>"
    assert texts(spark, [("http://a.example/", page)] * 30) == ["Soup\nWater\nBoil."] * 30


def test_elements_around_the_article(spark):
    page = """<!DOCTYPE html><title>No</title><body class="has-sidebar"><form><header><h1>Site</h1></header><nav>Menu</nav>
    <div id="cookieNotice">We use cookies</div><aside>See also</aside><article><header><h1>A &amp; B</h1></header>
    <script>var t = "</p>";</script><p>One<br>two &lt;b&gt; &#8212; <b>th</b>ree
    <p>Four<style>p {}</style><!-- five --><table><tr><td>x<td>y</table><div class="comment-list"><article>Nice!</article></div></article>
    <div class="ad">Buy</div><footer>&copy; me</footer></form>"""
    assert texts(spark, [("http://a.example/", page)]) == ["A & B\nOne two <b> — three\nFour\nx\ny"]


def test_odd_pages(spark):
    deep = "<div>" * 5_000 + "deep" + "</div>" * 5_000
    long = "<p>" + "word &eacute; " * 200_000
    got = texts(spark, [("u", None), (None, ""), (None, "plain  text\n"), ("u", "<p>a<p"), ("u", "</p></x><p>b</div>c"), ("u", deep), ("u", long)])
    assert got == ["", "", "plain text", "a", "b\nc", "deep", ("word é " * 200_000).strip()]
    assert texts(spark, []) == []
