import time

from ledgerspark.llm.main_text import blocks, main_text

# Made-up pages.
PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</article><p>no</p>";</script></head>
<body><header>Site</header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <article>no</article> --><div class="ad">Buy</div>
<article class="post"><h1>One &amp; two</h1><p><b>First&nbsp;
 line.<br><p>Second <i>l</i>ine &lt;p&gt;<aside>Also</aside><form><p>Mail<input></form><div class="post-comments"><p>Nice!</p></div>
<div class="cookie-notice">Accept</div><ul><li>a<li>b</ul></article><footer>&copy; us</footer>"""
FOOT = "this site uses words that every page of the host repeats at its end"


def test_markup_and_host_templates(spark):
    plain = lambda words: f"<body><div>{words}</div><div>{FOOT}</div></body>"
    rows = [(1, "http://a.org/1", PAGE), (2, "http://a.org/2", None), (3, None, ""), (3, None, ""),
            (4, "http://b.org/1", plain("own text of the first page")), (5, "http://B.org/2", plain("another text entirely")),
            (6, "http://c.org/", plain("alone")), (7, "http://d.org/", "<main>" + "word " * 50_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text", "'h' as host")
    got = {r["page_id"]: r for r in main_text(pages).collect()}
    assert got[1]["text"] == "One & two\n\nFirst line.\n\nSecond line <p>\n\na\n\nb"
    assert got[2]["text"] == got[3]["text"] == ""
    assert got[4]["text"] == "own text of the first page" and got[5]["text"] == "another text entirely"
    assert got[6]["text"] == f"alone\n\n{FOOT}"
    assert all(r["n_chars"] == len(r["text"]) for r in got.values()) and got[7]["n_chars"] == 249_999
    assert main_text(pages).count() == len(rows) and main_text(pages.where("false")).count() == 0


def test_text_after_furniture_inside_an_article_stays():
    page = ('<article><p>One <a class="share" href="/s">Tell</a>two <span class="sponsored">Buy <span>now</span> here</span>three.</p>'
            '<p class="ad">Cheap <b>things</b></p><p>Four.</p><p class="promo">Un<b>closed<p>Five.</b><ul><li class="ad"><p>Six<li>Seven</ul></article>')
    assert blocks(page, True) == ["One two three.", "Four.", "Five.", "Seven"]
    assert blocks("<span><article><p>One</span> two</article></span>", True) == ["One two"]


def test_names_that_only_look_like_furniture_and_broken_tags():
    article = lambda content: blocks(f"<article>{content}</article>", True)
    assert article('<h2 id="related-work">A</h2><h2 id="social-impact" class="share">B</h2><p class="navy">C<p class="promontory">D') == ["A", "B", "C", "D"]
    assert article('<p>One <svg class="icon"/>two <svg viewBox="0"><text>no</text></svg>three</p><p>Four</p>') == ["One two three", "Four"]
    assert article('<p><a href="x"">Link</a> and <b class=\'a"b\'>bold</b> 1 < 2 <3</p>') == ["Link and bold 1 < 2 <3"]
    assert article('<p>a<script src="x"/>no</script>b<style>p > a {}</style></p>') == ["a b"]
    assert article('<p data-id="share">kept<div class="share-buttons">gone</div>') == ["kept"]


def test_a_page_of_broken_tags_takes_time_in_proportion():
    started = time.perf_counter()
    for piece in ('<b "', "<b ", "<b>", "<b></i>", "<b x='", "<p><b>", "<!--", "<a =\"", "<b><p></p>"):
        blocks("<main>Text" + piece * (1_000_000 // len(piece)), True)
    assert time.perf_counter() - started < 60


def test_copies_of_a_page_keep_their_text(spark):
    article = "a long enough article that two addresses of the same host both show in full"
    other = "quite another text that only this page of the host has to show to its readers"
    page = lambda *texts: "<body>" + "".join(f"<div>{text}</div>" for text in texts) + "</body>"
    rows = [(1, "http://a.org/1", page(article, FOOT)), (2, "http://a.org/mirror/1", page(article, FOOT)),
            (3, "http://b.org/1", page(article, FOOT)), (4, "http://b.org/1?again", page(article, FOOT)),
            (5, "http://b.org/print/1", page(article)), (6, "http://b.org/2", page(other, FOOT)),
            (7, "http://b.org/3", page(other[::-1], FOOT))]
    got = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: f"{article}\n\n{FOOT}", 2: f"{article}\n\n{FOOT}", 3: article, 4: article, 5: article, 6: other, 7: other[::-1]}
