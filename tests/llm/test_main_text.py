"""Main text against the marked article of pages not learned from, and on made-up pages."""

import html
import re

from wattlake.llm import main_text


def marked_article(page):
    """Blocks of the article element, for pages whose markup inside it is only p, b, br and h1."""
    inner = re.search(r"<article>(.*)</article>", page, re.S)[1]
    blocks = [" ".join(html.unescape(re.sub(r"<[^>]*>", " " if "br" in b[:9] else "", b)).split())
              for b in re.split(r"</?(?:p|h1)>", inner)]
    return "\n\n".join(b for b in blocks if b)


def test_held_out_pages_give_their_article(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/pages.parquet").orderBy("page_id").collect()
    weights = main_text.learn(r.html for r in rows[::2])
    for row in rows[1::2]:
        plain = row.html.replace("<article>", "<div>").replace("</article>", "</div>")
        assert weights.main_text(row.html) == marked_article(row.html)
        assert weights.main_text(plain) == marked_article(row.html)


# A made-up page with every kind of text that is no article.
PAGE = """<!doctype html><title>Not this</title><header>Site name</header><nav><ul><li><a href='/a>b'>Home</a></ul></nav>
<div class="cookie notice">We use cookies on this site, agree now</div>
<article><h1>A &lt;title&gt;</h1><p>First <b>bold</b> part,
 second&nbsp;line.<!-- <p>no</p> --><p>More text<br>here &amp; there.<aside>Read this too</aside>
<form>Your mail <input name=m><button>Send</button></form><p>Last words of it.</p><script>var p = "<p>x</p>";</script></article>
<section id=comments><p>Great article, thanks for writing all of this down</section><footer>&copy; all rights reserved</footer>"""
WANT = "A <title>\n\nFirst bold part, second line.\n\nMore text here & there.\n\nLast words of it."


def test_only_the_article_is_left():
    for weights in (main_text.Weights(), main_text.learn([PAGE])):
        assert weights.main_text(PAGE) == WANT


def test_odd_rows(spark):
    schema = "page_id long, url string, html string, main_text int, text string"
    rows = [(1, None, None, 1, "x"), (2, "u", "", 1, "x"), (3, "u", PAGE, 1, None), (3, "u", PAGE, 1, None),
            (4, "u", "<p>" + "word " * 200000, 1, "x"), (None, "u", "<<p <!-- open", 1, "x")]
    pages = spark.createDataFrame(rows, schema)
    got = sorted((r.page_id or 0, len(r.main_text)) for r in main_text.extract(pages, pages).collect())
    assert got == [(0, 3), (1, 0), (2, 0), (3, len(WANT)), (3, len(WANT)), (4, 999999)]
    assert main_text.extract(pages.limit(0), pages.limit(0)).count() == 0
