"""Main text of web pages by the best-scoring run of words and tags.

A page is read as a sequence of words and tags. Words score positive and tags
negative, and the contiguous run with the highest sum is the article: dense text
with little markup. The weights come from labelled pages. A tag costs more the
more often it stands outside articles there, and text inside containers that
labelled pages keep out of articles (menus, adverts, footers) counts for nothing
and is left out, with its tags, also within the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Comments, elements whose content is no markup, and tags with quoted attributes.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[!?][^>]*>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo br cite code data del dfn em font i img input ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
# These need no end tag, so they are not kept as open containers.
LIGHT = INLINE - {"a", "span"} | frozenset("p li td th tr dt dd option hr meta link base col source html body".split())
# Containers that hold no article text on any page; labelled pages add to them.
APART = frozenset("nav footer header aside form button select menu dialog iframe object svg "
                  ".ad .ads .advert .advertisement .banner .comment .comments .cookie .disqus .menu .navigation "
                  ".newsletter .notice .popup .promo .related .share .sidebar .social .sponsored".split())


@dataclass
class Piece:
    """A tag, or the text up to the next one, with the labels of the containers around it."""
    tag: str = ""
    text: str = ""
    around: tuple[str, ...] = ()
    breaks: bool = False


def pieces(page: str | None) -> list[Piece]:
    """Tags and texts of a page in order; unclosed containers end with the container around them.

    A container's own tags count as being inside it.
    """
    page = page or ""
    found, end = [], 0
    open_, around = [], ()

    def add_text(text: str) -> None:
        if text:
            found.append(Piece(text=html.unescape(text), around=around))

    for m in MARKUP.finditer(page):
        add_text(page[end:m.start()])
        end = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if m[2]:
            found.append(Piece(tag="/" + name, breaks=name not in INLINE, around=around))
            at = next((i for i in range(len(open_) - 1, -1, -1) if open_[i][0] == name), None)
            if at is not None:
                del open_[at:]
                around = tuple(label for labels in open_ for label in labels)
            continue
        if name not in LIGHT and not m[4].endswith("/"):
            names = " ".join(a or b or c for a, b, c in NAMES.findall(m[4])) if "=" in m[4] else ""
            open_.append((name, *("." + n.lower() for n in names.split())))
            around += open_[-1]
        found.append(Piece(tag=name, breaks=name not in INLINE, around=around))
    add_text(page[end:])
    return found


@dataclass
class Weights:
    """Cost per tag, and labels of containers whose text is left out."""
    tags: dict[str, float] = field(default_factory=dict)
    apart: frozenset[str] = APART
    unknown_tag: float = 0.5

    def main_text(self, page: str | None) -> str:
        """Blocks of the best-scoring run, joined by an empty line; empty if there is no text."""
        found = pieces(page)
        best, best_run, total, start = 0.0, (0, 0), 0.0, 0
        for i, piece in enumerate(found):
            if not self.apart.isdisjoint(piece.around):
                continue
            if piece.tag:
                total -= self.tags.get(piece.tag, self.unknown_tag)
            else:
                total += len(piece.text.split())
            if total <= 0:
                total, start = 0.0, i + 1
            elif total > best:
                best, best_run = total, (start, i + 1)
        blocks, block = [], []
        for piece in found[slice(*best_run)]:
            if piece.breaks:
                blocks.append("".join(block))
                block = []
            elif piece.tag == "br":
                block.append(" ")
            elif piece.text and self.apart.isdisjoint(piece.around):
                block.append(piece.text)
        blocks.append("".join(block))
        return "\n\n".join(filter(None, (" ".join(b.split()) for b in blocks)))


def learn(labelled: Iterable[str]) -> Weights:
    """Weights from pages that mark their article with an ``article`` element.

    A tag costs between a tenth of a word and ten words, by its share outside
    articles. A class, id or role sets text apart, beside those in APART, if at
    least nine tenths of the words under it lie outside articles.
    """
    read = [[(p, "article" in p.around and p.tag not in ("article", "/article")) for p in pieces(page)]
            for page in labelled]
    words_in, words_out = Counter(), Counter()
    for piece, within in (x for page in read for x in page):
        if piece.text:
            (words_in if within else words_out).update(dict.fromkeys(piece.around, len(piece.text.split())))
    apart = APART | {x for x in words_out if x.startswith(".") and words_out[x] >= 9 * (words_in[x] + 2)}
    inside, outside = Counter(), Counter()
    for piece, within in (x for page in read for x in page):
        if piece.tag and apart.isdisjoint(piece.around):
            (inside if within else outside)[piece.tag] += 1
    return Weights({t: 0.1 + 9.9 * outside[t] / (inside[t] + outside[t]) for t in inside | outside}, apart)


def extract(pages: DataFrame, labelled: DataFrame, sample: int = 1000) -> DataFrame:
    """Add ``main_text`` to ``pages`` (column html), with weights from ``labelled`` (column html).

    At most ``sample`` labelled pages are used. Without any, all tags cost half
    a word and only well-known containers are set apart. Every row stays; a
    null or empty page gives an empty text. An existing column main_text is
    replaced.
    """
    weights = learn(r.html for r in labelled.select("html").filter(
        F.col("html").rlike("(?i)<article\\b")).limit(sample).toLocalIterator())

    @F.pandas_udf("string")
    def main_text(page: pd.Series) -> pd.Series:
        return page.map(weights.main_text)

    return pages.withColumn("main_text", main_text(F.coalesce("html", F.lit(""))))


def article_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every page; pages that mark their article are the labelled ones."""
    pages = spark.read.parquet(f"{base}/pages.parquet").select("page_id", "url", "html")
    return extract(pages, pages).select("page_id", "url", F.col("main_text").alias("text"),
                                        F.length("main_text").cast("long").alias("n_chars"))
