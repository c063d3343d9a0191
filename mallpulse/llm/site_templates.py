"""Main text of web pages, with each site's template removed.

A site repeats its menus, boxes and notices on page after page. Every element's subtree is hashed,
Spark counts on how many different pages of a host each subtree stands, and those that recur are
deleted before the text is taken. Elements whose tag or class already says that they are not the
article go in any case. Texts are quoted and republished within a site too. Paragraphs and headings
of a marked article therefore always stay, whatever stands around them, and a template has to recur
on a share of the site's pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallpulse.llm.storage import read_table, stored
from mallpulse.llm.url_rules import url_host

#: A subtree on at least so many different pages of a host, and on this share of them, belongs to its template.
MIN_PAGES, MIN_SHARE = 5, 0.1

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|select)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<more>(?>[^>"']+|"[^"]*"|'[^']*')*+)[^>]*>|<[!?][^>]*>""", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption".split())
BLOCKS = PROSE | frozenset("html head body main article section div nav header footer aside form menu ul ol li dl dt dd table thead tbody "
                           "tfoot tr td th caption figure fieldset address details summary dialog center button".split())
NOT_ARTICLE = frozenset("head nav footer aside form menu dialog button".split())
#: What a class, id or role calls an element that is not part of the article.
ASIDES = frozenset("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies disqus footer menu nav "
                   "navbar navigation newsletter notice notices popup promo related share sharing sidebar social sponsored subscribe widget".split())
#: Words that may follow such a name, as in ``comment-list``.
PARTS = frozenset("area bar block body box buttons consent container content inner item items left links list menu right section slot top unit widget wrap wrapper".split())
#: Words in front of it that tell how the page is laid out, as in ``has-sidebar``.
LAYOUT = frozenset("has have hide hides no not show shows with without".split())
#: Elements that end when one of the same kind begins.
SELF_CLOSING = {"p": PROSE | {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


@lru_cache(10_000)
def is_aside(name: str) -> bool:
    """Whether a class, id or role calls its element a menu, a box or the like: ``user-comments``, but not ``share-price``."""
    words = re.findall("[a-z]+", name.lower())
    while len(words) > 1 and words[-1] in PARTS and words[-1] not in ASIDES:
        words.pop()
    return bool(words) and words[-1] in ASIDES and words[0] not in LAYOUT


class Element:
    """An open element: where its text blocks start, and what its subtree holds so far."""

    def __init__(self, tag: str, start: int, fits: bool, kept: bool, in_article: bool, protected: bool):
        """``fits``: no tag around it rules the article out. ``kept``: no name does either."""
        self.tag, self.start, self.fits, self.kept, self.in_article, self.protected, self.parts = tag, start, fits, kept, in_article, protected, [tag]


def parse_page(html: str) -> tuple[list[tuple[str, bool, bool, bool]], list[tuple[int, int, int]]]:
    """Split a page into text blocks and hash its elements.

    Returns blocks as (text, kept, inside an article, inside a paragraph or heading of one) and, for
    every element that a template may own, (hash of its subtree, first block, end block).
    """
    blocks, elements, words, stack, at = [], [], [], [Element("", 0, True, True, False, False)], 0
    article_seen = False

    def end_block() -> None:
        if text := " ".join("".join(words).split()):
            blocks.append((text, stack[-1].kept, stack[-1].in_article, stack[-1].protected))
            stack[-1].parts.append(text)
        words.clear()

    def close() -> None:
        end_block()
        element = stack.pop()
        digest = blake2b("\0".join(element.parts).encode("utf-8", "surrogatepass"), digest_size=8).digest()
        stack[-1].parts.append(digest.hex())
        if len(blocks) > element.start and element.tag not in ("html", "body", "main", "article") and not element.protected:
            elements.append((int.from_bytes(digest, "big", signed=True), element.start, len(blocks)))

    for match in MARKUP.finditer(html):
        words.append(unescape(html[at:match.start()]))
        at, tag = match.end(), (match["tag"] or "").lower()
        if tag in ("br", "hr"):
            words.append(" ")
        elif tag in BLOCKS and match["end"]:
            end_block()
            if any(element.tag == tag for element in stack):
                while stack[-1].tag != tag:
                    close()
                close()
        elif tag in BLOCKS:
            end_block()
            while stack[-1].tag in SELF_CLOSING.get(tag, ()) or stack[-1].tag == "p":
                close()
            above = stack[-1]
            named = tag not in ("html", "body", "main") and any(is_aside(name) for found in NAMES.findall(match["more"]) for name in "".join(found).split())
            article = above.in_article or tag in ("article", "main")
            fits = above.fits and tag not in NOT_ARTICLE and not (tag == "header" and not article)
            # Whatever the boxes around it are called, the first marked article is the page's own.
            first = tag in ("article", "main") and not article_seen
            article_seen |= first and fits and not named
            kept = fits and not named and (above.kept or first)
            stack.append(Element(tag, len(blocks), fits, kept, article and kept, article and kept and (above.protected or tag in PROSE)))
    words.append(unescape(html[at:]))
    while len(stack) > 1:
        close()
    end_block()
    return blocks, elements


def main_text(html: str, template: set[int]) -> str:
    """The page's article without the subtrees in ``template``; without marked articles, all kept text."""
    blocks, elements = parse_page(html)
    gone = {n for digest, start, end in elements if digest in template for n in range(start, end)}
    left = [(text, article) for n, (text, kept, article, protected) in enumerate(blocks) if kept and (protected or n not in gone)]
    articles = [text for text, article in left if article]
    return " ".join(articles or [text for text, _ in left])


def extract_pages(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """``(page_id, url, text)`` with the main text of every page.

    Reads ``page_id``, ``url`` and ``html``; other columns are ignored. Null html counts as empty
    and gives an empty text. Pages without a host share one, the empty host. Copies of a page count
    as one page towards the template and each keep their row.
    """

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, content, digest) for host, content, html in batch.itertuples(index=False)
                    for digest in [None, *{e[0] for e in parse_page(html)[1]}]]  # None: the page itself
            hosts, contents, digests = zip(*rows, strict=True) if rows else ((), (), ())
            yield pd.DataFrame({"host": hosts, "content": contents, "subtree": pd.array(digests, "Int64")})

    def extracted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(html, set() if template is None else set(template))
                     for html, template in zip(batch["html"], batch["template"], strict=True)]
            yield batch[["page_id", "url"]].assign(text=texts)

    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumns(
        {"host": url_host("url"), "content": F.unhex(F.md5("html"))})
    subtrees = stored(keyed.select("host", "content", "html").mapInPandas(hashed, "host string, content binary, subtree bigint"), "subtrees")
    sizes = subtrees.where("subtree is null").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    recurring = subtrees.where("subtree is not null").distinct().groupBy("host", "subtree").count().where(F.col("count") >= min_pages)
    recurring = recurring.join(sizes, "host").where(F.col("count") >= min_share * F.col("pages")).select("host", "subtree")
    templates = subtrees.join(recurring, ["host", "subtree"]).groupBy("host", "content").agg(F.collect_set("subtree").alias("template"))
    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, url string, text string"
    return keyed.join(templates, ["host", "content"], "left").select("page_id", "url", "html", "template").mapInPandas(extracted, schema)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all pages and its length in characters."""
    return extract_pages(read_table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
