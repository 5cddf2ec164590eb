"""Main-text extraction: the best-scoring contiguous region of a page.

A page is read as a sequence of words and tags. Words in places that hold articles score
positive; words in places that hold menus, adverts and the like, and all tags, score
negative. One linear scan finds the contiguous run with the highest sum, which is the
article. The weights are log odds counted on pages whose authors marked the article
themselves (``<article>`` or ``<main>``); those two tags carry no weight of their own, so
pages without them are read the same way.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LABELLED_PAGES = 2_000

SKIPPED = r"script|style|noscript|template|svg|title|iframe|object|select|textarea|button"
# Comments, elements whose content is never read, tags (quoted attributes may hold '<' and '>'; with a stray quote,
# the tag ends at the first '>'), other declarations. Nothing unquoted runs past the next '<', so that reading time
# stays in proportion to the page however many tags are left open.
MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({SKIPPED})\b[^<>]*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>\"']|\"[^\"]*+\"|'[^']*+')*+>|[^<>]*+>)|<[!?][^<>]*+>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
CONTAINERS = frozenset(
    "address article aside blockquote body details dialog div dl fieldset figure footer form header html main menu nav"
    " ol section table ul".split()
)
# Names that pages give to what surrounds an article, as tags or in class, id and role.
SURROUNDINGS = frozenset(
    "ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies"
    " copyright dialog discussion disqus footer form header login masthead menu modal nav navbar navigation newsletter"
    " notice notices pager pagination popup promo promotion related replies reply respond search share sharing sidebar"
    " signup social sponsor sponsored subscribe toolbar widget widgets".split()
)
ARTICLE = frozenset(("article", "main"))
PLAIN_PLACES = frozenset("p h1 h2 h3 h4 h5 h6 li td th dt dd pre blockquote figcaption caption div section".split())

Block = tuple[str, str, int, bool]
Weights = dict[str, float]


def surrounding_name(tag: str, attributes: str, in_article: bool) -> str | None:
    """The surrounding that an element stands for, if any; an article's own <header> is part of it."""
    if tag in SURROUNDINGS and not (tag == "header" and in_article):
        return tag
    for value in NAMED.findall(attributes):
        for name in re.split(r"[^a-z]+", value.lower()):
            if name in SURROUNDINGS and not (name == "header" and in_article):
                return name
    return None


def blocks_of(page: str) -> Iterator[Block]:
    """The page's text blocks: (text, place, tags since the last block, inside a marked article).

    ``place`` is the nearest surrounding the block lies in, else its own tag.
    """
    open_tags: list[tuple[str, str | None, bool]] = []
    own, tags, parts, at = "div", 0, [], 0

    def close_block() -> Iterator[Block]:
        nonlocal tags
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            place = open_tags[-1][1] if open_tags and open_tags[-1][1] else own
            yield text, place, tags, bool(open_tags and open_tags[-1][2])
            tags = 0

    for m in MARKUP.finditer(page):
        parts.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            continue
        yield from close_block()
        # Tags of a surrounding nested in the article say nothing about where the article ends.
        tags += not (open_tags and open_tags[-1][1] and open_tags[-1][2])
        own = tag if tag in PLAIN_PLACES and not m[2] else "div"
        if tag not in CONTAINERS:
            continue
        if not m[2]:
            outer = open_tags[-1] if open_tags else ("", None, False)
            name = surrounding_name(tag, m[4], outer[2]) if tag not in ("html", "body") else None
            open_tags.append((tag, outer[1] or name, outer[2] or tag in ARTICLE))
        elif any(t[0] == tag for t in open_tags):
            while open_tags.pop()[0] != tag:
                pass
    parts.append(page[at:])
    yield from close_block()


def count_places(pages: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words and tags inside and outside the marked article, by place, over labelled pages."""
    counts: Counter[tuple[str, bool]] = Counter()
    for batch in pages:
        for page in batch["html"]:
            for text, place, tags, inside in blocks_of(page):
                counts[place, inside] += text.count(" ") + 1
                counts["<tag>", inside] += tags
    yield pd.DataFrame([(p, i, n) for (p, i), n in counts.items()], columns=["place", "inside", "n"])


def learn_weights(pages: DataFrame, most: int = LABELLED_PAGES) -> Weights:
    """Weight of a word in each place, and of a tag, from at most ``most`` pages with a marked article.

    The pages are chosen by a hash of their id. The smoothing expects text in a named surrounding to
    lie outside and other text inside, which decides for places that no labelled page shows.
    """
    marked = pages.where(F.col("html").rlike(r"(?i)<(article|main)[\s>]")).select("page_id", "html")
    chosen = marked.orderBy(F.xxhash64("page_id"), "page_id").limit(most).select("html")
    counts = chosen.repartition(8).mapInPandas(count_places, "place string, inside boolean, n long")
    seen = {(r["place"], r["inside"]): r["n"] for r in counts.groupBy("place", "inside").agg(F.sum("n").alias("n")).collect()}
    weights = {}
    for place in SURROUNDINGS | PLAIN_PLACES:
        expected = (1, 20) if place in SURROUNDINGS else (20, 5)
        inside, outside = (seen.get((place, i), 0) + e for i, e in zip((True, False), expected))
        weights[place] = max(-3.0, min(3.0, math.log(inside / outside)))
    # Tags stand closer outside articles, and cost more the clearer that is; but never so much that the
    # two tags around a last paragraph of one word outweigh it.
    words = {i: sum(n for (p, j), n in seen.items() if j == i and p != "<tag>") + 1 for i in (True, False)}
    rate = {i: (seen.get(("<tag>", i), 0) + 1) / (words[i] + 1) for i in (True, False)}
    weights["<tag>"] = -max(0.1, min(1.0, math.log(max(rate[False] / rate[True], 1.0))))
    return weights


def main_text(page: str | None, weights: Weights) -> str:
    """The blocks of the best-scoring region, one a line, without surroundings nested in it."""
    blocks = list(blocks_of(page or ""))
    best, first, last, total, start = 0.0, 0, 0, 0.0, 0
    for i, (text, place, tags, inside) in enumerate(blocks):
        if inside and place in SURROUNDINGS:
            # Left out below in any case; a long one must not part the article.
            continue
        total += tags * weights["<tag>"]
        if total <= 0:
            total, start = 0.0, i
        total += (text.count(" ") + 1) * weights[place]
        if total > best:
            best, first, last = total, start, i + 1
    return "\n".join(text for text, place, _, _ in blocks[first:last] if place not in SURROUNDINGS)


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """One row per page: page_id, url, ``text`` and its length ``n_chars`` in code points.

    A null page, or one without article text, gives an empty text. Other columns are ignored.
    """

    def extract(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [main_text(page, weights) for page in batch.pop("html")]
            yield batch.assign(text=texts)

    found = pages.select("page_id", "url", "html").mapInPandas(extract, "page_id long, url string, text string")
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def run_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page of the pages table."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return extract_main_text(pages, learn_weights(pages))
