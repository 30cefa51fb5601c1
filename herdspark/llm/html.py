"""Main text of web pages: the contiguous part of a page with the greatest sum of scores.

A page is read as a sequence of tags and words. Words score positive, the less the rarer words in such a
surrounding are part of an article; tags score negative, the more the rarer they stand in one there: a link
in an article costs next to nothing, whatever links are elsewhere. The weights come from pages that mark
their article. One linear scan finds the best part, and what is known to be no text (menus, forms, adverts,
comments of readers) is left out of it and counts nothing.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: At most so many pages are used to learn the weights.
SAMPLE_PAGES = 500

#: Elements whose content isn't text.
RAW = "script|style|noscript|template|svg|iframe|textarea|title"
#: Elements that tell what the words in them are; their beginnings and ends form a tree.
SURROUNDINGS = frozenset("head body main article section div nav header footer aside form ul ol dl table figure".split())
#: Elements that begin a new block of text.
BLOCKS = SURROUNDINGS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th caption blockquote pre hr address figcaption".split())
#: Surroundings, and names given as class, id or role, that never hold an article's text.
LEFT_OUT = frozenset("head nav header footer aside form".split())
LEFT_OUT_NAMES = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments cookie cookies
    disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo related share sharing sidebar
    social sponsor sponsored subscribe toolbar widget
    ad-banner ad-container ad-slot ad-wrapper comment-form comment-list comments-area cookie-banner cookie-consent cookie-notice
    main-menu main-nav main-navigation nav-bar nav-menu newsletter-signup page-footer post-navigation related-articles related-posts
    share-buttons site-footer site-header site-nav site-navigation social-links social-share widget-area""".split())
#: They hold the page's text whatever they are called: names such as ``has-sidebar`` tell of the layout.
NEVER_LEFT_OUT = frozenset("body main article".split())

#: A quote opens a value only after an equals sign; elsewhere it is a character like others.
TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)|<(?P<end>/?)(?P<tag>[a-z][a-z0-9]*+)(?P<rest>(?:=\s*+\"[^\"]*+(?:\"|\Z)|=\s*+'[^']*+(?:'|\Z)|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)",
    re.IGNORECASE | re.DOTALL)
NAMES = re.compile(r"(?<![^\s\"'/])(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)


class Part(NamedTuple):
    """A tag (text is None) or a run of text, with the surrounding it stands in: ``article`` or ``main`` for all
    that is inside one, else the innermost element. Both tags of an element left out are left out too."""

    tag: str
    text: str | None
    surrounding: str
    left_out: bool


#: For surroundings and tags that the labelled pages don't have.
WORD_WEIGHT, TAG_WEIGHT = 0.5, -1.0
LEAST_WORD, MOST_TAG = 0.01, -0.01


class Weights(NamedTuple):
    """By surrounding, and by surrounding and tag; the surrounding None stands for a tag's places taken together."""

    words: dict[str | None, float]
    tags: dict[tuple[str | None, str], float]

    def of(self, part: Part, surrounding: str | None) -> float:
        if part.left_out:
            return 0.0
        if part.text is not None:
            return self.words.get(surrounding, WORD_WEIGHT) * len(part.text.split())
        if surrounding == "article":
            return self.tags.get((surrounding, part.tag), MOST_TAG)
        anywhere = max(TAG_WEIGHT, self.tags.get((None, part.tag), TAG_WEIGHT))
        return self.tags.get((surrounding, part.tag), anywhere) if surrounding else anywhere


def left_out_names(attributes: str) -> set[str]:
    """The names in class, id and role that leave an element out. Only whole names count, but for a number at
    their end (``ad-3``)."""
    names = " ".join("".join(filter(None, m.groups())) for m in NAMES.finditer(attributes)).lower().replace("_", "-").split()
    return {re.sub(r"-?[0-9]+$", "", name) for name in names} & LEFT_OUT_NAMES


def parts(page: str) -> Iterator[Part]:
    """The page's tags and texts. Unclosed elements end with the surrounding they stand in."""
    stack: list[tuple[str, str, bool]] = [("", "", False)]
    place = 0
    for found in TOKEN.finditer(page):
        if found.start() > place:
            yield Part("", page[place : found.start()], stack[-1][1], stack[-1][2])
        place = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        left_out = False
        if tag in SURROUNDINGS:
            if not found["end"]:
                around, left_out = stack[-1][1:]
                left_out = left_out and tag not in ("body", "main")  # readers' comments can be articles too
                left_out = left_out or tag in LEFT_OUT or tag not in NEVER_LEFT_OUT and bool(left_out_names(found["rest"]))
                yield Part(tag, None, around, left_out)
                stack.append((tag, around if around == "article" or around == "main" and tag != "article" else tag, left_out))
                continue
            if any(tag == x[0] for x in stack):
                while (ended := stack.pop())[0] != tag:
                    pass
                left_out = ended[2]
        yield Part(found["end"] + tag, None, stack[-1][1], left_out or stack[-1][2])
    if place < len(page):
        yield Part("", page[place:], stack[-1][1], stack[-1][2])


def learned(pages: list[str]) -> Weights:
    """Weights from pages with exactly one ``article`` element: how often a word or tag is inside it."""
    inside, every = Counter(), Counter()
    for page in pages:
        found = [p for p in parts(page) if not p.left_out]
        if sum(p.tag == "article" for p in found) != 1:
            continue
        for part in found:
            keys, n = ([part.surrounding], len(part.text.split())) if part.text is not None else ([(part.surrounding, part.tag), (None, part.tag)], 1)
            for key in keys:
                every[key] += n
                inside[key] += n * (part.surrounding == "article")
    return Weights({k: max(LEAST_WORD, (inside[k] + 0.5) / (n + 1)) for k, n in every.items() if n and not isinstance(k, tuple)},
                   {k: min(MOST_TAG, -10 * (1 - (inside[k] + 1) / (n + 1))) for k, n in every.items() if isinstance(k, tuple)})


def main_text(page: str, weights: Weights) -> str:
    """The text of the page's best part, its blocks joined by an empty line.

    Where a page has no article, its ``main`` counts as one. Where it has neither, nothing is known of its
    surroundings, as the weights tell what stands beside an article."""
    found = list(parts(page))
    marked = {p.surrounding for p in found if not p.left_out}
    article = next((x for x in ("article", "main") if x in marked), None)
    best, span, total, start = 0.0, (0, 0), 0.0, 0
    for i, part in enumerate(found):
        if total <= 0:
            total, start = 0.0, i
        total += weights.of(part, article and ("article" if part.surrounding == article else part.surrounding))
        if total > best:
            best, span = total, (start, i + 1)
    blocks: list[list[str]] = [[]]
    for part in found[slice(*span)]:
        if part.text is None:
            if part.tag.lstrip("/") in BLOCKS:
                blocks.append([])
            elif part.tag == "br":
                blocks[-1].append(" ")
        elif not part.left_out:
            blocks[-1].append(part.text)
    return "\n\n".join(filter(None, (" ".join(html.unescape("".join(b)).split()) for b in blocks)))


def labelled_sample(pages: DataFrame, id_column: str, html_column: str, size: int) -> list[str]:
    """At most ``size`` different pages with an article, those with the smallest hashes.

    Only hashes are compared over all pages; no page but the chosen ones leaves its task."""
    marked = pages.select(F.xxhash64(id_column, html_column).alias("hash"), F.col(html_column).alias("html")).where(F.contains("html", F.lit("<article")))
    chosen = [r[0] for r in marked.select("hash").distinct().orderBy("hash").limit(size).collect()]
    return [r[0] for r in marked.where(F.col("hash") <= chosen[-1]).dropDuplicates(["hash"]).select("html").collect()] if chosen else []


def extract_text(pages: DataFrame, id_column: str = "page_id", html_column: str = "html", url_column: str = "url",
                 sample_pages: int = SAMPLE_PAGES) -> DataFrame:
    """One row for each page: its id, url, main ``text`` and ``n_chars``.

    Null and empty pages, and pages without words, have an empty text. A page cut short is read to its
    end. No shuffle; each page is read by itself.
    """
    weights = learned(labelled_sample(pages, id_column, html_column, sample_pages))

    @F.arrow_udf("string")
    def extracted(column: pa.Array) -> pa.Array:
        return pa.array([main_text(x.as_py() or "", weights) for x in column], pa.string())

    return pages.select(id_column, url_column, extracted(html_column).alias("text")).withColumn("n_chars", F.length("text").cast("long"))
