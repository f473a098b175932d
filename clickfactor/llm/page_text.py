"""Main text of web pages, by paths that a host's pages agree on.

Each page proposes the element that holds its article. The proposals are
generalised to paths of tags and classes, with numbers blanked out, and counted
per host in Spark. Every page is then read again at its host's winning path; a
page without that path uses its own proposal.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader
comments are left out wherever they stand. Null and empty pages have the empty
text. A null or malformed URL counts as the empty host.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickfactor.llm.storage import prepare_workers, store

HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = HEADINGS | {
    "address", "article", "aside", "blockquote", "body", "caption", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "head", "header", "hr", "html", "li", "main", "menu", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul"}
SPACED = {"br", "td", "th", "option"}  # part words without starting a block
UNREAD = "script|style|template|noscript|iframe|svg|textarea|select|button|title|object|canvas|audio|video"
LEFT_OUT = {"aside", "dialog", "footer", "form", "head", "header", "menu", "nav"}
LEFT_OUT_ROLES = {"alert", "alertdialog", "banner", "complementary", "contentinfo", "dialog", "menu", "menubar", "navigation", "search"}
LEFT_OUT_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "banner", "breadcrumb", "breadcrumbs", "comment", "commentlist",
    "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "header", "masthead", "menu", "menus", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo", "promotion",
    "recommended", "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget"}
DATA = {"table", "tbody", "thead", "tfoot", "tr", "figure", "caption"}  # hold content, whatever their classes share with menus
KEPT = DATA | {"html", "body", "main", "article"}  # their classes describe the layout, not themselves
CLOSED_BY_SAME = {"li", "dt", "dd", "tr", "p"}

MARKUP = re.compile(
    rf"<!--.*?(?:-->|$)|<(?P<unread>{UNREAD})\b[^>]*(?:>.*?(?:</(?P=unread)\s*>|$)|$)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*(?:"|$)|'[^']*(?:'|$)|[^>"'])*)(?:>|$)|<[!?/][^>]*(?:>|$)""", re.S | re.I)
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s"'>]+)))?""")
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|\d+")


@dataclass
class Element:
    tag: str
    path: str  # generalised
    parent: int
    left_out: bool
    header: bool  # a header by its tag, or by nothing but that word in its names
    in_article: bool
    chars: int = 0  # of main text inside


def _left_out(tag: str, attributes: dict[str, str]) -> bool:
    if tag in LEFT_OUT or attributes.get("role", "").lower() in LEFT_OUT_ROLES:
        return True
    if "hidden" in attributes or attributes.get("aria-hidden", "").lower() == "true":
        return True
    return tag not in KEPT and bool(_telling_words(attributes))


def _telling_words(attributes: dict[str, str]) -> set[str]:
    """Words in an element's classes and id that tell that it isn't main text."""
    found = set()
    for name in f"{attributes.get('class', '')} {attributes.get('id', '')}".split():
        words = {w.lower() for w in WORD.findall(name)}
        if not words & {"has", "no", "with", "without"}:
            found |= words & LEFT_OUT_WORDS
    return found


def read_page(page: str | None) -> tuple[list[Element], list[tuple[int, str]]]:
    """The page's block elements, and its main text as blocks (element, text) in page order."""
    page = page or ""
    elements = [Element("", "", -1, False, False, False)]
    stack, blocks, words = [0], [], []

    def flush() -> None:
        text = " ".join("".join(words).split())
        words.clear()
        at = stack[-1]
        heading = any(elements[e].tag in HEADINGS for e in stack[-3:])
        # A heading in an article's own header is the article's title.
        title = heading and elements[at].in_article and all(
            elements[e].header or not _marks(elements, e) for e in stack)
        if text and (title or not elements[at].left_out):
            blocks.append((at, text))
            for e in stack:
                elements[e].chars += len(text)

    def close(at: int) -> None:
        flush()
        del stack[at:]

    place = 0
    for m in MARKUP.finditer(page):
        if m.start() > place:
            words.append(html.unescape(page[place:m.start()]))
        place = m.end()
        tag = (m["tag"] or "").lower()
        if tag in SPACED:
            words.append(" ")
        if tag not in BLOCKS:
            continue
        if m["end"]:
            at = next((k for k in range(len(stack) - 1, 0, -1) if elements[stack[k]].tag == tag), 0)
            close(at) if at else flush()
            continue
        flush()
        if elements[stack[-1]].tag == "p" or elements[stack[-1]].tag == tag and tag in CLOSED_BY_SAME:
            stack.pop()
        if tag == "hr" or tag in ("html", "body") and any(elements[e].tag == tag for e in stack):
            continue
        if tag == "body":  # ends a head that was left open
            stack[:] = [e for e in stack if elements[e].tag != "head"]
        attributes = {a[1].lower(): a[2] or a[3] or a[4] or "" for a in ATTRIBUTE.finditer(m["rest"])} if m["rest"] else {}
        above = elements[stack[-1]]
        label = ".".join([tag, *sorted(re.sub(r"\d+", "#", c) for c in attributes.get("class", "").split())])
        elements.append(Element(tag, f"{above.path}>{label}", stack[-1], above.left_out or _left_out(tag, attributes),
                                tag == "header" or tag not in LEFT_OUT and _telling_words(attributes) == {"header"},
                                above.in_article or tag in ("article", "main")))
        stack.append(len(elements) - 1)
    words.append(html.unescape(page[place:]))
    flush()
    return elements, blocks


def _marks(elements: list[Element], at: int) -> bool:
    """Whether the element itself, not one around it, is left out."""
    return elements[at].left_out and not elements[max(elements[at].parent, 0)].left_out


def propose(elements: list[Element]) -> int:
    """The element that holds the article.

    It goes down from the page while one child has all of the main text, and no
    further than an article.
    """
    children: dict[int, list[int]] = {}
    for k, e in enumerate(elements[1:], 1):
        children.setdefault(e.parent, []).append(k)
    at = 0
    while elements[at].tag != "article" and children.get(at):
        best = max(children[at], key=lambda k: elements[k].chars)
        if elements[best].chars < elements[at].chars or not elements[best].chars or elements[best].tag in HEADINGS | {"p"}:
            break
        at = best
    return at


def page_text(page: str | None, path: str | None) -> str:
    """The blocks inside all elements at ``path``, or inside the page's own proposal if it has none."""
    elements, blocks = read_page(page)
    inside = [e.path == path and e.chars > 0 for e in elements]
    if not any(inside):
        inside = [False] * len(elements)
        inside[propose(elements)] = True
    for k, e in enumerate(elements[1:], 1):
        inside[k] |= inside[e.parent]
    return "\n\n".join(text for at, text in blocks if inside[at])


def host_of(url: str) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))


def host_paths(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """``host`` and the ``path`` that most of its pages propose; ties go to the first path."""
    prepare_workers(pages.sparkSession)

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            paths = []
            for p in frame["page"]:
                elements, blocks = read_page(p)
                paths.append(elements[propose(elements)].path if blocks else None)
            yield pd.DataFrame({"host": frame["host"], "path": paths})

    votes = pages.select(host_of(url).alias("host"), F.col(page).alias("page")).mapInPandas(vote, "host string, path string")
    counts = votes.where("path is not null").groupBy("host", "path").count()
    return counts.groupBy("host").agg(F.min_by("path", F.struct(-F.col("count"), F.col("path"))).alias("path"))


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """``key``, ``url`` and the main ``text`` of every page."""
    paths = store(host_paths(pages, url, page), "host-paths")
    kind = pages.schema[key].dataType.simpleString()

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = [page_text(p, path) for p, path in zip(frame["page"], frame["path"], strict=True)]
            yield pd.DataFrame({"id": frame["id"], "url": frame["url"], "text": texts})

    rows = pages.select(F.col(key).alias("id"), F.col(url).alias("url"), F.col(page).alias("page"), host_of(url).alias("host"))
    texts = rows.join(paths, "host", "left").select("id", "url", "page", "path").mapInPandas(read, f"id {kind}, url string, text string")
    return texts.select(F.col("id").alias(key), F.col("url").alias(url), "text")
