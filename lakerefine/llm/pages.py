"""Main text of web pages, by the layout that a host's pages agree on.

Pages of one host share a template, but a single page can mislead: a long advert
or a short article. So each page only votes. Its containers are scored by the text
they hold directly, less the text of links. From the best one the vote climbs to
the container of the whole article, whose path of tags and classes, digits
generalised, is a vote for its host. The votes are counted in
Spark, and every page is then extracted again from its host's winning path.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakerefine.llm.urls import host_of
from lakerefine.operators.linking import splittable
from lakerefine.session import checkpoint_root

_MAX_BROADCAST_BYTES = 64 << 20

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|iframe|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[/!?a-z][^>]*(?:>|\Z)", re.S | re.I)
_MARKS = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
                    "small span strike strong sub sup time tt u var wbr br".split())
_NOT_TEXT = frozenset("aside button dialog footer form head menu nav".split())
# Elements whose class says how they look, not what they are: words within a sentence, headings, table cells.
_ALWAYS_TEXT = _INLINE | _HEADINGS | frozenset("caption td th tr".split())
_NOT_TEXT_MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu nav navbar navigation newsletter notice notices popup promo related replies share "
    "sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
_ABSENT = frozenset("has have hide no not show with without".split())
_HOLDS_ARTICLE = frozenset("html body main article".split())
_ARTICLE_HEADER = re.compile(r"(?:article|entry|post|story|content|page)[^a-z\s]*header", re.I)
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"},
              "tr": {"tr", "td", "th"}, "option": {"option"}}


_NOTHING, _ONLY_HEADINGS, _EVERYTHING = range(3)  # what counts as text inside an element


def _names(mark: str, listed: frozenset[str]) -> bool:
    """Whether a class, id or role has a listed word, other than to say that the layout is with or without it."""
    for name in mark.lower().split():
        for word in re.split(r"[^a-z]+", name):
            if word in _ABSENT:
                break
            if word in listed:
                return True
    return False


def _counted(tag: str, marks: list[str], around: int, in_article: bool) -> int:
    """What counts inside an element, given what counts around it.

    A site's header holds no article. The header of an article holds its headline, beside dates and names.
    """
    if around == _NOTHING or tag in _NOT_TEXT:
        return _NOTHING
    if tag in _HEADINGS:
        return _EVERYTHING
    if tag in _ALWAYS_TEXT or tag in _HOLDS_ARTICLE:
        return around
    if tag == "header" or any(_names(m, frozenset(["header"])) for m in marks):
        return _ONLY_HEADINGS if in_article or any(map(_ARTICLE_HEADER.search, marks)) else _NOTHING
    return _NOTHING if any(_names(m, _NOT_TEXT_MARKS) for m in marks) else around


class Page(list):
    """The text blocks of a page, each ``container, text, link characters``, in page order.

    Containers are numbered by their path of tags and classes from the root, which is 0; a container's number is
    above that of the one around it.
    """

    def __init__(self) -> None:
        super().__init__()
        self.around, self.name = [0], [""]
        self._inner: dict[tuple[int, str], int] = {}

    def inner(self, container: int, name: str) -> int:
        found = self._inner.setdefault((container, name), len(self.name))
        if found == len(self.name):
            self.around.append(container)
            self.name.append(name)
        return found

    def at(self, path: str) -> int | None:
        """The container with that path."""
        container: int | None = 0
        for name in path.split("/")[1:]:
            container = self._inner.get((container, name))
            if container is None:
                return None
        return container

    def outwards(self, container: int) -> list[int]:
        """The container and all around it, up to the root."""
        chain = [container]
        while chain[-1]:
            chain.append(self.around[chain[-1]])
        return chain

    def tag(self, container: int) -> str:
        return self.name[container].partition(".")[0]


@dataclass(frozen=True, slots=True)
class _Open:
    """An element that is not closed yet."""

    tag: str
    path: int         # its own number
    container: int    # that of the block its text belongs to
    counts: int
    in_link: bool
    in_article: bool
    block: int        # place in the stack of the innermost element that is not inline


def text_blocks(html: str | None) -> Page:
    """The text blocks of a page outside menus, notices and the like.

    References are decoded, white space becomes single spaces. The time follows the length of
    the page, however deep its elements are nested.
    """
    page = Page()
    stack = [_Open("", 0, 0, _EVERYTHING, False, False, 0)]
    opened: Counter[str] = Counter()
    held: list[str] = []
    linked = 0

    def close_block() -> None:
        nonlocal linked
        if held:
            text = " ".join("".join(held).split())
            if text:
                page.append((stack[-1].container, text, linked))
            held.clear()
        linked = 0

    def take(text: str) -> None:
        nonlocal linked
        if text and stack[-1].counts == _EVERYTHING:
            text = unescape(text)
            held.append(text)
            if stack[-1].in_link:
                linked += len(text)

    def close_from(depth: int) -> None:
        opened.subtract(element.tag for element in stack[depth:])
        del stack[depth:]

    html, end = html or "", 0
    for token in _TOKEN.finditer(html):
        take(html[end:token.start()])
        end = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag == "br":
            held.append(" ")
            continue
        if tag not in _INLINE:
            close_block()
        if token[2]:
            if opened[tag] > 0:
                close_from(next(d for d in range(len(stack) - 1, 0, -1) if stack[d].tag == tag))
            continue
        if tag in _EMPTY:
            continue
        if tag not in _INLINE:  # a new block ends an open paragraph, a new item the item before
            block = stack[-1].block
            if block and (stack[block].tag == "p" or stack[block].tag in _CLOSED_BY.get(tag, ())):
                close_from(block)
        marks = [a or b or c for a, b, c in _MARKS.findall(token[4])] if token[4] else []
        name = tag + "".join("." + re.sub(r"\d+", "#", m.split()[0]).replace("/", "|") for m in marks[:1] if m.strip())
        around = stack[-1]
        path = page.inner(around.path, name)
        inline = tag in _INLINE
        opened[tag] += 1
        stack.append(_Open(
            tag, path, around.container if inline or tag == "p" else path,
            _counted(tag, marks, around.counts, around.in_article), around.in_link or tag == "a",
            around.in_article or tag in ("article", "main"), around.block if inline else len(stack)))
    take(html[end:])
    close_block()
    return page


def best_path(page: Page) -> str | None:
    """Path of the container of the article, found from the one with the densest text.

    A container's own blocks count in full, those of inner ones less with every level.
    """
    if not page:
        return None
    scores = [0.0] * len(page.name)
    for container, text, linked in page:
        scores[container] += len(text) - 2 * linked
    for container in range(len(scores) - 1, 0, -1):
        scores[page.around[container]] += scores[container] * 0.7
    best = _article_around(max(range(len(scores)), key=scores.__getitem__), page)
    return "/".join(page.name[c] for c in reversed(page.outwards(best)))


def _article_around(densest: int, page: Page) -> int:
    """The container of the whole article, of which ``densest`` may be just a list, a section or the body.

    An ``article`` or else ``main`` around it is taken as the page's own word.
    From there each further container is taken while what it adds is mostly
    text without links, up to ``main``. The page as a whole also holds what
    belongs to no article, so it is taken only if it adds a heading or text of its own.
    """
    above = page.outwards(densest)
    tags = [page.tag(c) for c in above]
    at = next((tags.index(tag) for tag in ("article", "main") if tag in tags), 0)
    top = tags.index("main") if "main" in tags else len(above) - 1
    # For every container the place in ``above`` where it branches off.
    place = {c: i for i, c in enumerate(above)}
    branch = [place[0]] * len(page.name)
    for container in range(1, len(branch)):
        branch[container] = place.get(container, branch[page.around[container]])
    size, links, own = [0] * len(above), [0] * len(above), [False] * len(above)
    for container, text, linked in page:
        i = branch[container]
        size[i] += len(text)
        links[i] += linked
        own[i] = own[i] or container == above[i] or page.tag(container) in _HEADINGS
    best = at
    for i in range(at + 1, top + 1):
        if not size[i]:
            continue
        if 2 * links[i] > size[i] or (tags[i] in ("", "html", "body") and not own[i]):
            break
        best = i
    return above[best]


def text_under(page: Page, path: str | None) -> str:
    """The blocks in the container, one a line; a page without it uses its own best container."""
    for wanted in (path, best_path(page)):
        root = None if wanted is None else page.at(wanted)
        if root is None:
            continue
        inside = [container == root for container in range(len(page.name))]
        for container in range(root + 1, len(inside)):
            inside[container] = inside[page.around[container]]
        texts = [text for container, text, _ in page if inside[container]]
        if texts:
            return "\n".join(texts)
    return ""


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` plus ``text``, the article of each page; empty if there is none.

    Pages without a url or a host vote together. A null page has no text. Every
    row is extracted by itself, so repeated rows and ids stay as they are.
    """
    checkpoint_root(pages.sparkSession)

    @F.pandas_udf("string")
    def vote(html: pd.Series) -> pd.Series:
        return html.map(lambda page: best_path(text_blocks(page)))

    @F.pandas_udf("string")
    def extract(html: pd.Series, path: pd.Series) -> pd.Series:
        return pd.Series([text_under(text_blocks(page), p) for page, p in zip(html, path)], dtype=object)

    host = host_of(F.col(url_col))
    votes = (pages.select(host.alias("_host"), vote(html_col).alias("_path")).where("_path is not null")
             .groupBy("_host", "_path").agg(F.count(F.lit(1)).alias("n")))
    winners = (votes.groupBy("_host").agg(F.max_by("_path", F.struct("n", "_path")).alias("_path"))
               .checkpoint(eager=True))
    weight = winners.agg(F.sum(F.coalesce(F.octet_length("_host"), F.lit(0)) + F.octet_length("_path") + 64)).first()[0]
    few = (weight or 0) <= _MAX_BROADCAST_BYTES
    return (pages.withColumn("_host", host)
            .join(F.broadcast(winners) if few else splittable(winners), "_host", "left")
            .withColumn("text", extract(html_col, "_path")).drop("_host", "_path"))
