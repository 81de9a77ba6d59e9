"""Main text of web pages by paths that the pages of a host agree on.

Each page is scored first: its main container is the smallest element that holds
nearly all of its running text, with the article around it and the headings and
paragraphs beside it.  The container's path (tags and classes without
digits) is a vote for its host.  Pages are then read again, and their text is
taken from the path that won on their host, so a page on which the score went
wrong is put right by its neighbours.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opslog.session import work_dir

# Elements whose content is no text of the page, and elements without content.
SKIPPED = "script style noscript template textarea select svg iframe object title button".split()
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that stand within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var br img wbr".split())
BOILERPLATE = frozenset("nav footer aside menu dialog".split())
# Words in a class or id that name menus, notices, adverts, sidebars and reader comments.
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus "
    "footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related replies "
    "share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
CLOSES_P = frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                     "header hr main menu nav ol p pre section table ul".split())
# A start of these ends an open element of the same kind within its list, row or table.
SIBLINGS = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "option": ("select",),
            "tr": ("table",), "td": ("tr", "table"), "th": ("tr", "table")}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
NEARLY_ALL = 0.85

# A comment, a declaration or a tag; a tag that isn't closed ends at the next one.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^<>]*>|"
    r"""<(/?)([a-z][^\s/<>]*)((?:"[^"]*"|'[^']*'|[^"'<>])*+|[^<>]*)>""", re.S | re.I)
_ENDS = {tag: re.compile(rf"</{tag}\s*>", re.I) for tag in SKIPPED}
_NAMES = re.compile(r"""\b(class|id|role|style|hidden)\b(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
_PARTS = re.compile(r"[a-z]+|[A-Z][a-z]*")


class _Element:
    __slots__ = ("tag", "path", "parent", "dropped", "named", "size")

    def __init__(self, tag: str, path: str, parent: _Element | None, dropped: bool, named: bool = False) -> None:
        self.tag, self.path, self.parent, self.dropped, self.size = tag, path, parent, dropped, 0
        self.named = named      # like boilerplate; what it holds decides

    def line(self) -> Iterator[_Element]:
        """The element and all that hold it, from the inside out."""
        at = self
        while at:
            yield at
            at = at.parent


def _opened(tag: str, attributes: str, parent: _Element | None) -> _Element:
    path, dropped, named = tag, tag in BOILERPLATE, tag == "form"     # some pages stand in one form
    if attributes.strip():
        for name, value in _NAMES.findall(attributes):
            name, value = name.lower(), value.strip("\"'")
            if name == "class":
                path += "".join("." + re.sub(r"\d+", "", c) for c in value.split())
            if name in ("class", "id", "role"):
                named |= any(part.lower() in BOILERPLATE_NAMES for part in _PARTS.findall(value))
            dropped |= name == "hidden" or name == "style" and "display:none" in value.replace(" ", "").lower()
    if tag == "header":     # a page's own; that of an article holds its title
        above = parent
        while above and above.tag not in ("article", "main"):
            above = above.parent
        dropped |= above is None
    if tag in ("html", "body"):
        dropped = named = False
    return _Element(tag, f"{parent.path}>{path}" if parent else path, parent,
                    dropped or bool(parent and parent.dropped), named)


def _without_named(blocks: list[tuple[_Element, str]]) -> list[tuple[_Element, str]]:
    """Leave out elements named like boilerplate, but not those that wrap the article or most of its text.

    Page wrappers have such names too, as in ``class="content with-sidebar"``.
    """
    size: dict[_Element, int] = {}
    for element, text in blocks:
        for above in element.line():
            size[above] = size.get(above, 0) + len(text)
    if not any(e.named for e in size):
        return blocks
    # The largest article, else the main element, else the page.
    core = max(size, key=lambda e: (e.tag == "article" and not e.named, e.tag == "main", size[e]))
    around = set(core.line())
    left_out = {e for e in size if e.named and e not in around and not (core in e.line() and 2 * size[e] > size[core])}
    return [(e, t) for e, t in blocks if left_out.isdisjoint(e.line())]


def text_blocks(html: str) -> list[tuple[_Element, str]]:
    """Blocks of text in page order, each with the element that holds it; boilerplate is left out."""
    root = at = _Element("", "", None, False)
    blocks: list[tuple[_Element, str]] = []
    line: list[str] = []
    owner, end = root, 0

    def close_block() -> None:
        text = " ".join(unescape("".join(line)).split())
        if text:
            blocks.append((owner, text))
        line.clear()

    unclosed: set[str] = set()
    while token := _TOKEN.search(html, end):
        if token.start() > end and not at.dropped:
            if not line:
                owner = at
            line.append(html[end:token.start()])
        end = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if tag in _ENDS and not closing and tag not in unclosed:
            close = _ENDS[tag].search(html, end)
            if close or tag in ("script", "style"):
                end = close.end() if close else len(html)
            else:
                unclosed.add(tag)
        if not tag or tag in _ENDS:
            continue
        if tag in INLINE:
            if tag == "br":
                line.append(" ")
            continue
        close_block()
        if closing:
            above = at
            while above and above.tag != tag:
                above = above.parent
            at = above.parent if above else at
            continue
        if tag in CLOSES_P:
            above = at
            while above.parent and above.tag != "p" and above.tag not in CLOSES_P:
                above = above.parent
            at = above.parent if above.tag == "p" else at
        if tag in SIBLINGS:
            above = at
            while above.parent and above.tag != tag and above.tag not in SIBLINGS[tag]:
                above = above.parent
            at = above.parent if above.tag == tag else at
        if tag not in EMPTY:
            at = _opened(tag, token[3] or "", at)
    if end < len(html) and not at.dropped:
        owner = owner if line else at
        line.append(html[end:])
    close_block()
    return _without_named(blocks)


def main_path(blocks: list[tuple[_Element, str]]) -> tuple[str, int]:
    """Path of the element that holds the main text, and the length of its text.

    The smallest element with nearly all text may leave out a title and a lead.
    So the article or main element around it counts, or else the smallest
    element that also holds the headings and paragraphs beside it.
    """
    total = 0
    for element, text in blocks:
        total += len(text)
        while element:
            element.size += len(text)
            element = element.parent
    best, depth = None, -1
    for element, _ in blocks:
        while element and element.size < NEARLY_ALL * total:
            element = element.parent
        # Containers, not single paragraphs: a path that the host's other pages share.
        while element and element.tag in ("p", *HEADINGS, "li", "td", "tr", "tbody"):
            element = element.parent
        if element and element.path.count(">") > depth:
            best, depth = element, element.path.count(">")
    if not best:
        return "", 0
    beside = {element.parent for element, _ in blocks if element.tag in ("p", *HEADINGS)}
    around = [e for e in best.line() if e.tag in ("article", "main")] or [e for e in best.line() if e in beside]
    best = around[-1] if around else best
    return best.path, best.size


def text_under(blocks: list[tuple[_Element, str]], path: str | None) -> str:
    """Blocks under the elements with ``path``, if these hold most of what the page's own main container holds.

    Else those of that container: the page's article stands elsewhere than on the host's other pages.
    """
    def within(wanted: str) -> list[str]:
        return [t for e, t in blocks if e.path == wanted or e.path.startswith(wanted + ">")]

    own, size = main_path(blocks)
    found = within(path) if path else []
    return "\n".join(found if found and 2 * sum(map(len, found)) > size else within(own))


@F.pandas_udf(T.StructType().add("path", "string").add("size", "long"))
def _vote(pages: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([main_path(text_blocks(html)) for html in pages], columns=["path", "size"])


@F.pandas_udf(T.StringType())
def _read(pages: pd.Series, paths: pd.Series) -> pd.Series:
    return pd.Series([text_under(text_blocks(html), path) for html, path in zip(pages, paths)], dtype=object)


def extract_text(pages: DataFrame, html: str = "html", url: str = "url") -> DataFrame:
    """Add ``text``, the main text of each page, and drop ``html``.

    White space inside a block becomes one space, blocks are joined by a line
    break, and a page without main text (a null page too) gets an empty text.
    Pages without a url count as one host.
    """
    page = F.coalesce(F.col(html), F.lit(""))
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    votes = (pages.select(host.alias("_host"), _vote(page).alias("_v")).where("_v.size > 0")
             .groupBy("_host", "_v.path").agg(F.count("*").alias("pages"), F.sum("_v.size").alias("size")))
    winners = votes.groupBy("_host").agg(F.max_by("path", F.struct("pages", "size", "path")).alias("_path"))
    # A written table has a known size: Spark sends it to all tasks while it is small, and joins by host beyond that.
    at = work_dir(pages.sparkSession, "host-paths")
    winners.write.parquet(at)
    joined = pages.withColumn("_host", host).join(pages.sparkSession.read.parquet(at), "_host", "left")
    return joined.withColumn("text", _read(page, F.col("_path"))).drop("_host", "_path", html)
