"""Main-text extraction from web pages with a site style tree.

The DOM trees of all pages of a host are merged: elements with the same path of
tags, classes and ids are one node of the tree. A node's importance has two
parts, both from entropies over the host's pages. Presentation matters where
pages lay the node out in different ways; content matters where pages fill it with
different text. Menus, adverts and notices look and read alike on page after
page. Where markup states a role (``<nav>``, ``<article>``, ``role="banner"``,
``class="sidebar"``), furniture is left out where it stands, and content has full presentation
importance, so that only one text that fills a node on nearly all pages counts against it. Branches of low importance are
removed from every page, except for headings of content that stays, and the rest is its text.

The tree is built by aggregates over (host, node, text) with partial sums, so a host
with a large share of all pages is no burden to any single task.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import free_name, prepare_workers, saved

#: Branches below this importance are removed.
MIN_IMPORTANCE = 0.25
#: How fast presentation gains weight over content with the number of layouts.
LAYOUT_WEIGHT = 0.9
#: A node starts with full importance, which weighs as much as this many pages. Text on both
#: pages of a site of two already counts as repeated.
START_PAGES = 0.25

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr br".split()
)
#: Elements whose start ends an open element of the second set.
CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"},
}
SCOPES = frozenset("html body article section main div table td th ul ol dl blockquote form nav aside header footer".split())

NOISE_TAGS = frozenset(
    "head script style noscript template nav footer aside form button select textarea menu dialog iframe object svg math canvas audio video".split()
)
NOISE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert alertdialog menu menubar toolbar tablist".split())
#: Class names and ids that mark page furniture. In a name of several words the last one tells what it is: a
#: ``site-notice`` is a notice, but ``ad-hoc`` and ``related-work`` are not furniture.
NOISE_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar footer masthead cookie cookies consent notice notices gdpr newsletter subscribe signup login popup modal overlay share sharing social "
    "related recommended comment comments commentlist respond replies disqus pagination pager toolbar widget skip".split()
)
#: Words that say nothing but that a name holds several things or is a part of the page: ``related-posts``, ``ad-slot``.
HOLDERS = frozenset(
    "area articles bar block body box button buttons container content form group inner items item link links list panel posts section slot stories "
    "thread unit wrap wrapper".split()
)
#: Names that mark reader comments when a list has them; elsewhere they can be a part of the article.
COMMENT_LISTS = frozenset("discussion discussions feedback reactions responses".split())
CONTENT_TAGS = frozenset(["article", "main"])
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6 dt".split())

OUTLINE = "struct<page:bigint,rows:array<struct<node:bigint,feature:bigint,fill:bigint,count:int,layout:int,role:double>>>"

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_DIGITS = re.compile(r"\d+")
_nodes: dict[tuple[int, str], int] = {}


def _node(parent: int, label: str) -> int:
    """The 64-bit number of a node of the tree, from its parent's number and its own label."""
    key = (parent, label)
    if key not in _nodes:
        if len(_nodes) > 200_000:
            _nodes.clear()
        _nodes[key] = xxhash.xxh64_intdigest(f"{parent}/{label}") >> 1
    return _nodes[key]


def _is_furniture(name: str, tag: str) -> bool:
    """Whether a class name or id marks page furniture."""
    words = [w.lower() for w in _NAME_WORD.findall(name)]
    if tag in ("ul", "ol") and COMMENT_LISTS.intersection(words):
        return True
    while len(words) > 1 and words[-1] in HOLDERS:
        words.pop()
    return bool(words) and words[-1] in NOISE_NAMES


def _stated_role(tag: str, attrs: dict[str, str | None], within: bool | None) -> bool | None:
    """True for content, False for page furniture, None if the markup does not tell.

    ``within`` is the role of the parent. Whatever is inside furniture is furniture.
    """
    if within is False or tag in NOISE_TAGS or tag == "header" and not within:
        return False
    if attrs:
        role = (attrs.get("role") or "").lower()
        style = (attrs.get("style") or "").replace(" ", "").lower()
        if role in NOISE_ROLES or "hidden" in attrs or attrs.get("aria-hidden") == "true" or "display:none" in style:
            return False
        if tag not in CONTENT_TAGS and tag != "body":
            if any(_is_furniture(name, tag) for name in f"{attrs.get('class') or ''} {attrs.get('id') or ''}".split()):
                return False
        if role == "main" or attrs.get("itemprop") == "articleBody":
            return True
    return True if tag in CONTENT_TAGS else within


class _Page(HTMLParser):
    """Collects the text blocks of a page: node, stated role, whether it is all link text, whether it is a heading, text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, bool | None, bool, bool, str]] = []
        self._open: list[tuple[str, int, bool | None]] = [("", 0, None)]
        self._block = self._open[0]
        self._text: list[str] = []
        self._links = self._plain = 0
        self._in_link = 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        if self._text:
            if text := " ".join("".join(self._text).split()):
                tag, node, role = self._block
                self.blocks.append((node, role, self._links > 0 and not self._plain, tag in HEADINGS, text))
            self._text.clear()
        self._links = self._plain = 0

    def _close_to(self, index: int) -> None:
        """Close the open elements from ``index`` on."""
        if any(tag not in INLINE for tag, _, _ in self._open[index:]):
            self._flush()
        self._in_link -= sum(tag == "a" for tag, _, _ in self._open[index:])
        del self._open[index:]

    def _close_open(self, tags: set[str]) -> None:
        """Close the nearest open element of ``tags``, unless a container lies between."""
        for i in range(len(self._open) - 1, 0, -1):
            tag = self._open[i][0]
            if tag in tags:
                self._close_to(i)
                return
            if tag in SCOPES:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self._text.append(" ")
            return
        if tag not in INLINE:
            self._flush()
            self._close_open({"p"})
            if tag in CLOSES:
                self._close_open(CLOSES[tag])
        if tag in VOID:
            return
        _, parent, within = self._open[-1]
        named = dict(attrs) if attrs else {}
        if tag in INLINE:
            role = _stated_role(tag, named, within) if named else within
            self._open.append((tag, parent, role))
            self._in_link += tag == "a"
        else:
            label = _DIGITS.sub("0", f"{tag}.{named.get('class') or ''}#{named.get('id') or ''}") if named else tag
            self._open.append((tag, _node(parent, label), _stated_role(tag, named, within)))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][0] == tag:
                self._close_to(i)
                return
            if tag in INLINE and self._open[i][0] not in INLINE:
                return

    def handle_data(self, data):
        _, node, role = self._open[-1]
        if role is False and next(r for tag, _, r in reversed(self._open) if tag not in INLINE) is not False:
            return  # furniture or hidden text within the line of a block
        if not self._text:
            self._block = (next(tag for tag, _, _ in reversed(self._open) if tag not in INLINE), node, role)
        self._text.append(data)
        if not data.isspace():
            if self._in_link:
                self._links += 1
            else:
                self._plain += 1


def page_blocks(html: str) -> list[tuple[int, bool | None, bool, bool, str]]:
    """The text blocks of a page in order, without those marked as furniture.

    If the page names its content, the role of all other blocks is False.
    """
    blocks = [b for b in _Page(html).blocks if b[1] is not False]
    if any(role for _, role, *_ in blocks):
        return [(node, bool(role), *rest) for node, role, *rest in blocks]
    return blocks


def _outline(htmls: pa.Array) -> pa.Array:
    """Per page: a hash of its blocks; for each node its layout and role, all its text (``fill``), and each text in it with its count."""
    row = pa.struct([("node", pa.int64()), ("feature", pa.int64()), ("fill", pa.int64()), ("count", pa.int32()), ("layout", pa.int32()), ("role", pa.float64())])
    pages = []
    for html in htmls.to_pylist():
        texts: Counter = Counter()
        nodes: dict[int, list] = {}
        fills: dict[int, list[str]] = {}
        blocks = page_blocks(html or "")
        for node, role, linked, _, text in blocks:
            fills.setdefault(node, []).append(text)
            texts[node, xxhash.xxh64_intdigest(text) >> 1] += 1
            seen = nodes.setdefault(node, [0, 0, None if role is None else 0])
            seen[0] += 1
            seen[1] += linked
            if role:
                seen[2] += 1
        rows = [{"node": n, "feature": f, "count": c} for (n, f), c in texts.items()]
        rows += [{"node": n, "fill": xxhash.xxh64_intdigest("\n".join(f)) >> 1, "count": 1} for n, f in fills.items()]
        for node, (size, links, named) in nodes.items():
            layout = 2 * int(math.log2(size)) + (2 * links > size)
            rows.append({"node": node, "count": 1, "layout": layout, "role": None if named is None else named / size})
        pages.append({"page": xxhash.xxh64_intdigest(repr(blocks)) >> 1, "rows": rows})
    return pa.array(pages, pa.struct([("page", pa.int64()), ("rows", pa.list_(row))]))


def host_of(url: Column) -> Column:
    """The lower-case host of an address, without port or user; empty if there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def node_importance(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The site style tree: ``host``, ``node``, ``pages`` with the node, ``importance`` from 0 to 1.

    Pages without a host form a site of their own. Copies of a page count once:
    what they share is not for that reason furniture.
    """
    prepare_workers(pages.sparkSession)
    outlines = pages.select(host_of(F.col(url_col)).alias("host"), F.arrow_udf(_outline, OUTLINE).asNondeterministic()(html_col).alias("o"))
    rows = outlines.select("host", "o.*").dropDuplicates(["host", "page"]).select("host", F.explode("rows").alias("r")).select("host", "r.*")
    n = F.col("count").cast("double")
    kinds = rows.groupBy("host", "node", "feature", "fill", "layout").agg(
        F.sum(n).alias("n"), F.sum(n * F.log(n)).alias("n_log_n"), F.sum("role").alias("roles"), F.count("role").alias("with_role"),
    )
    text, fill, layout, total = F.col("feature").isNotNull(), F.col("fill").isNotNull(), F.col("layout").isNotNull(), F.col("n")
    nodes = kinds.groupBy("host", "node").agg(
        F.sum(F.when(layout, total)).alias("pages"),
        F.sum(F.when(layout, total * F.log(total))).alias("layout_sum"),
        F.count(F.when(layout, 1)).alias("layouts"),
        F.avg(F.when(text, F.log(total) - F.col("n_log_n") / total)).alias("text_entropy"),
        F.sum(F.when(fill, total * F.log(total))).alias("fill_sum"),
        F.count(F.when(fill, 1)).alias("fills"),
        F.coalesce(F.sum("roles"), F.lit(0.0)).alias("roles"),
        F.sum("with_role").alias("with_role"),
    )
    scale = F.log(F.greatest("pages", F.lit(2.0)))
    layout = (F.log("pages") - F.col("layout_sum") / F.col("pages")) / scale
    content = 1 - F.col("text_entropy") / scale
    weight = F.pow(F.lit(LAYOUT_WEIGHT), F.col("layouts"))
    others = F.col("pages") - 1
    measured = (START_PAGES + others * ((1 - weight) * layout + weight * content)) / (START_PAGES + others)
    # Stated content loses its importance only if one text fills the node on nearly all of many pages. A few texts that
    # take turns, such as short answers, are as good as many; its layout does not matter.
    varied = (F.log("pages") - F.col("fill_sum") / F.col("pages")) / F.log(F.greatest("fills", F.lit(2)))
    stated = (1 + others * varied) / F.col("pages")
    importance = (F.col("roles") * stated + (F.col("pages") - F.col("with_role")) * measured) / F.col("pages")
    return nodes.select("host", "node", F.col("pages").cast("bigint").alias("pages"), importance.alias("importance"))


def _kept_text(html: str, removed: frozenset[int]) -> str:
    """The blocks outside ``removed`` nodes, and headings right before such a block within stated content."""
    kept: list[str] = []
    follows = False
    for node, role, _, heading, text in reversed(page_blocks(html)):
        follows = node not in removed or bool(heading and role and follows)
        if follows:
            kept.append(text)
    return "\n".join(reversed(kept))


def _main_text(htmls: pa.Array, removed: pa.Array) -> pa.Array:
    texts, sets = [], {}
    for html, nodes in zip(htmls.to_pylist(), removed.to_pylist()):
        key = tuple(nodes or ())
        texts.append(_kept_text(html or "", sets.setdefault(key, frozenset(key))))
    return pa.array(texts, pa.string())


def main_text(pages: DataFrame, out: str, url_col: str = "url", html_col: str = "html", min_importance: float = MIN_IMPORTANCE) -> DataFrame:
    """``pages`` with the main text of each whole page in column ``out``.

    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line ends in page order. Null and empty pages, and
    pages of nothing but furniture, give the empty text. A column named ``out`` is replaced.
    """
    low = node_importance(pages, url_col, html_col).where(F.col("importance") < min_importance)
    host, removed = free_name(pages, "host"), free_name(pages, "removed")
    rules = saved(low.groupBy(F.col("host").alias(host)).agg(F.sort_array(F.collect_list("node")).alias(removed)), "site-rules")
    ruled = pages.withColumn(host, host_of(F.col(url_col))).join(rules, host, "left")
    return ruled.withColumn(out, F.arrow_udf(_main_text, "string").asNondeterministic()(html_col, removed)).drop(host, removed)
