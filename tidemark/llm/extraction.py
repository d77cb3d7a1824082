"""The main text of web pages, found by composite text density.

Every block element gets a density: its characters for each tag, lowered where
much of the text is links (Sun, Song, Liao, "DOM based content extraction via
text density", 2011).  A node's density sum is that of its children, and the
node with the largest sum holds the article.  The smallest density on the path
from there up to the body is the threshold for what else belongs to it.  Each
neighbour of that path is judged on its own: it joins if it is at least as dense,
or if it is another section of the same text.  Headings stay with what they head,
and short text between joined parts stays unless most of it is links.

Inside an ``article`` or ``main`` that holds the article, only neighbours that are
mostly links and less dense than the threshold go.

Tags for menus, footers and the like, and reader comments, are left out wherever
they stand.  Other regions (forms, and what a class, id or role names as an
advert, a notice, ...) are left out as long as the rest of the page outweighs them:
a name alone doesn't remove the region that holds most of the text.  Buttons,
drawings and the like are such regions only if they have an end tag; without one,
nothing tells how far they reach, and what follows is read as usual.  Inline tags
only count as tags; character references are decoded; white space becomes single
spaces.  A missing or empty page has an empty text.  The work grows with the size
of a page, however broken its tags are.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea)(?=[\s/>])[^>]*(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^\"'>])*+)>"
    r"|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>"
    r"|<[!?/][^>]*>",
    re.S | re.I,
)
#: The same for what follows a quotation mark that is never closed: there they have no meaning.
UNQUOTED = re.compile(MARKUP.pattern.replace(r"(?:\"[^\"]*\"|'[^']*'|[^\"'>])*+", "[^>]*"), MARKUP.flags)
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Start tags that end an open element of these names.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Regions beside the article that count only with an end tag.
CLOSED = set("noscript template iframe svg select button head".split())
#: Elements whose content is no markup; written as ``<title/>`` they have none.
RAW = set("script style title textarea".split())
OTHER_TAGS = set("nav footer aside menu dialog object".split()) | CLOSED
#: Words in class, id or role that tell what a region is.
OTHER_WORDS = set(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion sidebar menu nav "
    "navbar navigation breadcrumb breadcrumbs footer masthead cookie cookies consent gdpr banner notice notices alert popup modal "
    "overlay newsletter subscribe subscription signup login share sharing social related recommended widget pager pagination "
    "toolbar complementary contentinfo search".split()
)
COMMENT_WORDS = set("comment comments disqus replies".split())
#: How much more text a region must hold than the rest of the page to stay, by how plainly it names itself as something else.
PLAIN, IN_PASSING = 4, 1
#: In a name with one of these, the region only stands beside such a thing (``with-sidebar``).
BESIDE = {"has", "with", "no", "without"}
ATTRIBUTE = re.compile(r"([^\s\"'=/>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
HIDDEN = re.compile(r"display\s*:\s*none", re.I)
HOME = {"article", "main"}
HEADINGS = set("h1 h2 h3 h4 h5 h6 hgroup".split())


@dataclass
class Node:
    """A block element: what it holds, in page order, and sums over its subtree."""

    tag: str
    parent: Node | None = None
    other: bool = False
    outweighs: int = 0  # for regions that stay out unless they hold this much more text than the rest
    in_home: bool = False
    holds: list[Node | str] = field(default_factory=list)
    chars: int = 0
    tags: int = 0
    link_chars: int = 0
    link_tags: int = 0
    home: bool = False
    heading: bool = False
    density: float = 0.0
    loose_density: float = 0.0  # of the text that stands in no inner block


def _role(tag: str, attributes: str, parent: Node) -> tuple[bool, int]:
    """Whether an element is never part of the article, and else how much it must outweigh the rest to be (0: nothing)."""
    if tag in OTHER_TAGS or (tag == "header" and not parent.in_home):
        return True, 0
    outweighs = PLAIN if tag == "form" else 0
    if not attributes or tag in ("html", "body"):
        return False, outweighs
    found = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    for name in " ".join(found.get(x, "") for x in ("class", "id", "role")).lower().split():
        words = set(re.split(r"[^a-z]+", name))
        if words & BESIDE:
            continue
        if words & COMMENT_WORDS:
            return True, 0
        if name in OTHER_WORDS:
            outweighs = PLAIN
        elif words & OTHER_WORDS and tag not in HOME:
            outweighs = outweighs or IN_PASSING
    return False, PLAIN if "hidden" in found or HIDDEN.search(found.get("style", "")) else outweighs


def _markup(page: str) -> list[re.Match]:
    """All tags and other markup of a page, in order."""
    found, at, end, pattern = [], 0, page.rfind(">") + 1, MARKUP
    while m := pattern.search(page, at, end):
        if m[6] and pattern is MARKUP:
            pattern = UNQUOTED
        found.append(m)
        at = m.end()
    return found


def _tag(m: re.Match) -> tuple[str, bool, str]:
    """Name of a tag (empty for other markup), whether it is an end tag, and its attributes."""
    return (m[3] or m[6] or "").lower(), bool(m[2] or m[5]), m[4] or m[7] or ""


def _with_end(tags: list[re.Match]) -> set[int]:
    """Where those start tags of ``CLOSED`` stand that have an end tag."""
    found, waiting = set(), {}
    for m in tags:
        tag, closing, attributes = _tag(m)
        if tag in CLOSED:
            starts = waiting.setdefault(tag, [])
            if not closing and not attributes.endswith("/"):
                starts.append(m.start())
            elif closing and starts:
                found.add(starts.pop())
    return found


def parse(page: str) -> Node:
    """The page's block elements as a tree; unclosed and misplaced tags are forgiven."""
    root = here = Node("html")
    at, links = 0, 0
    depth: dict[str, int] = {}  # open elements by name

    def put(text: str) -> None:
        if text:
            here.holds.append(text)
            size = len("".join(text.split()))
            here.chars += size
            here.link_chars += size if links else 0

    def leave() -> None:
        nonlocal here
        depth[here.tag] -= 1
        here = here.parent

    tags = _markup(page)
    with_end = _with_end(tags)
    for m in tags:
        put(html.unescape(page[at : m.start()]))
        at = m.end()
        tag, closing, attributes = _tag(m)
        if not tag or tag in RAW:
            continue
        if tag in INLINE:
            here.tags += not closing
            if tag == "a":
                here.link_tags += not closing
                links = 0 if closing else 1
        elif tag in EMPTY:
            here.tags += 1
            here.holds.append(" ")
        elif closing:
            if depth.get(tag):
                while here.tag != tag:
                    leave()
                leave()
                links = 0
        elif tag in ("html", "body") or (tag in CLOSED and m.start() not in with_end):
            continue
        else:
            if here.tag == "p" or here.tag in ENDS.get(tag, ()):
                leave()
            if tag == "tr" and here.tag == "tr":
                leave()
            node = Node(tag, here, *_role(tag, attributes, here), here.in_home or tag in HOME)
            depth[tag] = depth.get(tag, 0) + 1
            here.holds.append(node)
            here, links = node, 0
    if not tags or not _open_ended(tags[-1]):
        put(html.unescape(page[at:].partition("<!--")[0]))
    return root


def _open_ended(m: re.Match) -> bool:
    """Whether this is a comment, script or the like without an end, which takes all that follows."""
    text = m[0]
    return (text.startswith("<!--") and not text.endswith("-->")) or bool(m[1] and not re.search(r"</\w+\s*>\Z", text))


def _in_order(root: Node) -> list[Node]:
    """All nodes, parents before their children."""
    found = [root]
    for node in found:
        found.extend(x for x in node.holds if isinstance(x, Node))
    return found


def _density(node: Node, share: float) -> float:
    """Characters for each tag, lowered by links; ``share`` is that of links in the page."""
    if not node.chars:
        return 0.0
    plain = max(node.chars - node.link_chars, 1)
    base = math.log(node.chars / plain * node.link_chars + share * node.chars + math.e)
    ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
    return node.chars / max(node.tags, 1) * max(math.log(max(ratio, 1)) / math.log(max(base, 1.01)), 0)


def _leave_out(nodes: list[Node]) -> None:
    """Leave out the regions that are named as something else, unless they hold most of the text."""
    plain = {}
    for node in reversed(nodes):
        inside = (x for x in node.holds if isinstance(x, Node) and not x.other)
        plain[id(node)] = node.chars - node.link_chars + sum(plain[id(x)] for x in inside)
    total = plain[id(nodes[0])]
    for node in nodes:
        held = plain[id(node)]
        node.other |= bool(node.outweighs) and held <= node.outweighs * (total - held)


def _weigh(root: Node) -> list[Node]:
    """Sum up every subtree, leave out other regions, and set the densities."""
    nodes = _in_order(root)
    _leave_out(nodes)
    loose = [Node(x.tag, chars=x.chars, tags=x.tags, link_chars=x.link_chars, link_tags=x.link_tags) for x in nodes]
    for node in reversed(nodes):
        inside = [x for x in node.holds if isinstance(x, Node)]
        around = any(x.home and not x.other for x in inside)
        node.home = around or node.tag in HOME
        if around and node.tag not in OTHER_TAGS:
            node.other = False  # it is named after something, but the article stands in it
        parts = [x for x in inside if x.chars and not x.other]
        node.heading = node.tag in HEADINGS or (not node.chars and bool(parts) and all(x.heading for x in parts))
        for x in inside:
            if not x.other:
                node.chars += x.chars
                node.tags += x.tags + 1
                node.link_chars += x.link_chars
                node.link_tags += x.link_tags
    share = root.link_chars / max(root.chars, 1)
    for node, own in zip(nodes, loose, strict=True):
        node.density, node.loose_density = _density(node, share), _density(own, share)
    return nodes


def _text(node: Node) -> str:
    """The text of a subtree, other regions left out, blocks apart."""
    parts, open_nodes = [], [iter([node])]
    while open_nodes:
        x = next(open_nodes[-1], None)
        if x is None:
            open_nodes.pop()
            parts.append(" ")
        elif isinstance(x, str):
            parts.append(x)
        elif not x.other or x is node:
            parts.append(" ")
            open_nodes.append(iter(x.holds))
    return "".join(parts)


def _join_neighbours(node: Node, around: Node, least: float) -> None:
    """Leave out what stands beside ``node`` in ``around`` and doesn't belong to the same text."""
    parts = [x for x in around.holds if isinstance(x, Node) and x.chars and not x.other]
    links = [2 * x.link_chars > x.chars for x in parts]
    joined = [
        x is node or (x.density >= least and not x.heading) or (x.tag == node.tag == "section" and not linked)
        for x, linked in zip(parts, links, strict=True)
    ]
    heads = False  # whether a heading here would head a joined part
    for k in reversed(range(len(parts))):
        if parts[k].heading:
            joined[k] |= heads
        else:
            heads = joined[k] or (heads and not links[k])
    places = [k for k, x in enumerate(joined) if x]
    for k, x in enumerate(parts):
        between = places[0] < k < places[-1] and not links[k] and not x.heading
        x.other = not (joined[k] or between)
    if any(x.other for x in parts) and around.loose_density < least:
        around.holds = [x for x in around.holds if isinstance(x, Node)]


def main_text(page: str | None) -> str:
    """The article of a page as one line of text."""
    root = parse(page or "")
    alive = set()
    best, most = root, -1.0
    for node in _weigh(root):
        if node.other or (node.parent and id(node.parent) not in alive):
            continue
        alive.add(id(node))
        inside = [x for x in node.holds if isinstance(x, Node) and not x.other]
        total = sum(x.density for x in inside) or (node.density if node is root else 0)
        if total > most:
            best, most = node, total
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(x.density for x in path)
    top = max((k for k, x in enumerate(path) if x.tag in HOME), default=None)
    if top is None:
        for node, around in zip(path, path[1:], strict=False):
            _join_neighbours(node, around, least)
        top = -1
    on_path = {id(x) for x in path}
    for around in path[: top + 1]:
        for x in around.holds:
            if isinstance(x, Node) and id(x) not in on_path and 2 * x.link_chars > x.chars and x.density < least:
                x.other = True
    return " ".join(_text(path[top]).split())


def extract_pages(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """``pages`` with the main text (``text``) in place of the page's source."""
    others = [c for c in pages.columns if c not in (html_column, "text")]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch[html_column]], pa.string())
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in others), texts], [*others, "text"])

    rest = pages.select(*others, html_column)
    return rest.mapInArrow(extract, rest.select(*others, F.lit("").alias("text")).schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    found = extract_pages(read_corpus(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
