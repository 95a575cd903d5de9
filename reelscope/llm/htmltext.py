"""The main text of web pages by scoring their element trees.

What is never part of an article (menus, forms, adverts, comments and the like)
is cut off the tree. Where only a class, id or role says so, the element stays if it
holds most of the page's text: "has-sidebar" may name the container of everything.
Each paragraph then passes points for its length and commas to the elements above
it, fewer with each step, and the share of text in links takes points away. The best
container is kept; if others come near it, the element that joins them. Of the
siblings there, those that are text rather than links are kept too.
"""

from __future__ import annotations

import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^"'>]++|"[^"]*+"|'[^']*+')*+|[^>]*+)>)""", re.S)
_ATTRIBUTE = re.compile(r"""(?:\A|[\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[a-z]+")

# Elements whose content is text for the browser, not markup.
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
    "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav",
    "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# An opening tag of a key closes open elements of the values in the same list or table.
_LISTS = {"ul", "ol", "dl", "table", "tbody", "thead", "tfoot", "select"}
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}

_DROPPED = {
    "head", "nav", "header", "footer", "aside", "script", "style", "noscript", "template", "svg", "iframe", "object",
    "embed", "button", "select", "textarea", "input", "dialog", "menu", "canvas", "audio", "video", "math", "title", "xmp", "noembed", "noframes",
}
_DROPPED_NAMES = set("""
ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies
dialog disqus footer form gdpr header masthead menu modal nav navbar navigation newsletter notice notification outbrain pager
pagination popup popover promo promoted promotion related replies respond search share sharing sidebar signup skip social
sponsor sponsored subscribe subscription taboola toolbar widget widgets complementary contentinfo alert
""".split())
# Blocks of text, which pass all their points on.
_PARAGRAPHS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "td", "th", "tr", "pre", "blockquote", "figcaption"}


class Node:
    __slots__ = ("carried", "children", "chars", "dropped", "in_article", "linked", "marked", "parent", "score", "tag")

    def __init__(self, tag: str, parent: Node | None, dropped: bool) -> None:
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[Node] = []
        self.score, self.carried, self.chars, self.linked = 0.0, 0.0, 0, 0
        # The nearest element from here up whose names speak against it, or the root.
        self.marked: Node = parent.marked if parent else self
        # Whether an article lies between here and that element.
        self.in_article: bool = tag in ("article", "main") or bool(parent and parent.in_article)


def _is_marked(tag: str, attributes: str) -> bool:
    """Whether a class, id or role speaks against the element, or its being a form; articles are beyond doubt."""
    if tag == "form":
        return True
    if tag in ("body", "html", "article", "main") or not attributes:
        return False
    return any(w in _DROPPED_NAMES for a in _ATTRIBUTE.findall(attributes) for w in _WORD.findall("".join(a).lower()))


def _points(text: str, linked: int) -> float:
    return (1 + text.count(",") + min(len(text) / 100, 3)) * (1 - linked / len(text))


class Page:
    """The tree of a page, with its blocks of text in order."""

    def __init__(self, html: str) -> None:
        self.root = self.node = Node("html", None, False)
        self.nodes = [self.root]  # parents before their children
        self.blocks: list[tuple[Node, str, int]] = []
        self.marked = [self.root]
        self.pieces: list[str] = []
        self.owner, self.links, self.linked = self.root, 0, 0
        at = 0
        while tag := _TAG.search(html, at):
            self._text(html[at : tag.start()])
            at = tag.end()
            if not tag[2]:
                continue
            name = tag[2].lower()
            if tag[1]:
                self._close(name)
            else:
                self._open(name, tag[3])
                if name in _RAW:
                    end = re.compile(f"</{name}", re.I).search(html, at)
                    at = end.start() if end else len(html)
        self._text(html[at:])
        self._end_block()
        self._cut_marked()
        self._pass_points()

    def _cut_marked(self) -> None:
        """Cut off marked elements, but for those that hold most of the page's text."""
        if len(self.marked) == 1:
            return
        # Points of the text under each marked element: all, and without further marked ones between.
        total, plain, named = ({id(n): 0.0 for n in self.marked} for _ in range(3))
        for owner, text, linked in self.blocks:
            points = _points(text, linked)
            plain[id(owner.marked)] += points
            if owner.in_article:
                named[id(owner.marked)] += points
        for node in reversed(self.marked):
            total[id(node)] += plain[id(node)]
            if node.parent:
                total[id(node.parent.marked)] += total[id(node)]
        # A list of comments is made of marked elements, none of which prevails. What
        # prevails in a marked element speaks for it.
        value = dict(plain)
        for node in reversed(self.marked[1:]):
            above = id(node.parent.marked)
            if 2 * total[id(node)] > total[above]:
                value[above] += value[id(node)]
        outside = {id(self.root): 0.0}
        for node in self.marked[1:]:
            above = node.parent.marked
            # Text of an article elsewhere weighs more.
            outside[id(node)] = outside[id(above)] + plain[id(above)] + 3 * named[id(above)]
            node.dropped = above.dropped or 2 * total[id(node)] <= total[id(self.root)] or value[id(node)] <= outside[id(node)]
        self.blocks = [b for b in self.blocks if not b[0].marked.dropped]

    def _text(self, text: str) -> None:
        if text and not self.node.dropped:
            self.pieces.append(text)
            if self.links:
                self.linked += len(text)

    def _end_block(self) -> None:
        """Close the current block: its text belongs to the nearest block element."""
        if self.pieces:
            text = " ".join(unescape("".join(self.pieces)).split())
            if text:
                self.blocks.append((self.owner, text, min(self.linked, len(text))))
            self.pieces = []
        self.linked = 0

    def _pass_points(self) -> None:
        """Give each element the points of the text in it, halved at every container on the way."""
        for owner, text, linked in self.blocks:
            owner.carried += _points(text, linked)
            owner.chars += len(text)
            owner.linked += linked
        for node in reversed(self.nodes):
            if node.tag not in _PARAGRAPHS:
                node.score = node.carried
                node.carried /= 2
            if node.parent:
                node.parent.carried += node.carried
                node.parent.chars += node.chars
                node.parent.linked += node.linked

    def _open(self, name: str, attributes: str) -> None:
        if name == "br":
            self._text(" ")
        block = name in _BLOCKS
        if block:
            self._end_block()
            self._close_before(name)
        if name in _VOID or name in ("html", "body"):
            return
        marked = not self.node.dropped and name not in _DROPPED and _is_marked(name, attributes)
        # Marked words within a line are cut at once.
        node = Node(name, self.node, self.node.dropped or name in _DROPPED or marked and not block)
        if marked and block:
            node.marked, node.in_article = node, False
            self.marked.append(node)
        self.node.children.append(node)
        self.nodes.append(node)
        self.node = node
        self.links += name == "a"
        if block:
            self.owner = node

    def _close_before(self, name: str) -> None:
        """A new block ends an open paragraph, a new item or cell the one before it."""
        node = self.node
        while node.parent and node.tag not in _BLOCKS:
            node = node.parent
        if node.tag == "p":
            self._leave(node)
        node, last = self.node, None
        while node.parent and name in _CLOSES and node.tag not in _LISTS:
            last = node if node.tag in _CLOSES[name] else last
            node = node.parent
        if last:
            self._leave(last)

    def _leave(self, node: Node) -> None:
        """Make the parent of ``node`` the current element."""
        while self.node is not node:
            self.links -= self.node.tag == "a"
            self.node = self.node.parent
        self.links -= node.tag == "a"
        self.node = node.parent
        self.owner = self.node
        while self.owner.parent and self.owner.tag not in _BLOCKS:
            self.owner = self.owner.parent

    def _close(self, name: str) -> None:
        if name in _BLOCKS:
            self._end_block()
        node = self.node
        while node.parent and node.tag != name:
            if name not in _BLOCKS and node.tag in _BLOCKS:
                return
            node = node.parent
        if node.parent:
            self._leave(node)


def _kept(page: Page) -> tuple[list[Node], Node | None]:
    """The elements to keep, and one of which only the text outside other elements is kept.

    These are the best container, or the article that it is in, and siblings of its kind.
    """
    best, stack = page.root, [page.root]
    while stack:
        node = stack.pop()
        if node.score > best.score:
            best = node
        stack += node.children
    above, node = [], best
    while node:
        above.append(node)
        node = node.parent
    for tag in ("article", "main"):
        if named := [n for n in above if n.tag == tag]:
            best = named[-1]
            return [n for n in best.parent.children if n is best or n.tag == tag and n.score >= 0.2 * best.score], None
    if not best.parent:
        return [best], None
    # The lowest element that joins the best container with all that come near it.
    # Those above it have their points from below, so they don't count themselves.
    steps, joint = {id(n): k for k, n in enumerate(above)}, 0
    joins = dict(steps)
    for node in page.nodes[1:]:
        if id(node) not in steps:
            joins[id(node)] = joins[id(node.parent)]
            if 3 * node.score >= best.score and 2 * node.linked < node.chars:
                joint = max(joint, joins[id(node)])
    top = above[max(joint, 1)]
    return [n for n in top.children if id(n) in steps or n.linked < 0.5 * n.chars], top if joint else None


def main_text(html: str) -> str:
    """The blocks of the main text, one a line, with single spaces inside."""
    page = Page(html)
    nodes, joint = _kept(page)
    kept = {id(node) for node in nodes}
    for node in page.nodes:
        if node.parent and id(node.parent) in kept:
            kept.add(id(node))
    return "\n".join(text for owner, text, _ in page.blocks if id(owner) in kept or owner is joint)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with ``text``, the main text of each page.

    A null or empty page, and one without text, has an empty text. Every row is
    returned once. A column named ``text`` is replaced.
    """

    @F.arrow_udf("string")
    def extract(values: pa.Array) -> pa.Array:
        return pa.array([main_text(v or "") for v in values.to_pylist()], pa.string())

    return pages.withColumn("text", extract(F.col(html)))
