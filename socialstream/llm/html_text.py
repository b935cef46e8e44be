"""Main text of web pages by composite text density.

A page becomes a tree of elements.  Each element has a density, its characters per tag
adjusted for the share of link text; an element's density sum adds up the densities of its
children (Sun, Song and Liao, "DOM Based Content Extraction via Text Density", 2011).  The
element with the largest sum is the article.  The smallest density on its way up to the body
is the threshold; other branches at least as dense give the element with their own largest
sum.  Where ``article`` or ``main`` elements hold most of the text, only branches inside them count.

Elements that are never article text (menus, scripts, hidden parts and the like) are taken
out first.  So are forms and elements whose class or id names an advert, comments or other
surroundings, unless the densest text of the page is inside them: then they only wrap the article.
A name counts by its words, so ``ad-slot`` is an advert.  Elements named so only by one word among
others stay if they hold more text than all unmarked elements, as the blocks of page builders do.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[a-zA-Z/][^<]*\Z""", re.S
)
WORD_EDGE = re.compile(r"[^a-zA-Z]+|(?<=[a-z])(?=[A-Z])")
ATTRIBUTE = re.compile(r"""([^\s=/"']+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+)))?""")

RAW = {"script", "style", "title", "textarea", "noscript", "iframe", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
NO_ARTICLE = {"head", "nav", "footer", "aside", "button", "select", "template", "svg", "math", "canvas", "object", "audio", "video", "dialog", "menu"}
NO_ARTICLE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "menu", "menubar"}
# Words in a class or id that mark what stands around an article, in the singular.
AROUND_WORDS = {
    "ad", "advert", "advertisement", "alert", "banner", "breadcrumb", "consent", "cookie", "copyright", "footer", "gdpr", "masthead", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "share", "sharing", "sidebar", "signup", "social",
    "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
AROUND_NAMES = {"site-header"}
COMMENT_WORDS = {"comment", "disqus", "response"}
# Words before such a word that say the element only has it, or has none.
ABOUT_LAYOUT = {"has", "no", "with", "without"}
# What an element can be besides a part of the article.
NEVER, COMMENTS, AROUND = 3, 2, 1
# An opening tag ends these open elements; the search stops at the second set.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
          "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


class Element:
    """An element with its parts (texts and elements) and what density needs."""

    __slots__ = ("name", "parts", "removed", "kind", "label", "chars", "tags", "link_chars", "link_tags", "density", "total")

    def __init__(self, name: str, kind: int = 0, label: str = ""):
        self.name, self.parts, self.removed, self.kind, self.label = name, [], kind == NEVER, kind, label
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.total = 0.0

    def children(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element) and not p.removed]


def _named(value: str) -> tuple[int, bool]:
    """What a class or id says about its element, and whether a whole name says so."""
    kind, whole = 0, False
    for name in value.split():
        words = [w.lower().removesuffix("s") for w in WORD_EDGE.split(name) if w]
        if name.lower().replace("_", "-") in AROUND_NAMES:
            kind, whole = max(kind, AROUND), True
        elif words and words[0] not in ABOUT_LAYOUT:
            found = COMMENTS if not COMMENT_WORDS.isdisjoint(words) else 0 if AROUND_WORDS.isdisjoint(words) else AROUND
            kind, whole = max(kind, found), whole or bool(found and len(words) == 1)
    return kind, whole


def _kind(name: str, attributes: str, inside_article: bool) -> tuple[int, str]:
    """What an element is besides a part of the article, and its names if only one word of them says so."""
    if name in NO_ARTICLE or name in RAW or (name == "header" and not inside_article):
        return NEVER, ""
    kind, label = (AROUND if name == "form" else 0), ""
    if not attributes or name in ("html", "body", "article", "main"):
        return kind, label
    for key, *values in ATTRIBUTE.findall(attributes):
        key, written = key.lower(), "".join(values)
        value = written.lower()
        if key == "hidden" or (key == "aria-hidden" and value == "true") or (key == "role" and value in NO_ARTICLE_ROLES):
            return NEVER, ""
        if key == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
            return NEVER, ""
        if key in ("class", "id"):
            named, whole = _named(written)
            if named > kind:
                kind, label = named, "" if whole or named == COMMENTS else value
            elif named == AROUND and whole:
                label = ""
        elif key == "role" and value == "form":
            kind = max(kind, AROUND)
    return kind, label


def parse(page: str) -> Element:
    """The element tree of a page; missing and stray end tags are put right."""
    root = Element("body")
    stack, at = [root], 0
    while True:
        found = MARKUP.search(page, at)
        if not found:
            stack[-1].parts.append(page[at:])
            return root
        if found.start() > at:
            stack[-1].parts.append(page[at : found.start()])
        at, closing, name, attributes = found.end(), found[1], (found[2] or "").lower(), found[3]
        if not name:
            continue
        if closing:
            if name == "br":
                stack[-1].parts.append(Element("br"))
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].name == name:
                    del stack[i:]
                    break
                if name in INLINE and stack[i].name not in INLINE:
                    break
            continue
        if name in ("html", "body"):
            continue
        ends, stops = CLOSES.get(name, (None, None))
        if ends is None and name not in INLINE and name not in VOID | RAW or name == "hr":
            ends, stops = {"p"}, {"div", "article", "section", "td", "th", "li", "blockquote", "button"}
        for i in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[i].name in ends:
                del stack[i:]
                break
            if stack[i].name in stops:
                break
        element = Element(name, *_kind(name, attributes, any(e.name in ("article", "main") for e in stack)))
        stack[-1].parts.append(element)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID and not attributes.endswith("/") or name in ("div", "p", "span", "a"):
            stack.append(element)


def _in_order(root: Element) -> list[Element]:
    """All kept elements, parents before children."""
    found, todo = [], [root]
    while todo:
        element = todo.pop()
        found.append(element)
        todo.extend(reversed(element.children()))
    return found


def measure(root: Element) -> None:
    """Fill in characters, tags, density and density sum of every kept element."""
    elements = _in_order(root)
    for element in reversed(elements):
        element.chars = sum(len(p.strip()) for p in element.parts if isinstance(p, str))
        element.tags = element.link_chars = element.link_tags = 0
        for child in element.children():
            element.chars += child.chars
            element.tags += child.tags + 1
            element.link_chars += child.link_chars
            element.link_tags += child.link_tags + (child.name == "a")
        if element.name == "a":
            element.link_chars = element.chars
    share = root.link_chars / max(root.chars, 1)
    for element in reversed(elements):
        if element.chars:
            chars, tags, links = element.chars, max(element.tags, 1), element.link_chars
            base = math.log(chars / max(chars - links, 1) * links + share * chars + math.e)
            density = chars / tags * math.log(max(chars / max(links, 1) * tags / max(element.link_tags, 1), 1.0)) / max(math.log(base), 1.0)
            element.density = density
            # Inline elements pass on the blocks inside them; a block without blocks counts itself.
            element.total = sum(c.total if c.name in INLINE else c.density for c in element.children())
            if element.name not in INLINE:
                element.total = element.total or density


def _densest(elements: list[Element]) -> tuple[dict[int, Element], dict[int, Element]]:
    """The element with the largest density sum in every subtree, and every element's parent."""
    best_below: dict[int, Element] = {}
    parent: dict[int, Element] = {}
    for element in reversed(elements):
        best = element
        for child in element.children():
            parent[id(child)] = element
            inner = best_below[id(child)]
            if inner.name not in INLINE and (best.name in INLINE or inner.total > best.total):
                best = inner
        best_below[id(element)] = best
    return best_below, parent


def _unmark_layout(root: Element) -> None:
    """Drop the mark of the label with the most text if it has more than all unmarked elements."""
    chars: dict[str | None, int] = {}
    todo: list[tuple[Element, str | None]] = [(root, None)]
    while todo:
        element, label = todo.pop()
        if element.kind:
            label = element.label
        chars[label] = chars.get(label, 0) + sum(len(p.strip()) for p in element.parts if isinstance(p, str))
        todo.extend((child, label) for child in element.children())
    most = max((label for label in chars if label), key=lambda label: chars[label], default=None)
    for element in _in_order(root) if most and chars[most] > chars[None] else ():
        if element.label == most:
            element.kind = 0


def remove_surroundings(root: Element) -> None:
    """Take out marked elements, but not those that hold the densest text.

    Comments can be longer than the article, so they count only on a page without other text.
    """
    if any(e.label for e in _in_order(root)):
        _unmark_layout(root)
    marked = [e for e in _in_order(root) if e.kind]
    if not marked:
        return
    for kept in (AROUND, COMMENTS):
        for element in marked:
            element.removed = element.kind > kept
        measure(root)
        if root.chars:
            break
    elements = _in_order(root)
    best_below, parent = _densest(elements)
    top = element = best_below[id(root)]
    inside, around = {id(e) for e in _in_order(top)}, {id(top)}
    while element is not root:
        element = parent[id(element)]
        around.add(id(element))
    for element in marked:
        element.removed = id(element) not in around
    measure(root)
    if not top.chars:
        for element in marked:
            element.removed = id(element) not in around | inside


def _inside_articles(root: Element) -> list[Element]:
    """Elements within ``article`` or ``main`` if these hold most of the text, else all."""
    outermost, todo = [], [root]
    while todo:
        for child in todo.pop().children():
            (outermost if child.name in ("article", "main") else todo).append(child)
    if 2 * sum(e.chars for e in outermost) > root.chars:
        return [e for top in outermost for e in _in_order(top)]
    return _in_order(root)


def article_elements(root: Element) -> set[int]:
    """Identities of the elements that hold the article, by density sums and the body-path threshold."""
    measure(root)
    best_below, parent = _densest(_in_order(root))
    elements = _inside_articles(root)
    top = max((best_below[id(e)] for e in elements), key=lambda e: (e.name not in INLINE, e.total))
    threshold, element = top.density, top
    while element is not root:
        element = parent[id(element)]
        threshold = min(threshold, element.density)
    return {id(best_below[id(e)]) for e in elements if e.chars and e.density >= threshold}


def main_text(page: str | None) -> str:
    """The article of a page: blocks in page order, joined by one space."""
    if not page:
        return ""
    root = parse(page)
    remove_surroundings(root)
    chosen = article_elements(root)
    pieces: list[str] = []
    todo: list[tuple] = [(root, False)]
    while todo:
        part, inside = todo.pop()
        if isinstance(part, str):
            if inside:
                pieces.append(html.unescape(part))
            continue
        if part.removed:
            pieces.append("" if part.name in INLINE else " ")
            continue
        inside = inside or id(part) in chosen
        edge = "" if part.name in INLINE else " "
        pieces.append(edge)
        todo.append((edge, True))
        todo.extend((p, inside) for p in reversed(part.parts))
    return " ".join("".join(pieces).split())


def extract_main_text(pages: DataFrame, html_col: str = "html", text_col: str = "text") -> DataFrame:
    """Add the main text of every page as ``text_col``.

    The whole page is read.  Character references are decoded, white space inside a block
    becomes one space, and nothing else of the article is dropped.  A null or empty page,
    and one without an article, has an empty text.  All other columns stay; a column named
    ``text_col`` is replaced.
    """

    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([main_text(page.as_py()) for page in batch], pa.string())

    extracted = F.arrow_udf(extract, "string")
    return pages.withColumn(text_col, extracted(F.col(html_col).cast("string")))
