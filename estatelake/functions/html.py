"""A small HTML element tree and the card selectors of the search pages.

Search-result cards nest (a card holds links, headings, spans), so regular
expressions cannot cut them out reliably.  This module builds an element tree
with the standard library's ``html.parser`` and answers the few selector
shapes the portal pages need.  It is a per-row helper: Spark calls it inside
``mapInPandas`` on one page at a time.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
    "param", "source", "track", "wbr",
}


class Element:
    __slots__ = ("tag", "attrs", "children", "start", "end")

    def __init__(self, tag: str, attrs: dict, start: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.start = start
        self.end: int | None = None

    def iter(self):
        """This element and all descendants, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(reversed([c for c in node.children if isinstance(c, Element)]))

    def descendants(self):
        it = self.iter()
        next(it)
        return it

    def text_nodes(self):
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                yield node
            else:
                stack.extend(reversed(node.children))

    def text(self, sep: str = "", strip: bool = True) -> str:
        """Text content; with ``strip`` each node is trimmed and empty ones dropped."""
        parts = self.text_nodes()
        if strip:
            return sep.join(p.strip() for p in parts if p.strip())
        return sep.join(parts)

    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()


class _TreeBuilder(HTMLParser):
    def __init__(self, source: str):
        super().__init__(convert_charrefs=True)
        self.source = source
        self.line_starts = [0]
        for m in re.finditer("\n", source):
            self.line_starts.append(m.end())
        self.root = Element("#document", {}, 0)
        self.stack = [self.root]

    def _offset(self) -> int:
        line, col = self.getpos()
        return self.line_starts[line - 1] + col

    def handle_starttag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, self._offset())
        self.stack[-1].children.append(el)
        if tag in VOID_TAGS:
            el.end = self.source.find(">", el.start) + 1 or len(self.source)
        else:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        el = Element(tag, {k: ("" if v is None else v) for k, v in attrs}, self._offset())
        el.end = self.source.find(">", el.start) + 1 or len(self.source)
        self.stack[-1].children.append(el)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                end = self.source.find(">", self._offset()) + 1 or len(self.source)
                for el in self.stack[i:]:
                    el.end = end
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(html: str) -> Element:
    """Parse a document into an element tree; unclosed elements end with the text."""
    builder = _TreeBuilder(html)
    builder.feed(html)
    builder.close()
    for el in builder.stack[1:]:
        el.end = len(html)
    builder.root.end = len(html)
    return builder.root


def markup(el: Element, source: str) -> str:
    """The element's own markup as it appears in the source."""
    return source[el.start:el.end if el.end is not None else len(source)]


# --- selector predicates -------------------------------------------------

def has_class(tag: str | None, cls: str):
    return lambda e: (tag is None or e.tag == tag) and cls in e.classes()


def attr_equals(tag: str | None, name: str, value: str):
    return lambda e: (tag is None or e.tag == tag) and e.attrs.get(name) == value


def has_attr(tag: str | None, name: str):
    return lambda e: (tag is None or e.tag == tag) and name in e.attrs


def attr_contains(tag: str | None, name: str, *values: str):
    return lambda e: (tag is None or e.tag == tag) and any(v in (e.attrs.get(name) or "") for v in values)


def tag_is(tag: str):
    return lambda e: e.tag == tag


def select(scope: Element, pred) -> list[Element]:
    return [e for e in scope.descendants() if pred(e)]


def select_one(scope: Element, pred) -> Element | None:
    for e in scope.descendants():
        if pred(e):
            return e
    return None


# --- search-page cards ---------------------------------------------------

# Card selectors of the current layouts, tried in this order; the first with
# any match on the page defines the cards: div[data-test-id="search-result-item"],
# div.search-result, [data-object-id].
CARD_SELECTORS = [
    attr_equals("div", "data-test-id", "search-result-item"),
    has_class("div", "search-result"),
    has_attr(None, "data-object-id"),
]

# Address elements: the first h2, else [data-test-id="street-name-house-number"].
ADDRESS_SELECTORS = [tag_is("h2"), attr_equals(None, "data-test-id", "street-name-house-number")]

# Price elements, in order: span.search-result-price, [data-test-id="price-label"],
# .object-price, span[title*="Vraagprijs"].
PRICE_SELECTORS = [
    has_class("span", "search-result-price"),
    attr_equals(None, "data-test-id", "price-label"),
    has_class(None, "object-price"),
    attr_contains("span", "title", "Vraagprijs"),
]

# The listing number in a link: its first run of digits.
_LINK_ID = re.compile(r"(\d+)")

CARD_FIELDS = ["position", "source_id", "url", "address", "price_texts", "card_text", "raw_html"]


def search_cards(html: str, root: Element | None = None) -> list[dict]:
    """Cards of a search page with their raw fields; cards without an id are skipped.

    A page that is parsed already can be given as ``root``.
    """
    root = root or parse_html(html)
    items: list[Element] = []
    for pred in CARD_SELECTORS:
        items = select(root, pred)
        if items:
            break
    cards = []
    for position, item in enumerate(items, start=1):
        try:
            link = select_one(item, tag_is("a"))
            href = link.attrs.get("href") if link is not None else None
            source_id = item.attrs.get("data-object-id") or None
            if not source_id and href:
                m = _LINK_ID.search(href)
                source_id = m.group(1) if m else None
            if not source_id:
                continue
            address = "Unknown"
            for pred in ADDRESS_SELECTORS:
                el = select_one(item, pred)
                if el is not None:
                    address = el.text(strip=True)
                    break
            price_texts = []
            for pred in PRICE_SELECTORS:
                el = select_one(item, pred)
                price_texts.append(el.text(strip=True) if el is not None else None)
            cards.append({
                "position": position,
                "source_id": source_id,
                "url": href or None,
                "address": address,
                "price_texts": price_texts,
                "card_text": item.text(sep=" ", strip=True),
                "raw_html": markup(item, html)[:1000],
            })
        except Exception:
            continue
    return cards


BASIC_CARD_FIELDS = ["position", "source_id", "url", "address", "location", "price_text",
                     "size_text", "rooms_text", "card_text"]


def basic_cards(html: str, root: Element | None = None) -> list[dict]:
    """Cards of the older layout: div.search-result with link, h2, location and price."""
    root = root or parse_html(html)
    cards = []
    items = select(root, has_class("div", "search-result"))
    for position, item in enumerate(items, start=1):
        try:
            link = select_one(item, tag_is("a"))
            h2 = select_one(item, tag_is("h2"))
            loc = select_one(item, has_class("div", "search-result__location"))
            price = select_one(item, has_class("span", "search-result__price"))
            if link is None or h2 is None or loc is None or price is None:
                continue
            href = link.attrs.get("href")
            m = _LINK_ID.search(href or "")
            if not m:
                continue
            size_el = select_one(item, attr_contains("span", "title", "m²", "Woonoppervlakte"))
            rooms_el = select_one(item, attr_contains("li", "title", "kamer"))
            cards.append({
                "position": position,
                "source_id": m.group(1),
                "url": href,
                "address": h2.text(strip=False).strip(),
                "location": loc.text(strip=False).strip(),
                "price_text": price.text(strip=False),
                "size_text": size_el.text(strip=False) if size_el is not None else None,
                "rooms_text": rooms_el.text(strip=False) if rooms_el is not None else None,
                "card_text": item.text(sep=" ", strip=True),
            })
        except Exception:
            continue
    return cards
