"""Store page fields, read from stored HTML with the standard library parser.

A small element tree is built per page (tolerating unclosed tags: an end tag closes the nearest open
element of its name, stray end tags are ignored), then six fields are read from it:

- title: text of ``div#appHubAppName``, untrimmed
- release_date: text of the first ``div`` of class ``date``
- developer: text of the first link in ``div#developers_list``
- tags: trimmed texts of the links in the ``div`` of class ``glance_tags popular_tags``
- genres: texts of the links in the first ``span`` whose ``data-panel`` is ``{"flow-children":"row"}``;
  null when the first link is a price filter
- price: second white-space token of ``div.discount_original_price`` (else ``div.game_purchase_action_bg``),
  with '.' removed, ',' as the decimal point, divided by 100; a non-numeric token gives 0
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_ELEMENTS = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta",
                           "param", "source", "track", "wbr"))

# Genre spans that start with one of these links are price filters, not genre lists.
PRICE_FILTER_LINKS = ("Under ARS$ 140", "Under ARS$ 70")

GENRE_PANEL = '{"flow-children":"row"}'


class _Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag, attrs):
        self.tag = tag
        self.attrs = attrs
        self.children = []

    def text(self) -> str:
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def iter(self):
        """Descendant elements in document order."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            if isinstance(node, _Element):
                yield node
                stack.extend(reversed(node.children))

    def has_class(self, wanted: str) -> bool:
        value = self.attrs.get("class")
        if value is None:
            return False
        tokens = value.split()
        return " ".join(tokens) == wanted or wanted in tokens


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        element = _Element(tag, {name: ("" if value is None else value) for name, value in attrs})
        self.stack[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.stack.append(element)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(_Element(tag, {n: ("" if v is None else v) for n, v in attrs}))

    def handle_endtag(self, tag):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag == tag:
                del self.stack[depth:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_document(html_text: str) -> _Element:
    builder = _TreeBuilder()
    try:
        builder.feed(html_text)
        builder.close()
    except Exception:  # a malformed tail keeps what was parsed before it
        pass
    return builder.root


def _first(root: _Element, tag: str, predicate):
    for element in root.iter():
        if element.tag == tag and predicate(element):
            return element
    return None


def _amount(element) -> float | None:
    if element is None:
        return None
    tokens = element.text().split()
    if len(tokens) < 2:
        return None
    token = tokens[1].replace(".", "").replace(",", ".")
    return float(token) / 100 if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", token) else 0.0


def page_fields(html_text) -> dict:
    """The six store fields of one page; a missing element gives None."""
    fields = {"title": None, "release_date": None, "developer": None, "tags": None, "genres": None,
              "price": None}
    if not isinstance(html_text, str):
        return fields
    root = parse_document(html_text)

    title = _first(root, "div", lambda e: e.attrs.get("id") == "appHubAppName")
    if title is not None:
        fields["title"] = title.text()

    date = _first(root, "div", lambda e: e.has_class("date"))
    if date is not None:
        fields["release_date"] = date.text()

    developers = _first(root, "div", lambda e: e.attrs.get("id") == "developers_list")
    if developers is not None:
        link = _first(developers, "a", lambda e: True)
        if link is not None:
            fields["developer"] = link.text()

    tags = _first(root, "div", lambda e: e.has_class("glance_tags popular_tags"))
    if tags is not None:
        fields["tags"] = [a.text().strip() for a in tags.iter() if a.tag == "a"]

    panel = _first(root, "span", lambda e: e.attrs.get("data-panel") == GENRE_PANEL)
    if panel is not None:
        genres = [a.text() for a in panel.iter() if a.tag == "a"]
        if not (genres and genres[0].strip() in PRICE_FILTER_LINKS):
            fields["genres"] = genres

    original = _first(root, "div", lambda e: e.has_class("discount_original_price"))
    if original is not None:
        fields["price"] = _amount(original)
    else:
        fields["price"] = _amount(_first(root, "div", lambda e: e.has_class("game_purchase_action_bg")))
    return fields
