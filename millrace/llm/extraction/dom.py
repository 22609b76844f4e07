"""A lenient HTML parser that turns pages into trees of block elements, with text blocks as leaves."""

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# HTML block elements grouped by role. All other elements are treated as inline and only contribute their text.
KINDS = {
    "text": "",
    "article": "article",
    "main": "main",
    "periphery": "nav aside footer menu dialog",
    "header": "header hgroup",
    "form": "form fieldset legend",
    "box": "div section center details summary address",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "insert": "blockquote pre figure figcaption",
    "list": "ul ol dl",
    "item": "li dt dd",
    "table": "table thead tbody tfoot tr",
    "cell": "td th caption",
}
# Keywords in class, id, role and itemprop attributes, grouped by the type of content they indicate.
HINTS = {
    "content": "article articlebody body content entry headline main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip tags toc toolbar",
    "header": "head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar teaser trending widget",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo sponsor sponsored",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice overlay paywall popup",
    "tool": "byline form login meta newsletter search share sharing signup social subscribe",
    "comment": "comment comments discussion feedback replies reply respond responses thread",
}
KIND = {name: index for index, name in enumerate(KINDS)}
HINT = {name: 1 << index for index, name in enumerate(HINTS)}
BOILERPLATE_HINTS = sum(HINT.values()) - HINT["content"] - HINT["header"]

_TAG_TO_KIND = {tag: KIND[name] for name, tags in KINDS.items() for tag in tags.split()}
_WORD_TO_HINT = {
    word: HINT[name] for name, words in HINTS.items() for word in words.split()
}
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset("button input select textarea".split())
_SKIPPED_TAGS = frozenset("audio button canvas object rp rt select svg video".split())
# Optional end tags. Maps a start tag to (tags it implicitly closes, scope tags that prevent this if nested deeper).
_IMPLIED_ENDS = {
    "a": (("a",), ()),
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*>?"
    rf"|<(iframe|noframes|noscript|script|style|template|textarea|title)(?=[\s>]){_ATTRIBUTES}(?<!/)>.*?(?:</\1\s*>|\Z)"
    rf"|<(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


class Node(NamedTuple):
    """A block element or text block. Counts exclude descendants."""

    parent: int
    depth: int
    kind: int
    hints: int = 0
    chars: int = 0
    link_chars: int = 0
    hinted_chars: int = 0
    stops: int = 0
    tags: int = 1
    controls: int = 0


class _OpenElement(NamedTuple):
    """An element on the parser stack, with the flags that apply to the text inside it."""

    tag: str
    block: int
    in_link: bool = False
    hinted: bool = False
    unread: bool = False


def _read_attributes(attributes: str) -> tuple[int, bool]:
    """Return an element's hint bitmask and whether it is hidden."""
    hints, hidden = 0, False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        hidden |= name == "hidden" or name == "style" and bool(_INVISIBLE.search(value))
        for word in (
            _NAME_PART.findall(value)
            if name in ("class", "id", "role", "itemprop")
            else ()
        ):
            hints |= _WORD_TO_HINT.get(word.lower(), 0)
    return hints, hidden


class _PageParser:
    """Parses one page and appends its nodes in document order."""

    def __init__(self, nodes: list[Node], texts: dict[int, str]):
        self._nodes, self._texts = nodes, texts
        self._stack = [_OpenElement("", len(nodes))]
        self._places = defaultdict(list)
        self._parts, self._tags, self._controls = [], 0, 0
        nodes.append(Node(len(nodes), 0, KIND["box"]))

    def parse(self, page: str) -> None:
        offset = 0
        for match in _MARKUP.finditer(page):
            self._text(page[offset : match.start()])
            offset, (raw_text_tag, closing_slash, tag, attributes) = (
                match.end(),
                match.groups(),
            )
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            self._controls += raw_text_tag == "textarea"
        self._text(page[offset:])
        self._end_block()

    def _text(self, text: str) -> None:
        if text and not self._stack[-1].unread:
            decoded = (
                html.unescape(_OVERLONG_REFERENCE.sub("�", text))
                if "&" in text
                else text
            )
            self._parts.append((decoded, self._stack[-1]))

    def _add(self, kind: int, *counts: int) -> int:
        parent = self._stack[-1].block
        self._nodes.append(Node(parent, self._nodes[parent].depth + 1, kind, *counts))
        return len(self._nodes) - 1

    def _end_block(self) -> None:
        text = " ".join("".join(part for part, _ in self._parts).split())
        if text or self._controls:
            linked = min(
                len(text),
                sum(len(part) for part, element in self._parts if element.in_link),
            )
            hinted = min(
                len(text),
                sum(len(part) for part, element in self._parts if element.hinted),
            )
            punct = sum(map(text.count, ".,!?。，"))
            self._texts[
                self._add(
                    KIND["text"],
                    0,
                    len(text),
                    linked,
                    hinted,
                    punct,
                    self._tags,
                    self._controls,
                )
            ] = text
        self._parts, self._tags, self._controls = [], 0, 0

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._places[tag][-1] for tag in tags if self._places[tag]), default=0
        )

    def _close_from(self, stack_index: int) -> None:
        if self._stack[stack_index - 1].block != self._stack[-1].block:
            self._end_block()
        while len(self._stack) > stack_index:
            self._places[self._stack.pop().tag].pop()

    def _end(self, tag: str) -> None:
        stack_index = self._innermost([tag])
        if stack_index and (
            tag in _TAG_TO_KIND
            or self._stack[stack_index].block == self._stack[-1].block
        ):
            self._close_from(stack_index)
        elif tag in ("p", "br"):
            self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        kind = _TAG_TO_KIND.get(tag)
        if kind or tag in ("br", "hr"):
            self._end_block()
        if kind and self._places["p"]:
            self._close_from(self._places["p"][-1])
        if tag in _IMPLIED_ENDS:
            close_index, scope_index = map(self._innermost, _IMPLIED_ENDS[tag])
            if close_index > scope_index:
                self._close_from(close_index)
        self._tags += not kind
        self._controls += tag in _CONTROL_TAGS
        if (
            tag in _VOID_TAGS
            or attributes == "/"
            or attributes.endswith(('"/', "'/", " /"))
        ):
            return
        parent, (hints, hidden) = self._stack[-1], (
            _read_attributes(attributes) if attributes else (0, False)
        )
        block = self._add(kind, hints) if kind else parent.block
        in_link = parent.in_link or tag == "a" and "href" in attributes.lower()
        hinted = not kind and (parent.hinted or bool(hints & BOILERPLATE_HINTS))
        self._places[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag,
                block,
                in_link,
                hinted,
                parent.unread or hidden or tag in _SKIPPED_TAGS,
            )
        )


class Forest:
    """The DOM trees of several pages, stored as arrays. A root is its own parent; ``texts`` maps leaves to their text.

    Scripts, styles, comments, form controls and hidden elements contribute no text. Character references are decoded,
    whitespace is collapsed to single spaces, and a line break element ends a block.
    """

    def __init__(self, pages: Iterable[str | None]):
        nodes, self.texts = [], {}
        for page in pages:
            _PageParser(nodes, self.texts).parse(page or "")
        self.nodes = Node(
            *np.array(nodes, np.int64).reshape(-1, len(Node._fields)).T.copy()
        )
        self.roots = np.flatnonzero(self.nodes.depth == 0)
        self.page = np.cumsum(self.nodes.depth == 0) - 1
        by_depth = np.argsort(self.nodes.depth, kind="stable")
        self.levels = np.split(by_depth, np.cumsum(np.bincount(self.nodes.depth)))[1:-1]
        """Indices of the non-root nodes, grouped by increasing depth."""

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        sums = values.astype(np.float64)
        for level in reversed(self.levels):
            np.add.at(sums, self.nodes.parent[level], sums[level])
        return sums

    def path_maxima(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value over each node and its ancestors."""
        maxima = values.copy()
        for level in self.levels:
            maxima[level] = np.maximum(maxima[level], maxima[self.nodes.parent[level]])
        return maxima

    def joined_texts(self, selected: np.ndarray) -> list[str]:
        """Join each page's selected text blocks with newlines, in document order."""
        lines = [[] for _ in self.roots]
        for node in np.flatnonzero(selected & (self.nodes.chars > 0)).tolist():
            lines[self.page[node]].append(self.texts[node])
        return ["\n".join(page_lines) for page_lines in lines]
