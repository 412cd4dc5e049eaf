"""Tokenize a web page into a balanced sequence of block-level tags and text blocks.

A token's key includes its DOM path, so the same tag or text in two parts of a page yields two
distinct tokens. Malformed markup never raises: unclosed elements are closed with their parent.
"""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Block-level HTML elements, grouped by role. Any other element is treated as inline.
BOILERPLATE_TAGS = {
    "aside",
    "dialog",
    "footer",
    "form",
    "header",
    "menu",
    "nav",
    "select",
    "button",
}
CONTAINER_TAGS = {"article", "body", "center", "div", "main", "section", "td"}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
OTHER_BLOCK_TAGS = set(
    "address blockquote caption dd details dl dt fieldset figcaption figure hr li ol p pre summary"
    " table th tr ul".split()
)
BLOCK_TAGS = BOILERPLATE_TAGS | CONTAINER_TAGS | HEADING_TAGS | OTHER_BLOCK_TAGS

# Maps a start tag to the open elements it implicitly closes, in addition to `p`.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary"
    " consent contentinfo cookie cookies footer masthead menu nav navbar navigation newsletter"
    " notice popup promo related replies share sidebar social sponsor sponsored subscribe".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|svg|iframe)(?=[\s>])(?![^>]*/>)
      .*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile(r"(?:\b(?:has|with|no)[-_])?[a-z]+")

# Truncates long numeric character references. Eight digits already exceed the Unicode range, and
# thousands of digits would hit Python's integer conversion limit.
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# A wrapper around an `h1` with less text than this, such as a login form, is not main content.
MIN_WRAPPED_CHARS = 200

OPEN, CLOSE, TEXT = 1, -1, 0


@dataclass(slots=True)
class Element:
    """A block element. `region` and `article` are the path hashes of its container and article."""

    name: str = ""
    path: int = 0
    region: int = 0
    article: int = 0
    is_furniture: bool = False
    bare_children: int = 0


class Token(NamedTuple):
    """A start tag, end tag or text block, with the element it belongs to."""

    key: int
    kind: int
    element: Element
    text: str = ""
    link_chars: int = 0


def tokenize(html: str) -> list[Token]:
    """Tokenize a page, dropping scripts, styles and comments, and unescaping and normalizing text.

    Some sites wrap the whole page in a form, or in a container with a name like `sidebar-left`. If
    that marks all text as boilerplate, the page is reparsed with the wrappers around the `h1`
    treated as content. That result is used only if it recovers most of the text.
    """
    parts = _MARKUP.split(_LONG_REFERENCE.sub(r"&#\1", html))
    tokens = _parse_tokens(parts, _Page())
    if any(_iter_content_texts(tokens)) or not (wrappers := _find_h1_wrappers(tokens)):
        return tokens
    reparsed = _parse_tokens(parts, _Page(wrappers))
    min_chars = max(MIN_WRAPPED_CHARS, sum(len(token.text) for token in tokens) / 2)
    return (
        reparsed
        if sum(map(len, _iter_content_texts(reparsed))) >= min_chars
        else tokens
    )


def _iter_content_texts(tokens: list[Token]) -> Iterator[str]:
    return (token.text for token in tokens if not token.element.is_furniture)


def _find_h1_wrappers(tokens: list[Token]) -> set[int]:
    """Return the path hashes of the `form` and `div` elements that enclose an `h1`."""
    wrappers, h1_count, count_stack = set(), 0, []
    for _, kind, element, _, _ in tokens:
        if kind == OPEN:
            count_stack.append(h1_count)
            h1_count += element.name == "h1"
        elif (
            kind == CLOSE
            and count_stack.pop() < h1_count
            and element.name in ("form", "div")
        ):
            wrappers.add(element.path)
    return wrappers


def _parse_tokens(parts: list[str | None], page: "_Page") -> list[Token]:
    page.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        *(parts[n::5] for n in range(2, 6)), strict=True
    ):
        tag = tag and tag.lower()
        if tag in BLOCK_TAGS:
            page.end_block()
            if slash:
                page.close(tag)
            elif tag != "hr":
                page.open(tag, attributes)
        elif tag == "a":
            page.in_link = not slash
        elif tag == "br":
            page.add_text(" ")
        if text:
            page.add_text(text)
    return page.finish()


class _Page:
    def __init__(self, wrappers: Collection[int] = ()):
        self._wrappers = wrappers
        self.in_link = False
        self._tokens = []
        self._stack = [Element()]
        self._open = Counter()
        self._pieces, self._link_chars = [], 0

    def add_text(self, text: str) -> None:
        self._pieces.append(unescape(text))
        if self.in_link:
            self._link_chars += len(self._pieces[-1].strip())

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                element = self._stack[-1]
                key = _key(f">{text}", element.path)
                self._tokens.append(
                    Token(key, TEXT, element, text, min(self._link_chars, len(text)))
                )
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        while self._stack[-1].name == "p" or self._stack[
            -1
        ].name in IMPLICITLY_CLOSED_BY.get(tag, ()):
            self._pop()
        element = _create_child_element(
            self._stack[-1], tag, attributes, self._wrappers
        )
        self._stack.append(element)
        self._open[tag] += 1
        self._tokens.append(Token(element.path, OPEN, element))

    def close(self, tag: str) -> None:
        depth = self._open[tag]
        while depth and self._open[tag] == depth:
            self._pop()

    def finish(self) -> list[Token]:
        self.end_block()
        while len(self._stack) > 1:
            self._pop()
        return self._tokens

    def _pop(self) -> None:
        element = self._stack.pop()
        self._open[element.name] -= 1
        self._tokens.append(Token(~element.path, CLOSE, element))
        self.in_link = False


def _key(label: str, path: int) -> int:
    return xxh3_64_intdigest(label.encode(), path) >> 1


def _create_child_element(
    parent: Element, tag: str, attributes: str, wrappers: Collection[int]
) -> Element:
    words, is_hidden = [], False
    if attributes and tag not in ("body", "main"):
        attrs = dict(_ATTRIBUTE.findall(attributes.lower()))
        words = _NAME_WORD.findall(
            " ".join(attrs.get(key, "") for key in ("id", "class", "role"))
        )
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        if tag == "article" or tag in HEADING_TAGS:
            # Classes and ids on articles and headings describe the topic and vary between pages.
            words = [word for word in words if word == "comment"]
    label = " ".join([tag, *words])
    is_anonymous = tag in ("div", "td") and not words
    if is_anonymous:
        # Anonymous containers can only be distinguished by sibling order.
        parent.bare_children += 1
        label += f" {parent.bare_children}"
    path = _key(label, parent.path)
    has_boilerplate_marker = (
        tag in BOILERPLATE_TAGS or not BOILERPLATE_KEYWORDS.isdisjoint(words)
    )
    is_boilerplate = is_hidden or (has_boilerplate_marker and path not in wrappers)
    is_main = tag == "main" or (
        tag == "h1" and parent.name == "header" and parent.article != 0
    )
    return Element(
        tag,
        path,
        path if tag in CONTAINER_TAGS else parent.region,
        path if tag == "article" else parent.article,
        is_boilerplate or (parent.is_furniture and not is_main),
    )
