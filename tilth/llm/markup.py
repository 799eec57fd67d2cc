"""Tokenize HTML, even if malformed, into a well-nested stream of block tags and text blocks."""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

OPEN, CLOSE, TEXT, LINKS = "#open", "#close", "#text", "#links"
BOILERPLATE_MARKER = "!"

# Tag categories: paragraph-level blocks, containers of other blocks, and void elements.
PARAGRAPH_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 pre blockquote figcaption caption".split()
)
CONTAINER_TAGS = frozenset(
    "body main article section div center table thead tbody tfoot tr td th form".split()
)
_OTHER_BLOCKS = "ul ol li dl dt dd figure address details summary fieldset hgroup hr"
_PAGE_CHROME_BLOCKS = "nav header footer aside menu dialog"
_BLOCK_TAGS = (
    PARAGRAPH_TAGS
    | CONTAINER_TAGS
    | frozenset([*_OTHER_BLOCKS.split(), *_PAGE_CHROME_BLOCKS.split()])
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}

# Tags, and keywords in a class, id or role, that indicate boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset(
    f"{_PAGE_CHROME_BLOCKS} form button select label template svg object".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog discussion foot footer header masthead menu modal nav
    navbar navigation newsletter notice pager pagination popup promo related replies reply search share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?"
    r"|(script|style|title|textarea|noscript|iframe)(?![\w-]).*?(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A numeric character reference long enough to risk exceeding Python's integer conversion limit.
_OVERLONG_CHAR_REF = re.compile("&#[0-9]{600,};?")
_MAX_DEPTH = 40


class _OpenElement(NamedTuple):
    tag: str
    reported: bool
    muted: bool


def tag_from_label(label: str) -> str:
    return label.lstrip(BOILERPLATE_MARKER).partition(".")[0]


def tokens(html: str) -> Iterator[tuple[str, str]]:
    """Yield ``(OPEN, label)``, ``(CLOSE, "")`` and ``(TEXT, text)``, or ``(LINKS, text)`` for link-dense blocks.

    A label is the tag plus the first word of its class, prefixed with a marker if the element is boilerplate.
    Inline tags are stripped, entities are decoded and whitespace is collapsed. Missing end tags are
    inferred. Blocks nested more than 40 deep still split the text, but emit no ``OPEN`` or ``CLOSE``.
    """
    reader, position = _Reader(), 0
    for match in _MARKUP.finditer(html):
        if position < match.start():
            reader.add_text(html[position : match.start()])
        position = match.end()
        _, closing, tag, attributes = match.groups()
        if tag:
            yield from (
                reader.close(tag.lower())
                if closing
                else reader.open(tag.lower(), attributes)
            )
    reader.add_text(html[position:])
    yield from reader.close("")


def _build_label(tag: str, attribute_text: str) -> str:
    if not attribute_text:
        return BOILERPLATE_MARKER + tag if tag in _BOILERPLATE_TAGS else tag
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    names = [attributes.get(name, "") for name in ("class", "id", "role")]
    words = [word.lower() for word in _NAME_WORD.findall(" ".join(names))]
    if (
        attributes.get("role") in ("main", "article")
        or attributes.get("itemprop") == "articleBody"
    ):
        tag = "main" if attributes.get("role") == "main" else "article"
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or "hidden" in attributes
        or _INVISIBLE.search(attributes.get("style", ""))
        or (tag not in ("main", "h1") and not _BOILERPLATE_WORDS.isdisjoint(words))
    )
    return f"{BOILERPLATE_MARKER if is_boilerplate else ''}{tag}{'.' + words[0] if words else ''}"


class _Reader:
    """Parser state: the stack of open elements and a buffer for the current text block."""

    def __init__(self):
        self._stack = [_OpenElement("", False, False)]
        self._open_tags = Counter([""])
        self._parts: list[str] = []
        self._links = self._linked_length = 0

    def add_text(self, text: str) -> None:
        if not self._stack[-1].muted:
            self._parts.append(
                unescape(_OVERLONG_CHAR_REF.sub("\ufffd", text))
                if "&" in text
                else text
            )
            if self._open_tags["a"]:
                self._linked_length += len(self._parts[-1].strip())

    def open(self, tag: str, attributes: str) -> Iterator[tuple[str, str]]:
        if tag in ("html", "head", "body"):
            return
        if is_block := tag in _BLOCK_TAGS:
            yield from self.close("p") if self._open_tags["p"] else self._end_block()
            while self._stack[-1].tag in _IMPLICITLY_CLOSED_BY.get(tag, ()):
                yield from self.close(self._stack[-1].tag)
        if tag in _VOID_TAGS or (
            not is_block and tag != "a" and attributes.endswith("/")
        ):
            self.add_text(" " if tag == "br" else "")
            return
        label = _build_label(tag, attributes)
        reported = (
            is_block
            and not self._stack[-1].muted
            and self._open_tags[OPEN] < _MAX_DEPTH
        )
        self._stack.append(
            _OpenElement(
                tag,
                reported,
                self._stack[-1].muted
                or (not reported and label[0] == BOILERPLATE_MARKER),
            )
        )
        self._open_tags[tag] += 1
        self._open_tags[OPEN] += reported
        self._links += tag == "a"
        if reported:
            yield OPEN, label

    def close(self, tag: str) -> Iterator[tuple[str, str]]:
        is_block = not tag or tag in _BLOCK_TAGS
        if is_block:
            yield from self._end_block()
        while self._open_tags[tag]:
            if self._stack[-1].reported and not is_block:
                yield from self._end_block()
            element = self._stack.pop()
            self._open_tags[element.tag] -= 1
            self._open_tags[OPEN] -= element.reported
            if element.reported:
                yield CLOSE, ""
            if element.tag == tag:
                break

    def _end_block(self) -> Iterator[tuple[str, str]]:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            mostly_links = self._linked_length > 0.6 * len(text)
            is_menu = mostly_links and (
                self._links >= 3 or not any(map(self._open_tags.get, PARAGRAPH_TAGS))
            )
            yield LINKS if is_menu else TEXT, text
        self._parts, self._links, self._linked_length = [], 0, 0
