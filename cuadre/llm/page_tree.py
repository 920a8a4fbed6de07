"""Parse possibly malformed HTML into a tree of block-level elements."""

import html
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?![^\s/>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*"[^"]*"|=\s*'[^']*'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)

# HTML tags grouped by their role in text extraction.
_LINE_BREAK_TAGS = frozenset("br hr".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre
    section summary table td th tr ul""".split()
)
# Maps a start tag to the open tags it implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Tags, and keywords in a role, class or id, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies search share sidebar
    social sponsor sponsored subscribe widget""".split()
)
# Bounds recursion: text in deeper elements is attached to their ancestor at this depth.
_MAX_DEPTH = 100


class Block(NamedTuple):
    """A text segment between block boundaries. ``order`` is its position in document order."""

    order: int
    text: str
    link_chars: int


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``label`` is the tag plus its first class or id, without digits."""

    tag: str
    label: str
    is_furniture: bool = False
    blocks: list[Block] = field(default_factory=list)
    children: list["Element"] = field(default_factory=list)

    def walk(self) -> Iterator["Element"]:
        stack = [self]
        while stack:
            yield (element := stack.pop())
            stack.extend(reversed(element.children))


def parse_page(markup: str) -> Element:
    """Parse HTML into an element tree, decoding entities and collapsing whitespace per block."""
    parts = _MARKUP_PATTERN.split(markup.removeprefix("\ufeff"))
    builder = _TreeBuilder()
    builder.text(parts[0])
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.end_block()
    return builder.path[0]


class _TreeBuilder:
    def __init__(self):
        self.path = [Element("body", "body")]
        self._pieces = []
        self._link_chars = 0
        self._in_link = False
        self._order = 0
        # Stack of open inline boilerplate tags (e.g. button), including nested tags of that name.
        self._muted_by = []

    def text(self, raw: str) -> None:
        if not self._muted_by:
            self._pieces.append(text := _decode_entities(raw) if "&" in raw else raw)
            self._link_chars += self._in_link and len(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.path[-1].tag == "p" or self.path[
                -1
            ].tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.path.pop()
            if len(self.path) < _MAX_DEPTH:
                self.path[-1].children.append(
                    element := Element(tag, *_classify_element(tag, attributes))
                )
                self.path.append(element)
        elif tag in _LINE_BREAK_TAGS:
            self.end_block()
        elif tag not in _VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._in_link |= tag == "a"
            is_boilerplate = (
                tag in self._muted_by[-1:] or _classify_element(tag, attributes)[1]
            )
            if is_boilerplate and not attributes.endswith("/"):
                self._muted_by.append(tag)

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._in_link = False
            for depth in range(len(self.path) - 1, 0, -1):
                if self.path[depth].tag == tag:
                    del self.path[depth:]
                    break
        else:
            self._in_link &= tag != "a"
            if tag in self._muted_by[-1:]:
                self._muted_by.pop()

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self._order += 1
                block = Block(self._order, text, min(self._link_chars, len(text)))
                self.path[-1].blocks.append(block)
            self._pieces, self._link_chars = [], 0
        self._muted_by.clear()


def _decode_entities(text: str) -> str:
    # Truncate numeric entities to avoid Python's int digit limit; 8 digits already exceed Unicode.
    return html.unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool]:
    """Return the element's label and whether it is boilerplate or hidden."""
    values = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = f"{values.get('class', '')} {values.get('id', '')} {values.get('role', '')}".split()
    # Skip classes like "has-sidebar" or "tag-social", which describe content rather than role.
    role_names = (
        name for name in names if not re.match("(has|no|with|tag|category)[-_]", name)
    )
    words = {
        word.lower()
        for name in role_names
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
    }
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    label = f"{tag}.{re.sub('[0-9]+', '', names[0])}" if names else tag
    return label, is_hidden or tag in _BOILERPLATE_TAGS or not words.isdisjoint(
        _BOILERPLATE_KEYWORDS
    )
