"""Parse an HTML page into visible text lines and their enclosing block elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup li main menu nav ol p pre section summary table "
    "td th tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that are implicitly closed by a start tag from the same group.
_SIBLING_TAG_GROUPS = {
    "li": "li",
    "tr": "tr",
    "td": "cell",
    "th": "cell",
    "dt": "term",
    "dd": "term",
}
_CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
# Tags and class, id or role keywords that mark the boilerplate around an article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog foot footer gdpr menu modal nav navbar navigation newsletter notice pager pagination "
    "popup promo recommended related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
_HEADER_WORDS = frozenset(("header", "masthead"))
# Position and layout words that don't change a marker's meaning: "site-footer", "share-buttons".
_NEUTRAL_WORDS = frozenset(
    "area articles bar block bottom box button buttons container form global icons inner item "
    "left link links list main outer page panel posts primary right secondary section signup site "
    "slot stories top unit wrap wrapper".split()
)

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe|template)(?=[\s/>])[^>]*>?(.*?)(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S+))?""")
_INVISIBLE_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Block:
    """An element spanning the lines from ``first`` to ``end`` (exclusive).

    ``is_furniture`` is set when its tag or a whole class, id or role name marks it as boilerplate.
    ``is_suspect`` is set when any word in such a name is a boilerplate or header marker.
    """

    tag: str
    classes: str
    parent: "Block | None"
    is_furniture: bool
    is_header: bool
    first: int
    end: int = 0
    is_suspect: bool = False


class Line(NamedTuple):
    """A block's text up to the next line break, with its count of non-link characters."""

    text: str
    unlinked: int
    block: Block


def _matches_marker_words(name_words: list[set[str]], markers: frozenset[str]) -> bool:
    return any(
        words & markers and words <= markers | _NEUTRAL_WORDS for words in name_words
    )


@lru_cache(maxsize=4096)
def _classify_element(
    attributes: str, is_heading: bool
) -> tuple[str, bool, bool, bool, bool]:
    """Return an element's classes and its hidden, suspect, boilerplate and header flags.

    A heading's id is ignored because it just repeats the heading text.
    """
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    marker_attributes = ("class", "role") if is_heading else ("class", "id", "role")
    name_words = [
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for attribute in marker_attributes
        for name in attrs.get(attribute, "").split()
    ]
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_INVISIBLE_STYLE.search(attrs.get("style", "").lower()))
    )
    is_suspect = any(
        words & (_BOILERPLATE_WORDS | _HEADER_WORDS) for words in name_words
    )
    marker_flags = _matches_marker_words(
        name_words, _BOILERPLATE_WORDS
    ), _matches_marker_words(name_words, _HEADER_WORDS)
    return attrs.get("class", ""), is_hidden, is_suspect, *marker_flags


@dataclass
class ParsedPage:
    """A page's visible content. The first block spans the page; ``lines`` excludes the title."""

    title: str = ""
    lines: list[Line] = field(default_factory=list)
    blocks: list[Block] = field(
        default_factory=lambda: [Block("", "", None, False, False, 0)]
    )


class _PageParser:
    """Tracks start and end tags, implicitly closing unclosed elements as browsers do."""

    def __init__(self):
        self.page = ParsedPage()
        self._block = self.page.blocks[0]
        self._open: list[tuple[str, Block | None, bool]] = []
        self._depths: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = self._hidden = 0

    def text(self, fragment: str) -> None:
        if not self._hidden and (self._pieces or not fragment.isspace()):
            fragment = html.unescape(fragment)
            self._pieces.append(fragment)
            if self._depths["a"]:
                self._linked += len(fragment)

    def end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.lines.append(
                    Line(text, max(len(text) - self._linked, 0), self._block)
                )
            self._pieces, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or attributes.endswith("/") and tag in _CONTROL_TAGS:
            if tag in ("br", "hr"):
                self.end_line()
            return
        effective_attrs = "" if tag in ("html", "body") else attributes
        classes, is_hidden, is_suspect, is_boilerplate, is_header = _classify_element(
            effective_attrs, tag in HEADING_TAGS
        )
        block = None
        if tag in _BLOCK_TAGS:
            open_tag = self._block.tag
            if (
                open_tag == "p"
                or open_tag in _SIBLING_TAG_GROUPS
                and _SIBLING_TAG_GROUPS[open_tag] == _SIBLING_TAG_GROUPS.get(tag)
            ):
                self.end(open_tag)
        if (
            tag in _BLOCK_TAGS
            or is_boilerplate
            and not self._pieces
            and not self._depths["pre"]
        ):
            self.end_line()
            block = Block(
                tag,
                classes,
                self._block,
                is_boilerplate,
                is_header,
                len(self.page.lines),
            )
            block.is_suspect = is_suspect
            block.is_furniture |= tag in _BOILERPLATE_TAGS
            block.is_header |= tag == "header"
            self.page.blocks.append(block)
            self._block = block
        is_hidden |= tag in _CONTROL_TAGS
        self._open.append((tag, block, is_hidden))
        self._depths[tag] += 1
        self._hidden += is_hidden

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
        depth = self._depths[tag]
        while depth and self._depths[tag] == depth:
            self._close()

    def _close(self) -> None:
        tag, block, is_hidden = self._open.pop()
        self._depths[tag] -= 1
        self._hidden -= is_hidden
        if block:
            self.end_line()
            block.end, self._block = len(self.page.lines), block.parent

    def finish(self) -> ParsedPage:
        while self._open:
            self._close()
        self.end_line()
        self._block.end = len(self.page.lines)
        return self.page


def read_page(markup: str) -> ParsedPage:
    """Parse HTML, decoding entities and collapsing whitespace. Malformed markup never raises."""
    parser = _PageParser()
    parts = _MARKUP.split(markup)
    if parts[0]:
        parser.text(parts[0])
    for raw_tag, raw_text, closing, tag, attributes, text in zip(
        *[iter(parts[1:])] * 6, strict=True
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        elif raw_tag and raw_tag.lower() == "title":
            parser.page.title = parser.page.title or raw_text
        if text:
            parser.text(text)
    return parser.finish()
