"""Parse HTML into text blocks and classify each block by its markup."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple


def _name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML elements grouped by their role in text extraction.
_BLOCK_TAGS = _name_set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p"
    " pre section summary table tbody td tfoot th thead tr ul"
)
_VOID_TAGS = _name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_NON_CONTENT_TAGS = _name_set(
    "aside audio button canvas dialog footer form menu nav object select svg template video"
)
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr", "td", "th"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}

# Keywords in a class, id or role that indicate menus, notices, ads and user comments.
_BOILERPLATE_KEYWORDS = _name_set(
    "ad ads adsense advert advertisement advertising adverts alert banner breadcrumb breadcrumbs"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog disqus"
    " footer masthead menu modal nav navbar navigation newsletter notice pagination popup promo"
    " related replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget"
)
# Keywords that indicate a layout class rather than boilerplate, as in "has-sidebar".
_LAYOUT_KEYWORDS = _name_set("category has layout no tag with without")

_MAX_LINK_DENSITY = 0.7

# Zone codes for a block: inside an article, elsewhere in the main element, boilerplate, or not
# identified by the markup.
ARTICLE = "a"
MAIN = "m"
FURNITURE = "f"
UNMARKED = "u"

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z)) | <[!?][^>]*+>?
    | <(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+" | =\s*+'[^']*+' | [^>])*+)>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


class Blocks(NamedTuple):
    """A page's text blocks in document order, with a one-letter zone code per block.

    ``shared`` counts the ancestor containers each block has in common with the previous block. A
    container is any block-level element other than a paragraph.
    """

    texts: list[str]
    zones: str
    shared: list[int]


class _Element(NamedTuple):
    name: str
    block_depth: int
    containers: int
    is_furniture: bool
    zone: str


class _PageParser:
    """Parser state for one page: the stack of open elements and the blocks extracted so far."""

    def __init__(self) -> None:
        self.blocks: list[str] = []
        self.zones: list[str] = []
        self.shared: list[int] = []
        self.is_marked = False
        self._stack = [_Element("", 0, 0, False, UNMARKED)]
        self._unclosed = 0
        self._open = Counter()
        self._runs: list[str] = []
        self._furniture: list[str] = []
        self._linked = 0

    def add_text(self, text: str) -> None:
        if text and self._stack[-1].is_furniture:
            self._furniture.append(_unescape_html(text))
        elif text:
            self._runs.append(_unescape_html(text))
            self._linked += len(self._runs[-1].strip()) if self._open["a"] else 0

    def end_block(self) -> None:
        if self._runs and (block := " ".join("".join(self._runs).split())):
            zone = self._stack[-1].zone
            is_link_dense = self._linked >= _MAX_LINK_DENSITY * len(block)
            self._add_block(
                block, FURNITURE if zone == UNMARKED and is_link_dense else zone
            )
        if self._furniture and (block := " ".join("".join(self._furniture).split())):
            self._add_block(block, FURNITURE)
        self._runs, self._furniture, self._linked = [], [], 0

    def _add_block(self, block: str, zone: str) -> None:
        self.blocks.append(block)
        self.zones.append(zone)
        self.shared.append(self._unclosed)
        self._unclosed = self._stack[-1].containers

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if (
            tag in _VOID_TAGS
            or tag not in _BLOCK_TAGS
            and raw_attrs.endswith(("'/", '"/', " /"))
        ):
            return
        if tag in _BLOCK_TAGS:
            tags_to_close = {"p", *_IMPLIED_END_TAGS.get(tag, ())}
            while (
                block := self._stack[self._stack[-1].block_depth]
            ).name in tags_to_close:
                self.end(block.name)
        parent = self._stack[-1]
        attrs = {
            key.lower(): value.strip("\"'")
            for key, value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        is_main = tag == "main" or tag in _BLOCK_TAGS and attrs.get("role") == "main"
        is_boilerplate = not is_main and (
            parent.is_furniture or _is_boilerplate(tag, attrs, parent.zone != UNMARKED)
        )
        zone = MAIN if is_main and parent.zone == UNMARKED else parent.zone
        if tag == "article" and not is_boilerplate:
            zone = ARTICLE
        self.is_marked |= zone != UNMARKED
        depth = len(self._stack) if tag in _BLOCK_TAGS else parent.block_depth
        num_containers = parent.containers + (tag in _BLOCK_TAGS and tag != "p")
        self._stack.append(_Element(tag, depth, num_containers, is_boilerplate, zone))
        self._open[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        remaining_open = self._open[tag] - 1
        while self._open[tag] > max(remaining_open, 0):
            self._open[self._stack.pop().name] -= 1
        self._unclosed = min(self._unclosed, self._stack[-1].containers)


def _unescape_html(text: str) -> str:
    """Decode HTML character references.

    Decimal references are truncated to eight significant digits, which is already out of range,
    because longer ones could raise an exception.
    """
    return (
        html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        if "&" in text
        else text
    )


def _is_boilerplate(tag: str, attrs: dict[str, str], in_content: bool) -> bool:
    if tag in _NON_CONTENT_TAGS or tag == "header" and not in_content:
        return True
    if not attrs or tag in ("html", "body"):
        return False
    if "hidden" in attrs or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")):
        return True
    for label in " ".join(
        attrs.get(key, "") for key in ("class", "id", "role")
    ).split():
        words = {word.lower() for word in _NAME_PART_PATTERN.findall(label)}
        has_boilerplate_keyword = (
            words & _BOILERPLATE_KEYWORDS or "header" in words and not in_content
        )
        if has_boilerplate_keyword and not words & _LAYOUT_KEYWORDS:
            return True
    return False


def read_blocks(source: str) -> Blocks:
    """Extract a page's text blocks, skipping scripts and styles.

    If the page has an ``article`` or ``main`` element, everything outside it is boilerplate. Any
    string can be parsed: unclosed elements end with their parent, and unmatched end tags are skipped.
    """
    parser, pos = _PageParser(), 0
    while match := _MARKUP_PATTERN.search(source, pos):
        parser.add_text(source[pos : match.start()])
        pos = match.end()
        is_end_tag, tag, raw_attrs = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end_tag:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS:
            pos = _END_TAG_PATTERNS[tag].search(source, pos).end()
        else:
            parser.start(tag, raw_attrs)
    parser.add_text(source[pos:])
    parser.end_block()
    zones = "".join(parser.zones)
    if parser.is_marked:
        zones = zones.replace(UNMARKED, FURNITURE)
    return Blocks(parser.blocks, zones, parser.shared)
