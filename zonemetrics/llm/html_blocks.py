"""Split HTML pages into text blocks, tolerating malformed markup as a browser does."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# Matches comments, raw text elements, tags and declarations. An unclosed construct extends to the end of the
# page, so malformed markup cannot cause backtracking.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(?P<raw>script|style|title|textarea)(?=[\s>])(?![^>]*/>).*?(?:</(?P=raw)\s*>|\Z)
    | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^=>]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
    | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"?|'[^']*+'?|\S*+))?""")
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{20,};?")

# HTML tags, grouped by their effect on text flow.
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PROSE_TAGS = _HEADING_TAGS | {
    "p",
    "pre",
    "blockquote",
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "figure",
    "figcaption",
}
_BOILERPLATE_TAGS = {"nav", "menu", "header", "footer", "aside", "form", "dialog"}
_BLOCK_TAGS = (
    _PROSE_TAGS
    | _BOILERPLATE_TAGS
    | {
        *"html body main article section div center address details summary fieldset legend hgroup hr".split(),
        *"table caption thead tbody tfoot tr td th".split(),
    }
)
_HIDDEN_TAGS = set("noscript template svg iframe object canvas select button".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = {"a", "li", "dt", "dd", "td", "th", "tr"}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = {
    *"nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar search".split(),
    *"header masthead topbar banner footer contentinfo copyright legal".split(),
    *"sidebar side aside complementary widget related recommended share sharing social".split(),
    *"cookie cookies consent gdpr notice alert dialog modal popup disclaimer".split(),
    *"ad ads advert adverts advertisement advertising promo sponsor sponsored".split(),
    *"newsletter subscribe signup login comment comments reply replies discussion".split(),
}
_HEADER_NAMES = {"header"}
# Classes such as "has-sidebar" or "tag-social" describe the article and do not mark boilerplate.
_DESCRIPTIVE = re.compile(r"(^|[-_])(has|with|no|without)[-_]|^(tag|category)-")
_NAME = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Block(NamedTuple):
    """Text between two block-level tags. Blocks with the same ``home`` are DOM siblings of the same kind."""

    text: str
    link_chars: int
    home: str
    is_heading: bool
    in_article: bool
    in_furniture: bool


class _Element(NamedTuple):
    """An open element and the state its text inherits. ``furniture`` holds its boilerplate markers."""

    tag: str = ""
    container: int = 0
    home: str = ""
    unseen: bool = False
    in_link: bool = False
    is_heading: bool = False
    in_article: bool = False
    furniture: frozenset[str] = frozenset()


def split_blocks(html: str) -> list[Block]:
    """Return a page's blocks in order, with character references decoded and whitespace collapsed."""
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    splitter = _BlockSplitter()
    position = 0
    for markup in _MARKUP.finditer(html):
        splitter.add_text(html[position : markup.start()])
        position = markup.end()
        if markup["closing"]:
            splitter.leave(markup["tag"].lower())
        elif markup["tag"]:
            splitter.enter(markup["tag"].lower(), markup["attributes"])
    splitter.add_text(html[position:])
    splitter.end_block()
    return splitter.blocks


class _BlockSplitter:
    """Tracks open elements and collects text into blocks. One ``<br>`` is a space; two in a row end a block."""

    def __init__(self):
        self.blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags = Counter()
        self._elements = 0
        self._texts = []
        self._link_chars = 0
        self._after_break = False
        self._owner = None

    def enter(self, tag: str, attributes: str) -> None:
        if tag == "br" and not self._after_break:
            self._texts.append(" ")
            self._after_break = True
        elif (tag == "br" or tag in _BLOCK_TAGS) and not self._open[-1].unseen:
            self.end_block()
        if tag in _BLOCK_TAGS and self._open[-1].tag not in _HIDDEN_TAGS:
            self._close("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self._close(tag)
        if tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and attributes.endswith("/")
        ):
            parsed_attributes = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attributes)
            }
            self._elements += 1
            self._open.append(
                _make_child_element(
                    self._open[-1], tag, parsed_attributes, self._elements
                )
            )
            self._open_tags[tag] += 1

    def leave(self, tag: str) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self.end_block()
        self._close(tag)

    def add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if raw_text and not element.unseen:
            self._texts.append(
                unescape(_OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", raw_text))
            )
            if visible_text := self._texts[-1].strip():
                self._owner, self._after_break = self._owner or element, False
                self._link_chars += len(visible_text) if element.in_link else 0

    def _close(self, tag: str) -> None:
        depth = self._open_tags[tag]
        while depth and self._open_tags[tag] == depth:
            self._open_tags[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        if element := self._owner:
            is_title = (
                element.in_article
                and element.is_heading
                and element.furniture <= _HEADER_NAMES
            )
            is_boilerplate = bool(element.furniture) and not is_title
            text = " ".join("".join(self._texts).split())
            self.blocks.append(
                Block(
                    text,
                    self._link_chars,
                    element.home,
                    element.is_heading,
                    element.in_article,
                    is_boilerplate,
                )
            )
        self._texts, self._link_chars, self._after_break, self._owner = (
            [],
            0,
            False,
            None,
        )


def _make_child_element(
    parent: _Element, tag: str, attributes: dict[str, str], element_id: int
) -> _Element:
    markers = _find_boilerplate_markers(tag, attributes)
    hidden_by_attribute = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    is_hidden = parent.unseen or hidden_by_attribute or tag in _HIDDEN_TAGS
    if tag not in _BLOCK_TAGS:
        in_link = parent.in_link or (tag == "a" and "href" in attributes)
        return parent._replace(
            tag=tag,
            unseen=is_hidden,
            in_link=in_link,
            furniture=parent.furniture | markers,
        )

    is_main = tag == "main" or attributes.get("role") == "main"
    is_article = (
        is_main or tag == "article" or attributes.get("itemprop") == "articleBody"
    )
    # Some pages are wrapped entirely in a form, and a layout wrapper's markers do not apply to the main content.
    inherited_markers = (
        frozenset()
        if is_main
        else parent.furniture - {"form"} if is_article else parent.furniture
    )
    return _Element(
        tag=tag,
        container=parent.container if tag in _PROSE_TAGS else element_id,
        home=f"{parent.container}/{'prose' if tag in _PROSE_TAGS else tag}",
        unseen=is_hidden,
        in_link=parent.in_link,
        is_heading=tag in _HEADING_TAGS,
        in_article=parent.in_article or is_article,
        furniture=inherited_markers | markers,
    )


def _find_boilerplate_markers(tag: str, attributes: dict[str, str]) -> set[str]:
    markers = {tag} & _BOILERPLATE_TAGS
    if attributes and tag not in ("html", "body", "main") and tag not in _HEADING_TAGS:
        labels = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        ).split()
        names = {
            name.lower()
            for label in labels
            if not _DESCRIPTIVE.search(label)
            for name in _NAME.findall(label)
        }
        markers |= names & _BOILERPLATE_NAMES
    return markers
