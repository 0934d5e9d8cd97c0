"""Fault-tolerant HTML parsing into text blocks and their enclosing elements."""

import html
import re
from collections import Counter
from dataclasses import dataclass

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split()
)
# Void elements (no end tag), plus the document wrappers html, head and body.
_VOID_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
# Raw text elements, whose content is neither parsed as markup nor extracted as text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}

# Tags and class, id or role keywords that identify boilerplate around the main content.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist dialog object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside footer header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright disclaimer footer gdpr masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sharing sidebar signup social
    sponsor sponsored subscribe toolbar widget""".split()
)

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier and taxonomy names, like has-sidebar, and auto-generated names, like x3ad7f.
_IGNORED_CLASS_TOKENS = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S*|(?<=\d)[a-zA-Z]+"
)
_LONG_NUMERIC_ENTITY = re.compile(r"&#(\d{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its class, id and role tokens and a summary of its content."""

    tag: str
    names: tuple[str, ...]
    parent: "Element | None"
    unseen: bool = False
    n_chars: int = 0
    holds_main: bool = False
    holds_headline: bool = False

    def looks_like_furniture(self) -> bool:
        """Return whether the tag or tokens suggest boilerplate, such as a menu, ad or comment."""
        return (
            self.tag in _BOILERPLATE_TAGS
            or self.tag == "form"
            or not _BOILERPLATE_KEYWORDS.isdisjoint(self.names)
        )

    def is_furniture(self, page_chars: int) -> bool:
        """Return whether this is hidden or boilerplate. A wrapper of the headline and most text is not boilerplate."""
        wraps_content = (
            self.holds_main or self.holds_headline and self.tag not in _BOILERPLATE_TAGS
        )
        return (
            self.unseen
            or self.looks_like_furniture()
            and not (wraps_content and 2 * self.n_chars > page_chars)
        )


@dataclass(slots=True)
class TextBlock:
    """The text between two block boundaries, with whitespace collapsed."""

    element: Element
    text: str
    link_chars: int


def parse_blocks(page: str) -> tuple[list[Element], list[TextBlock]]:
    """Parse a page into elements (root first, parents before children) and text blocks in document order."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        position = markup.end()
        tag = (markup["tag"] or "").lower()
        if not tag or tag in _VOID_TAGS:
            continue
        if markup["closing"]:
            parser.end(tag)
        elif markup["attributes"].endswith(("/", "/ ")) and tag in (
            "svg",
            "iframe",
            "title",
        ):
            continue
        elif tag in _RAW_TEXT_END_PATTERNS:
            position = _RAW_TEXT_END_PATTERNS[tag].search(page, position).end()
        else:
            parser.start(tag, markup["attributes"])
    parser.text(page[position:])
    return parser.finish()


class _BlockParser:
    """Tracks the stack of open elements and accumulates the current text block."""

    def __init__(self):
        self._elements = [Element("body", (), None)]
        self._open = self._elements[:]
        self._open_tags = Counter()
        self._blocks = []
        self._parts = []
        self._link_chars = 0
        self._in_link = False

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while self._open[-1].tag in (
                "p",
                *HEADING_TAGS,
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._pop()
            self._push(self._element(tag, attributes))
        else:
            # Inline elements are excluded from tag paths, so push one only if it suppresses its text.
            self._in_link |= tag == "a" and "href" in attributes.lower()
            element = self._element(tag, attributes)
            element.unseen |= element.looks_like_furniture() and not (
                self._open_tags["pre"] or tag == "a"
            )
            if element.unseen:
                self._push(element)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a" and tag not in _BLOCK_TAGS
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            tag = self._open[-1].tag
        if tag in ("p", "br") and not self._open_tags[tag]:
            self._parts.append(" ")
        if self._open_tags[tag]:
            while self._pop().tag != tag:
                pass

    def text(self, raw: str) -> None:
        if self._open[-1].unseen:
            return
        if "&" in raw:
            # Python rejects integers with thousands of digits. Truncate to nine, which is still an invalid code point.
            raw = html.unescape(
                _LONG_NUMERIC_ENTITY.sub(
                    lambda match: f"&#0{match[1].lstrip('0')[:9]}", raw
                )
            )
        self._parts.append(raw)
        self._link_chars += len(raw) if self._in_link else 0

    def finish(self) -> tuple[list[Element], list[TextBlock]]:
        self._end_block()
        for element in reversed(self._elements[1:]):
            element.parent.n_chars += element.n_chars
            element.parent.holds_main |= (
                element.holds_main
                or element.tag == "article"
                and element.holds_headline
            )
            element.parent.holds_headline |= element.holds_headline
        return self._elements, self._blocks

    def _element(self, tag: str, attributes: str) -> Element:
        values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        # Ignore a heading's id: it is an anchor derived from the text and does not indicate a role.
        keys = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
        labels = " ".join(values[key] for key in keys if key in values)
        tokens = (
            tuple(
                word.lower()
                for word in _WORD.findall(_IGNORED_CLASS_TOKENS.sub("", labels))
            )
            if labels
            else ()
        )
        parent = self._open[-1]
        hidden = (
            "hidden" in values
            or "style" in values
            and bool(_HIDDEN_STYLE.search(values["style"]))
        )
        skip_text = parent.unseen or hidden or tag in _NON_TEXT_TAGS
        return Element(
            tag,
            tokens,
            parent,
            skip_text,
            holds_main=tag == "main",
            holds_headline=tag == "h1",
        )

    def _push(self, element: Element) -> None:
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> Element:
        if self._open[-1].tag in _BLOCK_TAGS:
            self._end_block()
        self._open_tags[self._open[-1].tag] -= 1
        return self._open.pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = next(
                element for element in reversed(self._open) if not element.unseen
            )
            element.n_chars += len(text)
            self._blocks.append(
                TextBlock(element, text, min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0
