"""Parse possibly malformed HTML into text blocks annotated with the roles of their enclosing elements.

An element's role is a hash of its DOM path, including the tag and names at each level. Elements at the same position in
a site's layout have the same role on every page.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple, Self

from xxhash import xxh3_64_intdigest

HEADINGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
CONTAINERS = frozenset(
    {
        "article",
        "center",
        "div",
        "form",
        "main",
        "section",
        "table",
        "tbody",
        "td",
        "tr",
    }
)

_BOILERPLATE_TAGS = frozenset({"aside", "dialog", "footer", "menu", "nav"})
_BLOCK_TAGS = (
    HEADINGS
    | CONTAINERS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure header hgroup li ol p pre summary tfoot th "
        "thead ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base col embed img input link meta source track wbr".split()
)
# Maps each start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"p", "li"},
    "dd": {"p", "dd", "dt"},
    "dt": {"p", "dd", "dt"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
    "p": {"p", *HEADINGS},
}
# Keywords in classes, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alertdialog banner breadcrumb breadcrumbs comment commentlist "
    "comments complementary consent contentinfo cookie cookies dialog footer gdpr masthead menu menubar modal nav "
    "navbar navigation newsletter notice notices pagination popup promo related replies share sharing sidebar social "
    "sponsor sponsored subscribe toolbar".split()
)
# Keywords that indicate an article when there is no <article> element.
_ARTICLE_WORDS = frozenset({"article", "entry", "post", "story"})
_STATE_WORDS = frozenset({"category", "has", "no", "tag", "with", "without"})

# Elements that contain code, form control text, or fallback content that browsers do not render.
_SKIPPED_CONTENT_TAGS = "audio|button|canvas|iframe|noscript|script|select|style|svg|template|textarea|title|video"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (?P<opaque>{_SKIPPED_CONTENT_TAGS})(?=[\s>]){_ATTRIBUTES}(?<!/)>
        .*?(?:</(?P=opaque)\s*>|\Z)
      | (?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)
      | [!?][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Python refuses to parse integers with thousands of digits. Eight significant digits already exceed any code point.
_LONG_CHAR_REFERENCE = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def hash_token(label: str, role: int) -> int:
    """Return the 63-bit hash of a tag or text, seeded with the role of its parent element."""
    return xxh3_64_intdigest(label.encode(errors="replace"), role) >> 1


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``is_furniture`` is true if its markup identifies it as boilerplate."""

    tag: str
    role: int
    parent: Self | None
    position: int
    is_furniture: bool = False
    is_only_suspect: bool = False
    is_named_article: bool = False
    chars: int = 0
    holds_title: bool = False
    holds_main: bool = False
    unnamed_children: int = 0


@dataclass(slots=True)
class Block:
    """The text between two block-level tags."""

    element: Element
    position: int
    text: str
    link_chars: int

    @property
    def token(self) -> int:
        return hash_token(self.text, self.element.role)

    @property
    def prose_chars(self) -> int:
        return max(len(self.text) - self.link_chars, 0)


@dataclass
class Page:
    """A page's elements (root first) and text blocks in document order, excluding those marked up as boilerplate."""

    elements: list[Element]
    blocks: list[Block] = field(default_factory=list)


def parse_page(markup: str | None) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace within each block."""
    builder = _PageBuilder()
    markup = (markup or "").removeprefix("\N{BYTE ORDER MARK}")
    offset = 0
    for match in _MARKUP.finditer(markup):
        start, end = match.span()
        if start > offset:
            builder.add_text(markup[offset:start])
        _, closing_slash, tag, attributes = match.groups()
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        offset = end
    builder.add_text(markup[offset:])
    builder.end_block()
    return _remove_boilerplate(builder.page)


class _AttributeHints(NamedTuple):
    """Hints derived from an element's attributes. ``names`` holds its classes, id and ARIA role with digits removed."""

    names: str = ""
    is_suspect: bool = False
    is_hidden: bool = False
    is_article: bool = False
    is_main: bool = False


_EMPTY_HINTS = _AttributeHints()


def _parse_attribute_hints(attributes: str) -> _AttributeHints:
    if not attributes:
        return _EMPTY_HINTS
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = [
        name for key in ("class", "id", "role") for name in values.get(key, "").split()
    ]
    tokenized_names = [
        [word.lower() for word in _NAME_WORD.findall(name)] for name in raw_names
    ]
    # Match both the individual words of a name (e.g. cookieBanner) and their concatenation (e.g. side-bar).
    keywords = {
        word
        for words in tokenized_names
        if _STATE_WORDS.isdisjoint(words[:1])
        for word in (*words, "".join(words))
    }
    return _AttributeHints(
        names=".".join("-".join(words) for words in tokenized_names),
        is_suspect=not keywords.isdisjoint(_BOILERPLATE_WORDS),
        is_hidden="hidden" in values
        or bool(_INVISIBLE_STYLE.search(values.get("style", ""))),
        is_article=not keywords.isdisjoint(_ARTICLE_WORDS),
        is_main=values.get("role", "").lower() == "main",
    )


class _PageBuilder:
    """Builds a page from a stream of tags and text, implicitly closing elements as browsers do."""

    def __init__(self):
        self.current = Element("", 0, None, 0)
        self.page = Page([self.current])
        self.open_tags = Counter()
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        # Tag and nesting depth of the inline element whose text is being skipped.
        self.muted_tag, self.muted_depth = "", 0

    def add_text(self, raw_text: str) -> None:
        if not self.muted_depth:
            self.pieces.append(
                html.unescape(
                    _LONG_CHAR_REFERENCE.sub(r"&#\1", raw_text)
                    if "&#" in raw_text
                    else raw_text
                )
            )
            self.link_chars += len(self.pieces[-1].strip()) if self.in_link else 0

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.page.blocks.append(
                Block(self.current, self._position(), text, self.link_chars)
            )
            self.current.chars += len(text)
        self.pieces, self.link_chars, self.muted_depth = [], 0, 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            while self.current.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._leave()
            self._enter(tag, _parse_attribute_hints(attributes))
        elif tag == "br":
            self.pieces.append(" ")
        elif tag in ("hr", "html", "head", "body"):
            self.end_block()
        elif self.muted_depth:
            self.muted_depth += tag == self.muted_tag
        elif tag not in _VOID_TAGS and not attributes.endswith(('"/', "'/", " /")):
            self.in_link |= tag == "a"
            hints = _parse_attribute_hints(attributes)
            if (hints.is_suspect or hints.is_hidden) and not self.open_tags["pre"]:
                self.muted_tag, self.muted_depth = tag, 1

    def close(self, tag: str) -> None:
        if tag not in _BLOCK_TAGS:
            self.in_link &= tag != "a"
            self.muted_depth -= self.muted_depth > 0 and tag == self.muted_tag
        elif self.open_tags[tag] or tag == "p":
            self.end_block()
            self.in_link = False
            target_depth = max(self.open_tags[tag] - 1, 0)
            while self.open_tags[tag] > target_depth:
                self._leave()

    def _is_in_article(self) -> bool:
        return (
            self.current.is_named_article
            or self.open_tags["article"] > 0
            or self.open_tags["main"] > 0
        )

    def _position(self) -> int:
        return len(self.page.elements) + len(self.page.blocks)

    def _enter(self, tag: str, hints: _AttributeHints) -> None:
        parent, names = self.current, hints.names
        if not names and tag in ("div", "td"):
            parent.unnamed_children += 1
            names = str(parent.unnamed_children)
        is_page_header = tag == "header" and not (
            hints.is_article or self._is_in_article()
        )
        is_definite_boilerplate = (
            tag in _BOILERPLATE_TAGS or hints.is_hidden or is_page_header
        )
        # Headings are exempt because their ids mirror their text, which may contain boilerplate keywords.
        is_suspected_boilerplate = tag == "form" or (
            hints.is_suspect and tag not in HEADINGS
        )
        role = hash_token(f"<{tag} {names}", parent.role)
        self.current = Element(
            tag,
            role,
            parent,
            self._position(),
            is_definite_boilerplate or is_suspected_boilerplate,
            not is_definite_boilerplate,
        )
        self.current.holds_title, self.current.holds_main = (
            tag == "h1",
            tag == "main" or hints.is_main,
        )
        self.current.is_named_article = hints.is_article or hints.is_main
        self.page.elements.append(self.current)
        self.open_tags[tag] += 1

    def _leave(self) -> None:
        self.open_tags[self.current.tag] -= 1
        self.current = self.current.parent


def _remove_boilerplate(page: Page) -> Page:
    """Remove boilerplate, but keep suspected elements that wrap the main element, or the title and most of the text."""
    root, *descendants = page.elements
    for element in reversed(descendants):
        element.parent.chars += element.chars
        element.parent.holds_title |= element.holds_title
        element.parent.holds_main |= element.holds_main
    for element in descendants:
        if element.is_furniture and element.is_only_suspect:
            element.is_furniture = not (
                element.holds_main
                or (element.holds_title and 2 * element.chars > root.chars)
            )
        element.is_furniture |= element.parent.is_furniture
    elements = [element for element in page.elements if not element.is_furniture]
    return Page(
        elements, [block for block in page.blocks if not block.element.is_furniture]
    )
