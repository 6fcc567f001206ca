"""Build site templates from nested token equivalence classes and extract article text from their slots."""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

from rosterflow.llm.html_blocks import CONTAINERS, HEADINGS, Block, Element, Page

# Weight of repeated records, such as comments and teasers, when scoring candidate article regions.
_RECORD_WEIGHT = 0.25
_RECORD_TAGS = frozenset({"article", "div", "li"})
# A region is treated as the article if its direct child paragraphs contain at least this fraction of its text.
_OWN_PROSE_SHARE = 0.15
# A slot with less than this fraction of non-link text is treated as a menu.
_MENU_PROSE_SHARE = 0.25


class Token(NamedTuple):
    """An element's role or a block's text, with statistics for one page or averaged over a site's pages."""

    position: float
    identity: int
    parent: int
    is_text: bool
    occurrences: float
    prose_chars: float


def tokenize_page(page: Page) -> list[Token]:
    """Return the distinct tokens of a page. An element's ``prose_chars`` counts only its direct child blocks."""
    first_seen = {}
    occurrences = Counter()
    char_counts = Counter()
    for element in page.elements:
        first_seen.setdefault(
            element.role,
            (element.position, element.parent.role if element.parent else -1, False),
        )
        occurrences[element.role] += 1
    for block in page.blocks:
        token_id, role, prose_chars = block.token, block.element.role, block.prose_chars
        first_seen.setdefault(token_id, (block.position, role, True))
        occurrences[token_id] += 1
        char_counts[token_id] += prose_chars
        char_counts[role] += prose_chars
    return [
        Token(
            position,
            token_id,
            parent,
            is_text,
            occurrences[token_id],
            char_counts[token_id],
        )
        for token_id, (position, parent, is_text) in first_seen.items()
    ]


class Template:
    """The layout and static text shared by a site's pages. A template without equivalence classes matches nothing.

    Each class is a ``(page_count, tokens)`` pair and is nested in the element that contains its first token. Its text
    tokens are static layout text if an element of the same class encloses them, since they then always co-occur with
    that element. Other frequent text, such as a quotation used in many articles, is treated as content.
    """

    def __init__(self, classes: Iterable[tuple[int, Sequence[Token]]] = ()):
        classes = [(page_count, sorted(tokens)) for page_count, tokens in classes]
        elements = {
            token.identity: (page_count, token)
            for page_count, tokens in classes
            for token in tokens
            if not token.is_text
        }
        self._parents = {role: token.parent for role, (_, token) in elements.items()}
        self.occurrences = {
            role: token.occurrences for role, (_, token) in elements.items()
        }
        self.slot_chars = {
            role: token.prose_chars for role, (_, token) in elements.items()
        }
        self._classes_with_text = []
        for page_count, tokens in classes:
            token_ids = [token.identity for token in tokens]
            class_roles = elements.keys() & token_ids
            static_tokens = [
                token
                for token in tokens
                if token.is_text and not class_roles.isdisjoint(self._path(token))
            ]
            for token in static_tokens:
                self.slot_chars[token.parent] -= (
                    token.prose_chars * page_count / elements[token.parent][0]
                )
            if static_tokens:
                self._classes_with_text.append(
                    (token_ids, {token.identity for token in static_tokens})
                )

    def _path(self, token: Token) -> Iterator[int]:
        role = token.parent
        while role in self._parents:
            yield role
            role = self._parents[role]

    def slots(self, page: Page) -> list[Block]:
        """Return the blocks that are not static text. A class matches only if all its tokens appear in template order."""
        if not self._classes_with_text:
            return page.blocks
        positions, static_ids = {
            token.identity: token.position for token in tokenize_page(page)
        }, set()
        for token_ids, text_ids in self._classes_with_text:
            class_positions = [positions.get(token_id) for token_id in token_ids]
            if None not in class_positions and class_positions == sorted(
                class_positions
            ):
                static_ids |= text_ids
        return [block for block in page.blocks if block.token not in static_ids]


def extract_article_text(page: Page, template: Template) -> str:
    """Return the title and the slot text of the main content region, joined by blank lines."""
    slots = template.slots(page)
    if len(slots) < len(page.blocks):
        # An article repeated on every page of a site looks like static text, so ignore the template in that case.
        article_roles = _expand_nested_roles(
            page,
            {element.role for element in page.elements if element.tag == "article"}
            or {0},
        )
        if not any(block.element.role in article_roles for block in slots):
            slots, template = page.blocks, Template()
    slots = _remove_menus(slots)
    content_roles = _expand_nested_roles(
        page, {_find_main_region(page, slots, template)}
    )
    content_blocks = [block for block in slots if block.element.role in content_roles]
    if content_blocks and not any(
        block.element.tag == "h1" for block in content_blocks
    ):
        titles = [
            block
            for block in slots
            if block.element.tag == "h1" and block.position < content_blocks[0].position
        ]
        content_blocks[:0] = titles[-1:]
    return "\n\n".join(block.text for block in content_blocks)


def _expand_nested_roles(page: Page, roles: set[int]) -> set[int]:
    for element in page.elements[1:]:
        if element.parent.role in roles:
            roles.add(element.role)
    return roles


def _remove_menus(slots: list[Block]) -> list[Block]:
    prose_scores = Counter()
    for block in slots:
        if block.element.tag != "p" and block.element.tag not in HEADINGS:
            prose_scores[
                block.element.role
            ] += block.prose_chars - _MENU_PROSE_SHARE * len(block.text)
    return [block for block in slots if prose_scores[block.element.role] >= 0]


def _find_main_region(page: Page, slots: list[Block], template: Template) -> int:
    """Return the main region's role by descending from the root into the container with most of the non-static text.

    Slots are weighted by their average text length across the site, so a short article still outranks long comments.
    """
    elements: dict[int, Element] = {element.role: element for element in page.elements}
    role_counts = Counter(element.role for element in page.elements)
    direct_chars = Counter()
    for block in slots:
        direct_chars[block.element.role] += block.prose_chars
    weights = Counter(
        {
            role: template.slot_chars.get(role, chars)
            for role, chars in direct_chars.items()
        }
    )
    repeated_roles = {
        role
        for role, count in role_counts.items()
        if template.occurrences.get(role, count) > 1.5
    }
    children = defaultdict(list)
    for role, element in reversed(list(elements.items())[1:]):
        is_record = (
            role in repeated_roles and element.tag in _RECORD_TAGS and role in children
        )
        weights[element.parent.role] += weights[role] * (
            _RECORD_WEIGHT if is_record else 1
        )
        children[element.parent.role].append(role)

    roles_with_title = {
        element.role for element in page.elements if element.holds_title
    }
    candidate_roles = [
        role
        for role in elements
        if elements[role].tag == "article"
        and role in roles_with_title
        and weights[role]
    ]
    candidate_roles = candidate_roles or [
        role for role in elements if elements[role].tag == "main" and weights[role]
    ]
    region = max(candidate_roles, key=weights.get, default=0)
    while elements[region].tag != "article" and region in children:
        best_child = max(
            children[region],
            key=lambda role: weights[role] * (role not in repeated_roles),
        )
        paragraph_weight = sum(
            weights[role] for role in children[region] if elements[role].tag == "p"
        )
        is_region = elements[best_child].tag in CONTAINERS and (
            best_child in children or best_child in template.slot_chars
        )
        if (
            not is_region
            or best_child in repeated_roles
            or 2 * weights[best_child] <= weights[region]
        ):
            break
        if (
            paragraph_weight >= _OWN_PROSE_SHARE * weights[region]
            and elements[best_child].tag != "article"
        ):
            break
        region = best_child
    return region
