"""Split an HTML page into flat text blocks and extract features for each block and its neighbours."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

# Tags grouped by their effect on text extraction: skipped content, no content, or inline content.
_SKIPPED_TAGS = "script style title textarea noscript template svg iframe select button"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("li dd dt td th tr".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = _HEADINGS | {"p", "pre"}

# Tags, and keywords in a class, id or role, that indicate boilerplate or article content.
_BOILERPLATE_TAGS = frozenset("nav aside footer header menu dialog".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright disclaimer discussion foot footer "
    "form header legal login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply responses share side sidebar signup social "
    "sponsor sponsored subscribe tags toolbar topbar widget".split()
)
_ARTICLE_WORDS = frozenset("article main content entry post story".split())

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>?
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_SKIPPED_TAG_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*+>?", re.IGNORECASE)
    for name in _SKIPPED_TAGS.split()
}
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")

# Word count multiplier, applied once if an element follows a headline and once if in an article.
_CORE_BOOST = 12

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "is_paragraph",
    "in_furniture",
    "in_article",
    "in_core",
    "outside_core",
    "is_headline",
)


@dataclass(slots=True, eq=False)
class _Element:
    name: str
    attributes: str
    parent: "_Element | None"
    in_furniture: bool = False
    in_article: bool = False
    in_core: bool = False
    holds_headline: bool = False
    plain_words: float = 0
    blocks: int = 0


@dataclass(slots=True)
class Block:
    """The text between two block-level tags, with the fraction of its words inside links."""

    text: str
    words: int
    link_density: float
    element: _Element


def describe_blocks(page: str) -> tuple[list[str], list[tuple]]:
    """Return the text and ``FEATURES`` of each block of a page, in document order."""
    parser = _PageParser(page)
    _annotate_regions(parser.elements, parser.blocks)
    _mark_main_content(parser.elements, parser.blocks)
    stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in parser.blocks),
        (0, 0.0),
    ]
    headline = _find_headline(parser.blocks)
    has_main_content = any(block.element.in_core for block in parser.blocks)
    features = []
    for i, block in enumerate(parser.blocks):
        position_flags = (
            has_main_content and not block.element.in_core,
            block is headline,
        )
        features.append(
            (
                *stats[i + 1],
                *stats[i],
                *stats[i + 2],
                *_get_markup_flags(block),
                *position_flags,
            )
        )
    return [block.text for block in parser.blocks], features


def _find_headline(blocks: list[Block]) -> Block | None:
    """Return the last ``h1`` block before the main content, unless it looks like the site title."""
    headline = None
    for block in blocks:
        element = block.element
        if element.name == "h1":
            is_site_title = not element.in_article and (
                element.in_furniture or block.link_density
            )
            headline = None if is_site_title else block
        elif element.in_core and not element.in_furniture:
            break
    return headline


def _get_markup_flags(block: Block) -> tuple[bool, ...]:
    element = block.element
    tag_flags = element.name in _HEADINGS, element.name in _PARAGRAPHS
    return *tag_flags, element.in_furniture, element.in_article, element.in_core


def _tokenize_html(page: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding text, is_closing, name, attributes)`` per tag; comments have no name."""
    position = 0
    while match := _MARKUP.search(page, position):
        closing_slash, name, attributes = match.groups("")
        text = page[position : match.start()]
        position = match.end()
        name = name.lower()
        if name in _SKIPPED_TAG_END_PATTERNS:
            if not closing_slash and not attributes.endswith("/"):
                end_match = _SKIPPED_TAG_END_PATTERNS[name].search(page, position)
                position = end_match.end() if end_match else len(page)
            name = ""
        yield text, bool(closing_slash), name, attributes
    yield page[position:], True, "html", ""


class _PageParser:
    """Single-pass HTML parser that tolerates unclosed and unmatched tags, as browsers do."""

    def __init__(self, page: str) -> None:
        self.blocks: list[Block] = []
        self.elements = [_Element("", "", None)]
        self._current = self.elements[0]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked = 0
        in_link = False
        after_break = False
        for text, is_closing, name, attributes in _tokenize_html(page):
            if text:
                if "&" in text:
                    text = html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
                self._parts.append(text)
                self._linked += len(text.split()) if in_link else 0
                after_break &= text.isspace()
            if name == "a":
                in_link = not is_closing and "href" in attributes.lower()
            elif name == "br" and not after_break:
                self._parts.append(" ")
                after_break = True
            elif name and name not in _INLINE_TAGS:
                self._end_block()
                if is_closing:
                    self._close(name)
                    in_link = False
                elif name not in _VOID_TAGS:
                    self._enter(name, attributes)

    def _end_block(self) -> None:
        if words := "".join(self._parts).split():
            density = min(self._linked / len(words), 1.0)
            self.blocks.append(
                Block(" ".join(words), len(words), density, self._current)
            )
        self._parts, self._linked = [], 0

    def _enter(self, name: str, attributes: str) -> None:
        if self._current.name == "p":
            self._close("p")
        if name == self._current.name and name in _IMPLICITLY_CLOSED_TAGS:
            self._close(name)
        if name not in ("html", "head", "body"):
            self._current = _Element(
                name, attributes, self._current, *_classify_tag(name, attributes)
            )
            self.elements.append(self._current)
            self._open[name] += 1

    def _close(self, name: str) -> None:
        remaining = self._open[name] - 1
        while self._open[name] > remaining >= 0:
            self._open[self._current.name] -= 1
            self._current = self._current.parent


@lru_cache(maxsize=1024)
def _classify_tag(name: str, attributes: str) -> tuple[bool, bool]:
    """Return ``(is_boilerplate, is_article)`` for an opening tag."""
    attrs = {key.lower(): value for key, value in _ATTRIBUTE.findall(attributes)}
    identifiers = " ".join(
        [name, *(attrs.get(key, "") for key in ("class", "id", "role", "itemprop"))]
    )
    words = {word.lower() for word in _NAME_WORD.findall(identifiers)}
    is_hidden = "hidden" in attrs or _HIDING_STYLE.search(attrs.get("style", ""))
    is_boilerplate = bool(
        name in _BOILERPLATE_TAGS or is_hidden or words & _BOILERPLATE_WORDS
    )
    return is_boilerplate, not is_boilerplate and bool(words & _ARTICLE_WORDS)


def _annotate_regions(elements: list[_Element], blocks: list[Block]) -> None:
    """Aggregate block statistics up the tree, then propagate boilerplate and article flags down."""
    for block in blocks:
        block.element.blocks += 1
        block.element.plain_words += block.words * (1 - block.link_density)
        block.element.holds_headline |= block.element.name == "h1"
    for element in reversed(elements[1:]):
        element.parent.blocks += element.blocks
        element.parent.plain_words += element.plain_words
        element.parent.holds_headline |= element.holds_headline
    for element in elements[1:]:
        # Attributes alone cannot mark a wrapper of the headline and most of the text as boilerplate.
        wraps_page = (
            element.holds_headline and 2 * element.plain_words > elements[0].plain_words
        )
        element.in_furniture &= element.name in _BOILERPLATE_TAGS or not wraps_page
        element.in_furniture |= element.parent.in_furniture
        element.in_article |= element.parent.in_article


def _mark_main_content(elements: list[_Element], blocks: list[Block]) -> None:
    """Mark the container with the most non-link words as main content, favouring one after a headline.

    Siblings with the same opening tag are included, e.g. when ads split an article. Nothing is
    marked if the page does not separate its paragraphs from the rest of its content.
    """
    scores = Counter()
    containers = {elements[0]: elements[0]}
    for element in elements[1:]:
        is_paragraph = element.blocks == 1 or element.name in _PARAGRAPHS
        is_article_root = element.in_article and not element.parent.in_article
        containers[element] = (
            containers[element.parent]
            if is_paragraph and not is_article_root
            else element
        )
    after_headline = set()
    for block, previous in zip(blocks, [None, *blocks]):
        if not block.element.in_furniture:
            container = containers[block.element]
            if previous and previous.element.name == "h1" and not previous.link_density:
                after_headline.add(container)
            boost = _CORE_BOOST ** (
                (container in after_headline) + container.in_article
            )
            scores[container] += block.words * (1 - block.link_density) * boost
    main_element = max(scores, key=scores.get, default=elements[0])
    if main_element.blocks < len(blocks):
        main_element.in_core, signature = True, (
            main_element.parent,
            main_element.name,
            main_element.attributes,
        )
        include_siblings = (
            bool(main_element.attributes) or main_element.name == "section"
        )
        for element in elements[1:]:
            matches_signature = (
                element.parent,
                element.name,
                element.attributes,
            ) == signature
            element.in_core |= element.parent.in_core or (
                include_siblings and matches_signature
            )
