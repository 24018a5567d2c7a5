"""Segment an HTML page into a flat list of text blocks and extract text, context and DOM features for each."""

import re
from collections import Counter, defaultdict
from html import unescape
from typing import NamedTuple

MAX_LABEL_WORDS = 5

# How strongly the markup suggests that an element is boilerplate, such as a menu, ad or comment.
NO_HINT, TITLED_SECTION, DOUBTFUL_HINT, PLAIN_HINT = range(4)

# HTML tags grouped by their effect on text flow.
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PARAGRAPHS = frozenset(
    "p pre blockquote ul ol li dl dt dd figure figcaption table caption thead tbody tr".split()
)
_SECTIONS = frozenset(
    "html body main article section div center td th nav menu header footer aside form fieldset legend "
    "address details summary dialog hgroup tfoot".split()
)
_BLOCKS = _HEADINGS | _PARAGRAPHS | _SECTIONS | {"br", "hr"}
_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "title script style noscript template iframe svg canvas object select textarea button".split()
)
# Maps a start tag to the open tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tag names and class, id and role keywords that commonly indicate an element's purpose.
_ARTICLE_HINTS = frozenset("article main post entry story".split())
_HEADER_HINTS = frozenset("header masthead topbar".split())
_BOILERPLATE_TAGS = frozenset("nav menu footer aside dialog".split())
_BOILERPLATE_NAME = re.compile(
    r"(top|main|sub|site)?(nav|navbar|navigation|menu|footer)|breadcrumbs?|pagination|pager|toc|toolbar|sidebar|aside|"
    r"widgets?|complementary|contentinfo|copyright|ads?|advert\w*|sponsor\w*|promos?|banner|cookies?|gdpr|popup|modal|"
    r"dialog|form|login|signup|subscribe|newsletter|comments?|commentlist|byline"
)
# Keywords that can indicate boilerplate, but can also be the topic of an article or section.
_AMBIGUOUS_NAME = re.compile(
    r"foot|crumbs?|side|rail|legal|disclaimer|skip|promo\w+|consent|notices?|alert|overlay|search|share|sharing|social|"
    r"related|recommended|popular|trending|tags|reply|replies|respond|responses|discussion|feedback|meta"
)
_HINT_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_STATE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)-\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches comments, declarations and tags without backtracking, so malformed markup parses as fast as valid markup.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*+>? |
    <(?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea")
}


class Features(NamedTuple):
    """Classifier input features for one block.

    A *container* is the section enclosing a paragraph, and the *body* is the container most likely to hold the
    article. A *card* is a container that starts with a short label or a link instead of a heading, as comments,
    teasers and ads do. ``furniture_hint`` is the strongest boilerplate hint of any enclosing element. The container
    after the body may continue the article, so its blocks carry its non-link word count in ``sequel_words``.
    """

    link_density: float
    words: int
    previous_words: int
    next_words: int
    previous_link_density: float
    next_link_density: float
    in_body: bool
    in_article: bool
    in_card: bool
    is_headline: bool
    levels_below_body: int
    after_headline: bool
    is_heading: bool
    furniture_hint: int
    sequel_words: float
    container_link_density: float


class Element:
    def __init__(self, tag: str, attributes: dict[str, str], parent: "Element | None"):
        self.tag, self.parent = tag, parent
        names = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
        )
        hints = (
            {tag, *_split_hint_words(_STATE_CLASS.sub("", names))}
            if tag not in ("html", "body")
            else set()
        )
        is_hidden = (
            tag in _NON_CONTENT_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        self.is_hidden = bool(is_hidden or (parent and parent.is_hidden))
        self.in_article = bool(hints & _ARTICLE_HINTS or (parent and parent.in_article))
        is_page_header = bool(hints & _HEADER_HINTS) and not self.in_article
        self.may_wrap_article = not is_page_header and tag not in _BOILERPLATE_TAGS
        if is_page_header or any(map(_BOILERPLATE_NAME.fullmatch, hints)):
            self.hint = PLAIN_HINT
        else:
            self.hint = (
                DOUBTFUL_HINT if any(map(_AMBIGUOUS_NAME.fullmatch, hints)) else NO_HINT
            )
        self.anchor = attributes.get("id", "")
        self.depth = parent.depth + 1 if parent else 0
        self.block_element = (
            self if parent is None or tag in _BLOCKS else parent.block_element
        )
        # Class names inside <pre> are for syntax highlighting (e.g. "comment") and don't indicate inline boilerplate.
        is_inline = self.block_element is not self and self.block_element.tag != "pre"
        self.is_insert = is_inline and (self.hint == PLAIN_HINT or parent.is_insert)
        self.container = self
        self.opening: Block | None = None
        self.blocks = self.free_words = 0


def _split_hint_words(name: str) -> list[str]:
    return [word.lower() for word in _HINT_WORDS.findall(name)]


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    element: Element

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density)

    @property
    def is_heading(self) -> bool:
        return self.element.block_element.tag in _HEADINGS

    @property
    def is_label(self) -> bool:
        return self.plain_words <= MAX_LABEL_WORDS and not self.is_heading


class _Run(NamedTuple):
    text: str
    element: Element
    is_link: bool


class _BlockParser:
    """A lenient HTML parser that, like a browser, tolerates missing, unmatched and misnested end tags.

    Inline boilerplate (``is_insert``), such as a mid-sentence ad, becomes a separate block after the enclosing one.
    """

    def __init__(self):
        self.elements = [Element("html", {}, None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: dict[str, list[Element]] = defaultdict(list)
        self._link: Element | None = None
        self._runs: list[_Run] = []

    def read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            self._add_text(html[pos : markup.start()])
            pos = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag and not markup["slash"]:
                self._start(
                    tag,
                    {
                        name.lower(): value
                        for name, value in _ATTRIBUTE.findall(markup["attributes"])
                    },
                )
            if tag and (
                markup["slash"] or (tag != "a" and markup["attributes"].endswith("/"))
            ):
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS:
                pos = _RAW_TEXT_ENDS[tag].search(html, pos).start()
        self._add_text(html[pos:])
        self._end_block()

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in _BLOCKS and tag != "br":
            while self._current.block_element.tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close(self._current.block_element)
        if tag in _BLOCKS and not self._current.is_hidden:
            self._end_block()
        if tag not in _VOID:
            self._current = Element(tag, attributes, self._current)
            self.elements.append(self._current)
            self._open[tag].append(self._current)
            if tag == "a" and "href" in attributes:
                self._link = self._current

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._link = None
        if self._open[tag]:
            element = self._open[tag][-1]
            if (
                tag in _BLOCKS
                or element.is_hidden
                or element.block_element is self._current.block_element
            ):
                self._close(element)
        if tag in _BLOCKS and not self._current.is_hidden:
            self._end_block()

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._current.is_hidden:
            self._runs.append(
                _Run(unescape(raw_text), self._current, self._link is not None)
            )

    def _end_block(self) -> None:
        for is_insert in (False, True) if self._runs else ():
            runs = [run for run in self._runs if run.element.is_insert == is_insert]
            if words := "".join(run.text for run in runs).split():
                first_element, *other_elements = (
                    run.element for run in runs if run.text.strip()
                )
                link_density = min(
                    sum(len(run.text.split()) for run in runs if run.is_link)
                    / len(words),
                    1,
                )
                element = (
                    first_element.block_element
                    if other_elements and not is_insert
                    else first_element
                )
                self.blocks.append(
                    Block(" ".join(words), len(words), link_density, element)
                )
        self._runs = []

    def _close(self, element: Element) -> None:
        while self._current.depth >= element.depth:
            if self._current is self._link:
                self._link = None
            self._open[self._current.tag].pop()
            self._current = self._current.parent


def extract_blocks(html: str) -> list[tuple[str, Features]]:
    """Return the text and features of each visible block, with HTML entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    parser.read(html)
    blocks = parser.blocks
    _resolve_containers_and_hints(parser.elements, blocks)
    content_blocks = [block for block in blocks if block.element.hint <= TITLED_SECTION]
    headlines = [
        block for block in content_blocks if block.element.block_element.tag == "h1"
    ]
    headlines = [
        block
        for block in headlines
        if block.element.in_article or block.link_density < 1
    ]
    headline = max(
        headlines,
        key=lambda block: (block.element.in_article, block.words > 3),
        default=None,
    )
    word_counts: Counter[Element] = Counter()
    for block in content_blocks:
        word_counts[block.element.container] += block.plain_words
    first_blocks = {
        block.element.container: block for block in reversed(content_blocks)
    }
    cards = {container for container, block in first_blocks.items() if block.is_label}
    body = _find_body(word_counts, cards, headline)
    body_depths = _depths_below_body(body, parser.elements)
    continuation = _container_after(body_depths, content_blocks)
    link_densities = _link_densities(blocks)

    sentinel = Block("", 0, 0.0, parser.elements[0])
    results, after_headline = [], headline is None
    for previous_block, block, next_block in zip(
        [sentinel, *blocks], blocks, [*blocks[1:], sentinel], strict=False
    ):
        element = block.element
        if element in body_depths and next_block.element not in body_depths:
            # Content after the body carries no signal for classifying the body's last block.
            next_block = sentinel
        after_headline = after_headline or block is headline
        features = Features(
            link_density=block.link_density,
            in_body=element in body_depths,
            in_article=element.in_article,
            in_card=element.container in cards and element.container is not body,
            is_headline=block is headline,
            levels_below_body=body_depths.get(element, 0),
            after_headline=after_headline,
            is_heading=block.is_heading,
            words=block.words,
            previous_words=previous_block.words,
            next_words=next_block.words,
            previous_link_density=previous_block.link_density,
            next_link_density=next_block.link_density,
            furniture_hint=element.hint,
            sequel_words=(
                word_counts[continuation] if element.container is continuation else 0
            ),
            container_link_density=link_densities[element.container],
        )
        results.append((block.text, features))
    return results


def _resolve_containers_and_hints(elements: list[Element], blocks: list[Block]) -> None:
    """Assign containers, adjust hints based on content and propagate them down. Parents must precede their children."""
    for block in blocks:
        block.element.blocks += 1
        block.element.free_words += block.plain_words
        element = block.element
        while element and not element.opening:
            element.opening, element = block, element.parent
    for element in reversed(elements[1:]):
        if element.hint and _is_titled_section(element):
            element.hint = TITLED_SECTION
        element.parent.blocks += element.blocks
        if element.hint <= TITLED_SECTION:
            element.parent.free_words += element.free_words
    wrappers = _find_wrappers(elements)
    for element in elements[1:]:
        is_wrapper = element in wrappers and element.may_wrap_article
        element.hint = max(element.parent.hint, NO_HINT if is_wrapper else element.hint)
        if element.tag not in _SECTIONS or (
            element.blocks < 2 and element.tag not in ("article", "main")
        ):
            element.container = element.parent.container


def _is_titled_section(element: Element) -> bool:
    """Check if a hint likely names a topic, e.g. an ambiguous keyword above a heading or an id matching the heading."""
    if not element.opening or not element.opening.is_heading:
        return (
            element.hint == DOUBTFUL_HINT
            and element.tag in ("article", "section")
            and element.in_article
        )
    id_words = _split_hint_words(element.anchor)
    return element.hint == DOUBTFUL_HINT or (
        len(id_words) > 1 and id_words == _split_hint_words(element.opening.text)
    )


def _find_wrappers(elements: list[Element]) -> set[Element | None]:
    """Find article wrappers: elements with the title and more text than the rest of the page, regardless of name.

    An ``h2`` or ``article`` counts as the title only if there is no title outside the page's boilerplate.
    """
    root = elements[0]
    content_elements = {None}
    fallback_tags = ("h2", "article")
    for element in elements:
        if element.parent in content_elements and element.hint <= TITLED_SECTION:
            content_elements.add(element)
    has_title = any(
        node.tag in ("h1", *fallback_tags) and node.free_words
        for node in content_elements - {None}
    )
    title_ancestors, wrappers = set(), {None}
    for element in reversed(elements[1:]):
        if (
            element in title_ancestors
            or element.tag in ("h1", "main")
            or (element.tag in fallback_tags and not has_title)
        ):
            title_ancestors.add(element.parent)
            if element in wrappers or (
                element.may_wrap_article and element.free_words > root.free_words
            ):
                wrappers |= {element, element.parent}
    return wrappers


def _container_after(
    body_depths: dict[Element, int], blocks: list[Block]
) -> Element | None:
    """Return the container of the first block after the body, skipping link-only blocks."""
    continuation = None
    for block in reversed(blocks):
        if block.element in body_depths:
            return continuation
        continuation = (
            block.element.container if block.link_density < 1 else continuation
        )
    return None


def _link_densities(blocks: list[Block]) -> dict[Element, float]:
    total_words, non_link_words = Counter(), Counter()
    for block in blocks:
        total_words[block.element.container] += block.words
        non_link_words[block.element.container] += block.plain_words
    return {
        container: 1 - non_link_words[container] / count
        for container, count in total_words.items()
    }


def _find_body(
    word_counts: Counter[Element], cards: set[Element], headline: Block | None
) -> Element | None:
    """Return the container with the highest weighted word count.

    Child containers contribute 1/2 of their words, or 1/16 for cards. Article markup and the headline boost the score.
    """
    scores = word_counts.copy()
    for container, count in word_counts.items():
        if container.parent:
            scores[container.parent.container] += count / (
                16 if container in cards else 2
            )
    headline_container = headline.element.container if headline else None
    return max(
        scores,
        key=lambda node: scores[node]
        * (1 + 3 * (node is headline_container))
        * (1 + 3 * node.in_article),
        default=None,
    )


def _depths_below_body(
    body: Element | None, elements: list[Element]
) -> dict[Element, int]:
    """Map each element in the body to its container nesting depth relative to the body."""
    depths = {body: 0} if body else {}
    for element in elements:
        if element.parent in depths:
            depths[element] = depths[element.parent] + (element.container is element)
    return depths
