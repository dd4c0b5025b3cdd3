"""Parse an HTML page into text blocks and scored container elements. Accepts any string."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

import xxhash

# HTML tags grouped by their role in main content extraction.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = set("article div form main section td".split())
BLOCK_TAGS = CONTAINER_TAGS | set(
    "address aside blockquote caption center dd details dialog dl dt fieldset figcaption figure "
    "footer h1 h2 h3 h4 h5 h6 header hgroup hr li menu nav ol p pre summary table tbody tfoot th "
    "thead tr ul".split()
)
NON_CONTENT_TAGS = set(
    "aside audio button canvas dialog footer iframe label menu nav noscript object script select "
    "style svg template textarea title video".split()
)
# ARIA roles and class/id keywords that indicate boilerplate.
BOILERPLATE_KEYWORDS = set(
    "ad ads adbox adslot advert adverts advertisement advertising alert alertdialog banner "
    "breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "copyright dialog disqus footer gdpr header masthead menu menubar modal nav navbar navigation "
    "newsletter notice notices pager pagination popup promo related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe teaser toolbar topbar widget".split()
)
CONTENT_KEYWORDS = set("article content entry main post story".split())

# Fraction of a container's score that propagates to its parent container.
PARENT_SCORE_WEIGHT = 0.7
MARKED_BONUS = 2.0
NAMED_BONUS = 1.25
HEADLINE_BONUS = 1.6

_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
    "a": {"a"},
}
_CLOSED_BY |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}}
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DIGITS = re.compile(r"\d+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(eq=False)
class Element:
    """An HTML element. ``path`` hashes the tags and digit-stripped class names from the root."""

    tag: str
    parent: "Element | None" = None
    path: int = 0
    is_hidden: bool = False
    is_furniture: bool = False
    has_class: bool = False
    bonus: float = 1.0
    blocks: range = range(0)
    prose_chars: int = 0
    has_main: bool = False
    has_headline: bool = False
    score: float = 0.0


class Block(NamedTuple):
    text: str
    link_chars: int
    element: Element


class Outline(HTMLParser):
    """Parses a page on construction, repairing unclosed and unmatched tags much like a browser."""

    def __init__(self, html: str | None) -> None:
        super().__init__()
        root = Element("div")
        self._elements = [root]
        self._open = [root]
        self._n_open: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._parts: list[str] = []
        self._link_chars = 0
        self._owner = root
        self.feed(html or "")
        self.close()
        self._end_block()
        while self._open:
            self._close_innermost()
        self.containers = self._scored_containers()

    def best(self) -> Element | None:
        """Return the container most likely to hold the article, based on this page alone."""
        return max(self.containers, key=_weighted_score, default=None)

    def text(self, paths: list[int]) -> str:
        """Return the text under the first match in ``paths``, falling back to ``best()``."""
        for path in paths:
            if matching := [
                container for container in self.containers if container.path == path
            ]:
                # A path that ends without a class name may also match the article's siblings.
                best = max(matching, key=_weighted_score)
                return self._joined(matching if best.has_class else [best])
        return self._joined([self.best()] if self.containers else [])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        while tag in _CLOSED_BY.get(self._open[-1].tag, ()):
            self._close_innermost()
        if tag == "br":
            self.handle_data(" ")
        elif tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._open_element(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        if self._n_open[tag]:
            while self._close_innermost() != tag:
                continue

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            if not self._parts:
                self._owner = element
            self._parts.append(data)
            self._link_chars += len(data.strip()) if self._n_open["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base class may raise."""
        return self.parse_bogus_comment(i, report)

    def _open_element(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._open[-1]
        element = Element(
            tag, parent, parent.path, parent.is_hidden or tag in NON_CONTENT_TAGS
        )
        element.blocks = range(len(self._blocks), 0)
        element.has_main = tag == "main" or attributes.get("role") == "main"
        element.has_headline = tag == "h1" or self._n_open["h1"] > 0
        keywords, classes = {tag}, []
        if attributes:
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role")
            )
            keywords.update(word.lower() for word in _NAME_WORDS.findall(names))
            classes = sorted(set(_DIGITS.sub("", attributes.get("class", "")).split()))
            if "hidden" in attributes or _HIDDEN_STYLE.search(
                attributes.get("style", "")
            ):
                element.is_hidden = True
        if tag in BLOCK_TAGS:
            path_segment = ".".join([tag, *classes]).encode()
            element.path = xxhash.xxh64_intdigest(path_segment, parent.path) >> 1
            element.has_class = bool(classes)
            element.is_furniture = not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
            if (
                element.has_main
                or tag == "article"
                or attributes.get("itemprop") == "articleBody"
            ):
                element.bonus = MARKED_BONUS
            elif keywords & CONTENT_KEYWORDS:
                element.bonus = NAMED_BONUS
        elif (
            keywords & BOILERPLATE_KEYWORDS
            and not self._n_open["pre"] + self._n_open["code"]
        ):
            element.is_hidden = True
        self._elements.append(element)
        self._open.append(element)
        self._n_open[tag] += 1

    def _close_innermost(self) -> str:
        if self._open[-1].tag in BLOCK_TAGS:
            self._end_block()
        element = self._open.pop()
        element.blocks = range(element.blocks.start, len(self._blocks))
        self._n_open[element.tag] -= 1
        return element.tag

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self._blocks.append(Block(text, self._link_chars, self._owner))
            self._parts, self._link_chars = [], 0

    def _scored_containers(self) -> list[Element]:
        """Flag boilerplate elements and score the remaining containers by prose length."""
        headlines = {
            block.element for block in self._blocks if block.element.has_headline
        }
        for block in self._blocks:
            block.element.prose_chars += _prose_chars(block)
        for element in reversed(self._elements[1:]):
            element.parent.prose_chars += element.prose_chars
            element.parent.has_main |= element.has_main
            element.parent.has_headline |= element.has_headline
        root = self._elements[0]
        container_of, in_article = {root: root}, set()
        for element in self._elements[1:]:
            parent = element.parent
            # A form, or an element with a class like "with-sidebar", may wrap the article itself.
            has_most_prose = 2 * element.prose_chars > root.prose_chars
            is_article = element.has_headline and (
                has_most_prose or element.tag == "article"
            )
            is_boilerplate = (
                element.is_furniture or element.tag == "form"
            ) and not is_article
            element.is_furniture = (
                parent.is_furniture or is_boilerplate and not element.has_main
            )
            is_container = element.tag in CONTAINER_TAGS and not element.is_furniture
            container_of[element] = element if is_container else container_of[parent]
            if parent in in_article or is_container and element.tag == "article":
                in_article.add(element)
        for element in headlines & in_article:
            element.is_furniture = False

        for block in self._blocks:
            if not block.element.is_furniture:
                container_of[block.element].score += _prose_chars(block)
        for container in {
            container_of[title] for title in headlines if not title.is_furniture
        }:
            container.bonus *= HEADLINE_BONUS
        containers = [
            element for element in self._elements if container_of[element] is element
        ]
        for container in reversed(containers[1:]):
            weight = 1 if container.parent in in_article else PARENT_SCORE_WEIGHT
            container_of[container.parent].score += weight * container.score
        return [container for container in containers if container.score > 0]

    def _joined(self, containers: list[Element]) -> str:
        blocks = (self._blocks[i] for container in containers for i in container.blocks)
        return "\n\n".join(
            b.text
            for b in blocks
            if not b.element.is_furniture and _is_content_block(b)
        )


def _weighted_score(container: Element) -> float:
    return container.score * container.bonus


def _prose_chars(block: Block) -> int:
    return max(len(block.text) - 2 * block.link_chars, 0)


def _is_content_block(block: Block) -> bool:
    """Return False for link-heavy blocks (likely menus), except paragraphs and h1-h3 headings."""
    element = block.element
    while element.tag not in BLOCK_TAGS:
        element = element.parent
    return element.tag in ("p", "h1", "h2", "h3") or block.link_chars < 0.75 * len(
        block.text
    )
