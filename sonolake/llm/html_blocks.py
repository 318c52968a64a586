"""Split an HTML page into text blocks annotated with features from the markup."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Container
from enum import Enum
from html.parser import HTMLParser
from typing import NamedTuple

# Block-level elements, void elements, and elements ignored because their content is not prose.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
IGNORED_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Tags, ARIA roles and words in class names and ids that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert alertdialog banner breadcrumb
    breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies
    copyright dialog disclaimer footer gdpr header masthead menu menubar modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply search share sharing
    sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Roles, item properties, class names and ids that indicate article content.
ARTICLE_NAME_PATTERN = re.compile(
    r"article|(article|entry|post|story)[-_]?(body|content|text)"
)
# Modifier classes such as ``has-sidebar`` or ``tag-cookies`` do not identify an element's role.
MODIFIER_NAME_PATTERN = re.compile(
    r"(has|with|without|no|is|tag|category)[-_]|.*[-_]with[-_]"
)
# On a title's ancestors, classes like ``content-sidebar-wrap`` or ``comments-open`` may be layout only.
LAYOUT_NAME_PATTERN = re.compile(
    r"(.*[-_])?(comments|footer|header|menu|nav|navbar|sidebar)[-_]+"
    r"(closed|content|fixed|layout|left|open|push|right|sticky|wrap|wrapper)"
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Region(Enum):
    UNMARKED = "unmarked"
    ARTICLE = "article"
    ARTICLE_HEADER = "article header"
    FORM = "form"
    FURNITURE = "furniture"
    UNREAD = "unread"


class Block(NamedTuple):
    """Whitespace-normalized text with its enclosing tag, region and link density.

    ``articles`` holds the element numbers of the outermost and innermost ``article``, or 0 if none.
    """

    text: str
    tag: str
    region: Region
    link_density: float
    articles: tuple[int, int]


class Page(NamedTuple):
    """A page's text blocks in document order.

    Attributes:
        containers: Block index ranges of the elements that contain multiple blocks.
        around_titles: Numbers of the elements classified as boilerplate that contain an ``h1``.
    """

    blocks: list[Block]
    containers: list[range]
    around_titles: set[int]


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    region: Region
    first_block: int
    number: int
    articles: tuple[int, int]


def split_blocks(html: str, frames: Container[int] = ()) -> Page:
    """Split a page into text blocks, parsing malformed HTML on a best-effort basis.

    For the element numbers in ``frames``, layout names are not treated as signs of boilerplate.
    """
    parser = _BlockParser(frames)
    # HTMLParser may reject marked sections, which browsers treat as comments, and invalid numeric
    # character references with thousands of digits, so sanitize both first.
    parser.feed(re.sub("&#[0-9]{99,}", "&#xFFFD", html.replace("<![", "<!_[")))
    parser.close()
    parser.end_block()
    return Page(parser.blocks, parser.containers, parser.around_titles)


class _BlockParser(HTMLParser):
    def __init__(self, frames: Container[int]) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.containers: list[range] = []
        self.around_titles: set[int] = set()
        self._frames, self._number = frames, 0
        self._stack = [_OpenElement("", "", Region.UNMARKED, 0, 0, (0, 0))]
        self._n_open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._around: _OpenElement | None = None
        self._link_chars = 0
        self._in_link = self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            # A single <br> becomes a space; two in a row end the block.
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "br" or tag in BLOCK_TAGS:
            self.end_block()
            enclosing_tag = self._stack[-1].block_tag
            if tag != "br" and (
                enclosing_tag == "p"
                or enclosing_tag == tag in ("li", "dd", "dt", "td", "th")
            ):
                self.handle_endtag(enclosing_tag)
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        if tag not in VOID_TAGS:
            parent = self._stack[-1]
            block_tag = (
                tag if tag in BLOCK_TAGS or tag in IGNORED_TAGS else parent.block_tag
            )
            number = self._number = self._number + 1
            region = _classify_region(
                tag, dict(attrs), parent.region, number in self._frames
            )
            articles = parent.articles
            if tag == "article":
                articles = (articles[0] or number, number)
            self._stack.append(
                _OpenElement(tag, block_tag, region, len(self.blocks), number, articles)
            )
            self._n_open[tag] += 1
        if tag == "h1":
            for element in reversed(self._stack):
                if (
                    element.region is not Region.FURNITURE
                    or element.number in self.around_titles
                ):
                    break
                self.around_titles.add(element.number)

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        while self._n_open[tag]:
            closed_tag, _, _, first_block, *_ = self._stack.pop()
            if closed_tag in BLOCK_TAGS and len(self.blocks) > first_block + 1:
                self.containers.append(range(first_block, len(self.blocks)))
            self._n_open[closed_tag] -= 1
            self._in_link &= closed_tag != "a"
            if closed_tag == tag:
                break

    def handle_data(self, data: str) -> None:
        if self._stack[-1].region is Region.UNREAD:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._around, self._after_break = self._around or self._stack[-1], False
            if self._in_link:
                self._link_chars += len("".join(data.split()))

    def end_block(self) -> None:
        if self._around and (words := "".join(self._pieces).split()):
            text, (_, tag, region, *_, articles) = " ".join(words), self._around
            link_density = self._link_chars / (len(text) - len(words) + 1)
            self.blocks.append(Block(text, tag, region, link_density, articles))
        self._pieces, self._around, self._link_chars, self._after_break = (
            [],
            None,
            0,
            False,
        )


def _classify_region(
    tag: str, attrs: dict[str, str | None], parent: Region, is_layout_wrapper: bool
) -> Region:
    """Classify an element's region from its tag, attributes and parent region."""
    if parent is Region.UNREAD or tag in IGNORED_TAGS:
        return Region.UNREAD
    if tag in ("html", "body"):
        return parent
    if "hidden" in attrs or HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""):
        return Region.UNREAD
    if tag == "main" or attrs.get("role") == "main":
        return Region.ARTICLE if parent is Region.ARTICLE else Region.UNMARKED
    attr_text = " ".join(
        filter(None, map(attrs.get, ("role", "class", "id", "itemprop")))
    )
    names = (
        re.sub("(?<=[a-z])(?=[A-Z])", "-", attr_text).lower().split()
        if attr_text
        else []
    )
    names = [name for name in names if not MODIFIER_NAME_PATTERN.match(name)]
    if is_layout_wrapper:
        names = [name for name in names if not LAYOUT_NAME_PATTERN.fullmatch(name)]
    boilerplate_hints = {
        word for name in names for word in re.split("[-_]+", name)
    } & BOILERPLATE_WORDS
    if tag in BOILERPLATE_TAGS:
        boilerplate_hints.add(tag)
    if tag not in BLOCK_TAGS:
        return Region.UNREAD if boilerplate_hints else parent
    if boilerplate_hints == {"header"} and parent in (
        Region.ARTICLE,
        Region.ARTICLE_HEADER,
    ):
        return Region.ARTICLE_HEADER
    if parent is Region.FURNITURE or boilerplate_hints - {"form"}:
        return Region.FURNITURE
    if boilerplate_hints:
        # Some sites wrap the whole page in a form, so an article may still begin inside one.
        return Region.FORM
    is_article = tag == "article" or any(map(ARTICLE_NAME_PATTERN.fullmatch, names))
    return Region.ARTICLE if is_article else parent
