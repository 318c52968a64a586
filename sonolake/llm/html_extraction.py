"""Extract the main text of web pages by classifying blocks (Pomikálek, PhD thesis, 2011).

The first pass is context-free: it labels each block good, bad or undecided from its link density,
length and stop word density. The second pass resolves undecided blocks from their nearest good or
bad neighbours. Semantic markup takes precedence: blocks marked as navigation, ads, comments or
other boilerplate are bad regardless of their text. If one element clearly contains the article,
everything outside it is dropped and its boundaries count as good neighbours. The text is truncated
at the heading of the comments section.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from enum import Enum
from functools import partial
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from sonolake.llm.batches import with_text_columns
from sonolake.llm.html_blocks import Block, Page, Region, split_blocks

# The most common words in English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be but by for from has have he in is it not of on or she that the they
    this to was we were which with you
    als auch auf das dem den der des die ein eine er es für im ist mit nicht sich sie und von zu
    au avec ce dans de du elle en est et il la le les ne par pas pour que qui sur un une
    al como con del el lo los las no para pero por se su una y""".split()
)
HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
# Minimum fraction of a page's prose that an element must contain to be treated as the article.
MIN_ARTICLE_FRACTION = 0.2
# Matches headings that start a comments section, in the same four languages.
COMMENTS_HEADING_PATTERN = re.compile(
    r"(\d+ |one |readers?'? |user )?"
    r"(comments?|replies|kommentare?|commentaires?|comentarios?)( ?\(\d+\))?:?"
    r"|(\d+|one) (responses?|thoughts?|comments?|repl(y|ies))( (on|to) [\"“].*)?"
    r"|leave a (comment|reply)",
    re.IGNORECASE,
)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the context-free classification pass.

    Attributes:
        max_link_density: Blocks with a higher fraction of link text are bad.
        max_article_link_density: The same limit inside an article, where prose may have many links.
        short_chars: Blocks below this length are too short to classify without context.
        long_chars: Blocks of at least this length are good if they have enough stop words.
        low_stop_density, high_stop_density: Stop word densities below which a block is not prose,
            and at or above which it clearly is. The defaults assume about 30 words per language.
    """

    max_link_density: float = 0.33
    max_article_link_density: float = 0.66
    short_chars: int = 70
    long_chars: int = 200
    low_stop_density: float = 0.06
    high_stop_density: float = 0.12
    stop_words: frozenset[str] = STOP_WORDS


class Label(Enum):
    GOOD = "good"
    NEARLY_GOOD = "nearly good"
    SHORT = "short"
    BAD = "bad"


def extract_main_text(
    pages: DataFrame,
    rules: BlockRules = BlockRules(),
    *,
    html_col: str = "html",
    text_col: str = "text",
) -> DataFrame:
    """Add each page's main text as ``text_col``, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and boilerplate-only pages produce an empty string. Pages are parsed
    in full regardless of length or malformed markup. Rows are processed independently, so duplicate
    rows get identical results and empty input produces empty output.
    """
    return with_text_columns(
        pages, html_col, partial(_extract_batch, rules), f"`{text_col}` string"
    )


def extract_page_text(html: str, rules: BlockRules = BlockRules()) -> str:
    """Extract one page's main text; if empty, retry including boilerplate that wraps a title."""
    page = split_blocks(html)
    if (text := _extract_good_text(page, rules)) or not page.around_titles:
        return text
    return _extract_good_text(split_blocks(html, page.around_titles), rules)


def _extract_good_text(page: Page, rules: BlockRules) -> str:
    blocks, containers, _ = page
    if not (article := _drop_side_articles(_find_marked_article(blocks), rules)):
        labels = _promote_best_run(
            blocks, [_classify_block(block, rules) for block in blocks]
        )
        article = _find_article_by_title(blocks, labels, containers)
    if article:
        labels = [_classify_article_block(block, rules) for block in article]
        blocks, labels = article, _resolve_labels_by_context(
            article, labels, edge=Label.GOOD
        )
    else:
        labels = _resolve_labels_by_context(blocks, labels, edge=Label.BAD)
    content_indices = range(_find_article_end(blocks, labels, rules))
    return "\n".join(blocks[i].text for i in content_indices if labels[i] is Label.GOOD)


def _extract_batch(rules: BlockRules, pages: pa.Array) -> list[pa.Array]:
    return [
        pa.array(
            [extract_page_text(html, rules) for html in pages.to_pylist()], pa.string()
        )
    ]


def _find_marked_article(blocks: list[Block]) -> list[Block]:
    """Return the blocks marked as the article plus its title, or none if they are only teasers."""
    article_mask = [
        block.region is Region.ARTICLE
        or (block.region is Region.ARTICLE_HEADER and block.tag in HEADINGS)
        for block in blocks
    ]
    article = [
        block
        for block, in_article in zip(blocks, article_mask, strict=True)
        if in_article
    ]
    if not article or any(
        block.tag == "h1" and not block.link_density for block in article
    ):
        return article
    unmarked = [block for block in blocks if block.region is Region.UNMARKED]
    if _count_prose_chars(article) < MIN_ARTICLE_FRACTION * _count_prose_chars(
        article + unmarked
    ):
        return []
    preceding = blocks[: article_mask.index(True)]
    return [b for b in preceding if b.tag == "h1" and b.region is Region.UNMARKED][
        -1:
    ] + article


def _drop_side_articles(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Drop teaser and comment ``article`` elements outside or nested in the one with the title.

    Nested articles are kept if the parent has little prose of its own, since they form its body.
    """
    titled_articles = {
        block.articles
        for block in blocks
        if block.tag == "h1" and not block.link_density
    }
    if len(titled_articles) != 1:
        return blocks
    ((outer_id, inner_id),) = titled_articles
    body_chars = _count_prose_chars(
        b for b in blocks if b.articles[1] == inner_id and b.tag not in HEADINGS
    )
    if not inner_id or not body_chars:
        return blocks
    if body_chars < rules.long_chars:
        return [block for block in blocks if block.articles[0] in (0, outer_id)]
    return [block for block in blocks if block.articles[1] in (0, inner_id)]


def _find_article_end(
    blocks: list[Block], labels: list[Label], rules: BlockRules
) -> int:
    """Return the index of the comments section heading, or ``len(blocks)`` if there is none.

    The heading must follow some prose and have no later section at the same or a higher level.
    """
    prose_indices = (
        i
        for i, block in enumerate(blocks)
        if labels[i] is Label.GOOD and block.tag not in HEADINGS
        if len(block.text) >= rules.short_chars
    )
    end, later_heading_tags = len(blocks), set()
    for i in range(end - 1, next(prose_indices, end), -1):
        text, tag, region, link_density, _ = blocks[i]
        if (
            tag not in HEADINGS
            or link_density
            or region not in (Region.UNMARKED, Region.ARTICLE)
        ):
            continue
        if COMMENTS_HEADING_PATTERN.fullmatch(text):
            if all(tag < later_tag for later_tag in later_heading_tags):
                end = i
        elif labels[i] is Label.GOOD:
            later_heading_tags.add(tag)
    return end


def _find_article_by_title(
    blocks: list[Block], labels: list[Label], containers: list[range]
) -> list[Block]:
    """Return the blocks of the smallest element with the title and enough of the page's prose.

    Elements that include the first or last block are skipped, as they may be page-level wrappers.
    """
    title_indices = (i for i, block in enumerate(blocks) if block.tag == "h1")
    title_index = next((i for i in title_indices if labels[i] is not Label.BAD), -1)
    prose_mask = (label in (Label.GOOD, Label.NEARLY_GOOD) for label in labels)
    cum_chars = [
        0,
        *accumulate(
            len(b.text) * is_prose
            for b, is_prose in zip(blocks, prose_mask, strict=True)
        ),
    ]
    candidates = (
        span
        for span in containers
        if title_index in span and 0 < span.start and span.stop < len(blocks)
        if MIN_ARTICLE_FRACTION * cum_chars[-1]
        <= cum_chars[span.stop] - cum_chars[span.start]
    )
    article = (blocks[i] for i in min(candidates, key=len, default=()))
    return [
        block for block in article if block.region in (Region.UNMARKED, Region.ARTICLE)
    ]


def _count_prose_chars(blocks: Iterable[Block]) -> float:
    return sum(len(block.text) * (1 - block.link_density) for block in blocks)


def _classify_block(block: Block, rules: BlockRules) -> Label:
    is_boilerplate = block.region not in (Region.UNMARKED, Region.ARTICLE)
    if (
        is_boilerplate
        or block.link_density > rules.max_link_density
        or block.text.startswith("©")
    ):
        return Label.BAD
    if len(block.text) < rules.short_chars:
        return Label.SHORT
    return _classify_by_stop_words(block, rules)


def _classify_article_block(block: Block, rules: BlockRules) -> Label:
    """Classify an article block, rejecting it only on link density.

    Tables, code and unsupported languages have no stop words but are still content.
    """
    if block.link_density > rules.max_article_link_density and block.tag != "h1":
        return Label.BAD
    if len(block.text) < rules.short_chars:
        return Label.SHORT
    return (
        Label.GOOD
        if _classify_by_stop_words(block, rules) is Label.GOOD
        else Label.NEARLY_GOOD
    )


def _classify_by_stop_words(block: Block, rules: BlockRules) -> Label:
    words = block.text.lower().replace(",", "").replace(".", "").split(" ")
    density = sum(map(rules.stop_words.__contains__, words)) / len(words)
    if density >= rules.high_stop_density and len(block.text) >= rules.long_chars:
        return Label.GOOD
    if density >= rules.low_stop_density:
        return Label.NEARLY_GOOD
    # A block of only a dozen words may lack stop words by chance.
    return Label.BAD if len(block.text) >= rules.long_chars else Label.SHORT


def _promote_best_run(blocks: list[Block], labels: list[Label]) -> list[Label]:
    """If no block is good, promote the nearly good blocks of the undecided run with most prose."""
    if Label.GOOD in labels:
        return labels
    runs = (
        list(run)
        for _, run in groupby(range(len(labels)), lambda i: labels[i] is Label.BAD)
    )
    prose_runs = ([i for i in run if labels[i] is Label.NEARLY_GOOD] for run in runs)
    best_run = set(
        max(
            prose_runs,
            key=lambda run: _count_prose_chars(blocks[i] for i in run),
            default=(),
        )
    )
    return [Label.GOOD if i in best_run else label for i, label in enumerate(labels)]


def _resolve_labels_by_context(
    blocks: list[Block], labels: list[Label], edge: Label
) -> list[Label]:
    """Resolve undecided labels from their neighbours, assuming ``edge`` beyond both ends."""
    good, in_article = Label.GOOD, edge is Label.GOOD
    labels = [
        (
            (good if good in neighbors else Label.BAD)
            if label is Label.NEARLY_GOOD
            else label
        )
        for label, *neighbors in zip(
            labels, *_find_neighbor_labels(labels, edge), strict=True
        )
    ]
    resolved = []
    for block, label, prev_label, next_label in zip(
        blocks, labels, *_find_neighbor_labels(labels, edge), strict=True
    ):
        if label is not Label.SHORT:
            resolved.append(label)
        elif block.tag == "h1" and in_article:
            resolved.append(good)
        elif block.tag in HEADINGS or block.text.endswith(":"):
            # Headings and lead-ins inherit the label of the content they introduce.
            resolved.append(next_label)
        elif prev_label is next_label:
            resolved.append(prev_label)
        else:
            # At a content boundary, short paragraphs are content but standalone labels are not.
            is_paragraph = block.tag == "p" and not block.link_density
            resolved.append(good if in_article or is_paragraph else Label.BAD)
    return resolved


def _find_neighbor_labels(
    labels: list[Label], edge: Label
) -> tuple[list[Label], list[Label]]:
    """Return the nearest preceding and following good or bad label for each block."""

    def forward_fill(acc: Label, label: Label) -> Label:
        return label if label is Label.GOOD or label is Label.BAD else acc

    prev_labels = list(accumulate(labels, forward_fill, initial=edge))
    next_labels = list(accumulate(reversed(labels), forward_fill, initial=edge))
    return prev_labels[:-1], next_labels[:-1][::-1]
