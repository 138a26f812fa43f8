"""Extract the main text of web pages by their line-block distribution (Chen, 2010).

Stripping the markup leaves one line per block of text, and blank lines where the layout changes. The text lengths are
summed over a sliding window of lines. Main text appears as a peak in that distribution: a run of non-zero sums that
reaches a threshold. Only the distribution determines what is kept. Link text does not contribute to it, and tags and
labels scale a line's length up or down.
"""

import re
from collections import Counter
from collections.abc import Iterator
from itertools import dropwhile, groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tickmend.llm.frames import text_or_empty
from tickmend.llm.html_blocks import HEADING_TAGS, Block, parse_blocks

_LEGAL_NOTICE = re.compile(
    r"©|(?:copyright|\(c\)) (?:©|\(c\)|[0-9]{4})|all rights reserved", re.IGNORECASE
)
# Per-character weights for the main article, the main section, peripheral content and boilerplate.
_IN_ARTICLE = 100
_IN_MAIN = 4
_BESIDE = 0.05
_IN_FURNITURE = 0.01
# A block counts as a link block if at most this fraction of its text is outside links.
_MAX_LINK_PROSE_RATIO = 0.2


def extract_main_text(
    column: str = "html", window: int = 3, surge_chars: int = 100
) -> Column:
    """Extract the main text of the page in `column`, as blocks in page order joined by `\\n`.

    Character references are decoded, and whitespace within a block is collapsed to one space. A peak is kept if its
    sum over `window` lines reaches `surge_chars`, regardless of other peaks; if none does, the highest is kept.
    Null, empty and textless pages yield an empty string. Each row is processed in full and independently, so
    duplicate rows get the same text and empty input yields empty output.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [page_text(page.as_py(), window, surge_chars) for page in pages],
            pa.string(),
        )

    return extract(make_valid_utf8(text_or_empty(column)))


def page_text(page: str, window: int = 3, surge_chars: int = 100) -> str:
    """Extract the main text of a single page.

    Boilerplate blocks are ordered last, so that an ad does not split the surrounding text. No blank lines are inserted
    after a heading, because it belongs to the text below it.
    """
    blocks = parse_blocks(page)
    scales = list(_compute_block_weights(blocks))
    menu_indices = set(_find_menu_blocks(blocks))
    block_indices, weights, previous = [], [], None
    for idx in sorted(range(len(blocks)), key=lambda idx: scales[idx] < 1):
        block, scale = blocks[idx], scales[idx]
        starts_section = (
            not previous
            or scale != scales[block_indices[-1]]
            or not _is_continuation(previous, block)
        )
        previous = block if scale and idx not in menu_indices else None
        if starts_section or not previous:
            block_indices += [None] * window
            weights += [0] * window
        if previous:
            is_content = (
                not _is_link_block(block)
                or scale == _IN_ARTICLE
                or block.place.tag in HEADING_TAGS
            )
            block_indices.append(idx)
            weights.append(scale * max(block.prose, 1) * is_content)
    content_weights = [
        weight if weight and scales[idx] >= 1 else 0
        for idx, weight in zip(block_indices, weights)
    ]
    threshold = min(
        max(block_sums(content_weights, window), default=0) or surge_chars, surge_chars
    )
    selected_indices = sorted(
        block_indices[line] for line in hills(weights, window, threshold)
    )
    return "\n".join(blocks[idx].text for idx in selected_indices)


def block_sums(weights: list[float], window: int) -> list[float]:
    """Compute the line-block distribution: the sum of `window` consecutive weights starting at each line."""
    return [sum(weights[start : start + window]) for start in range(len(weights))]


def hills(weights: list[float], window: int, threshold: float) -> Iterator[int]:
    """Yield the line indices of each run of positive window sums that reaches `threshold`, skipping leading blanks."""
    for is_positive, run in groupby(
        enumerate(block_sums(weights, window)), key=lambda item: item[1] > 0
    ):
        lines, window_sums = zip(*run)
        if is_positive and max(window_sums) >= threshold:
            yield from dropwhile(lambda line: not weights[line], lines)


def _is_link_block(block: Block) -> bool:
    return block.prose <= _MAX_LINK_PROSE_RATIO * len(block.text)


def _is_continuation(previous: Block, block: Block) -> bool:
    return (
        block.place.region == previous.place.region
        or previous.place.tag in HEADING_TAGS
    )


def _find_menu_blocks(blocks: list[Block]) -> Iterator[int]:
    """Yield the indices of consecutive link blocks in one region that together contain more than one link."""
    for (is_link, _), run in groupby(
        enumerate(blocks),
        key=lambda item: (_is_link_block(item[1]), item[1].place.region),
    ):
        indices, run_blocks = zip(*run)
        if is_link and sum(block.n_links for block in run_blocks) > 1:
            yield from indices


def _compute_block_weights(blocks: list[Block]) -> Iterator[float]:
    """Yield each block's per-character weight. User comments get zero, as they can be as long as any article."""
    content_blocks = [block for block in blocks if not block.place.box.is_furniture]
    has_main = any(block.place.in_main for block in content_blocks)
    main_articles = _find_main_articles(
        [block for block in content_blocks if block.place.in_main == has_main]
    )
    for text, _, _, place in blocks:
        in_main_article = place.article in main_articles
        is_peripheral = (
            main_articles or place.article is not None or place.in_main != has_main
        )
        scale = (
            _IN_ARTICLE
            if in_main_article
            else _BESIDE if is_peripheral else _IN_MAIN if place.in_main else 1
        )
        is_boilerplate = (
            place.box.is_furniture or not in_main_article and _LEGAL_NOTICE.match(text)
        )
        yield (
            0
            if place.box.is_comment
            else min(scale, 1) * _IN_FURNITURE if is_boilerplate else scale
        )


def _find_main_articles(content_blocks: list[Block]) -> set[int]:
    """Return the articles with at least half the prose of the longest article or region, which excludes teasers.

    An article with an `h1` heading needs only a tenth, unless there is also an `h1` outside any article.
    """
    prose_lengths, articles_with_h1 = Counter(), set()
    for block in content_blocks:
        article = block.place.article
        prose_lengths[
            article, block.place.region if article is None else None
        ] += block.prose
        articles_with_h1 |= {article} if block.place.tag == "h1" else set()
    max_length = max(prose_lengths.values(), default=0)
    min_ratios = {
        article: (
            0.1 if article in articles_with_h1 and None not in articles_with_h1 else 0.5
        )
        for article, _ in prose_lengths
    }
    return {
        article
        for article in min_ratios
        if article is not None
        and prose_lengths[article, None] >= min_ratios[article] * max_length
    }
