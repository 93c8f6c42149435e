"""Main-text extraction by text-to-tag ratios (Weninger, Hsu and Han, 2010)."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from smeltery.llm.columns import make_batched_udf
from smeltery.llm.html_lines import HEADING_TAGS, Line, DomContext, parse_html_lines
from smeltery.llm.texts import as_strings

_PROSE_TAGS = HEADING_TAGS | {"p", "blockquote", "pre"}
_MIN_NON_LINK_FRACTION = 0.25
_MIN_FRACTION_OF_LONGEST_ARTICLE = 0.2


def extract_main_text(
    pages: DataFrame, *, html: str = "html", text: str = "text", sigma: float = 1.0
) -> DataFrame:
    """Add the main text of each page as the column ``text``; see :func:`main_text`.

    Rows are processed independently, with no shuffle. Null, empty and boilerplate-only pages
    produce an empty string. Unclosed, misnested and truncated markup is tolerated.
    """
    if sigma <= 0:
        raise ValueError("the smoothing width is positive")

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page, sigma) for page in as_strings(batch)], pa.string()
        )

    return pages.withColumn(text, make_batched_udf(extract_batch, "string")(html))


def main_text(html: str, sigma: float = 1.0) -> str:
    """Return the content blocks in page order, joined by blank lines, with whitespace collapsed.

    Each block is a line scored by its text-to-tag ratio. The ratio excludes link text and
    boilerplate (elements marked up as menus, adverts, comments and so on). The ratios are smoothed
    with a Gaussian of ``sigma`` lines and split into two clusters. Lines in the upper cluster
    identify the content regions, which are kept along with their short lines.
    """
    lines = parse_html_lines(html)
    is_candidate = _find_candidate_lines(lines)
    if not is_candidate.any():
        return ""
    ratios = np.log1p([line.plain / max(line.tags, 1) for line in lines]) * is_candidate
    smoothed = smooth(ratios, sigma) * (ratios > 0)
    is_dense = smoothed > cluster_threshold(smoothed)
    return "\n\n".join(
        lines[i].text for i in _select_region_lines(lines, is_dense, is_candidate)
    )


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted_sum = np.convolve(values, kernel)
    total_weight = np.convolve(np.ones(len(values)), kernel)
    return weighted_sum[radius:-radius] / total_weight[radius:-radius]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the boundary between two k-means clusters, with the lower centroid fixed at zero.

    Fixing the centroid prevents a page that is all content from being split in two.
    """
    threshold = 0.0
    while (upper := values[values > threshold]).size and (
        midpoint := upper.mean() / 2
    ) > threshold:
        threshold = midpoint
    return threshold


def _find_candidate_lines(lines: list[Line]) -> np.ndarray:
    """Return a mask of the non-boilerplate lines that are prose or not mostly links."""
    content_ctx = _find_content_context(lines)
    return np.array(
        [
            line.place.furniture
            <= (
                content_ctx.furniture
                if line.place.wrapper == content_ctx.wrapper
                else 0
            )
            and (
                line.place.block in _PROSE_TAGS
                or line.plain >= _MIN_NON_LINK_FRACTION * len(line.text)
            )
            for line in lines
        ],
        bool,
    )


def _find_content_context(lines: list[Line]) -> DomContext:
    """Return the context of content wrapped in a form or misleading class, else the root context.

    If there is no text outside boilerplate, any article qualifies. If there is, or there is no
    article, a headline is required whose wrapper contains several paragraphs and more text than
    is found outside boilerplate.
    """
    unwrapped_lines = [
        line for line in lines if line.plain and not line.place.furniture
    ]
    if any(
        line.place.article or line.place.block in _PROSE_TAGS
        for line in unwrapped_lines
    ):
        return DomContext()
    unwrapped_chars = sum(line.plain for line in unwrapped_lines)
    paragraph_counts = Counter()
    char_counts = Counter()
    for line in lines:
        paragraph_counts[line.place.wrapper] += line.place.block == "p"
        char_counts[line.place.wrapper] += line.plain

    def is_content(ctx: DomContext) -> bool:
        is_headline = ctx.block == "h1" and (
            ctx.article > 0 or ctx.furniture == ctx.forms
        )
        has_body = (
            paragraph_counts[ctx.wrapper] > 1
            and char_counts[ctx.wrapper] > unwrapped_chars
        )
        return is_headline and has_body or ctx.article > 0 and not unwrapped_lines

    contexts = filter(is_content, (line.place for line in lines))
    return min(contexts, key=lambda ctx: ctx.furniture, default=DomContext())


def _select_region_lines(
    lines: list[Line], is_dense: np.ndarray, is_candidate: np.ndarray
) -> list[int]:
    """Return the indices of candidate lines in the regions that contain text-dense lines.

    Articles containing dense lines take precedence, followed by the page's main element. The
    fallback is the range from the first dense line to the last, expanded to cover their containers
    and any immediately preceding headings.
    """
    candidates = np.flatnonzero(is_candidate).tolist()
    seeds = np.flatnonzero(is_dense).tolist()
    if not seeds:
        return []
    article_sizes = Counter()
    for i in seeds:
        article_sizes[lines[i].place.article] += lines[i].plain
    min_size = _MIN_FRACTION_OF_LONGEST_ARTICLE * max(article_sizes.values())
    if article_ids := {
        article
        for article, size in article_sizes.items()
        if article and size >= min_size
    }:
        return [i for i in candidates if lines[i].place.article in article_ids]
    if any(lines[i].place.in_main for i in seeds):
        return [i for i in candidates if lines[i].place.in_main]

    container_ids = {lines[i].place.division for i in seeds}
    region_indices = [i for i in candidates if lines[i].place.division in container_ids]
    first, last = region_indices[0], region_indices[-1]
    while (
        first
        and is_candidate[first - 1]
        and lines[first - 1].place.block in HEADING_TAGS
    ):
        first -= 1
    return [i for i in candidates if first <= i <= last]
