"""Main content extraction from web pages using text-to-tag ratios (based on Weninger, Hsu and Han, 2010).

Each line is scored by the ratio of its non-link text length to its tag count; lines marked up as boilerplate score
zero. The ratios are smoothed with a Gaussian kernel and split into a sparse and a dense cluster. The region with
the most dense text is selected as the article and extracted in full, so that its short paragraphs are not lost.
"""

from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length, struct

from ratewake.llm.corpus import read_repartitioned
from ratewake.llm.html_lines import HEADING_TAGS, Line, Region, parse_lines
from ratewake.llm.rows import text_or_empty, with_struct_fields

# Standard deviation of the Gaussian kernel, in lines.
SMOOTHING = 1.0

# Weight multiplier for dense text, applied once if its container is marked up as content and once if it has a headline.
_FAVOUR = 4

# A region with no headline and at most this many dense lines is treated as a fragment of the article.
_MAX_FRAGMENT_LINES = 2

# A line is treated as a link list if its fraction of link text exceeds this threshold.
_LINK_DENSITY_THRESHOLD = 0.6
_LINKED_PARAGRAPH_TAG_COUNT = 4


def _flag_boilerplate(lines: Sequence[Line]) -> list[bool]:
    """Return a mask of the lines that the page's markup identifies as boilerplate.

    Boilerplate markup is ignored on elements that only wrap the article, such as a form around the whole page.
    If the headline is inside an element marked up as content, everything outside that element is boilerplate.
    """
    char_counts: Counter[Region | None] = Counter()
    for line in lines:
        char_counts[line.furniture] += len(line.text) - line.link_chars

    def wraps_article(region: Region) -> bool:
        return (
            region.has_main
            or region.has_headline
            and not region.is_header
            and char_counts[region] > 2 * char_counts[None]
        )

    flags = [
        line.furniture is not None and not wraps_article(line.furniture)
        for line in lines
    ]
    headline_containers = {
        line.container
        for line, flag in zip(lines, flags)
        if line.block == "h1" and not flag
    }
    if articles := {
        container
        for container in headline_containers
        if container.declared == "article"
    }:
        return [
            flag or line.container not in articles for line, flag in zip(lines, flags)
        ]
    if any(container.declared for container in headline_containers):
        return [flag or not line.container.declared for line, flag in zip(lines, flags)]
    return flags


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth values with a Gaussian kernel, padding the edges by repeating the first and last value."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = values.take(np.arange(-radius, len(values) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def dense_cluster_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values in the upper of two k-means clusters, with the lower centroid fixed at zero.

    Fixing the centroid avoids splitting a page that contains only article text.
    """
    dense_mask = values >= values.max() / 2
    while (
        expanded_mask := values >= values[dense_mask].mean() / 2
    ).sum() > dense_mask.sum():
        dense_mask = expanded_mask
    return dense_mask


def _densest_sibling_lines(
    lines: Sequence[Line], dense_indices: Sequence[int]
) -> list[int]:
    """Return the dense line indices of the sibling containers with the most dense text. Ties go to the first group."""
    weights: Counter[tuple] = Counter()
    for line in (lines[i] for i in dense_indices):
        num_boosts = bool(line.container.declared) + line.container.has_headline
        weights[line.family] += (len(line.text) - line.link_chars) * _FAVOUR**num_boosts
    best_family = max(weights, key=weights.get)
    return [i for i in dense_indices if lines[i].family == best_family]


def _expand_region(
    region: range, lines: Sequence[Line], should_include: Callable[[int], bool]
) -> range:
    start, stop = region.start, region.stop
    while start > 0 and should_include(start - 1):
        start -= 1
    while stop < len(lines) and should_include(stop):
        stop += 1
    return range(start, stop)


def _article_range(
    lines: Sequence[Line], is_boilerplate: Sequence[bool], dense_mask: np.ndarray
) -> range:
    """Return the line range of the densest containers, expanded while it covers only a fragment of the article."""
    dense_indices = np.flatnonzero(dense_mask).tolist()
    headline_indices = [
        i
        for i, line in enumerate(lines)
        if line.block == "h1" and not is_boilerplate[i]
    ]

    def count_in_range(indices: list[int], start: int, stop: int) -> int:
        return bisect_left(indices, stop) - bisect_left(indices, start)

    def is_directly_within(wrapper: Region, i: int) -> bool:
        return wrapper in (lines[i].container, lines[i].container.parent)

    seed_indices = _densest_sibling_lines(lines, dense_indices)
    container = lines[seed_indices[0]].container
    if not container.parent:
        return _expand_region(
            range(seed_indices[0], seed_indices[-1] + 1),
            lines,
            lambda i: lines[i].container is container,
        )
    region = range(container.first, lines[seed_indices[-1]].container.end)
    while not container.declared and not count_in_range(
        headline_indices, region.start, region.stop
    ):
        parent = container.parent
        if (
            count_in_range(dense_indices, region.start, region.stop)
            > _MAX_FRAGMENT_LINES
        ):
            if parent.parent and count_in_range(
                headline_indices, parent.first, region.start
            ):
                # Include lines that share a wrapper with the headline, but not more deeply nested ones such as comments.
                return _expand_region(
                    range(parent.first, region.stop),
                    lines,
                    partial(is_directly_within, parent),
                )
            break
        if not parent.parent:
            return _expand_region(
                region, lines, lambda i: dense_mask[i] or lines[i].container is parent
            )
        container, region = parent, range(parent.first, parent.end)
    return region


def main_text(html: str, smoothing: float = SMOOTHING) -> str:
    """Return the text blocks of a page's article joined by newlines, or an empty string if there is no article."""
    lines = parse_lines(html)
    is_boilerplate = _flag_boilerplate(lines)
    ratios = np.array(
        [(len(line.text) - line.link_chars) / max(line.tags, 1) for line in lines]
    )
    ratios[is_boilerplate] = 0
    if not ratios.any():
        return ""
    # Use a log scale so that one very long paragraph does not push all others into the sparse cluster.
    dense_mask = ratios > 0
    dense_mask[dense_mask] = dense_cluster_mask(
        np.log1p(gaussian_smooth(ratios, smoothing))[dense_mask]
    )
    region = _article_range(lines, is_boilerplate, dense_mask)

    def is_link_list(line: Line) -> bool:
        is_prose = (
            line.block in HEADING_TAGS
            or line.block == "p"
            and line.tags <= _LINKED_PARAGRAPH_TAG_COUNT
        )
        return (
            line.link_chars > _LINK_DENSITY_THRESHOLD * len(line.text) and not is_prose
        )

    def is_headline_candidate(i: int) -> bool:
        """Check for an article h1. A header counts only inside the region, since the page header names the site."""
        boilerplate = lines[i].furniture
        return lines[i].block == "h1" and (
            not is_boilerplate[i]
            or i in region
            and boilerplate
            and boilerplate.is_header
        )

    article = [
        lines[i] for i in region if not is_boilerplate[i] and not is_link_list(lines[i])
    ]
    if article and all(line.block != "h1" for line in article):
        article = [lines[i] for i in range(region.stop) if is_headline_candidate(i)][
            -1:
        ] + article
    return "\n".join(line.text for line in article)


def extract_main_text(
    pages_df: DataFrame, *, html: str = "html", smoothing: float = SMOOTHING
) -> DataFrame:
    """Add a ``text`` column with the :func:`main_text` of each full page. Does not shuffle.

    Null, empty and boilerplate-only pages produce an empty string, and text without markup is a single block.
    Malformed HTML is parsed on a best-effort basis. Duplicate rows get identical results.
    """

    @arrow_udf("string")
    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(page.as_py(), smoothing) for page in batch], batch.type
        )

    return with_struct_fields(
        pages_df, struct(extract(text_or_empty(html)).alias("text"))
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article text and its length in code points."""
    extracted_df = extract_main_text(read_repartitioned(spark, data_dir, "pages"))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
