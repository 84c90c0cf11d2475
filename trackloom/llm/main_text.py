"""Main text extraction from web pages using tag ratios (Weninger, Hsu and Han, "CETR", 2010).

1. Compute each line's *text-to-tag ratio*. Links do not count as text, and neither does content
   that the page marks as a menu, advert, comment or other boilerplate.
2. Smooth the ratios with a Gaussian kernel, so that each line's score reflects its neighbors.
3. Find the threshold between sparse and dense lines with two-means clustering.
4. Expand the dense lines to their *region*: the element that contains most of them. This recovers
   its headings and short paragraphs, and excludes unrelated prose elsewhere.
5. Merge in the other dense containers under the same ancestor, as an article may span several.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from trackloom.llm.corpus import sanitize_text
from trackloom.llm.html_lines import HEADING_TAGS, Element, Line, parse_lines

# Standard deviation of the smoothing kernel, in lines.
SIGMA = 1.0

# Score multiplier for a candidate whose text directly follows the page title.
_TITLE_BONUS = 4

# A neighboring container with fewer characters is a label, such as "All rights reserved".
_MAX_LABEL_CHARS = 60


def extract_main_text(pages: DataFrame, sigma: float = SIGMA) -> DataFrame:
    """Add a ``blocks`` column with the main text of each page's ``html``, in document order.

    Character references are decoded, and whitespace in a block is collapsed to single spaces. A
    null or empty page has no blocks. Long and malformed pages are parsed in full. Rows are
    processed independently without a shuffle, so duplicates and nulls in other columns have no
    effect. An existing ``blocks`` column is replaced. Empty input produces empty output.
    """

    @arrow_udf("array<string>")
    def extract_blocks_udf(html: pa.Array) -> pa.Array:
        extracted = (extract_main_blocks(page.as_py(), sigma) for page in html)
        return pa.array(extracted, pa.list_(pa.string()), size=len(html))

    return pages.withColumn("blocks", extract_blocks_udf(sanitize_text("html")))


def extract_main_blocks(html: str, sigma: float = SIGMA) -> list[str]:
    """Return the main text blocks of one page, from all the containers that the text spans."""
    lines, elements = parse_lines(html)
    boilerplate = _expand_descendants(
        elements, {e for e in elements if _is_boilerplate(e, elements[0])}
    )
    prose_chars = np.array(
        [
            0 if line.element in boilerplate else _count_prose_chars(line)
            for line in lines
        ]
    )
    if not prose_chars.any():
        return []
    # Use a log scale so that one huge paragraph does not make all the others look sparse.
    ratios = np.log1p(prose_chars / np.maximum([line.tags for line in lines], 1))
    smoothed = gaussian_smooth(ratios, sigma)
    threshold = min(two_means_threshold(smoothed), smoothed[prose_chars > 0].max())
    dense_chars = np.where(smoothed >= threshold, prose_chars, 0)
    container_of = {}
    for element in elements:
        container_of[element] = (
            element if element.is_container else container_of[element.parent]
        )
    main_roots = _find_main_region(
        elements, lines, container_of, prose_chars, dense_chars
    )
    region = _remove_asides(elements, main_roots)
    outside_lines = [
        line for line in compress(lines, dense_chars) if line.element not in region
    ]
    if outside_lines:
        ancestor = _find_common_container(
            elements, lines, container_of, prose_chars, main_roots
        )
        link_lines = [
            line
            for line in lines
            if _is_link_heavy(line) and line.element not in boilerplate
        ]
        continuations = _find_continuation_containers(
            outside_lines, link_lines, container_of, main_roots, ancestor
        )
        continuations &= _expand_descendants(elements, {ancestor})
        # Enclosing containers contribute only their own paragraphs, not every nested container.
        enclosing = {
            container
            for container in continuations
            if container is ancestor or container.is_page
        }
        direct_elements = {
            element for element in elements if container_of[element] in enclosing
        }
        region |= _remove_asides(elements, continuations - enclosing)
        region |= direct_elements - _expand_descendants(
            elements, filter(_is_aside, direct_elements - enclosing)
        )
    return [
        line.text
        for line, n in zip(lines, prose_chars, strict=True)
        if n and line.element in region
    ]


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply Gaussian smoothing, renormalizing the kernel at the array boundaries."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    weighted = np.convolve(values, kernel) / np.convolve(np.ones(len(values)), kernel)
    return weighted[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper two-means cluster, with the lower centroid fixed at 0.

    Fixing that centroid prevents a page that is all text from being split in two.
    """
    descending = np.sort(values)[::-1]
    return descending[
        np.argmax(np.cumsum(descending) ** 2 / np.arange(1, len(descending) + 1))
    ]


def _is_boilerplate(element: Element, page: Element) -> bool:
    """Return whether an element is marked as boilerplate and is not a content wrapper.

    Regardless of its name, an element is a wrapper if it contains the title and most of the text.
    So is a ``form`` or ``div`` that contains nearly all lines of an untitled page.
    """
    wraps_article = element.holds_lead and 2 * element.characters > page.characters
    wraps_page = element.tag in ("form", "div") and element.lines > max(
        0.9 * page.lines, 4
    )
    return element.looks_like_furniture and not (
        wraps_article or (wraps_page and not page.holds_lead)
    )


def _is_aside(element: Element) -> bool:
    """Return whether a box in the region is side content that smoothing did not filter out.

    This covers teasers, detected by link density, and any box next to text at the page's top level.
    """
    has_high_link_density = (
        4 * element.link_characters > element.characters and element.tag != "td"
    )
    return (
        element.is_box
        and not element.holds_lead
        and (has_high_link_density or element.parent.is_page)
    )


def _is_link_heavy(line: Line) -> bool:
    return 3 * line.link_characters > 2 * len(line.text)


def _count_prose_chars(line: Line) -> int:
    """Count a line's non-link characters. Headings count in full, other link-heavy lines as 0."""
    element = line.element
    if element.tag in HEADING_TAGS or (
        element.parent and element.parent.tag in HEADING_TAGS
    ):
        return len(line.text)
    non_link_chars = len(line.text) - line.link_characters
    return non_link_chars if 3 * non_link_chars >= len(line.text) else 0


def _find_main_region(
    elements: Sequence[Element],
    lines: Sequence[Line],
    container_of: Mapping,
    prose_chars: np.ndarray,
    dense_chars: np.ndarray,
) -> set[Element]:
    """Return the root elements of the largest part of the main text.

    An article or main landmark takes precedence even if it is not dense, unless it is small and
    lacks the title, in which case it is treated as a teaser.
    """
    landmark_of = {None: None}
    for element in elements:
        landmark_of[element] = (
            element if element.landmark else landmark_of[element.parent]
        )

    landmark = _select_top_candidate(
        lines, landmark_of, dense_chars
    ) or _select_top_candidate(lines, landmark_of, prose_chars)
    if (
        landmark
        and not landmark.holds_lead
        and 5 * landmark.characters < prose_chars.sum()
    ):
        landmark = None
    if landmark and landmark.landmark == "article":
        return {landmark}
    if landmark:
        in_landmark = np.array(
            [landmark_of[line.element] is landmark for line in lines]
        )
        dense_chars = (
            dense_chars * in_landmark
            if dense_chars[in_landmark].any()
            else prose_chars * in_landmark
        )

    best_key = _select_top_candidate(
        lines,
        {e: _sibling_group_key(container) for e, container in container_of.items()},
        dense_chars,
    )
    roots = [element for element in elements if _sibling_group_key(element) == best_key]
    if roots[0].is_page:
        return {element for element in elements if element.is_page}
    parent_container = container_of[roots[0].parent]
    return {
        *roots,
        *(e for e in elements if e.tag == "h1" and container_of[e] is parent_container),
    }


def _find_common_container(
    elements: Sequence[Element],
    lines: Sequence[Line],
    container_of: Mapping,
    prose_chars: np.ndarray,
    main_roots: set[Element],
) -> Element:
    """Return the nearest container enclosing ``main_roots`` that has more text and the title.

    The search also stops at the main landmark, and falls back to the page.
    """
    page, subtree_chars = elements[0], Counter()
    for line, n_chars in zip(lines, prose_chars.tolist(), strict=True):
        subtree_chars[line.element] += n_chars
    for element in reversed(elements):
        subtree_chars[element.parent] += subtree_chars[element]
    containers = [
        element
        for element in elements
        if element in main_roots and element.is_container
    ]
    ancestor = containers[0]
    region_chars = sum(subtree_chars[container] for container in containers)
    while not ancestor.is_page:
        has_title = ancestor.holds_lead or not page.holds_lead
        if ancestor.landmark == "main" or (
            subtree_chars[ancestor] > region_chars and has_title
        ):
            return ancestor
        ancestor = container_of[ancestor.parent]
    return page


def _find_continuation_containers(
    dense_lines: Sequence[Line],
    link_lines: Sequence[Line],
    container_of: Mapping,
    main_roots: set[Element],
    ancestor: Element,
) -> set[Element]:
    """Return the containers of ``dense_lines`` outside ``main_roots`` that continue the main text.

    Comments and teasers are excluded, detected by having a link line for each text line. So are
    labels, unnamed containers next to a titled one, and content that the page marks as separate.
    """
    char_counts = Counter()
    paragraph_counts = Counter()
    for line in dense_lines:
        char_counts[container_of[line.element]] += len(line.text)
        paragraph_counts[container_of[line.element]] += not _is_link_heavy(line)
    paragraph_counts -= Counter(container_of[line.element] for line in link_lines)
    is_article = any(element.landmark == "article" for element in main_roots)
    has_title = any(element.holds_lead for element in main_roots)
    has_titled_container = any(
        element.holds_lead and element.is_container for element in main_roots
    )
    max_root_chars = max(element.characters for element in main_roots)

    def is_continuation(container: Element) -> bool:
        if container.landmark == "article":
            return (
                is_article
                or container.holds_lead
                or 5 * container.characters >= max_root_chars
            )
        if container.holds_lead and not has_title and not container.is_page:
            return True
        is_unnamed = (
            container.tag in ("div", "td")
            and not container.classes
            and container is not ancestor
        )
        if (is_article and ancestor.is_page) or (has_titled_container and is_unnamed):
            return False
        return char_counts[container] >= _MAX_LABEL_CHARS

    return set(filter(is_continuation, paragraph_counts))


def _select_top_candidate(
    lines: Sequence[Line], candidate_of: Mapping, char_counts: np.ndarray
) -> object | None:
    """Return the candidate with the most text, boosting any whose text directly follows a title."""
    totals = Counter()
    boosted = set()
    after_title = False
    for line, n_chars in zip(lines, char_counts.tolist(), strict=True):
        candidate = candidate_of[line.element]
        if n_chars and candidate:
            totals[candidate] += n_chars
        if after_title:
            boosted.add(candidate)
        after_title = line.element.tag == "h1"
    scores = {
        candidate: n * (_TITLE_BONUS if candidate in boosted else 1)
        for candidate, n in totals.items()
    }
    return max(scores, key=scores.get, default=None)


def _sibling_group_key(element: Element) -> object:
    """Return a key that groups sibling sections, or siblings with the same tag and classes."""
    if element.classes or element.tag == "section":
        return element.parent, element.tag, element.classes
    return element


def _remove_asides(elements: Sequence[Element], roots: set[Element]) -> set[Element]:
    expanded = _expand_descendants(elements, roots)
    return expanded - _expand_descendants(elements, filter(_is_aside, expanded - roots))


def _expand_descendants(
    elements: Sequence[Element], roots: Iterable[Element]
) -> set[Element]:
    expanded = set(roots)
    for element in elements:
        if element.parent in expanded:
            expanded.add(element)
    return expanded
