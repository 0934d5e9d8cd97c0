"""Main text extraction from web pages using tag-path ratios (Wu et al., 2013).

An article's blocks share a few root-to-leaf tag paths and contain long, punctuated text. Character and punctuation
counts are aggregated per path, smoothed over neighbouring paths to retain headings and lists, and combined into one
score. The main text consists of the blocks of every path that scores close to the page's maximum.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from onblocks.llm.arrays import Texts, iter_chunk_ranges
from onblocks.llm.corpus import text_bytes
from onblocks.llm.html_blocks import HEADING_TAGS, TextBlock, Element, parse_blocks

# Clause-ending punctuation in Latin, Arabic, Devanagari and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?\u060c\u061f\u0964\u3001\u3002\uff01\uff0c\uff1f]")

# Elements that structure body text, as opposed to page layout.
_CONTENT_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dl dt figcaption figure li ol p pre table tbody td tfoot th thead tr ul".split()
)

# Decay factors for propagating a ratio between a path and its parent: for content tags or elements inside an article,
# for other elements in the headline's container, and for layout elements.
_THROUGH_PROSE = 0.97
_BESIDE_HEADLINE = 0.75
_THROUGH_LAYOUT = 0.4
# Penalty factor for each landmark that a path lacks but other text has. Applied twice more to user comments.
_OUTSIDE_WEIGHT = 0.1
_BYLINE_CHARS = 40

_OUTPUT_BYTES = 2**22


@dataclass(eq=False, slots=True)
class _Path:
    """A tag path with its enclosing landmarks and aggregate statistics for the blocks directly under it."""

    tag: str
    parent: "_Path | None"
    landmarks: frozenset[str] = frozenset()
    passes: float = _THROUGH_LAYOUT
    is_remark: bool = False
    n_elements: int = 0
    n_blocks: int = 0
    n_chars: int = 0
    link_chars: int = 0
    n_marks: int = 0
    containers: set = field(default_factory=set)
    ratios: Sequence[float] = (0, 0, 0, 0)

    def add(self, block: TextBlock) -> None:
        self.n_blocks += 1
        self.n_chars += len(block.text)
        self.link_chars += 0 if self.tag == "h1" else block.link_chars
        self.n_marks += len(_PUNCTUATION.findall(block.text))
        self.containers.add(block.element.parent)

    def own_ratios(self) -> list[float]:
        """Return the unsmoothed text and punctuation ratios, per block and per container.

        Article paragraphs share a container, whereas each user comment has its own.
        """
        totals = (self.n_chars - self.link_chars, self.n_marks + 1)
        return [
            total / count
            for total in totals
            for count in (self.n_blocks, len(self.containers))
        ]

    def borrow(self, other: "_Path", decay: float) -> None:
        self.ratios = [
            max(ratio, decay * other_ratio)
            for ratio, other_ratio in zip(self.ratios, other.ratios)
        ]

    def score(self) -> float:
        """Return the geometric mean of the ratios, scaled down to zero as link density rises from 50% to 100%."""
        return math.prod(self.ratios) ** (1 / len(self.ratios)) * min(
            1, 2 - 2 * self.link_chars / self.n_chars
        )


def extract_text(
    pages: DataFrame,
    keep_cols: Sequence[str] = ("page_id", "url"),
    threshold: float = 0.5,
) -> DataFrame:
    """Return `keep_cols` and the main `text` extracted from each row's full `html`, without a shuffle.

    Null, empty and boilerplate-only pages yield an empty string. Malformed markup is parsed on a best-effort basis,
    and invalid UTF-8 is replaced with U+FFFD. Every input row, including duplicates, produces one output row. Other
    columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources = Texts.of(batch["html"])
            for start, stop in iter_chunk_ranges(sources.bounds, _OUTPUT_BYTES):
                texts = [
                    extract_main_text(page.decode(errors="replace"), threshold)
                    for page in sources.part(start, stop)
                ]
                yield pa.record_batch(
                    {
                        "kept": batch["kept"][start:stop],
                        "text": pa.array(texts, pa.string()),
                    }
                )

    df = pages.select(
        struct(*keep_cols).alias("kept"), text_bytes("html").alias("html")
    )
    return df.mapInArrow(
        extract_batches, StructType([df.schema["kept"]]).add("text", "string")
    ).select("kept.*", "text")


def extract_main_text(page: str, threshold: float = 0.5) -> str:
    """Return the blocks whose path scores at least `threshold` times the maximum, space-joined in document order."""
    elements, blocks = parse_blocks(page)
    paths, path_by_element = _build_tag_paths(elements)
    blocks = [block for block in blocks if block.element in path_by_element]
    for block in blocks:
        path_by_element[block.element].add(block)
    leaves = [path for path in paths if path.n_blocks]

    _mark_user_comments(paths, leaves)
    landmarks = {
        landmark
        for path in leaves
        if path.tag not in HEADING_TAGS
        for landmark in path.landmarks
    }
    for path in leaves:
        weight = _OUTSIDE_WEIGHT ** (
            len(landmarks - path.landmarks) + 2 * path.is_remark
        )
        path.ratios = [weight * ratio for ratio in path.own_ratios()]
    # A bottom-up and a top-down pass give each path the maximum ratios in the tree, decayed by distance.
    for path in reversed(paths[1:]):
        path.parent.borrow(path, path.passes)
    for path in paths[1:]:
        path.borrow(path.parent, path.passes)

    scores = {path: path.score() for path in leaves}
    min_score = threshold * max(scores.values(), default=0)
    return " ".join(
        block.text
        for block in blocks
        if scores[path_by_element[block.element]] >= min_score > 0
    )


def _build_tag_paths(
    elements: list[Element],
) -> tuple[list[_Path], dict[Element, _Path]]:
    """Return the distinct tag paths, parents first, and the path of each non-boilerplate element with text."""
    root, *descendants = _remove_boilerplate(elements)
    path_by_element = {root: _Path(root.tag, None)}
    paths = {}
    h1_containers = {
        _find_headline_container(element)
        for element in descendants
        if element.tag == "h1"
    }
    for element in descendants:
        parent = path_by_element[element.parent]
        key = (parent, element.tag, element.names, element in h1_containers)
        if key not in paths:
            landmarks = {element.tag} & {"article", "main"} | (
                {"headline"} if element in h1_containers else set()
            )
            paths[key] = _Path(
                element.tag,
                parent,
                parent.landmarks | landmarks,
                _score_propagation_factor(element, parent),
            )
        path_by_element[element] = paths[key]
        paths[key].n_elements += 1
    return [path_by_element[root], *paths.values()], path_by_element


def _remove_boilerplate(elements: list[Element]) -> list[Element]:
    root, *descendants = elements
    in_article = {root: False}
    for element in descendants:
        parent = element.parent
        # An article's header is boilerplate, except for its headline.
        if (
            parent not in in_article
            or not element.n_chars
            or parent.tag == "header"
            and not element.holds_headline
        ):
            continue
        is_article_header = (
            element.tag == "header" and element.holds_headline and in_article[parent]
        )
        if is_article_header or not element.is_furniture(root.n_chars):
            in_article[element] = in_article[parent] or element.tag == "article"
    return list(in_article)


def _mark_user_comments(paths: list[_Path], leaves: list[_Path]) -> None:
    """Flag user comments by structure: repeated containers that each have a short byline followed by longer text."""
    leaves_by_container = {}
    for leaf in leaves:
        for container in (leaf, leaf.parent, leaf.parent and leaf.parent.parent):
            if (
                container
                and container.n_elements > 1
                and container.tag in ("article", "div")
            ):
                leaves_by_container.setdefault(container, []).append(leaf)
    for container, (first, *rest) in leaves_by_container.items():
        has_byline = (
            first.tag not in HEADING_TAGS and first.n_blocks == container.n_elements
        )
        if has_byline and first.n_chars < min(
            _BYLINE_CHARS * first.n_blocks, sum(leaf.n_chars for leaf in rest)
        ):
            container.is_remark, container.passes = True, _THROUGH_LAYOUT
    for path in paths[1:]:
        path.is_remark |= path.parent.is_remark


def _find_headline_container(headline: Element) -> Element:
    """Return the headline's nearest ancestor that is not just a header or a wrapper around it."""
    container = headline.parent
    while container.parent and (
        container.tag in ("header", "hgroup") or container.n_chars == headline.n_chars
    ):
        container = container.parent
    return container


def _score_propagation_factor(element: Element, parent: _Path) -> float:
    is_layout_cell = element.tag == "td" and element.names
    if (
        "article" in parent.landmarks
        and element.tag != "article"
        or element.tag in _CONTENT_TAGS
        and not is_layout_cell
    ):
        return _THROUGH_PROSE
    return _BESIDE_HEADLINE if "headline" in parent.landmarks else _THROUGH_LAYOUT
