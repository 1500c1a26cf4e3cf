"""Extract the main text of web pages by composite text density, without a shuffle.

The metric is from Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011).
"""

from __future__ import annotations

import math
import re
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from salestally.llm.html_blocks import CONTAINER_TAGS, TEXT_TAGS, Block, parse_page
from salestally.llm.html_furniture import mark_boilerplate
from salestally.llm.html_names import HEADINGS
from salestally.session import add_package_to_worker_path

# Tags that hold only part of an article, never the whole text.
PART_TAGS = TEXT_TAGS - {"table"} | {"section", "li", "dd"}
# Matches the typical first or last line of an ad or user comment.
BOILERPLATE_LINE_PATTERN = re.compile(
    r"(?:ad|advert|advertisement|sponsored(?: content| link| by .{1,40})?)(?::.*)?"
    r"|.{1,40} (?:says|wrote|commented|replied)(?: on .{1,30})?:?|reply",
    re.IGNORECASE,
)


class Densities(NamedTuple):
    """Per-block density and best subtree, the path from the best block to the body, and the content threshold."""

    of: dict[Block, float]
    best: dict[Block, Block]
    path: list[Block]
    threshold: float


def extract_main_text(
    pages: DataFrame, html_column: str = "html", text_column: str = "text"
) -> DataFrame:
    """Add each page's main text as ``text_column``, with one block per line in document order.

    Character references are decoded and whitespace within a block is collapsed. Scripts, styles,
    hidden elements and anything marked up as a menu, header, footer, sidebar, notice, ad, form or
    comment are dropped, as are containers under a heading like "3 Comments". Text density then
    locates the article and any boilerplate inside it, so pages without semantic markup also work.
    The whole page is parsed regardless of length or nesting depth.

    A null or empty page, or one without an article, yields an empty string. Density ties go to the
    earlier block. Rows are processed independently, an existing ``text_column`` is overwritten,
    and empty input returns an empty DataFrame.
    """
    add_package_to_worker_path(pages.sparkSession)

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(html.as_py() or "") for html in html_batch),
            pa.string(),
            size=len(html_batch),
        )

    return pages.withColumn(text_column, extract(html_column))


def extract_page_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = parse_page(html)
    mark_boilerplate(page.blocks)
    densities = measure_densities(page.blocks)
    roots = _find_content_roots(densities)
    boilerplate = _find_boilerplate_containers(page.blocks, densities)
    content = set()
    for block in page.blocks:
        if block.is_furniture or block.parent in boilerplate:
            boilerplate.add(block)
        elif (block in roots or block.parent in content) and block not in boilerplate:
            content.add(block)
    return "\n".join(text for block, text in page.runs if block in content)


def measure_densities(blocks: list[Block]) -> Densities:
    """Roll up block counts in place, compute densities and find the block with the highest child density sum.

    That block is assumed to be content, so the minimum density on its path to the body becomes the
    content threshold. Boilerplate text is counted as link text so that it scores as noise.
    """
    body = blocks[0]
    for block in reversed(blocks[1:]):
        if block.is_furniture:
            block.link_chars = block.chars
        block.parent.chars += block.chars
        block.parent.link_chars += block.link_chars
        block.parent.links += block.links
        block.parent.tags += block.tags + 1
    density = {block: composite_density(block, body) for block in blocks}
    density_sums = {}
    best_subtree = {}
    for block in reversed(blocks):
        density_sums[block] = _own_density_sum(block, body) + sum(
            density[child] for child in block.children
        )
        # Break ties in favor of descendants so that wrappers are not selected.
        best_subtree[block] = max(
            [*(best_subtree[child] for child in block.children), block],
            key=density_sums.get,
        )
    path = [best_subtree[body]]
    while path[-1].parent:
        path.append(path[-1].parent)
    return Densities(density, best_subtree, path, min(map(density.get, path)))


def composite_density(block: Block, body: Block) -> float:
    """Return characters per tag, weighted up for a low share of link text and link tags relative to the page."""
    if block.chars <= block.link_chars:
        return 0.0
    tag_count = max(block.tags, 1)
    link_noise = block.chars / (block.chars - block.link_chars) * block.link_chars
    page_noise = max(body.link_chars, 1) / body.chars * block.chars
    inverse_link_ratio = (
        block.chars / max(block.link_chars, 1) * tag_count / max(block.links, 1)
    )
    return (
        block.chars
        / tag_count
        * math.log(inverse_link_ratio + 1, math.log(link_noise + page_noise + math.e))
    )


def _own_density_sum(block: Block, body: Block) -> float:
    """Return the density sum of a block's direct text, treating each text run as an extra child."""
    direct_text = Block(
        "text", chars=block.chars, link_chars=block.link_chars, links=block.links
    )
    for child in block.children:
        direct_text.chars -= child.chars
        direct_text.link_chars -= child.link_chars
        direct_text.links -= child.links
    direct_text.tags = max(direct_text.links, block.runs)
    return block.runs * composite_density(direct_text, body)


def _find_content_roots(densities: Densities) -> set[Block]:
    """Return the roots of the content subtrees.

    A block contributes its best subtree if it and all its ancestors meet the threshold. If the
    article is marked up explicitly, the search is limited to that element. Titles, short paragraphs
    and short sections fall below the threshold, so they are included with the adjacent content.
    """
    path = densities.path
    scope = next(block for block in path if block.tag in ("article", "main", "body"))
    path = path[: path.index(scope) + 1]
    roots, stack = {path[0]}, [scope]
    while stack:
        block = stack.pop()
        if densities.of[block] >= densities.threshold and block.children:
            # Treat an isolated leaf block outside the article as a notice, regardless of density.
            roots.add(
                densities.best[block] if densities.best[block].children else path[0]
            )
            stack.extend(block.children)
    for parent in {root.parent for root in roots if root is not scope}:
        roots.update(child for child in parent.children if child.tag in TEXT_TAGS)

    # The title may be directly under an ancestor of the content or in a sibling container.
    siblings = path[1].children if len(path) > 2 else []
    roots.update(
        child
        for block in (*path, *siblings)
        for child in block.children
        if child.tag == "h1"
    )
    for inner, outer in pairwise(path):
        starts_with_heading = outer.children[0].tag in HEADINGS
        if outer.tag == "article" or (
            outer.tag != "body" and (inner.tag in PART_TAGS or starts_with_heading)
        ):
            roots.add(outer)
        elif inner.tag == "section":
            roots.update(child for child in outer.children if child.tag == "section")
    return roots


def _find_boilerplate_containers(
    blocks: list[Block], densities: Densities
) -> set[Block]:
    """Find boilerplate containers and lists that the markup does not identify as such.

    These either fall below the density threshold and have links outside any sentence, as menus and
    ads do, or look like an ad or a user comment.
    """
    standalone_link_counts, boilerplate = {}, set()
    for block in reversed(blocks):
        direct_link_count = block.links - sum(child.links for child in block.children)
        for previous, child in pairwise([None, *block.children]):
            if child.tag in CONTAINER_TAGS or child.tag in ("ul", "ol"):
                is_link_noise = (
                    densities.of[child] < densities.threshold
                    and standalone_link_counts[child]
                )
                if _has_boilerplate_text(child) or (
                    is_link_noise and not _is_text_continuation(child, previous)
                ):
                    boilerplate.add(child)
                standalone_link_counts[child] = 0
        is_sentence = (
            block.tag not in CONTAINER_TAGS or block.text.endswith(".")
        ) and 2 * block.link_chars < block.chars
        is_exempt = (
            is_sentence
            or block.tag in HEADINGS
            or block.tag in ("table", "figure")
            or block.is_furniture
        )
        standalone_link_counts[block] = (
            0
            if is_exempt
            else direct_link_count
            + sum(standalone_link_counts[child] for child in block.children)
        )
    return boilerplate - set(densities.path)


def _has_boilerplate_text(block: Block) -> bool:
    child_tags = {child.tag for child in block.children}
    if block.tag == block.parent.tag == "article":
        # By HTML convention a nested article is a comment. One with a heading is treated as content.
        return child_tags.isdisjoint(HEADINGS)
    candidates = [block, *block.children[:1], *block.children[-1:]]
    is_quotation = "blockquote" in child_tags or block.parent.tag == "blockquote"
    return (
        block.tag == "div"
        and not is_quotation
        and any(
            BOILERPLATE_LINE_PATTERN.fullmatch(candidate.text)
            for candidate in candidates
        )
    )


def _is_text_continuation(block: Block, before: Block | None) -> bool:
    """Return whether a container or list continues the article text.

    A container needs a heading or multiple paragraphs. A list must be nested in a list item, or
    follow a subheading or text ending in a colon.
    """
    if block.tag in CONTAINER_TAGS:
        child_tags = [child.tag for child in block.children]
        return not HEADINGS.isdisjoint(child_tags) or child_tags.count("p") > 1
    return block.parent.tag == "li" or bool(
        before and (before.tag in HEADINGS - {"h1"} or before.text.endswith(":"))
    )
