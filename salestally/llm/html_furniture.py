"""Classifies page blocks as boilerplate based on their element names, headings and position in the tree."""

from __future__ import annotations

import re
from collections import Counter

from salestally.llm.html_blocks import TEXT_TAGS, Block
from salestally.llm.html_names import (
    BOILERPLATE_TAGS,
    HEADINGS,
    BoilerplateSignal,
    tokenize_name,
)

# Headings that introduce user comments or related articles.
APPENDIX_HEADING = re.compile(
    r"(?:(?:\d+|no|readers?|user) )?(?:comments?|responses|replies)(?: \(\d+\))?:?"
    r"|(?:leave|post|add) a (?:comment|reply)|(?:related|more|popular|recent) (?:articles|posts|stories):?",
    re.IGNORECASE,
)


def mark_boilerplate(blocks: list[Block]) -> None:
    """Set ``is_furniture`` on a page's boilerplate blocks. Block counts must not yet include descendants."""
    prose_chars = Counter()
    subtree_tags = {block: {block.tag} for block in blocks}
    for block in reversed(blocks):
        prose_chars[block] += block.chars - block.link_chars
        if block.parent:
            prose_chars[block.parent] += prose_chars[block]
            subtree_tags[block.parent] |= subtree_tags[block]
    appendices = _find_appendix_blocks(blocks)
    flagged_by_name = _find_boilerplate_by_name(blocks, prose_chars)
    _propagate_boilerplate(blocks, flagged_by_name | appendices)

    has_article = any(
        not block.is_furniture and _has_article_content(block, prose_chars)
        for block in blocks
    )

    def wraps_article(block: Block) -> bool:
        """Check whether a block, such as a layout container or form, holds ``main`` or a title and most of the prose."""
        is_container = (
            block.tag not in BOILERPLATE_TAGS - {"form"}
            and block.naming != BoilerplateSignal.ADVERT
        )
        has_title = "h1" in subtree_tags[block] or (
            is_container
            and not has_article
            and not HEADINGS.isdisjoint(subtree_tags[block])
        )
        return "main" in subtree_tags[block] or (
            has_title
            and block.tag != "header"
            and 2 * prose_chars[block] > prose_chars[blocks[0]]
        )

    _propagate_boilerplate(
        blocks,
        {block for block in flagged_by_name if not wraps_article(block)} | appendices,
    )


def _propagate_boilerplate(blocks: list[Block], boilerplate: set[Block]) -> None:
    for block in blocks[1:]:
        block.is_furniture = block.parent.is_furniture or block in boilerplate


def _has_article_content(block: Block, prose_chars: Counter[Block]) -> bool:
    """Check whether a block is an ``article`` with text, or has a heading and more text than a site name and tagline."""
    content_blocks = [
        child
        for child in block.children
        if prose_chars[child] and not child.is_furniture
    ]
    text_count = block.runs + sum(child.tag not in HEADINGS for child in content_blocks)
    return (block.tag == "article" and text_count > 0) or (
        text_count > 1 and any(child.tag in HEADINGS for child in content_blocks)
    )


def _find_boilerplate_by_name(
    blocks: list[Block], prose_chars: Counter[Block]
) -> set[Block]:
    """Return blocks whose names indicate boilerplate. Weak signals are ignored for prose within the article flow."""
    flagged, article_blocks = set(), set()
    text_parents = {
        block.parent for block in blocks if block.tag in HEADINGS or block.tag == "p"
    }
    for block in blocks[1:]:
        parent = block.parent
        if block.tag in ("article", "main") or parent in article_blocks:
            article_blocks.add(block)
        if block.naming:
            is_weak_signal = (
                block.naming == BoilerplateSignal.HINT or _is_named_after_heading(block)
            )
            in_content_flow = (
                parent in article_blocks
                or parent in text_parents
                or block.tag == "section"
            )
            if not (is_weak_signal and in_content_flow and prose_chars[block]):
                flagged.add(block)
    return flagged


def _is_named_after_heading(block: Block) -> bool:
    """Check whether a section's ID is a slug of its heading, as in a content section about advertising or cookies."""
    heading = (
        block.children[0].text
        if block.children and block.children[0].tag in HEADINGS
        else ""
    )
    is_slug = (
        block.element_id
        and heading
        and tokenize_name(block.element_id) == tokenize_name(heading)
    )
    return (
        bool(is_slug)
        and block.tag == "section"
        and not APPENDIX_HEADING.fullmatch(heading)
    )


def _find_appendix_blocks(blocks: list[Block]) -> set[Block]:
    """Return the blocks of sections whose headings introduce comments or related articles.

    A section ends at the next heading of the same or a higher level. Plain-text sections count as article
    content regardless of heading, since comments and teasers appear in containers or list items with links.
    """
    headings = {
        block
        for block in blocks
        if block.tag in HEADINGS and APPENDIX_HEADING.fullmatch(block.text)
    }
    sections = []
    for parent in {heading.parent for heading in headings}:
        section = None
        for child in parent.children:
            if section and child.tag in HEADINGS and child.tag <= section[0].tag:
                section = None
            if section:
                section.append(child)
            elif child in headings and child.tag != "h1":
                sections.append(section := [child])
    return {
        block
        for section in sections
        if any(map(_contains_entries, section))
        for block in section
    }


def _contains_entries(block: Block) -> bool:
    if block.tag in ("ul", "ol"):
        return all(item.links or item.children for item in block.children)
    return block.tag not in TEXT_TAGS and bool(block.links or len(block.children) > 1)
