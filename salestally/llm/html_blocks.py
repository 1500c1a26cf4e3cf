"""Parses HTML, including malformed markup, into a tree of blocks with their text and link counts."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from salestally.llm.html_names import (
    BOILERPLATE_TAGS,
    HEADINGS,
    BoilerplateSignal,
    is_hidden,
    classify_element,
)

# Elements whose content is not rendered as page text.
INVISIBLE_TAGS = frozenset(
    "script style title noscript template iframe object svg canvas audio video select textarea button".split()
)
BLOCK_TAGS = (
    HEADINGS
    | BOILERPLATE_TAGS
    | frozenset(
        """address article blockquote caption center dd details div dl dt fieldset figcaption figure hgroup legend
        li main ol p pre section summary table tbody td tfoot th thead tr ul""".split()
    )
)
# Blocks treated as text content regardless of length.
TEXT_TAGS = HEADINGS | frozenset("p pre blockquote ul ol dl table figure".split())
# Blocks that only group other blocks.
CONTAINER_TAGS = BOILERPLATE_TAGS | frozenset(
    "body main article section div center".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional in HTML.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False, slots=True)
class Block:
    """A block-level element and its inline markup. Only links and paragraph breaks count towards ``tags``.

    ``runs`` counts the block's own text runs, and ``text`` holds the first one.
    """

    tag: str
    parent: Block | None = None
    naming: BoilerplateSignal = BoilerplateSignal.PLAIN
    element_id: str = ""
    is_hidden: bool = False
    is_furniture: bool = False
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    tags: int = 0
    runs: int = 0
    text: str = ""
    children: list[Block] = field(default_factory=list)


@dataclass
class Page:
    """A parsed page: its visible blocks in document order (body first) and each text run with its containing block."""

    blocks: list[Block]
    runs: list[tuple[Block, str]]


def parse_page(html: str) -> Page:
    """Parse HTML into blocks. Each block's text and link counts exclude its descendants."""
    parser = _PageParser()
    # HTMLParser raises on "<![" and overlong character references. Browsers treat them as a comment and U+FFFD.
    parser.feed(OVERLONG_REFERENCE.sub("\ufffd", html.replace("<![", "<!-[")))
    parser.close()
    parser.end_run()
    return parser.page


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._block = Block("body")
        self.page = Page([self._block], [])
        # Stack of open elements as (tag, kind), where kind is "block", "unseen" or "inline".
        self._open: list[tuple[str, str]] = []
        self._open_tags: Counter[str] = Counter()
        self._unseen = 0
        self._in_link = False
        self._after_break = False
        self._in_sentence = False
        self._parts: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID_TAGS:
            if self._unseen:
                return
            # A single <br> is whitespace; two in a row start a new paragraph.
            if tag == "hr" or (tag == "br" and self._after_break):
                self.end_run()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
        elif tag not in ("html", "head", "body"):
            kind = self._begin(tag, {name: value or "" for name, value in attrs})
            self._open.append((tag, kind))
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADINGS and self._block.tag in HEADINGS:
            self._close_block()
        elif self._open_tags[tag]:
            while self._close()[0] != tag:
                pass
        elif tag == "p":
            self.end_run()

    def handle_data(self, data: str) -> None:
        if not self._unseen and not self._block.is_hidden:
            self._parts.append(data)
            char_count = len(" ".join(data.split()))
            self._block.chars += char_count
            self._block.link_chars += char_count * self._in_link
            self._after_break &= not char_count
            self._in_sentence |= char_count > 0

    def end_run(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.page.runs.append((self._block, text))
            self._block.text = self._block.text or text
            self._block.tags += self._block.runs > 0
            self._block.runs += 1
        self._parts.clear()
        self._in_sentence = False

    def _begin(self, tag: str, attributes: dict[str, str]) -> str:
        is_block = tag in BLOCK_TAGS and not self._unseen
        while is_block and (
            self._block.tag == "p" or self._block.tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._close_block()
        # Inside code, class names such as "comment" indicate syntax highlighting, not boilerplate.
        in_code, in_article = (
            any(map(self._open_tags.get, tags))
            for tags in (("pre", "code"), ("article", "main"))
        )
        signal = (
            BoilerplateSignal.PLAIN
            if in_code
            else classify_element(tag, attributes, in_article)
        )
        hidden = self._block.is_hidden or is_hidden(attributes)
        # Keep inline elements within a sentence regardless of their names, unless they are adverts.
        drop_threshold = (
            BoilerplateSignal.FURNITURE
            if self._block.tag in CONTAINER_TAGS and not self._in_sentence
            else BoilerplateSignal.ADVERT
        )
        if tag in INVISIBLE_TAGS or (
            not is_block and (hidden or signal >= drop_threshold)
        ):
            self._unseen += 1
            return "unseen"
        if is_block:
            self.end_run()
            effective_tag = (
                attributes["role"]
                if attributes.get("role") in ("main", "article")
                else tag
            )
            block = Block(
                effective_tag, self._block, signal, attributes.get("id", ""), hidden
            )
            # Hidden blocks are excluded from the tree but still tracked, so implied end tags close them as usual.
            if not hidden:
                self._block.children.append(block)
                self.page.blocks.append(block)
            self._block = block
            return "block"
        if tag == "a" and "href" in attributes and not self._unseen:
            self._in_link = True
            self._block.links += 1
            self._block.tags += 1
        return "inline"

    def _close_block(self) -> None:
        while self._close()[1] != "block":
            pass

    def _close(self) -> tuple[str, str]:
        tag, kind = self._open.pop()
        self._open_tags[tag] -= 1
        self._in_link &= tag != "a"
        if kind == "unseen":
            self._unseen -= 1
        elif kind == "block":
            self.end_run()
            self._block = self._block.parent
        return tag, kind
