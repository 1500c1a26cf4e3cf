"""Classify HTML elements as hidden or boilerplate based on their tags and attributes."""

from __future__ import annotations

import re
from enum import IntEnum
from functools import lru_cache

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Tags, ARIA roles and class/id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("nav menu aside header footer form dialog".split())
BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alertdialog alert".split()
)
ADVERT_WORDS = frozenset(
    "ad ads advert adverts advertisement adsbygoogle sponsored".split()
)
BOILERPLATE_WORDS = ADVERT_WORDS | frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination header masthead footer sidebar aside widget
    related share sharing social cookie cookies consent gdpr notice banner popup modal newsletter subscribe
    advertising sponsor promo comment comments commentlist replies disqus""".split()
)
# Tokens that only describe position or layout and are ignored during classification.
LAYOUT_WORDS = frozenset(
    """top bottom left right side inner outer main primary secondary site page global sticky inline mobile js wp
    box bar block area slot unit panel wrap wrapper container section list item items thread overlay
    link links button buttons icons tools signup form user reader post posts article articles entry stories""".split()
)
# Maximum word count for an ARIA label to be classified. A longer label may be the article title.
LABEL_WORDS = 2

# Class names such as "has-sidebar", "tag-ads" or "post-header" are false positives for boilerplate.
DESCRIPTIVE_NAME = re.compile(
    r"\b(?:has|with|no|is|tag|category)[-_]\S*|\b(?:article|entry|post|story)[-_]+header|\bcomments[-_](?:open|closed)"
)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class BoilerplateSignal(IntEnum):
    """Confidence that an element is boilerplate. ``HINT`` is a partial keyword match, as in "market-share"."""

    PLAIN = 0
    HINT = 1
    FURNITURE = 2
    ADVERT = 3


def classify_element(
    tag: str, attributes: dict[str, str], in_article: bool
) -> BoilerplateSignal:
    """Return the strongest boilerplate signal from an element's tag, role, classes, id and ARIA label.

    A header inside an article is exempt because it holds the title. Headings are classified by role
    only, because their ids often repeat the heading text.
    """
    is_boilerplate = tag in BOILERPLATE_TAGS and not (in_article and tag == "header")
    signal = (
        BoilerplateSignal.FURNITURE
        if is_boilerplate or attributes.get("role") in BOILERPLATE_ROLES
        else BoilerplateSignal.PLAIN
    )
    if not attributes or tag in HEADINGS:
        return signal
    names = [*attributes.get("class", "").split(), attributes.get("id", "")]
    label = attributes.get("aria-label", "")
    if len(label.split()) <= LABEL_WORDS:
        names.append(label)
    return max(signal, *(_classify_name(name, in_article) for name in names))


def tokenize_name(name: str) -> set[str]:
    """Split a name into lowercase tokens at delimiters and camelCase boundaries."""
    return set(map(str.lower, NAME_WORD.findall(name)))


def is_hidden(attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden by ``hidden``, ``aria-hidden`` or an inline style."""
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


@lru_cache(maxsize=4096)
def _classify_name(name: str, in_article: bool) -> BoilerplateSignal:
    tokens = (
        tokenize_name(DESCRIPTIVE_NAME.sub("", name))
        - LAYOUT_WORDS
        - ({"header"} if in_article else set())
    )
    if tokens.isdisjoint(BOILERPLATE_WORDS):
        return BoilerplateSignal.PLAIN
    if not tokens <= BOILERPLATE_WORDS:
        return BoilerplateSignal.HINT
    return (
        BoilerplateSignal.FURNITURE
        if tokens.isdisjoint(ADVERT_WORDS)
        else BoilerplateSignal.ADVERT
    )
