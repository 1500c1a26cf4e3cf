"""License families, their restriction scores, and SPDX expression parsing and evaluation."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

PUBLIC = 0.1
PERMISSIVE = 0.25
WEAK_COPYLEFT = 0.5
COPYLEFT = 0.75
LIMITED_USE = 0.9
NOT_GRANTED = 1.0
UNKNOWN = "unknown"
CC_BY = "cc-by"


class LicenseFamily(NamedTuple):
    """A license family's restriction score, SPDX identifier prefixes and notice phrases."""

    restriction: float
    identifiers: tuple[str, ...]
    phrases: tuple[str, ...]


LICENSE_FAMILIES = {
    "cc0": LicenseFamily(PUBLIC, ("cc0",), ("cc0", "creative commons zero")),
    "unlicense": LicenseFamily(
        PUBLIC, ("unlicense",), ("the unlicense", "free and unencumbered software")
    ),
    "public-domain": LicenseFamily(
        PUBLIC,
        (),
        ("released into the public domain", "dedicated to the public domain"),
    ),
    "mit": LicenseFamily(
        PERMISSIVE,
        ("mit",),
        ("mit license", "mit licence", "permission is hereby granted free of charge"),
    ),
    "apache": LicenseFamily(
        PERMISSIVE,
        ("apache",),
        ("apache license", "apache licence", "apache org licenses"),
    ),
    "bsd": LicenseFamily(
        PERMISSIVE,
        ("bsd", "0bsd"),
        ("bsd license", "redistribution and use in source and binary forms"),
    ),
    "isc": LicenseFamily(PERMISSIVE, ("isc",), ("isc license",)),
    "zlib": LicenseFamily(PERMISSIVE, ("zlib",), ("zlib license",)),
    "boost": LicenseFamily(PERMISSIVE, ("bsl",), ("boost software license",)),
    "python": LicenseFamily(
        PERMISSIVE, ("python", "psf"), ("python software foundation license",)
    ),
    "postgresql": LicenseFamily(PERMISSIVE, ("postgresql",), ("postgresql license",)),
    "php": LicenseFamily(PERMISSIVE, ("php",), ("php license",)),
    "openssl": LicenseFamily(PERMISSIVE, ("openssl",), ("openssl license",)),
    "ncsa": LicenseFamily(PERMISSIVE, ("ncsa",), ("ncsa open source license",)),
    "afl": LicenseFamily(PERMISSIVE, ("afl",), ("academic free license",)),
    "upl": LicenseFamily(PERMISSIVE, ("upl",), ("universal permissive license",)),
    CC_BY: LicenseFamily(
        PERMISSIVE,
        ("cc-by",),
        ("cc by", "creative commons attribution", "creativecommons org licenses by"),
    ),
    "artistic": LicenseFamily(
        WEAK_COPYLEFT, ("artistic",), ("artistic license 2 0", "perl artistic license")
    ),
    "cddl": LicenseFamily(
        WEAK_COPYLEFT, ("cddl",), ("common development and distribution license",)
    ),
    "ms-pl": LicenseFamily(WEAK_COPYLEFT, ("ms-pl",), ("microsoft public license",)),
    "ofl": LicenseFamily(WEAK_COPYLEFT, ("ofl",), ("sil open font license",)),
    "mpl": LicenseFamily(WEAK_COPYLEFT, ("mpl",), ("mozilla public license",)),
    "epl": LicenseFamily(WEAK_COPYLEFT, ("epl",), ("eclipse public license",)),
    "lgpl": LicenseFamily(
        WEAK_COPYLEFT,
        ("lgpl",),
        ("lesser general public license", "library general public license", "gnu lgpl"),
    ),
    "gpl": LicenseFamily(
        COPYLEFT,
        ("gpl",),
        ("general public license", "general public licence", "gnu gpl"),
    ),
    "agpl": LicenseFamily(
        COPYLEFT, ("agpl",), ("affero general public license", "gnu agpl")
    ),
    "gfdl": LicenseFamily(COPYLEFT, ("gfdl",), ("gnu free documentation license",)),
    "eupl": LicenseFamily(
        COPYLEFT,
        ("eupl",),
        ("european union public licence", "european union public license"),
    ),
    "osl": LicenseFamily(COPYLEFT, ("osl",), ("open software license",)),
    "odbl": LicenseFamily(COPYLEFT, ("odbl",), ("open database license",)),
    "cc-by-sa": LicenseFamily(COPYLEFT, (), ()),
    "cc-by-nc": LicenseFamily(LIMITED_USE, (), ()),
    "cc-by-nd": LicenseFamily(LIMITED_USE, (), ()),
    "busl": LicenseFamily(LIMITED_USE, ("busl",), ("business source license",)),
    "sspl": LicenseFamily(LIMITED_USE, ("sspl",), ("server side public license",)),
    "rights-reserved": LicenseFamily(NOT_GRANTED, (), ("all rights reserved",)),
    UNKNOWN: LicenseFamily(NOT_GRANTED, (), ()),
}
LABEL_BY_IDENTIFIER = {
    identifier: label
    for label, family in LICENSE_FAMILIES.items()
    for identifier in family.identifiers
}
# Matches the longest known identifier prefix, up to the version or the next name segment.
LICENSE_PREFIX_PATTERN = re.compile(
    f"({'|'.join(sorted(LABEL_BY_IDENTIFIER, key=len, reverse=True))})(?![a-z])"
)

# Patterns for the conditions that may follow a Creative Commons attribution license.
CC_CONDITIONS = {
    "cc-by-nc": "nc|non? ?commercial(?: use)?",
    "cc-by-nd": "nd|non? ?deriv(?:s|atives|ative works|ative)?",
    "cc-by-sa": "sa|share ?alike",
}
CC_SEQUENCE = re.compile(
    rf"(?: (?:{'|'.join(CC_CONDITIONS.values())}|and|v?[0-9]+)\b)*"
)

# Common SPDX exceptions, all of which grant additional permissions. Each may have a version suffix.
EXCEPTIONS = """389-exception autoconf-exception bison-exception bootloader-exception classpath-exception
    clisp-exception ecos-exception fltk-exception font-exception freertos-exception gcc-exception gnat-exception
    gpl-3.0-linking-exception lgpl-3.0-linking-exception libtool-exception linux-syscall-note llvm-exception
    ocaml-lgpl-linking-exception openjdk-assembly-exception openvpn-openssl-exception qt-gpl-exception
    qt-lgpl-exception swift-exception u-boot-exception universal-foss-exception wxwindows-exception""".split()
KNOWN_EXCEPTION = re.compile(
    rf"(?:{'|'.join(map(re.escape, EXCEPTIONS))})(?:-[0-9.]+)?"
)

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(rb"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.+:-]*[A-Za-z0-9+])?)")


class LicenseTerms(NamedTuple):
    """The license families in an expression and the lowest restriction score that satisfies it."""

    labels: frozenset[str]
    restriction: float


UNPARSEABLE_TERMS = LicenseTerms(frozenset({UNKNOWN}), NOT_GRANTED)


def resolve_cc_conditions(label: str, normalized_text: str, end: int) -> str:
    """Refine a CC BY label using the strictest condition following offset ``end``. Other labels are unchanged."""
    if label != CC_BY:
        return label
    conditions = CC_SEQUENCE.match(normalized_text, end)[0]
    return next(
        (
            name
            for name, pattern in CC_CONDITIONS.items()
            if re.search(rf" (?:{pattern})\b", conditions)
        ),
        label,
    )


def parse_spdx_expression(text: bytes, start: int = 0) -> tuple[LicenseTerms, int]:
    """Parse the SPDX expression at ``start`` and return its terms and end offset.

    Parsing stops at the end of the line, at prose or at a comment marker. OR takes the less restrictive
    operand, AND takes the more restrictive, and WITH attaches an exception to a single license. A known
    exception reduces copyleft to weak copyleft. Any other could add restrictions, so it is labeled
    ``unknown``. That label grants no rights and is also used for malformed expressions.
    """
    tokens, end = [], start
    while match := TOKEN.match(text, end):
        token = match[1].decode().lower()
        expects_operator = tokens and tokens[-1] not in (*PRECEDENCE, "(")
        if expects_operator and token != ")" and not _is_operator(match):
            break
        tokens.append(token)
        end = match.end()
    try:
        return _evaluate_postfix(_to_postfix(tokens)), end
    except ValueError:
        return UNPARSEABLE_TERMS, end


def _is_operator(match: re.Match[bytes]) -> bool:
    """Return whether a token is an SPDX operator.

    Unless uppercase, "and", "or" and "with" are treated as prose when followed by an ordinary word.
    """
    if match[1].decode().lower() not in PRECEDENCE:
        return False
    next_match = TOKEN.match(match.string, match.end())
    next_token = next_match[1].decode().lower() if next_match else ""
    is_identifier = (
        "-" in next_token
        if match[1].lower() == b"with"
        else not next_token.isalpha() or LICENSE_PREFIX_PATTERN.match(next_token)
    )
    return match[1].isupper() or bool(is_identifier)


def _to_postfix(tokens: Sequence[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order using Dijkstra's shunting-yard algorithm."""
    operator_stack, expects_operand = [], True
    for prev_prev_token, prev_token, token in zip(
        ["", "", *tokens], ["", *tokens], tokens
    ):
        is_invalid_with = token == "with" and (
            prev_token == ")" or prev_prev_token == "with"
        )
        if (
            is_invalid_with
            or (prev_token, token) == ("with", "(")
            or expects_operand == (token in PRECEDENCE or token == ")")
        ):
            raise ValueError(f"Unexpected {token}.")
        expects_operand = token in PRECEDENCE or token == "("
        if token == "(":
            operator_stack.append(token)
        elif token == ")" or token in PRECEDENCE:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and PRECEDENCE[operator_stack[-1]] >= PRECEDENCE.get(token, 0)
            ):
                yield operator_stack.pop()
            if token != ")":
                operator_stack.append(token)
            elif operator_stack:
                operator_stack.pop()
            else:
                # This parenthesis was opened before the SPDX tag, so it ends the expression.
                return
        else:
            yield token
    if expects_operand or "(" in operator_stack:
        raise ValueError("The expression is not complete.")
    yield from reversed(operator_stack)


def _evaluate_postfix(postfix: Iterable[str]) -> LicenseTerms:
    stack = []
    for prev_token, token in pairwise(["", *postfix]):
        if token not in PRECEDENCE:
            stack.append(_get_license_terms(token))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with" and KNOWN_EXCEPTION.fullmatch(prev_token):
            stack.append(
                LicenseTerms(
                    left.labels,
                    WEAK_COPYLEFT if left.restriction == COPYLEFT else left.restriction,
                )
            )
        else:
            right = UNPARSEABLE_TERMS if token == "with" else right
            combine = min if token == "or" else max
            stack.append(
                LicenseTerms(
                    left.labels | right.labels,
                    combine(left.restriction, right.restriction),
                )
            )
    return stack.pop()


def _get_license_terms(identifier: str) -> LicenseTerms:
    if not (prefix_match := LICENSE_PREFIX_PATTERN.match(identifier)):
        return UNPARSEABLE_TERMS
    label = resolve_cc_conditions(
        LABEL_BY_IDENTIFIER[prefix_match[1]],
        identifier.replace("-", " "),
        prefix_match.end(),
    )
    return LicenseTerms(frozenset({label}), LICENSE_FAMILIES[label].restriction)
