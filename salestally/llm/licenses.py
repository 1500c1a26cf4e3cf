"""Detect license notices and SPDX tags in a single pass over each document, without a shuffle."""

from __future__ import annotations

import re
from functools import cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_max,
    array_sort,
    coalesce,
    flatten,
    lit,
)

from salestally.llm.batches import Batches, map_batches, slice_text_batches
from salestally.llm.frames import select_id_and_text
from salestally.llm.license_terms import (
    LICENSE_FAMILIES,
    parse_spdx_expression,
    resolve_cc_conditions,
)

SPDX_TAG = "spdx license identifier"
# Matches the separator between the tag and its expression, in a comment or a quoted key-value pair.
SPDX_TAG_END = re.compile(rb"""["']?[ \t]*[:=]?[ \t]*["']?""")
# Words consist of ASCII letters, digits and non-ASCII bytes. Lowercase A-Z and map non-word bytes to spaces.
WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

FINDING_SCHEMA = "struct<phrase: string, word: bigint, expression: string, labels: array<string>, restriction: double>"
FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "phrase": pa.string(),
            "word": pa.int64(),
            "expression": pa.string(),
            "labels": pa.list_(pa.string()),
            "restriction": pa.float64(),
        }
    )
)


class Finding(NamedTuple):
    """A matched phrase or tag and its starting word index. A phrase nested in another finding has no restriction."""

    phrase: str
    word: int
    expression: str | None
    labels: list[str]
    restriction: float | None


def scan_licenses(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``findings``, sorted ``labels`` and ``score`` for each row.

    An Aho-Corasick automaton matches the notice phrases in ``license_terms.LICENSE_FAMILIES`` and the
    ``SPDX-License-Identifier`` tag as consecutive words, ignoring case and separators. The expression
    after a tag is parsed and evaluated. Word indices are zero-based.

    The score measures how restricted reuse is. It is 0 with no findings, and otherwise the highest
    restriction found, from 0.1 (public domain) to 1 (no rights granted). "All rights reserved" appears
    in many open-source license headers, so it counts only when there are no other findings.

    Null or empty text has no words or findings. Very long text is scanned in full by a single task
    in linear time. Rows are scanned independently, including those with null or duplicate ids. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    scanned_df = map_batches(
        select_id_and_text(documents, id_column, text_column),
        _scan_batches,
        f"doc_id bigint, n_words bigint, findings array<{FINDING_SCHEMA}>",
    )
    license_findings = F.filter(
        "findings",
        lambda finding: ~array_contains(finding["labels"], "rights-reserved"),
    )
    return scanned_df.withColumns(
        {
            "labels": array_sort(array_distinct(flatten("findings.labels"))),
            "score": coalesce(
                array_max(license_findings["restriction"]),
                array_max("findings.restriction"),
                lit(0.0),
            ),
        }
    )


def _scan_batches(batches: Batches) -> Batches:
    for batch in slice_text_batches(batches):
        n_words, findings = zip(
            *map(scan_text, batch["text"].cast(pa.binary()).to_pylist())
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": pa.array(n_words),
                "findings": pa.array(findings, FINDINGS_TYPE),
            }
        )


@cache
def _build_automaton() -> ahocorasick.Automaton:
    label_by_phrase = {SPDX_TAG: None} | {
        phrase: label
        for label, family in LICENSE_FAMILIES.items()
        for phrase in family.phrases
    }
    automaton = ahocorasick.Automaton()
    for phrase, label in label_by_phrase.items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan_text(text: bytes) -> tuple[int, list[Finding]]:
    """Scan UTF-8 text and return its word count and its findings in document order."""
    translated = np.frombuffer(
        b" " + text.translate(WORD_TRANSLATION_TABLE) + b" ", np.uint8
    )
    in_word = translated != ord(" ")
    keep_mask = np.append(True, in_word[1:] | in_word[:-1])
    # Leave a single space around each word. Latin-1 keeps character offsets equal to byte offsets.
    normalized_text = translated[keep_mask].tobytes().decode("latin-1")
    matches = [
        (end - len(phrase) - 1, end, phrase, label)
        for end, (phrase, label) in _build_automaton().iter(normalized_text)
    ]
    source_offsets = (
        np.flatnonzero(keep_mask) - 1
        if any(phrase == SPDX_TAG for _, _, phrase, _ in matches)
        else None
    )

    findings = []
    word_idx = 0
    prev_start = 0
    covered_end = 0
    for start, end, phrase, label in sorted(
        matches, key=lambda match: (match[0], -match[1])
    ):
        word_idx = word_idx + normalized_text.count(" ", prev_start, start)
        prev_start = start
        if phrase == SPDX_TAG:
            expression_start = SPDX_TAG_END.match(text, int(source_offsets[end])).end()
            terms, expression_end = parse_spdx_expression(text, expression_start)
            expression = text[expression_start:expression_end].decode().strip()
            findings.append(
                Finding(
                    phrase,
                    word_idx,
                    expression,
                    sorted(terms.labels),
                    terms.restriction,
                )
            )
            covered_end = max(
                covered_end, int(np.searchsorted(source_offsets, expression_end))
            )
        else:
            family = resolve_cc_conditions(label, normalized_text, end)
            restriction = (
                LICENSE_FAMILIES[family].restriction if end > covered_end else None
            )
            findings.append(Finding(phrase, word_idx, None, [family], restriction))
        covered_end = max(covered_end, end)
    return normalized_text.count(" ") - 1, findings
