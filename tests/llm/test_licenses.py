import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from salestally.llm import queries
from salestally.llm.license_terms import parse_spdx_expression
from salestally.llm.licenses import scan_licenses, scan_text
from tests.llm.support import collect_by_id, documents, with_clashing_columns
from tests.support import collect_multiset

BASE_LABELS = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
FRAGMENTS = [
    "MIT",
    "license",
    "Apache",
    "general",
    "public",
    "lesser",
    "é",
    "_",
    " ",
    "\n",
    ".",
    "s",
    "(",
    ")",
    " or ",
]


def brute_force_phrase_matches(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    phrases = [(phrase, phrase.split()) for phrase in BASE_LABELS]
    return len(words), [
        (n, phrase)
        for n in range(len(words))
        for phrase, tokens in phrases
        if words[n : n + len(tokens)] == tokens
    ]


def test_sample_matches_brute_force(spark, sample_dir):
    result = collect_by_id(queries.license_report(spark, sample_dir))
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        n_words, matches = brute_force_phrase_matches(row["text"])
        starts = [start for start, _ in matches]
        base_labels = sorted({BASE_LABELS[phrase] for _, phrase in matches})
        *base_fields, labels, score = result.pop(row["doc_id"])
        assert base_fields == [
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(base_labels),
        ]
        assert set(base_labels) <= set(labels.split(",")) and (0 < score <= 1) == bool(
            labels
        )
    assert not result


@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, " mit license ", "SPDX-License-Identifier:"]),
        max_size=40,
    ).map("".join)
)
def test_arbitrary_text_matches_brute_force(text):
    n_words, findings = scan_text(text.encode())
    assert (
        n_words,
        [(f.word, f.phrase) for f in findings if f.phrase in BASE_LABELS],
    ) == brute_force_phrase_matches(text)


@pytest.mark.parametrize(
    ("expression", "labels", "restriction"),
    [
        ("MIT", "mit", 0.25),
        ("GPL-2.0+ OR MIT", "gpl mit", 0.25),
        ("GPL-3.0-or-later and BSD-3-Clause", "bsd gpl", 0.75),
        ("MIT OR Apache-2.0 AND GPL-2.0-only", "apache gpl mit", 0.25),
        ("(MIT OR Apache-2.0) AND GPL-2.0-only", "apache gpl mit", 0.75),
        ("MIT AND GPL-2.0 WITH Classpath-exception-2.0", "gpl mit", 0.5),
        ("CC-BY-NC-SA-4.0 */", "cc-by-nc", 0.9),
        ("LGPL-2.1 applies to this file or none", "lgpl", 0.5),
        ("MIT\nOR CC0-1.0", "mit", 0.25),
        ("ISC OR Zlib) and so on", "isc zlib", 0.25),
        ("MIT AND LicenseRef-Own", "mit unknown", 1.0),
        ("GPL-3.0 WITH no-such-exception", "gpl unknown", 1.0),
        ("Apache-2.0 with Commons-Clause", "apache unknown", 1.0),
        ("GPL-3.0-only WITH MIT", "gpl unknown", 1.0),
        ("GPL-2.0 with 3 changes", "gpl", 0.75),
        ("GPL-2.0 with Linux-syscall-note OR AGPL-3.0", "agpl gpl", 0.5),
        ("(GPL-2.0 OR GPL-3.0) WITH Classpath-exception-2.0", "unknown", 1.0),
        ("GPL-2.0 WITH (Classpath-exception-2.0)", "unknown", 1.0),
        ("GPL-2.0 WITH GCC-exception-2.0 WITH Font-exception-2.0", "unknown", 1.0),
        ("Python-2.0 AND PostgreSQL", "postgresql python", 0.25),
        ("Artistic-2.0 OR CDDL-1.0", "artistic cddl", 0.5),
        ("CC-BY-3.0-DE AND CC-BY-SA-4.0", "cc-by cc-by-sa", 0.75),
        ("(" * 5000 + "MIT" + ")" * 5000, "mit", 0.25),
        *(
            (malformed, "unknown", 1.0)
            for malformed in ("", "MITRE", "MIT OR", "(MIT", "AND MIT", "()")
        ),
    ],
    ids=lambda value: str(value)[:40],
)
def test_parses_spdx_expressions(expression, labels, restriction):
    assert parse_spdx_expression(expression.encode())[0] == (
        set(labels.split()),
        restriction,
    )


@pytest.mark.parametrize(
    ("notice", "label", "restriction"),
    [
        ("Creative Commons Attribution-NoDerivs 3.0", "cc-by-nd", 0.9),
        ("Creative Commons Attribution-Non-Commercial 4.0", "cc-by-nc", 0.9),
        ("Creative Commons Attribution Share Alike 3.0", "cc-by-sa", 0.75),
        (
            "Creative Commons Attribution 2.5, ShareAlike and NonCommercial",
            "cc-by-nc",
            0.9,
        ),
        ("Creative Commons Attribution-No Derivative Works", "cc-by-nd", 0.9),
        ("https://creativecommons.org/licenses/by-nc-nd/4.0/", "cc-by-nc", 0.9),
        ("CC BY 4.0 and safe for non-commercial use too", "cc-by", 0.25),
    ],
)
def test_parses_creative_commons_conditions_in_any_spelling_and_order(
    notice, label, restriction
):
    assert [
        (finding.labels, finding.restriction)
        for finding in scan_text(notice.encode())[1]
    ] == [([label], restriction)]


def test_phrase_inside_spdx_expression_does_not_override_restriction():
    _, findings = scan_text(b"SPDX-License-Identifier: CC-BY-NC-4.0 OR MIT\nCC BY-SA")
    assert [finding.restriction for finding in findings] == [0.25, None, 0.75]


def test_edge_case_rows(spark):
    spdx_text = "é é // SPDX-License-Identifier: (MIT OR GPL-2.0)\ncode"
    rows = [
        (1, None),
        (2, ""),
        (3, spdx_text),
        (3, spdx_text),
        (None, "GNU Lesser General\nPublic-License"),
    ]
    rows += [
        (4, "All rights reserved."),
        (5, "All rights reserved. BSD license"),
        (6, "x " * 2_000_000 + "CC BY-NC"),
    ]
    result = scan_licenses(with_clashing_columns(documents(spark, rows)))
    summary_exprs = (
        "doc_id",
        "n_words",
        "array_join(labels, ' ')",
        "score",
        "get(findings.word, 0)",
    )
    assert collect_multiset(
        result.selectExpr(*summary_exprs, "get(findings.expression, 0)")
    ) == {
        (1, 0, "", 0.0, None, None): 1,
        (2, 0, "", 0.0, None, None): 1,
        (3, 11, "gpl mit", 0.25, 2, "(MIT OR GPL-2.0)"): 2,
        (None, 5, "gpl lgpl", 0.5, 1, None): 1,
        (4, 3, "rights-reserved", 1.0, 0, None): 1,
        (5, 5, "bsd rights-reserved", 0.25, 0, None): 1,
        (6, 2_000_003, "cc-by-nc", 0.9, 2_000_000, None): 1,
    }


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).toArrow().num_rows == 0


@pytest.mark.parametrize(
    ("line", "expression", "labels"),
    [
        ("SPDX-License-Identifier : MIT", "MIT", ["mit"]),
        (
            '{"SPDX-License-Identifier": "MIT OR Apache-2.0"}',
            "MIT OR Apache-2.0",
            ["apache", "mit"],
        ),
        ("<!-- SPDX-License-Identifier: MIT-->", "MIT", ["mit"]),
        ("SPDX-License-Identifier: GPL-2.0+. Or so we think.", "GPL-2.0+", ["gpl"]),
        ("SPDX-License-Identifier: MIT and nothing else", "MIT", ["mit"]),
        (
            "SPDX-License-Identifier: isc or mit with thanks",
            "isc or mit",
            ["isc", "mit"],
        ),
        (
            "SPDX-License-Identifier: MIT AND Beerware",
            "MIT AND Beerware",
            ["mit", "unknown"],
        ),
    ],
)
def test_extracts_spdx_expression_from_surrounding_punctuation_and_text(
    line, expression, labels
):
    _, (finding,) = scan_text(line.encode())
    assert (finding.expression, finding.labels) == (expression, labels)
