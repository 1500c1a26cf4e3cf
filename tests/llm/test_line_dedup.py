import random
from collections import defaultdict

import pytest

from salestally.llm import line_dedup, queries, queries_sql
from salestally.llm.line_dedup import dedup_lines
from tests.llm.support import collect_by_id, documents, with_clashing_columns
from tests.support import assert_matches_sql, collect_multiset

RESULT_COLUMNS = ("doc_id", "kept_text", "n_lines", "n_dropped")


def test_sample_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.line_dedup_report(spark, sample_dir),
        queries_sql.LINE_DEDUP_REPORT,
        sample_dir,
    )


@pytest.mark.parametrize("min_documents", [2, 4])
def test_random_texts_match_brute_force(spark, as_if_large, min_documents):
    def normalise_line(line):
        return line.encode().strip().lower().decode()

    rng = random.Random(min_documents)
    fragments = ["Line", "line", "É", "é", "12345", " ", "\t\r", "\xa0", "\n", "\n"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    doc_ids_by_key = defaultdict(set)
    expected = {}
    for doc_id, text in enumerate(texts):
        for line in text.split("\n"):
            doc_ids_by_key[normalise_line(line)].add(doc_id)
    canonical_ids = {
        key: min(ids)
        for key, ids in doc_ids_by_key.items()
        if len(key) >= 10 and len(ids) >= min_documents
    }
    for doc_id, lines in enumerate(text.split("\n") for text in texts):
        kept_lines = [
            line
            for line in lines
            if canonical_ids.get(normalise_line(line), doc_id) == doc_id
        ]
        expected[doc_id] = (
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    assert (
        canonical_ids
        and collect_by_id(
            dedup_lines(documents(spark, texts), min_documents).select(*RESULT_COLUMNS)
        )
        == expected
    )


def test_key_normalisation_and_min_length(spark):
    first = "Ten chars!\nTen chars!\nnine char\nécole élémentaire\n😀😀😀😀😀😀😀😀😀"
    second = "\x0b TEN CHARS!\t\r\nown\nnine char  \nÉcole élémentaire\néCOLE éLéMENTAIRE\n😀😀😀😀😀😀😀😀😀\nten chars!\n"
    third = "\xa0ten chars!\nonly here, twice\nonly here, twice"
    assert collect_by_id(
        dedup_lines(documents(spark, [first, second, third])).select(*RESULT_COLUMNS)
    ) == {
        0: (first, 5, 0),
        1: ("own\nnine char  \nÉcole élémentaire\n😀😀😀😀😀😀😀😀😀\n", 8, 3),
        2: (third, 3, 0),
    }


def test_threshold_uses_document_frequency(spark):
    texts = ["a\na\na\nb", "a\nb", "b"]
    result = dedup_lines(documents(spark, texts), min_documents=3, min_length=1).select(
        "doc_id", "kept_text"
    )
    assert collect_by_id(result) == {0: (texts[0],), 1: ("a",), 2: ("",)}


def test_edge_case_rows(spark):
    line = "a shared line"
    long_text = "\n".join(f"line number {n}" for n in range(100_000))
    rows = [
        (1, line),
        (1, line),
        (2, line),
        (2, line),
        (2, f"x\n{line}"),
        (None, f"{line}\nwithout an id"),
        (3, None),
    ]
    rows += [(4, ""), (5, long_text), (6, f"{long_text}\nend")]
    result = dedup_lines(
        with_clashing_columns(documents(spark, rows)).selectExpr("*", "0 AS N_Lines")
    )
    assert collect_multiset(result.select("row", "lines", "dropped")) == {
        ("other",) * 3: len(rows)
    }
    assert collect_multiset(result.select(*RESULT_COLUMNS)) == {
        (1, line, 1, 0): 2,
        (2, "", 1, 1): 2,
        (2, "x", 2, 1): 1,
        (None, "without an id", 2, 1): 1,
        (3, "", 1, 0): 1,
        (4, "", 1, 0): 1,
        (5, long_text, 100_000, 0): 1,
        (6, "end", 100_001, 100_000): 1,
    }


def test_deduplicates_line_shared_by_all_documents(spark, as_if_large):
    result = collect_by_id(
        dedup_lines(
            documents(spark, [f"{n}\nthe same footer" for n in range(300)])
        ).select(*RESULT_COLUMNS)
    )
    assert result == {n: (str(n), 2, 1) for n in range(1, 300)} | {
        0: ("0\nthe same footer", 2, 0)
    }


def test_empty_input(spark):
    assert not collect_multiset(dedup_lines(documents(spark, [])))


def test_physical_plan_has_no_python_operators(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(line_dedup, "checkpoint", lambda df: df)
    plan = (
        queries.line_dedup_report(spark, sample_dir)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "posexplode" in plan
    assert not any(
        node in plan for node in ("Python", "Pandas", "Arrow", "ExistingRDD")
    )
