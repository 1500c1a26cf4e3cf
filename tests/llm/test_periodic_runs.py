import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salestally.llm import maximal_pairs, queries, queries_sql
from salestally.llm.maximal_pairs import find_runs, build_suffix_array
from salestally.llm.periodic_runs import collapse_runs
from tests.llm.support import (
    collect_by_id,
    documents,
    with_clashing_columns,
    make_words,
)
from tests.support import assert_matches_sql, collect_multiset

# Generates sequences with nested repeats over a four-symbol alphabet.
NESTED_REPEATS = st.recursive(
    st.lists(st.integers(1, 4), max_size=3),
    lambda children: st.lists(st.tuples(children, st.integers(1, 6)), max_size=3).map(
        lambda repeats: [
            symbol for pattern, count in repeats for symbol in pattern * count
        ][:200]
    ),
)


def brute_force_runs(items, min_length=6, min_repeats=4):
    def has_period(segment, period):
        return segment[period:] == segment[:-period]

    runs = []
    for start in range(len(items)):
        for period in range(1, (len(items) - start) // min_repeats + 1):
            if start and items[start - 1] == items[start - 1 + period]:
                continue
            stop = next(
                (
                    i
                    for i in range(start + period, len(items))
                    if items[i] != items[i - period]
                ),
                len(items),
            )
            is_long_enough = stop - start >= max(min_length, min_repeats * period)
            if is_long_enough and not any(
                has_period(items[start:stop], shorter) for shorter in range(1, period)
            ):
                runs.append([start, stop - start, period])
    return runs


def test_sample_matches_reference_sql(spark, sample_dir):
    report_df = queries.periodic_run_report(
        queries.read_table(spark, sample_dir, "documents")
    )
    assert_matches_sql(report_df, queries_sql.PERIODIC_RUN_REPORT, sample_dir)


@settings(deadline=None)
@given(NESTED_REPEATS)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    order = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    mismatches = (
        [a != b for a, b in zip(symbols[left:], symbols[right:])]
        for left, right in zip(order, order[1:])
    )
    assert [array.tolist() for array in build_suffix_array(np.array(symbols))] == [
        order,
        [0, *(mask.index(True) for mask in mismatches)],
    ]


@settings(deadline=None, max_examples=300)
@given(
    NESTED_REPEATS,
    st.sampled_from([(6, 4), (1, 2), (9, 2), (4, 3)]),
    st.sampled_from([1, 512]),
)
def test_runs_match_brute_force(symbols, thresholds, block_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(maximal_pairs, "BLOCK_POSITIONS", block_size)
        assert find_runs(
            np.array([*symbols, 0]), *thresholds
        ).tolist() == brute_force_runs(symbols, *thresholds)


def test_documents_in_same_batch_are_collapsed_independently(spark):
    rng, texts, expected = random.Random(0), [], {}
    for doc_id in range(200):
        words = [
            word
            for _ in range(3)
            for word in rng.choices("aAé", k=rng.randrange(4)) * rng.randrange(8)
        ]
        words *= rng.choice([1, 1, 4])
        texts.append(
            "".join(word + rng.choice([" ", "\n", "\t\v\f\r"]) for word in words)
        )
        runs = brute_force_runs(words)
        dropped_positions = {
            pos
            for start, length, period in runs
            for pos in range(start + period, start + length)
        }
        collapsed = " ".join(
            word for pos, word in enumerate(words) if pos not in dropped_positions
        )
        expected[doc_id] = (
            len(words),
            [dict(zip(("start", "length", "period"), run)) for run in runs],
            collapsed,
        )
    assert collect_by_id(collapse_runs(documents(spark, texts))) == expected


def test_pair_count_stays_linear_for_runs_with_distinct_preceding_words(monkeypatch):
    pairs = []
    nearest_pairs = maximal_pairs._nearest_pairs
    monkeypatch.setattr(
        maximal_pairs,
        "_nearest_pairs",
        lambda *args: pairs.extend(nearest_pairs(*args)) or pairs,
    )
    symbols = [
        symbol for separator in range(2, 402) for symbol in [separator] + [1] * 50
    ]
    assert find_runs(np.array([*symbols, 0]), 6, 4).tolist() == [
        [51 * i + 1, 50, 1] for i in range(400)
    ]
    assert len(pairs) < 3 * len(symbols)


def test_longest_run_ties_break_by_earliest_start(spark):
    report_df = queries.periodic_run_report(
        documents(spark, ["x" + " a b c" * 4 + " a" + " z" * 13, "a a a a a"])
    )
    assert collect_by_id(report_df.drop("runs_sha256", "collapsed_sha256")) == {
        0: (2, 1, 13, 3, 4333),
        1: (0, *[None] * 4),
    }


def test_edge_case_rows(spark):
    passage = make_words("w", 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a " * 6),
        (4, "a " * 6),
        (None, " no\xa0id "),
        (5, "a " * 100_000),
    ]
    rows.append((6, f"{passage} " * 4 + "end"))
    result_df = collapse_runs(with_clashing_columns(documents(spark, rows)))
    assert collect_multiset(
        result_df.selectExpr("doc_id", "n_words", "size(runs)", "collapsed")
    ) == {
        **{(doc_id, 0, 0, ""): 1 for doc_id in (1, 2, 3)},
        (4, 6, 1, "a"): 2,
        (None, 1, 0, "no\xa0id"): 1,
        (5, 100_000, 1, "a"): 1,
        (6, 120_001, 1, f"{passage} end"): 1,
    }


def test_empty_input(spark):
    assert not collect_multiset(queries.periodic_run_report(documents(spark, [])))


def test_keep_spacing_preserves_whitespace_and_yields_same_words(spark):
    padding = " " * 200_000
    expected = {
        "  A title\n\nno run,\tand é stays \n": "  A title\n\nno run,\tand é stays \n",
        "Head\nha ha  ha\x0bha ha ha\nTail\n": "Head\nha\nTail\n",
        "buy\xa0it now\n" * 5 + "end": "buy\xa0it now\nend",
        "z " * 9 + padding: "z " + padding,
        None: "",
    }
    docs_df = documents(spark, list(expected))
    with_spacing = collect_by_id(
        collapse_runs(docs_df, keep_spacing=True).select("doc_id", "collapsed")
    )
    assert with_spacing == {
        doc_id: (text,) for doc_id, text in enumerate(expected.values())
    }
    normalized = {
        doc_id: (b" ".join(text.encode().split()).decode(),)
        for doc_id, (text,) in with_spacing.items()
    }
    assert (
        collect_by_id(collapse_runs(docs_df).select("doc_id", "collapsed"))
        == normalized
    )
