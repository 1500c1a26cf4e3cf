import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from salestally.llm import (
    bucket_pointers,
    frames,
    queries,
    queries_sql,
    substring_dedup,
)
from salestally.llm.anchors import split_into_segments
from salestally.llm.batches import lengths_to_offsets
from salestally.llm.bucket_pointers import sort_suffixes
from salestally.llm.substring_dedup import dedup_substrings, with_kept_text
from tests.llm.support import (
    collect_by_id,
    documents,
    with_clashing_columns,
    make_words,
)
from tests.support import assert_matches_sql, max_partition_fraction, collect_multiset

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"\xff", b"abababab", b"\0" * 9, b"a" * 20])
).map(b"".join)


def brute_force_dedup(texts, width):
    seen_windows, results = set(), {}
    for doc_id, text in enumerate(map(str.encode, texts)):
        spans = []
        for start in range(len(text) - width + 1):
            if text[start : start + width] in seen_windows:
                span_start = (
                    spans.pop()["start"]
                    if spans and spans[-1]["stop"] >= start
                    else start
                )
                spans.append({"start": span_start, "stop": start + width})
            seen_windows.add(text[start : start + width])
        deduped = bytearray(text)
        for span in reversed(spans):
            del deduped[span["start"] : span["stop"]]
        results[doc_id] = (len(text), spans, bytes(deduped))
    return results


def test_sample_matches_reference_sql(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    report_df = queries.substring_dedup_report(spark, input_dir)
    assert_matches_sql(report_df, queries_sql.SUBSTRING_DEDUP_REPORT, input_dir)
    assert not report_df.filter("n_removed BETWEEN 1 AND n_bytes - 1").isEmpty()


@settings(deadline=None)
@given(REPETITIVE_BYTES, st.integers(1, 300), st.sampled_from([1, 16, 10_000]))
def test_suffixes_are_sorted_to_requested_depth(text, depth, batch_size):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(bucket_pointers, "WAVE_SUFFIXES", batch_size)
        order = sort_suffixes(np.frombuffer(text, np.uint8), depth).tolist()
    prefixes = [text[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(text))) and prefixes == sorted(prefixes)


@settings(deadline=None)
@given(
    st.lists(REPETITIVE_BYTES.map(lambda text: text.ljust(20, b"x")), min_size=1),
    st.integers(1, 20),
)
def test_segments_cover_each_window_once_and_equal_windows_share_an_anchor(
    texts, anchor_bytes
):
    buffer = b"".join(texts)
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    covered_positions, anchor_by_window = [], {}
    for start, stop, anchor, occurrences in zip(
        *split_into_segments(np.frombuffer(buffer, np.uint8), offsets, 20, anchor_bytes)
    ):
        windows = [buffer[pos : pos + 20] for pos in range(start, stop)]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert occurrences > 1 or len(set(windows)) == len(windows)
        covered_positions += range(start, stop)
    assert covered_positions == [
        pos
        for start, stop in zip(offsets, offsets[1:])
        for pos in range(start, stop - 19)
    ]


@pytest.mark.parametrize("width", [3, 24])
def test_chunked_documents_with_hot_anchors_match_brute_force(
    spark, as_if_large, monkeypatch, width
):
    monkeypatch.setattr(substring_dedup, "PIECE_WINDOWS", 70)
    monkeypatch.setattr(substring_dedup, "GROUP_USES", 50)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    rng = random.Random(width)
    fragments = [
        "a",
        "b",
        "é",
        "😀",
        "\0",
        "ab" * 15,
        "a passage that many of the texts share",
        *map(str, range(9)),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(150)]
    texts += texts[:3] * 30
    assert collect_by_id(
        dedup_substrings(documents(spark, texts).repartition(3), width)
    ) == brute_force_dedup(texts, width)


def test_substring_shared_by_all_documents_does_not_skew_partitions(
    spark, as_if_large, monkeypatch
):
    partition_fractions = []
    original_map_batches = substring_dedup.map_batches

    def map_batches_spy(df, function, schema):
        if "group" in df.columns and not partition_fractions:
            partition_fractions.append(max_partition_fraction(df))
        return original_map_batches(df, function, schema)

    monkeypatch.setattr(substring_dedup, "GROUP_USES", 500)
    monkeypatch.setattr(substring_dedup, "map_batches", map_batches_spy)
    texts = [f"{n}{'=' * 120}{n}" for n in range(1500)]
    assert collect_by_id(
        dedup_substrings(documents(spark, texts))
    ) == brute_force_dedup(texts, 100)
    assert partition_fractions[0] < 0.25


def test_edge_case_rows(spark):
    line = "é" + make_words("w", 40)[:98]
    long_text = make_words("long", 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, line[:60]),
        (4, line[60:]),
        (5, line),
        (5, line),
        (6, line),
        (6, f"{line}!"),
    ]
    rows += [
        (None, f"?{line}"),
        (7, line[:-1]),
        (8, "z" * 300_000),
        (9, long_text),
        (10, f"<{long_text}>"),
    ]
    result_df = dedup_substrings(
        with_clashing_columns(documents(spark, rows)).selectExpr("*", "0 AS start")
    )
    unchanged = {
        (doc_id, (text or "").encode(), 0): 1
        for doc_id, text in rows
        if doc_id in (1, 2, 3, 4, 7, 9)
    }
    changed = dict.fromkeys(
        [(6, b"", 1), (6, b"!", 1), (None, b"?", 1), (8, b"z", 1), (10, b"<>", 1)], 1
    )
    expected = unchanged | changed | {(5, line.encode(), 0): 2}
    assert (
        collect_multiset(result_df.selectExpr("doc_id", "kept", "size(removed)"))
        == expected
    )


def test_kept_text_drops_partial_utf8_characters(spark):
    # The duplicate span in the second text starts inside "Ω" and ends inside "è"; their leftover bytes would decode as "Ψ".
    texts = [
        "é shared words ã",
        "<Ω shared words è>😀",
        None,
        "añ shared words 1 shared words 2",
    ]
    result_df = with_kept_text(dedup_substrings(documents(spark, texts), min_bytes=12))
    actual = collect_by_id(result_df.select("doc_id", "kept", "text"))
    assert actual[1][0] == "<Ψ>😀".encode()
    assert [actual[doc_id][1] for doc_id in range(4)] == [texts[0], "<>😀", "", "añ12"]


def test_empty_input(spark):
    assert not collect_multiset(dedup_substrings(documents(spark, [])))
