"""Detects and collapses consecutively repeated word sequences (periodic runs) in text, without a shuffle."""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from salestally.llm.batches import (
    Batches,
    split_batch_by_text_size,
    map_batches,
    lengths_to_offsets,
    slice_text_batches,
)
from salestally.llm.frames import select_id_and_text
from salestally.llm.maximal_pairs import find_runs
from salestally.llm.words import split_words

MIN_WORDS = 6
MIN_REPEATS = 4
# Size limit for texts that share one suffix array, which uses about 200 bytes of memory per word.
SORT_BATCH_BYTES = 2**19

RUN_FIELDS = ("start", "length", "period")
# Matches a word and all of its leading whitespace.
SPACED_WORD = re.compile(rb"(?<!\s)\s*\S+")


def collapse_runs(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    min_repeats: int = MIN_REPEATS,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_spacing: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``runs`` (sorted by start and period) and ``collapsed`` text.

    Words are split on ASCII whitespace, compared exactly and indexed from 0. A run is a maximal
    span of words with smallest period ``period``, whose ``length`` is at least ``min_words`` words
    and ``min_repeats`` periods. Periods have no upper bound, and runs may overlap or be nested.
    The collapsed text drops every word that is in a run but past its first period, and joins the
    remaining words with single spaces. With ``keep_spacing``, only those words and their leading
    whitespace are removed, so other line breaks are preserved and a text without runs is unchanged.

    A null or empty text has no words or runs and collapses to an empty string. A very long text is
    processed whole in one task, in about O(n log n) time even if it is a single run. Rows are
    processed independently, including those with null or duplicate ids. Other columns are ignored,
    and empty input returns an empty result.
    """
    if min_words < 1 or min_repeats < 2:
        raise ValueError("A run must have a word and repeat its period at least twice.")
    run_schema = f"struct<{', '.join(f'{name}: bigint' for name in RUN_FIELDS)}>"
    return map_batches(
        select_id_and_text(documents, id_column, text_column),
        partial(
            _collapse_batches,
            min_words=min_words,
            min_repeats=min_repeats,
            keep_spacing=keep_spacing,
        ),
        f"doc_id bigint, n_words bigint, runs array<{run_schema}>, collapsed string",
    )


def _collapse_batches(
    batches: Batches, min_words: int, min_repeats: int, keep_spacing: bool
) -> Batches:
    for batch in (
        sub_batch
        for text_batch in slice_text_batches(batches)
        for sub_batch in split_batch_by_text_size(text_batch, SORT_BATCH_BYTES)
    ):
        words, offsets = split_words(batch["text"].cast(pa.string()))
        run_doc_idx, starts, lengths, periods = _find_runs_in_texts(
            words, offsets, min_words, min_repeats
        )
        coverage_deltas = np.zeros(len(words) + 1, np.int32)
        np.add.at(coverage_deltas, offsets[run_doc_idx] + starts + periods, 1)
        np.add.at(coverage_deltas, offsets[run_doc_idx] + starts + lengths, -1)
        is_kept = np.cumsum(coverage_deltas[:-1]) == 0
        if keep_spacing:
            filtered_texts = map(
                _filter_words,
                batch["text"].cast(pa.binary()).to_pylist(),
                np.split(is_kept, offsets[1:-1]),
            )
            collapsed = pa.array(filtered_texts, pa.binary()).view(pa.string())
        else:
            filtered_words = pa.ListArray.from_arrays(
                lengths_to_offsets(is_kept)[offsets],
                words.filter(is_kept).dictionary_decode(),
            )
            collapsed = pc.binary_join(filtered_words, " ")
        runs = pa.StructArray.from_arrays([starts, lengths, periods], RUN_FIELDS)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": np.diff(offsets),
                "runs": pa.ListArray.from_arrays(
                    np.searchsorted(run_doc_idx, np.arange(len(batch) + 1)), runs
                ),
                "collapsed": collapsed,
            }
        )


def _filter_words(text: bytes, is_kept: np.ndarray) -> bytes:
    keep_flags = iter(is_kept)
    return (
        text
        if is_kept.all()
        else SPACED_WORD.sub(lambda match: match[0] if next(keep_flags) else b"", text)
    )


def _find_runs_in_texts(
    words: pa.DictionaryArray, offsets: np.ndarray, min_words: int, min_repeats: int
) -> tuple[np.ndarray, ...]:
    """Return each run's text index, start, length and period. Each text gets a disjoint alphabet and an end sentinel."""
    doc_idx = np.arange(len(offsets) - 1)
    alphabet_size = len(words.dictionary) + 1
    symbols = (
        np.repeat(doc_idx * alphabet_size + 1, np.diff(offsets))
        + words.indices.to_numpy()
    )
    starts, lengths, periods = find_runs(
        np.insert(symbols, offsets[1:], doc_idx * alphabet_size), min_words, min_repeats
    ).T
    doc_starts = offsets[:-1] + doc_idx
    run_doc_idx = np.searchsorted(doc_starts, starts, "right") - 1
    return run_doc_idx, starts - doc_starts[run_doc_idx], lengths, periods
