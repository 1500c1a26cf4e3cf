"""SentencePiece tokenization as a lattice search, with chunks combined by max-plus matrix products.

A path's state at a chunk boundary is the end position of the piece that reaches or crosses the
boundary, plus the context the next piece needs. A chunk's transfer matrix holds the best total
piece score from each entry state to each exit state.

In a unigram model, any piece may follow any other and the best path is the Viterbi path. Ties are
broken by the longest last piece, then the longest second-to-last piece, and so on.
In a BPE model, two pieces may be adjacent only if encoding their concatenation returns the same
two pieces. This leaves exactly one path, the one produced by the BPE merges.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from salestally.llm.batches import lengths_to_offsets, pack_binary, unpack_binary
from salestally.llm.words import TOKEN_DTYPE, WordEncoder

SPACE = "▁"
WORD_START = re.compile(f"(?<=[^{SPACE}]){SPACE}")
# Appending these protobuf fields to a model disables its character map, dummy prefix and whitespace trimming.
NO_NORMALISATION = b"\x1a\x06" + b"\x12\x00" + b"\x18\x00" + b"\x20\x00"
# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10
# Fixed-point scale for scores, so that sums do not depend on where a document is split.
SCORE_STEPS = 2**20
# Per-worker LRU cache sizes for piece pairs and chunks. Chunks repeat in long runs of padding.
CACHED_PAIRS = 2**16
CACHED_CHUNKS = 64

# (position between two pieces, context). The context is the previous piece; unigram models keep it only if unknown.
State = tuple[int, str]
# Best partial paths: position -> (entry state index, context) -> (score, previous state, last piece).
LatticeTable = dict[int, dict[tuple[int, str], tuple[int, State | None, str]]]
# Sparse transfer matrix: finite cells as (entry, exit, score). Ties for the same exit go to the earlier cell.
Matrix = Sequence[tuple[int, int, int]]


class Chunk(NamedTuple):
    """The slice ``text[begin:end]`` of a normalised document, with a margin overlapping any adjacent chunks."""

    text: str
    begin: int
    end: int


class PieceModel:
    """Encodes normalised text, whole or in chunks, and decodes token ids."""

    def __init__(self, definition: bytes) -> None:
        self.processor = processor = SentencePieceProcessor(model_proto=definition)
        self._segmenter = SentencePieceProcessor(
            model_proto=definition + NO_NORMALISATION
        )
        self._size = processor.get_piece_size()
        self._merges = not _is_unigram_model(processor)
        special_checks = (processor.is_byte, processor.is_unknown, processor.is_control)
        ids = np.flatnonzero(
            ~np.any(
                [check(list(range(self._size))) for check in special_checks], axis=0
            )
        ).tolist()
        self._ids = dict(zip(processor.id_to_piece(ids), ids))
        # BPE scores only rank merges. There is a single valid path, so it needs no scoring.
        scale = 0 if self._merges else SCORE_STEPS
        self._scores = {
            piece: round(score * scale)
            for piece, score in zip(self._ids, processor.get_score(ids))
        }
        self._unknown_score = min(self._scores.values()) - UNKNOWN_PENALTY * scale
        self._prefixes = {
            piece[:stop] for piece in self._ids for stop in range(1, len(piece))
        }
        self._joined_letters = {
            piece[i : i + 2] for piece in self._ids for i in range(len(piece) - 1)
        }
        self.longest_piece = max(map(len, self._ids))
        self._has_words = SPACE in self._ids and not any(
            map(WORD_START.search, self._ids)
        )
        self._words = WordEncoder(self._encode_words)
        self._may_follow = lru_cache(CACHED_PAIRS)(self._may_follow)
        self.transfer_matrix = lru_cache(CACHED_CHUNKS)(self.transfer_matrix)
        self.backtrace = lru_cache(CACHED_CHUNKS)(self.backtrace)

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode normalised texts as token ids. If no piece spans two words, each distinct word is segmented once."""
        content, offsets = unpack_binary(pa.array(texts, pa.large_string()), np.uint8)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._has_words:
            first, second, third = SPACE.encode()
            spaces = np.flatnonzero(
                (content[:-2] == first)
                & (content[1:-1] == second)
                & (content[2:] == third)
            )
            is_boundary[spaces] = True
            is_boundary[spaces + 3] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary(content, boundaries).view(pa.string()).dictionary_encode()
        ids, id_offsets = self._words.encode(
            words, np.searchsorted(boundaries, offsets)
        )
        return pa.ListArray.from_arrays(id_offsets, ids.view(np.int32))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids. Return null for a list that is null or has a null or out-of-range id."""

        def decode_ids(ids: pa.Array | None) -> str | None:
            if ids is None or ids.null_count:
                return None
            ids = ids.to_numpy()
            return (
                self.processor.decode(ids.tolist())
                if ((ids >= 0) & (ids < self._size)).all()
                else None
            )

        return pa.array(
            [decode_ids(id_list.values) for id_list in id_lists], pa.string()
        )

    def cut(self, text: str, chunk_chars: int) -> list[Chunk]:
        """Split normalised text into chunks, using a chunk size large enough that no piece touches both ends."""
        margin = self.longest_piece
        chunk_size = max(chunk_chars, 2 * self.longest_piece)
        chunks = []
        for begin in range(0, max(len(text), 1), chunk_size):
            start = max(begin - margin, 0)
            end = min(begin + chunk_size, len(text))
            chunks.append(Chunk(text[start : end + margin], begin - start, end - start))
        return chunks

    def transfer_matrix(self, chunk: Chunk) -> Matrix:
        """Compute the chunk's transfer matrix in a single forward pass over all entry states."""
        table = self._forward(
            chunk, self._states(chunk.text, chunk.begin), self._middle(chunk)
        )
        cells = []
        for exit_, (pos, piece) in enumerate(self._states(chunk.text, chunk.end)):
            scores = {
                entry: score
                for (entry, context), (score, _, _) in table[pos].items()
                if context == piece
            }
            paths = {
                entry: (
                    [] if self._merges else list(_backtrack(table, entry, (pos, piece)))
                )
                for entry in scores
            }
            cells += [
                (entry, exit_, scores[entry]) for entry in sorted(scores, key=paths.get)
            ]
        return cells

    def backtrace(self, chunk: Chunk, entry: int, exit_: int) -> list[int]:
        """Return the token ids on the chunk's best path between the given entry and exit states."""
        source = self._states(chunk.text, chunk.begin)[entry]
        target = self._states(chunk.text, chunk.end)[exit_]
        return self._best_ids(chunk, source, target, self._middle(chunk))

    def _forward(
        self, chunk: Chunk, entry_states: Sequence[State], shared_span: range
    ) -> LatticeTable:
        table: LatticeTable = defaultdict(dict)
        for entry, (pos, piece) in enumerate(entry_states):
            table[pos][entry, piece] = 0, None, ""
        pos = chunk.begin
        while pos < chunk.end:
            is_shared = pos in shared_span
            for piece in (
                [chunk.text[pos : shared_span.stop]]
                if is_shared
                else self._pieces_at(chunk.text, pos)
            ):
                stop, context = self._state_after(chunk.text, pos, piece)
                piece_score = (
                    0 if is_shared else self._scores.get(piece, self._unknown_score)
                )
                best_paths = table[stop]
                for (entry, prev_piece), (score, _, _) in table[pos].items():
                    if (
                        is_shared
                        or not self._merges
                        or self._may_follow(prev_piece, piece)
                    ):
                        # Longer pieces reach this end position first, so the strict comparison favours them in a tie.
                        key = entry, "" if is_shared else context
                        if (
                            key not in best_paths
                            or score + piece_score > best_paths[key][0]
                        ):
                            best_paths[key] = (
                                score + piece_score,
                                (pos, prev_piece),
                                piece,
                            )
            pos = shared_span.stop if is_shared else pos + 1
        return table

    def _middle(self, chunk: Chunk) -> range:
        """Return the span shared by all paths, between the chunk's first and last positions that no piece can cross."""
        interior = range(
            chunk.begin + self.longest_piece, chunk.end - self.longest_piece
        )
        first, last = (
            next(
                (
                    pos
                    for pos in positions
                    if chunk.text[pos - 1 : pos + 1] not in self._joined_letters
                ),
                0,
            )
            for positions in (interior, reversed(interior))
        )
        return range(first, last)

    def _best_ids(
        self, chunk: Chunk, source: State, target: State, shared_span: range
    ) -> list[int]:
        ids, unk_id = [], self.processor.unk_id()
        for start, piece in reversed(
            list(_backtrack(self._forward(chunk, [source], shared_span), 0, target))
        ):
            ids += (
                self.encode([piece]).values.to_numpy().tolist()
                if start in shared_span
                else self._piece_ids(piece)
            )
        if unk_id not in ids:
            return ids
        # Collapse consecutive unknown characters into a single id.
        context_ids = self._piece_ids(source[1])[-1:] or [None]
        return [
            token_id
            for prev_id, token_id in pairwise(context_ids + ids)
            if not prev_id == token_id == unk_id
        ]

    def _states(self, text: str, boundary: int) -> list[State]:
        """List the states after pieces covering the character before a boundary; each document end has only one."""
        if boundary in (0, len(text)):
            return [(boundary, "")]
        starts = range(max(boundary - self.longest_piece, 0), boundary)
        states = {
            self._state_after(text, start, piece)
            for start in starts
            for piece in self._pieces_at(text, start)
        }
        return sorted(state for state in states if state[0] >= boundary)

    def _state_after(self, text: str, start: int, piece: str) -> State:
        stop = start + len(piece)
        return stop, (
            piece
            if stop < len(text) and (self._merges or piece not in self._ids)
            else ""
        )

    def _pieces_at(self, text: str, start: int) -> Iterator[str]:
        """Yield the character at ``start``, even if out of vocabulary, then each longer piece that matches there."""
        yield (piece := text[start])
        while piece in self._prefixes and start + len(piece) < len(text):
            piece = text[start : start + len(piece) + 1]
            if piece in self._ids:
                yield piece

    def _may_follow(self, prev_piece: str, piece: str) -> bool:
        if prev_piece and prev_piece[-1] + piece[0] not in self._joined_letters:
            return self._may_follow("", piece)
        return self._segmenter.encode(prev_piece + piece) == self._piece_ids(
            prev_piece
        ) + self._piece_ids(piece)

    def _piece_ids(self, piece: str) -> list[int]:
        return (
            [self._ids[piece]] if piece in self._ids else self._segmenter.encode(piece)
        )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words, using the library only for BPE because its Viterbi rounding breaks ties arbitrarily."""
        if self._merges:
            encoded = self._segmenter.encode(words, num_threads=1)
        else:
            encoded = [
                self._best_ids(
                    Chunk(word, 0, len(word)), (0, ""), (len(word), ""), range(0)
                )
                for word in words
            ]
        ids = np.fromiter(
            (token_id for word_ids in encoded for token_id in word_ids), TOKEN_DTYPE
        )
        return (
            pack_binary(
                ids, lengths_to_offsets(np.fromiter(map(len, encoded), np.int64))
            )
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


@lru_cache(maxsize=1)
def load_model(definition: bytes) -> PieceModel:
    """Load the model once per worker so that its word cache is reused."""
    return PieceModel(definition)


def find_best_states(matrices: Sequence[Matrix]) -> list[int]:
    """Return the state at each chunk boundary on the best path through a document's transfer matrices.

    The max-plus product is associative, so adjacent matrices are multiplied in a tree reduction.
    A top-down pass then recovers each product's intermediate state from its entry and exit states.
    """
    levels = []
    while len(matrices) > 1:
        products, backpointers = zip(
            *map(_max_plus_multiply, matrices[::2], matrices[1::2])
        )
        levels.append(backpointers)
        matrices = [*products, *matrices[2 * len(products) :]]
    if not matrices[0]:
        raise ValueError("The model admits no path through the document.")
    states = [0, 0]
    for backpointers in reversed(levels):
        expanded = [
            state
            for i, via in enumerate(backpointers)
            for state in (states[i], via[states[i], states[i + 1]])
        ]
        states = [*expanded, *states[len(backpointers) :]]
    return states


def _max_plus_multiply(
    left: Matrix, right: Matrix
) -> tuple[Matrix, dict[tuple[int, int], int]]:
    """Return the max-plus product and each cell's intermediate state. The order of ``right`` breaks ties first."""
    incoming = defaultdict(list)
    scores = {}
    backpointers = {}
    for entry, mid_state, score in left:
        incoming[mid_state].append((entry, score))
    for mid_state, exit_, right_score in right:
        for entry, score in incoming[mid_state]:
            if (entry, exit_) not in scores or score + right_score > scores[
                entry, exit_
            ]:
                scores.pop((entry, exit_), None)
                scores[entry, exit_], backpointers[entry, exit_] = (
                    score + right_score,
                    mid_state,
                )
    return [(*endpoints, score) for endpoints, score in scores.items()], backpointers


def _backtrack(
    table: LatticeTable, entry: int, state: State
) -> Iterator[tuple[int, str]]:
    """Yield the start and text of each piece on the best path from ``entry`` to ``state``, in reverse order."""
    while True:
        _, state, piece = table[state[0]][entry, state[1]]
        if state is None:
            return
        yield state[0], piece


def _is_unigram_model(processor: SentencePieceProcessor) -> bool:
    """Return whether the model is unigram, the only type that supports n-best encoding."""
    try:
        processor.nbest_encode("a", nbest_size=2)
    except RuntimeError:
        return False
    return True
