"""Word splitting and cached tokenisation, which avoids re-encoding repeated words."""

from __future__ import annotations

import os
from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from salestally.llm.batches import lengths_to_offsets, split_by_weight, unpack_binary

TOKEN_DTYPE = np.dtype("<u4")

# Per-worker cache limits. A full cache uses about 60 MB.
MAX_CACHED_WORDS = 400_000
MAX_CACHED_WORD_BYTES = 64
# Limit the batch size because tokenizers use dozens of bytes of memory per input byte.
ENCODE_BATCH_BYTES = 16 * 1024


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the dictionary-encoded words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(words).to_numpy() > 0
    return (
        words.dictionary_encode().filter(is_word),
        lengths_to_offsets(is_word)[parts.offsets.to_numpy()],
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(words))


class WordEncoder:
    """Caching word-to-token-id encoder for tokenizers whose tokens never cross word boundaries."""

    def __init__(self, encode_words: Callable[[list[str]], list[bytes]]) -> None:
        self._encode_words = encode_words
        self._known: dict[str, bytes] = {}

    def encode(
        self, words: pa.DictionaryArray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words, and ``word_offsets`` converted to token offsets."""
        unique_words = words.dictionary.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(
            map(self._known.get, unique_words), object, len(unique_words)
        )
        misses = np.flatnonzero(np.equal(encoded, None))
        byte_lengths = pc.binary_length(words.dictionary).to_numpy()[misses]
        for batch in split_by_weight(byte_lengths, ENCODE_BATCH_BYTES):
            encoded[misses[batch]] = np.fromiter(
                self._encode_words(unique_words[misses[batch]].tolist()), object
            )
        cacheable = misses[byte_lengths <= MAX_CACHED_WORD_BYTES]
        self._known.update(zip(unique_words[cacheable], encoded[cacheable]))
        if len(self._known) > MAX_CACHED_WORDS:
            # Evict the newest entries, since frequent words tend to be cached first.
            self._known = dict(islice(self._known.items(), MAX_CACHED_WORDS * 3 // 4))
        ids, id_offsets = unpack_binary(
            pa.array(encoded, pa.large_binary()).take(words.indices), TOKEN_DTYPE
        )
        return ids, id_offsets[word_offsets]
