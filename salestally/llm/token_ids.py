"""Encode texts to token ids with ``tokenizers``, minimising tokenizer calls where the vocabulary type allows."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from salestally.llm.batches import lengths_to_offsets, pack_binary, unpack_binary
from salestally.llm.words import TOKEN_DTYPE, WordEncoder, split_words

# The flattened token ids of a batch of texts, and each text's offset into them.
EncodedBatch = tuple[np.ndarray, np.ndarray]

TRAILING_PUNCTUATION = ",."
# Latin-1 letters only. Some others decompose into a letter and an accent, which would merge with trailing punctuation.
ALPHABETIC_STEM_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> Callable[[pa.Array], EncodedBatch]:
    """Return a function that encodes texts. It is built once per worker so that its word cache is reused."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # If the vocabulary has an end-of-word suffix and drops whitespace, a word's ids do not depend on context.
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not suffix or _encode_text(tokenizer, " \t\n\v\f\r"):
        return partial(_encode_texts, tokenizer)
    vocabulary = tokenizer.get_vocab()
    ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
    ends_word[
        [token_id for token, token_id in vocabulary.items() if token.endswith(suffix)]
    ] = True
    encoder = WordEncoder(partial(_encode_words, tokenizer, ends_word))
    if _encode_text(tokenizer, f"Word{TRAILING_PUNCTUATION}") == _encode_text(
        tokenizer, f"word {TRAILING_PUNCTUATION}"
    ):
        return partial(_encode_by_stems, encoder)
    return lambda texts: encoder.encode(*split_words(texts))


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> EncodedBatch:
    ids = [_encode_text(tokenizer, text) for text in texts.to_pylist()]
    return np.fromiter(chain.from_iterable(ids), TOKEN_DTYPE), lengths_to_offsets(
        np.array([len(text_ids) for text_ids in ids])
    )


def _encode_by_stems(encoder: WordEncoder, texts: pa.Array) -> EncodedBatch:
    """Encode texts, tokenising each alphabetic stem once. Case and trailing punctuation must not affect its ids."""
    words, word_offsets = split_words(texts)
    stems = pc.ascii_rtrim(words.dictionary, TRAILING_PUNCTUATION)
    is_alphabetic = pc.match_substring_regex(stems, ALPHABETIC_STEM_PATTERN)
    content, starts = unpack_binary(
        pc.if_else(is_alphabetic, pc.ascii_lower(words.dictionary), words.dictionary),
        np.uint8,
    )
    split_offsets = np.repeat(starts, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(
        pc.if_else(is_alphabetic, stems, words.dictionary)
    ).to_numpy()
    word_parts = (
        pack_binary(content, split_offsets).view(pa.string()).dictionary_encode()
    )
    encoded_words = pack_binary(
        *encoder.encode(word_parts, 2 * np.arange(len(starts)))
    ).cast(pa.large_binary())
    ids, id_offsets = unpack_binary(encoded_words.take(words.indices), TOKEN_DTYPE)
    return ids, id_offsets[word_offsets]


def _encode_words(
    tokenizer: Tokenizer, ends_word: np.ndarray, words: list[str]
) -> list[bytes]:
    """Encode words, joining alphabetic ones into one text (twice as fast) if each yields one end-of-word token."""
    alphabetic_words = list(filter(str.isalpha, words))
    ids_by_word = {}
    ids = np.array(_encode_text(tokenizer, " ".join(alphabetic_words)), TOKEN_DTYPE)
    if len(stops := np.flatnonzero(ends_word[ids]) + 1) == len(alphabetic_words):
        ids_by_word.update(
            zip(
                alphabetic_words,
                pack_binary(ids, np.append(0, stops)).to_numpy(zero_copy_only=False),
            )
        )
    remaining_words = [word for word in words if word not in ids_by_word]
    encoding = tokenizer.encode(
        remaining_words, is_pretokenized=True, add_special_tokens=False
    )
    offsets = np.searchsorted(encoding.word_ids, np.arange(len(remaining_words) + 1))
    ids_by_word.update(
        zip(
            remaining_words,
            pack_binary(np.array(encoding.ids, TOKEN_DTYPE), offsets).to_numpy(
                zero_copy_only=False
            ),
        )
    )
    return list(map(ids_by_word.get, words))
