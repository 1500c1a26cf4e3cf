"""Text quality scoring by weighted k-nearest-neighbour voting over labelled documents in a latent semantic space."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    xxhash64,
)

from salestally.llm.batches import (
    SLICE_BYTES,
    Batches,
    map_batches,
    pack_binary,
    split_by_weight,
    unpack_binary,
)
from salestally.llm.frames import select_id_and_text
from salestally.llm.vectors import directions
from salestally.llm.words import hash_words, split_words
from salestally.session import checkpoint, add_package_to_worker_path

MAX_EXAMPLES = 8192
DIMENSIONS = 64
NEIGHBOURS = 15
# Votes are weighted by cosine similarity to this power, so a few close examples of a rare kind outweigh many far ones.
VOTE_POWER = 16

# Half of the hash buckets hold words. The rest hold word shapes, which generalise across languages.
NUM_HASHED_TERMS = 1024
# Number of documents per matrix multiplication against the training examples.
BLOCK_DOCUMENTS = 128
NEUTRAL_SCORE = 0.5

# One bit per character class: lower case, upper case, digit, prose punctuation, other symbol.
CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:?'\"()-",
    "!#$%&*+/<=>@[\\]^_`{|}~",
)
CHAR_CLASS_BITS = np.array(
    [
        sum(1 << i for i, chars in enumerate(CHAR_CLASSES) if chr(byte) in chars)
        for byte in range(256)
    ]
)
SYMBOL_BITS = 0b11000


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A k-NN model holding IDF weights, the latent projection, and the training examples' unit vectors and labels."""

    term_weights: np.ndarray
    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, counts: np.ndarray) -> np.ndarray:
        """Project term counts to unit vectors in the latent space."""
        return directions((np.sqrt(counts) * self.term_weights) @ self.projection)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the quality score of each text."""
        counts = count_terms(texts)
        scores = np.full(len(texts), NEUTRAL_SCORE)
        if len(self.labels):
            vectors = self.embed(counts)
            for start in range(0, len(texts), BLOCK_DOCUMENTS):
                scores[start : start + BLOCK_DOCUMENTS] = self._vote(
                    vectors[start : start + BLOCK_DOCUMENTS]
                )
        # Round off floating-point noise, which depends on a text's position in its block.
        return np.where(counts.any(axis=1), scores.round(9), 0.0)

    def _vote(self, vectors: np.ndarray) -> np.ndarray:
        similarities = vectors @ self.examples.T
        kth = -min(self.neighbours, len(self.labels))
        thresholds = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - 1e-12, 1e-12
        )
        doc_indices, neighbour_indices = np.nonzero(similarities >= thresholds[:, None])
        weights = similarities[doc_indices, neighbour_indices] ** VOTE_POWER
        votes = np.bincount(
            doc_indices, weights * self.labels[neighbour_indices], len(vectors)
        )
        total_weights = np.bincount(doc_indices, weights, len(vectors))
        return np.divide(
            votes,
            total_weights,
            np.full(len(vectors), self.labels.mean()),
            where=total_weights > 0,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    neighbours: int = NEIGHBOURS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit a model on the documents labelled 0 or 1 in ``labels``, uniformly sampled down to ``max_examples``.

    The limit bounds both the model size and the data collected to the driver (4 KB per example). The
    latent space is spanned by the leading singular vectors of the examples' TF-IDF matrix.

    Null ids, null labels, labels with no matching document and texts without words are ignored.
    Multiple labels for an id are averaged, and an id with multiple texts counts as one example.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    labelled = checkpoint(
        labels.select(
            col(id_column).cast("bigint").alias("doc_id"),
            (col(label_column) == 1).alias("is_good"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(avg(col("is_good").cast("int")).alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Pre-filter to avoid sorting most rows, oversampling so that enough remain.
    sample_key = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53
    candidates = labelled.filter(
        sample_key < (2 * max_examples + 100) / max(labelled.count(), 1)
    )
    sample = texts.join(
        broadcast(candidates.orderBy(sample_key, "doc_id").limit(max_examples)),
        "doc_id",
    )
    deduplicated = sample.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    examples = map_batches(
        deduplicated, _count_batches, "doc_id bigint, label double, counts binary"
    ).toArrow()
    counts = unpack_binary(examples["counts"], np.float32)[0].reshape(
        -1, NUM_HASHED_TERMS
    )
    order = np.argsort(examples["doc_id"].to_numpy())
    order = order[counts.any(axis=1)[order]]
    return _fit(
        counts[order], examples["label"].to_numpy()[order], dimensions, neighbours
    )


def score_quality(
    documents: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a quality score from 0 to 1: the similarity-weighted mean label of the nearest training examples.

    The model is broadcast and each full text is compared with every example, without a shuffle.
    Scores depend only on the text, so duplicates score the same. Examples tied with the k-th
    neighbour also vote. A text with no similar example gets the mean training label, or 0.5 if the
    model has no examples. A null, empty or blank text scores 0. An existing ``score_column`` is
    replaced, and empty input produces an empty result.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    add_package_to_worker_path(documents.sparkSession)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.score(texts[span])
                    for span in _split_into_spans(texts)
                ]
            )
        )

    return documents.withColumn(score_column, score(coalesce(text_column, lit(""))))


def count_terms(texts: pa.Array) -> np.ndarray:
    """Count the hashed terms in each text: words, word shapes, and character-class bigrams of adjacent words."""
    words, offsets = split_words(texts)
    content, starts = unpack_binary(words.dictionary, np.uint8)
    # Append a zero sentinel so that indexing stays in bounds for an empty dictionary entry.
    content = np.append(content, 0)
    lengths = np.diff(starts)
    class_bits = np.bitwise_or.reduceat(CHAR_CLASS_BITS[content], starts[:-1])
    last_bytes = content[starts[1:] - 1]
    trailing_symbols = np.where(
        CHAR_CLASS_BITS[last_bytes] & SYMBOL_BITS, last_bytes, 0
    )
    shapes = (class_bits << 8 | trailing_symbols) << 6 | np.frexp(lengths)[1]

    indices = words.indices.to_numpy()
    num_word_buckets = NUM_HASHED_TERMS // 2
    row_offsets = np.repeat(np.arange(len(texts)) * NUM_HASHED_TERMS, np.diff(offsets))
    bigrams = np.where(
        indices[1:] == indices[:-1],
        1 << 10,
        class_bits[indices[:-1]] << 5 | class_bits[indices[1:]],
    )
    term_indices = (
        row_offsets
        + (
            hash_words(pc.ascii_lower(words.dictionary)) % np.uint64(num_word_buckets)
        ).astype(np.int64)[indices],
        row_offsets + _hash_shape_terms(shapes)[indices],
        (row_offsets[1:] + _hash_shape_terms(-1 - np.arange(2 << 10))[bigrams])[
            row_offsets[1:] == row_offsets[:-1]
        ],
    )
    counts = sum(
        np.bincount(flat_indices, minlength=len(texts) * NUM_HASHED_TERMS)
        for flat_indices in term_indices
    )
    return counts.reshape(-1, NUM_HASHED_TERMS).astype(np.float32)


def _hash_shape_terms(codes: np.ndarray) -> np.ndarray:
    """Map codes to the upper half of the hash buckets using Fibonacci hashing."""
    return NUM_HASHED_TERMS // 2 + (
        (codes * 0x9E3779B1 & 0xFFFFFFFF) * (NUM_HASHED_TERMS // 2) >> 32
    )


def _split_into_spans(texts: pa.Array) -> list[slice]:
    """Split texts into slices that limit the combined size of the texts and their term count rows."""
    return list(
        split_by_weight(
            pc.binary_length(texts).to_numpy() + 2 * NUM_HASHED_TERMS, SLICE_BYTES
        )
    )


def _count_batches(batches: Batches) -> Batches:
    for batch in batches:
        for span in _split_into_spans(batch["text"]):
            counts = count_terms(batch["text"][span])
            packed = pack_binary(
                counts.ravel(), np.arange(len(counts) + 1) * NUM_HASHED_TERMS
            )
            yield batch[span].drop_columns("text").append_column("counts", packed)


def _fit(
    counts: np.ndarray, labels: np.ndarray, dimensions: int, neighbours: int
) -> QualityModel:
    term_weights = 1 + np.log(
        (1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0))
    )
    blocks = np.array_split(counts, len(counts) // NUM_HASHED_TERMS + 1)
    gram = np.zeros((NUM_HASHED_TERMS, NUM_HASHED_TERMS))
    for block in blocks:
        tfidf = directions(np.sqrt(block) * term_weights)
        gram += tfidf.T @ tfidf
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = eigenvectors[:, eigenvalues > 1e-9][:, -dimensions:].copy()
    embedder = QualityModel(
        term_weights, projection, np.zeros((0, dimensions)), labels, neighbours
    )
    return QualityModel(
        term_weights,
        projection,
        np.vstack([*map(embedder.embed, blocks)]),
        labels,
        neighbours,
    )
