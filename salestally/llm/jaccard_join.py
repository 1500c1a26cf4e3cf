"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

The filter is from Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). Shingles are sorted
by ascending frequency, and a document's *slack* is how many of them a similar document may be missing.
Two similar documents must share at least m of their first slack + m shingles. A longer prefix
costs more lookups but yields fewer candidates, so m is chosen per document.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    min_by,
    octet_length,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from salestally.llm.batches import (
    lengths_to_offsets,
    ranges,
    find_run_offsets,
    split_by_weight,
    unpack_binary,
)
from salestally.llm.frames import select_id_and_text, pack_row_struct
from salestally.llm.links import Pairs, link_in_tiles, with_cliques, with_components
from salestally.llm.shingles import ChunkDocumentIndex, map_shared_runs
from salestally.operators.joins import salted_join
from salestally.session import checkpoint

WEIGHTED_RUN_DTYPE = np.dtype([("id", "<u8"), ("weight", "<u4")])
PROFILE_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "shared": pa.int64(),
        "runs": pa.binary(),
        "prefix": pa.int64(),
        "matches": pa.int64(),
        "leaders": pa.list_(pa.int64()),
        "most_holders": pa.int64(),
    }
)

# A document with more runs than this counts as multiple members when sizing its block.
RUNS_PER_MEMBER = 512
# Cost of enumerating one pair of documents that share an item, measured in matrix product cells.
CELLS_PER_LISTED_PAIR = 300
WORKING_CELLS = 2**20


class DocumentProfile(NamedTuple):
    """Per-document data needed by the similarity join.

    The first ``prefix`` runs must yield ``matches`` shared shingles. The last two fields describe the
    runs in the shortest prefix, at least one of which occurs in any similar document: ``leaders``
    holds their blocking keys and ``most_holders`` their maximum document frequency.
    """

    size: int
    shared: int
    runs: bytes
    prefix: int
    matches: int
    leaders: np.ndarray
    most_holders: int


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``n_links`` and ``component_id`` for each row.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document is represented by its set
    of ``width``-word shingles, or by a single shingle if it has fewer words. Two rows are linked when
    their Jaccard similarity is at least ``threshold``, and ``component_id`` is the smallest id in the
    connected component. Results are exact, barring collisions of 64-bit shingle hashes.

    Documents with more unshared shingles than their slack are pruned after counting. Exact duplicates,
    and documents that differ only in unshared shingles, are collapsed into one equivalence class.
    Classes are blocked on the leaders of the runs in their shortest prefix, which gives few blocking
    keys even among thousands of near-duplicates.

    Null, empty or blank text has no shingles and no links. A row with a null id has no links and a
    null component. Rows with the same id are compared individually, and their components are merged.
    Very long text is shingled in full by a single task, with no shingles dropped. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError("The threshold must lie in (0, 1] and a shingle needs a word.")
    ratio = Fraction(threshold).limit_denominator(1_000_000)
    profiles_df = checkpoint(
        map_shared_runs(
            select_id_and_text(documents, id_column, text_column),
            width,
            partial(_profile_chunk, ratio=ratio),
            f"doc_id bigint, n_shingles bigint, key binary, profile {from_arrow_type(PROFILE_TYPE).simpleString()}",
        )
    )
    classes_df = checkpoint(
        profiles_df.where(col("key").isNotNull())
        .groupBy("key")
        .agg(
            F.min("doc_id").alias("node"),
            count("*").alias("copies"),
            first("profile").alias("profile"),
        )
        .select("key", "node", "copies", "profile.*")
    )
    row_weight = greatest(
        lit(1), octet_length("runs") / (RUNS_PER_MEMBER * WEIGHTED_RUN_DTYPE.itemsize)
    )
    # Skip classes whose prefix occurs only in their own documents, since they have no candidate pairs.
    blocking_key = explode(
        when(col("most_holders") > col("copies"), col("leaders"))
    ).alias("leader")
    classes_df = with_cliques(
        classes_df,
        classes_df.select("*", blocking_key),
        ["leader"],
        row_weight,
        partial(_find_centres, ratio=ratio),
    )
    links = link_in_tiles(
        classes_df.select("*", blocking_key),
        ["leader"],
        row_weight,
        partial(_find_similar_pairs, ratio=ratio),
    )
    intra_class_links = when(
        _is_similar(col("shared"), 2 * col("size"), ratio), col("copies") - 1
    ).otherwise(0)
    return with_components(
        profiles_df.drop("profile"),
        "doc_id",
        classes_df.withColumn("links", intra_class_links),
        links,
    )


def drop_near_duplicates(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each ``jaccard_join`` component.

    All columns are preserved. Unlinked rows, such as those with a null id or no words, are kept. Rows
    with the same id are kept or dropped together, except that an id with multiple linked rows keeps
    only one row.
    """
    linked_ids_df = (
        jaccard_join(documents, threshold, width, id_column, text_column)
        .where(col("n_links") > 0)
        .groupBy("doc_id")
        .agg(
            (F.min("component_id") == col("doc_id")).alias("is_first"),
            (count("*") > 1).alias("is_repeated"),
        )
    )
    linked_ids_df = checkpoint(
        linked_ids_df.where(~col("is_first") | col("is_repeated"))
    )
    packed_df = documents.select(
        col(id_column).cast("bigint").alias("doc_id"), pack_row_struct()
    )
    deduplicated_df = salted_join(packed_df, linked_ids_df, ["doc_id"], "left_anti")
    if not linked_ids_df.where("is_first").isEmpty():
        duplicate_id_df = salted_join(
            packed_df, linked_ids_df.where("is_first"), ["doc_id"], "left_semi"
        )
        deduplicated_df = deduplicated_df.unionByName(
            duplicate_id_df.groupBy("doc_id").agg(
                min_by("row", to_json("row")).alias("row")
            )
        )
    return deduplicated_df.select("row.*")


def choose_prefix(
    frequencies: np.ndarray, weights: np.ndarray, slack: int
) -> tuple[int, int, int]:
    """Return the shortest and lowest-cost prefix lengths, in runs, and the matches the latter requires.

    ``slack`` is the slack remaining after subtracting the document's unshared shingles. Filtering costs
    one lookup for each other document containing each prefix run. The total matches across those
    documents bound how many can reach the required count, and verifying each costs one step per run.
    """
    required_matches = np.cumsum(weights) - slack
    shortest_idx = int(np.searchsorted(required_matches, 1))
    lookup_costs = np.cumsum(frequencies - 1.0)[shortest_idx:]
    max_candidates = np.minimum(
        lookup_costs[0],
        np.cumsum((frequencies - 1.0) * weights)[shortest_idx:]
        / required_matches[shortest_idx:],
    )
    best_idx = shortest_idx + int(
        np.argmin(lookup_costs + max_candidates * len(weights))
    )
    return shortest_idx + 1, best_idx + 1, int(required_matches[best_idx])


def _is_similar(overlap, size_sum, ratio: Fraction):
    """Whether the overlap is ``ratio`` or more of the union, in whole numbers; for columns and arrays alike."""
    return overlap * ratio.denominator >= (size_sum - overlap) * ratio.numerator


def _profile_chunk(
    roster: ChunkDocumentIndex, runs: np.ndarray, ratio: Fraction
) -> pa.Table:
    """Return a chunk's documents, with a class key and profile for those with enough shared shingles to match."""
    group_sizes = np.diff(roster.member_offsets)
    doc_count = len(roster.sizes)
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    group_weights = np.bincount(runs["holder"], runs["weight"], len(group_sizes))
    shared_counts = np.bincount(
        roster.members, group_weights[group_ids], doc_count
    ).astype(np.int64)
    slack = shared_counts + roster.sizes * ratio.numerator // -ratio.denominator

    is_eligible = slack[roster.members] >= 0
    run_counts = np.bincount(runs["holder"], minlength=len(group_sizes))
    doc_indices = np.repeat(
        roster.members[is_eligible], run_counts[group_ids[is_eligible]]
    )
    runs = runs[
        ranges(
            lengths_to_offsets(run_counts)[group_ids[is_eligible]],
            run_counts[group_ids[is_eligible]],
        )
    ]
    order = np.lexsort((runs["id"], runs["leader"], runs["frequency"], doc_indices))
    doc_indices = doc_indices[order]
    runs = runs[order]

    keys = [None] * doc_count
    profiles = [None] * doc_count
    offsets = find_run_offsets(doc_indices)
    for start, stop in zip(offsets, offsets[1:]):
        doc_idx = doc_indices[start]
        doc_runs = runs[start:stop]
        if roster.doc_ids[doc_idx] is not None:
            min_prefix_len, prefix_len, required_matches = choose_prefix(
                doc_runs["frequency"],
                doc_runs["weight"].astype(np.int64),
                slack[doc_idx],
            )
            packed_runs = (
                doc_runs[["id", "weight"]].astype(WEIGHTED_RUN_DTYPE).tobytes()
            )
            size = int(roster.sizes[doc_idx])
            keys[doc_idx] = xxhash.xxh3_128_digest(packed_runs, seed=size)
            blocking_keys = np.unique(doc_runs["leader"][:min_prefix_len])
            max_frequency = doc_runs["frequency"][min_prefix_len - 1]
            profiles[doc_idx] = DocumentProfile(
                size,
                shared_counts[doc_idx],
                packed_runs,
                prefix_len,
                required_matches,
                blocking_keys,
                max_frequency,
            )
    return pa.table(
        {
            "doc_id": pa.array(roster.doc_ids, pa.int64()),
            "n_shingles": roster.sizes,
            "key": pa.array(keys, pa.binary()),
            "profile": pa.array(profiles, PROFILE_TYPE),
        }
    )


def _find_centres(sample: pa.Table, members: pa.Table, ratio: Fraction) -> np.ndarray:
    """Return the centre's hash for members close enough to it to form a clique, and 0 for the rest.

    The centre is the set of runs present in more than half of the sample. The intersection of two
    members is missing at most the sum of the centre shingles that each of them is missing.
    """
    sample_runs, _ = unpack_binary(sample["runs"], WEIGHTED_RUN_DTYPE)
    _, first_indices, frequencies = np.unique(
        sample_runs["id"], return_index=True, return_counts=True
    )
    centre = sample_runs[first_indices[2 * frequencies > len(sample)]]
    runs, offsets = unpack_binary(members["runs"], WEIGHTED_RUN_DTYPE)
    centre_overlaps = np.diff(
        lengths_to_offsets(runs["weight"] * np.isin(runs["id"], centre["id"]))[offsets]
    )
    is_close = _is_similar(
        2 * centre_overlaps - int(centre["weight"].sum()),
        2 * members["size"].to_numpy(),
        ratio,
    )
    return is_close * np.uint64(xxhash.xxh3_64_intdigest(centre.tobytes()))


def _find_similar_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, ratio: Fraction
) -> Pairs:
    sizes = tile["size"].to_numpy()
    required_matches = tile["matches"].to_numpy()
    size_sums = sizes[left, None] + sizes[right]
    is_candidate = (left[:, None] < right) & _is_similar(
        np.minimum(sizes[left, None], sizes[right]), size_sums, ratio
    )

    # Compare each pair only under its smallest shared blocking key to avoid duplicate pairs.
    blocking_keys = pc.list_flatten(tile["leaders"]).to_numpy()
    is_smaller_key = blocking_keys < tile["leader"][0].as_py()
    doc_indices = pc.list_parent_indices(tile["leaders"]).to_numpy()[is_smaller_key]
    is_candidate &= (
        _compute_overlaps(
            doc_indices,
            blocking_keys[is_smaller_key],
            np.ones(len(doc_indices)),
            left,
            right,
        )
        == 0
    )
    if not is_candidate.any():
        return left[:0], right[:0]
    runs, offsets = unpack_binary(tile["runs"], WEIGHTED_RUN_DTYPE)

    def compute_candidate_overlaps(lengths: np.ndarray) -> np.ndarray:
        candidates = np.union1d(
            left[is_candidate.any(axis=1)], right[is_candidate.any(axis=0)]
        )
        candidate_runs = runs[ranges(offsets[candidates], lengths[candidates])]
        return _compute_overlaps(
            np.repeat(candidates, lengths[candidates]),
            candidate_runs["id"],
            candidate_runs["weight"],
            left,
            right,
        )

    is_candidate &= compute_candidate_overlaps(tile["prefix"].to_numpy()) >= np.minimum(
        required_matches[left, None], required_matches[right]
    )
    left_indices, right_indices = np.nonzero(
        is_candidate
        & _is_similar(compute_candidate_overlaps(np.diff(offsets)), size_sums, ratio)
    )
    return left[left_indices], right[right_indices]


def _compute_overlaps(
    doc_indices: np.ndarray,
    items: np.ndarray,
    weights: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Compute the total weight of shared items for each pair of left and right documents.

    Each side must be a contiguous index range. Pairs are enumerated for rare items, while frequent
    items use a matrix product.
    """
    overlaps = np.zeros((len(left), len(right)))
    if not len(items):
        return overlaps
    order = np.argsort(items)
    doc_indices, posting_offsets = doc_indices[order], find_run_offsets(items[order])
    weights = weights[order[posting_offsets[:-1]]].astype(float)
    items = np.repeat(np.arange(len(weights)), np.diff(posting_offsets))
    left_index, right_index = (
        _InvertedIndex(doc_indices, items, len(weights), side) for side in (left, right)
    )

    pair_counts = left_index.counts * right_index.counts
    is_frequent = pair_counts * CELLS_PER_LISTED_PAIR > overlaps.size
    frequent_items = np.flatnonzero(is_frequent)
    rare_items = np.flatnonzero(~is_frequent & (pair_counts > 0))
    for span in split_by_weight(
        np.full(len(frequent_items), max(overlaps.shape)), WORKING_CELLS
    ):
        overlaps += (
            left_index.matrix(frequent_items[span]) * weights[frequent_items[span]]
        ) @ right_index.matrix(frequent_items[span]).T
    for span in split_by_weight(pair_counts[rare_items], WORKING_CELLS):
        left_docs, item_positions = left_index.of(rare_items[span])
        right_docs, left_positions = right_index.of(rare_items[span][item_positions])
        np.add.at(
            overlaps.reshape(-1),
            left_docs[left_positions] * len(right) + right_docs,
            weights[rare_items[span]][item_positions][left_positions],
        )
    return overlaps


class _InvertedIndex:
    """An inverted index from items to the documents that contain them, for one side of a tile."""

    def __init__(
        self,
        doc_indices: np.ndarray,
        items: np.ndarray,
        item_count: int,
        side: np.ndarray,
    ) -> None:
        on_side = (doc_indices >= side[0]) & (doc_indices <= side[-1])
        self.counts = np.bincount(items[on_side], minlength=item_count)
        self._offsets = lengths_to_offsets(self.counts)
        self._owners = doc_indices[on_side] - side[0]
        self._size = len(side)

    def of(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated posting lists for ``items`` and, for each posting, its position in ``items``."""
        counts = self.counts[items]
        return self._owners[ranges(self._offsets[items], counts)], np.repeat(
            np.arange(len(items)), counts
        )

    def matrix(self, items: np.ndarray) -> np.ndarray:
        """Return the document-by-item incidence matrix for ``items``."""
        matrix = np.zeros((self._size, len(items)))
        matrix[self.of(items)] = 1
        return matrix
