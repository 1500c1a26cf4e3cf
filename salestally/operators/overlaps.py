"""Match documents by the Jaccard similarity of their lines, without enumerating every overlapping pair.

The input has a ``count`` of each ``kind`` of line per document, along with the document's ``part`` and
total number of ``lines``. Only documents in the same part and on opposite sides can be matched.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    least,
    md5,
    row_number,
    when,
)

from salestally.functions.digests import content_digest
from salestally.operators.joins import salted_join
from salestally.operators.pairing import (
    ITEM_KEY,
    PAIRS_SCHEMA,
    match_greedily,
    exclude_paired,
)
from salestally.session import checkpoint

# A kind is rare if at most this many documents on one side contain it, so its pair count is linear in its line count.
RARE_HOLDERS = 16
# Similarity thresholds for matching in passes, highest first, when there are too many classes to compare all pairs.
BANDS = (0.7, 0.5, 0.3)

KIND_KEY = ["part", "kind"]
CLASS_PAIR_KEY = ["left_class", "right_class"]


def match_by_overlap(lines: DataFrame) -> DataFrame:
    """Greedily match documents by descending Jaccard similarity, returned as each pair's ``weight``.

    Documents that share a rare kind are linked individually. Other pairs depend only on common kinds,
    so documents with the same common lines and size form an equivalence class and are linked by class.
    A class link underestimates a pair that also shares a rare kind, but its individual link ranks higher.
    """
    pairs, thresholds = [], iter(BANDS)
    while True:
        lines = checkpoint(lines)
        min_doc_freq = least(count_if("is_left"), count_if(~col("is_left"))).alias(
            "holders"
        )
        lines = checkpoint(
            salted_join(
                lines,
                lines.groupBy(*KIND_KEY).agg(min_doc_freq).filter("holders > 0"),
                KIND_KEY,
            )
        )
        is_common = col("holders") > RARE_HOLDERS
        documents = checkpoint(_with_groups(lines, is_common))
        common_lines = lines.filter(is_common).join(
            documents.select(*ITEM_KEY, "class"), ITEM_KEY
        )
        class_lines = checkpoint(common_lines.drop("item").distinct())
        threshold = next(thresholds, 0) if _has_many_pairs(class_lines) else 0
        links = _build_similarity_links(
            lines.filter(~is_common), class_lines, documents, threshold
        )
        members = documents.select(
            "part", *ITEM_KEY, explode(array("own", "class")).alias("group")
        ).dropna()
        pairs.append(checkpoint(match_greedily(members, links)))
        if not threshold:
            return reduce(DataFrame.unionByName, pairs)
        lines = exclude_paired(lines.drop("holders"), pairs[-1])


def find_best_overlap_pairs(lines: DataFrame) -> DataFrame:
    """Return the most similar pair in each part. This is the complete matching if one side has a single document."""
    left, right = _sides(lines)
    candidates = (
        left.join(right, KIND_KEY)
        .groupBy("part", "left_item", "right_item", "left_lines", "right_lines")
        .agg(F.sum(least("left_count", "right_count")).alias("shared"))
        .withColumn("weight", _jaccard_similarity(col("shared")))
        .withColumnsRenamed({"left_item": "left", "right_item": "right"})
    )
    rank = row_number().over(
        Window.partitionBy("part").orderBy(desc("weight"), "left", "right")
    )
    return (
        candidates.withColumn("place", rank)
        .filter("place = 1")
        .select(*PAIRS_SCHEMA.names)
    )


def _jaccard_similarity(shared: Column) -> Column:
    return shared / (col("left_lines") + col("right_lines") - shared)


def _with_groups(lines: DataFrame, is_common: Column) -> DataFrame:
    """Return each document with its group IDs: ``own`` if it has a rare kind, and ``class`` if it has a common one."""
    document_id = concat_ws(":", "is_left", "item.series", "item.number")
    class_id = md5(
        concat_ws(
            ":",
            "part",
            "is_left",
            "lines",
            content_digest(["kind", "count"], is_common),
        )
    )
    return lines.groupBy("part", *ITEM_KEY, "lines").agg(
        when(bool_or(~is_common), document_id).alias("own"),
        when(bool_or(is_common), class_id).alias("class"),
    )


def _has_many_pairs(class_lines: DataFrame) -> bool:
    excess_pairs = count_if("is_left").cast("double") * count_if(
        ~col("is_left")
    ) - RARE_HOLDERS * count("*")
    return bool(
        class_lines.groupBy(*KIND_KEY)
        .agg(excess_pairs.alias("excess"))
        .agg(F.sum("excess") > 0)
        .first()[0]
    )


def _build_similarity_links(
    rare_lines: DataFrame,
    class_lines: DataFrame,
    documents: DataFrame,
    threshold: float,
) -> DataFrame:
    """Build document-level and class-level links with a similarity of at least ``threshold``."""
    overlap = F.sum(least("left_count", "right_count"))
    pair_cols = ["part", "left_lines", "right_lines", *CLASS_PAIR_KEY]
    left, right = _sides(
        rare_lines.join(documents.select(*ITEM_KEY, "own", "class"), ITEM_KEY)
    )
    rare_overlaps = checkpoint(
        left.join(right, KIND_KEY)
        .groupBy(*pair_cols, "left_own", "right_own")
        .agg(overlap.alias("rare"))
    )

    # Prefix filtering: similar classes must share one of their rarest kinds, as the rest cannot reach the threshold.
    suffix_count = F.sum("count").over(
        Window.partitionBy("class").orderBy(desc("holders"), "kind")
    )
    left, right = _sides(
        class_lines.withColumn("reach", suffix_count / col("lines")).filter(
            col("reach") >= threshold
        )
    )
    candidates = (
        left.join(right, KIND_KEY)
        .select(*pair_cols)
        .union(rare_overlaps.select(*pair_cols))
        .dropna()
        .distinct()
    )
    left, right = (
        side.drop("left_lines", "right_lines") for side in _sides(class_lines)
    )
    shared_lines = candidates.join(left, ["part", "left_class"]).join(
        right, [*KIND_KEY, "right_class"]
    )
    class_overlaps = checkpoint(
        shared_lines.groupBy(*pair_cols).agg(overlap.alias("common"))
    )

    def to_links(rows: DataFrame, group_col: str, shared: Column) -> DataFrame:
        endpoints = (
            col(f"{side}_{group_col}").alias(f"{side}_group")
            for side in ("left", "right")
        )
        return rows.select(
            "part",
            *endpoints,
            shared.alias("shared"),
            _jaccard_similarity(shared).alias("weight"),
        )

    document_overlaps = salted_join(
        rare_overlaps,
        class_overlaps.select(*CLASS_PAIR_KEY, "common"),
        CLASS_PAIR_KEY,
        "left",
    ).fillna({"common": 0})
    document_links = to_links(document_overlaps, "own", col("rare") + col("common"))
    return document_links.union(
        to_links(class_overlaps, "class", col("common"))
    ).filter(col("weight") >= threshold)


def _sides(lines: DataFrame) -> list[DataFrame]:
    """Split lines into left and right DataFrames, prefixing every column not in ``KIND_KEY`` with its side."""
    non_key_cols = [name for name in lines.columns if name not in KIND_KEY]
    return [
        lines.filter(col("is_left") == (side == "left")).withColumnsRenamed(
            {name: f"{side}_{name}" for name in non_key_cols}
        )
        for side in ("left", "right")
    ]
