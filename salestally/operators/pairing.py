"""Greedy one-to-one bipartite matching of left and right items.

Pairs are accepted by descending weight, with ties broken by item, as long as both items are unmatched.
Candidate pairs are not enumerated: a *link* represents all pairs between two groups of items.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from heapq import heappop, heappush
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc_nulls_first,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    sort_array,
    stack,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from salestally.functions.digests import content_digest
from salestally.operators import joins
from salestally.operators.graphs import connected_components
from salestally.operators.joins import salted_join
from salestally.operators.ordered import with_preceding
from salestally.session import checkpoint, add_package_to_worker_path

# An ``item`` is a (series, number) struct, which defines its sort order within its side.
ITEM_KEY = ["is_left", "item"]
_ITEM_ARROW_TYPE = pa.struct({"series": pa.int64(), "number": pa.int64()})
ITEM_TYPE = from_arrow_type(_ITEM_ARROW_TYPE)
# The values of ``is_left``, left first.
SIDES = (True, False)
PAIRS_SCHEMA = pa.schema(
    {
        "left": _ITEM_ARROW_TYPE,
        "right": _ITEM_ARROW_TYPE,
        "shared": pa.int64(),
        "weight": pa.float64(),
    }
)
# Rounds continue while more than this fraction of HOT_KEY_ROWS members remain. A round is slow if it
# resolves less than this fraction of the remaining members.
MIN_PROGRESS = 0.1
# A few higher-weight pairs can block a whole class, so stop only after this many consecutive slow rounds.
MAX_SLOW_ROUNDS = 3


def match_greedily(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the matched pairs, each with the ``shared`` and ``weight`` values of its link.

    ``members`` assigns each item to one or more groups, and ``links`` connects groups in the same
    ``part``. A small part is matched sequentially in one task. Hot parts first go through distributed
    rounds, each of which matches whole groups that exclusively prefer each other, and any two items
    that are each other's best match. The remainder, such as a long chain in which each match depends
    on the previous one, is split into connected components, each matched in a single task.
    """
    members, links = checkpoint(members), checkpoint(links)
    part_sizes = (
        members.select("part").union(links.select("part")).groupBy("part").count()
    )
    hot_parts = checkpoint(part_sizes.where(col("count") > joins.HOT_KEY_ROWS))
    if hot_parts.isEmpty():
        return _match_in_order(members, links)

    pairs = [
        _match_in_order(
            *(
                salted_join(rows, hot_parts, ["part"], "left_anti")
                for rows in (members, links)
            )
        )
    ]
    members, links = _filter_active_links(
        salted_join(members, hot_parts, ["part"], "left_semi").drop("part"),
        links.drop("part"),
    )
    remaining, slow_rounds = members.count(), 0
    while (
        remaining > MIN_PROGRESS * joins.HOT_KEY_ROWS and slow_rounds < MAX_SLOW_ROUNDS
    ):
        pairs.append(checkpoint(_find_dominant_pairs(members, links)))
        members, links = _filter_active_links(exclude_paired(members, pairs[-1]), links)
        prev_remaining = remaining
        remaining = members.count()
        slow_rounds = (
            slow_rounds + 1 if remaining > (1 - MIN_PROGRESS) * prev_remaining else 0
        )
    if remaining:
        pairs.append(_match_in_order(*_assign_components(members, links)))
    return reduce(DataFrame.unionByName, pairs)


def pair_by_rank(items: DataFrame) -> DataFrame:
    """Pair the nth left item of each ``link`` with its nth right item, for links of any size."""
    ranked = with_preceding(
        items, ["link", "is_left"], [col("item")], {"rank": (F.sum, lit(1))}
    )
    left, right = (F.max(when(col("is_left") == side, col("item"))) for side in SIDES)
    paired = ranked.groupBy("link", "rank").agg(
        left.alias("left"), right.alias("right")
    )
    return paired.select("left", "right", "link.shared", "link.weight").dropna()


def align_by_rank(
    items: DataFrame, keys: Sequence[str], is_hot: Column | None
) -> DataFrame:
    """Align ``left`` and ``right`` items by rank within each ``keys`` group, padding the shorter side with nulls.

    Regular groups need one shuffle. Groups matching ``is_hot`` are ranked across multiple tasks.
    """

    def pivot_sides(ranked: DataFrame) -> DataFrame:
        side_cols = []
        for name, side in zip(("left", "right"), SIDES):
            # Aggregate each field separately: Spark hash-aggregates numbers, but a struct would force another sort.
            series, number = (
                F.max(when(col("is_left") == side, col("item")[field]))
                for field in ITEM_TYPE.names
            )
            item = struct(series.alias("series"), number.alias("number"))
            side_cols.append(when(bool_or(col("is_left") == side), item).alias(name))
        return ranked.groupBy(*keys, "rank").agg(*side_cols).drop("rank")

    def align_with_window(groups: DataFrame) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys, "is_left").orderBy("item"))
        return pivot_sides(groups.repartition(*keys).withColumn("rank", rank))

    if is_hot is None:
        return align_with_window(items)
    items = checkpoint(items)
    ranked = with_preceding(
        items.where(is_hot),
        [*keys, "is_left"],
        [col("item")],
        {"rank": (F.sum, lit(1))},
    )
    return align_with_window(items.where(~is_hot)).unionByName(pivot_sides(ranked))


def exclude_paired(rows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the rows whose item does not appear in ``pairs``."""
    matched_items = pairs.select(
        stack(lit(2), lit(True), "left", lit(False), "right").alias(*ITEM_KEY)
    )
    return rows.join(matched_items, ITEM_KEY, "left_anti")


def _filter_active_links(
    members: DataFrame, links: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Keep only the links that have members on both sides, and the members of those links."""
    members = checkpoint(members)
    groups = members.select("group").distinct()
    for group_col in ("left_group", "right_group"):
        links = links.join(groups.toDF(group_col), group_col, "left_semi")
    links = checkpoint(links)
    return (
        checkpoint(
            salted_join(
                members,
                _link_endpoints(links).select("group").distinct(),
                ["group"],
                "left_semi",
            )
        ),
        links,
    )


def _link_endpoints(links: DataFrame) -> DataFrame:
    """Expand each link into two rows, one with each endpoint as ``group``."""
    both_directions = stack(
        lit(2), "left_group", "right_group", "right_group", "left_group"
    )
    return links.select(both_directions.alias("group", "other"), "shared", "weight")


def _build_proposals(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return each link endpoint with its group's ``size`` and the other group's first item as ``partner``.

    A ``link`` is identified by digests of its two groups' best candidates. Groups with the same best
    candidates are interchangeable in this round, so tied links between two such sets of groups are merged.
    """
    endpoints = _link_endpoints(links)
    digests = endpoints.groupBy("group", "weight").agg(
        content_digest(["other", "weight"]).alias("likes")
    )
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"), F.min("item").alias("partner")
    )
    groups = checkpoint(
        digests.groupBy("group")
        .agg(max_by("likes", "weight").alias("likes"))
        .join(group_stats, "group")
    )
    partner_groups = groups.select(
        col("group").alias("other"), col("likes").alias("liked"), "partner"
    )
    enriched = salted_join(
        salted_join(endpoints, groups.drop("partner"), ["group"]),
        partner_groups,
        ["other"],
        origin=endpoints,
    )
    link = struct(sort_array(array("likes", "liked")).alias("name"), "shared", "weight")
    return checkpoint(enriched.select("group", "size", "partner", link.alias("link")))


def _find_dominant_pairs(members: DataFrame, links: DataFrame) -> DataFrame:
    """Return the pairs from links that are the unique best for all their items, plus mutual best matches."""
    proposals = _build_proposals(members, links)
    rank = (-col("link.weight")).alias("rank")
    agg_specs = {
        "first": (F.min, struct(rank, "link")),
        "last": (F.max, struct("link.weight", "link")),
        "wish": (F.min, struct(rank, "partner", "link.shared", "link.weight")),
    }
    best_by_group = proposals.groupBy("group").agg(
        *(
            agg_fn(sort_key).alias(name)
            for name, (agg_fn, sort_key) in agg_specs.items()
        )
    )
    item_aggs = (agg_fn(name).alias(name) for name, (agg_fn, _) in agg_specs.items())
    best_by_item = checkpoint(
        salted_join(members, best_by_group, ["group"])
        .groupBy(*ITEM_KEY)
        .agg(*item_aggs)
    )

    # An item's first and last highest-weight links differ only if there is a tie.
    unique_best = best_by_item.where(col("first.link") == col("last.link")).select(
        *ITEM_KEY, "first.link"
    )
    link_sizes = proposals.drop("partner").distinct().groupBy("link").agg(F.sum("size"))
    dominant_links = unique_best.groupBy("link").count().intersect(link_sizes)
    bulk_pairs = pair_by_rank(
        checkpoint(salted_join(unique_best, dominant_links, ["link"], "left_semi"))
    )

    left, right = (
        when(col("is_left") == side, col("item")).otherwise(col("wish.partner"))
        for side in SIDES
    )
    preferred_pairs = best_by_item.select(
        left.alias("left"), right.alias("right"), "wish.shared", "wish.weight"
    )
    mutual_pairs = (
        preferred_pairs.groupBy(*PAIRS_SCHEMA.names)
        .count()
        .where(col("count") == len(SIDES))
        .drop("count")
    )
    return bulk_pairs.unionByName(mutual_pairs).distinct()


def _assign_components(members: DataFrame, links: DataFrame) -> Iterator[DataFrame]:
    endpoints = ("left_group", "right_group")
    roots = connected_components(
        links.select(
            greatest(*endpoints).alias("node"), least(*endpoints).alias("root")
        )
    )
    for rows, group_col in ((members, "group"), (links, "left_group")):
        with_root = salted_join(
            rows, roots.withColumnRenamed("node", group_col), [group_col], "left"
        )
        yield with_root.withColumn("part", coalesce("root", group_col)).drop("root")


def _match_in_order(members: DataFrame, links: DataFrame) -> DataFrame:
    add_package_to_worker_path(members.sparkSession)
    rows = members.unionByName(links, allowMissingColumns=True).repartition("part")
    sorted_rows = rows.sortWithinPartitions("part", desc_nulls_first("weight"), "item")
    return sorted_rows.mapInArrow(_match_components, from_arrow_schema(PAIRS_SCHEMA))


def _match_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    pairs = (
        pair
        for _, part_rows in groupby(rows, itemgetter("part"))
        for pair in _match_component(part_rows)
    )
    while chunk := list(islice(pairs, 10_000)):
        yield pa.RecordBatch.from_pylist(chunk, PAIRS_SCHEMA)


def _match_component(rows: Iterable[dict]) -> Iterator[dict]:
    """Greedily match one component, whose member rows must precede its link rows.

    Links of equal weight are prioritized by the first unmatched item on each side.
    """
    queues, matched = defaultdict(deque), set()

    def peek_unmatched(group: str) -> tuple | None:
        queue = queues[group]
        while queue and queue[0] in matched:
            queue.popleft()
        return queue[0] if queue else None

    for weight, weight_rows in groupby(rows, itemgetter("weight")):
        if weight is None:
            for member in weight_rows:
                queues[member["group"]].append(
                    (*member["item"].values(), member["is_left"])
                )
            continue
        heap = [([], index, link) for index, link in enumerate(weight_rows)]
        while heap:
            expected_heads, index, link = heappop(heap)
            heads = [
                peek_unmatched(link["left_group"]),
                peek_unmatched(link["right_group"]),
            ]
            if heads == expected_heads:
                matched.update(heads)
                left, right = (
                    {"series": series, "number": number} for series, number, _ in heads
                )
                yield {
                    "left": left,
                    "right": right,
                    "shared": link["shared"],
                    "weight": weight,
                }
            if None not in heads:
                heappush(heap, (heads, index, link))
