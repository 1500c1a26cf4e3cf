"""Compares group members pairwise in bounded-size tiles and builds connected components from the links.

Members are equivalence classes of rows. Each class has a ``key``, a row count (``copies``), and a
``node``, which is its minimum row id. Pairs are aggregated within the task that finds them and are never shuffled.

By the triangle inequality, classes within half the distance threshold of a common centre are all
linked to each other. Links within such a *clique* are counted without pairwise comparison, so a
very large group of close near-duplicates is processed in linear time.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from salestally.llm.frames import join_lookup, get_shuffle_partitions
from salestally.operators.graphs import connected_components
from salestally.operators.joins import salted_join
from salestally.session import checkpoint, add_package_to_worker_path

BLOCK_MEMBERS = 1024

Pairs = tuple[np.ndarray, np.ndarray]
# Takes a tile's members and the row indices of its two sides; returns linked index pairs, smaller index first.
PairComparator = Callable[[pa.Table, np.ndarray, np.ndarray], Pairs]
# Takes a group sample and the members to assign; returns the hash of a nearby centre for each member, or 0 if none.
CentreFinder = Callable[[pa.Table, pa.Table], np.ndarray]


def with_cliques(
    classes: DataFrame,
    members: DataFrame,
    group: Sequence[str],
    load: Column,
    find_centres: CentreFinder,
) -> DataFrame:
    """Add each class's ``clique`` from the largest oversized group that assigns it one, or null if none does.

    Every block is paired with its group's first block, so all blocks derive the same centres.
    """
    block_counts = members.groupBy(*group).agg(_blocks(F.sum(load)).alias("blocks"))
    oversized_groups = checkpoint(block_counts.filter(col("blocks") > 1))
    if oversized_groups.isEmpty():
        return classes.withColumn("clique", lit(None).cast("bigint"))
    add_package_to_worker_path(members.sparkSession)

    def assign_centres(tile: pa.Table) -> pa.Table:
        block_ids = tile["block"].to_numpy()
        sample = tile.filter(block_ids == 0).sort_by("key")
        targets = tile.filter(block_ids == tile["asked"].to_numpy())
        centres = (
            find_centres(sample, targets)
            if len(sample) and len(targets)
            else np.zeros(len(targets), np.uint64)
        )
        return targets.select(["key", "blocks", *group]).append_column(
            "centre", pa.array(centres.view(np.int64))
        )

    target_blocks = sequence(
        "block", when(col("block") == 0, col("blocks") - 1).otherwise(col("block"))
    )
    cliques = (
        join_lookup(members, oversized_groups, group)
        .withColumn("block", pmod(F.hash("key"), "blocks"))
        .withColumn("asked", explode(target_blocks))
        .groupBy(*group, "asked")
        .applyInArrow(
            assign_centres,
            f"key binary, blocks int, {members.select(*group).schema.toDDL()}, centre bigint",
        )
        .filter(col("centre") != 0)
        .groupBy("key")
        .agg(
            F.max(struct("blocks", xxhash64(*group, "centre").alias("clique")))[
                "clique"
            ].alias("clique")
        )
    )
    return checkpoint(classes.join(cliques, "key", "left"))


def link_in_tiles(
    members: DataFrame, group: Sequence[str], load: Column, compare: PairComparator
) -> DataFrame:
    """Return one row per class and tile where it has ``links`` outside its clique, with its tile-local ``root``.

    A group whose total ``load`` exceeds ``BLOCK_MEMBERS`` is hash-partitioned into blocks of that
    size, and each pair of blocks forms a tile. Any other group is a single tile. A large clique
    gets dedicated blocks, which are compared only with the group's remaining blocks.
    """
    large_clique_load = when(
        col("clique").isNotNull() & (col("load") > BLOCK_MEMBERS), col("load")
    )
    max_clique_load = coalesce(F.max(large_clique_load), lit(0))
    oversized_groups = checkpoint(
        members.groupBy(*group, "clique")
        .agg(ceil(F.sum(load)).alias("load"))
        .groupBy(*group)
        .agg(
            max_by("clique", large_clique_load).alias("settled_clique"),
            _blocks(max_clique_load).alias("settled_blocks"),
            _blocks(F.sum("load") - max_clique_load).alias("loose_blocks"),
        )
        .filter(col("settled_blocks") + col("loose_blocks") > 1)
    )
    clique_blocks = coalesce("settled_blocks", lit(0))
    other_blocks = coalesce("loose_blocks", lit(1))
    in_largest_clique = col("clique") == col("settled_clique")
    block_id = when(
        in_largest_clique, other_blocks + pmod(F.hash("key"), clique_blocks)
    ).otherwise(pmod(F.hash("key"), other_blocks))
    num_tiles = when(in_largest_clique, other_blocks).otherwise(
        other_blocks + clique_blocks
    )
    add_package_to_worker_path(members.sparkSession)

    def find_tile_links(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("block")
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == tile[side][0].as_py())
            for side in ("low", "high")
        )
        has_pairs = len(left) and len(right) and len(tile) > 1
        return _aggregate_links(
            tile, *(compare(tile, left, right) if has_pairs else (left[:0], right[:0]))
        )

    return checkpoint(
        join_lookup(members, oversized_groups, group, "left")
        .withColumn("block", block_id)
        .withColumn(
            "other", explode(when(num_tiles > 0, sequence(lit(0), num_tiles - 1)))
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("settled_clique", "settled_blocks", "loose_blocks", "other")
        # Tiles are compute-heavy for their size in bytes, so AQE must not coalesce their partitions.
        .repartition(get_shuffle_partitions(members), *group, "low", "high")
        .groupBy(*group, "low", "high")
        .applyInArrow(
            find_tile_links, "key binary, node bigint, root bigint, links bigint"
        )
    )


def with_components(
    rows: DataFrame, id_column: str, classes: DataFrame, links: DataFrame
) -> DataFrame:
    """Replace each row's class ``key`` with ``n_links`` and ``component_id``, the minimum id in its component.

    The ``links`` column of ``classes`` counts a row's links within its own class. Rows with a null key have no links.
    """
    clique_members = classes.filter(col("clique").isNotNull()).select(
        "key", "node", "copies", "clique"
    )
    if not clique_members.isEmpty():
        clique_stats = clique_members.groupBy("clique").agg(
            F.min("node").alias("root"), F.sum("copies").alias("rows")
        )
        members_with_stats = join_lookup(
            clique_members, checkpoint(clique_stats), ["clique"]
        )
        links = links.unionByName(
            members_with_stats.withColumn("links", col("rows") - col("copies")).select(
                *links.columns
            )
        )
    edges = links.filter(col("node") != col("root")).select("node", "root")
    class_components = (
        classes.select("key", "node", "links")
        .unionByName(links.select("key", "node", "links"))
        .groupBy("key", "node")
        .agg(F.sum("links").alias("n_links"))
        .filter(col("n_links") > 0)
        .join(connected_components(edges), "node", "left")
    )
    has_key = col("key").isNotNull()
    return (
        salted_join(rows.filter(has_key), class_components, ["key"], "left")
        .unionByName(rows.filter(~has_key), allowMissingColumns=True)
        .withColumn("n_links", coalesce("n_links", lit(0)))
        .withColumn("component_id", coalesce("root", "node", id_column))
        .drop("key", "node", "root")
    )


def _blocks(load: Column) -> Column:
    return ceil(load / BLOCK_MEMBERS).cast("int")


def _aggregate_links(
    tile: pa.Table, firsts: np.ndarray, seconds: np.ndarray
) -> pa.Table:
    copies, nodes, cliques = (
        tile[name].fill_null(0).to_numpy() for name in ("copies", "node", "clique")
    )
    is_outside_clique = (cliques[firsts] != cliques[seconds]) | (cliques[firsts] == 0)
    firsts = firsts[is_outside_clique]
    seconds = seconds[is_outside_clique]
    link_counts = np.bincount(firsts, copies[seconds], len(tile)) + np.bincount(
        seconds, copies[firsts], len(tile)
    )
    components = _find_local_components(len(tile), firsts, seconds)
    min_nodes = nodes.copy()
    np.minimum.at(min_nodes, components, nodes)
    link_stats = pa.table(
        {
            "key": tile["key"],
            "node": nodes,
            "root": min_nodes[components],
            "links": link_counts.astype(np.int64),
        }
    )
    return link_stats.filter(link_counts > 0)


def _find_local_components(
    size: int, firsts: np.ndarray, seconds: np.ndarray
) -> np.ndarray:
    """Label each index with the minimum index in its connected component, using hooking and pointer jumping."""
    parents = np.arange(size)
    while len(firsts):
        np.minimum.at(parents, np.maximum(firsts, seconds), np.minimum(firsts, seconds))
        while (parents != parents[parents]).any():
            parents = parents[parents]
        roots_differ = parents[firsts] != parents[seconds]
        firsts = parents[firsts[roots_differ]]
        seconds = parents[seconds[roots_differ]]
    return parents
