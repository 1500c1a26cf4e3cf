import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from salestally.llm import queries
from salestally.llm.sharding import (
    Exchange,
    draw_without_replacement,
    shard_rows,
    write_shards,
)
from tests.llm.support import collect_by_id, documents, with_clashing_columns
from tests.support import max_partition_fraction, collect_multiset


def expected_shard_positions(num_rows, num_shards):
    return Counter((i % num_shards, i // num_shards) for i in range(num_rows))


def test_sample_fills_each_slot_exactly_once(spark, sample_dir):
    manifest_df = queries.shard_manifest(spark, sample_dir)
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = {row["doc_id"]: row["text"].encode() for row in rows}
    assert collect_multiset(
        manifest_df.select("shard", "slot")
    ) == expected_shard_positions(len(texts), 24)
    expected = {
        doc_id: (len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    }
    assert collect_by_id(manifest_df.drop("shard", "slot")) == expected


def test_low_shard_count_does_not_limit_parallelism(spark):
    df = spark.range(5001, numPartitions=20)
    sharded_df = shard_rows(df, 2, seed=7)
    assert max_partition_fraction(sharded_df) < 0.06
    assert collect_multiset(
        sharded_df.select("shard", "slot")
    ) == expected_shard_positions(5001, 2)
    assert (
        abs(sharded_df.corr("id", "slot")) < 0.06
        and abs(sharded_df.corr("id", "shard")) < 0.06
    )
    assert (
        collect_multiset(sharded_df)
        == collect_multiset(shard_rows(df, 2, seed=7))
        != collect_multiset(shard_rows(df, 2, seed=8))
    )


def test_permutations_are_uniformly_distributed():
    permutation_counts = Counter()
    for seed in range(2400):
        exchange = Exchange.plan(np.array([0, 5, 6]), np.array([1, 2, 1]), 2, seed)
        assignments = pa.concat_arrays(
            [exchange.deal(block) for block in (0, 5, 6)]
        ).to_pylist()
        permutation_counts[
            tuple(
                sorted(
                    range(4),
                    key=lambda i: (assignments[i]["segment"], assignments[i]["draw"]),
                )
            )
        ] += 1
    assert len(permutation_counts) == 24
    # A chi-squared statistic with 23 degrees of freedom exceeds 50 with probability of about 0.001.
    assert sum((count - 100) ** 2 / 100 for count in permutation_counts.values()) < 50


def test_draws_are_hypergeometric_for_small_and_large_populations():
    rng = np.random.default_rng(0)
    counts = Counter(
        draw_without_replacement(rng, np.array([4, 6]), 3)[0] for _ in range(6000)
    )
    for k in range(4):
        assert (
            abs(
                counts[k] / 6000
                - math.comb(4, k) * math.comb(6, 3 - k) / math.comb(10, 3)
            )
            < 0.02
        )
    large_draws = np.array(
        [
            draw_without_replacement(rng, np.array([10**12] * 2), 10**12)
            for _ in range(400)
        ]
    )
    assert (large_draws.sum(axis=1) == 10**12).all()
    assert 0.85 < large_draws[:, 0].std() / math.sqrt(10**12 / 8) < 1.15


def test_edge_case_rows(spark):
    rows = [(1, None), (None, ""), (2, "same"), (2, "same"), (3, "x" * 5_000_000)]
    docs_df = with_clashing_columns(documents(spark, rows))
    sharded_df = shard_rows(docs_df, 8)
    assert collect_multiset(sharded_df.drop("shard", "slot")) == collect_multiset(
        docs_df.drop("shard", "slot")
    )
    assert collect_multiset(
        sharded_df.select("shard", "slot")
    ) == expected_shard_positions(5, 8)


def test_empty_input(spark):
    assert not collect_multiset(shard_rows(documents(spark, []), 3))


def test_output_files_are_ordered_by_shard_and_slot(spark, output_dir):
    df = spark.range(300, numPartitions=6)
    write_shards(df, output_dir, 2)
    files = sorted(Path(output_dir).glob("shard=*/*.parquet"))
    assert len(files) == 6
    written_ids = [
        value
        for file in files
        for value in pq.ParquetFile(file).read()["id"].to_pylist()
    ]
    assert written_ids == [
        row.id for row in shard_rows(df, 2).orderBy("shard", "slot").collect()
    ]
