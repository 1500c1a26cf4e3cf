"""Small corpora and brute-force reference implementations. All texts and vectors in this directory are synthetic."""

from collections import Counter

import pyarrow as pa

from tests.support import to_tuples

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float64()), "label": pa.int32()}
)
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "row key block tile lines position score ids shard slot length node links number dropped".split()


def table(spark, rows, schema):
    columns = {
        field.name: [row[index] for row in rows] for index, field in enumerate(schema)
    }
    return spark.createDataFrame(pa.table(columns, schema))


def documents(spark, rows):
    """Create a documents DataFrame from (id, text) tuples, or from texts with IDs assigned from 0."""
    return table(
        spark,
        [
            row if isinstance(row, tuple) else (doc_id, row)
            for doc_id, row in enumerate(rows)
        ],
        DOCUMENT_SCHEMA,
    )


def with_clashing_columns(rows):
    return rows.selectExpr(
        "*", *(f"'other' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_words(prefix, count, start=0):
    return " ".join(f"{prefix}{number}" for number in range(start, start + count))


def collect_by_id(df):
    """Collect rows into a dict mapping the first column to a tuple of the remaining values."""
    rows = to_tuples(df.toArrow())
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row[1:] for row in rows}


def compute_degrees_and_components(ids, edges):
    """Return each node's degree and the minimum ID in its connected component. Edges are pairs of indices into ``ids``."""
    component_ids, changed = list(ids), True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    degrees = Counter(node for edge in edges for node in edge)
    return [(degrees[node], component_ids[node]) for node in range(len(ids))]


def count_compared_pairs(spark, monkeypatch, module):
    """Patch the module's ``link_in_tiles`` and return an accumulator counting the pairs compared across all tiles."""
    pair_count = spark.sparkContext.accumulator(0)
    original_link_in_tiles = module.link_in_tiles

    def counting_link_in_tiles(members, group, load, compare):
        def counting_compare(tile, left, right):
            pair_count.add(len(left) * len(right))
            return compare(tile, left, right)

        return original_link_in_tiles(members, group, load, counting_compare)

    monkeypatch.setattr(module, "link_in_tiles", counting_link_in_tiles)
    return pair_count
