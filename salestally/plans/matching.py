"""Match orders to invoices by their line items, since no join key links the two tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    to_json,
    when,
)

from salestally.functions import rules
from salestally.functions.digests import content_digest_parts
from salestally.operators import joins
from salestally.operators.invoices import INVOICE_KEY
from salestally.operators.joins import build_hot_key_predicate, salted_join
from salestally.operators.overlaps import find_best_overlap_pairs, match_by_overlap
from salestally.operators.pairing import (
    ITEM_KEY,
    ITEM_TYPE,
    align_by_rank,
    exclude_paired,
)
from salestally.operators.sieves import prefilter_by_keys
from salestally.session import checkpoint
from salestally.sources.tables import SourceTables

ORDER_KEY = ["order_id"]
# Two lines match if they are equal on these columns.
LINE_MATCH_KEY = ["fiscal_code", "unit_price", "quantity"]
# An order and its invoice must be equal on these columns, which define their block (the "part" column).
BLOCKING_KEY = ["customer_id", "day"]
FINGERPRINT_COLUMNS = ["content_high", "content_low", "lines"]


class _MatchSide(NamedTuple):
    """One side of the match: orders (left) or invoices (right)."""

    headers: DataFrame
    lines: DataFrame
    key: list[str]

    def documents(self) -> DataFrame:
        """Return each document's ``item`` ID and blocking key, plus its line count and digest if it has lines."""
        # Spark's hash functions skip nulls, so include null indicators in the digest.
        fingerprint_exprs = [
            *content_digest_parts([*LINE_MATCH_KEY, *map(isnull, LINE_MATCH_KEY)]),
            count("*"),
        ]
        fingerprints = self.lines.groupBy(*self.key).agg(
            *(
                expr.alias(name)
                for name, expr in zip(FINGERPRINT_COLUMNS, fingerprint_exprs)
            )
        )
        is_left = self.key == ORDER_KEY
        item_id = (struct(lit(0), *self.key) if is_left else struct(*self.key)).cast(
            ITEM_TYPE
        )
        fingerprinted = self.headers.select(*self.key, *BLOCKING_KEY).join(
            fingerprints, self.key, "left"
        )
        return fingerprinted.select(
            lit(is_left).alias("is_left"),
            item_id.alias("item"),
            *BLOCKING_KEY,
            *FINGERPRINT_COLUMNS,
        )

    def line_kinds(self, documents: DataFrame) -> DataFrame:
        """Return the ``count`` of each distinct line (``kind``) for each of the ``documents`` on this side."""
        side_documents = documents.filter(
            col("is_left") == (self.key == ORDER_KEY)
        ).select("*", *self.key_of("item"))
        lines = prefilter_by_keys(self.lines, side_documents, *reversed(self.key))
        line_counts = salted_join(
            lines.groupBy(*self.key, *LINE_MATCH_KEY).count(),
            side_documents,
            self.key,
            origin=lines,
        )
        return line_counts.select(
            *documents.columns, to_json(struct(*LINE_MATCH_KEY)).alias("kind"), "count"
        )

    def key_of(self, item_col: str) -> list[Column]:
        """Extract this side's key columns from an item struct column."""
        fields = ("series", "number")[-len(self.key) :]
        return [
            col(item_col)[field].alias(name) for field, name in zip(fields, self.key)
        ]


def order_invoice_matching(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match settled orders to their invoices and return the pairs along with unmatched orders and invoices.

    An invoice is a candidate for an order if it was issued to the same customer on the settlement date
    and they share at least one line. Candidates are matched greedily, one-to-one, by descending
    ``similarity`` (the fraction of their combined lines that they share), with ties broken by ID.

    Most invoices match their order exactly. These are paired by rank without generating candidate
    pairs, and ``operators.overlaps`` matches the rest.
    """
    tables = SourceTables(spark, source_dir)
    is_settled = col("settle_date").isNotNull() & ~col("status").eqNullSafe(
        rules.CANCELLED_ORDER
    )
    settled_orders = (
        tables["sales_orders"]
        .filter(is_settled)
        .withColumnRenamed("settle_date", "day")
    )
    valid_invoices = (
        tables["invoices"]
        .filter(rules.is_valid_invoice())
        .withColumnRenamed("issue_date", "day")
    )
    orders = _MatchSide(settled_orders, tables["order_lines"], ORDER_KEY)
    invoices = _MatchSide(valid_invoices, tables["invoice_lines"], INVOICE_KEY)

    exact_matches, remaining = _pair_identical(orders, invoices)
    partial_matches = _pair_similar(orders, invoices, remaining)

    unmatched = exclude_paired(remaining, partial_matches).select(
        when(col("is_left"), col("item")).alias("left"),
        when(~col("is_left"), col("item")).alias("right"),
        when(col("is_left"), "not_invoiced").otherwise("no_order").alias("outcome"),
    )
    return (
        exact_matches.unionByName(partial_matches)
        .withColumn("outcome", lit("matched"))
        .unionByName(unmatched, allowMissingColumns=True)
        .select(
            *orders.key_of("left"),
            *invoices.key_of("right"),
            "outcome",
            "shared",
            "weight",
        )
        .withColumnsRenamed({"shared": "shared_lines", "weight": "similarity"})
    )


def _pair_identical(
    orders: _MatchSide, invoices: _MatchSide
) -> tuple[DataFrame, DataFrame]:
    """Return the exact matches and the remaining documents. Unmatchable documents have a null ``part``."""
    can_match = isnotnull("customer_id") & isnotnull("day") & isnotnull("lines")
    # This extra key prevents orders and invoices from matching on null values.
    null_guard = when(~can_match, col("is_left"))
    documents = (
        orders.documents()
        .unionByName(invoices.documents())
        .withColumn("apart", null_guard)
    )
    is_hot_key = build_hot_key_predicate(
        orders.headers.select(*BLOCKING_KEY).union(
            invoices.headers.select(*BLOCKING_KEY)
        ),
        BLOCKING_KEY,
    )
    aligned = align_by_rank(
        documents, [*FINGERPRINT_COLUMNS, *BLOCKING_KEY, "apart"], is_hot_key
    )

    is_pair = isnotnull("left") & isnotnull("right")
    block_id = when(can_match & ~is_pair, concat_ws(":", *BLOCKING_KEY))
    aligned = checkpoint(
        aligned.select("left", "right", "lines", block_id.alias("part"))
    )
    pairs = aligned.filter(is_pair).select(
        "left", "right", col("lines").alias("shared"), lit(1.0).alias("weight")
    )
    item_cols = isnotnull("left").alias("is_left"), coalesce("left", "right").alias(
        "item"
    )
    return pairs, checkpoint(
        exclude_paired(
            aligned.filter(~is_pair).select(*item_cols, "part", "lines"), pairs
        )
    )


def _pair_similar(
    orders: _MatchSide, invoices: _MatchSide, documents: DataFrame
) -> DataFrame:
    """Match documents by line overlap. Most blocks have a single order or invoice and need only their best pair."""
    documents = documents.dropna(subset="part")
    max_pairs = least(count_if("is_left"), count_if(~col("is_left")))
    is_simple_block = when(
        max_pairs > 0, (max_pairs == 1) & (count("*") <= joins.HOT_KEY_ROWS)
    )
    matchable_blocks = (
        documents.groupBy("part").agg(is_simple_block.alias("is_lone")).dropna()
    )
    documents = checkpoint(salted_join(documents, matchable_blocks, ["part"]))
    lines = checkpoint(
        orders.line_kinds(documents).unionByName(invoices.line_kinds(documents))
    )
    simple_block_lines, complex_block_lines = (
        lines.filter(col("is_lone") == value).drop("is_lone") for value in (True, False)
    )
    return checkpoint(find_best_overlap_pairs(simple_block_lines)).unionByName(
        match_by_overlap(complex_block_lines)
    )
