"""Order-to-invoice matching agrees with a brute-force greedy match over all candidate pairs."""

import random
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from salestally.operators import joins, overlaps, pairing
from salestally.plans.matching import order_invoice_matching
from tests.books import line, rows
from tests.support import collect_multiset, to_tuples

MAY = "2024-05-01"


def brute_force_matches(source_dir):
    def read_rows(name):
        return to_tuples(pq.read_table(f"{source_dir}/{name}.parquet"))

    lines = defaultdict(Counter)
    invoices_by_key = defaultdict(list)
    for table, key_length in (("order_lines", 1), ("invoice_lines", 2)):
        for row in read_rows(table):
            lines[row[:key_length]][row[key_length : key_length + 3]] += 1
    orders = {
        row[:1]: (row[1], row[4])
        for row in read_rows("sales_orders")
        if row[4] and row[5] != "C"
    }
    invoices = {row[:2]: row[2:4] for row in read_rows("invoices") if row[4] == "N"}
    for invoice, join_key in invoices.items():
        invoices_by_key[join_key].append(invoice)
    candidates = [
        (-shared / (lines[order] | lines[invoice]).total(), order, invoice, shared)
        for order, join_key in orders.items()
        for invoice in invoices_by_key[join_key]
        if join_key[0] is not None
        and (shared := (lines[order] & lines[invoice]).total())
    ]
    result = []
    for neg_similarity, order, invoice, shared in sorted(candidates):
        if order in orders and invoice in invoices:
            del orders[order], invoices[invoice]
            result.append((*order, *invoice, "matched", shared, -neg_similarity))
    result += [(*order, None, None, "not_invoiced", None, None) for order in orders]
    return Counter(
        result + [(None, *invoice, "no_order", None, None) for invoice in invoices]
    )


def test_matching_on_sample_and_empty_tables(spark, sample_dir, empty_dir):
    assert collect_multiset(
        order_invoice_matching(spark, sample_dir)
    ) == brute_force_matches(sample_dir)
    assert not collect_multiset(order_invoice_matching(spark, empty_dir))


def test_skewed_customer_with_many_similar_documents(spark, books, as_if_large):
    rng = random.Random(3)
    for i in range(150):
        ordered, invoiced = (
            rng.choices([1, 2, 3, 4, None], k=rng.randrange(6)) for _ in range(2)
        )
        books.sell(
            None,
            *ordered * (1 if i else 20),
            settled=MAY,
            customer=rng.choice([1, 1, 1, None]),
        )
        books.invoice(
            i // 2,
            MAY,
            *map(line, invoiced),
            branch=i % 2,
            customer=rng.choice([1, 1, 1, None]),
        )
    source_dir = books.write()
    assert collect_multiset(
        order_invoice_matching(spark, source_dir)
    ) == brute_force_matches(source_dir)


def test_typical_days_skip_range_partitioned_ranking_and_greedy_matching(
    spark, books, monkeypatch
):
    rng = random.Random(7)
    for customer in range(120):
        # Two orders match invoices exactly. The rest has a single order or a single invoice, often with tied candidates.
        irregular = [
            [rng.choices([1, 2, None], k=rng.randrange(4)) for _ in range(count)]
            for count in (1, 3)
        ]
        ordered, invoiced = irregular if customer % 2 else irregular[::-1]
        for prices in [[8, 9], [9, 8], *ordered]:
            books.sell(None, *prices, settled=MAY, customer=customer or None)
        for i, prices in enumerate([*invoiced, [8, 9], [8, 9]]):
            books.invoice(
                10 * customer - i,
                MAY,
                *map(line, prices),
                branch=i % 2,
                customer=customer or None,
            )
    greedy_inputs = []
    match_greedily = overlaps.match_greedily
    monkeypatch.setattr(
        pairing,
        "with_preceding",
        lambda *_: pytest.fail("Small groups were ranked in ranges."),
    )
    monkeypatch.setattr(
        overlaps,
        "match_greedily",
        lambda members, edges: greedy_inputs.append(members)
        or match_greedily(members, edges),
    )
    source_dir = books.write()
    assert collect_multiset(
        order_invoice_matching(spark, source_dir)
    ) == brute_force_matches(source_dir)
    assert all(members.isEmpty() for members in greedy_inputs)


def test_small_catalogue_is_matched_in_similarity_bands(spark, books, monkeypatch):
    monkeypatch.setattr(overlaps, "RARE_HOLDERS", 1)
    monkeypatch.setattr(overlaps, "BANDS", (0.5,))
    rng = random.Random(4)
    for i in range(150):
        ordered = [0, *rng.choices(range(20), k=3), 100 + rng.randrange(150)]
        books.sell(None, *ordered, settled=MAY)
        books.invoice(
            i,
            MAY,
            *map(line, rng.sample(ordered, rng.randrange(1, 5)) + [rng.randrange(20)]),
        )
    source_dir = books.write()
    assert collect_multiset(
        order_invoice_matching(spark, source_dir)
    ) == brute_force_matches(source_dir)


def test_line_shared_by_all_documents_creates_few_edges_and_no_large_task(
    books, monkeypatch
):
    num_documents = 20_000
    for i in range(1, num_documents + 1):
        # Every other order shares a second line with one invoice. All remaining pairs are tied.
        books.sell(None, 0, i, -1, settled=MAY)
        books.invoice(
            i,
            MAY,
            line(0),
            line(num_documents - i if i % 2 else num_documents + i),
            line(-2),
        )
    sizes = {}
    match_greedily = overlaps.match_greedily
    match_in_order = pairing._match_in_order

    def record_input_size(name, func):
        return lambda members, edges: sizes.update(
            {name: members.count() + edges.count()}
        ) or func(members, edges)

    monkeypatch.setattr(
        overlaps, "match_greedily", record_input_size("all", match_greedily)
    )
    monkeypatch.setattr(
        pairing, "_match_in_order", record_input_size("in order", match_in_order)
    )
    assert books.result(order_invoice_matching) == rows(
        *(
            (order, 3, num_documents - order, "matched", 2, 0.5)
            for order in range(1, num_documents, 2)
        ),
        *(
            (order, 3, order, "matched", 1, 0.2)
            for order in range(2, num_documents + 1, 2)
        ),
    )
    assert sizes["all"] < 4 * num_documents and sizes["in order"] == 0


@pytest.fixture
def task_rows(monkeypatch):
    """Record the row count of each partition matched in a single task, with the hot-key threshold set to 1,000 rows."""
    sizes = [0]
    match_in_order = pairing._match_in_order

    def record_partition_sizes(members, edges):
        partition_counts = (
            members.select("part").union(edges.select("part")).groupBy("part").count()
        )
        sizes.extend(size for _, size in partition_counts.collect())
        return match_in_order(members, edges)

    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 1000)
    monkeypatch.setattr(pairing, "_match_in_order", record_partition_sizes)
    return sizes


def test_tied_groups_are_matched_in_bulk_after_higher_similarity_pairs(
    spark, books, task_rows
):
    for i in range(600):
        # Two groups of orders are equally similar to each of three groups of invoices. Three pairs score higher.
        extra_price = i if i % 200 == 199 else -1
        books.sell(None, *[(1, 2, 3), (4, 5, 6)][i % 2], extra_price, settled=MAY)
        books.invoice(
            i,
            MAY,
            line(1 + i % 3),
            line(4 + i % 3),
            line(max(extra_price, 0)),
            branch=i % 2,
        )
    source_dir = books.write()
    assert collect_multiset(
        order_invoice_matching(spark, source_dir)
    ) == brute_force_matches(source_dir)
    assert max(task_rows) == 0


def test_graph_of_tied_documents_is_resolved_by_mutual_best_match(
    spark, books, task_rows
):
    rng = random.Random(5)
    for i in range(700):
        books.sell(None, *rng.sample(range(700), 2), settled=MAY)
        books.invoice(i, MAY, *map(line, rng.sample(range(700), 2)), branch=i % 2)
    source_dir = books.write()
    assert collect_multiset(
        order_invoice_matching(spark, source_dir)
    ) == brute_force_matches(source_dir)
    assert max(task_rows) < 100


def test_chain_of_dependent_matches_falls_back_to_sequential_matching(
    spark, books, task_rows
):
    for i in range(1, 401):
        books.sell(None, 2 * i - 1, 2 * i, settled=MAY)
        books.invoice(i, MAY, line(2 * i), line(2 * i + 1))
    source_dir = books.write()
    assert collect_multiset(
        order_invoice_matching(spark, source_dir)
    ) == brute_force_matches(source_dir)
    assert max(task_rows) > 0


def test_dominant_pairs_are_a_subset_of_greedy_matches(spark):
    rng, members, edges, groups = random.Random(6), [], [], {}
    for case in range(600):
        for side in "LR":
            for i in range(rng.randint(1, 3)):
                groups[name := f"{case}{side}{i}"] = [
                    (case, n) for n in rng.sample(range(30), rng.randint(1, 4))
                ]
                members += [(side == "L", item, name) for item in groups[name]]
        group_pairs = [
            (f"{case}L{left}", f"{case}R{right}")
            for left in range(3)
            for right in range(3)
        ]
        case_edges = [
            (*pair, rng.choice([1] * 7 + [2]))
            for pair in group_pairs
            if set(pair) <= groups.keys()
        ]
        edges += [(*edge, edge[2] / 4) for edge in case_edges if rng.random() < 0.85]
    candidates = [
        (-weight, a, b, shared)
        for x, y, shared, weight in edges
        for a in groups[x]
        for b in groups[y]
    ]
    greedy_pairs, matched_items = Counter(), set()
    for neg_weight, left, right, shared in sorted(candidates):
        if matched_items.isdisjoint(items := {("L", left), ("R", right)}):
            matched_items |= items
            greedy_pairs[left, right, shared, -neg_weight] += 1

    dominant_df = pairing._find_dominant_pairs(
        spark.createDataFrame(
            members,
            f"is_left boolean, item {pairing.ITEM_TYPE.simpleString()}, group string",
        ),
        spark.createDataFrame(
            edges, "left_group string, right_group string, shared bigint, weight double"
        ),
    )
    dominant_pairs = Counter(
        (tuple(left), tuple(right), *rest)
        for left, right, *rest in dominant_df.collect()
    )
    assert (
        dominant_pairs <= greedy_pairs
        and dominant_pairs.total() > greedy_pairs.total() / 2
    )


def test_prefers_higher_similarity_and_breaks_ties_by_lowest_id(books):
    books.sell(None, 1, 2, 2, settled=MAY, status=None)
    books.sell(None, 1, 2, settled=MAY)
    books.sell(None, 1, 2, settled=MAY, status="C")
    books.sell(None, 9, settled=MAY)
    books.invoice(7, MAY, line(2), line(1))
    books.invoice(1, MAY, line(2), line(5), branch=4)
    books.invoice(8, MAY, line(1), line(6))
    books.invoice(9, "2024-05-02", line(9))
    assert books.result(order_invoice_matching) == rows(
        (2, 3, 7, "matched", 2, 1),
        (1, 3, 8, "matched", 1, 0.25),
        (4, None, None, "not_invoiced", None, None),
        (None, 4, 1, "no_order", None, None),
        (None, 3, 9, "no_order", None, None),
    )
