"""Tests that a bucketed source copy gives the same results and joins ordinary-size documents without a shuffle."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salestally.operators import joins
from salestally.operators.invoices import (
    filter_tables_by_invoice_period,
    invoice_groups,
    aggregate_invoices,
)
from salestally.operators.sales import order_sales
from salestally.operators.sieves import prefilter_by_keys
from salestally.periods import Period
from salestally.plans import (
    arranged_source,
    daily_run,
    daily_run_sql,
    extracts,
    extracts_sql,
    integrity,
    integrity_sql,
)
from salestally.plans.arranged_source import arrange_source_tables
from salestally.plans.arranged_source_sql import CLOSING_FIGURES
from salestally.sources.tables import SourceTables
from tests.books import line
from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    max_partition_fraction,
    get_physical_plan,
    collect_multiset,
    count_scanned_rows,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def copy_dir(spark, messy_dir, tmp_path_factory):
    bucketed_dir = str(tmp_path_factory.mktemp("copy") / "the shop's copy")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "HOT_KEY_ROWS", 25)
        arrange_source_tables(spark, messy_dir, bucketed_dir, buckets=4)
    return bucketed_dir


def test_bucketed_copy_preserves_rows_and_leaves_no_catalog_tables(
    spark, messy_dir, copy_dir
):
    for name, df in SourceTables(spark, copy_dir).items():
        assert collect_multiset(df) == collect_multiset(
            SourceTables(spark, messy_dir)[name]
        )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (daily_run.daily_reporting_run, daily_run_sql.DAILY_REPORTING_RUN),
        (extracts.invoice_net_extract, extracts_sql.INVOICE_NET_EXTRACT),
        (integrity.source_integrity_audit, integrity_sql.SOURCE_INTEGRITY_AUDIT),
    ],
    ids=["daily run", "extract", "audit"],
)
def test_jobs_match_sql_on_bucketed_copy(spark, messy_dir, copy_dir, job, sql):
    assert_matches_sql(job(spark, copy_dir), sql, messy_dir)


@pytest.mark.parametrize(
    "build",
    [
        order_sales,
        invoice_groups,
        lambda tables: aggregate_invoices(tables, F.sum("net")),
        lambda tables: aggregate_invoices(
            filter_tables_by_invoice_period(tables, Period.year(2024)), F.sum("net")
        ),
    ],
)
def test_ordinary_documents_are_aggregated_and_joined_without_shuffle(
    spark, copy_dir, build
):
    ordinary_plan, large_plan = re.split(
        r"\n   \+- ", get_physical_plan(build(SourceTables(spark, copy_dir)))
    )
    assert (
        "SortMergeJoin" in ordinary_plan and ordinary_plan.count("Bucketed: true") == 2
    )
    assert (
        "Exchange hashpartitioning" not in ordinary_plan
        and "size=large" not in ordinary_plan
    )
    assert "size=ordinary" not in large_plan


def test_skewed_invoice_is_split_across_files_and_partitions(spark, books, output_dir):
    books.invoice(
        1, "2024-05-02", *(line(1, book=book_value) for book_value in range(20_000))
    )
    books.invoice(2, "2024-05-02", line(1))
    arrange_source_tables(spark, books.write(), output_dir, buckets=8)
    files = Path(output_dir, "invoice_lines.parquet").rglob("*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) < 4000
    extract_df = extracts.invoice_net_extract(spark, output_dir)
    assert extract_df.count() == 20_001 and max_partition_fraction(extract_df) < 0.3


@pytest.mark.parametrize("documents", [1000, 3000])
def test_rows_per_task_are_bounded_regardless_of_compression(
    spark, books, output_dir, monkeypatch, documents
):
    monkeypatch.setattr(arranged_source, "ROWS_PER_TASK", 500, raising=False)
    for number in range(documents):
        books.sell("2024-05-02", 1, 1)
        books.invoice(number, "2024-05-02", line(1), line(1))
        books.track(str(number), (2, "1810"))
    source_dir = books.write()
    assert_matches_sql(
        arranged_source.closing_figures(spark, source_dir, output_dir),
        CLOSING_FIGURES,
        source_dir,
    )
    assert (
        max(
            pq.read_metadata(file).num_rows
            for file in Path(output_dir).rglob("part-*.parquet")
        )
        < 750
    )


def test_large_invoice_file_count_depends_on_size_not_bucket_count(
    spark, books, output_dir
):
    books.invoice(
        1,
        "2024-05-02",
        *(line(1, book=book_value) for book_value in range(2 * joins.HOT_KEY_ROWS)),
    )
    arrange_source_tables(spark, books.write(), output_dir, buckets=16)
    assert len(list(Path(output_dir, "invoice_lines.parquet").rglob("*.parquet"))) == 2


def test_single_order_lookup_prunes_other_buckets(spark, copy_dir):
    lines_df = SourceTables(spark, copy_dir)["order_lines"]
    keys_df = spark.range(3_000_000_700, 3_000_000_701).toDF("order_id")
    assert (
        0
        < count_scanned_rows(prefilter_by_keys(lines_df, keys_df, "order_id"))
        < lines_df.count() / 5
    )


def test_interrupted_copy_resumes_only_from_same_source(
    spark, books, empty_dir, output_dir, stop_before_writing
):
    books.invoice(1, "2024-05-02", line(1))
    with stop_before_writing("_buckets", nth=4):
        arrange_source_tables(spark, source_dir := books.write(), output_dir)
    mtimes_before = get_file_mtimes(output_dir)
    with pytest.raises(FileExistsError, match="is arranged from"):
        arrange_source_tables(spark, empty_dir, output_dir)
    arrange_source_tables(spark, source_dir, output_dir)
    assert mtimes_before.items() < get_file_mtimes(output_dir).items()
    assert extracts.invoice_net_extract(spark, output_dir).count() == 1
    books.invoice(2, "2024-05-02", line(1))
    with pytest.raises(FileExistsError, match="in state"):
        arrange_source_tables(spark, books.write(), output_dir)
