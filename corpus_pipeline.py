"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source directory. All
stages except the last preserve the input columns, regardless of their names. Null, empty and
duplicate rows are handled as documented by each stage's operator. Empty input gives empty output.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, btrim, col, count, inline, length, lit, when

from salestally.files import Folder
from salestally.llm.frames import pack_row_struct
from salestally.llm.jaccard_join import drop_near_duplicates
from salestally.llm.line_dedup import WHITE_SPACE, dedup_lines
from salestally.llm.quality import score_quality
from salestally.llm.queries import (
    QUALITY_THRESHOLD,
    train_quality_model,
    pack_for_training,
    read_table,
)
from salestally.session import (
    build_session,
    resolve_output_dir,
    tune_shuffle_partitions,
)

logger = logging.getLogger(__name__)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the source labels. Documents with no words are dropped."""
    scored_df = score_quality(
        docs.select(pack_row_struct(), "text"), train_quality_model(spark, sf_dir)
    )
    return scored_df.filter(col("score") >= QUALITY_THRESHOLD).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each duplicate line only in its first document, and drop documents that become blank as a result."""
    is_changed = col("n_dropped") > 0
    is_emptied = is_changed & (btrim("kept_text", lit(WHITE_SPACE)) == "")
    updated_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    deduplicated_df = dedup_lines(
        docs.select(pack_row_struct()), id_column="row.doc_id", text_column="row.text"
    )
    row = when(is_changed, updated_row).otherwise(col("row"))
    # A plain filter would be pushed down below the step that joins the retained lines, repeating its work per line.
    return deduplicated_df.select(inline(when(~is_emptied, array(row))))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per chunk with its token ids and sequence position."""
    return pack_for_training(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the source documents, writing each stage's output as Parquet for the next to read.

    Output goes under ``output_dir``, which defaults to a new subdirectory of the shared directory.
    Rerunning with the same directory resumes after the last completed stage. A directory that
    contains output from different source files is rejected. Each stage logs its output row count.
    """
    output_folder = Folder(spark, resolve_output_dir(spark, output_dir))
    docs = read_table(spark, sf_dir, "documents")
    source_fingerprint = Folder(spark, sf_dir).describe(
        ["documents.parquet", "labels.parquet"]
    )
    output_folder.claim(f"made from {source_fingerprint}")
    for name, stage in STAGES:
        if not output_folder.exists(name):
            metrics = Observation()
            with output_folder.building(name) as staging:
                stage(spark, docs, sf_dir).observe(
                    metrics, count("*").alias("rows")
                ).write.parquet(staging.path)
            logger.info("%s left %d rows.", name, metrics.get["rows"])
        docs = spark.read.parquet(f"{output_folder.path}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="gets one folder for each stage")
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = build_session("corpus pipeline")
    tune_shuffle_partitions(
        spark, Folder(spark, args.source_dir).size("documents.parquet")
    )
    run(spark, args.source_dir, args.output_dir)


if __name__ == "__main__":
    main()
