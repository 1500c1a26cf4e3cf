"""Queries that run each corpus operator with production settings on a full table from a source directory.

The directory contains ``documents``, ``labels``, ``embeddings`` and ``pages``, each as ``NAME.parquet``.
Reports contain checksums instead of the texts and token ids that the operators return.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    call_function,
    coalesce,
    col,
    crc32,
    flatten,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    transform,
)

from salestally.llm.embedding_dedup import dedup_embeddings
from salestally.llm.hard_negatives import mine_hard_negatives
from salestally.llm.html_text import extract_main_text
from salestally.llm.jaccard_join import jaccard_join
from salestally.llm.licenses import scan_licenses
from salestally.llm.line_dedup import dedup_lines
from salestally.llm.packing import pack_documents
from salestally.llm.periodic_runs import RUN_FIELDS, collapse_runs
from salestally.llm.quality import QualityModel, fit_quality_model, score_quality
from salestally.llm.sentence_pieces import encode_pieces
from salestally.llm.sharding import shard_rows
from salestally.llm.substring_dedup import dedup_substrings
from salestally.llm.top_k import top_k_search
from salestally.llm.vectors import quantise
from salestally.llm.words import get_tokenizer_path

# Phrases that the licence report counts and locates separately from other notices.
BASE_PHRASES = ("mit license", "apache license", "general public license")
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 24
# Vectors are quantised to integers so that search scores and ties are exact.
QUANTISATION_STEPS = 64
QUERY_INTERVAL = 20
RESULTS_PER_QUERY = 20
MINING_STEPS = 256
ANCHOR_INTERVAL = 100
QUALITY_FOLDS = 5
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the source directory."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding, ranked by inner product after quantisation."""
    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantise(col("embedding"), QUANTISATION_STEPS).alias("embedding")
    )
    return top_k_search(
        vectors.filter(col("vec_id") % QUERY_INTERVAL == 0), vectors, RESULTS_PER_QUERY
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's connected component and link count at Jaccard similarity >= 0.8 on five-word shingles."""
    components = jaccard_join(read_table(spark, source_dir, "documents"))
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def similar_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each embedding's connected component, link count and ``kept`` flag at cosine >= 0.98 within its label."""
    return dedup_embeddings(read_table(spark, source_dir, "embeddings"))


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's licence labels, restriction score and positions of the three most common notices."""
    scanned = scan_licenses(read_table(spark, source_dir, "documents"))
    return scanned.withColumn(
        "base", F.filter("findings", lambda match: match["phrase"].isin(*BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        array_join(array_sort(array_distinct(flatten("base.labels"))), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def packed_pieces(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 4,096-token training sequences."""
    return pack_for_training(
        read_table(spark, source_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_for_training(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents using the production vocabulary and return each piece with its token ids and checksum."""
    pieces = pack_documents(
        documents,
        get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir),
        END_OF_DOCUMENT,
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def sentence_piece_ids(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_path = get_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_pieces(
        read_table(spark, source_dir, "documents"), model_path, decode_again=True
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        crc32("decoded").alias("decoded_crc32"),
        (crc32("decoded") == col("text_crc32")).alias("round_trip"),
    )


def line_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's line count, lines dropped as duplicates of earlier documents, and remaining text hash."""
    deduplicated = dedup_lines(
        read_table(spark, source_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def shard_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's position in a uniform shuffle into 24 shards of equal row count. Size includes the id."""
    text = coalesce("text", lit(""))
    return shard_rows(
        read_table(spark, source_dir, "documents").select("doc_id", "text"), SHARDS
    ).select(
        "doc_id",
        (octet_length(text).cast("bigint") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_table(spark, source_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score and prediction. Use the ``held_out`` rows to evaluate on unseen text."""
    scored = score_quality(
        read_table(spark, source_dir, "documents"),
        train_quality_model(spark, source_dir),
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def train_quality_model(spark: SparkSession, source_dir: str) -> QualityModel:
    """Train the quality model on the directory's labelled documents, holding out one of five folds."""
    labels = read_table(spark, source_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, source_dir, "documents"), labels)


def training_triplets(embeddings: DataFrame) -> DataFrame:
    """Mine the five hardest negatives for each of the top five positives of every hundredth embedding."""
    vectors = embeddings.select(
        "vec_id", "label", quantise(col("embedding"), MINING_STEPS).alias("embedding")
    )
    return mine_hard_negatives(vectors, col("vec_id") % ANCHOR_INTERVAL == 0)


def periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's run count, longest run, and hashes of its run list and collapsed text."""
    sort_keys = transform(
        "runs", lambda run: struct(-run["length"], run["start"], run.alias("run"))
    )
    run_lines = transform(
        "runs",
        lambda run: format_string("%d,%d,%d\n", *(run[name] for name in RUN_FIELDS)),
    )
    longest_run = array_min(sort_keys)["run"]
    return collapse_runs(documents).select(
        "doc_id",
        size("runs").cast("bigint").alias("n_runs"),
        *(longest_run[name].alias(name) for name in RUN_FIELDS),
        call_function("div", 1000 * longest_run["length"], longest_run["period"]).alias(
            "exponent_milli"
        ),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def substring_dedup_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each document's bytes and spans removed as repeats of earlier 100-byte substrings, and hash the rest."""
    return dedup_substrings(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % QUALITY_FOLDS).eqNullSafe(0)
