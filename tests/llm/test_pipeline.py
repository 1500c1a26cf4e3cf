import pytest

import corpus_pipeline
from salestally.llm import queries
from salestally.llm.jaccard_join import jaccard_join
from salestally.llm.line_dedup import dedup_lines
from tests.llm.support import collect_by_id, documents, with_clashing_columns
from tests.support import SimulatedCrash, get_file_mtimes, collect_multiset

pytestmark = pytest.mark.usefixtures("tokenizer_dir")

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_pipeline_resumes_after_crash_and_chains_stage_outputs(
    spark, data_dir, sample_dir, output_dir, monkeypatch
):
    def simulate_crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [*corpus_pipeline.STAGES[:2], (STAGE_NAMES[2], simulate_crash)],
        )
        corpus_pipeline.run(spark, sample_dir, output_dir)
    mtimes_before_resume = get_file_mtimes(output_dir)
    with pytest.raises(FileExistsError, match="is made from"):
        corpus_pipeline.run(spark, str(data_dir / "sf0.001"), output_dir)
    pieces_df = corpus_pipeline.run(spark, sample_dir, output_dir)
    assert mtimes_before_resume.items() < get_file_mtimes(output_dir).items()

    filtered_df, line_deduped_df, doc_deduped_df = (
        spark.read.parquet(f"{output_dir}/{name}") for name in STAGE_NAMES[:3]
    )
    assert (
        filtered_df.dtypes
        == line_deduped_df.dtypes
        == doc_deduped_df.dtypes
        == queries.read_table(spark, sample_dir, "documents").dtypes
    )
    assert (
        collect_by_id(filtered_df).keys()
        == collect_by_id(
            queries.quality_scores(spark, sample_dir).filter("predicted = 1")
        ).keys()
    )
    deduped_texts = collect_by_id(
        dedup_lines(filtered_df).selectExpr("doc_id", "kept_text", "length(kept_text)")
    )
    non_blank_texts = {
        doc_id: row for doc_id, row in deduped_texts.items() if row[0].strip()
    }
    assert (
        collect_by_id(line_deduped_df.select("doc_id", "text", "n_chars"))
        == non_blank_texts
        != deduped_texts
    )
    assert (
        collect_by_id(doc_deduped_df).keys()
        == collect_by_id(
            jaccard_join(line_deduped_df).filter("doc_id = component_id")
        ).keys()
    )
    assert (
        collect_by_id(pieces_df.filter("piece = 0")).keys()
        == collect_by_id(doc_deduped_df).keys()
    )
    assert doc_deduped_df.count() < line_deduped_df.count()


def test_every_stage_handles_edge_case_rows(spark, sample_dir):
    labels_df = queries.read_table(spark, sample_dir, "labels")
    labelled_df = queries.read_table(spark, sample_dir, "documents").join(
        labels_df, "doc_id"
    )
    prose = (
        labelled_df.filter("quality = 1 AND n_chars > 2000")
        .orderBy("doc_id")
        .first()
        .text.replace("\n", " ")
    )
    spam = "!! ".join(prose.upper().split())
    rows = [
        (1, prose),
        (1, prose),
        (2, f"{prose} More."),
        (3, f"{prose}\nThe end."),
        (4, spam),
        (5, None),
        (6, ""),
    ]
    rows += [(None, prose[:500]), (7, prose[:900] * 2000)]
    docs_df = with_clashing_columns(
        spark.createDataFrame([(*row, None, None, None) for row in rows], SCHEMA)
    )
    docs_df = docs_df.selectExpr("*", "'other' AS kept_text", "'other' AS n_dropped")
    input_dtypes, ids_per_stage = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = spark.createDataFrame(stage(spark, docs_df, sample_dir).toArrow())
        ids_per_stage.append(
            sorted(
                doc_id or 0
                for (doc_id,) in collect_multiset(docs_df.select("doc_id")).elements()
            )
        )
        assert docs_df.dtypes == input_dtypes
    assert ids_per_stage == [[0, 1, 1, 2, 3, 7], [0, 1, 1, 2, 3, 7], [0, 1, 3, 7]]
    assert collect_by_id(docs_df.select("doc_id", "text", "n_chars", "score"))[3] == (
        "The end.",
        8,
        "other",
    )
    assert collect_by_id(
        corpus_pipeline.pack_sequences(spark, docs_df, sample_dir).filter("piece = 0")
    ).keys() == {None, 1, 3, 7}


def test_line_dedup_drops_large_duplicates_but_keeps_originally_empty_documents(spark):
    text = "\n".join(f"line number {n}" for n in range(100_000))
    docs_df = documents(
        spark,
        [
            text,
            text,
            f"{text}\n \n",
            f"line number 1\n{text.replace(' ', '-')}",
            None,
            "",
        ],
    )
    assert collect_by_id(
        corpus_pipeline.drop_repeated_lines(spark, docs_df, "")
    ).keys() == {0, 3, 4, 5}


def test_empty_inputs(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert not collect_multiset(corpus_pipeline.run(spark, str(tmp_path)))
