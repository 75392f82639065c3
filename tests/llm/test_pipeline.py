import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from coverloom.llm import jobs
from coverloom.llm.corpus import read_corpus, stored
from coverloom.llm.licence_scan import scan_licences
from coverloom.llm.line_chunks import line_chunks
from coverloom.llm.quality import measure_texts
from tests.llm.support import (
    assert_extra_columns_preserved,
    make_edge_case_rows,
    generate_text,
    write_corpus,
)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    shared_passage = "\n".join(generate_text(("shared", i), 8) for i in range(20))
    rows = [
        (1, f"{generate_text('a', 200)}\n{shared_passage}"),
        (2, f"{generate_text('b', 200)}\n{shared_passage}"),
        (3, f"{generate_text('a', 200)}\n{shared_passage}"),
        (4, generate_text("near", 200)),
        (5, generate_text("near", 195)),
        (6, f"{generate_text('c', 100)} {generate_text('item', 20)}"),
        # Deliberately corrupted synthetic text.
        (7, generate_text("d", 60).replace(" ", "### ")),
        *make_edge_case_rows(),
    ]
    corpus_dir = write_corpus(tmp_path, rows, [(1, generate_text("item", 20))])
    docs_df = read_corpus(spark, corpus_dir).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = {doc_id for doc_id, _ in rows}
    dropped_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = stored(stage(spark, docs_df, corpus_dir), name)
        output_rows = docs_df.collect()
        assert docs_df.dtypes == expected_dtypes and all(
            row.n_chars == len(row.text) for row in output_rows
        )
        assert_extra_columns_preserved(output_rows)
        dropped_by_stage.append(
            remaining_ids - (remaining_ids := {row.doc_id for row in output_rows})
        )

    assert dropped_by_stage == [{7, 900, 901, 902}, {3}, {5}, {6}]
    texts = {row.doc_id: row.text for row in output_rows}
    assert texts[1] == rows[0][1] and texts[2].count("\n") < 8
    packed_df = corpus_pipeline.pack(spark, docs_df, corpus_dir)
    assert packed_df.filter("start = 0").count() == len(output_rows) == 9


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).count() == 0


@pytest.mark.parametrize(
    "name",
    ["secret_report", "licence_report", "repeated_span_report", "token_file_export"],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, name):
    assert getattr(jobs, name)(spark, write_corpus(tmp_path, [])).collect() == []


def test_empty_pages_table_returns_no_rows(spark, tmp_path):
    spark.sql("SELECT 1L AS page_id, '' AS url, '' AS html WHERE false").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert jobs.page_main_text(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "step",
    [scan_licences, measure_texts, lambda df: df.select(line_chunks(col("text")))],
)
def test_native_scans_use_no_python_udfs_or_shuffles(spark, step):
    plan = (
        step(spark.range(3).selectExpr("id AS doc_id", "string(id) AS text"))
        ._jdf.queryExecution()
        .executedPlan()
    )
    assert not any(node in plan.toString() for node in ("Python", "Arrow", "Exchange"))
