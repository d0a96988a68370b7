"""The toxic text and credentials in this file are synthetic test data."""

import json
import os

import pytest

import corpus_pipeline
from balcao.llm import queries
from balcao.scratch import materialize
from tests.llm.support import (
    make_edge_case_rows,
    generate_text,
    create_df_with_conflicting_columns,
    write_corpus,
)
from tests.support.frames import collect_multiset, collect_by_key

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}
BENCHMARK_QUESTION = generate_text("benchmark", 25)
TEXTS = {
    10: f"{generate_text(10, 2000)} You are a worthless idiot.",
    11: generate_text(10, 2000),
    12: f"{generate_text(10, 2000)} copied",
    13: f"{generate_text(13)} {BENCHMARK_QUESTION.replace('.', 'x', 1)} {generate_text(14)}",
    14: f"{generate_text(15)} api_key = 'made-up-for-the-test'",
    15: None,
}


def write_pipeline_inputs(directory, **rows_by_table):
    return write_corpus(
        directory,
        **{
            name: (schema, rows_by_table.get(name, []))
            for name, schema in SCHEMAS.items()
        },
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path, library):
    source_dir = write_pipeline_inputs(tmp_path, benchmark=[(0, BENCHMARK_QUESTION)])
    docs_df = create_df_with_conflicting_columns(
        spark, [*TEXTS.items(), *make_edge_case_rows(generate_text("copied"))]
    )
    docs_df = docs_df.selectExpr("*", "bigint(length(text)) AS n_chars")
    input_dtypes = docs_df.dtypes
    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        assert docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
        docs_df = materialize(stage(spark, docs_df, source_dir))
        doc_ids_by_stage[name] = sorted(
            doc_id
            for (doc_id,) in collect_multiset(docs_df, "doc_id")
            if doc_id in TEXTS
        )

    assert doc_ids_by_stage == {
        "toxicity": [11, 12, 13, 14, 15],
        "near_duplicates": [11, 13, 14],
        "decontamination": [11, 14],
        "secrets": [11, 14],
        "tokens": [11, 14],
    }
    token_ids = collect_by_key(docs_df.filter("doc_id IN (1, 14)"), "doc_id", "ids")
    assert (
        library.decode(token_ids[14]) == f"{generate_text(15)} api_key = '[REDACTED]'"
        and token_ids[1] == []
    )


def test_cli_reports_stage_counts_and_cleans_up_checkpoints(spark, tmp_path, capsys):
    rows = [(doc_id, text, "en", "web", 0) for doc_id, text in TEXTS.items()]
    source_dir = write_pipeline_inputs(
        tmp_path, documents=rows, benchmark=[(0, BENCHMARK_QUESTION)]
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    entries_before = set(os.listdir(checkpoint_dir))
    corpus_pipeline.main(
        ["--source", source_dir, "--warehouse", str(tmp_path / "lake")], spark
    )
    assert [*json.loads(capsys.readouterr().out).values()] == [6, 5, 4, 3, 3, 3]
    assert set(os.listdir(checkpoint_dir)) == entries_before


def test_failed_run_resumes_and_new_run_id_reruns_all_stages(
    spark, tmp_path, warehouse, monkeypatch
):
    source_dir = write_pipeline_inputs(
        tmp_path, documents=[(n, "", "en", "web", 0) for n in range(4)]
    )
    started_stages = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            started_stages.append(doc_id)
            if started_stages == [0, 1]:
                raise OSError("job killed")
            return docs_df.filter(docs_df["doc_id"] != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*map(make_drop_stage, range(3))])
    with pytest.raises(OSError, match="job killed"):
        corpus_pipeline.run(spark, source_dir, warehouse, "monday")
    for run_id in ("monday", "monday", "tuesday"):
        assert [
            *collect_multiset(
                corpus_pipeline.run(spark, source_dir, warehouse, run_id), "doc_id"
            )
        ] == [(3,)]
    assert started_stages == [0, 1, 1, 2, 0, 1, 2]


@pytest.mark.parametrize(
    "query",
    [
        queries.secret_scan,
        queries.attention_scores,
        queries.toxicity_scores,
        queries.archive_round_trip,
        queries.simhash_groups,
        queries.embedding_neighbours,
        queries.token_round_trip,
        queries.benchmark_contamination,
        queries.licence_scan,
        queries.quality_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, write_pipeline_inputs(tmp_path)).collect() == []
