"""End-to-end tests for the corpus pipeline, and tests for its jobs on empty and edge-case input."""

import pytest

import corpus_pipeline
from fareground import cli
from fareground.llm import jobs
from fareground.llm.corpus import read_documents
from fareground.scratch import materialize
from tests.llm.corpora import (
    WORD,
    make_edge_case_texts,
    make_documents,
    check_and_collect_documents,
    read_rows,
    write_corpus,
)
from tests.support import executed_plan

COLUMNS = {
    jobs.near_duplicates: "doc_id:bigint,fingerprint:string,component_id:bigint",
    jobs.store_tokens: "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    jobs.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:double",
    jobs.exact_duplicates: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    jobs.domain_mix: "doc_id:bigint,n_tokens:bigint,domain:string,posteriors:string,rate:double,copies:int",
    jobs.licence_notices: "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
    "base_labels:string,labels:string,score:double",
    jobs.packed_sequences: "doc_id:bigint,start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint,"
    "sequence_id:bigint,offset:bigint",
    jobs.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    jobs.repeated_passages: "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    jobs.leaked_secrets: "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string",
}


def test_pipeline_applies_every_stage(spark, sample_dir, monkeypatch):
    def spy_materialize(df, name):
        results[name] = materialize(df, name)
        return results[name]

    results = {"input": read_documents(spark, sample_dir)}
    monkeypatch.setattr(corpus_pipeline, "materialize", spy_materialize)
    segments = corpus_pipeline.run(spark, sample_dir).collect()
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        set(df.collect()) for df in list(results.values())[:-1]
    )
    assert raw > non_toxic > exact_deduped > near_deduped > mixed
    labels = dict(read_rows(sample_dir, "labels", "doc_id", "toxic"))
    non_toxic_ids = {row.doc_id for row in non_toxic}
    assert sum(
        (doc_id in non_toxic_ids) != label for doc_id, label in labels.items()
    ) > 0.95 * len(labels)
    assert len(exact_deduped) == len(
        {"".join(WORD.findall(row.text)) for row in non_toxic}
    )
    assert sorted(
        segment.doc_id for segment in segments if segment.start == 0
    ) == sorted(row.doc_id for row in mixed)


def test_stages_handle_edge_case_rows_labels_and_columns(spark, tmp_path):
    labels = [
        (None, 1, 1),
        (4, None, None),
        (5, 0, 0),
        (5, 0, 0),
        (13, 1, 0),
        (77_777, 1, 1),
    ]
    data_dir = write_corpus(tmp_path, documents=make_edge_case_texts(), labels=labels)
    docs = make_documents(spark, make_edge_case_texts())
    for name, stage in corpus_pipeline.STAGES:
        rows = check_and_collect_documents(docs)
        docs = materialize(stage(spark, docs, data_dir), name)
        assert set(rows) <= set(make_edge_case_texts())
    assert docs.filter("start = 0").count() == len(rows) == len(set(rows)) > 10


def test_missing_labels_default_to_non_toxic_and_sampling_rate_one(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=make_edge_case_texts())
    n_rows = len(make_edge_case_texts())
    assert [
        row.predicted for row in jobs.toxicity_scores(spark, data_dir).collect()
    ] == [0] * n_rows
    assert [row[2:] for row in jobs.domain_mix(spark, data_dir).collect()] == [
        (None, "{}", 1.0, 1)
    ] * n_rows


@pytest.mark.parametrize("job", [*COLUMNS, corpus_pipeline.run])
def test_empty_input_returns_empty_result_with_expected_schema(
    spark, empty_corpus_dir, job
):
    result = job(spark, empty_corpus_dir)
    assert result.schema.simpleString().startswith(
        f"struct<{COLUMNS.get(job, COLUMNS[jobs.packed_sequences])}"
    )
    assert result.collect() == []


@pytest.mark.parametrize("job", [jobs.licence_notices, jobs.toxicity_scores])
def test_scan_jobs_do_not_shuffle(spark, corpus_dir, job):
    plan = executed_plan(job(spark, corpus_dir))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_cli_discovers_every_job():
    assert set(cli.discover_jobs([jobs]).values()) == set(COLUMNS)
