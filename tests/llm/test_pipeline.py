"""End-to-end tests for the pipeline stages, plus empty-input tests for every query."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit

import corpus_pipeline
from billsentry.llm import queries
from billsentry.llm.corpus import read_documents
from billsentry.query import discover_queries
from billsentry.storage.scratch import materialize
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, corpus_dir):
    shared_text = generate_text("near", 6000).replace("\n", " ")
    injected_rows = [
        (20, "too short", "a"),
        (21, f"{generate_text(21, 60)}\nthe footer of this site", "a"),
        (22, f"{generate_text(22, 60)}\nThe footer of this site", "a"),
        (23, f"{shared_text} first", "b"),
        (24, f"{shared_text} second", "b"),
    ]
    docs_df = read_documents(spark, corpus_dir)
    docs_df = docs_df.union(
        create_documents_df(spark, injected_rows).select("*", lit("en"), length("text"))
    )
    *preprocessing_stages, (_, packing_stage) = corpus_pipeline.STAGES
    expected_dtypes = docs_df.dtypes
    stage_outputs = {}
    for name, stage in preprocessing_stages:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert (
            docs_df.dtypes == expected_dtypes
            and docs_df.filter("n_chars != length(text)").isEmpty()
        )
        stage_outputs[name] = collect_sorted_rows(docs_df, "doc_id", "text")

    assert {20, 21, 22, 23, 24} - dict(stage_outputs["quality_rules"]).keys() == {20}
    assert len(stage_outputs["line_dedup"]) == len(stage_outputs["quality_rules"])
    assert {(21, injected_rows[1][1]), (22, generate_text(22, 60))} <= set(
        stage_outputs["line_dedup"]
    )
    assert {21, 22, 23, 24} - dict(stage_outputs["simhash_near_dedup"]).keys() == {24}
    mixed_rows = stage_outputs["source_mixing"]
    assert set(mixed_rows) < set(stage_outputs["simhash_near_dedup"]) and len(
        mixed_rows
    ) > len(set(mixed_rows))
    first_pieces_df = packing_stage(spark, docs_df, corpus_dir).filter("start = 0")
    assert collect_sorted_rows(first_pieces_df, "doc_id") == [
        (doc_id,) for doc_id, _ in mixed_rows
    ]


def test_end_to_end_run_fills_all_but_last_sequence(spark, sample_data):
    pieces_df = corpus_pipeline.run(spark, str(sample_data / "sf0.001"))
    *full_sequences, last_sequence = collect_sorted_rows(
        pieces_df.groupBy("sequence_id").agg(F.sum("length"))
    )
    assert (
        full_sequences
        == [(sequence_id, 4096) for sequence_id in range(last_sequence[0])]
        and last_sequence[1] <= 4096
    )


@pytest.mark.parametrize(
    "query", [*discover_queries(queries).values(), corpus_pipeline.run]
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus_dir, query):
    assert query(spark, empty_corpus_dir).collect() == []
