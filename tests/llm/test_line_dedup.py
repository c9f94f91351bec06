"""Tests that line deduplication matches a first-occurrence reference, regardless of batching."""

import hashlib
import math

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, explode, lit

from billsentry.llm.line_dedup import dedup_lines
from billsentry.llm.line_runs import LineHashIndex
from billsentry.llm.queries import deduplicated_lines
from billsentry.llm.queries_sql import DEDUPLICATED_LINES
from tests.llm.corpora import ascii_lowercase, create_documents_df
from tests.support import (
    sort_rows,
    get_explain_plan,
    collect_sorted_rows,
    stopped_before_commit,
)


def reference_dedup_lines(rows):
    first_doc_ids = {}
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        lines = (text or "").split("\n")
        keys = (ascii_lowercase(line).strip(" \t\r\x0b\x0c") for line in lines)
        retained_lines = [
            line
            for line, key in zip(lines, keys)
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
        digest = hashlib.sha256("\n".join(retained_lines).encode()).hexdigest()
        yield doc_id, len(lines), len(lines) - len(retained_lines), digest


def get_deduplicated_texts(spark, rows, **options):
    return dict(
        collect_sorted_rows(
            dedup_lines(create_documents_df(spark, rows), **options),
            "doc.doc_id",
            "doc.text",
        )
    )


def create_line_hashes_df(spark, id_rank, *hash_values):
    hashes = explode(lit([value.encode() for value in hash_values])).alias("line_hash")
    return spark.range(id_rank, id_rank + 1).select(hashes, col("id").alias("id_rank"))


def test_line_dedup_matches_reference(spark, corpus_dir, corpus_rows):
    assert collect_sorted_rows(deduplicated_lines(spark, corpus_dir)) == sort_rows(
        reference_dedup_lines(corpus_rows)
    )


def test_line_dedup_matches_duckdb_query(spark, sample_data, as_on_a_cluster):
    with duckdb.connect() as connection:
        connection.sql(
            f"CREATE VIEW documents AS FROM '{sample_data}/sf0.01/documents.parquet'"
        )
        expected = connection.sql(DEDUPLICATED_LINES).fetchall()
    assert collect_sorted_rows(
        deduplicated_lines(spark, str(sample_data / "sf0.01"))
    ) == sort_rows(expected)


@pytest.mark.parametrize("batches", [1, 9])
def test_line_normalization_and_matching_rules(spark, batches):
    rows = [
        (3, "\t TEN LETTÉR\r\nninechars\nten lettér\n"),
        (1, "ten lettÉr\nninechars\nten lettÉr"),
        (2, "ten lettÉr\nten lettÉr"),
        (None, "ten lettér\nonly without an id"),
        (4, None),
    ]
    assert get_deduplicated_texts(spark, rows, batches=batches) == {
        1: "ten lettÉr\nninechars\nten lettÉr",
        2: "",
        3: "ninechars\nten lettér\n",
        4: None,
        None: "only without an id",
    }


def test_incremental_dedup_drops_seen_lines_and_is_idempotent(spark, tmp_path):
    def process_batch(*rows):
        return get_deduplicated_texts(
            spark, rows, runs=LineHashIndex(spark, str(tmp_path / "it's")), batches=1
        )

    first_batch = {5: "the shared footer"}
    assert process_batch(*first_batch.items()) == first_batch
    assert process_batch((1, "the shared footer\nsomething new")) == {
        1: "something new"
    }
    assert process_batch(*first_batch.items()) == first_batch


def test_full_levels_are_compacted_into_sorted_runs(spark, tmp_path):
    index = LineHashIndex(spark, str(tmp_path), runs_per_level=2)
    level_sizes = []
    for batch in range(4):
        new_hashes = [f"{letter}{batch}" for letter in "zyxw"]
        assert index.claim(
            create_line_hashes_df(spark, batch, "common", *new_hashes)
        ).count() == 4 + (batch == 0)
        level_sizes.append(list(map(len, index.levels)))
    assert level_sizes == [[1], [0, 1], [1, 1], [0, 0, 1]]
    compacted_dir = tmp_path / index.levels[2][0]
    rows_by_file = [
        spark.read.parquet(str(file)).collect()
        for file in compacted_dir.glob("*.parquet")
    ]
    assert (
        all(rows == sorted(rows) for rows in rows_by_file)
        and sum(map(len, rows_by_file)) == 17
    )
    assert spark.catalog.listTables(pattern="line_run_*") == []


def test_batch_join_does_not_shuffle_bucketed_runs(spark, tmp_path, monkeypatch):
    index = LineHashIndex(spark, str(tmp_path), 9)
    plans = []
    original_save = DataFrameWriter.saveAsTable

    def capture_plan_and_save(writer, *args, **kwargs):
        plans.append(get_explain_plan(writer._df))
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "saveAsTable", capture_plan_and_save)
    for batch in range(3):
        index.claim(create_line_hashes_df(spark, batch, "common", f"own{batch}"))
    assert plans[2].count("SortMergeJoin") == plans[2].count("Bucketed: true") == 2
    assert plans[2].count("Exchange") == plans[0].count("Exchange")


def test_failure_before_manifest_commit_leaves_index_unchanged(spark, tmp_path):
    path = str(tmp_path / "runs")
    with stopped_before_commit("runs"):
        LineHashIndex(spark, path).claim(create_line_hashes_df(spark, 1, "line"))
    assert collect_sorted_rows(
        LineHashIndex(spark, path).claim(create_line_hashes_df(spark, 2, "line"))
    ) == [(b"line", 2)]
