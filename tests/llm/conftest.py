"""Fixtures providing the sample corpus plus edge cases, as rows and as a data directory."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

from billsentry.llm.subwords import Subwords
from tests.llm.corpora import create_documents_df, make_edge_case_rows


@pytest.fixture(scope="session")
def corpus_rows(sample_data) -> list[tuple]:
    sample_docs = pq.read_table(
        sample_data / "sf0.001" / "documents.parquet"
    ).to_pylist()
    return [
        *make_edge_case_rows(),
        *((100 + doc["doc_id"], doc["text"], doc["source"]) for doc in sample_docs),
    ]


@pytest.fixture(scope="session")
def corpus_dir(spark, corpus_rows, tmp_path_factory) -> str:
    return _write_corpus(
        create_documents_df(spark, corpus_rows), tmp_path_factory.mktemp("corpus")
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(spark, tmp_path_factory) -> str:
    folder = _write_corpus(
        create_documents_df(spark, []), tmp_path_factory.mktemp("empty_corpus")
    )
    embeddings_df = spark.createDataFrame([], "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(f"{folder}/embeddings.parquet")
    return folder


@pytest.fixture(scope="session")
def subwords(spark) -> Subwords:
    return Subwords(spark)


def _write_corpus(docs, folder) -> str:
    corpus_df = docs.withColumns(
        {"lang": lit("en"), "n_chars": length("text").cast("long")}
    )
    corpus_df.write.parquet(f"{folder}/documents.parquet")
    return str(folder)
