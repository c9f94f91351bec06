"""Convert raw documents into packed training data. See ``python corpus_pipeline.py --help``.

Each stage reads the previous stage's materialized output from shared storage. Losing an executor
therefore recomputes only part of one stage, and downstream stages never recompute their input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from billsentry.llm.corpus import read_documents
from billsentry.llm.line_dedup import dedup_lines
from billsentry.llm.mixing import mix_sources
from billsentry.llm.packing import pack_documents
from billsentry.llm.quality import filter_by_quality
from billsentry.llm.simhash import drop_near_duplicates
from billsentry.llm.subwords import Subwords
from billsentry.session import build_session
from billsentry.storage.scratch import materialize


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and come from an accepted source."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines seen in earlier documents, keeping every document and updating ``n_chars`` if shortened."""
    n_chars = when(col("n_dropped") > 0, length("doc.text")).otherwise(
        col("doc.n_chars")
    )
    updated_doc = col("doc").withField("n_chars", n_chars)
    return dedup_lines(docs).withColumn("doc", updated_doc).select("doc.*")


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to spread the same token budget more evenly across sources."""
    return mix_sources(docs).select("doc.*")


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed training sequences, with token IDs and their CRC-32 checksum."""
    return pack_documents(docs, Subwords(spark)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("source_mixing", source_mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    The first stage drops null and empty texts. Each stage handles null IDs and sources, duplicate
    rows, extra columns and empty tables as documented by its operator.
    """
    *preprocessing_stages, (_, final_stage) = STAGES
    docs = read_documents(spark, sf_dir)
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Filter, deduplicate, mix and pack a corpus, and save the packed pieces as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data_dir", required=True, help="folder with documents.parquet"
    )
    parser.add_argument(
        "--save", required=True, metavar="PATH", help="new folder for the result"
    )
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.data_dir).write.parquet(args.save)


if __name__ == "__main__":
    main()
