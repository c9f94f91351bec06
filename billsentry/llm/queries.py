"""Queries that run each operator on a data directory's full ``documents`` or ``embeddings`` table.

Text and token id outputs are replaced with digests, which keeps results compact and easy to compare
across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from billsentry.functions.columns import alias_columns
from billsentry.llm.corpus import read_documents, read_embeddings
from billsentry.llm.embedding_dedup import group_similar_embeddings
from billsentry.llm.licenses import scan_licenses
from billsentry.llm.line_dedup import dedup_lines
from billsentry.llm.lm_scoring import score_documents
from billsentry.llm.mixing import mix_sources
from billsentry.llm.packing import pack_documents
from billsentry.llm.pii import find_personal_data
from billsentry.llm.quality import assess_documents
from billsentry.llm.simhash import group_near_duplicates
from billsentry.llm.subwords import Subwords
from billsentry.llm.suffix_dedup import remove_repeats

# PII types detected by pattern alone, without a context keyword.
BASE_KINDS = ("email", "ip", "card", "phone")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences and its token ids' CRC-32."""
    chunks_df = pack_documents(read_documents(spark, data_dir), Subwords(spark))
    return chunks_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it and its source pass the checks."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    host_cols = ["host", "host_failure_rate", "host_rejected"]
    assessed_df = assess_documents(read_documents(spark, data_dir))
    return assessed_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", broken_rules, *host_cols
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of lines seen in earlier documents and a SHA-256 of the rest."""
    kept_sha256 = sha2(coalesce("doc.text", lit("")), 256).alias("kept_sha256")
    deduplicated_df = dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated_df.select("doc.doc_id", "n_lines", "n_dropped", kept_sha256)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    grouped_df = group_near_duplicates(read_documents(spark, data_dir))
    return grouped_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document occurrence in a temperature-sampled mixture of sources."""
    mixture_df = mix_sources(read_documents(spark, data_dir))
    return mixture_df.select(
        "doc.doc_id", "doc.source", "n_tokens", "epoch", "position", "weight"
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether it is retained."""
    return group_similar_embeddings(read_embeddings(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license families and the paragraphs that mention them."""
    return scan_licenses(read_documents(spark, data_dir))


def removed_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and the remaining bytes' SHA-256."""
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    summary_cols = alias_columns(
        n_removed=n_removed,
        n_spans=size("removed").cast("long"),
        kept_sha256=sha2("kept", 256),
    )
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", *summary_cols
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 of the ``BASE_KINDS`` spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    count_cols = (
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS
    )
    base_sha256 = sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256)
    span_cols = alias_columns(
        base_sha256=base_sha256, spans=serialize_spans(col("spans"))
    )
    return find_personal_data(read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, *span_cols
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under word-frequency and corpus-trained models."""
    return score_documents(read_documents(spark, data_dir), Subwords(spark))
