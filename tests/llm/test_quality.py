"""Tests for quality metrics against a reference, and host filtering by smoothed failure rate."""

import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, count_if, first, lit

from billsentry.llm.quality import assess_documents, extract_domain, filter_by_quality
from billsentry.llm.queries import quality_verdicts
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import sort_rows, collect_sorted_rows


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeat_starts = [
        i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    repeated_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_quality_metrics_match_reference(spark, corpus_dir, corpus_rows):
    result_df = quality_verdicts(spark, corpus_dir)
    expected = [
        (doc_id, *reference_quality_metrics(text)) for doc_id, text, _ in corpus_rows
    ]
    assert collect_sorted_rows(result_df, *result_df.columns[:7]) == sort_rows(expected)
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_filter_decisions_match_quality_labels(spark, sample_data):
    labels_df = spark.read.parquet(str(sample_data / "sf0.01" / "labels.parquet"))
    assessed_df = quality_verdicts(spark, str(sample_data / "sf0.01")).join(
        labels_df, "doc_id"
    )
    retention_rate = avg(col("kept").cast("int"))
    retention_by_label = dict(
        assessed_df.filter(~col("base_failed"))
        .groupBy("quality")
        .agg(retention_rate)
        .collect()
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.05


def test_each_rule_triggers_just_past_its_threshold(spark):
    def make_unique_words(count, template="w{}"):
        return " ".join(template.format(i) for i in range(count))

    cases = {
        make_unique_words(50): [],
        make_unique_words(49): ["too_short"],
        make_unique_words(30) + " x" * 30: [],
        make_unique_words(30) + " x" * 31: ["repetitive"],
        make_unique_words(60) + "#" * 15: [],
        make_unique_words(60) + "#" * 16: ["symbols"],
        f"{make_unique_words(30)} {make_unique_words(30, 'ÉT{}')}": [],
        f"{make_unique_words(30)} {make_unique_words(31, 'ÉT{}')}": ["capitals"],
        make_unique_words(60) + "\nx\n \n" * 3: [],
        make_unique_words(60) + "\nx" * 4: ["repeated_lines"],
    }
    assessed_df = assess_documents(create_documents_df(spark, enumerate(cases)))
    assert collect_sorted_rows(assessed_df, "doc_id", "broken_rules") == list(
        enumerate(cases.values())
    )


def test_high_failure_rate_rejects_large_host_but_not_small_host(
    spark, as_on_a_cluster
):
    host_counts = {"spam": (10, 90), "unlucky": (1, 2), None: (5, 60)}
    host_counts |= {f"site{i}": (18, 2) for i in range(10)}
    rows = [
        (generate_text(n, 60) if n < n_passing else "junk", host)
        for host, (n_passing, n_failing) in host_counts.items()
        for n in range(n_passing + n_failing)
    ]
    assessed_df = assess_documents(
        create_documents_df(spark, [(n, *row) for n, row in enumerate(rows)])
    )
    host_stats_df = assessed_df.groupBy("host").agg(
        count_if("kept"), first("host_failure_rate")
    )
    host_stats = {
        host: (n_retained, rate) for host, n_retained, rate in host_stats_df.collect()
    }
    assert host_stats["spam"] == (0, pytest.approx(0.88, abs=0.02))
    assert host_stats["unlucky"][0] == 1 and 0.2 < host_stats["unlucky"][1] < 0.55
    assert host_stats["site0"][0] == 18 and 0.1 < host_stats["site0"][1] < 0.15
    assert host_stats[None] == (5, None)


def test_filter_preserves_schema_and_duplicate_rows(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows(100))
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [doc_id for (doc_id,) in collect_sorted_rows(filtered_df, "doc_id")] == [
        None,
        4,
        5,
        6,
        7,
        7,
        8,
        8,
    ]


def test_extracts_domain_from_url(spark):
    urls = ["https://WWW.Example.org/a?b", "http://m.example.org:80", "not a url"]
    domains = spark.range(1).select(*(extract_domain(lit(url)) for url in urls)).first()
    assert list(domains) == ["example.org", "example.org", None]
