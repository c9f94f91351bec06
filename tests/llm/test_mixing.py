"""Tests for sampling exponent selection and weighted source mixing."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from billsentry.llm.mixing import MixTarget, choose_exponent, mix_sources
from billsentry.llm.queries import source_mixture
from tests.llm.corpora import (
    create_documents_df,
    max_partition_fraction,
    make_edge_case_rows,
    generate_text,
)
from tests.support import sort_rows, collect_sorted_rows, session_settings

# Ten-token documents: 900 from one source, 90 from another and 10 with a null source.
ROWS = [
    (n, generate_text(n, 9), "large" if n < 900 else "small" if n < 990 else None)
    for n in range(1000)
]
SOURCE_SIZE_COUNTS = {9000: 1, 900: 1, 100: 1}


def weights(exponent):
    return [
        size**exponent / sum(n_tokens**exponent for n_tokens in SOURCE_SIZE_COUNTS)
        for size in SOURCE_SIZE_COUNTS
    ]


def entropy(exponent):
    return -sum(weight * math.log(weight) for weight in weights(exponent))


@pytest.mark.parametrize("evenness", [0, 0.3, 0.75, 1])
def test_exponent_achieves_target_entropy(evenness):
    exponent = choose_exponent(
        SOURCE_SIZE_COUNTS, 10_000, MixTarget(evenness, max_epochs=100)
    )
    assert entropy(exponent) == pytest.approx(
        (1 - evenness) * entropy(1) + evenness * math.log(3)
    )


def test_max_epochs_overrides_target_entropy():
    exponent = choose_exponent(
        SOURCE_SIZE_COUNTS, 10_000, MixTarget(evenness=1, max_epochs=4)
    )
    assert weights(exponent)[-1] * 10_000 / 100 == pytest.approx(4)
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SOURCE_SIZE_COUNTS, 40_001, MixTarget(max_epochs=4))


def test_each_source_is_sampled_evenly_to_its_token_budget(spark):
    target = MixTarget(budget_tokens=6000, max_epochs=3.5)
    mixed_df = mix_sources(create_documents_df(spark, ROWS), target)
    sampled_rows = collect_sorted_rows(
        mixed_df, "doc.source", "doc.doc_id", "epoch", "position"
    )
    epochs_by_doc = defaultdict(list)
    token_counts = Counter()
    first_half_counts = Counter()
    for source, doc_id, epoch, position in sampled_rows:
        epochs_by_doc[doc_id].append(epoch)
        token_counts[source] += 10
        first_half_counts[source] += 10 * (position < 0.5)
    expected_weights = dict(
        zip(
            ("large", "small", None),
            weights(choose_exponent(SOURCE_SIZE_COUNTS, 6000, target)),
        )
    )
    for source, weight in expected_weights.items():
        assert token_counts[source] == pytest.approx(6000 * weight, abs=5.5)
        assert first_half_counts[source] == pytest.approx(3000 * weight, abs=10)
        source_epochs = [
            epochs_by_doc[doc_id]
            for doc_id, _, doc_source in ROWS
            if doc_source == source
        ]
        assert all(epochs == list(range(len(epochs))) for epochs in source_epochs)
        assert max(map(len, source_epochs)) - min(map(len, source_epochs)) <= 1

    reordered_df = mix_sources(
        create_documents_df(spark, reversed(ROWS), partitions=1), target
    )
    assert (
        collect_sorted_rows(
            reordered_df, "doc.source", "doc.doc_id", "epoch", "position"
        )
        == sampled_rows
    )


def test_dominant_source_does_not_cause_partition_skew(spark, as_on_a_cluster):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 8}):
        assert (
            max_partition_fraction(mix_sources(create_documents_df(spark, ROWS))) < 0.3
        )


def test_zero_evenness_samples_each_row_once(spark):
    docs_df = create_documents_df(spark, make_edge_case_rows())
    mixed_df = mix_sources(
        docs_df, MixTarget(evenness=0), tokens=length("text")
    ).select("doc.*")
    assert mixed_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(mixed_df, "doc_id", "text", "source") == sort_rows(
        make_edge_case_rows()
    )


def test_source_mixture_rebalances_sample_data(spark, corpus_dir):
    mixture_df = source_mixture(spark, corpus_dir)
    assert sum(
        dict(collect_sorted_rows(mixture_df, "source", "weight")).values()
    ) == pytest.approx(1)
    assert 0 < mixture_df.agg(F.max("epoch")).first()[0] < 4
