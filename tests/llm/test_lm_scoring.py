"""Tests for attention model normalization, causality and training, and for unigram scoring."""

import math
import zlib
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from billsentry.llm.attention import (
    AttentionModel,
    ModelShape,
    build_vocabulary,
    build_windows,
)
from billsentry.llm.corpus import read_documents
from billsentry.llm.lm_scoring import ScoringSettings, score_documents
from billsentry.llm.queries import language_model_scores
from tests.llm.corpora import ascii_lowercase, create_documents_df, split_words
from tests.support import assert_same_rows, collect_sorted_rows

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)
IDS, END = 12, 0


@pytest.fixture(scope="module")
def model_and_weights():
    rng = np.random.default_rng(0)
    shape = ModelShape(context=4, width=3, classes=4, embedded=5)
    profiles = rng.integers(0, 9, (IDS, 6)) * (np.arange(IDS) < 10)[:, None]
    model = AttentionModel(shape, build_vocabulary(profiles, shape))
    return model, rng.normal(0, 0.5, len(model.initial_weights(profiles.sum(axis=1))))


def reference_lm_scores(rows):
    held_out_mask = [
        i is not None and zlib.crc32(str(i).encode()) % 5 == 1 for i, *_ in rows
    ]
    tokenized_docs = [
        [*split_words(ascii_lowercase(text)), None] for _, text, *_ in rows
    ]
    counts = Counter(
        token
        for tokens, is_held_out in zip(tokenized_docs, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for (doc_id, *_), is_held_out, tokens in zip(rows, held_out_mask, tokenized_docs):
        score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out, len(tokens), sum(
            token in counts for token in tokens
        ), counts.total(), score


@pytest.mark.parametrize("overlap", [0, 1, 3])
def test_windows_score_each_token_once_with_shifted_inputs(overlap):
    sequences = [[*range(1, length), END] for length in (1, 2, 4, 5, 11, 1)]
    ids = np.concatenate(sequences)
    offsets = np.cumsum([0, *map(len, sequences)])
    windows = build_windows(ids, offsets, 4, overlap)
    assert windows.targets[windows.counts].tolist() == ids.tolist()
    assert windows.inputs[windows.counts].tolist() == [END, *ids[:-1]]
    assert np.bincount(windows.text, windows.counts.sum(axis=1)).tolist() == list(
        map(len, sequences)
    )


def test_next_token_distribution_is_normalized_and_causal(model_and_weights):
    model, weights = model_and_weights

    def get_third_token_prob(first_id, candidate_id, future_id):
        windows = build_windows(
            np.array([first_id, 5, candidate_id, future_id, END]), np.array([0, 5]), 4
        )
        masked_windows = windows._replace(counts=windows.counts & (np.arange(4) == 2))
        return math.exp(model.log_probabilities(weights, masked_windows)[0])

    assert sum(
        get_third_token_prob(3, candidate_id, 1) for candidate_id in range(IDS)
    ) == pytest.approx(1)
    assert (
        get_third_token_prob(3, 2, 1)
        == get_third_token_prob(3, 2, 9)
        != get_third_token_prob(11, 2, 1)
    )


def test_gradient_matches_finite_differences(model_and_weights):
    model, weights = model_and_weights
    windows = build_windows(
        np.array([3, 1, 4, 1, 5, 9, END, 11, 6, END]), np.array([0, 7, 10]), 4
    )

    def compute_loss(perturbed_weights):
        return -model.log_probabilities(perturbed_weights, windows).sum() / 10

    steps = 1e-6 * np.eye(len(weights))
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in steps
    ]
    assert model.gradient(weights, windows) == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_unigram_scores_match_reference(spark, corpus_dir, corpus_rows):
    scored_rows = language_model_scores(spark, corpus_dir).collect()
    assert_same_rows(
        (row[: len(BASE_COLUMNS)] for row in scored_rows),
        reference_lm_scores(corpus_rows),
        1e-9,
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_unigram_scores_match_reference_when_vocabulary_exceeds_broadcast_limit(
    spark, subwords, corpus_dir, corpus_rows, as_on_a_cluster
):
    settings = ScoringSettings(epochs=0, broadcast_bytes=300)
    scored_df = score_documents(
        read_documents(spark, corpus_dir), subwords, settings=settings
    )
    assert_same_rows(
        collect_sorted_rows(scored_df, *BASE_COLUMNS),
        reference_lm_scores(corpus_rows),
        1e-9,
    )


def test_model_learns_dependencies_beyond_previous_token(spark, subwords):
    rng = Random(0)
    colors = ["red", "green", "blue", "black"]

    def generate_phrases(colors_match):
        first_colors = rng.choices(colors, k=100)
        second_colors = first_colors if colors_match else rng.choices(colors, k=100)
        return " ".join(map("{} and {} .".format, first_colors, second_colors))

    docs_df = create_documents_df(
        spark, [(doc_id, generate_phrases(doc_id != 1)) for doc_id in range(300)]
    )
    scored_df = score_documents(
        docs_df, subwords, col("doc_id") < 2, ScoringSettings(batch_windows=8)
    )
    scores = dict(collect_sorted_rows(scored_df, "doc_id", "score"))
    # A bigram model would incur a loss of log10(4) for each of the two colors in a phrase.
    assert scores[0] > -100 * 1.4 * math.log10(4)
    assert scores[1] < -100 * 2 * math.log10(4)


def test_all_tokens_are_unknown_with_empty_training_set(spark, subwords):
    (row,) = score_documents(
        create_documents_df(spark, [(1, "a b")]), subwords, lit(True)
    ).collect()
    assert (
        row[:6] == (1, True, 3, 0, 0, pytest.approx(0)) and -math.inf < row.score < -10
    )
