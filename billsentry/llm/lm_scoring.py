"""Score documents with a language model trained on the corpus itself.

The ``attention`` model is trained on every token of the training documents, which are hashed into
a few rounds of increasing size. In each round, every partition trains a model replica on its own
documents and the replicas are then averaged (local SGD). Scoring uses overlapping windows, so each
token is scored exactly once and always has context, except at the start of a text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from billsentry.llm import attention
from billsentry.llm.attention import Adam, AttentionModel, ModelShape, Windows
from billsentry.llm.corpus import text_bytes
from billsentry.llm.subwords import SplitTexts, Subwords
from billsentry.llm.word_model import WORD_STATS_SCHEMA, WordModel, compute_word_stats
from billsentry.llm.workers import (
    Batches,
    Columns,
    columns_of,
    map_batches,
    unpack_binary,
)
from billsentry.storage.scratch import materialize

# Round boundaries, as percentages of the documents. Replicas diverge most early in training.
_ROUND_EDGES = (0, 3, 15, 50, 100)
_SCORING_BATCH_SIZE = 128


@dataclass(frozen=True)
class ScoringSettings:
    """Model shape, training hyperparameters and the size limit for broadcast word counts."""

    shape: ModelShape = ModelShape()
    # Number of tokens shared by consecutive windows during scoring.
    overlap: int = 4
    epochs: int = 1
    batch_windows: int = 128
    learning_rate: float = 0.02
    broadcast_bytes: int = 8 * 1024 * 1024


def default_holdout() -> Column:
    """Return the default holdout predicate: the CRC-32 of ``doc_id`` as a string is 1 modulo 5."""
    return crc32(col("doc_id").cast("string")) % 5 == 1


def score_documents(
    docs: DataFrame,
    subwords: Subwords,
    held_out: Column | None = None,
    settings: ScoringSettings = ScoringSettings(),
) -> DataFrame:
    """Train on documents not ``held_out`` (default: ``default_holdout``), then score every one.

    ``score`` is the model's log10 probability of a document's ``n_subwords`` token ids, including
    the end token. Its least significant digits depend on partitioning. ``base_score`` is the log10
    probability of the document's ``n_tokens`` words and end token under a word-count baseline
    trained on ``train_tokens`` tokens; ``n_known`` is how many are in the baseline's vocabulary.

    Null or empty text encodes to just the end token. Duplicate rows are trained on and scored
    individually. A null ``held_out`` value (e.g. from a null id) is treated as false. Without
    training data, the untrained model is used. Empty input returns no rows.
    """
    if not 0 <= settings.overlap < settings.shape.context:
        raise ValueError("the overlap must be shorter than the context")
    held_out = coalesce(default_holdout() if held_out is None else held_out, lit(False))
    word_model = WordModel(docs.filter(~held_out), settings.broadcast_bytes)
    encoded_df = map_batches(
        docs.select("doc_id", held_out.alias("held_out"), text_bytes()),
        partial(_encode, subwords, word_model.frequent),
        f"doc_id long, held_out boolean, ids binary, {WORD_STATS_SCHEMA}",
    )
    percentile = pmod(xxhash64("doc_id", "ids"), lit(100))
    encoded_df = materialize(
        encoded_df.withColumns(
            {"row": monotonically_increasing_id(), "percentile": percentile}
        )
    )
    model, weights = _train(encoded_df.filter(~col("held_out")), subwords, settings)
    scores_df = map_batches(
        encoded_df.select("row", "doc_id", "held_out", "ids"),
        partial(_score, model, weights, subwords.dtype, settings.overlap),
        "row long, doc_id long, held_out boolean, score double, n_subwords long",
    )
    baseline_df = word_model.score(encoded_df, "row")
    return scores_df.join(baseline_df, "row").select(
        "doc_id", "held_out", *baseline_df.drop("row").columns, "score", "n_subwords"
    )


def _train(
    train_df: DataFrame, subwords: Subwords, settings: ScoringSettings
) -> tuple[AttentionModel, np.ndarray]:
    cells = subwords.size * attention.PROFILE_BUCKETS
    counts = _sum_partition_vectors(
        train_df, partial(_count_profiles, subwords.dtype, cells), cells
    )
    profiles = counts.reshape(subwords.size, -1)
    model = AttentionModel(
        settings.shape, attention.build_vocabulary(profiles, settings.shape)
    )
    weights = model.initial_weights(profiles.sum(axis=1))
    steps = 0.0
    for start, end in list(pairwise(_ROUND_EDGES)) * settings.epochs:
        round_df = train_df.filter(col("percentile").between(start, end - 1))
        train_fn = partial(
            _train_partition, model, weights, steps, subwords.dtype, settings
        )
        sums = _sum_partition_vectors(round_df, train_fn, len(weights) + 2)
        if n_tokens := sums[-1]:
            weights = (sums[:-2] / n_tokens).astype(np.float32)
            steps = sums[-2] / n_tokens
    return model, weights


def _sum_partition_vectors(df: DataFrame, vector_fn: partial, size: int) -> np.ndarray:
    """Apply ``vector_fn`` to each partition's token ids and sum the resulting vectors in Spark."""

    def to_sparse_rows(batches: Batches) -> Iterator[Columns]:
        vector = vector_fn(batches)
        indices = np.flatnonzero(vector)
        yield {"place": indices, "value": vector[indices]}

    partials_df = map_batches(
        df.select("ids"), to_sparse_rows, "place int, value double"
    )
    sums = partials_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size)


def _encode(
    subwords: Subwords, frequent_words: Broadcast, batches: Batches
) -> Iterator[Columns]:
    for batch in batches:
        texts = batch["text"]
        split = SplitTexts.of(batch["text"])
        encoded = {
            "ids": subwords.encode(texts, split),
            **compute_word_stats(frequent_words.value, split),
        }
        yield columns_of(batch, without="text") | encoded


def _count_profiles(dtype: np.dtype, cells: int, batches: Batches) -> np.ndarray:
    counts = np.zeros(cells)
    for batch in batches:
        np.add.at(
            counts, attention.profile_cells(unpack_binary(batch["ids"], dtype)[0]), 1.0
        )
    return counts


def _train_partition(
    model: AttentionModel,
    weights: np.ndarray,
    steps: float,
    dtype: np.dtype,
    settings: ScoringSettings,
    batches: Batches,
) -> np.ndarray:
    """Train on one partition and return ``[*weights, steps, 1]`` scaled by its token count."""
    optimiser = Adam(weights, settings.learning_rate, steps)
    n_tokens = 0
    rng = np.random.default_rng(int(steps))
    for batch in batches:
        ids, offsets = unpack_binary(batch["ids"], dtype)
        windows = attention.build_windows(ids, offsets, model.shape.context)
        shuffled = rng.permutation(len(windows.text))
        for indices in np.array_split(
            shuffled, math.ceil(len(shuffled) / settings.batch_windows)
        ):
            optimiser.step(
                model.gradient(optimiser.weights, _select_windows(windows, indices))
            )
        n_tokens += len(ids)
    return np.append(optimiser.weights, [optimiser.steps, 1.0]) * n_tokens


def _score(
    model: AttentionModel,
    weights: np.ndarray,
    dtype: np.dtype,
    overlap: int,
    batches: Batches,
) -> Iterator[Columns]:
    for batch in batches:
        ids, offsets = unpack_binary(batch["ids"], dtype)
        windows = attention.build_windows(ids, offsets, model.shape.context, overlap)
        log_probs = [
            model.log_probabilities(
                weights, _select_windows(windows, slice(i, i + _SCORING_BATCH_SIZE))
            )
            for i in range(0, len(windows.text), _SCORING_BATCH_SIZE)
        ]
        score = np.bincount(windows.text, np.concatenate(log_probs)) / math.log(10)
        yield columns_of(batch, without="ids") | {
            "score": score,
            "n_subwords": np.diff(offsets),
        }


def _select_windows(windows: Windows, indices: np.ndarray | slice) -> Windows:
    return Windows(*(field[indices] for field in windows))
