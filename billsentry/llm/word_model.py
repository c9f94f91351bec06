"""A word-level unigram model, used as a baseline for learned scores.

The vocabulary grows with the corpus, so it is stored as a DataFrame. The most frequent words are
also broadcast, up to a byte limit. They cover most of any text, so only the rest need a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, length, lit, log10, zeroifnull

from billsentry.functions.columns import alias_columns
from billsentry.llm.corpus import text_bytes
from billsentry.llm.subwords import SplitTexts
from billsentry.llm.workers import Batches, Columns, map_batches
from billsentry.operators.skew import salted_join
from billsentry.storage.scratch import materialize

SMOOTHING_COUNT = 0.5

# Schema of the per-text output of ``compute_word_stats``.
WORD_STATS_SCHEMA = (
    "n_words long, n_frequent long, frequent_log double, other_words array<binary>"
)

_WORD_OVERHEAD_BYTES = 12


class WordModel:
    """Unigram counts of ASCII-lowercased words, plus one end-of-text token per training text."""

    def __init__(self, train_df: DataFrame, broadcast_bytes: int) -> None:
        batch_counts = map_batches(
            train_df.select(text_bytes()), _count_words, "word binary, count long"
        )
        self._counts = materialize(
            batch_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        self._texts = train_df.count()
        # Safe to collect: a corpus of N words has fewer than sqrt(2N) distinct frequencies.
        total_bytes = F.sum(length("word") + _WORD_OVERHEAD_BYTES)
        histogram = self._counts.groupBy("count").agg(count("*"), total_bytes).collect()
        freqs, n_words, sizes = (
            np.array(sorted(histogram, reverse=True), np.int64).reshape(-1, 3).T
        )
        self.tokens = int(freqs @ n_words) + self._texts
        self.distinct_tokens = int(n_words.sum()) + bool(self._texts)
        freq_threshold = int(freqs[np.cumsum(sizes) > broadcast_bytes].max(initial=0))
        top_words = (
            self._counts.filter(col("count") > freq_threshold).toArrow().to_pydict()
        )
        frequent_counts = dict(zip(top_words["word"], top_words["count"]))
        self.frequent: Broadcast = train_df.sparkSession.sparkContext.broadcast(
            frequent_counts
        )

    def score(self, word_stats: DataFrame, key: str) -> DataFrame:
        """Return the ``base_score`` and its underlying token counts for each ``key``."""
        other_words = word_stats.select(key, explode("other_words").alias("word"))
        log_count_sum = F.sum(log10(col("count") + SMOOTHING_COUNT))
        rare_stats = (
            salted_join(other_words, self._counts, ["word"])
            .groupBy(key)
            .agg(*alias_columns(n_rare=count("*"), rare_log=log_count_sum))
        )
        n_known_words = col("n_frequent") + zeroifnull("n_rare")
        n_tokens = col("n_words") + 1
        base_score = (
            col("frequent_log")
            + zeroifnull("rare_log")
            + (col("n_words") - n_known_words) * math.log10(SMOOTHING_COUNT)
            + math.log10(self._texts + SMOOTHING_COUNT)
            - n_tokens
            * math.log10(self.tokens + SMOOTHING_COUNT * (self.distinct_tokens + 1))
        )
        n_known = n_known_words + int(self._texts > 0)
        return word_stats.join(materialize(rare_stats), key, "left").select(
            key,
            *alias_columns(n_tokens=n_tokens, n_known=n_known),
            *alias_columns(
                train_tokens=lit(self.tokens).cast("long"), base_score=base_score
            ),
        )


def compute_word_stats(
    frequent_counts: Mapping[bytes, int], texts: SplitTexts
) -> Columns:
    """Return ``WORD_STATS_SCHEMA`` columns per text: counts, frequent-word score, other words."""
    vocab = pc.ascii_lower(texts.distinct.view(pa.string())).view(pa.binary())
    is_word = pc.binary_length(vocab).to_numpy() > 0
    vocab_list = vocab.to_numpy(zero_copy_only=False).tolist()
    counts = np.fromiter(
        map(frequent_counts.get, vocab_list, repeat(0)), np.int64, len(vocab_list)
    )

    def sum_per_text(vocab_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(vocab_values.take(texts.words), texts.edges[:-1])

    is_other = is_word & (counts == 0)
    n_words = sum_per_text(is_word)
    n_other = sum_per_text(is_other)
    other_words = vocab.take(texts.words[is_other.take(texts.words)])
    return {
        "n_words": n_words,
        "n_frequent": n_words - n_other,
        "frequent_log": sum_per_text(
            np.where(counts, np.log10(counts + SMOOTHING_COUNT), 0)
        ),
        "other_words": pa.ListArray.from_arrays(
            np.append(0, n_other.cumsum()), other_words
        ),
    }


def _count_words(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        tokens = pc.ascii_split_whitespace(
            pc.ascii_lower(batch["text"].view(pa.string()))
        )
        word_counts = tokens.flatten().view(pa.binary()).value_counts()
        words, counts = word_counts.filter(
            pc.not_equal(word_counts.field("values"), b"")
        ).flatten()
        yield {"word": words, "count": counts}
