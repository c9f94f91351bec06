"""Mix sources using temperature sampling.

A source's weight is its token share raised to an exponent: 1 preserves the corpus distribution and
0 weights all sources equally. Each source then fills its quota of the token budget. Its documents
are hashed into blocks, and each epoch iterates over a new permutation of the blocks until the quota
is reached. No document is repeated until every document in its source has been sampled once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from billsentry.functions.columns import explode_range, alias_columns
from billsentry.llm.corpus import text_or_empty, row_as_struct, words
from billsentry.storage.scratch import materialize

_BISECTION_STEPS = 50
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """Target source balance for the mixture. ``max_epochs`` takes precedence over ``evenness``."""

    # Target entropy, from 0 (the original corpus distribution) to 1 (uniform weights).
    evenness: float = 0.75
    # Maximum number of passes over any source.
    max_epochs: float = 4.0
    # Number of tokens to sample; defaults to the corpus token count.
    budget_tokens: int | None = None
    seed: int = 0


def choose_exponent(
    sources_by_size: Mapping[int, int], budget: int, target: MixTarget
) -> float:
    """Return the exponent that gives the target entropy, or the nearest one within ``max_epochs``.

    ``sources_by_size`` maps a token count to the number of sources of that size.
    """
    sizes = np.array(list(sources_by_size), float)
    counts = np.array(list(sources_by_size.values()), float)

    def weights(exponent: float) -> np.ndarray:
        return sizes**exponent / (counts @ sizes**exponent)

    def entropy(exponent: float) -> float:
        return -counts @ (weights(exponent) * np.log(weights(exponent)))

    def is_too_skewed(exponent: float) -> bool:
        return entropy(exponent) <= np.interp(
            target.evenness, [0, 1], [entropy(1), entropy(0)]
        )

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            budget * weights(exponent) / sizes
        ).max() <= target.max_epochs + _ROUNDING_TOLERANCE

    if not is_within_max_epochs(1.0):
        raise ValueError(
            f"{budget} tokens need more than {target.max_epochs} epochs of the corpus"
        )
    return max(_bisect(is_too_skewed), _bisect(is_within_max_epochs))


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Sample the mixture, returning one row for each time a document is sampled.

    ``doc`` holds the original columns, ``epoch`` counts the document's previous occurrences, and
    ``weight`` is its source's weight. Sorting by ``position`` (0 to 1) interleaves the sources
    evenly. Each source is within half a document of its quota, and the result is independent of
    partitioning.

    ``tokens`` is the expression for ``n_tokens``; it defaults to the word count plus an end token.
    Every document counts as at least one token, even if its text is null or empty. Null sources are
    grouped as one source. Duplicate rows and rows with null ids are treated as ordinary documents.
    Empty input returns no rows.
    """
    tokens = F.size(words(text_or_empty())) + 1 if tokens is None else tokens
    # Bounds both the blocks per source and, approximately, the documents per block.
    blocks_per_source = math.isqrt(docs.count()) + 1
    bucketed_df = docs.select(
        row_as_struct(docs),
        *alias_columns(
            # Wrap the source in an array to make the join key null-safe.
            source=array("source"),
            n_tokens=greatest(tokens.cast("long"), lit(1)),
            draw=xxhash64(lit(target.seed), "doc_id", text_or_empty()),
        ),
    ).withColumn("block", pmod("draw", lit(blocks_per_source)))
    blocks_df = materialize(
        bucketed_df.groupBy("source", "block").agg(F.sum("n_tokens").alias("size"))
    )

    block_window = Window.partitionBy("source", "block").orderBy("draw", "n_tokens")
    running_total = F.sum("n_tokens").over(
        block_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.join(
            materialize(_plan_block_epochs(blocks_df, target)), ["source", "block"]
        )
        .withColumn("middle", running_total - col("n_tokens") / 2)
        .select("*", inline("visits"))
        .withColumn("position", (col("spent") + col("middle")) / col("quota"))
        .filter(col("position") < 1)
        .select("doc", "n_tokens", "epoch", "position", "weight")
    )


def _plan_block_epochs(blocks_df: DataFrame, target: MixTarget) -> DataFrame:
    """List each sampled block's epochs, with the source ``quota`` already ``spent`` before each."""
    # The collect is small: there are fewer than sqrt(2 * corpus tokens) distinct source sizes.
    sources_df = blocks_df.groupBy("source").agg(F.sum("size").alias("size"))
    sources_by_size = dict(sorted(sources_df.groupBy("size").count().collect()))
    total_tokens = sum(size * count for size, count in sources_by_size.items())
    budget = total_tokens if target.budget_tokens is None else target.budget_tokens
    exponent = choose_exponent(sources_by_size, budget, target) if total_tokens else 1.0
    normaliser = (
        sum(count * size**exponent for size, count in sources_by_size.items()) or 1.0
    )

    source_size = col("source_size")
    epoch = col("epoch")
    size = col("size")
    sort_key = xxhash64(lit(target.seed), "source", "epoch", "block")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    return (
        blocks_df.withColumn(
            "source_size", F.sum(size).over(Window.partitionBy("source"))
        )
        .withColumn("weight", F.pow(source_size, exponent) / normaliser)
        .withColumn("quota", F.round(col("weight") * budget).cast("long"))
        .withColumn("epoch", explode_range((col("quota") / source_size).cast("int")))
        .withColumn(
            "spent", epoch * source_size + F.sum(size).over(epoch_window) - size
        )
        .filter(col("spent") < col("quota"))
        .groupBy("source", "block", "weight", "quota")
        .agg(collect_list(struct("epoch", "spent")).alias("visits"))
    )


def _bisect(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    if predicate(low):
        return low
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high
