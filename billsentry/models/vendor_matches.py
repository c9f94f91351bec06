"""Vendor entity resolution: suggest duplicate vendor ids using a model trained on manual merges.

Each id gets its best match among all ids that share a word of its name, with or without invoices.
Most of those share only a common word such as "Inc", and the pair count is quadratic in the
directory size. The model weights are therefore used for blocking: they give the minimum name
overlap a pair needs to exceed the score threshold with best-case billing features. Every pair with
that overlap is scored in a tiled self-join; no pruned pair could have been suggested.

Larger directories have more unrelated vendors with the same name. When such name collisions are
common, a second model without name features weighs a pair's billing against the collision rate.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    avg,
    bool_or,
    ceil,
    col,
    concat_ws,
    count,
    datediff,
    dayofmonth,
    dense_rank,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from billsentry.functions.columns import alias_columns, explode_variants
from billsentry.functions.periods import start_of_day
from billsentry.models.fitting import (
    LogOddsModel,
    as_features,
    fit_log_odds,
    estimate_prior_odds,
    log_magnitude,
    probability,
)
from billsentry.operators.skew import salted_join_summary, pairs_within
from billsentry.operators.vendor_merges import resolve_surviving_ids
from billsentry.sources.schemas import VENDOR
from billsentry.storage.scratch import materialize

_PENALTY = 1e-3
_NAME_FEATURES = ("same_first_word", "shared_words")

# Approximate number of other vendors' ids that an id is paired with in training, per name word.
_TRAINING_GROUP = 128

# Maximum ratio of negative to positive weight; beyond it, regularization would swamp the positives.
_MAX_IMBALANCE = 20

# Prior match odds for similarly named ids at or above which the name model is used on its own.
_TRUSTED_ODDS = 9


def suggest_matches(
    directory: DataFrame,
    invoices: DataFrame,
    merges: DataFrame,
    cutoff: date,
    min_score: float = 0.5,
) -> DataFrame:
    """Return the best match, if any, for each directory id not in a merge before the cutoff.

    ``match_score`` is the probability that both ids are the same vendor; below ``min_score`` it and
    ``match_vendor_id`` are null. Merges on or after the cutoff are ignored.
    """
    known_merges = merges.filter(col("merged_at") < start_of_day(cutoff))
    vendors = materialize(_build_vendor_profiles(directory, invoices, known_merges))
    examples = materialize(_build_training_pairs(vendors))
    label_counts = dict(examples.groupBy("label").count().collect())
    training_odds = label_counts.get(1, 1) / label_counts.get(0, 1)
    weighted = _weight_negatives(examples, min(1.0, _MAX_IMBALANCE * training_odds))
    model = fit_log_odds(
        weighted, list(_pair_features(col("one"), col("other"))), _PENALTY
    )
    pairs = _find_candidate_pairs(vendors, model, min_score)
    log_odds = model.of()
    if len(label_counts) == 2:
        log_odds = least(
            log_odds, _log_odds_without_names(pairs, examples, training_odds)
        )
    both_directions = explode_variants(
        {VENDOR: col("one"), "match_vendor_id": col("other")},
        {VENDOR: col("other"), "match_vendor_id": col("one")},
    )
    best_matches = (
        pairs.withColumn("match_score", probability(log_odds))
        .select(both_directions, "match_score")
        .groupBy(VENDOR)
        .agg(F.max(struct("match_score", "match_vendor_id")).alias("best"))
        .filter(col("best.match_score") > min_score)
    )
    unmerged = vendors.filter(col("is_merged").isNull()).join(
        best_matches, VENDOR, "left"
    )
    return unmerged.select(VENDOR, "best.match_vendor_id", "best.match_score")


def _build_vendor_profiles(
    directory: DataFrame, invoices: DataFrame, merges: DataFrame
) -> DataFrame:
    """Return each directory id with its tokenized name, billing statistics and merge status."""
    words = regexp_extract_all(lower("vendor_name"), lit(r"[\p{L}\p{N}]+"), 0)
    first_date = F.min("invoice_date")
    last_date = F.max("invoice_date")
    billing_stats = alias_columns(
        first_date=first_date,
        last_date=last_date,
        size=log_magnitude(avg(F.abs("total_amount"))),
        interval=log_magnitude(
            try_divide(datediff(last_date, first_date), count("*") - 1)
        ),
        day=avg(dayofmonth("invoice_date")),
        terms=avg(datediff("due_date", "invoice_date")),
        period=avg(log_magnitude(datediff("period_end_date", "period_start_date"))),
        in_advance=avg((col("period_end_date") > col("invoice_date")).cast("int")),
    )
    merged_ids = merges.select(
        explode(array("old_vendor_id", "new_vendor_id")).alias(VENDOR)
    )
    return (
        directory.select(VENDOR, "category", array_distinct(words).alias("words"))
        .join(invoices.groupBy(VENDOR).agg(*billing_stats), VENDOR, "left")
        .join(merged_ids.distinct().withColumn("is_merged", lit(True)), VENDOR, "left")
        .join(resolve_surviving_ids(merges).drop("hops"), VENDOR, "left")
    )


def _explode_name_words(vendors: DataFrame) -> DataFrame:
    """Return one row per id and name ``word``; ``holders`` counts the ids with that word."""
    exploded = vendors.withColumn("word", explode("words"))
    counts = exploded.groupBy("word").agg(
        *alias_columns(row_count=count("*"), holders=count("*"))
    )
    return salted_join_summary(exploded, counts, ["word"])


def _build_training_pairs(vendors: DataFrame) -> DataFrame:
    """Build labeled training pairs from merged ids.

    Ids that share a frequent word are hash-bucketed by surviving vendor. This keeps every positive
    pair, while the number of negatives grows only linearly with the number of ids.
    """
    # An unmerged id could still match any similarly named id, so it cannot serve as a negative.
    resolved = vendors.filter(col("surviving_vendor_id").isNotNull())
    bucket = pmod(
        xxhash64("surviving_vendor_id"), ceil(col("holders") / _TRAINING_GROUP)
    )
    keyed = _explode_name_words(resolved).withColumn(
        "key", concat_ws(" ", "word", bucket)
    )
    return _pair_by_key(keyed).distinct()


def _weight_negatives(examples: DataFrame, weight: float) -> DataFrame:
    return examples.withColumn("weight", when(col("label") == 0, weight).otherwise(1.0))


def _find_candidate_pairs(
    vendors: DataFrame, model: LogOddsModel, min_score: float
) -> DataFrame:
    """Return candidate pairs that share a word, including all that score above ``min_score``.

    Uses prefix filtering: two ids are paired on their rarest shared word. Any rarer words are not
    shared, which bounds ``shared_words``. A word is a blocking key for an id unless even the
    best-case score is too low. Ids with the same first word use a separate bound and separate keys.
    """
    max_pause = log_magnitude(datediff(F.max("last_date"), F.min("first_date")))
    maxima = vendors.agg(
        *as_features({"size_difference": F.max("size"), "pause": max_pause})
    )
    upper_bounds = dict.fromkeys(model.weights, 1.0) | maxima.first().asDict()
    best_case = model.best_case(**upper_bounds | {"shared_words": col("most_shared")})

    def may_match(same_first_word: float) -> Column:
        return (
            probability(model.of(**best_case | {"same_first_word": same_first_word}))
            > min_score
        )

    word = col("word")
    first_word = col("words")[0]
    word_count = size("words")
    frequency_window = Window.partitionBy(VENDOR, "words").orderBy("holders", "word")
    suffix_window = frequency_window.rangeBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    bounds = {
        "most_shared": (word_count - dense_rank().over(frequency_window) + 1)
        / word_count,
        "may_share_first": bool_or(word == first_word).over(suffix_window),
    }
    blocking_keys = array(
        when(may_match(0.0), word),
        when(may_match(1.0) & col("may_share_first"), concat_ws(" ", first_word, word)),
    )
    keyed = (
        _explode_name_words(vendors)
        .withColumns(bounds)
        .withColumn("key", explode(blocking_keys))
    )
    return _pair_by_key(keyed.filter(col("key").isNotNull()).drop(*bounds))


def _pair_by_key(keyed: DataFrame) -> DataFrame:
    """Return each id pair once per shared ``key``; ``label`` marks ids merged into one vendor."""
    one, other = col("one"), col("other")
    label = one.surviving_vendor_id == other.surviving_vendor_id
    both_unmerged = one.is_merged.isNull() & other.is_merged.isNull()
    return pairs_within(
        materialize(keyed.filter(col("holders") > 1)), "key", VENDOR
    ).select(
        *alias_columns(
            one=one[VENDOR], other=other[VENDOR], both_unmerged=both_unmerged
        ),
        *as_features(
            {
                "label": label,
                **_pair_features(one, other),
                **_billing_features(one, other),
            }
        ),
    )


def _log_odds_without_names(
    pairs: DataFrame, examples: DataFrame, training_odds: float
) -> Column:
    """Return a cap on a pair's log odds, based on its billing and the name collision rate."""
    one, other = col("one"), col("other")
    all_features = [*_pair_features(one, other), *_billing_features(one, other)]
    features = [name for name in all_features if name not in _NAME_FEATURES]
    log_likelihood_ratio = fit_log_odds(
        _weight_negatives(examples, training_odds), features, _PENALTY
    ).of()
    # Merged ids are known to have a match and would inflate the prior for unmerged ids.
    prior_odds = estimate_prior_odds(
        pairs.filter("both_unmerged"), log_likelihood_ratio
    )
    if prior_odds >= _TRUSTED_ODDS:
        return lit(math.inf)
    # The ratio is only as strong as the training data required, so it cannot offset a lower prior.
    return log_likelihood_ratio + math.log(max(prior_odds, training_odds))


def _pair_features(one: Column, other: Column) -> dict[str, Column]:
    """Return symmetric comparison features for two vendor ids."""
    overlap = size(array_intersect(one.words, other.words))
    later_start = greatest(one.first_date, other.first_date)
    earlier_end = least(one.last_date, other.last_date)
    unbilled = one.first_date.isNull() | other.first_date.isNull()
    return {
        "same_first_word": one.words[0] == other.words[0],
        "shared_words": overlap / (size(one.words) + size(other.words) - overlap),
        "other_category": one.category != other.category,
        "billed_at_once": (one.first_date < other.last_date)
        & (other.first_date < one.last_date),
        "size_difference": F.abs(one["size"] - other["size"]),
        # When a vendor changes its id, the new id starts billing around the time the old one stops.
        "pause": when(~unbilled, log_magnitude(datediff(later_start, earlier_end))),
        # Without this indicator, an id with no invoices would appear to match any id's billing.
        "unbilled": unbilled,
    }


def _billing_features(one: Column, other: Column) -> dict[str, Column]:
    """Return billing features that distinguish vendors with the same name and category."""
    return {
        "unknown_category": one.category.isNull() | other.category.isNull(),
        "both_unbilled": one.first_date.isNull() & other.first_date.isNull(),
        "long_pause": F.pow(_pair_features(one, other)["pause"] / 2, 2),
        "other_terms": one.terms != other.terms,
        "terms_difference": log_magnitude(one.terms - other.terms),
        "day_difference": log_magnitude(one.day - other.day),
        "interval_difference": F.abs(one.interval - other.interval),
        "period_difference": F.abs(one.period - other.period),
        "advance_difference": F.abs(one.in_advance - other.in_advance),
    }
