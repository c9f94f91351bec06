"""Document-level quality rules and host-level quality filtering.

If most of a host's documents fail the rules, all of its documents are rejected. Each host's failure
rate is first shrunk towards the mean using a beta prior fitted to all hosts, so that a small host
is not rejected over a few bad documents. Only Spark's built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    avg,
    btrim,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    least,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_parse_url,
    var_samp,
    when,
    xxhash64,
)

from billsentry.functions.columns import ColumnOrName, as_column, alias_columns
from billsentry.llm.corpus import WHITESPACE, let, text_or_empty, row_as_struct, words
from billsentry.operators.skew import salted_join_summary
from billsentry.storage.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}{2,}"
PHRASE_WORDS = 3

# Lower and upper bounds on the prior's effective sample size, in documents.
_PRIOR_STRENGTH = (2.0, 1000.0)


@dataclass(frozen=True)
class QualityRules:
    """Document and host quality thresholds. Percentages are relative to the word or line count."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbol_percent: int = 25
    max_capitals_percent: int = 50
    max_dup_line_percent: int = 50
    # Reject a host if its failure rate exceeds this threshold by host_margin standard deviations.
    max_host_failure_rate: float = 0.5
    host_margin: float = 2.0


def extract_domain(url: Column) -> Column:
    """Return the lowercase host without a ``www.`` or ``m.`` prefix; null for a malformed URL."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^(www|m)\.", "")


def assess_documents(
    docs: DataFrame, host: ColumnOrName = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its quality metrics, ``broken_rules`` and ``kept`` flag.

    ``base_failed`` marks documents that are too short or too repetitive. A document is kept if it
    passes every rule and its host is not rejected. ``host_failure_rate`` is the posterior mean.

    Null or empty text has no words and fails. Documents with a null host skip the host check.
    Duplicate rows are counted and returned separately, and null ids are preserved. Empty input
    returns no rows.
    """
    return _with_host_verdicts(
        _measure_documents(docs, col("doc_id"), host, rules), rules
    )


def filter_by_quality(
    docs: DataFrame, host: ColumnOrName = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the documents that ``assess_documents`` keeps, with all their columns."""
    metrics_df = _measure_documents(docs, row_as_struct(docs), host, rules)
    # Failed documents only contribute to host counts, so avoid materializing their content.
    passing_doc = when(size("broken_rules") == 0, col("doc")).alias("doc")
    assessed_df = _with_host_verdicts(
        metrics_df.select("host", "broken_rules", passing_doc), rules
    )
    return assessed_df.filter("kept").select("doc.*")


def assess_hosts(
    metrics_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Aggregate ``broken_rules`` by ``host`` into a posterior failure rate and a rejection flag."""
    counts = alias_columns(
        row_count=count("*"), failures=count_if(size("broken_rules") > 0)
    )
    hosts_df = materialize(metrics_df.groupBy("host").agg(*counts))
    has_host = col("host").isNotNull()
    prior_mean, prior_strength = _fit_beta_prior(hosts_df.filter(has_host))
    posterior_strength = col("row_count") + prior_strength
    rate = (col("failures") + prior_mean * prior_strength) / posterior_strength
    lower_bound = rate - rules.host_margin * sqrt(
        rate * (1 - rate) / (posterior_strength + 1)
    )
    verdict_cols = alias_columns(
        host_failure_rate=when(has_host, rate),
        host_rejected=has_host & (lower_bound > rules.max_host_failure_rate),
    )
    return hosts_df.select("host", "row_count", *verdict_cols)


def _fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments.

    Corrects for sampling variance in the observed failure rates, which is larger for small hosts.
    """
    rate = col("failures") / col("row_count")
    moments_df = hosts_df.agg(avg(rate), var_samp(rate), avg(1 / col("row_count")))
    mean, variance, mean_inverse_count = moments_df.first()
    min_strength, max_strength = _PRIOR_STRENGTH
    if variance is None or mean_inverse_count == 1 or mean in (0, 1):
        return mean or 0.0, min_strength
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_count) / (
        1 - mean_inverse_count
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return mean, min(max(strength, min_strength), max_strength)


def _with_host_verdicts(metrics_df: DataFrame, rules: QualityRules) -> DataFrame:
    metrics_df = materialize(metrics_df)
    is_kept = (size("broken_rules") == 0) & ~col("host_rejected")
    return (
        salted_join_summary(
            metrics_df, assess_hosts(metrics_df, rules), ["host"], "left"
        )
        .fillna({"host_rejected": False})
        .select(
            *metrics_df.columns,
            "host_failure_rate",
            "host_rejected",
            is_kept.alias("kept"),
        )
    )


def _measure_documents(
    docs: DataFrame, passthrough_col: Column, host: ColumnOrName, rules: QualityRules
) -> DataFrame:
    def exceeds_percent(
        count_col: str, percent: int, total_col: str = "n_words"
    ) -> Column:
        return 100 * col(count_col) > percent * col(total_col)

    violations = {
        "too_short": col("n_words") < rules.min_words,
        "repetitive": exceeds_percent("n_repeat_words", rules.max_repeat_percent),
        "symbols": exceeds_percent("n_symbols", rules.max_symbol_percent),
        "capitals": exceeds_percent("n_capital_runs", rules.max_capitals_percent),
        "repeated_lines": exceeds_percent(
            "n_dup_lines", rules.max_dup_line_percent, "n_lines"
        ),
    }
    broken_rules = array_compact(
        array(*(when(cond, name) for name, cond in violations.items()))
    )
    # Use a generator so the metrics are computed once, however often they are referenced.
    metrics = inline(array(_text_metrics(text_or_empty())))
    return docs.select(
        passthrough_col, as_column(host).alias("host"), metrics
    ).withColumns(
        {
            "base_failed": violations["too_short"] | violations["repetitive"],
            "broken_rules": broken_rules,
        }
    )


def _text_metrics(text: Column) -> Column:
    def build_metrics(parts: Column) -> Column:
        metrics = {
            "n_words": size(parts.words),
            "word_chars": length(array_join(parts.words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
            "n_repeat_words": _count_repeated_phrase_words(parts.words),
            "n_lines": size(parts.lines),
            "n_capital_runs": regexp_count(text, lit(UPPERCASE_PATTERN)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: btrim(line, lit(WHITESPACE)) != "")
    return let(struct(*alias_columns(words=words(text), lines=lines)), build_metrics)


def _count_repeated_phrase_words(all_words: Column) -> Column:
    """Count the words covered by n-grams of length ``PHRASE_WORDS`` that repeat within the text.

    Sorting integers is much cheaper than sorting strings, so each n-gram is packed into a long with
    its hash in the upper 32 bits and its start index in the lower. Only n-grams with matching
    hashes are compared as strings.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(PHRASE_WORDS)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            *alias_columns(phrase=concat_ws(" ", *ngram_at(start)), start=start)
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, i: start - get(starts, i - 1))
        new_word_counts = transform(gaps, lambda gap: least(gap, lit(PHRASE_WORDS)))
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    start_indices = sequence(lit(0), size(all_words) - PHRASE_WORDS)
    packed_ngrams = transform(
        start_indices, lambda i: shiftleft(xxhash64(*ngram_at(i)), 32) + i
    )
    candidates = transform(
        _items_with_duplicate_keys(
            packed_ngrams, lambda packed: shiftright(packed, 32)
        ),
        unpack_ngram,
    )
    repeated_starts = sort_array(
        _items_with_duplicate_keys(candidates, lambda ngram: ngram.phrase).start
    )
    return when(
        size(all_words) > PHRASE_WORDS, let(repeated_starts, count_covered_words)
    ).otherwise(0)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by that key."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
