"""Exact deduplication of long substrings across the corpus, using a sparse suffix array.

The array holds only suffixes that start at an anchor (see ``suffix_anchors``) occurring more than
once. Each entry includes the bytes of its run of windows. The array is range-partitioned on sampled
leading bytes, and partitions stay balanced even under heavy skew, such as an anchor shared by a
third of the corpus. Each partition is sorted bucket by bucket with multikey quicksort, and a second
pass finds duplicates across boundaries (see ``suffix_buckets``).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_set, substring, xxhash64

from billsentry.llm.corpus import DOC_KEY_COLUMNS, doc_key_columns, text_bytes
from billsentry.llm.suffix_anchors import anchor_length, find_runs
from billsentry.llm.suffix_buckets import (
    FINDING_SCHEMA,
    SPAN_SCHEMA,
    compare_witnesses,
    merge_spans,
    search_range,
)
from billsentry.llm.workers import Batches, Columns, map_batches, map_groups, run_starts
from billsentry.operators.skew import salted_join_summary
from billsentry.session import shuffle_partitions
from billsentry.storage.scratch import materialize

_LEADING_BYTES = 16
_RUN_COLUMNS = ("id_rank", "text_key", "anchor_hash", "before", "suffix", "anchors")
_RUN_SCHEMA = """id_rank long, text_key long, anchor_hash long, before binary, suffix binary,
    anchors array<long>"""


@dataclass(frozen=True)
class SuffixSettings:
    """Minimum duplicate length in bytes, plus partition and bucket sizes.

    The partition and bucket sizes do not affect the result.
    """

    min_length: int = 400
    range_runs: int = 200_000
    bucket_runs: int = 1500


def remove_repeats(
    docs: DataFrame, settings: SuffixSettings = SuffixSettings()
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once.

    All occurrences are removed, including the first, within and across documents. Returns one row
    per document: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans, and the ``kept`` bytes.
    A span may split a multibyte character, so ``kept`` is not guaranteed to be valid UTF-8.

    Null text is treated as empty, and text shorter than ``min_length`` bytes is unchanged. Duplicate
    rows count as separate occurrences, and null ids are preserved. Empty input returns no rows.
    """
    if settings.min_length < 2:
        raise ValueError("a repeat must be at least two bytes long")
    texts_df = docs.select("doc_id", *doc_key_columns(), text_bytes())
    spans = collect_set(array("start", "end")).alias("spans")
    doc_spans_df = (
        find_repeated_spans(texts_df.drop("doc_id"), settings)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(spans)
    )
    return map_batches(
        texts_df.join(doc_spans_df, DOC_KEY_COLUMNS, "left").drop(*DOC_KEY_COLUMNS),
        _remove_spans_from_batches,
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def find_repeated_spans(texts_df: DataFrame, settings: SuffixSettings) -> DataFrame:
    """Return spans covering exactly the duplicated bytes of binary texts, by document key.

    Spans may overlap.
    """
    window = settings.min_length
    runs_df = materialize(_find_candidate_runs(texts_df, window), compression="zstd")
    n_partitions = max(
        shuffle_partitions(texts_df.sparkSession),
        runs_df.count() // settings.range_runs,
    )
    leading_bytes = substring("suffix", 1, min(_LEADING_BYTES, anchor_length(window)))
    sort_keys = [leading_bytes, "anchor_hash", xxhash64("before", "suffix"), "text_key"]
    findings_df = materialize(
        map_batches(
            runs_df.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
                *sort_keys
            ),
            partial(search_range, window, settings.bucket_runs, n_partitions),
            FINDING_SCHEMA,
        )
    )
    is_boundary = col("shard").isNotNull()
    witnesses_df = findings_df.filter(is_boundary).select("shard", "witnesses")
    cross_bucket_df = map_groups(
        witnesses_df, "shard", partial(compare_witnesses, window), SPAN_SCHEMA
    )
    return (
        findings_df.filter(~is_boundary)
        .select(cross_bucket_df.columns)
        .union(cross_bucket_df)
    )


def _find_candidate_runs(texts_df: DataFrame, window: int) -> DataFrame:
    """Return runs whose anchor hash occurs more than once; only these can hold duplicate windows."""
    schema = "text_key long, anchor_hash long, times long"
    anchors_df = materialize(
        map_batches(texts_df, partial(_list_anchors, window), schema)
    )
    duplicate_anchors_df = (
        anchors_df.groupBy("anchor_hash")
        .agg(F.sum("times").alias("row_count"))
        .filter(col("row_count") > 1)
    )
    candidate_hashes_df = (
        salted_join_summary(
            anchors_df.drop("times"), duplicate_anchors_df, ["anchor_hash"], "left_semi"
        )
        .groupBy("text_key")
        .agg(collect_set("anchor_hash").alias("wanted"))
    )
    candidates_df = texts_df.join(materialize(candidate_hashes_df), "text_key")
    return map_batches(candidates_df, partial(_extract_runs, window), _RUN_SCHEMA)


def _list_anchors(window: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        keyed_hashes = [
            (key, runs.anchor_hash)
            for key, text in zip(
                batch["text_key"].to_pylist(), batch["text"].to_pylist()
            )
            for runs in find_runs(text, window)
        ]
        if keyed_hashes:
            keys, hashes = zip(*keyed_hashes)
            keys = np.repeat(keys, list(map(len, hashes)))
            hashes = np.concatenate(hashes)
            # Run-length encode, since a short repeating pattern yields the same anchor many times.
            starts = run_starts(keys, hashes)
            counts = np.diff(starts, append=len(keys))
            yield {
                "text_key": keys[starts],
                "anchor_hash": hashes[starts],
                "times": counts,
            }


def _extract_runs(window: int, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        rows = [
            (doc["id_rank"], doc["text_key"], *run)
            for doc in batch.to_pylist()
            for run in _iter_matching_runs(doc["text"], set(doc["wanted"]), window)
        ]
        if rows:
            yield dict(zip(_RUN_COLUMNS, zip(*rows)))


def _iter_matching_runs(
    text: bytes, candidate_hashes: set[int], window: int
) -> Iterator[tuple]:
    """Yield (anchor hash, prefix, suffix, anchor positions) for each distinct matching run."""
    for runs in find_runs(text, window):
        positions_by_run = defaultdict(list)
        for start, end, anchor, anchor_hash in zip(
            *(values.tolist() for values in runs)
        ):
            if anchor_hash in candidate_hashes:
                positions_by_run[
                    anchor_hash, text[start:anchor], text[anchor:end]
                ].append(anchor)
        yield from ((*run, positions) for run, positions in positions_by_run.items())


def _remove_spans_from_batches(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        removed_spans = [
            list(map(tuple, merge_spans(spans or ())))
            for spans in batch["spans"].to_pylist()
        ]
        yield {
            "doc_id": batch["doc_id"],
            "n_bytes": list(map(len, texts)),
            "removed": removed_spans,
            "kept": list(map(_remove_spans, texts, removed_spans)),
        }


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))
