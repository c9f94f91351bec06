"""Tests for substring deduplication against a brute-force sliding-window count."""

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billsentry.llm.multikey import rank_substrings
from billsentry.llm.queries import removed_repeats
from billsentry.llm.suffix_dedup import SuffixSettings, remove_repeats
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import sort_rows, collect_sorted_rows


def reference_suffix_dedup(rows, min_length):
    """Yield each row's ID, size in bytes, removed spans and retained bytes."""
    texts = [(row[1] or "").encode() for row in rows]
    windows_by_doc = [
        [text[i : i + min_length] for i in range(len(text) - min_length + 1)]
        for text in texts
    ]
    window_counts = Counter(window for windows in windows_by_doc for window in windows)
    for row, text, windows in zip(rows, texts, windows_by_doc):
        duplicate_mask = bytearray(len(text))
        for start, window in enumerate(windows):
            if window_counts[window] > 1:
                duplicate_mask[start : start + min_length] = b"\x01" * min_length
        spans = [match.span() for match in re.finditer(b"\x01+", duplicate_mask)]
        yield row[0], len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([b"\x00", b"\xff", b" ", b"ab" * 30]), min_size=1),
    st.integers(1, 130),
)
def test_multikey_quicksort_ranks_match_builtin_sort(parts, length):
    content = b"".join(parts).ljust(length)
    substrings = [content[i : i + length] for i in range(len(content) - length + 1)]
    starts = np.arange(len(substrings))
    ranks = rank_substrings(content, starts, length, np.array([len(starts)]))
    sorted_substrings = sorted(substrings)
    assert ranks.tolist() == [
        bisect_left(sorted_substrings, substring) for substring in substrings
    ]


def test_suffix_dedup_matches_reference(spark, corpus_dir, corpus_rows):
    expected = [
        (
            doc_id,
            size,
            size - len(retained_bytes),
            len(spans),
            hashlib.sha256(retained_bytes).hexdigest(),
        )
        for doc_id, size, spans, retained_bytes in reference_suffix_dedup(
            corpus_rows, 400
        )
    ]
    assert collect_sorted_rows(removed_repeats(spark, corpus_dir)) == sort_rows(
        expected
    )


def test_removes_min_length_intra_document_and_single_byte_repeats(spark):
    passage, other_passage = (
        hashlib.shake_128(seed).hexdigest(200) for seed in (b"one", b"other")
    )
    texts = [
        f"<{passage}>",
        f"({passage})",
        f"<{other_passage[1:]}>",
        f"({other_passage[1:]})",
    ]
    texts += [other_passage[:200], other_passage[200:]]
    texts += [
        "y" * 400,
        "z" * 401,
        "ab" * 40_000,
        f"{generate_text(1, 80)} | {generate_text(1, 80)}",
    ]
    rows = list(enumerate(texts))
    actual = collect_sorted_rows(remove_repeats(create_documents_df(spark, rows)))
    assert actual == list(reference_suffix_dedup(rows, 400))
    assert [len(retained_bytes) for *_, retained_bytes in actual] == [
        2,
        2,
        401,
        401,
        200,
        200,
        400,
        0,
        0,
        3,
    ]


@pytest.mark.parametrize("length", [2, 9, 24])
def test_finds_all_repeats_when_anchor_spans_partitions(spark, as_on_a_cluster, length):
    rng = Random(length)

    def generate_noise():
        return "".join(rng.choices("ab\x00é", k=rng.randrange(25)))

    shared_text = "a passage everywhere"[: length - 3]
    rows = [
        (doc_id, generate_noise() + shared_text * (doc_id % 3 == 0) + generate_noise())
        for doc_id in range(400)
    ]
    result_df = remove_repeats(
        create_documents_df(spark, rows), SuffixSettings(length, 400, bucket_runs=8)
    )
    assert collect_sorted_rows(result_df) == list(reference_suffix_dedup(rows, length))
