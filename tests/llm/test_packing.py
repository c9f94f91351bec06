"""Tests that packing emits each token once, fills windows and follows deficit round-robin."""

import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.normalizers import NFC

from billsentry.llm.packing import DeficitRoundRobin, assemble_sequences, pack_documents
from billsentry.llm.queries import packed_pieces
from billsentry.llm.subwords import (
    DEFAULT_TOKENIZER,
    Subwords,
    _get_encoder,
    _PlainWordEncoder,
)
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import sort_rows, collect_sorted_rows

_EDGE_CASE_STRINGS = st.sampled_from(
    [" ", "\n", "\x0b", "\x85", "́", "'s", "Σ", "İ", "<|endoftext|>", "a"]
)


def tokenizer_path(name=DEFAULT_TOKENIZER):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(_EDGE_CASE_STRINGS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_preserves_token_ids(subwords, ids_of, texts):
    encoded = subwords.encode(pa.array([text.encode() for text in texts])).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in encoded] == list(
        map(ids_of, texts)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("aetsZQJéÉßŸıİΣςЖ×\u030c.,;:!?'1 ", max_size=30))
def test_plain_word_fast_path_preserves_token_ids(subwords, ids_of, text):
    (ids,) = subwords.encode(pa.array([text.encode()])).to_pylist()
    assert np.frombuffer(ids, "<u2").tolist() == ids_of(text)


def test_default_tokenizer_uses_fast_path():
    tokenizer_json = Path(tokenizer_path()).read_text(encoding="utf-8")
    assert isinstance(_get_encoder(tokenizer_json, np.dtype("<u2")), _PlainWordEncoder)


def test_invalid_utf8_is_tokenized_as_replacement_characters(subwords, ids_of):
    # Deliberately corrupted for this test.
    text = b"Caf\xc3. \xff\xfe ok \xe2\x82"
    (ids,) = subwords.encode(pa.array([text])).to_pylist()
    assert np.frombuffer(ids, "<u2").tolist() == ids_of(text.decode(errors="replace"))


def test_cased_tokenizer_skips_fast_path(spark, tmp_path):
    cased_tokenizer = Tokenizer.from_file(tokenizer_path())
    path = str(tmp_path / "cased.json")
    text = "A b."
    cased_tokenizer.normalizer = NFC()
    cased_tokenizer.save(path)
    (ids,) = Subwords(spark, path).encode(pa.array([text.encode()])).to_pylist()
    expected = cased_tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(ids, "<u2").tolist() == [*expected, 2]


def test_whitespace_preserving_tokenizer_encodes_unsplit_text(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    text = "two  words\n"
    (ids,) = (
        Subwords(spark, path, end_id=50256)
        .encode(pa.array([text.encode()]))
        .to_pylist()
    )
    assert list(np.frombuffer(ids, "<u2")) == [
        *Tokenizer.from_file(path).encode(text).ids,
        50256,
    ]


def test_schedule_matches_iterative_deficit_round_robin():
    weights = [Fraction(11, 16), Fraction(9, 32), Fraction(1, 32)]
    window_size = 20
    deficits = [0, 0, 0]
    emitted = [0, 0, 0]
    expected = []
    for _ in range(200):
        for queue, weight in enumerate(weights):
            n_tokens, deficits[queue] = divmod(
                deficits[queue] + weight * window_size, 1
            )
            expected.append([emitted[queue], emitted[queue] + n_tokens, sum(emitted)])
            emitted[queue] += n_tokens
    schedule = DeficitRoundRobin([10**6] * 3, list(map(float, weights)), window_size)
    rounds, queues = np.divmod(np.arange(600), 3)
    assert schedule.turns(queues, rounds).T.tolist() == expected


def test_packs_each_token_once_and_fills_all_but_last_window(
    spark, corpus_dir, corpus_rows, ids_of
):
    pieces_by_doc = defaultdict(list)
    sequence_lengths = Counter()
    for piece in (
        packed_pieces(spark, corpus_dir).orderBy("sequence_id", "offset").collect()
    ):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
        pieces_by_doc[piece.doc_id, piece.doc_tokens, piece.copy].append(piece)
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert (
        set(list(sequence_lengths.values())[:-1]) == {4096}
        and max(sequence_lengths.values()) == 4096
    )

    encoded = [
        (doc_id, np.array(ids_of(text), "<u4")) for doc_id, text, _ in corpus_rows
    ]
    assert sort_rows(key[:2] for key in pieces_by_doc) == sort_rows(
        (i, len(ids)) for i, ids in encoded
    )
    expected_ids = {(doc_id, len(ids)): ids for doc_id, ids in encoded}
    for (doc_id, doc_tokens, _), pieces in pieces_by_doc.items():
        offsets = np.cumsum([0, *(piece.length for piece in pieces)])
        assert [*(piece.start for piece in pieces), doc_tokens] == offsets.tolist()
        expected_chunks = np.split(expected_ids[doc_id, doc_tokens], offsets[1:-1])
        assert [piece.ids_crc32 for piece in pieces] == list(
            map(zlib.crc32, expected_chunks)
        )


def test_windows_match_target_weights_until_source_is_exhausted(
    spark, subwords, as_on_a_cluster
):
    rows = [(n, generate_text(n, 40), "abbcc"[n % 5]) for n in range(60)]
    target_weights = {"a": 0.5, "b": 0.3, "c": 0.2, "absent": 0.1}
    pieces_df = pack_documents(
        create_documents_df(spark, [*rows, (60, "last", "d")]),
        subwords,
        target_weights,
        64,
    )
    token_counts = defaultdict(Counter)
    for piece in (pieces := pieces_df.collect()):
        token_counts[piece.sequence_id][piece.source] += piece.length
    last_sequence_ids = {
        source: max(n for n in token_counts if token_counts[n][source])
        for source in "abc"
    }
    assert 10 < last_sequence_ids["a"] < last_sequence_ids["b"] - 10
    for sequence_id in range(last_sequence_ids["a"] - 1):
        assert [token_counts[sequence_id][source] for source in "abc"] == pytest.approx(
            [32, 19.2, 12.8], abs=2
        )
    for sequence_id in range(last_sequence_ids["a"] + 2, last_sequence_ids["b"] - 1):
        assert [token_counts[sequence_id][source] for source in "bc"] == pytest.approx(
            [38.4, 25.6], abs=2
        )
    assert (
        min(n for n in token_counts if token_counts[n]["d"]) >= last_sequence_ids["c"]
    )

    reordered_df = create_documents_df(
        spark, [(60, "last", "d"), *reversed(rows)], partitions=1
    )
    assert collect_sorted_rows(
        pack_documents(reordered_df, subwords, target_weights, 64)
    ) == sort_rows(pieces)


def test_duplicate_and_null_doc_ids_get_distinct_copy_numbers(
    spark, subwords, as_on_a_cluster
):
    docs_df = create_documents_df(
        spark, [(doc_id, "a b c", "a") for doc_id in (None, 7)] * 200, partitions=6
    )
    expected = [(doc_id, copy) for doc_id in (None, 7) for copy in range(200)]
    assert (
        collect_sorted_rows(pack_documents(docs_df, subwords), "doc_id", "copy")
        == expected
    )


def test_many_small_sources_share_a_queue(spark, subwords):
    docs_df = create_documents_df(
        spark, [(n, "a b c", f"host{n}") for n in range(1000)]
    )
    sequences_df = assemble_sequences(
        pack_documents(docs_df, subwords, window=100), 100
    )
    assert collect_sorted_rows(sequences_df, "sequence_id", "n_tokens") == [
        (n, 100) for n in range(40)
    ]


@pytest.mark.parametrize("large_documents", [0, 200])
def test_small_sources_get_proportional_share_of_each_window(
    spark, subwords, ids_of, large_documents
):
    small_sources = [None, *(f"host{n}" for n in range(199))]
    sources = small_sources * 2 + small_sources[:50] + ["large"] * large_documents
    rows = [(n, generate_text(n, 300), source) for n, source in enumerate(sources)]
    pieces = pack_documents(create_documents_df(spark, rows), subwords).collect()
    token_counts = defaultdict(Counter)
    ids_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == token_counts[piece.sequence_id].total()
        assert piece.start == len(ids_by_doc[piece.doc_id])
        token_counts[piece.sequence_id][piece.source] += piece.length
        ids_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert ids_by_doc == {doc_id: ids_of(text) for doc_id, text, _ in rows}
    assert {
        token_counts[sequence_id].total()
        for sequence_id in range(len(token_counts) - 1)
    } == {4096}

    source_sizes = sum(token_counts.values(), Counter())
    quantum = 32
    counts = np.array(
        [
            [window[source] for source in source_sizes]
            for window in token_counts.values()
        ]
    )
    deviations = (
        counts - np.outer(counts.sum(axis=1), counts.sum(axis=0)) / counts.sum()
    )
    assert abs(deviations).max() <= 1.25 * quantum
    assert abs(deviations.cumsum(axis=0)).max() <= 1.25 * quantum

    reordered_df = create_documents_df(spark, rows[::-1], partitions=1)
    assert collect_sorted_rows(pack_documents(reordered_df, subwords)) == sort_rows(
        pieces
    )


@pytest.mark.parametrize(("words", "padding"), [(10, 5), (11, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, subwords, ids_of, words, padding
):
    pieces_df = pack_documents(
        create_documents_df(spark, [(1, "a " * words)]), subwords, window=8
    )
    sequences_df = assemble_sequences(pieces_df, window=8, pad_id=9)
    token_bytes = b"".join(
        ids for _, ids in collect_sorted_rows(sequences_df, "sequence_id", "ids")
    )
    assert (
        np.frombuffer(token_bytes, "<u4").tolist()
        == ids_of("a " * words) + [9] * padding
    )
