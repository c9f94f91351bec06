"""Duplicate window detection within a range partition of the suffix array.

Only windows with the same anchor are compared, and they normally fall in one bucket. When a
partition boundary or the bucket size limit splits an anchor's runs, each side also emits a
*witness* with a 128-bit digest for each distinct window. Digests are then compared across buckets.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from billsentry.llm.multikey import rank_substrings
from billsentry.llm.suffix_anchors import anchor_length
from billsentry.llm.workers import (
    Batches,
    Columns,
    expand_counts,
    pack_binary,
    run_starts,
    unpack_binary,
)

SPAN_SCHEMA = "id_rank long, text_key long, start long, end long"
FINDING_SCHEMA = f"{SPAN_SCHEMA}, shard int, witnesses binary"

_SPAN_COLUMNS = ("id_rank", "text_key", "start", "end")
_WITNESS_DTYPE = np.dtype(
    [
        ("digest", "u8", 2),
        ("id_rank", "i8"),
        ("text_key", "i8"),
        ("start", "i8"),
        ("removed", "?"),
    ]
)

# Number of occurrences that use about as much memory as sorting the windows of one run.
_RUN_COST_IN_OCCURRENCES = 50

# A run's location: its document's id_rank and text_key, and its anchor position.
_Occurrence = tuple[int, int, int]


def search_range(
    window: int, bucket_runs: int, shards: int, batches: Batches
) -> Iterator[Columns]:
    """Yield duplicate spans and witnesses for boundary anchors. Runs must be sorted by anchor."""
    for bucket in _buckets(window, bucket_runs, batches):
        spans, witnesses = bucket.search()
        yield _span_columns(spans) | dict.fromkeys(
            ("shard", "witnesses"), [None] * len(spans)
        )
        shard_ids = (witnesses["digest"][:, 0] % np.uint64(shards)).astype(np.int32)
        order = np.argsort(shard_ids)
        shard_starts = run_starts(shard_ids[order])
        yield dict.fromkeys(_SPAN_COLUMNS, [None] * len(shard_starts)) | {
            "shard": shard_ids[order[shard_starts]],
            "witnesses": pack_binary(
                witnesses[order], np.append(shard_starts, len(order))
            ),
        }


def compare_witnesses(
    window: int, batch: pa.RecordBatch, shards: list[slice]
) -> Iterator[Columns]:
    """Yield the spans of windows that are unique within their bucket but also occur in another."""
    witnesses, offsets = unpack_binary(batch["witnesses"], _WITNESS_DTYPE)
    for shard in shards:
        records = witnesses[offsets[shard.start] : offsets[shard.stop]]
        records = records[np.lexsort(records["digest"].T)]
        digest_counts = np.diff(run_starts(*records["digest"].T), append=len(records))
        duplicates = records[
            np.repeat(digest_counts > 1, digest_counts) & ~records["removed"]
        ]
        ends = duplicates["start"] + window
        yield {
            name: ends if name == "end" else duplicates[name].copy()
            for name in _SPAN_COLUMNS
        }


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Sort spans and merge those that are adjacent or overlapping."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


class _Bucket:
    """Run occurrences keyed by (anchor hash, prefix, suffix), so identical runs are sorted once.

    The prefix holds the bytes before the anchor, and the suffix starts at the anchor.
    """

    def __init__(self, window: int, parted_anchors: set[int]) -> None:
        self.window = window
        self.parted_anchors = parted_anchors
        self._place_count = 0
        self.places: dict[tuple[int, bytes, bytes], list[_Occurrence]] = defaultdict(
            list
        )

    def add(
        self, run: tuple[int, bytes, bytes], occurrences: list[_Occurrence]
    ) -> None:
        self.places[run] += occurrences
        self._place_count += len(occurrences)

    def is_full(self, max_runs: int) -> bool:
        return (
            len(self.places) + self._place_count // _RUN_COST_IN_OCCURRENCES >= max_runs
        )

    def search(self) -> tuple[list[tuple], np.ndarray]:
        run_ids, offsets, ranks = self._sorted_windows()
        occurrence_counts = np.array(
            [len(occurrences) for occurrences in self.places.values()]
        )
        is_duplicate = np.bincount(ranks, occurrence_counts[run_ids])[ranks] > 1
        is_boundary = np.array(
            [anchor_hash in self.parted_anchors for anchor_hash, _, _ in self.places]
        )
        boundary_indices = np.flatnonzero(is_boundary[run_ids])
        distinct_indices = boundary_indices[
            np.unique(ranks[boundary_indices], return_index=True)[1]
        ]
        witnesses = self._witnesses(
            run_ids[distinct_indices],
            offsets[distinct_indices],
            is_duplicate[distinct_indices],
        )
        return self._spans(run_ids[is_duplicate], offsets[is_duplicate]), witnesses

    def _sorted_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the run index, anchor offset and sort rank of every window.

        Windows are sorted by anchor, offset and then their remaining bytes. Removing the anchor from
        a run and concatenating its flanks makes each window's remaining bytes contiguous.
        """
        anchor_len = anchor_length(self.window)
        flank_len = self.window - anchor_len
        anchor_to_id: dict[bytes, int] = {}
        flanks, run_metadata = [], []
        for _, prefix, suffix in self.places:
            flanks += prefix.rjust(flank_len), suffix[anchor_len:].ljust(flank_len)
            anchor_id = anchor_to_id.setdefault(suffix[:anchor_len], len(anchor_to_id))
            run_metadata.append((anchor_id, self.window - len(suffix), len(prefix)))
        anchor_ids, min_offsets, max_offsets = np.array(run_metadata).T
        run_ids, steps = expand_counts(max_offsets - min_offsets + 1)
        offsets = min_offsets[run_ids] + steps
        group_keys = anchor_ids[run_ids] * (flank_len + 1) + offsets
        order = np.argsort(group_keys, kind="stable")
        run_ids, offsets = run_ids[order], offsets[order]
        starts = (2 * run_ids + 1) * flank_len - offsets
        return (
            run_ids,
            offsets,
            rank_substrings(
                b"".join(flanks), starts, flank_len, np.bincount(group_keys)
            ),
        )

    def _spans(self, run_ids: np.ndarray, offsets: np.ndarray) -> list[tuple]:
        """Return the merged duplicate spans of each document.

        All windows of a run overlap at its anchor, so its duplicate windows form a single span.
        """
        left_extents, right_extents = np.zeros((2, len(self.places)), np.int64)
        np.maximum.at(left_extents, run_ids, offsets)
        np.maximum.at(right_extents, run_ids, self.window - offsets)
        spans_by_doc = defaultdict(list)
        for occurrences, left, right in zip(
            self.places.values(), left_extents.tolist(), right_extents.tolist()
        ):
            for id_rank, text_key, position in occurrences if right else ():
                spans_by_doc[id_rank, text_key].append(
                    (position - left, position + right)
                )
        return [
            (*key, *span)
            for key, spans in spans_by_doc.items()
            for span in merge_spans(spans)
        ]

    def _witnesses(
        self, run_ids: np.ndarray, offsets: np.ndarray, is_removed: np.ndarray
    ) -> np.ndarray:
        texts = [prefix + suffix for _, prefix, suffix in self.places]
        starts = (
            np.array([len(prefix) for _, prefix, _ in self.places])[run_ids] - offsets
        )
        digest_bytes = b"".join(
            xxh3_128_digest(texts[run_id][start : start + self.window])
            for run_id, start in zip(run_ids.tolist(), starts.tolist())
        )
        id_ranks, text_keys, positions = np.array(
            [occurrences[0] for occurrences in self.places.values()]
        )[run_ids].T
        digests = np.frombuffer(digest_bytes, np.uint64).reshape(-1, 2)
        fields = [digests, id_ranks, text_keys, positions - offsets, is_removed]
        return np.asarray(np.rec.fromarrays(fields, dtype=_WITNESS_DTYPE))


def _buckets(window: int, bucket_runs: int, batches: Batches) -> Iterator[_Bucket]:
    """Split a range partition into buckets, breaking between anchors unless one is too large."""
    column_names = ("anchor_hash", "before", "suffix", "id_rank", "text_key", "anchors")
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in column_names))
    )
    bucket = previous_hash = None
    for anchor_hash, prefix, suffix, id_rank, text_key, positions in rows:
        if bucket is None:
            bucket = _Bucket(window, parted_anchors={anchor_hash})
        elif bucket.is_full(
            bucket_runs if anchor_hash != previous_hash else 2 * bucket_runs
        ):
            split_anchors = {anchor_hash} & {previous_hash}
            bucket.parted_anchors |= split_anchors
            yield bucket
            bucket = _Bucket(window, split_anchors)
        bucket.add(
            (anchor_hash, prefix, suffix),
            [(id_rank, text_key, position) for position in positions],
        )
        previous_hash = anchor_hash
    if bucket is not None:
        bucket.parted_anchors.add(previous_hash)
        yield bucket


def _span_columns(spans: list[tuple]) -> Columns:
    return dict(
        zip(_SPAN_COLUMNS, np.array(spans, np.int64).reshape(-1, len(_SPAN_COLUMNS)).T)
    )
