"""Content-defined suffix sampling, which limits the number of suffixes that must be shuffled.

A *window* is a substring of the minimum duplicate length. Its *anchor* is the half-length substring
with the minimum hash, taking the leftmost on ties (winnowing; Schleimer, Wilkerson and Aiken,
2003). Identical windows have the same anchor at the same offset, regardless of their position.
Consecutive windows usually share an anchor and form a *run* that can be shuffled as one record.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from billsentry.llm.workers import run_starts

_WINDOWS_PER_CHUNK = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15


class Runs(NamedTuple):
    """A batch of runs: the byte range each run covers, and its anchor's position and hash."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    anchor_hash: np.ndarray


def anchor_length(window: int) -> int:
    """Return the anchor length in bytes for the given window size."""
    return (window + 1) // 2


def find_runs(text: bytes, window: int) -> Iterator[Runs]:
    """Yield bounded-size batches of runs that cover each window of the text exactly once."""
    buffer = np.frombuffer(text, np.uint8)
    anchor_len = anchor_length(window)
    powers, inverse_powers, positions = _rolling_hash_tables(
        _WINDOWS_PER_CHUNK + window
    )
    position_mask = np.uint64((1 << len(positions).bit_length()) - 1)
    for offset in range(0, len(buffer) - window + 1, _WINDOWS_PER_CHUNK):
        chunk = buffer[offset : offset + _WINDOWS_PER_CHUNK + window - 1]
        prefix_sums = np.cumulative_sum(
            chunk * powers[: len(chunk)], include_initial=True
        )
        hashes = prefix_sums[anchor_len:] - prefix_sums[:-anchor_len]
        hashes *= inverse_powers[: len(hashes)]
        minimizers = _sliding_minimum(
            hashes & ~position_mask | positions[: len(hashes)], window - anchor_len + 1
        )
        starts = run_starts(minimizers)
        anchors = (minimizers[starts] & position_mask).astype(np.int64)
        ends = np.append(starts[1:], len(minimizers)) + window - 1
        yield Runs(
            offset + starts,
            offset + ends,
            offset + anchors,
            hashes[anchors].view(np.int64),
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


@lru_cache(maxsize=1)
def _rolling_hash_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return lookup tables of base ** (i + 1), base ** -i (both modulo 2 ** 64) and position i."""
    inverse = np.full(size, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
    powers = np.cumprod(np.full(size, _HASH_BASE, np.uint64))
    inverse_powers = np.cumulative_prod(inverse, include_initial=True)
    return powers, inverse_powers, np.arange(size, dtype=np.uint64)
