"""Pack documents into training windows that each match the target source proportions.

Each source has a queue of documents, and the queues are scheduled by deficit round-robin. In each
round, a queue is credited its quantum (its share of one window) and emits as many whole tokens as
its credit allows. The remainder is its deficit, which carries over to the next round. When a queue
is exhausted, its share is redistributed to the others. The output is split into full windows.

A queue's credit after any round depends only on the quanta. Each task can therefore compute the
exact deficits left by earlier rounds, regardless of which partitions pack them, and the result
matches a single sequential pass over the corpus.

Sources whose quantum would be only a few tokens are scheduled by a nested round-robin that feeds
one shared queue. Each accrues credit in proportion to its size and carries its deficit until it can
emit a minimum-length turn, so it also stays within about one turn of its share.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from billsentry.functions.columns import typed_literal, alias_columns
from billsentry.llm.corpus import text_bytes
from billsentry.llm.subwords import Subwords
from billsentry.llm.workers import (
    Batches,
    Columns,
    columns_of,
    expand_counts,
    map_batches,
    pack_binary,
    unpack_binary,
)
from billsentry.operators.ordering import with_group_row_number
from billsentry.storage.scratch import materialize

WINDOW = 4096

# Sources with no target and less than this share of the tokens are interleaved in a shared queue.
# Their turn length is this fraction of a window, which avoids turns of only a few tokens.
DEDICATED_QUEUE_SHARE = 1 / 128

# Weight used when the targets leave no share for other sources, so that those are scheduled last.
_MIN_QUEUE_WEIGHT = 1e-18

_TURNS_PER_CHUNK = 4096
_PIECE_SCHEMA = """doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long,
    offset long, source string, copy int"""


class DeficitRoundRobin:
    """Schedule for queues of ``sizes`` tokens, served in proportion to ``weights``."""

    def __init__(
        self, sizes: Sequence[int], weights: Sequence[float], window: int
    ) -> None:
        self.sizes = np.array(sizes, float)
        self.weights = np.array(weights)
        self.window = window
        # At level x, a queue's credit is x * weight. A phase ends when a queue is exhausted.
        exhausted_at = self.sizes / self.weights
        self._levels = np.unique(np.append(exhausted_at, 0))[:-1]
        self._served = np.minimum(self.sizes, self._levels[:, None] * self.weights).sum(
            axis=1
        )
        self._active = ((exhausted_at > self._levels[:, None]) * self.weights).sum(
            axis=1
        )

    def credit(self, rounds: np.ndarray) -> np.ndarray:
        """Return the cumulative credit of each queue (column) before each round (row)."""
        served = rounds * float(self.window)
        phase = np.searchsorted(self._served, served, "right") - 1
        level = (
            self._levels[phase] + (served - self._served[phase]) / self._active[phase]
        )
        level[served >= self.sizes.sum()] = np.inf
        return np.minimum(self.sizes, level[:, None] * self.weights)

    def sent(self, rounds: np.ndarray) -> np.ndarray:
        """Return the credit rounded down to whole tokens. The remainder is the deficit."""
        return np.floor(self.credit(rounds)).astype(np.int64)

    def turns(self, queues: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return each turn's start and end offsets in its queue, and its offset in the output."""
        n_chunks = len(queues) // _TURNS_PER_CHUNK + 1
        results = []
        for queue, round_idx in np.array_split(
            np.array([queues, rounds]), n_chunks, axis=1
        ):
            before = self.sent(round_idx)
            after = self.sent(round_idx + 1)
            already_served = np.arange(len(self.sizes)) < queue[:, None]
            output_offset = np.where(already_served, after, before).sum(axis=1)
            indices = np.arange(len(queue)), queue
            results.append([before[indices], after[indices], output_offset])
        return np.hstack(results)

    def round_near(self, queues: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Estimate the round in which each queue's credit reaches ``tokens``, to within one."""
        level = tokens / self.weights[queues]
        phase = np.searchsorted(self._levels, level, "right") - 1
        served = (
            self._served[phase] + (level - self._levels[phase]) * self._active[phase]
        )
        return (served // self.window).astype(np.int64)


def pack_documents(
    docs: DataFrame,
    subwords: Subwords,
    targets: Mapping[str, float] | None = None,
    window: int = WINDOW,
    seed: int = 0,
) -> DataFrame:
    """Split documents into pieces and assign each piece a sequence and an offset.

    ``targets`` maps sources to their share of a window. Unlisted sources split the remainder in
    proportion to size, so without targets every window matches the corpus distribution. Every
    sequence but the last is full, and the result is independent of input order and partitioning.
    A turn may end mid-document, so more sources produce shorter pieces.

    A piece covers ``length`` of its document's ``doc_tokens`` token ids, beginning at ``start``,
    and is placed at ``offset`` in sequence ``sequence_id``. ``ids`` stores them as little-endian
    32-bit integers.

    Null or empty text encodes to just the end token. A null source has no target. Rows with
    duplicate or null ids are all packed and distinguished by ``copy``. Empty input returns no rows.
    """
    targets = dict(targets or {})
    if window < 1 or any(share <= 0 for share in targets.values()):
        raise ValueError("the window and all target shares must be positive")
    encoded_df = map_batches(
        docs.select("doc_id", col("source").cast("string"), text_bytes()),
        partial(_encode, subwords),
        "doc_id long, source string, ids binary",
    )
    metadata_cols = alias_columns(
        row=monotonically_increasing_id(),
        doc_tokens=(F.length("ids") / subwords.dtype.itemsize).cast("long"),
        digest=xxhash64("ids"),
    )
    encoded_df = materialize(encoded_df.select("*", *metadata_cols))
    queue, sizes, weights = _assign_queues(encoded_df, targets)
    queued_df = _shuffle_within_sources(
        encoded_df.drop("ids").withColumn("queue", queue), seed
    )
    # A run is a segment of a document that is contiguous in its queue.
    runs = array(struct("ahead", col("doc_tokens").alias("tokens")))
    if None in sizes:
        queued_df = materialize(queued_df)
        shared_df = queued_df.filter(col("queue") == len(sizes) - 1)
        turn_size = math.ceil(window * DEDICATED_QUEUE_SHARE)
        queued_df = queued_df.join(
            _interleave_sources(shared_df, turn_size, sizes[None], seed), "row", "left"
        )
        runs = coalesce("runs", runs)
    queued_df = queued_df.withColumn("runs", runs).drop("ahead", "line_tokens")
    split_fn = partial(
        _split_into_pieces,
        DeficitRoundRobin(list(sizes.values()), weights, window),
        subwords.dtype,
    )
    return map_batches(
        encoded_df.select("row", "ids").join(queued_df, "row"), split_fn, _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with its ``n_tokens``, ``ids`` and piece ``offsets``.

    Short sequences are padded to the window size unless their length is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    length = when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window)
    padded_ids = rpad(ids, (4 * length).cast("int"), lit(pad_id.to_bytes(4, "little")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces)
        .withColumns({"ids": padded_ids, "offsets": col("pieces.offset")})
        .drop("pieces")
    )


def _encode(subwords: Subwords, batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        yield columns_of(batch, without="text") | {
            "ids": subwords.encode(batch["text"])
        }


def _assign_queues(
    encoded_df: DataFrame, targets: Mapping[str, float]
) -> tuple[Column, dict[str | None, int], list[float]]:
    """Return the queue id column, token counts and weights. The shared queue (None) is last."""
    total_tokens = encoded_df.agg(F.sum("doc_tokens")).first()[0] or 0
    has_dedicated_queue = col("source").isin(list(targets)) | (
        col("size") >= total_tokens * DEDICATED_QUEUE_SHARE
    )
    sources_df = encoded_df.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
    sizes = dict(
        sorted(
            sources_df.filter(col("source").isNotNull() & has_dedicated_queue).collect()
        )
    )
    queue_ids = typed_literal(
        {source: index for index, source in enumerate(sizes)}, "map<string, int>"
    )
    queue = coalesce(queue_ids[col("source")], lit(len(sizes)))
    if shared_tokens := total_tokens - sum(sizes.values()):
        sizes[None] = shared_tokens
    remaining_share = max(1 - sum(targets.values()), _MIN_QUEUE_WEIGHT)
    remaining_tokens = sum(
        size for source, size in sizes.items() if source not in targets
    )
    weights = [
        targets.get(name) or remaining_share * sizes[name] / remaining_tokens
        for name in sizes
    ]
    return queue, sizes, weights


def _shuffle_within_sources(docs: DataFrame, seed: int) -> DataFrame:
    """Shuffle each source, adding its token total (``line_tokens``) and offsets (``ahead``)."""
    n_blocks = math.isqrt(docs.count()) + 1
    bucketed_df = materialize(
        with_group_row_number(docs, ["doc_id"], ["digest", "source"], "copy")
        .withColumn("copy", col("copy").cast("int"))
        .withColumn("draw", xxhash64(lit(seed), "doc_id", "copy"))
        .withColumn("block", pmod("draw", lit(n_blocks)))
    )
    return _with_token_offsets(
        bucketed_df, "source", ["draw", "doc_id", "copy"], "doc_tokens"
    ).select(
        "row", "doc_id", "source", "copy", "doc_tokens", "queue", "ahead", "line_tokens"
    )


def _interleave_sources(
    docs: DataFrame, turn_size: int, queue_tokens: int, seed: int
) -> DataFrame:
    """Return the ``runs`` per ``row`` for a queue whose sources emit ``turn_size`` tokens per turn.

    At level x (0 to 1), a source's credit is x times its size, so turns are ordered by the level at
    which they have enough credit. Each source starts with a pseudorandom fraction of a turn as its
    deficit; otherwise the smallest sources would all be scheduled at the end.
    """
    doc_start = col("ahead")
    source_size = col("line_tokens")
    turn_start = col("turn_start")
    doc_end = doc_start + col("doc_tokens")
    start = greatest(doc_start, turn_start)
    deficit = pmod(xxhash64(lit(seed), "source"), lit(1 << 30)) / (1 << 30)
    level = (
        turn_start + (1 - deficit) * least(source_size - turn_start, lit(turn_size))
    ) / source_size
    runs_df = docs.withColumn(
        "turn_start",
        explode(
            sequence(doc_start - doc_start % turn_size, doc_end - 1, lit(turn_size))
        ),
    ).select(
        *("row", "queue", "source"),
        *alias_columns(
            start=start,
            tokens=least(turn_start + turn_size, doc_end) - start,
            level=level,
        ),
        *alias_columns(block=floor(level * math.isqrt(queue_tokens // turn_size))),
    )
    return (
        _with_token_offsets(runs_df, "queue", ["level", "source", "start"], "tokens")
        .groupBy("row")
        .agg(sort_array(collect_list(struct("ahead", "tokens"))).alias("runs"))
    )


def _with_token_offsets(
    df: DataFrame, group_col: str, order_cols: Sequence[str], tokens_col: str
) -> DataFrame:
    """Add each group's token total (``line_tokens``) and each row's offset in it (``ahead``).

    Rows are ordered by ``block``, then ``order_cols``. The prefix sum runs in two stages: across a
    group's blocks, then within each block. Both window partitions stay around the square root of
    the corpus size, even when the data is heavily skewed towards one source or id.
    """
    # Wrap the group column in a struct to make the join key null-safe.
    df = df.withColumn("line", struct(group_col))
    n_tokens = col(tokens_col)
    group_window = Window.partitionBy("line")
    sum_cols = alias_columns(
        block_start=F.sum(n_tokens).over(group_window.orderBy("block")) - n_tokens,
        line_tokens=F.sum(n_tokens).over(group_window),
    )
    block_keys = ["line", "block"]
    block_starts_df = (
        df.groupBy(*block_keys)
        .agg(F.sum(n_tokens).alias(tokens_col))
        .select(*block_keys, *sum_cols)
    )
    block_window = Window.partitionBy(*block_keys).orderBy(*order_cols)
    offset = col("block_start") + F.sum(n_tokens).over(block_window) - n_tokens
    return df.join(block_starts_df, block_keys).withColumn("ahead", offset)


def _split_into_pieces(
    schedule: DeficitRoundRobin, dtype: np.dtype, batches: Batches
) -> Iterator[Columns]:
    """Split document runs at turn boundaries, then at window boundaries."""
    window = schedule.window
    for batch in batches:
        ids, doc_offsets = unpack_binary(batch["ids"], dtype)
        run_to_doc, _ = expand_counts(batch["runs"].value_lengths().to_numpy())
        run_start, run_length = (
            field.to_numpy() for field in batch["runs"].flatten().flatten()
        )
        queue = batch["queue"].to_numpy()[run_to_doc]
        run_end = run_start + run_length
        first_round = np.maximum(schedule.round_near(queue, run_start + 1) - 2, 0)
        run, step = expand_counts(schedule.round_near(queue, run_end) + 2 - first_round)
        turn_start, turn_end, turn_pos = schedule.turns(
            queue[run], first_round[run] + step
        )

        start = np.maximum(turn_start, run_start[run])
        end = np.minimum(turn_end, run_end[run])
        output_pos = turn_pos + start - turn_start
        windows_spanned = (
            (output_pos + end - start - 1) // window - output_pos // window + 1
        )
        turn, step = expand_counts(np.where(start < end, windows_spanned, 0))
        sequence_id = output_pos[turn] // window + step
        piece_pos = np.maximum(output_pos[turn], sequence_id * window)

        run = run[turn]
        run_offsets = np.cumsum(run_length) - run_length
        doc = run_to_doc[run]
        offset_in_run = start[turn] - run_start[run] + piece_pos - output_pos[turn]
        piece_offsets = np.append(run_offsets[run] + offset_in_run, doc_offsets[-1])
        yield columns_of(
            batch.select(["doc_id", "doc_tokens", "source", "copy"]).take(doc)
        ) | {
            "start": piece_offsets[:-1] - doc_offsets[doc],
            "length": np.diff(piece_offsets),
            "ids": pack_binary(ids.astype("<u4"), piece_offsets),
            "sequence_id": sequence_id,
            "offset": piece_pos % window,
        }
