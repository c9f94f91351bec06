"""Helpers to start, await and stop streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from billsentry.session import default_settings
from billsentry.storage.scratch import cached
from billsentry.storage.tables import IdempotencyKey

# These jobs accept arbitrarily late data, so their state outgrows the executor heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """Running streaming queries and a ``read`` callable that returns their output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Await a job started without a trigger interval and return its output table."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. An interrupted micro-batch is replayed on restart."""
        for query in self.queries:
            query.stop()


def for_each_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, IdempotencyKey], None],
    folder: str,
    name: str,
    interval: str | None,
    output_mode: str = "update",
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch, every ``interval`` or, if unset, until caught up.

    ``write_batch`` also receives the idempotency key for its commits. On restart, Spark replays the
    last batch with the same batch ID, and tables skip keys they have already committed. The batch
    is fully materialized first, exactly once: a stateful query only saves its state when its output
    is fully consumed, and ``write_batch`` may read it several times or not at all.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.count()
            write_batch(batch_df, IdempotencyKey(name, batch_id))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with default_settings(stream_df.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return (
            stream_df.writeStream.option(
                "checkpointLocation", f"{folder}/checkpoints/{name}"
            )
            .outputMode(output_mode)
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
