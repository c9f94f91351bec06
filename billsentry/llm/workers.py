"""Helpers for running vectorized code on size-limited Arrow batches in Spark's Python workers."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from billsentry.operators.skew import repartition_by_keys
from billsentry.storage.folders import Folder
from billsentry.storage.scratch import create_temp_folder

Batches = Iterator[pa.RecordBatch]

# Output columns keyed by name: lists, NumPy arrays or Arrow arrays of equal length.
Columns = Mapping[str, Any]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024

_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``.

    Sets the session's Arrow batch size limit to 4 MB unless one is already configured.
    """
    spark = df.sparkSession
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch, list[slice]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Shuffle by an integer key and pass ``func`` batches of complete groups with their slices.

    Unlike ``applyInArrow``, this handles many small groups per call. Each group must fit in memory.
    """

    def process_groups(batches: Batches) -> Iterator[Columns]:
        for batch in _rebatch_by_group(batches, key):
            offsets = [*run_starts(batch[key].to_numpy()).tolist(), batch.num_rows]
            yield from func(batch, list(map(slice, offsets, offsets[1:])))

    return map_batches(
        repartition_by_keys(df, key).sortWithinPartitions(key), process_groups, schema
    )


def columns_of(batch: pa.RecordBatch, without: str = "") -> dict[str, pa.Array]:
    """Return the batch's columns keyed by name, excluding the ``without`` column."""
    return {name: batch[name] for name in batch.schema.names if name != without}


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_start)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and 0-based positions in each run."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - (np.cumsum(counts) - counts)[indices]


def unpack_binary(
    column: pa.BinaryArray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column with no nulls into a flat numeric array and its row offsets."""
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    values = np.frombuffer(
        memoryview(data_buffer or b"")[offsets[0] : offsets[-1]], dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack a flat array and row offsets into a binary column. Inverse of ``unpack_binary``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _rebatch_by_group(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans multiple batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = int(run_starts(batch[key].to_numpy())[-1])
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to the workers once, unless it runs from an archive they already have."""
    package_dir = Path(__file__).resolve().parents[1]
    if spark.sparkContext in _contexts_with_library or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, create_temp_folder(spark))
    name = f"{package_dir.name}-for-workers.zip"
    folder.write_bytes(name, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.path}/{name}")
    _contexts_with_library.add(spark.sparkContext)
