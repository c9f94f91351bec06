"""Parquet tables with atomic commits and idempotent writes.

Plain Parquet has no MERGE, and an interrupted overwrite loses the table. Each change is therefore
written to a new folder under ``data/`` and only becomes visible once a manifest in ``commits/``
references it. A job that fails before committing leaves an orphaned folder, and a job retried after
committing finds its idempotency key already recorded. Files are never modified or deleted. Each
table supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from itertools import filterfalse
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    pmod,
    rank,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from billsentry.functions.columns import as_column, typed_literal
from billsentry.storage.folders import Folder, generate_unique_name
from billsentry.storage.scratch import cached

# Data folders are named as partitions of this column, so a single scan can distinguish them.
_CHANGE = "table_change_id"
_COMMIT_NAMES = "[0-9]" * 10 + ".json"

# Above this many data folders, the newest are compacted into one.
MAX_FOLDERS = 16

# Keyed table files are sorted by hash bucket and use small row groups to enable data skipping.
_BUCKETS = 4096
_SMALL_ROW_GROUPS = {"parquet.block.size": str(1024 * 1024)}


def fingerprint(df: DataFrame) -> str:
    """Return the row count combined with an order-independent hash of the rows."""
    columns = [as_column(name) for name in df.columns]
    row_hash = xxhash64(*columns, *(column.isNull() for column in columns))
    return "{}:{}".format(
        *df.agg(count("*"), F.sum(row_hash.cast("decimal(28,0)"))).first()
    )


class IdempotencyKey(NamedTuple):
    """Identifies a write by its ``source`` and, for a series of writes, a sequence ``number``.

    If an input ``fingerprint`` is set, the write only counts as committed while it still matches.
    """

    source: str
    number: int = 0
    fingerprint: str | None = None

    @classmethod
    def of(cls, source: str, df: DataFrame) -> IdempotencyKey:
        """Create a key from ``source`` and the fingerprint of ``df``."""
        return cls(source, fingerprint=fingerprint(df))


@dataclass(frozen=True)
class Commit:
    """The complete metadata of one table version.

    Attributes:
        version: The number of commits so far.
        schema: The schema of the data files, in Spark's JSON format.
        folders: The data folders that make up the table, oldest first.
        applied: The last sequence number committed by each source.
        inputs: The input fingerprint of each source's last write, if any.
        notes: Small metadata values that must be updated atomically with the data.
    """

    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    applied: dict[str, int] = field(default_factory=dict)
    inputs: dict[str, str | None] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    def includes(self, idempotency_key: IdempotencyKey | None) -> bool:
        """Return whether the write with this key has been committed as of this version."""
        if (
            idempotency_key is None
            or self.applied.get(idempotency_key.source, -1) < idempotency_key.number
        ):
            return False
        return idempotency_key.fingerprint in (
            None,
            self.inputs.get(idempotency_key.source),
        )


class StoredTable:
    """A table that supports full overwrites. Subclasses add incremental writes.

    Args:
        schema: The schema of the empty DataFrame returned before the first commit.
        split_by: Columns to partition the data by, enabling partition pruning.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        split_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.split_by = split_by
        self._home = Folder(spark, path)
        self._commits = Folder(spark, f"{self._home.path}/commits")

    def latest(self) -> Commit:
        """Return the latest commit, or version 0 if nothing has been committed yet."""
        name = self._commits.last_name(_COMMIT_NAMES)
        return Commit(**json.loads(self._commits.read_text(name))) if name else Commit()

    def includes(self, idempotency_key: IdempotencyKey) -> bool:
        """Return whether the write with this key has been committed."""
        return self.latest().includes(idempotency_key)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits do not affect the returned DataFrame."""
        commit = self.latest()
        return self._rows(commit) if commit.version else self._no_rows()

    def replace(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the table with ``df``, unless ``idempotency_key`` is already committed."""
        base = self.latest()
        if not base.includes(idempotency_key):
            self._commit(base, df, [self._write(df)], idempotency_key)

    def unused_folders(self) -> list[str]:
        """List data folders from old versions and failed runs, for the owner's retention policy."""
        active_folders = set(self.latest().folders)
        data_dir = Folder(self.spark, f"{self._home.path}/data")
        return [
            f"{data_dir.path}/{name}"
            for name in sorted(data_dir.names())
            if name not in active_folders
        ]

    def _no_rows(self) -> DataFrame:
        if self.schema is None:
            raise FileNotFoundError(f"no table has been stored at {self._home.path}")
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _rows(self, commit: Commit) -> DataFrame:
        return self._scan(commit, *commit.folders).drop(_CHANGE)

    def _scan(self, commit: Commit, *folders: str) -> DataFrame:
        """Read the given data folders, tagging each row with the ID of the change that wrote it."""
        schema = StructType.fromJson(commit.schema).add(_CHANGE, "string")
        data_path = f"{self._home.path}/data"
        reader = self.spark.read.schema(schema).option("basePath", data_path)
        df = reader.parquet(*(f"{data_path}/{folder}" for folder in folders))
        return df.select(*map(as_column, schema.names))

    def _write(self, df: DataFrame, **options: str) -> str:
        folder = f"{_CHANGE}={generate_unique_name()}"
        writer = df.write.options(**options).partitionBy(*self.split_by)
        writer.parquet(f"{self._home.path}/data/{folder}")
        return folder

    def _split_for_folding(self, commit: Commit) -> tuple[list[str], list[str]]:
        """Split the folders into those to retain and those to compact.

        Compaction extends back until a folder is over twice the size of all newer ones combined.
        """
        sizes = [self._home.size(f"data/{folder}") for folder in commit.folders]
        split_index = len(sizes) - 2
        while split_index > 0 and sizes[split_index - 1] <= 2 * sum(
            sizes[split_index:]
        ):
            split_index -= 1
        return commit.folders[:split_index], commit.folders[split_index:]

    def _commit(
        self,
        base: Commit,
        df: DataFrame,
        folders: list[str],
        idempotency_key: IdempotencyKey | None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Commit the version after ``base``. Fails if a concurrent writer has already done so."""
        commit = Commit(
            version=base.version + 1,
            schema=df.schema.jsonValue(),
            folders=folders,
            applied={
                **base.applied,
                **(
                    {idempotency_key.source: idempotency_key.number}
                    if idempotency_key
                    else {}
                ),
            },
            inputs={
                **base.inputs,
                **(
                    {idempotency_key.source: idempotency_key.fingerprint}
                    if idempotency_key
                    else {}
                ),
            },
            notes={**base.notes, **(notes or {})},
        )
        temp_name = f"_draft-{generate_unique_name()}"
        self._home.write_text(temp_name, json.dumps(asdict(commit)))
        self._home.move(temp_name, f"commits/{_commit_filename(commit.version)}")


class AppendTable(StoredTable):
    """A table that supports batch appends, compacted to at most ``MAX_FOLDERS`` folders."""

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append ``df``, unless ``idempotency_key`` is already committed."""
        base = self.latest()
        if base.includes(idempotency_key):
            return
        self._commit(base, df, [*base.folders, self._write(df)], idempotency_key)
        if len(base.folders) >= MAX_FOLDERS:
            self._fold(self.latest())

    def _fold(self, base: Commit) -> None:
        retained, to_compact = self._split_for_folding(base)
        df = self._scan(base, *to_compact).drop(_CHANGE)
        self._commit(base, df, [*retained, self._write(df)], None)


class MonthlyTable(StoredTable):
    """A table partitioned by month that supports overwriting a range of months.

    Writes do not shuffle, so repartition by month beforehand to avoid many small files.
    """

    def __init__(self, spark: SparkSession, path: str, month_column: str) -> None:
        super().__init__(spark, path, split_by=[month_column])
        self.month_column = month_column

    def replace_months(self, df: DataFrame, start: date, end: date) -> None:
        """Overwrite the months from ``start`` through ``end`` with the matching rows of ``df``.

        Months in the range with no input rows become empty. Other partitions are untouched, and
        the write is skipped if the data is unchanged.
        """
        base = self.latest()
        month_range = [start.replace(day=1).isoformat(), end.isoformat()]
        in_range = self._between(*month_range)

        def is_superseded(folder: str) -> bool:
            return (
                month_range[0] <= base.notes[folder][0]
                and base.notes[folder][1] <= month_range[1]
            )

        with cached(df.filter(in_range)) as new_df:
            if fingerprint(new_df) != fingerprint(
                self.read().filter(in_range).select(new_df.columns)
            ):
                retained = [
                    base.folders[0],
                    *filterfalse(is_superseded, base.folders[1:]),
                ]
                folder = self._write(new_df)
                self._commit(base, df, [*retained, folder], None, {folder: month_range})

    def _rows(self, commit: Commit) -> DataFrame:
        """Read each month from the newest folder that covers it, in a single scan."""
        base_folder, *delta_folders = commit.folders
        covering_change_ids = (
            when(self._between(*commit.notes[name]), _parse_change_id(name))
            for name in reversed(delta_folders)
        )
        is_current = col(_CHANGE) == coalesce(
            *covering_change_ids, lit(_parse_change_id(base_folder))
        )
        return self._scan(commit, *commit.folders).filter(is_current).drop(_CHANGE)

    def _between(self, start: str, end: str) -> Column:
        return col(self.month_column).between(
            date.fromisoformat(start), date.fromisoformat(end)
        )


class KeyedTable(StoredTable):
    """A merge-on-read table that supports upserts by key without rewriting other rows.

    Each change is written to its own folder, and the newest folder containing a key supplies its
    rows. Above ``max_changes`` folders, the newest are compacted into one. Compaction skips folders
    much larger than all newer ones combined, which keeps write amplification logarithmic. Files are
    sorted by a hash bucket of the first key column, so lookups read only the matching buckets.

    Keys must not be null. A key may have multiple rows, but they must fit in a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        max_changes: int = MAX_FOLDERS,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_changes = max_changes

    def replace(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        super().replace(df.withColumn("_cleared", lit(False)), idempotency_key)

    def upsert(
        self,
        df: DataFrame,
        idempotency_key: IdempotencyKey | None = None,
        *,
        clear: DataFrame | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Delete the existing rows for all keys in ``df`` or ``clear``, and insert ``df``.

        Does nothing if ``idempotency_key`` is already committed.
        """
        base = self.latest()
        if base.includes(idempotency_key):
            return
        changes = df.withColumn("_cleared", lit(False))
        if clear is not None and base.version:
            tombstones = clear.select(*self.keys, lit(True).alias("_cleared"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(
            base, changes, [*base.folders, self._write(changes)], idempotency_key, notes
        )
        if len(base.folders) >= self.max_changes:
            self._fold(self.latest())

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the stored rows for the keys in ``keys_df``, which should be deduplicated."""
        return self.buckets_of(keys_df).join(
            keys_df.select(self.keys), self.keys, "left_semi"
        )

    def buckets_of(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the first key column of ``keys_df`` hashes to."""
        commit = self.latest()
        if not commit.version:
            return self._no_rows()
        (buckets,) = keys_df.agg(collect_set(self._bucket())).first()
        return self._rows(
            commit, expr(f"_bucket IN ({', '.join(map(str, buckets or [-1]))})")
        )

    def _rows(self, commit: Commit, predicate: Column | str = "true") -> DataFrame:
        base_folder, *delta_folders = commit.folders
        df = self._scan(commit, base_folder).filter(predicate)
        if delta_folders:
            changes = self._scan(commit, *delta_folders).filter(predicate)
            upserts = self._newest(changes, delta_folders).filter("NOT _cleared")
            df = upserts.unionByName(df.join(changes, self.keys, "left_anti"))
        return df.drop("_cleared", "_bucket", _CHANGE)

    def _newest(self, changes: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Return each key's rows from the newest folder that contains the key."""
        if len(folders) == 1:
            return changes
        change_ids = typed_literal(
            [_parse_change_id(folder) for folder in reversed(folders)], "array<string>"
        )
        change_age = array_position(change_ids, col(_CHANGE))
        recency = rank().over(Window.partitionBy(*self.keys).orderBy(change_age))
        return (
            changes.withColumn("_recency", recency)
            .filter("_recency = 1")
            .drop("_recency")
        )

    def _fold(self, base: Commit) -> None:
        retained, to_compact = self._split_for_folding(base)
        df = self._newest(self._scan(base, *to_compact), to_compact).drop(
            "_bucket", _CHANGE
        )
        # Tombstones can only be dropped when no older folders remain.
        df = df if retained else df.filter("NOT _cleared")
        self._commit(base, df, [*retained, self._write(df)], None)

    def _scan(self, commit: Commit, *folders: str) -> DataFrame:
        schema = StructType.fromJson(commit.schema).add("_bucket", "integer")
        return super()._scan(replace(commit, schema=schema.jsonValue()), *folders)

    def _write(self, df: DataFrame) -> str:
        bucketed_df = df.withColumn("_bucket", self._bucket()).hint(
            "rebalance", "_bucket"
        )
        return super()._write(
            bucketed_df.sortWithinPartitions("_bucket"), **_SMALL_ROW_GROUPS
        )

    def _bucket(self) -> Column:
        return pmod(F.hash(col(self.keys[0]).cast("string")), lit(_BUCKETS))


def _parse_change_id(folder: str) -> str:
    return folder.removeprefix(f"{_CHANGE}=")


def _commit_filename(version: int) -> str:
    return f"{version:010d}.json"
