"""An LSM-style index of previously seen line hashes, stored as levels of sorted runs.

Each run is an immutable Parquet directory, bucketed and sorted by hash. Spark can therefore
sort-merge join a new batch against a run without shuffling the run; only compaction rewrites it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from billsentry.session import shuffle_partitions
from billsentry.storage.folders import Folder, generate_unique_name

_MANIFEST = re.compile(r"manifest-(\d{10})\.json")


class LineHashIndex:
    """A single-writer index from each ``line_hash`` to the document that owns it.

    Each batch adds a run to level 0. When a level reaches ``runs_per_level`` runs, they are
    compacted into one run in the next level, so the run count is logarithmic in the batch count. A
    manifest lists the active runs; a job that fails before committing it leaves the index unchanged.
    """

    def __init__(self, spark: SparkSession, path: str, runs_per_level: int = 3) -> None:
        if runs_per_level < 2:
            raise ValueError("compaction needs at least two runs per level")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._runs_per_level = runs_per_level
        manifests = filter(None, map(_MANIFEST.fullmatch, self._folder.names()))
        self._version = max((int(match[1]) for match in manifests), default=0)
        state = (
            json.loads(self._folder.read_text(self._manifest()))
            if self._version
            else {}
        )
        self._buckets: int = state.get("buckets", shuffle_partitions(spark))
        self.levels: list[list[str]] = state.get("levels", [])

    def claim(self, lines: DataFrame) -> DataFrame:
        """Assign each unclaimed ``line_hash`` to its minimum ``id_rank`` in this batch.

        Returns the hashes owned by documents in this batch, with their ``id_rank``. Replaying a
        batch gives the same result, since a claim is rejected only if another document owns the hash.
        """
        claims = lines.groupBy("line_hash").agg(F.min("id_rank").alias("id_rank"))
        claims = claims.repartition(self._buckets, "line_hash")
        is_conflict = (col("line_hash") == col("held_hash")) & (
            col("id_rank") != col("holder")
        )
        for run in (run for level in self.levels for run in level):
            existing_claims = self._read(run).toDF("held_hash", "holder")
            claims = claims.join(
                existing_claims.hint("merge"), is_conflict, "left_anti"
            )
        new_run = self._write(claims)
        self._commit(self._with_run(self.levels, new_run))
        return self._read(new_run)

    def _with_run(self, levels: list[list[str]], run: str) -> list[list[str]]:
        """Return the levels after adding ``run`` to the first and compacting any full levels."""
        first_level = [*(levels[0] if levels else []), run]
        deeper_levels = levels[1:]
        if len(first_level) < self._runs_per_level:
            return [first_level, *deeper_levels]
        merged = reduce(DataFrame.union, map(self._read, first_level))
        merged = merged.repartition(self._buckets, "line_hash").distinct()
        return [[], *self._with_run(deeper_levels, self._write(merged))]

    def _write(self, df: DataFrame) -> str:
        run = f"run-{generate_unique_name()}"
        with self._table_name() as table:
            writer = df.write.bucketBy(self._buckets, "line_hash").sortBy("line_hash")
            writer.saveAsTable(table, "parquet", path=f"{self._folder.path}/{run}")
        return run

    def _read(self, run: str) -> DataFrame:
        location = f"{self._folder.path}/{run}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._table_name() as table:
            self._spark.sql(
                f"""CREATE TABLE {table} (line_hash BINARY, id_rank BIGINT) USING parquet
                CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {self._buckets} BUCKETS
                LOCATION '{location}'"""
            )
            return self._spark.table(table)

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
        """
        table = f"line_run_{uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _commit(self, levels: list[list[str]]) -> None:
        temp_manifest = f"draft-{generate_unique_name()}"
        self._folder.write_text(
            temp_manifest, json.dumps({"buckets": self._buckets, "levels": levels})
        )
        self._folder.move(temp_manifest, self._manifest(ahead=1))
        self._version, self.levels = self._version + 1, levels

    def _manifest(self, ahead: int = 0) -> str:
        return f"manifest-{self._version + ahead:010d}.json"
