"""Tests that writes to stored tables are atomic and idempotent."""

from datetime import date
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr, inline

from billsentry.functions.columns import typed_literal
from billsentry.session import default_settings
from billsentry.storage import tables
from billsentry.storage.scratch import materialize, get_scratch_root
from billsentry.storage.tables import (
    AppendTable,
    KeyedTable,
    MonthlyTable,
    IdempotencyKey,
    StoredTable,
)
from tests.support import (
    get_explain_plan,
    rows_moved,
    collect_sorted_rows,
    stopped_before_commit,
)


@pytest.fixture
def pairs(spark):
    """Return a factory that builds a DataFrame from ``(key, value)`` tuples."""

    def create_df(*rows, key_type="int"):
        values = [{"key": key, "value": value} for key, value in rows]
        sql_type = f"array<struct<key: {key_type}, value: int>>"
        return spark.range(1, numPartitions=1).select(
            inline(typed_literal(values, sql_type))
        )

    return create_df


def test_read_before_first_write_is_empty_with_schema_and_raises_without(
    spark, tmp_path
):
    assert (
        collect_sorted_rows(StoredTable(spark, str(tmp_path), "key INT").read()) == []
    )
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()


def test_uncommitted_write_is_invisible_and_can_be_retried(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path / "table"))
    table.replace(pairs((1, 1)))
    snapshot_df = table.read()
    with stopped_before_commit("table"):
        table.replace(pairs((2, 2)), IdempotencyKey("second"))
    assert collect_sorted_rows(table.read()) == [(1, 1)]

    table.replace(pairs((2, 2)), IdempotencyKey("second"))
    assert collect_sorted_rows(table.read()) == [(2, 2)]
    assert collect_sorted_rows(snapshot_df) == [(1, 1)]
    unused_folders = table.unused_folders()
    assert len(unused_folders) == 2
    assert not any(
        folder in file
        for folder in unused_folders
        for file in table.read().inputFiles()
    )


def test_append_is_idempotent(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path), split_by=["key"])
    for value, idempotency_key in enumerate(
        [
            IdempotencyKey("a", 0),
            IdempotencyKey("a", 1),
            IdempotencyKey("a", 1),
            IdempotencyKey("b"),
            IdempotencyKey("a"),
        ]
    ):
        table.append(pairs((value % 2, value)), idempotency_key)
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 1), (1, 3)]


def test_append_remains_idempotent_after_compaction(
    spark, tmp_path, pairs, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table = AppendTable(spark, str(tmp_path), split_by=["key"])
    for batch_id in [*range(8), 2]:
        table.append(
            pairs((batch_id % 2, batch_id), (None, 0)), IdempotencyKey("feed", batch_id)
        )
        assert len(table.latest().folders) <= 3
    assert collect_sorted_rows(table.read()) == [(None, 0)] * 8 + sorted(
        (n % 2, n) for n in range(8)
    )


def test_second_concurrent_writer_fails_to_commit(spark, tmp_path, pairs, monkeypatch):
    first_writer = AppendTable(spark, str(tmp_path))
    second_writer = AppendTable(spark, str(tmp_path))
    stale_commit = second_writer.latest()
    monkeypatch.setattr(second_writer, "latest", lambda: stale_commit)
    first_writer.append(pairs((1, 1)))
    with pytest.raises(FileExistsError):
        second_writer.append(pairs((2, 2)))
    assert collect_sorted_rows(first_writer.read()) == [(1, 1)]


def test_keyed_table_upsert_and_lookup_match_in_memory_model(spark, tmp_path, pairs):
    rng, expected = Random(0), []
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=3)
    for batch_id in range(6):
        upserts = [(rng.randrange(10), batch_id) for _ in range(6)]
        deletes = [(rng.randrange(10), None) for _ in range(2)]
        table.upsert(
            pairs(*upserts), IdempotencyKey("feed", batch_id), clear=pairs(*deletes)
        )
        expected = [
            row for row in expected if row[0] not in dict(upserts + deletes)
        ] + upserts
        assert collect_sorted_rows(table.read()) == sorted(expected)
        assert len(table.latest().folders) <= 3
    lookup_keys_df = pairs(*((key, None) for key in range(5)))
    assert collect_sorted_rows(table.lookup(lookup_keys_df)) == sorted(
        row for row in expected if row[0] < 5
    )


def test_replace_months_does_not_rewrite_other_partitions(spark, tmp_path, pairs):
    def create_monthly_df(value, *months):
        return pairs(
            *((f"2020-0{month}-01", value) for month in months), key_type="date"
        )

    table = MonthlyTable(spark, str(tmp_path), "key")
    table.replace(create_monthly_df(1, 1, 2, 3, 4, 5))
    table.replace_months(
        create_monthly_df(2, 1, 2, 4), date(2020, 2, 15), date(2020, 4, 1)
    )
    table.replace_months(create_monthly_df(3, 4), date(2020, 4, 1), date(2020, 4, 30))
    values_by_month = {
        month.month: value for month, value in collect_sorted_rows(table.read())
    }
    assert values_by_month == {1: 1, 2: 2, 4: 3, 5: 1}
    assert len(list(tmp_path.rglob("key=2020-01-01"))) == 1

    previous_commit = table.latest()
    table.replace_months(create_monthly_df(3, 4), date(2020, 4, 1), date(2020, 4, 30))
    assert table.latest() == previous_commit
    table.replace_months(create_monthly_df(4, 4), date(2020, 4, 1), date(2020, 4, 30))
    assert len(table.latest().folders) == len(previous_commit.folders)
    assert get_explain_plan(table.read()).count("FileScan") == 1


def test_read_after_single_upsert_avoids_window_ranking(spark, tmp_path, pairs):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.replace(pairs((None, 0), (1, 1), (2, 2), (3, 3)))
    table.upsert(
        pairs((None, 9), (1, None), (1, None), (4, 4)), clear=pairs((1, 0), (2, 0))
    )
    assert collect_sorted_rows(table.read()) == [
        (None, 0),
        (None, 9),
        (1, None),
        (1, None),
        (3, 3),
        (4, 4),
    ]
    assert "Window" not in get_explain_plan(table.read())


def test_read_tolerates_unrelated_files_and_pruned_commits(spark, tmp_path, pairs):
    table = StoredTable(spark, str(tmp_path))
    for value in range(3):
        table.replace(pairs((1, value)))
    (tmp_path / "commits" / "0000000001.json").unlink()
    for filename in ("_SUCCESS", "0000000009.json.bak", "notes.json"):
        (tmp_path / "commits" / filename).touch()
    assert collect_sorted_rows(table.read()) == [(1, 2)]


def test_small_batches_on_large_keyed_table_avoid_full_scan_and_rewrite(
    spark, tmp_path
):
    def create_range_df(start, end):
        return spark.range(start, end, numPartitions=1).withColumn(
            "value", expr("uuid()")
        )

    num_rows = 600_000
    table = KeyedTable(spark, str(tmp_path), ["id"], max_changes=4)
    table.replace(create_range_df(0, num_rows))
    for key in range(10):
        with rows_moved(spark) as io_metrics:
            assert table.lookup(create_range_df(key, key + 1)).count() == 1
            table.upsert(create_range_df(key, key + 1))
        assert 0 < io_metrics["read"] < num_rows / 10 and 0 < io_metrics["written"] < 20
    assert len(table.latest().folders) <= 4 and table.read().count() == num_rows


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in materialize(spark.range(9)).inputFiles()
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_default_settings_are_temporary_and_do_not_override_session_config(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "77", unset_key: "77"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "77",
        )
    assert spark.conf.get(unset_key, None) is None
