"""Scalability tests: balanced partitions, few shuffles, and no Python UDFs."""

import re

import pytest
from pyspark.sql import DataFrameWriter, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    input_file_name,
    lag,
    lit,
    nullif,
    nullifzero,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from billsentry.operators.findings import (
    explode_daily_alerts,
    explode_daily_alerts_with_ids,
    with_alert_ids,
)
from billsentry.operators.ordering import (
    find_large_groups,
    with_global_row_number,
    with_group_row_number,
    with_predecessor,
)
from billsentry.operators.skew import (
    ROWS_PER_TASK_KEY,
    find_hot_keys,
    salted_join_summary,
    salted_join,
    repartition_by_keys,
)
from billsentry.plans import alerts, estimates, intake, invoices, vendors
from billsentry.query import discover_queries
from billsentry.storage.scratch import materialize
from tests.support import get_explain_plan, collect_sorted_rows, session_settings

ROWS, TASKS = 24_000, 12


@pytest.fixture
def skewed(spark, as_on_a_cluster):
    """Yield a DataFrame with a third of its rows on ``key`` 0 and enough tasks to expose skew."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": TASKS, ROWS_PER_TASK_KEY: 300}
    ):
        yield spark.range(ROWS, numPartitions=2 * TASKS).withColumn("key", key)


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def collect_query_plans(query, spark, data_dir):
    """Return the plans of a query and its intermediate writes, excluding hot-key broadcasts."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(get_explain_plan(writer._df))
        original_write(writer, *args, **kwargs)

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_and_write)
        plans.append(get_explain_plan(query(spark, data_dir)))
    lines = "\n".join(plans).splitlines()
    filtered_lines = []
    skip_depth = None
    for line, next_line in zip(lines, [*lines[1:], ""]):
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is None or depth <= skip_depth:
            skip_depth = (
                depth if "BroadcastExchange" in line and "_tasks" in next_line else None
            )
        if skip_depth is None:
            filtered_lines.append(line)
    return "\n".join(filtered_lines)


def test_only_keys_exceeding_rows_per_task_are_hot(skewed):
    ((key, num_tasks),) = find_hot_keys(skewed, ["key"]).collect()
    assert (key, num_tasks) == (0, pytest.approx(ROWS / 3 / 300, rel=0.2))


def test_salting_handles_thousands_of_hot_keys(spark, as_on_a_cluster):
    df = spark.range(2500 * 30, numPartitions=6).withColumn("key", col("id") % 2500)
    assert collect_sorted_rows(find_hot_keys(df, ["key"])) == [
        (key, 3) for key in range(2500)
    ]
    assert salted_join(df, spark.range(2500).toDF("key"), ["key"]).count() == 2500 * 30


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.range(4000).select(
        floor(col("id") / 2).alias("key"), F.hash("id")
    )
    salted_df = salted_join(skewed, lookup_df, ["key"], how)
    unsalted_df = skewed.join(lookup_df, "key", how)
    assert salted_df.columns == unsalted_df.columns
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed):
    lookup_df = spark.range(5000).toDF("key")
    assert max_partition_fraction(skewed.join(lookup_df, "key")) > 1 / 3
    assert max_partition_fraction(salted_join(skewed, lookup_df, ["key"])) < 2 / TASKS


def test_salted_join_summary_distributes_hot_key_without_sampling(skewed, monkeypatch):
    monkeypatch.setattr(type(skewed), "sample", None)
    summary_df = skewed.groupBy("key").agg(count("*").alias("row_count"), F.max("id"))
    joined_df = salted_join_summary(skewed, summary_df, ["key"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(summary_df, "key").drop("row_count")
    )
    assert max_partition_fraction(joined_df) < 2 / TASKS


def test_salted_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="repeated"):
        salted_join(skewed, skewed, ["key"], "full")


def test_salted_join_accepts_different_join_key_types(spark, skewed):
    lookup_df = spark.range(5000).select(col("id").cast("int").alias("key"))
    assert salted_join(skewed, lookup_df, ["key"]).count() == ROWS


def test_global_row_number_is_consecutive_and_balances_duplicate_rows(skewed):
    result_df = with_global_row_number(skewed.select("key"), ["key"], "number", start=5)
    assert collect_sorted_rows(result_df) == list(
        enumerate((key for (key,) in collect_sorted_rows(skewed, "key")), start=5)
    )
    rows_per_file_df = result_df.groupBy(input_file_name()).count()
    assert rows_per_file_df.agg(F.max("count")).first()[0] < 2 * ROWS / TASKS


def test_group_row_number_matches_window_and_distributes_null_group(spark, skewed):
    df = skewed.withColumn("key", nullifzero("key"))
    window_row_number = row_number().over(Window.partitionBy("key").orderBy("id"))
    result_df = with_group_row_number(df, ["key"], ["id"], "number", start=1)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        df.select(window_row_number, "*")
    )
    # Read each materialized file in its own task, as Spark would for large files.
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        assert max_partition_fraction(result_df.where("number > 0")) < 3 / TASKS


def test_partitioning_findings_before_explode_preserves_daily_alert_ids(
    spark, sample_data, as_on_a_cluster
):
    findings_df = materialize(
        alerts.alert_findings(spark, str(sample_data / "sf0.001"))
    )
    expected = collect_sorted_rows(with_alert_ids(explode_daily_alerts(findings_df)))
    with session_settings(spark, {"spark.sql.shuffle.partitions": 60}):
        assert (
            collect_sorted_rows(explode_daily_alerts_with_ids(findings_df)) == expected
        )


def test_row_numbers_depend_on_checkpoint_files_not_executor_state(spark, skewed):
    result_df = with_global_row_number(skewed, ["key", "id"], "number")
    assert not re.search(
        "Exchange|InMemoryTableScan|ExistingRDD", get_explain_plan(result_df)
    )
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in result_df.inputFiles()
    )


def test_repartition_by_keys_is_not_coalesced_on_small_input(spark, skewed):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "true"}
    ):
        assert repartition_by_keys(skewed, "key").rdd.getNumPartitions() == TASKS


def test_blockwise_predecessor_matches_window_lag(skewed):
    previous_row = lag(struct("id", "key")).over(
        Window.partitionBy("key").orderBy("id")
    )
    result_df = with_predecessor(skewed, ["key"], ["id"], 100)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        skewed.withColumn("predecessor", previous_row)
    )
    assert (
        max_partition_fraction(result_df.where(col("predecessor").isNotNull()))
        < 2 / TASKS
    )


@pytest.mark.parametrize("backwards", [False, True])
def test_large_group_flag_preserves_predecessors_and_balances_partitions(
    skewed, backwards
):
    df = skewed.withColumns({"key": nullif("key", lit(1)), "large": col("key") == 0})
    window = Window.partitionBy("key").orderBy(desc("id") if backwards else "id")
    expected_df = df.withColumn("predecessor", lag(struct(*df.columns)).over(window))
    result_df = with_predecessor(
        df, ["key"], ["id"], 100, backwards=backwards, large="large"
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)
    assert (
        max_partition_fraction(result_df.where(col("predecessor").isNotNull()))
        < 2 / TASKS
    )


def test_large_group_flag_preserves_row_numbers(skewed):
    df = skewed.withColumns({"key": nullif("key", lit(1)), "large": col("key") == 0})
    flagged_df = with_group_row_number(
        df, ["key"], ["id"], "number", start=5, large="large"
    )
    unflagged_df = with_group_row_number(df, ["key"], ["id"], "number", start=5)
    assert (flagged_df.dtypes, collect_sorted_rows(flagged_df)) == (
        unflagged_df.dtypes,
        collect_sorted_rows(unflagged_df),
    )


def test_find_large_groups_returns_groups_exceeding_block_size(spark):
    df = spark.range(32_000).withColumn("key", floor(col("id") / 30_000))
    assert collect_sorted_rows(find_large_groups(df, ["key"]), "key") == [(0,)]


@pytest.mark.parametrize(
    "query", discover_queries(alerts, estimates, invoices, vendors).values()
)
def test_plans_avoid_cross_joins_single_partitions_broadcasts_and_python_udfs(
    spark, empty_dir, query
):
    plan = collect_query_plans(query, spark, empty_dir)
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|BroadcastEx|Python|Pandas", plan
    )


@pytest.mark.parametrize(
    ("query", "scans", "shuffles"),
    [
        (alerts.vendor_not_seen_alerts, 1, 2),
        (alerts.large_month_increase_alerts, 1, 2),
        (alerts.missing_month_alerts, 1, 2),
        (alerts.accrual_alerts, 3, 3),
        (alerts.alert_findings, 4, 5),
        (alerts.threshold_sweep, 7, 11),
        (invoices.invoice_coverage, 2, 1),
        (intake.invoice_line_reconciliation, 2, 1),
        (vendors.vendor_billing_profile, 1, 2),
        (vendors.vendor_period_calendar, 1, 2),
    ],
)
def test_main_plans_have_expected_scan_and_shuffle_counts(
    spark, awkward_dir, query, scans, shuffles
):
    plan = collect_query_plans(query, spark, awkward_dir)
    input_scans = [
        line for line in plan.splitlines() if "FileScan" in line and awkward_dir in line
    ]
    assert (len(input_scans), plan.count("Exchange ")) == (scans, shuffles)


def test_single_rule_plan_prunes_unused_timeline_columns(spark, awkward_dir):
    plan = get_explain_plan(alerts.vendor_not_seen_alerts(spark, awkward_dir))
    assert plan.count("Window ") == 1
    assert "partial_min(invoice_id" in plan and "sum(" not in plan


def test_scans_use_column_pruning_and_predicate_pushdown(spark, awkward_dir):
    plan = get_explain_plan(
        intake.invoice_line_reconciliation(spark, awkward_dir), "formatted"
    )
    assert plan.count("ReadSchema: struct<invoice_id:string,total_amount:string>") == 2
    plan = get_explain_plan(vendors.invoice_gaps(spark, awkward_dir), "formatted")
    assert re.search(
        r"PushedFilters: .*IsNotNull\(due_date\), Not\(EqualTo\(due_date,\)\)", plan
    )


@pytest.mark.parametrize("query", [alerts.alert_audit_sample, invoices.spike_drivers])
def test_top_n_applies_partial_limit_before_shuffle(spark, awkward_dir, query):
    assert re.search(
        "WindowGroupLimit .* Partial", collect_query_plans(query, spark, awkward_dir)
    )
