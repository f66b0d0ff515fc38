"""Tests for the physical plan properties that let jobs scale to large, skewed data."""

import contextlib
import io
import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sluiceway.operators.slices import running_sum, with_running_aggregates
from sluiceway.operators.throttle import Limiter, compute_closing_state, throttle
from sluiceway.plans import granting, reporting
from sluiceway.session import session_settings
from sluiceway.sources.scratch import materialize
from tests.support.streams import count_rows_read

LIMITER = Limiter(["key"], "time", ["id"], burst=50, period=1000)


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.fixture
def data_dir(sample_data):
    return f"{sample_data}/sf0.001"


def test_granting_uses_one_scan_one_shuffle_and_no_python_udfs(spark, data_dir):
    grants = granting.global_quota(spark, data_dir)
    operators = get_plan_operators(grants)
    plan = get_query_plan(grants)
    assert operators.count("Scan") == operators.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan)
    assert "EqualTo(request_key,global)" in plan
    assert "landed_ms" not in plan


def test_small_table_is_scanned_once_across_all_jobs(spark, data_dir):
    def run_granting():
        granting.throttle_cluster_traffic(spark, data_dir).write.save(
            format="noop", mode="append"
        )

    row_count = spark.read.parquet(f"{data_dir}/quota_requests.parquet").count()
    assert count_rows_read(spark, run_granting) == row_count


def test_hot_key_detection_scans_large_table_once(spark):
    df = materialize(
        spark.range(400_000).selectExpr("id", "id AS time", "id % 100 AS key")
    )
    assert count_rows_read(spark, lambda: throttle(df, LIMITER)) == pytest.approx(
        400_000, rel=0.01
    )


def test_burst_sweep_explodes_rows_after_shuffle_and_ranking(spark, data_dir):
    operators = get_plan_operators(reporting.burst_sweep(spark, data_dir))
    assert (
        operators.index("Exchange")
        < operators.index("Window")
        < operators.index("Generate")
    )
    last_window = len(operators) - operators[::-1].index("Window")
    assert operators[:last_window].count("Exchange") == 1


def test_top_clients_applies_window_group_limit_before_shuffle(spark, data_dir):
    operators = get_plan_operators(reporting.top_delayed_clients(spark, data_dir))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_state_too_large_to_broadcast_does_not_reshuffle_input(spark):
    df = spark.range(100).select(
        "id", F.col("id").alias("time"), F.col("id").alias("key")
    )
    state = materialize(compute_closing_state(throttle(df, LIMITER), LIMITER))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        operators = get_plan_operators(throttle(df, LIMITER, state))
    assert "SortMergeJoin" in operators
    assert operators.count("Exchange") == 2


@pytest.mark.parametrize(
    ("time", "tiebreak"),
    [("id", ["id"]), ("0L", ["id"]), ("0L", [])],
    ids=["spread over time", "all in one instant", "all copies"],
)
def test_hot_key_is_distributed_across_partitions(spark, tiny_slices, time, tiebreak):
    row_count = 200_000
    df = spark.range(row_count).selectExpr(
        "id", f"{time} AS time", "if(id % 2 = 0, -1, id) AS key"
    )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        grants = throttle(df.repartition("key"), replace(LIMITER, tiebreak=tiebreak))
        partition_sizes = (
            grants.groupBy(F.spark_partition_id()).agg(F.count("grant_ms")).collect()
        )
    assert sum(count for _, count in partition_sizes) == row_count
    assert max(count for _, count in partition_sizes) < row_count / 4


def test_global_running_aggregate_avoids_single_partition_and_nested_loop_join(
    spark, tiny_slices
):
    plan = get_query_plan(
        with_running_aggregates(
            spark.range(1000), [], ["id"], {"sum": running_sum(F.col("id"))}
        )
    )
    assert not re.search("SinglePartition|NestedLoop|Cartesian", plan)
