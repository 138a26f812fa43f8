"""Tests for physical plans: shuffles, broadcasts, skew handling and predicate pushdown."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tickmend.jobs import loading, monitoring, reconciliation, ticks
from tickmend.operators.frames import look_up
from tickmend.operators.keys import next_surrogate_key, packed_key
from tickmend.session import session_defaults

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def get_final_plan(df):
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    df = spark.range(0, 90_000, 1, 9).selectExpr(
        "if(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    low_skew_threshold_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with session_defaults(spark, NO_BROADCAST_CONF | low_skew_threshold_conf):
        joined_df = look_up(df, df.groupBy("key").count(), "key")
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").max("value", "count")
        )


def test_lookup_is_inner_join_that_never_broadcasts_left_side(spark):
    df = spark.range(-1, 3).selectExpr("nullif(id, 1) AS key")
    joined_df = look_up(
        df, spark.range(2_000_000).selectExpr("nullif(id, 1) AS key"), "key"
    )
    assert "Broadcast" not in get_final_plan(joined_df)
    assert sorted(joined_df.collect()) == [(0,), (2,)]


@pytest.mark.parametrize(
    "how, expected", [("inner", [1]), ("left_semi", [1]), ("left_anti", [0])]
)
def test_lookup_matches_int_and_bigint_join_keys(spark, how, expected):
    joined_df = look_up(
        spark.range(2).selectExpr("int(id) AS id"), spark.range(1, 3), "id", how
    )
    assert [row.id for row in joined_df.collect()] == expected


def test_pool_b_shuffles_ticks_once_and_pushes_down_filters(spark, rough_dir):
    with session_defaults(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_final_plan(reconciliation.reconcile_pool_b(spark, rough_dir))
    assert plan.count("REPARTITION_BY_COL") == 1
    assert "REPARTITION_BY_COL" in re.search("Exchange .*", plan)[0]
    assert re.search(r"PushedFilters: \[[^]]*In\(typeoperation", plan)
    assert "owner_name" not in plan


@pytest.fixture
def all_plans(spark, rough_dir, monkeypatch):
    """Return a function that runs a job and returns the plans of its staged DataFrames, then the plan of its result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    def run_job(job):
        with session_defaults(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            result_plan = get_final_plan(job(spark, rough_dir))
        return [*plans, result_plan]

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return run_job


@pytest.mark.parametrize(
    "job",
    [
        monitoring.event_quality_report,
        monitoring.snapshot_timeline,
        ticks.drop_falling_totals,
        ticks.match_pool_snapshots,
    ],
)
def test_ticks_are_scanned_once_and_partially_aggregated_before_first_shuffle(
    all_plans, job
):
    (plan,) = (plan for plan in all_plans(job) if "amount_ticks" in plan)
    assert plan.count("amount_ticks") == 1
    assert "partial_" in plan.rpartition("Exchange")[2]


def test_quality_report_shuffles_ticks_once_and_avoids_sort_aggregate(all_plans):
    (plan,) = (
        plan
        for plan in all_plans(monitoring.event_quality_report)
        if "amount_ticks" in plan
    )
    assert plan.count("Exchange") == 1 and "SortAggregate" not in plan


def test_amount_files_are_scanned_once_for_ticks_and_parse_errors(
    spark, rough_dir, monkeypatch
):
    plans = []

    def with_plan_capture(original_write):
        def capture_plan_and_write(writer, path):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            original_write(writer, path)

        return capture_plan_and_write

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter, method, with_plan_capture(getattr(DataFrameWriter, method))
        )
    loading.load_amount_ticks(spark, rough_dir)
    assert len(re.findall(r"FileScan parquet \[[^]]*body", "".join(plans))) == 1


def test_surrogate_keys_are_unique_and_independent_of_partitioning(spark):
    def generate_keys(num_partitions):
        df = spark.range(0, 150_000, 1, num_partitions)
        return (
            df.select("id", next_surrogate_key(df, "id", ["id"]).alias("key"))
            .toArrow()
            .sort_by("id")["key"]
        )

    assert generate_keys(1) == generate_keys(7)
    assert len(generate_keys(3).unique()) == 150_000


def test_packed_keys_are_dense_and_out_of_range_values_get_unique_keys(spark):
    df = spark.range(400).selectExpr("id DIV 20 - 2 AS high", "int(id % 20) - 2 AS low")
    keys = sorted(
        key for (key,) in df.select(packed_key({"high": 4, "low": 3})).collect()
    )
    assert len(set(keys)) == 400 and [key for key in keys if key >= 0] == list(
        range(128)
    )
