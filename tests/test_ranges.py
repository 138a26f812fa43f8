"""Tests for range-partitioned tables: which partitions a change reads and rewrites, and recovery from interrupted writes."""

import shutil
from dataclasses import replace
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.compare import assert_rows_equal
from tests.tables import get_parquet_mtimes
from tickmend.sinks import ranges
from tickmend.sinks.ranges import RangePartitionedTable
from tickmend.sinks.warehouse import Warehouse

PEAKS_TABLE = RangePartitionedTable(
    "peaks", "id bigint, step bigint, value bigint", ["id", "step"], then_by=["step"]
)


@pytest.fixture
def merge(spark, warehouse, settings):
    def get_max_per_key(df):
        return df.groupBy("id", "step").agg(F.max("value").alias("value"))

    def run_merge(rows, range_rows=100):
        updates_df = spark.createDataFrame(rows, PEAKS_TABLE.ddl)
        ranges.merge(
            PEAKS_TABLE,
            updates_df,
            get_max_per_key,
            warehouse,
            replace(settings, range_rows=range_rows),
        )

    return run_merge


def test_single_row_merge_rewrites_one_small_partition_even_for_skewed_id(
    merge, warehouse
):
    merge(
        [
            (row_id, step, 0)
            for row_id in range(300)
            for step in range(1500 if row_id == 7 else 10)
        ]
    )
    mtimes_before = get_parquet_mtimes(warehouse.root)
    assert max(pq.read_metadata(path).num_rows for path in mtimes_before) < 600
    merge([(7, 700, 1)])
    assert len(mtimes_before.keys() ^ get_parquet_mtimes(warehouse.root).keys()) == 2
    assert_rows_equal(
        warehouse.read(PEAKS_TABLE).selectExpr("count(*)", "sum(value)"), [(4490, 1)]
    )


def test_merge_rewrites_only_changed_partitions(merge, warehouse):
    rows = [(row_id, 0, None if row_id % 7 else 5) for row_id in range(300)]
    merge(rows, range_rows=40)
    mtimes_before = get_parquet_mtimes(warehouse.root)
    merge([*rows, (7, 0, 4)], range_rows=40)
    assert (
        len(mtimes_before) > 3 and get_parquet_mtimes(warehouse.root) == mtimes_before
    )
    merge([*rows, (8, 0, 9)], range_rows=40)
    assert len(mtimes_before.keys() ^ get_parquet_mtimes(warehouse.root).keys()) == 2
    assert_rows_equal(warehouse.read(PEAKS_TABLE), [*rows[:8], (8, 0, 9), *rows[9:]])


def test_merge_handles_arbitrary_keys_and_partition_sizes(merge, warehouse):
    rng, expected = Random(0), {}
    for ids, range_rows in [
        ([5, 6], 9),
        ([], 9),
        ([2**63 - 1, 6], 3),
        ([-(2**63), -1, 0, 5], 30),
        ([0, 1, 6], 5),
    ]:
        rows = [
            (row_id, rng.randint(-20, 20), rng.randrange(99)) for row_id in ids * 25
        ]
        merge(rows, range_rows)
        for row_id, step, value in rows:
            expected[row_id, step] = max(value, expected.get((row_id, step), 0))
    assert_rows_equal(
        warehouse.read(PEAKS_TABLE), [(*key, value) for key, value in expected.items()]
    )


def test_interrupted_commit_is_recovered_without_data_loss(
    merge, warehouse, monkeypatch
):
    def delete_partitions_and_fail(self, table, df, replace):
        """Simulate a crash after Spark deletes a partition but before it moves the replacement into place."""
        for (lower_bound,) in df.select("from_key").distinct().collect():
            shutil.rmtree(f"{self.path(table.name)}/from_key={lower_bound}")
        raise InterruptedError("stopped by the test")

    merge([(row_id, 0, 0) for row_id in range(500)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Warehouse, "_save", delete_partitions_and_fail)
        merge([(7, 0, 1)])
    assert warehouse.read(PEAKS_TABLE).count() < 499
    for rows in ([(7, 0, 1)], [(8, 0, 2)], [(499, 0, 3)]):
        merge(rows)
    assert_rows_equal(
        warehouse.read(PEAKS_TABLE).selectExpr("count(*)", "sum(value)"), [(500, 6)]
    )


def test_replace_ids_can_delete_rows_and_empty_partitions(spark, warehouse, settings):
    def replace_ids(ids, retained_ids):
        keys_df = spark.createDataFrame(
            [(row_id, 0, 0) for row_id in ids], PEAKS_TABLE.ddl
        )
        affected_ranges = ranges.AffectedRanges(
            PEAKS_TABLE, keys_df, warehouse, replace(settings, range_rows=5)
        )
        affected_ranges.replace_ids(
            keys_df, keys_df.filter(col("id").isin(*retained_ids))
        )

    replace_ids(range(0, 90, 2), range(90))
    replace_ids(range(60), [1, 58])
    replace_ids(range(50), [7])
    assert_rows_equal(
        warehouse.read(PEAKS_TABLE).select("id"),
        [(row_id,) for row_id in (7, *range(58, 90, 2))],
    )


def test_append_new_splits_partitions_and_skips_duplicates(spark, warehouse, settings):
    for steps in (range(0, 600, 3), range(-50, 600, 2), range(600)):
        df = spark.createDataFrame([(1, step, None) for step in steps], PEAKS_TABLE.ddl)
        ranges.append_new(PEAKS_TABLE, df, warehouse, replace(settings, range_rows=40))
    assert_rows_equal(
        warehouse.read(PEAKS_TABLE).select("step"),
        [(step,) for step in {*range(-50, 0, 2), *range(600)}],
    )
    partition_dirs = sorted(Path(warehouse.path(PEAKS_TABLE.name)).glob("from_key=*"))
    partition_steps = [
        pq.read_table(partition_dir)["step"].to_pylist()
        for partition_dir in partition_dirs
    ]
    assert len(partition_steps) > 8 and all(
        max(lower) < min(upper)
        for lower, upper in zip(partition_steps, partition_steps[1:])
    )
