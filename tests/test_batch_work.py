"""Test how much stored data each micro-batch reads. All polls are synthetic."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_rows_equal
from tests.tables import add_file, time_at, make_flag_poll, make_poll, make_snapshot
from tickmend.jobs import live
from tickmend.sinks.ranges import RangePartitionedTable
from tickmend.sinks.warehouse import Warehouse
from tickmend.sources.tables import InputTables
from tickmend.streaming import ticks
from tickmend.streaming.runner import materialize_aggregate

OPEN, CLOSED = (
    {"operations": [{"available_flag": is_open}]} for is_open in (True, False)
)
RATES = {"return_ratesentity": [{"num_service": 1}]}


@pytest.fixture
def rows_read(monkeypatch):
    """Count the rows in the warehouse partitions that are read, keyed by table name."""
    counts = Counter()

    def with_row_count(read):
        def count_and_read(self, table, scope):
            counts[table.name] += (df := read(self, table, scope)).count()
            return df

        return count_and_read

    for method in ("read_folders", "read_partitions"):
        monkeypatch.setattr(
            Warehouse, method, with_row_count(getattr(Warehouse, method))
        )
    return counts


def test_batch_deduplicates_oldest_poll_with_bounded_reads_as_table_grows(
    spark, tables, settings, rows_read
):
    data_dir = tables()
    settings = replace(settings, range_rows=200)
    read_counts = []
    for start, stop in ((0, 1000), (1000, 10_000)):
        for poll_ids in (range(start, stop - 5), [0, *range(stop - 5, stop)]):
            rows_read.clear()
            add_file(
                data_dir,
                "live_polls",
                [make_poll(n, "rates", n, RATES, n // 50) for n in poll_ids],
            )
            stored_df = live.stream_rate_ticks(spark, data_dir, settings)
        assert sorted(row.poll_id for row in stored_df.collect()) == list(range(stop))
        read_counts.append(+rows_read)
    assert all(
        counts.keys() == {"live_rates_seen"} and counts.total() < 1000
        for counts in read_counts
    )


def test_latest_amounts_update_from_one_state_row_per_combination(
    spark, tables, settings, warehouse
):
    history = [
        tick
        for second in range(50)
        for tick in make_snapshot(1, "B", second, [second, 2 * second], 3 * second)
    ]
    data_dir = tables(amount_ticks=history)
    live.stream_latest_amounts(spark, data_dir, settings)
    add_file(
        data_dir,
        "amount_ticks",
        [
            *make_snapshot(1, "B", 10, [500], 600),
            *make_snapshot(1, "B", 60, [None, 90, 7], 150),
        ],
    )
    latest_df = live.stream_latest_amounts(spark, data_dir, settings).drop(
        "event_id", "typeoperation"
    )
    assert_rows_equal(
        latest_df,
        [
            ("1", time_at(49), 49, 147, 500),
            ("2", time_at(60), 90, 150, 98),
            ("3", time_at(60), 7, 150, 7),
        ],
    )
    state_df = spark.read.format("statestore").load(
        warehouse.path(f"stream_checkpoints/{ticks.LATEST_AMOUNTS_TABLE.name}")
    )
    assert state_df.count() == 3


def test_replayed_batch_is_counted_once(spark, tables, settings, warehouse, stop_after):
    def count_flags():
        return materialize_aggregate(
            flags_df.groupBy("event_id").count(), table, warehouse, settings
        )

    table = RangePartitionedTable(
        "flag_counts", "event_id bigint, count bigint", ["event_id"]
    )
    data_dir = tables(
        flag_polls=[make_flag_poll(1, 0, True), make_flag_poll(2, 0, True)]
    )
    flags_df = InputTables(spark, data_dir).stream("flag_polls")
    count_flags()
    add_file(
        data_dir, "flag_polls", [make_flag_poll(2, 1, True), make_flag_poll(3, 1, True)]
    )
    stop_after(table.name)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        count_flags()
    assert_rows_equal(count_flags(), [(1, 1), (2, 2), (3, 1)])
