"""Tests that a rerun on changed input matches a fresh run and leaves unaffected data untouched."""

from dataclasses import replace

import pyarrow.dataset as ds

from tests.compare import assert_rows_equal
from tests.tables import (
    DAY,
    make_entry,
    make_event,
    get_parquet_mtimes,
    make_landed_file,
    make_snapshot,
    merge_event_tables,
    make_example_event,
)
from tickmend.jobs import loading, reconciliation
from tickmend.plans.series_store import (
    QUALITY_TABLE,
    SERIES_TABLES,
    SKIPPED_EVENTS_TABLE,
)

OTHER_DAY = DAY.replace(day=11)
DISTANT_EVENT_ID = 1_000_000


def read_days_without_spark(warehouse, table):
    """Return the feed_day of every row, read with PyArrow to check what non-Spark readers see."""
    return (
        ds.dataset(warehouse.path(table.name), partitioning="hive")
        .to_table()["feed_day"]
        .to_pylist()
    )


def test_rescheduled_or_unscheduled_event_leaves_no_stale_rows(
    spark, tables, settings, warehouse
):
    for day in (DAY, OTHER_DAY):
        data_dir = tables(
            **make_example_event() | {"event_schedule": [make_event(1, feed_day=day)]}
        )
        assert_rows_equal(
            reconciliation.reconcile_events(spark, data_dir, settings),
            [(1, "reconciled", 9, 3, 302, 100)],
        )
        assert read_days_without_spark(warehouse, SERIES_TABLES["B"]) == [str(day)] * 9
        assert read_days_without_spark(warehouse, QUALITY_TABLE) == [str(day)]
    unscheduled_df = reconciliation.reconcile_events(
        spark, tables(**make_example_event() | {"event_schedule": []}), settings
    )
    assert_rows_equal(unscheduled_df, [(1, "unknown_event", 0, 0, None, None)])
    assert [
        len(read_days_without_spark(warehouse, table))
        for table in (*SERIES_TABLES.values(), QUALITY_TABLE, SKIPPED_EVENTS_TABLE)
    ] == [0, 0, 0, 1]


def test_only_events_with_new_late_ticks_are_merged(spark, tables, settings, warehouse):
    def make_late_snapshot(event_id, seconds):
        return make_snapshot(
            event_id, "B", seconds, [30000, 9000, 6000], 45000, collected=5000
        )

    rows = merge_event_tables(
        make_example_event(1), make_example_event(DISTANT_EVENT_ID)
    )
    rows["amount_ticks"] += make_late_snapshot(1, 200)
    assert {
        row.event_id
        for row in reconciliation.merge_late_ticks(
            spark, tables(**rows), settings
        ).collect()
    } == {1}
    first_event_mtimes = get_parquet_mtimes(
        f"{warehouse.path(SERIES_TABLES['B'].name)}/feed_day={DAY}/event_bucket=0"
    )

    # Event 1 is no longer in the schedule, so reconciling it again would delete its series.
    rows["amount_ticks"] += make_late_snapshot(DISTANT_EVENT_ID, 200)
    rows["event_schedule"] = [make_event(DISTANT_EVENT_ID, feed_day=OTHER_DAY)]
    changes_df = reconciliation.merge_late_ticks(spark, tables(**rows), settings)
    assert_rows_equal(
        changes_df.select("event_id", "change_kind"), [(DISTANT_EVENT_ID, "insert")] * 3
    )
    assert (
        sorted(read_days_without_spark(warehouse, SERIES_TABLES["B"]))
        == [str(DAY)] * 12 + [str(OTHER_DAY)] * 12
    )
    assert (
        first_event_mtimes
        and first_event_mtimes.items() <= get_parquet_mtimes(warehouse.root).items()
    )


def test_already_loaded_files_are_not_reparsed(spark, tables, settings):
    def make_files(first_id, n_records):
        amounts_csv = "updateTime,updateTimeOffset,listeCombinaisons\n" + (
            "0,0,\"{'combinaison': [1], 'totaltransaction_value': 5}\"\n" * n_records
        )
        rates_csv = "return_rate,dateMajDirect\n" + "2.5,0\n" * n_records
        return [
            make_landed_file(first_id, "amounts", "a.csv", amounts_csv),
            make_landed_file(first_id + 1, "rates", "a.csv", rates_csv),
        ]

    # Reparsing the old files would yield more records. The new rate file takes its offset from the old amounts.
    first_dir = tables(landing_files=make_files(1, 1))
    second_dir = tables(landing_files=[*make_files(1, 5), make_files(3, 2)[1]])
    for job, counts in (
        (loading.load_amount_ticks, [1, 1]),
        (loading.load_rate_ticks, [1, 3]),
    ):
        timestamped_dfs = (
            job(spark, data_dir, settings).dropna(subset="update_time")
            for data_dir in (first_dir, second_dir)
        )
        assert [df.count() for df in timestamped_dfs] == counts
