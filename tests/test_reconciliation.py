"""Tests for reconciliation, using events small enough to verify by hand."""

from dataclasses import replace
from itertools import groupby

from tests import brute_force
from tests.compare import assert_rows_equal, connect_duckdb
from tests.tables import (
    DAY,
    time_at,
    make_entry,
    make_event,
    make_flag_poll,
    make_snapshot,
    merge_event_tables,
    make_example_event,
)
from tickmend.jobs import features, reconciliation, ticks
from tickmend.jobs.definitions import read_sql_definition
from tickmend.plans.series_store import (
    QUALITY_TABLE,
    SERIES_TABLES,
    SKIPPED_EVENTS_TABLE,
    UNUSABLE_TICKS_TABLE,
)
from tickmend.settings import CountdownGrid


def make_estimate_rows(estimates_by_second):
    return [
        (time_at(second), *member)
        for second, values in estimates_by_second.items()
        for member in enumerate(values, 1)
    ]


def test_events_are_fully_stored_or_skipped_and_overwritten_on_rerun(
    spark, tables, settings, warehouse
):
    def read_estimates(table):
        return warehouse.read(table).select("update_time", "num_service", "estimate")

    data_dir = tables(
        **merge_event_tables(
            make_example_event(1),
            make_example_event(2) | {"event_schedule": []},
            make_example_event(3) | {"flag_polls": []},
            make_example_event(4)
            | {
                "flag_polls": [
                    make_flag_poll(4, 170, True),
                    make_flag_poll(4, 190, None),
                ]
            },
            make_example_event(5)
            | {"amount_ticks": make_snapshot(5, "B", None, [100], 100)},
            make_example_event(6)
            | {"amount_ticks": make_snapshot(6, "B", 0, [100], 100)},
        )
    )
    skip_reasons = list(
        enumerate(
            ["unknown_event", "no_flags", "never_closed", "no_pool_b", "no_pool_a"], 2
        )
    )
    outcomes = [
        (1, "reconciled", 9, 3, 302, 100),
        *((*reason, 0, 0, None, None) for reason in skip_reasons),
    ]
    assert_rows_equal(
        reconciliation.reconcile_events(spark, data_dir, settings), outcomes
    )
    assert_rows_equal(
        read_estimates(SERIES_TABLES["B"]),
        make_estimate_rows({0: (50, 30, 20), 60: (100, 60, 40), 180: (200, 60, 42)}),
    )
    assert_rows_equal(
        read_estimates(SERIES_TABLES["A"]), make_estimate_rows({64: (40, 36, 24)})
    )
    timing = (time_at(160), time_at(190), time_at(170), time_at(0))
    coverage = (4, 3, 0.0, 2, 4, 4, 1, 0, 0, 2, 2, 1, 1)
    pool_metrics = (302, 2, 2 / 602, 1, 0, 0, 3, 100, 0, 0.0, 0, 0, 0, 1)
    assert_rows_equal(
        warehouse.read(QUALITY_TABLE),
        [(DAY, 1, "option_type_B", *timing, *coverage, *pool_metrics)],
    )
    assert_rows_equal(
        warehouse.read(UNUSABLE_TICKS_TABLE).select("event_id", "reason"),
        [(5, "no_time")],
    )

    reconciliation.reconcile_events(
        spark, tables(**make_example_event(1) | {"flag_polls": []}), settings
    )
    assert [
        warehouse.read(table).count()
        for table in (*SERIES_TABLES.values(), QUALITY_TABLE, UNUSABLE_TICKS_TABLE)
    ] == [0, 0, 0, 1]
    assert_rows_equal(
        warehouse.read(SKIPPED_EVENTS_TABLE).drop("feed_day"),
        [(1, "no_flags"), *skip_reasons],
    )


def test_dip_tolerance_is_configurable(spark, tables, settings):
    series_df = reconciliation.reconcile_pool_b(
        spark, tables(**make_example_event()), replace(settings, dip_tolerance=0.03)
    )
    assert_rows_equal(
        series_df.filter("num_service = 2").select("estimate"), [(30,), (60,), (58,)]
    )


def test_earliest_match_can_differ_from_nearest(spark, tables):
    seconds_by_pool = {"B": (89.999999, 90, 99, 101, 110, 110.000001), "A": (100, 300)}
    amount_ticks = [
        tick
        for pool in seconds_by_pool
        for second in seconds_by_pool[pool]
        for tick in make_snapshot(1, pool, second, [1, 1], 2)
    ]
    matches_df = ticks.match_pool_snapshots(spark, tables(amount_ticks=amount_ticks))
    assert_rows_equal(
        matches_df,
        [
            (1, time_at(100), 4, time_at(90), time_at(99)),
            (1, time_at(300), 0, None, None),
        ],
    )


def test_resampling_extrapolates_first_segment_and_returns_null_outside_span(
    spark, tables, settings, warehouse
):
    data_dir = tables(
        event_schedule=[make_event(1), make_event(2)],
        roster_entries=[make_entry(1, 1), make_entry(2, 1)],
        flag_polls=[
            make_flag_poll(1, 100.9, True),
            make_flag_poll(1, 120, False),
            make_flag_poll(2, 200, False),
        ],
        amount_ticks=[
            *make_snapshot(1, "B", 0.5, [0], 100),
            *make_snapshot(1, "B", 80.1, [7000], 7000),
            *make_snapshot(1, "B", 80.9, [8000], 8000),
            *make_snapshot(1, "B", 90, [50000], 50000),
            *make_snapshot(2, "B", 130, [100], 100),
        ],
    )
    grid = CountdownGrid(nearest=30, furthest=140, min_step=35, widening=0)
    resampled_df = features.resample_countdown(
        spark, data_dir, replace(settings, countdown=grid)
    )
    amounts = {1: (69.0, 34.0, -1.0, None), 2: (None,) * 4}
    assert_rows_equal(
        resampled_df,
        [
            (event_id, 1, *point)
            for event_id in amounts
            for point in zip(grid.labels(), amounts[event_id])
        ],
    )
    wide_df = spark.read.parquet(warehouse.path("countdown_amounts"))
    assert_rows_equal(
        wide_df.select("time_30", "time_65", "time_100", "time_135"), amounts.values()
    )


def test_backward_repair_matches_brute_force_reference(spark, rough_dir, max_key_rows):
    assert brute_force.repair_dips_backward_reference([1000, 1100, 900], 500) == [
        1000,
        900,
        900,
    ]
    valid_estimates = (
        connect_duckdb(rough_dir)
        .sql(read_sql_definition("impute_pool_b"))
        .filter("kept AND estimate IS NOT NULL")
    )
    rows = sorted(
        valid_estimates.select(
            "event_id, num_service, update_time, estimate"
        ).fetchall()
    )
    member_series = (list(series) for _, series in groupby(rows, lambda row: row[:2]))
    repaired = (
        value
        for series in member_series
        for value in brute_force.repair_dips_backward_reference(
            [row[3] for row in series], 500
        )
    )
    max_key_rows(3000)
    assert_rows_equal(
        reconciliation.repair_dips_backward(spark, rough_dir),
        [(*row, next(repaired)) for row in rows],
    )
