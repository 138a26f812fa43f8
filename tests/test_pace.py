"""Tests for detecting gaps in the live feeds relative to the polling plan. All polls are synthetic."""

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.tables import time_at, make_event, make_poll
from tickmend.jobs import monitoring
from tickmend.jobs.definitions import read_sql_definition
from tickmend.session import stage

CLOSED_PAYLOAD = {"operations": [{"available_flag": False}]}
# Poll every 100 s from the start, every 10 s from 200 s, pause at 300 s, then poll every second from 400 s.
POLLING_PLAN = [(0, 100.0), (200, 5.0), (200, 10.0), (300, 0.0), (400, 1.0)]
PHASES = [
    {"phase_no": n, "offset_s": offset, "repetition_s": interval}
    for n, (offset, interval) in enumerate(POLLING_PLAN)
]


@pytest.mark.parametrize("key_rows", [1000, 4])
def test_counts_missed_polls_across_phases_until_close(
    spark, tables, max_key_rows, key_rows
):
    rate_poll_seconds = [-500, 0, 100, 100, 230, 244.999, 259.999, 300, 400, 402, 900]
    polls = [
        make_poll(n, "rates", second, None)
        for n, second in enumerate(rate_poll_seconds)
    ]
    polls += [
        make_poll(20, "amounts", 404, {}),
        make_poll(21, "amounts", 410, {}),
        make_poll(22, "status", 410, CLOSED_PAYLOAD),
    ]
    polls += [
        make_poll(30 + 2 * event_id + n, "rates", 900 * n, {}, event_id)
        for event_id in (2, 3)
        for n in (0, 1)
    ]
    schedule = [make_event(1, start_time=time_at(0)), make_event(2, start_time=None)]
    data_dir = tables(
        event_schedule=schedule, live_polls=polls + polls[:5], poll_phases=PHASES
    )
    max_key_rows(key_rows)
    gaps_df = stage(monitoring.poll_gaps(spark, data_dir))
    expected = [
        ("rates", 100, 230, True, 2, 3),
        ("rates", 244.999, 259.999, True, 2, 1),
        ("rates", 259.999, 300, True, 3, 3),
        ("rates", 400, 402, True, 4, 1),
        ("rates", 402, 410, False, 4, 7),
        ("amounts", 404, 410, True, 4, 5),
    ]
    assert_rows_equal(
        gaps_df,
        [
            (1, feed, time_at(start), time_at(end), *rest)
            for feed, start, end, *rest in expected
        ],
    )
    assert_matches_sql(
        gaps_df, connect_duckdb(data_dir), read_sql_definition("poll_gaps")
    )


def test_reports_no_gaps_without_polling_plan(spark, tables):
    data_dir = tables(
        event_schedule=[make_event(1)],
        live_polls=[make_poll(1, "rates", 0, {}), make_poll(2, "rates", 900, {})],
    )
    assert monitoring.poll_gaps(spark, data_dir).isEmpty()
