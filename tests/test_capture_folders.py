"""Test the per-event output files written by live capture. All polls are synthetic."""

from pathlib import Path

from tests.tables import make_event, make_poll
from tickmend.jobs import live

RATES = {"return_ratesentity": [{"num_service": 1}]}


def test_capture_writes_one_file_per_event(spark, tables, settings, warehouse):
    polls = [make_poll(n, "rates", n, RATES, event_id=n % 3) for n in range(9)]
    live.live_capture(
        spark,
        tables(event_schedule=[make_event(n) for n in range(3)], live_polls=polls),
        settings,
    )
    files = [
        path
        for path in Path(warehouse.path("captured_rates")).rglob("*")
        if path.is_file()
    ]
    assert sorted(path.parent.name for path in files) == [
        f"event_id={n}" for n in range(3)
    ]
