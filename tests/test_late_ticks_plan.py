"""Test the query plan for reconciling late ticks in a skewed event."""

from tests.compare import assert_rows_equal
from tests.tables import time_at, make_entry, make_event, make_snapshot
from tickmend.jobs import reconciliation
from tickmend.plans import reconcile


def test_skewed_event_is_repartitioned_before_grouping_by_snapshot(
    spark, tables, settings, max_key_rows, monkeypatch
):
    plans = []
    original_by_snapshot = reconcile.by_snapshot

    def record_plan_and_group(ticks_df):
        plans.append(
            ticks_df._jdf.queryExecution().optimizedPlan().toString().splitlines()[0]
        )
        return original_by_snapshot(ticks_df)

    monkeypatch.setattr(reconcile, "by_snapshot", record_plan_and_group)
    max_key_rows(20)
    on_time_ticks = [
        tick
        for n in range(1, 21)
        for tick in make_snapshot(1, "B", n, [100 * n], 100 * n)
    ]
    data_dir = tables(
        event_schedule=[make_event(1)],
        roster_entries=[make_entry(1, 1)],
        flag_polls=[
            {"event_id": 1, "polled_at": time_at(190), "available_flag": False}
        ],
        amount_ticks=on_time_ticks
        + make_snapshot(1, "B", 30, [3000], 3000, collected=9000),
    )
    assert_rows_equal(
        reconciliation.merge_late_ticks(spark, data_dir, settings),
        [(1, time_at(30), 1, "insert", None, 30)],
    )
    assert all(plan.startswith("RepartitionByExpression") for plan in plans)
    assert sum("update_time" in plan for plan in plans) == 1
