"""Tests for the physical plan that aggregates the ticks of a long series into snapshots."""

from tests.tables import make_snapshot
from tickmend.jobs import ticks
from tickmend.operators.series import Series


def test_long_series_is_repartitioned_before_aggregation(
    spark, tables, max_key_rows, monkeypatch
):
    plans, original_cut = [], Series.cut

    def capture_plan_and_cut(series, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_cut(series, df)

    monkeypatch.setattr(Series, "cut", capture_plan_and_cut)
    max_key_rows(30)
    data_dir = tables(
        amount_ticks=[
            tick
            for n in range(20)
            for tick in make_snapshot(1, "B", n, [n, 2 * n], 3 * n)
        ]
    )
    result_df = ticks.peel_falling_snapshots(spark, data_dir).select(
        "n_members", "removed_in_round"
    )
    assert result_df.collect() == [(2, None)] * 20
    (plan,) = plans
    assert "Aggregate" not in plan.partition("Exchange hashpartitioning")[2]
