"""Tests for what decision policy training materializes and shuffles."""

from pyspark.sql import DataFrameWriter

from tests.tables import make_example_event
from tickmend.jobs import learning


def test_per_step_member_rows_are_not_materialized_or_shuffled(
    spark, tables, settings, monkeypatch
):
    staged_dfs = []
    original_write = DataFrameWriter.parquet

    def capture_df_and_write(writer, path):
        staged_dfs.append(writer._df)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_df_and_write)
    n_steps = learning.learn_decision_policy(
        spark, tables(**make_example_event()), settings
    ).count()
    assert max(df.count() for df in staged_dfs) == n_steps > 3
    scored_df = next(df for df in staged_dfs if "pick_value" in df.columns)
    assert (
        "Exchange"
        not in scored_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Generate")[0]
    )
