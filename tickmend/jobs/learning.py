"""Jobs that train on the events before `settings.train_before` and score the rest.

Each job saves its model, scores with the saved copy and appends its holdout metrics to the `model_reports` table.
"""

from pyspark.sql import DataFrame, SparkSession

from tickmend.models import attention, backtest, closing_share, outcomes, policy
from tickmend.plans.feeds import Feeds
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sinks.warehouse import Warehouse
from tickmend.sources.tables import InputTables


def predict_win_probability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each holdout entrant's win probability, normalised to sum to 1 per event."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, settings.output)
    return outcomes.predict_win_probabilities(
        inputs["roster_entries"], inputs["event_schedule"], warehouse, settings
    )


def predict_member_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each holdout entrant's probabilities of a win, a top-three finish and no result."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, settings.output)
    return outcomes.predict_outcome_probabilities(
        inputs["roster_entries"], inputs["event_schedule"], warehouse, settings
    )


def backtest_picks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Run a monthly walk-forward backtest that compares the payout of each event's pick with its favourite's."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, settings.output)
    return backtest.run_backtest(
        inputs["roster_entries"],
        inputs["event_schedule"],
        inputs["payouts"],
        warehouse,
        settings,
    )


def forecast_closing_share(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each member's closing share of pool B as of `settings.forecast_lead_s` seconds before the start."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, settings.output)
    tables = (
        inputs[name] for name in ("amount_ticks", "event_schedule", "roster_entries")
    )
    return closing_share.forecast_closing_shares(*tables, warehouse, settings)


def learn_decision_policy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train a policy that either picks a member or waits, and apply it at each countdown step of the holdout events."""
    inputs = InputTables(spark, data_dir)
    return policy.train_policy(
        Feeds.read(inputs),
        inputs["payouts"],
        Warehouse(spark, settings.output),
        settings,
    )


def learn_history_attention(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Learn attention weights over each subject's prior events for predicting its next event."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, settings.output)
    return attention.train_attention(
        inputs["roster_entries"], inputs["event_schedule"], warehouse, settings
    )
