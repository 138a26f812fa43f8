"""Walk-forward backtest of the win model: compare a one-unit bet on its pick in every event with backing the favourite.

History is split into periods of whole months. Each period is scored by a model trained only on earlier months, and no
feature uses a result, so the picks are free of look-ahead bias.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, col, expr, lit, month, trunc, year

from tickmend.functions.numbers import finite_or_null
from tickmend.models import outcomes
from tickmend.models.store import ModelRun
from tickmend.operators.frames import union_all
from tickmend.plans.decisions import with_reward
from tickmend.session import run_concurrently, stage
from tickmend.settings import Settings
from tickmend.sinks.warehouse import Table, Warehouse

PICKS = Table(
    "backtest_picks",
    """event_id bigint, feed_day date, pick_id bigint, pick_probability double, pick_won boolean, pick_reward double,
    favourite_id bigint, favourite_won boolean, favourite_reward double""",
    ["event_id"],
)
# One row per month and `choice` ('pick' or 'favourite'). A bet is settled if its event has any payout.
MONTHS = Table(
    "backtest_months",
    "month date, choice string, n_bets bigint, n_wins bigint, n_settled bigint, total_reward double",
    ["month"],
    partition_by=["choice"],
)


def run_backtest(
    roster: DataFrame,
    schedule: DataFrame,
    payouts: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
) -> DataFrame:
    """Write the pick, favourite and their rewards for each decided event in the backtest, along with monthly totals."""
    entrants = outcomes.prepare_staged_entrants(
        roster, schedule, settings, "num_service", "metric_a_return_rate"
    )
    bets = stage(
        with_reward(
            _select_bets(
                _score_walk_forward(
                    entrants.filter("n_winners > 0"), warehouse, settings
                )
            ),
            payouts,
        )
    )

    def get_bets(choice: str) -> DataFrame:
        aliases = {
            "entity_id": "id",
            "win_probability": "probability",
            "won": "won",
            "reward": "reward",
        }
        columns = (f"{column} AS {choice}_{alias}" for column, alias in aliases.items())
        return bets.filter(col("choice") == choice).selectExpr(
            "event_id", "feed_day", *columns
        )

    monthly_totals = bets.groupBy(
        trunc("feed_day", "month").alias("month"), "choice"
    ).agg(
        expr("count(*) AS n_bets"),
        expr("count_if(won) AS n_wins"),
        expr("count(reward) AS n_settled"),
        expr("coalesce(sum(reward), 0) AS total_reward"),
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_all(
            PICKS,
            get_bets("pick").join(
                get_bets("favourite"), ["event_id", "feed_day"], "left"
            ),
        ),
        lambda: warehouse.replace_all(MONTHS, monthly_totals),
    )
    return warehouse.read(PICKS)


def _score_walk_forward(
    entrants: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Add `win_probability` to each period's entrants, using a model trained on the data before that period."""
    first_month = lit(settings.backtest_from.replace(day=1))
    period_months = settings.retrain_months
    month_offset = (
        (year("feed_day") - year(first_month)) * 12
        + month("feed_day")
        - month(first_month)
    )
    test_df = entrants.filter(month_offset >= 0).withColumn(
        "period", add_months(first_month, month_offset - month_offset % period_months)
    )

    def score_period(start: date) -> DataFrame:
        flagged_df = entrants.withColumn("is_past", col("feed_day") < start)
        model = outcomes.fit_win_model(
            flagged_df, ModelRun(f"backtest_{start:%Y_%m}", warehouse)
        )
        return stage(
            outcomes.with_win_probability(test_df.filter(col("period") == start), model)
        )

    scoring_jobs = (
        partial(score_period, start)
        for (start,) in test_df.select("period").distinct().collect()
    )
    empty_df = test_df.limit(0).withColumn("win_probability", lit(0.0))
    return union_all([empty_df, *run_concurrently(warehouse.spark, *scoring_jobs)])


def _select_bets(scored_df: DataFrame) -> DataFrame:
    """Return one row per event and `choice`: the most probable entrant and, if any is quoted, the lowest-rate one."""
    entrant_struct = "struct(entity_id, num_service, win_probability, class = 0 AS won)"
    return (
        scored_df.withColumn("rate", finite_or_null(col("metric_a_return_rate")))
        .groupBy("event_id", "feed_day")
        .agg(
            expr(
                f"min_by({entrant_struct}, struct(-win_probability, entity_id)) AS pick"
            ),
            expr(
                f"min_by({entrant_struct}, struct(rate, entity_id)) FILTER (WHERE rate > 0) AS favourite"
            ),
        )
        .selectExpr(
            "*", "stack(2, 'pick', pick, 'favourite', favourite) AS (choice, entrant)"
        )
        .filter("entrant IS NOT NULL")
        .select("event_id", "feed_day", "choice", "entrant.*")
    )
