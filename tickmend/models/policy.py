"""Optimal stopping policy that decides which member to pick, and when, in each event's countdown to its start.

At every step the policy either picks one member, which ends the episode, or waits; waiting to the end earns 0. A pick
earns its pool B payout minus the stake. For training, the reward is shaped by the subsequent change in the member's
share, so a pick made before the share rises is worth more than one made afterwards.

A regression estimates the value of each pick from the ticks and quotes known at its step. The value of waiting is
computed by backward induction over the step-to-step transitions of the best pick's value in historical events.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, floor, lit, struct, transform

from tickmend.functions.feed import is_active, rate_weight
from tickmend.functions.times import seconds_between
from tickmend.models.store import ModelRun, build_training_set, with_features
from tickmend.operators.frames import look_up
from tickmend.operators.series import estimate_num_tasks
from tickmend.plans.decisions import (
    KNOWN_SHARE_SQL,
    by_step,
    build_known_spans,
    with_reward,
)
from tickmend.plans.feeds import Feeds
from tickmend.plans.reconcile import MEMBER
from tickmend.session import stage
from tickmend.settings import Settings
from tickmend.sinks.warehouse import Table, Warehouse

REWARD_SHAPING_WEIGHT = 0.25
DECISIONS = Table(
    "policy_decisions",
    """event_id bigint, seconds_before int, num_service int, pick_value double, wait_value double, action string,
    feed_day date""",
    ["event_id", "seconds_before"],
)
# Expected gain from waiting instead of taking the best pick, per step and pick-value bucket (`grade`).
WAITING_GAINS = Table(
    "policy_waiting",
    "version string, seconds_before int, grade int, gain double",
    ["seconds_before", "grade"],
    partition_by=["version"],
)

# `value` is the log ratio of the quoted share to the current share; `left` is the remaining fraction of the countdown.
PICK_FEATURES = (
    "value",
    "value * left",
    "momentum",
    "share",
    "left",
    "int(known_share IS NULL)",
)
# Number of buckets for pick values from -1 to 1; the first and last buckets are open-ended.
_NUM_GRADES = 20
# A task buffers its picks in this many concurrent sorts: by step, by member, and by step again to select the best.
_SORTS_PER_PICK = 3
_EPISODE_WINDOW = "OVER (PARTITION BY event_id ORDER BY seconds_before DESC)"


def _prepare_entrants(
    feeds: Feeds, payouts: DataFrame, step_labels: Sequence[int]
) -> DataFrame:
    """Return one row per active member with its `quotes`, its `reward` and the `spans` of its known amounts.

    The spans cover the `n_played` steps from the event's first known tick onward. The amount is null until the
    member's own first tick.
    """
    known_spans = stage(
        build_known_spans(feeds.amounts, feeds.schedule, feeds.roster, step_labels)
        .groupBy(*MEMBER)
        .agg(
            expr("max(n_steps) AS n_known"),
            expr("collect_list(struct(n_steps, n_later, known.tick.amount)) AS spans"),
        )
    )
    quote = struct(
        col("metric_a_time").alias("at"),
        rate_weight(col("metric_a_return_rate")).alias("weight"),
    )
    active_members = feeds.roster.filter(is_active() & col("num_service").isNotNull())
    null_span_sql = "struct(n_played AS n_steps, coalesce(n_known, 0) AS n_later, bigint(NULL) AS amount)"

    def with_lead_time(raw_quote: Column) -> Column:
        lead = floor(seconds_between(raw_quote["at"], col("start_time"))).cast("bigint")
        return struct(lead.alias("lead"), raw_quote["weight"].alias("weight"))

    return (
        known_spans.groupBy("event_id")
        .agg(expr("max(n_known) AS n_played"))
        .join(feeds.schedule.select("event_id", "feed_day", "start_time"), "event_id")
        .join(
            active_members.groupBy(*MEMBER).agg(collect_set(quote).alias("quotes")),
            "event_id",
        )
        .transform(with_reward, payouts)
        .join(known_spans.hint("merge"), MEMBER, "left")
        .withColumn("quotes", transform("quotes", with_lead_time))
        .withColumn(
            "spans", expr(f"concat(array({null_span_sql}), coalesce(spans, array()))")
        )
    )


def _build_pick_candidates(
    entrants: DataFrame, step_labels: Sequence[int]
) -> DataFrame:
    """Return one row per entrant and step, with the pick features. `entrants` must be staged and hold complete events.

    Rows are repartitioned by event before being exploded into steps. The much larger exploded result is then never
    shuffled, and is cheaper to recompute than to persist.
    """
    (n_picks,) = entrants.selectExpr("coalesce(sum(n_played), 0)").first()
    known_quotes_sql = "filter(quotes, quote -> quote.lead >= seconds_before)"
    step_window = "OVER (PARTITION BY event_id, seconds_before)"
    member_window = "PARTITION BY event_id, num_service ORDER BY seconds_before DESC"
    closing_level = f"last(level) OVER ({member_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return (
        entrants.repartition(
            estimate_num_tasks(entrants.sparkSession, _SORTS_PER_PICK * n_picks),
            "event_id",
        )
        .selectExpr("* EXCEPT (spans)", "inline(spans)")
        .transform(by_step, step_labels)
        .selectExpr("*", f"array_max({known_quotes_sql}.weight) AS weight")
        .selectExpr(
            "*",
            KNOWN_SHARE_SQL,
            f"try_divide(weight, sum(weight) {step_window}) AS quoted_share",
        )
        .selectExpr("*", "least(greatest(known_share, 0D), 1D) AS share")
        .selectExpr("*", "ln(share + 0.01) AS level")
        .selectExpr(
            *MEMBER,
            "feed_day",
            "seconds_before",
            "known_share",
            "share",
            f"seconds_before / {step_labels[-1]} AS left",
            "ln(quoted_share + 0.01) - level AS value",
            f"level - avg(level) OVER ({member_window}) AS momentum",
            "reward AS profit",
            f"reward + {REWARD_SHAPING_WEIGHT} * ({closing_level} - level) AS reward",
        )
    )


def _compute_waiting_gains(states: DataFrame, step_labels: Sequence[int]) -> pa.Table:
    """Compute the gain from waiting by backward induction over the transitions between grades.

    At most `len(step_labels) * _NUM_GRADES ** 2` transitions are collected to the driver.
    """
    transitions = (
        states.selectExpr(
            "*", f"coalesce(lead(grade) {_EPISODE_WINDOW}, grade) AS next_grade"
        )
        .groupBy("seconds_before", "grade", "next_grade")
        .agg(F.count("*"), F.sum("pick_value"))
    )
    # A weak prior (a self-transition, valued at the grade's midpoint) covers states that were never observed.
    counts = np.tile(1e-9 * np.eye(_NUM_GRADES), (len(step_labels), 1, 1))
    sums = np.tile(
        1e-9 * ((2 * np.arange(_NUM_GRADES) + 1) / _NUM_GRADES - 1),
        (len(step_labels), 1),
    )
    for label, grade, next_grade, count, total in transitions.collect():
        counts[step := step_labels.index(label), grade, next_grade] += count
        sums[step, grade] += total
    gains = np.empty_like(sums)
    state_values = np.zeros(_NUM_GRADES)
    for step, visits in enumerate(counts.sum(axis=2)):
        pick_values = sums[step] / visits
        wait_values = counts[step] @ state_values / visits
        gains[step], state_values = wait_values - pick_values, np.maximum(
            pick_values, wait_values
        )
    steps, grades = np.indices(gains.shape, np.int32).reshape(2, -1)
    return pa.table(
        {
            "seconds_before": np.array(step_labels, np.int32)[steps],
            "grade": grades,
            "gain": gains.ravel(),
        }
    )


def train_policy(
    feeds: Feeds, payouts: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Train the policy and store the best member, pick value, wait value and action for each step of held-out events.

    The action is 'wait' or 'pick', and 'hold' once the pick has been made.
    """
    step_labels = settings.countdown.labels()
    run = ModelRun("decision_policy", warehouse)
    entrants = stage(_prepare_entrants(feeds, payouts, step_labels))
    is_before_cutoff = col("feed_day") < settings.train_before
    is_training_row = is_before_cutoff & col("reward").isNotNull()
    regression = LinearRegression(regParam=0.01, solver="normal")
    training_picks = _build_pick_candidates(
        entrants.filter(is_before_cutoff), step_labels
    ).filter(is_training_row)
    pick_model = run.fit(
        regression, build_training_set(training_picks, PICK_FEATURES, "reward")
    )
    grade_sql = f"int(least(greatest(floor((pick_value + 1) / 2 * {_NUM_GRADES}), 0), {_NUM_GRADES - 1}))"
    states = stage(
        pick_model.transform(
            with_features(_build_pick_candidates(entrants, step_labels), PICK_FEATURES)
        )
        .groupBy("event_id", "feed_day", "seconds_before")
        .agg(
            expr(
                "max(struct(round(prediction, 9) AS pick_value, num_service, profit, reward)) AS best"
            ),
            expr("max(struct(share, num_service, profit, reward)) AS favourite"),
        )
        .selectExpr("* EXCEPT (best)", "best.*")
        .selectExpr("*", f"{grade_sql} AS grade")
    )
    gains = warehouse.spark.createDataFrame(
        _compute_waiting_gains(states.filter(is_training_row), step_labels)
    )
    warehouse.append(WAITING_GAINS, gains.withColumn("version", lit(run.version)))

    saved_gains = warehouse.read(WAITING_GAINS).filter(col("version") == run.version)
    action = f"CASE WHEN count_if(picks) {_EPISODE_WINDOW} > int(picks) THEN 'hold' WHEN picks THEN 'pick' ELSE 'wait' END"
    decisions = stage(
        look_up(
            states.filter(~is_before_cutoff), saved_gains, ["seconds_before", "grade"]
        )
        .selectExpr("*", "greatest(pick_value + round(gain, 9), 0D) AS later_value")
        .selectExpr(
            "*", f"if(seconds_before = {step_labels[0]}, 0D, later_value) AS wait_value"
        )
        .selectExpr("*", "pick_value > wait_value AS picks")
        .selectExpr("*", f"{action} AS action")
    )
    warehouse.replace_all(DECISIONS, decisions)
    episodes = (
        decisions.filter("reward IS NOT NULL")
        .groupBy("event_id")
        .agg(
            expr("sum(if(action = 'pick', profit, 0)) AS profit"),
            expr("sum(if(action = 'pick', reward, 0)) AS reward"),
            expr("min_by(favourite, seconds_before) AS favourite"),
        )
    )
    run.report(
        episodes,
        profit=("profit", "favourite.profit"),
        reward=("reward", "favourite.reward"),
    )
    return warehouse.read(DECISIONS).drop("feed_day")
