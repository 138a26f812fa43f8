"""Point-in-time states of each event before its scheduled start, for training and evaluating decision policies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    size,
    split,
)

from tickmend.functions.feed import in_pools, member_numbers, tick_rank_sql
from tickmend.functions.numbers import finite_or_null
from tickmend.functions.times import seconds_between
from tickmend.operators.frames import look_up
from tickmend.plans.panels import filter_member_amounts, get_roster_members
from tickmend.plans.reconcile import MEMBER
from tickmend.sinks.warehouse import Table

STATES = Table(
    "decision_states",
    """event_id bigint, num_service int, seconds_before int, update_time timestamp_ntz, amount bigint,
    known_share double, reward double, feed_day date""",
    [*MEMBER, "seconds_before"],
)
KNOWN_SHARE_SQL = "try_divide(amount, sum(amount) OVER (PARTITION BY event_id, seconds_before)) AS known_share"


def _labels_array(labels: Sequence[int]) -> Column:
    return split(lit(",".join(map(str, labels))), ",").cast("array<int>")


def build_known_spans(
    amounts: DataFrame, schedule: DataFrame, roster: DataFrame, labels: Sequence[int]
) -> DataFrame:
    """Return each active member's latest `known` pool B tick, one row per validity span `labels[n_later:n_steps]`.

    A tick is known once both its update time and its collection time have passed. Ticks are first reduced to the
    top-ranked one per step at which they become known, so the grid size bounds the window partitions regardless of
    how many ticks an event has.
    """
    grid = _labels_array(labels)
    lead_seconds = floor(
        seconds_between(greatest("update_time", "collected_at"), col("start_time"))
    )
    member_window = "OVER (PARTITION BY event_id, num_service ORDER BY n_steps DESC)"
    return (
        look_up(
            filter_member_amounts(amounts, "B"),
            schedule.select("event_id", "feed_day", "start_time"),
            "event_id",
        )
        .filter(col("amount").isNotNull() & (lead_seconds >= labels[0]))
        .groupBy(
            *MEMBER,
            "feed_day",
            least(lead_seconds, lit(labels[-1])).cast("int").alias("lead"),
        )
        .agg(
            expr(
                f"max(struct(update_time, {tick_rank_sql('amount')} AS tick)) AS newest"
            )
        )
        .groupBy(
            *MEMBER,
            "feed_day",
            size(F.filter(grid, lambda label: label <= col("lead"))).alias("n_steps"),
        )
        .agg(expr("max(newest) AS newest"))
        .join(get_roster_members(roster).filter("is_active"), MEMBER, "left_semi")
        .selectExpr(
            "*",
            f"max(newest) {member_window} AS known",
            f"lead(n_steps, 1, 0) {member_window} AS n_later",
        )
    )


def by_step(spans: DataFrame, labels: Sequence[int]) -> DataFrame:
    """Explode `spans` into one row per label that each span covers, with the label as `seconds_before`."""
    span_labels = F.slice(
        _labels_array(labels), expr("n_later + 1"), expr("n_steps - n_later")
    )
    return spans.withColumn("seconds_before", explode(span_labels))


def build_known_states(
    amounts: DataFrame, schedule: DataFrame, roster: DataFrame, labels: Sequence[int]
) -> DataFrame:
    """Return each active member's latest known pool B tick as of each of `labels`, which must be ascending."""
    return (
        by_step(build_known_spans(amounts, schedule, roster, labels), labels)
        .selectExpr(
            *MEMBER,
            "feed_day",
            "seconds_before",
            "known.update_time",
            "known.tick.amount",
        )
        .selectExpr("*", KNOWN_SHARE_SQL)
    )


def with_reward(members: DataFrame, payouts: DataFrame) -> DataFrame:
    """Add `reward`, the net return of a unit stake on the member in pool B. It is null until the event pays out."""
    member_payouts = (
        payouts.filter(in_pools("B") & (finite_or_null(col("payout_rate")) > 0))
        .withColumn("numbers", member_numbers(col("combinaison")))
        .filter("size(numbers) = 1")
        .groupBy("event_id", expr("get(numbers, 0) AS num_service"))
        .agg(expr("max(payout_rate) AS rate"))
    )
    settled_events = member_payouts.selectExpr("event_id", "0D AS no_rate").distinct()
    members_with_rates = members.join(member_payouts, MEMBER, "left").join(
        settled_events, "event_id", "left"
    )
    return members_with_rates.selectExpr(
        *members.columns, "coalesce(rate, no_rate) - 1 AS reward"
    )
