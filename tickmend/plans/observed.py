"""Checks and repairs on the observed ticks of every operation type, without roster filtering or imputation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, expr

from tickmend.functions.feed import PAIR_TYPE, format_combination, in_pools
from tickmend.operators.align import match_times
from tickmend.operators.dips import lift_small_dips
from tickmend.operators.frames import look_up
from tickmend.operators.peel import flag_decreasing_snapshots
from tickmend.operators.series import SkewSplit, run_with_skew_handling, max_before
from tickmend.plans.panels import HAS_ONE_MEMBER
from tickmend.session import stage

OPERATION_KEY = ["event_id", "typeoperation"]
COMBINATION = [*OPERATION_KEY, "combination"]


def flag_stale_snapshots(amounts: DataFrame) -> DataFrame:
    """Return each snapshot's reported total and the previous maximum. `kept` is false if the total is below it."""

    def add_earlier_peak(totals: DataFrame, split: SkewSplit) -> DataFrame:
        return split.series(OPERATION_KEY, "update_time").scan(
            totals, {"earlier_peak": max_before("pool_total")}
        )

    ticks = amounts.filter(
        "typeoperation IS NOT NULL AND update_time IS NOT NULL AND pool_total IS NOT NULL"
    )
    totals = stage(
        ticks.groupBy(*OPERATION_KEY, "update_time").agg(
            expr("max(pool_total) AS pool_total")
        )
    )
    return run_with_skew_handling(totals, OPERATION_KEY, add_earlier_peak).selectExpr(
        "*", "coalesce(pool_total >= earlier_peak, true) AS kept"
    )


def filter_combination_ticks(amounts: DataFrame) -> DataFrame:
    """Return the ticks that have a type, a timestamp, an amount and a complete `combination`."""
    return amounts.filter(
        """typeoperation IS NOT NULL AND update_time IS NOT NULL AND amount IS NOT NULL
        AND size(combinaison) > 0 AND NOT exists(combinaison, member -> member IS NULL)"""
    ).withColumn("combination", format_combination(col("combinaison")))


def repair_amounts(amounts: DataFrame, tolerance: float) -> DataFrame:
    """Return each combination's amount series after one pass of dip repair and after convergence."""

    def repair_dips(ticks: DataFrame, split: SkewSplit) -> DataFrame:
        ticks = split.scatter(ticks, "update_time")
        deduplicated = ticks.groupBy(*COMBINATION, "update_time").agg(
            expr("max(amount) AS amount")
        )
        return lift_small_dips(
            deduplicated, split.series(COMBINATION, "update_time"), "amount", tolerance
        )

    ticks = filter_combination_ticks(amounts).select(
        *COMBINATION, "update_time", "amount"
    )
    return run_with_skew_handling(ticks, COMBINATION, repair_dips).drop("corrections")


def flag_non_monotonic_snapshots(amounts: DataFrame) -> DataFrame:
    """Flag snapshots of single-member ticks with the pass that removes them so that no member's amount decreases."""

    def flag_snapshots(ticks: DataFrame, split: SkewSplit) -> DataFrame:
        snapshots = (
            split.scatter(ticks, "update_time")
            .groupBy(*OPERATION_KEY, "update_time", "member")
            .agg(expr("max(amount) AS amount"))
            .groupBy(*OPERATION_KEY, "update_time")
            .agg(expr("collect_list(struct(member, amount)) AS cells"))
            .selectExpr(
                *OPERATION_KEY,
                "update_time",
                "cells.member AS members",
                "cells.amount AS amounts",
            )
        )
        return flag_decreasing_snapshots(
            snapshots, split.series(OPERATION_KEY, "update_time"), "members", "amounts"
        )

    ticks = amounts.filter(
        f"typeoperation IS NOT NULL AND update_time IS NOT NULL AND amount IS NOT NULL AND {HAS_ONE_MEMBER}"
    ).selectExpr(
        *OPERATION_KEY, "update_time", "get(combinaison, 0) AS member", "amount"
    )
    return run_with_skew_handling(ticks, OPERATION_KEY, flag_snapshots).selectExpr(
        *OPERATION_KEY,
        "update_time",
        "bigint(size(members)) AS n_members",
        "removed_in AS removed_in_round",
    )


def match_snapshots(amounts: DataFrame, tolerance_s: int) -> DataFrame:
    """For each pool A timestamp, count the pool B timestamps within the tolerance and find the earliest and nearest."""

    def match_pool_times(times: DataFrame, split: SkewSplit) -> DataFrame:
        return match_times(
            times,
            split,
            "update_time",
            asks="in_a",
            offers="in_b",
            tolerance_s=tolerance_s,
        )

    ticks = amounts.filter(in_pools("B", "A")).filter("update_time IS NOT NULL")
    pool_flags = bool_or(in_pools("A")).alias("in_a"), bool_or(in_pools("B")).alias(
        "in_b"
    )
    return run_with_skew_handling(
        stage(ticks.groupBy("event_id", "update_time").agg(*pool_flags)),
        ["event_id"],
        match_pool_times,
    )


def top_pairs(amounts: DataFrame, count: int) -> DataFrame:
    """Return all ticks of each event's top `count` ordered member pairs, ranked by peak amount."""
    pair_key = ["event_id", "first_member", "second_member"]
    ticks = (
        amounts.filter(f"typeoperation = '{PAIR_TYPE}' AND size(combinaison) = 2")
        .selectExpr(
            "*",
            "get(combinaison, 0) AS first_member",
            "get(combinaison, 1) AS second_member",
        )
        .dropna(subset=pair_key)
    )
    rank_sql = "row_number() OVER (PARTITION BY event_id ORDER BY peak_amount DESC, first_member, second_member)"
    top_ranked_pairs = (
        ticks.filter("amount IS NOT NULL")
        .groupBy(*pair_key)
        .agg(expr("max(amount) AS peak_amount"))
        .selectExpr("*", f"{rank_sql} AS pair_rank")
        .filter(col("pair_rank") <= count)
    )
    return look_up(ticks, top_ranked_pairs, pair_key).select(
        "event_id",
        "pair_rank",
        "first_member",
        "second_member",
        "peak_amount",
        "update_time",
        "collected_at",
        "amount",
    )


def _union_feeds(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    columns = ["feed_day", "event_id", "update_time", "collected_at"]
    return amounts.selectExpr("'amounts' AS feed", *columns).unionByName(
        rates.selectExpr("'rates' AS feed", *columns)
    )


def estimate_snapshot_counts(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Count rows and estimate distinct snapshots per feed and day, using HyperLogLog with a 1% standard error."""
    snapshot_hash_sql = "if(update_time IS NULL, NULL, xxhash64(event_id, update_time))"
    return (
        _union_feeds(amounts, rates)
        .groupBy("feed", "feed_day")
        .agg(
            expr("count(*) AS n_rows"),
            expr(f"approx_count_distinct({snapshot_hash_sql}, 0.01) AS n_snapshots"),
        )
    )


def estimate_lag_quantiles(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Summarise the collection lag in seconds per feed and day. Quantiles have a rank error of at most 0.1%."""
    lag_stats = {
        "max": "longest",
        "p50": "quantiles[0]",
        "p90": "quantiles[1]",
        "p99": "quantiles[2]",
    }
    lag_seconds_exprs = (
        f"double(CAST({lag} AS decimal(18,6))) AS {name}_lag_s"
        for name, lag in lag_stats.items()
    )
    return (
        _union_feeds(amounts, rates)
        .filter("update_time IS NOT NULL")
        .selectExpr("*", "collected_at - update_time AS lag")
        .groupBy("feed", "feed_day")
        .agg(
            expr("count(*) AS n_ticks"),
            expr("max(lag) AS longest"),
            expr("percentile_approx(lag, array(0.5, 0.9, 0.99), 1000) AS quantiles"),
        )
        .selectExpr("feed", "feed_day", "n_ticks", *lag_seconds_exprs)
    )
