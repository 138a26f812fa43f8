"""Data quality metrics and reconciliation outcomes for each event."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, expr, map_keys, when

from tickmend.functions.feed import in_pools, is_active, rate_weight
from tickmend.functions.times import micros_between
from tickmend.operators.frames import look_up
from tickmend.operators.series import (
    SkewSplit,
    run_with_skew_handling,
    last_before,
    sum_before,
)
from tickmend.plans.feeds import Feeds
from tickmend.plans.panels import union_pool_ticks, get_roster_members
from tickmend.session import stage

# Coverage windows in seconds relative to the last open time: start (inclusive) and end (exclusive).
COVERAGE_WINDOWS = {
    "n_early": (-10800, -1800),
    "n_middle": (-1800, -900),
    "n_late": (-900, -60),
    "n_closing": (-60, 720),
}
POOL_METRIC_COLUMNS = [
    "max_total",
    "last_difference",
    "error_ratio",
    "dropped_snapshots",
    "corrections",
    "non_monotone",
    "kept_snapshots",
]
_HAS_BOTH_POOLS = "b_kept_snapshots > 0 AND a_kept_snapshots > 0"


def get_closing_times(schedule: DataFrame, flags: DataFrame) -> DataFrame:
    """Return when each event was last seen open (defaulting to its scheduled start) and first seen closed."""
    flag_stats = flags.groupBy("event_id").agg(
        expr("max(polled_at) FILTER (WHERE available_flag) AS last_open"),
        expr("min(polled_at) FILTER (WHERE NOT available_flag) AS real_start"),
        expr("count(*) AS n_flags"),
    )
    return schedule.join(flag_stats, "event_id", "left").selectExpr(
        "event_id",
        "start_time",
        "coalesce(last_open, start_time) AS last_open_time",
        "real_start",
        "real_start IS NOT NULL AS is_closed",
        "coalesce(n_flags, 0) AS n_flags",
    )


def compute_roster_metrics(schedule: DataFrame, roster: DataFrame) -> DataFrame:
    """Count each event's declared and active entries and sum the inverse quoted rates of the active ones.

    With a complete set of quotes, the sum is slightly above one.
    """
    weight = when(is_active(), rate_weight(col("metric_a_return_rate")))
    counts = roster.groupBy("event_id").agg(
        count("*").alias("n_declared"),
        count_if(is_active()).alias("n_active"),
        count(weight).alias("n_rated"),
        F.sum(weight).alias("rate_quality"),
    )
    return schedule.select("event_id").join(counts, "event_id", "left").fillna(0)


def get_snapshot_times(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each event's distinct pool B and rate timestamps, with their source feeds and first collection time."""
    columns = ["event_id", "update_time", "collected_at"]
    pool_b = amounts.filter(in_pools("B")).selectExpr(*columns, "false AS is_rate")
    ticks = pool_b.unionByName(rates.selectExpr(*columns, "true AS is_rate")).filter(
        "update_time IS NOT NULL"
    )
    return ticks.groupBy("event_id", "update_time").agg(
        expr("bool_or(NOT is_rate) AS in_amounts"),
        expr("bool_or(is_rate) AS in_rates"),
        expr("min(collected_at) AS first_collected_at"),
    )


def build_snapshot_timeline(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Number the rows of `get_snapshot_times` within each event and add the gap since the previous snapshot."""

    def add_running_columns(times: DataFrame, split: SkewSplit) -> DataFrame:
        running_aggs = {
            "earlier": sum_before("1"),
            "previous": last_before("update_time"),
        }
        return split.series(["event_id"], "update_time").scan(times, running_aggs)

    return run_with_skew_handling(
        stage(get_snapshot_times(amounts, rates)), ["event_id"], add_running_columns
    ).select(
        "event_id",
        "update_time",
        expr("earlier + 1 AS snapshot_no"),
        "in_amounts",
        "in_rates",
        micros_between(col("previous"), col("update_time")).alias("gap_us"),
        "first_collected_at",
    )


def compute_snapshot_coverage(
    closing_times: DataFrame, snapshot_times: DataFrame
) -> DataFrame:
    """For each event in `closing_times`, count its snapshots per feed and per window around the last open time."""
    window_counts = (
        expr(
            f"count_if(ahead >= INTERVAL {start_s} SECONDS AND ahead < INTERVAL {end_s} SECONDS) AS {name}"
        )
        for name, (start_s, end_s) in COVERAGE_WINDOWS.items()
    )
    counts = (
        look_up(snapshot_times, closing_times, "event_id")
        .selectExpr("*", "update_time - last_open_time AS ahead")
        .groupBy("event_id")
        .agg(
            expr("count(*) AS n_times"),
            expr("count_if(in_amounts) AS n_b_times"),
            expr("count_if(in_rates) AS n_rate_times"),
            *window_counts,
        )
    )
    return closing_times.select("event_id").join(counts, "event_id", "left").fillna(0)


def count_inactive_member_rows(
    amounts: DataFrame, rates: DataFrame, roster: DataFrame
) -> DataFrame:
    """For each event with pool B ticks, count the feed rows dropped because their member is withdrawn or unknown."""
    grouped_ticks = union_pool_ticks(amounts, rates, "B").groupBy(
        "event_id", "num_service", "update_time"
    )
    return _count_inactive(
        grouped_ticks.agg(expr("bool_or(NOT is_rate) AS in_amounts")), roster
    )


def _count_inactive(member_rows: DataFrame, roster: DataFrame) -> DataFrame:
    return (
        member_rows.groupBy("event_id", "num_service")
        .agg(expr("bool_or(in_amounts) AS in_amounts"), expr("count(*) AS n_rows"))
        .join(get_roster_members(roster), ["event_id", "num_service"], "left")
        .groupBy("event_id")
        .agg(
            expr("bool_or(in_amounts) AS in_amounts"),
            expr("sum(n_rows) AS feed_rows"),
            expr("sum(if(is_active, 0, n_rows)) AS inactive_rows"),
            expr("count_if(is_active IS NOT TRUE) AS inactive_members"),
            expr("count_if(is_active IS NULL) AS unknown_members"),
        )
        .filter("in_amounts")
        .drop("in_amounts")
    )


def get_polled_events(raw_snapshots: DataFrame) -> DataFrame:
    """Return the events that have pool B amounts, with the first feed day and operation type of those amounts."""
    return (
        raw_snapshots.filter("pool = 'B' AND in_amounts")
        .groupBy("event_id")
        .agg(
            expr("min(feed_day) AS feed_day"),
            expr("min(first_tick).typeoperation AS typeoperation"),
        )
    )


def _filter_timed_pool_b_snapshots(raw_snapshots: DataFrame) -> DataFrame:
    return raw_snapshots.filter("pool = 'B' AND update_time IS NOT NULL")


def pivot_pool_metrics(pool_metrics: DataFrame) -> DataFrame:
    """Pivot `compute_pool_metrics` to one row per event, prefixed `b_` and `a_`. Pools without a series get nulls."""
    return pool_metrics.groupBy("event_id").agg(
        expr("max(first_time) FILTER (WHERE pool = 'B') AS first_b_time"),
        *(
            expr(f"max({name}) FILTER (WHERE pool = '{pool}') AS {pool.lower()}_{name}")
            for pool in "BA"
            for name in POOL_METRIC_COLUMNS
        ),
    )


def report(
    feeds: Feeds, raw_snapshots: DataFrame, event_metrics: DataFrame
) -> DataFrame:
    """Build the quality report, with one row per event from `pivot_pool_metrics` that has both pools.

    Timing, roster and coverage metrics describe the raw snapshots; the pool metrics describe the repaired series.
    """
    closing_times = get_closing_times(feeds.schedule, feeds.flags)
    report_df = event_metrics.filter(_HAS_BOTH_POOLS)
    for metrics_df in (
        get_polled_events(raw_snapshots),
        closing_times,
        compute_roster_metrics(feeds.schedule, feeds.roster),
        compute_snapshot_coverage(
            closing_times, _filter_timed_pool_b_snapshots(raw_snapshots)
        ),
        _count_inactive(
            _filter_timed_pool_b_snapshots(raw_snapshots).withColumn(
                "num_service", explode(map_keys("listed"))
            ),
            feeds.roster,
        ),
    ):
        report_df = report_df.join(metrics_df, "event_id", "left")
    timing_cols = [
        "typeoperation",
        "start_time",
        "real_start",
        "last_open_time",
        "first_b_time",
    ]
    roster_cols = ["n_declared", "n_active", "rate_quality"]
    coverage_cols = [
        "n_flags",
        "n_times",
        "n_b_times",
        "n_rate_times",
        *COVERAGE_WINDOWS,
    ]
    repair_cols = [f"{pool}_{name}" for pool in "ba" for name in POOL_METRIC_COLUMNS]
    return report_df.selectExpr(
        "event_id",
        *timing_cols,
        *roster_cols,
        *coverage_cols,
        "inactive_rows",
        "inactive_members",
        *repair_cols,
    )


def classify_outcomes(
    feeds: Feeds, raw_snapshots: DataFrame, event_metrics: DataFrame
) -> DataFrame:
    """For each event polled in pool B, return its first feed day and either 'reconciled' or the skip reason."""
    outcome_sql = """CASE
        WHEN n_flags IS NULL THEN 'unknown_event'
        WHEN n_flags = 0 THEN 'no_flags'
        WHEN NOT is_closed THEN 'never_closed'
        WHEN b_kept_snapshots IS NULL THEN 'no_pool_b'
        WHEN a_kept_snapshots IS NULL THEN 'no_pool_a'
        ELSE 'reconciled' END"""
    return (
        get_polled_events(raw_snapshots)
        .join(get_closing_times(feeds.schedule, feeds.flags), "event_id", "left")
        .join(event_metrics, "event_id", "left")
        .selectExpr("event_id", "feed_day", f"{outcome_sql} AS outcome")
    )


def build_daily_summary(
    feeds: Feeds, raw_snapshots: DataFrame, event_metrics: DataFrame
) -> DataFrame:
    """Summarise each scheduled day: event counts, quality metrics and the event with the most dropped snapshots."""
    polled = get_polled_events(raw_snapshots).selectExpr("event_id", "true AS polled")
    coverage = compute_snapshot_coverage(
        get_closing_times(feeds.schedule, feeds.flags),
        _filter_timed_pool_b_snapshots(raw_snapshots),
    )
    reconciled = coverage.join(
        event_metrics.filter(_HAS_BOTH_POOLS), "event_id"
    ).selectExpr(
        "event_id",
        "b_dropped_snapshots + a_dropped_snapshots AS dropped",
        "b_kept_snapshots + a_kept_snapshots AS kept",
        "n_closing",
        "b_error_ratio",
    )
    return (
        feeds.schedule.join(polled, "event_id", "left")
        .join(reconciled, "event_id", "left")
        .groupBy("feed_day")
        .agg(
            expr("count(*) AS n_events"),
            expr("count(kept) AS n_reconciled"),
            expr("count_if(polled AND kept IS NULL) AS n_skipped"),
            expr("coalesce(sum(dropped), 0) AS dropped_snapshots"),
            expr("coalesce(sum(kept), 0) AS kept_snapshots"),
            expr("count_if(n_closing = 0) AS n_without_closing"),
            expr("avg(b_error_ratio) AS mean_b_error"),
            expr(
                "min_by(event_id, struct(-dropped, event_id)) FILTER (WHERE kept IS NOT NULL) AS worst_event_id"
            ),
        )
    )
