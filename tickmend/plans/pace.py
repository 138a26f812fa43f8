"""Compare actual polls with the polling plan and detect gaps.

A phase begins `offset_s` seconds after an event's scheduled start and lasts until the next phase. If several begin
together, the highest `phase_no` wins. The last phase is open-ended. A phase schedules a poll every `repetition_s`
seconds, or no polls if that is not a finite, positive number.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, floor, lit, when

from tickmend.functions.numbers import finite_or_null
from tickmend.functions.times import seconds_between
from tickmend.operators.frames import look_up
from tickmend.operators.series import SkewSplit, run_with_skew_handling, max_before
from tickmend.session import stage
from tickmend.sources.polls import closes_event

# Feeds that follow the polling plan.
PACED_FEEDS = ["amounts", "rates"]
_FEED_KEY = ["event_id", "feed"]
_MAX_SECONDS_SQL = f"{2**62}L"


def with_polling_phase(
    polls: DataFrame, schedule: DataFrame, phases: DataFrame
) -> DataFrame:
    """Label each poll with its phase, dropping polls before the first phase and events without a start time.

    `n_planned` is the cumulative, fractional number of polls scheduled up to the time of the poll.
    """
    seconds_from_start = seconds_between(col("start_time"), col("polled_at"))
    n_planned = col("planned_before") + (
        seconds_from_start.cast("double") - col("begins")
    ) * col("pace")
    return (
        look_up(
            polls,
            schedule.filter("start_time IS NOT NULL").select("event_id", "start_time"),
            "event_id",
        )
        .withColumn("second", floor(seconds_from_start).cast("bigint"))
        .withColumn("magnitude", expr(_seconds_bucket_sql("second")))
        .transform(look_up, _build_phase_intervals(phases), "magnitude")
        .filter("second >= begins AND second < ends")
        .select(
            *polls.columns, "phase_no", "repetition_s", n_planned.alias("n_planned")
        )
    )


def poll_gaps(
    polls: DataFrame, schedule: DataFrame, phases: DataFrame, min_missed: int = 1
) -> DataFrame:
    """Find the gaps in an open event's feed where at least `min_missed` scheduled polls were missed.

    A gap runs from one poll to the next or, if the feed has not `resumed` by then, to the status that closes the event.
    `phase_no` is the phase at the end of the gap. Scheduled polls are summed over all phases in the gap and rounded, so
    a poll less than half an interval late is not a miss. Polls with the same timestamp count once, unparseable polls
    still count, and polls before the first phase are ignored.
    """

    def add_previous_poll(poll_times: DataFrame, split: SkewSplit) -> DataFrame:
        running_aggs = {
            "silent_from": max_before("polled_at"),
            "planned_then": max_before("n_planned"),
        }
        return split.series(_FEED_KEY, "polled_at").scan(poll_times, running_aggs)

    # Round first so that floating-point error in the sums cannot affect a poll that is exactly half an interval late.
    n_missed_sql = "floor(round(n_planned - planned_then, 6) + 0.5) - 1 AS n_missed"
    return (
        run_with_skew_handling(
            stage(
                with_polling_phase(_get_poll_times_until_close(polls), schedule, phases)
            ),
            _FEED_KEY,
            add_previous_poll,
        )
        .selectExpr(
            *_FEED_KEY,
            "silent_from",
            "polled_at AS silent_until",
            "resumed",
            "phase_no",
            n_missed_sql,
        )
        .filter(col("n_missed") >= min_missed)
    )


def _get_poll_times_until_close(polls: DataFrame) -> DataFrame:
    """Return each paced feed's distinct poll times up to the event's close, plus the close time itself."""
    closing_polls = polls.filter("feed = 'status'").filter(closes_event())
    close_times = stage(
        closing_polls.groupBy("event_id").agg(expr("min(polled_at) AS closed_at"))
    )
    polls_until_close = (
        look_up(
            polls.filter(col("feed").isin(PACED_FEEDS)), close_times, "event_id", "left"
        )
        .filter("coalesce(polled_at <= closed_at, true)")
        .selectExpr(*_FEED_KEY, "polled_at", "true AS resumed")
    )
    close_markers = close_times.withColumn(
        "feed", explode(lit(PACED_FEEDS))
    ).selectExpr(*_FEED_KEY, "closed_at", "false")
    return (
        polls_until_close.union(close_markers)
        .groupBy(*_FEED_KEY, "polled_at")
        .agg(expr("bool_or(resumed) AS resumed"))
    )


def _seconds_bucket_sql(seconds_sql: str) -> str:
    """Return SQL that maps whole seconds monotonically to fewer than 130 logarithmic buckets."""
    return f"int(sign({seconds_sql}) * length(bin(abs({seconds_sql}))))"


def _build_phase_intervals(phases: DataFrame) -> DataFrame:
    """Compute when each phase `begins` and `ends`, its `pace` in polls per second, and the polls `planned_before` it.

    Each phase is replicated for every `magnitude` bucket that it spans, which turns the range join into an equi-join.
    """
    buckets_sql = f"explode(sequence({_seconds_bucket_sql(f'-{2**31}L')}, {_seconds_bucket_sql(_MAX_SECONDS_SQL)})) AS magnitude"
    phase_window = "PARTITION BY magnitude ORDER BY begins, phase_no"
    preceding_window = (
        f"{phase_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    poll_interval = finite_or_null(col("repetition_s"))
    return (
        phases.withColumn(
            "pace", when(poll_interval > 0, 1 / poll_interval).otherwise(0.0)
        )
        .selectExpr(
            "phase_no",
            "repetition_s",
            "pace",
            "bigint(offset_s) AS begins",
            buckets_sql,
        )
        .selectExpr(
            "*", f"lead(begins, 1, {_MAX_SECONDS_SQL}) OVER ({phase_window}) AS ends"
        )
        .selectExpr(
            "*",
            f"coalesce(sum((ends - begins) * pace) OVER ({preceding_window}), 0) AS planned_before",
        )
        .filter(
            f"magnitude BETWEEN {_seconds_bucket_sql('begins')} AND {_seconds_bucket_sql('ends')}"
        )
    )
