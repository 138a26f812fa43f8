"""Parse and aggregate service logs in the format `yyyy-MM-dd HH:mm:ss - LEVEL - message`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, regexp_extract, when

from tickmend.functions.times import MICROS_PER_SECOND, cut_time
from tickmend.operators.keys import KeyLookupRule, resolve_keys

_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
# Messages reference an event as Z<session>F<event>, Z<session>_F<event> or Z<session>/F<event>.
_EVENT_PATTERN = r"Z([0-9]++)[_/]?F([0-9]++)"


def _parse_timestamp() -> Column:
    return regexp_extract("line_text", _TIMESTAMP_PATTERN, 0).try_cast("timestamp_ntz")


def parse_log_entries(lines: DataFrame) -> DataFrame:
    """Parse `logged_at` and `level`, dropping lines that do not start with a valid timestamp and a level."""
    parsed_columns = {
        "logged_at": _parse_timestamp(),
        "level": regexp_extract(
            "line_text", rf"{_TIMESTAMP_PATTERN} - ([A-Z]++) - ", 1
        ),
    }
    return lines.withColumns(parsed_columns).filter(
        "level != '' AND logged_at IS NOT NULL"
    )


def _matches_severity(severity: str) -> Column:
    if severity == "all":
        return lit(True)
    has_level = col("line_text").contains(f"- {severity.removeprefix('!')} -")
    return ~has_level if severity.startswith("!") else has_level


def tail_logs(lines: DataFrame, severities: Sequence[str], limit: int) -> DataFrame:
    """Return the last `limit` lines per log and severity filter, with the date prefix removed.

    Lines without a timestamp sort as oldest. Spark applies the per-log limit in each task before the shuffle, which
    avoids a full sort of any log.
    """
    matched_severities = array(
        *(when(_matches_severity(severity), severity) for severity in severities)
    )
    partition_clause = "PARTITION BY severity, log_day, log_stage"
    return (
        lines.withColumn("logged_at", _parse_timestamp())
        .withColumn("severity", explode(matched_severities))
        .filter("severity IS NOT NULL")
        .selectExpr(
            "*",
            f"row_number() OVER ({partition_clause} ORDER BY logged_at DESC NULLS LAST, line_id DESC) AS age",
        )
        .filter(col("age") <= limit)
        .selectExpr(
            "severity",
            "log_day",
            "log_stage",
            f"row_number() OVER ({partition_clause} ORDER BY age DESC) AS tail_no",
            "line_id",
            "substring(line_text, length('yyyy-MM-dd ') + 1) AS shown_text",
        )
    )


def count_failures_by_event(lines: DataFrame, schedule: DataFrame) -> DataFrame:
    """Count warnings and errors per event, attributing each line to the first event that its message references."""
    join_keys = {
        "feed_day": "log_day",
        "num_session": "num_session",
        "num_event": "num_event",
    }
    counts = (
        parse_log_entries(lines)
        .filter(
            col("level").isin("WARNING", "ERROR", "CRITICAL")
            & col("line_text").rlike(_EVENT_PATTERN)
        )
        .groupBy(
            "log_day",
            regexp_extract("line_text", _EVENT_PATTERN, 1)
            .try_cast("bigint")
            .alias("num_session"),
            regexp_extract("line_text", _EVENT_PATTERN, 2)
            .try_cast("int")
            .alias("num_event"),
        )
        .agg(
            expr("count_if(level = 'WARNING') AS n_warnings"),
            expr("count_if(level != 'WARNING') AS n_errors"),
            expr("min(logged_at) AS first_at"),
            expr("max(logged_at) AS last_at"),
        )
    )
    counts_with_ids = resolve_keys(
        counts,
        [KeyLookupRule("event_id", "schedule", "event_id", join_keys)],
        {"schedule": schedule},
    )
    return counts_with_ids.select(
        *join_keys.values(), "event_id", "n_warnings", "n_errors", "first_at", "last_at"
    )


def count_by_window(lines: DataFrame, window_s: int) -> DataFrame:
    """Count total, error and critical lines per stage and tumbling window."""
    return (
        parse_log_entries(lines)
        .groupBy(
            "log_stage",
            cut_time(col("logged_at"), window_s * MICROS_PER_SECOND).alias(
                "window_start"
            ),
        )
        .agg(
            expr("count(*) AS n_lines"),
            expr("count_if(level = 'ERROR') AS n_errors"),
            expr("count_if(level = 'CRITICAL') AS n_critical"),
        )
    )
