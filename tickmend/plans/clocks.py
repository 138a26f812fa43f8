"""Infer and validate the daily UTC offsets of the roster and rate feeds.

These two feeds carry no UTC offset and take it from another feed of the same day. Their timestamps are null until that
source feed lands. If its files report different offsets, as on a daylight saving transition, some timestamps are wrong.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tickmend.operators.frames import look_up, union_all
from tickmend.session import stage
from tickmend.sources import captures, programme

_STATUS_SQL = "CASE WHEN offset_ms IS NULL THEN 'waiting' WHEN n_dissenting > 0 THEN 'disputed' ELSE 'agreed' END"


def infer_clock_offsets(landing: DataFrame) -> DataFrame:
    """Return one row per day and dependent `feed` with files, with the `offset_ms` of its source feed (`lender`).

    `n_stating` counts the source files that report an offset, `n_dissenting` counts those that report a conflicting
    one, and `first_dissenter` is the lowest conflicting file id. `status` is 'waiting' if there is no offset,
    'disputed' if any file conflicts, and 'agreed' otherwise.
    """
    programme_offsets = stage(
        programme.read_events(landing)
        .select("feed_day", "file_id", "offset_ms")
        .distinct()
    )
    amount_offsets = stage(captures.read_file_offsets(landing))
    return union_all(
        [
            _infer_feed_offsets(
                landing,
                "roster",
                "programme",
                programme_offsets,
                programme.day_offsets(programme_offsets),
            ),
            _infer_feed_offsets(
                landing,
                "rates",
                "amounts",
                amount_offsets,
                captures.get_daily_utc_offsets(amount_offsets),
            ),
        ]
    )


def _infer_feed_offsets(
    landing: DataFrame,
    feed: str,
    source_feed: str,
    file_offsets: DataFrame,
    daily_offsets: DataFrame,
) -> DataFrame:
    reported_offsets = file_offsets.filter("offset_ms IS NOT NULL").selectExpr(
        "feed_day", "file_id", "offset_ms AS stated_ms"
    )
    conflict_stats = (
        look_up(reported_offsets, daily_offsets, "feed_day", "left")
        .groupBy("feed_day", "offset_ms", "file_id")
        .agg(expr("bool_or(stated_ms != offset_ms) AS dissents"))
        .groupBy("feed_day", "offset_ms")
        .agg(
            expr("count(*) AS n_stating"),
            expr("count_if(dissents) AS n_dissenting"),
            expr("min(file_id) FILTER (WHERE dissents) AS first_dissenter"),
        )
    )
    return (
        landing.filter(col("feed") == feed)
        .groupBy("feed_day", "feed", lit(source_feed).alias("lender"))
        .agg(expr("count(*) AS n_files"))
        .join(conflict_stats, "feed_day", "left")
        .fillna(0, ["n_stating", "n_dissenting"])
        .withColumn("status", expr(_STATUS_SQL))
    )
