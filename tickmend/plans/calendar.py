"""Report which days are loaded, which are missing, and what data has landed for each.

The number of distinct days stays small regardless of the row count, so a set of days is collected into one array.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    expr,
    lit,
    reverse,
    size,
)

from tickmend.functions.times import date_range
from tickmend.operators.frames import union_all
from tickmend.settings import Settings
from tickmend.sources.captures import read_amount_records
from tickmend.sources.landing import explode_csv_records, get_readable_files

# Maps each feed to its file count column.
_FILE_COUNT_COLUMNS = {
    "programme": "programme_files",
    "roster": "roster_files",
    "payouts": "payout_files",
    "amounts": "amount_files",
    "rates": "rate_files",
    "flags": "flag_files",
}


def summarise_stored_days(events: DataFrame, history_floor: date) -> DataFrame:
    """Count sessions, distinct events and rows per day, along with the days missing since the previous stored day."""
    daily_counts = (
        events.groupBy("feed_day", "num_session")
        .agg(expr("count(DISTINCT num_event) AS n_events"), expr("count(*) AS n_rows"))
        .groupBy("feed_day")
        .agg(
            expr("count(*) AS n_sessions"),
            expr("sum(n_events) AS n_events"),
            expr("sum(n_rows) AS n_rows"),
        )
    )
    return (
        daily_counts.selectExpr("sort_array(collect_list(struct(*))) AS days")
        .selectExpr("days.feed_day AS dates", "posexplode(days) AS (position, day)")
        .selectExpr(
            "day.*",
            "datediff(day.feed_day, get(dates, position - 1)) - 1 AS gap_days",
            f"dates[0] < DATE'{history_floor}' AS past_floor",
        )
    )


def find_due_days(schedule: DataFrame, settings: Settings) -> DataFrame:
    """Return the days from `history_floor` through `today - delay_days` that have no events, ranked newest first.

    `n_above_floor` is the number of these days that are later than `history_floor`, and is the same on every row.
    """
    start_date = lit(settings.history_floor)
    expected_days = date_range(
        start_date, lit(settings.today - timedelta(days=settings.delay_days))
    )
    return (
        schedule.agg(
            reverse(array_except(expected_days, collect_set("feed_day"))).alias("days")
        )
        .withColumn(
            "n_above_floor", size(F.filter("days", lambda day: day > start_date))
        )
        .selectExpr("posexplode(days) AS (position, feed_day)", "n_above_floor")
        .selectExpr("feed_day", "position + 1 AS day_rank", "n_above_floor")
    )


def get_next_due_days(schedule: DataFrame, settings: Settings) -> DataFrame:
    """Return the latest `days_wanted` due days, with labels in the date formats of the file store and the feed."""
    return (
        find_due_days(schedule, settings)
        .filter(col("day_rank") <= settings.days_wanted)
        .selectExpr(
            "feed_day",
            "day_rank",
            "date_format(feed_day, 'yyyyMMdd') AS storage_label",
            "date_format(feed_day, 'ddMMyyyy') AS request_label",
            f"n_above_floor < {settings.days_wanted} AS floor_reached",
        )
    )


def summarise_landed_feeds(landing: DataFrame, schedule: DataFrame) -> DataFrame:
    """Count files per feed, amount ticks per pool and rate ticks for every day in the landed files' date range."""
    count_columns = {
        **_FILE_COUNT_COLUMNS,
        "pool B": "b_ticks",
        "pool A": "a_ticks",
        "rate": "rate_rows",
    }
    items = union_all(
        [
            landing.filter(col("feed").isin(*_FILE_COUNT_COLUMNS)).selectExpr(
                "feed_day", "feed AS item"
            ),
            read_amount_records(landing).selectExpr(
                "feed_day", "if(reason IS NULL, 'pool ' || pool, NULL) AS item"
            ),
            explode_csv_records(get_readable_files(landing, "rates")).selectExpr(
                "feed_day", "'rate' AS item"
            ),
            schedule.selectExpr("feed_day", "'event' AS item"),
        ]
    )
    daily_counts = items.groupBy("feed_day").agg(
        *(
            expr(f"count_if(item = '{item}') AS {name}")
            for item, name in count_columns.items()
        ),
        expr("count_if(item = 'event') AS n_events"),
    )
    return (
        landing.agg(date_range(F.min("feed_day"), F.max("feed_day")).alias("days"))
        .selectExpr("explode(days) AS feed_day")
        .join(daily_counts, "feed_day", "left")
        .fillna(0)
        .selectExpr(
            "feed_day",
            *count_columns.values(),
            "least(b_ticks, a_ticks, rate_rows) > 0 AS can_reconcile",
            "n_events > 0 AS already_loaded",
        )
    )
