"""Jobs for daily planning and operational reporting."""

from pyspark.sql import DataFrame, SparkSession

from tickmend.plans import calendar, events, logs
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sinks.warehouse import Warehouse
from tickmend.sources.tables import InputTables


def loaded_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarise the days that have events, the gaps between them and whether they pass the history floor."""
    return calendar.summarise_stored_days(
        InputTables(spark, data_dir).sql(settings.stored_events_sql),
        settings.history_floor,
    )


def missing_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the next days to fetch, newest first."""
    return calendar.get_next_due_days(
        InputTables(spark, data_dir).sql(settings.stored_events_sql), settings
    )


def input_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report per day which feeds have landed and whether they are sufficient for reconciliation."""
    inputs = InputTables(spark, data_dir)
    return calendar.summarise_landed_feeds(
        inputs["landing_files"], inputs["event_schedule"]
    )


def eligible_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report which events need their payouts fetched and which can still be captured, as of `settings.now`."""
    return events.eligibility(InputTables(spark, data_dir)["event_schedule"], settings)


def first_last_event(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the time range of each day's offline events, which is used to schedule historical loads."""
    return events.day_bounds(
        InputTables(spark, data_dir)["event_schedule"], settings.load_margin_s
    )


def event_cards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the per-event summary shown in notifications."""
    inputs = InputTables(spark, data_dir)
    return events.cards(inputs["event_schedule"], inputs["roster_entries"])


def daily_results_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write one row of aggregated results and turnover per day."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, settings.output)
    tables = (
        inputs[name]
        for name in ("event_schedule", "roster_entries", "amount_ticks", "payouts")
    )
    warehouse.replace_partitions(events.DAILY_RESULTS, events.daily_results(*tables))
    return warehouse.read(events.DAILY_RESULTS)


def log_tail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the last lines of every log for each severity in `settings.log_severities`."""
    return logs.tail_logs(
        InputTables(spark, data_dir)["log_lines"],
        settings.log_severities,
        settings.log_tail_lines,
    )


def log_failures_by_event(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the logged failures per event and report when they occurred."""
    inputs = InputTables(spark, data_dir)
    return logs.count_failures_by_event(inputs["log_lines"], inputs["event_schedule"])
