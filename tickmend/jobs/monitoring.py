"""Jobs that monitor the data quality of captured events."""

from pyspark.sql import DataFrame, SparkSession

from tickmend.plans import clocks, integrity, observed, pace, quality, reconcile
from tickmend.plans.feeds import Feeds
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sources.tables import InputTables


def _build_raw_and_event_metrics(
    feeds: Feeds, settings: Settings
) -> tuple[DataFrame, DataFrame]:
    raw_df, audited_df = reconcile.build_audited_snapshots(feeds, settings)
    return raw_df, quality.pivot_pool_metrics(
        reconcile.compute_pool_metrics(audited_df)
    )


def close_times(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Derive each event's closing time from its status flags."""
    inputs = InputTables(spark, data_dir)
    return quality.get_closing_times(inputs["event_schedule"], inputs["flag_polls"])


def roster_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each event's roster size and check whether its quoted rates cover the whole pool."""
    inputs = InputTables(spark, data_dir)
    return quality.compute_roster_metrics(
        inputs["event_schedule"], inputs["roster_entries"]
    )


def snapshot_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Measure each event's snapshot coverage, overall and in the period leading up to its close."""
    feeds = Feeds.read(InputTables(spark, data_dir))
    snapshot_times = quality.get_snapshot_times(feeds.amounts, feeds.rates)
    return quality.compute_snapshot_coverage(
        quality.get_closing_times(feeds.schedule, feeds.flags), snapshot_times
    )


def snapshot_timeline(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Align each event's pool B and rate snapshots by time to expose gaps and snapshots found in only one feed."""
    inputs = InputTables(spark, data_dir)
    return quality.build_snapshot_timeline(inputs["amount_ticks"], inputs["rate_ticks"])


def poll_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find polling gaps in the feeds of open events, and count the planned polls missed in each gap."""
    inputs = InputTables(spark, data_dir)
    tables = inputs["live_polls"], inputs["event_schedule"], inputs["poll_phases"]
    return pace.poll_gaps(*tables, settings.gap_missed_polls)


def borrowed_clocks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report per day whether a UTC offset can be inferred for its rosters and rates, and which file conflicts with it."""
    return clocks.infer_clock_offsets(InputTables(spark, data_dir)["landing_files"])


def inactive_tick_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each event's feed rows for members that were withdrawn or never declared."""
    inputs = InputTables(spark, data_dir)
    return quality.count_inactive_member_rows(
        inputs["amount_ticks"], inputs["rate_ticks"], inputs["roster_entries"]
    )


def event_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row of series quality metrics per reconciled event."""
    feeds = Feeds.read(InputTables(spark, data_dir))
    return quality.report(feeds, *_build_raw_and_event_metrics(feeds, settings))


def daily_quality_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate event quality metrics by day and identify each day's lowest-quality capture."""
    feeds = Feeds.read(InputTables(spark, data_dir))
    return quality.build_daily_summary(
        feeds, *_build_raw_and_event_metrics(feeds, settings)
    )


def audit_staged_tables(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count staged rows with duplicate keys, orphaned event or member references, or invalid values."""
    return integrity.staged_faults(InputTables(spark, data_dir))


def approx_daily_snapshots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate snapshot counts per day and feed across the whole archive, without shuffling the ticks."""
    inputs = InputTables(spark, data_dir)
    return observed.estimate_snapshot_counts(
        inputs["amount_ticks"], inputs["rate_ticks"]
    )


def approx_feed_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate collection lag quantiles per day and feed, without shuffling the ticks."""
    inputs = InputTables(spark, data_dir)
    return observed.estimate_lag_quantiles(inputs["amount_ticks"], inputs["rate_ticks"])
