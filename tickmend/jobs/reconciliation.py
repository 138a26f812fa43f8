"""Jobs that reconcile the pools' cumulative series, and jobs that expose the intermediate steps."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickmend.plans import panels, progress, quality, reconcile, series_store
from tickmend.plans.feeds import Feeds
from tickmend.session import run_concurrently, stage
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sinks.warehouse import Warehouse
from tickmend.sources.tables import InputTables

MERGED_LATE_TICKS = progress.event_ledger("merged_late_ticks")


def clean_amount_ticks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate ticks by pool, snapshot and member, and compute each tick's share of the reported total."""
    return panels.deduplicate_amounts(InputTables(spark, data_dir)["amount_ticks"])


def implied_shares(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each active member's implied share of pool B from each snapshot's rates."""
    inputs = InputTables(spark, data_dir)
    return panels.compute_implied_shares(inputs["rate_ticks"], inputs["roster_entries"])


def pool_panels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build a dense panel of snapshots by active members for both pools, so missing values become explicit rows."""
    inputs = InputTables(spark, data_dir)
    return panels.build_pool_panels(
        inputs["amount_ticks"], inputs["rate_ticks"], inputs["roster_entries"]
    )


def impute_pool_b(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing pool B amounts from rates and neighbouring values, and flag the usable snapshots."""
    return reconcile.impute(Feeds.read(InputTables(spark, data_dir)), "B", settings)


def impute_pool_a(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Impute missing pool A amounts from pool B shares, and flag the usable snapshots."""
    imputed_df = reconcile.impute(
        Feeds.read(InputTables(spark, data_dir)), "A", settings
    )
    return imputed_df.withColumnRenamed("model_share", "borrowed_share")


def reconcile_pool_b(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile pool B for every closed event: fill gaps, drop stale snapshots and correct small decreases."""
    return reconcile.build_reconciled_series(
        Feeds.read(InputTables(spark, data_dir)), "B", settings
    )


def reconcile_pool_a(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile pool A for every closed event, using pool B to impute missing members."""
    return reconcile.build_reconciled_series(
        Feeds.read(InputTables(spark, data_dir)), "A", settings
    )


def reconciliation_error(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare each reconciled series with the feed's reported totals, and count the corrections applied."""
    feeds = Feeds.read(InputTables(spark, data_dir))
    _, audited_df = reconcile.build_audited_snapshots(feeds, settings)
    return reconcile.compute_pool_metrics(audited_df).selectExpr(
        *reconcile.POOL_KEY, *quality.POOL_METRIC_COLUMNS
    )


def reconcile_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write both pool series and the quality report for every polled event, or the reason it was skipped."""
    warehouse = Warehouse(spark, settings.output)
    outcomes = series_store.reconcile_and_store(
        Feeds.read(InputTables(spark, data_dir)), warehouse, settings
    )
    return series_store.with_stored_totals(outcomes, warehouse)


def repair_dips_backward(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Treat each decrease in pool B as an amount counted too early, and subtract it from the earlier estimates."""
    return reconcile.repair_estimates_backward(
        Feeds.read(InputTables(spark, data_dir)), settings
    )


def merge_late_ticks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile the events that received late-arriving ticks since the last run, and return the changed estimates.

    An empty series table is first bootstrapped from the on-time ticks. Only the merge depends on that table,
    so the events with late ticks are reconciled concurrently with the bootstrap.
    """
    feeds = Feeds.read(InputTables(spark, data_dir))
    warehouse = Warehouse(spark, settings.output)
    table = series_store.SERIES_TABLES["B"]
    is_late = f"coalesce(collected_at > update_time + INTERVAL {settings.late_after_s} SECONDS, false)"

    def bootstrap_if_empty() -> None:
        if warehouse.read(table).isEmpty():
            on_time_feeds = replace(
                feeds,
                amounts=feeds.amounts.filter(f"NOT {is_late}"),
                rates=feeds.rates.filter(f"NOT {is_late}"),
            )
            warehouse.replace_partitions(
                table,
                series_store.build_pool_b_series_with_day(on_time_feeds, settings),
            )

    def reconcile_pending_events() -> tuple[DataFrame, DataFrame]:
        late_checksums = progress.checksums(
            "event_id", feeds.amounts.filter(is_late), feeds.rates.filter(is_late)
        )
        events = progress.pending(MERGED_LATE_TICKS, late_checksums, warehouse)
        return events, stage(
            series_store.build_pool_b_series_with_day(feeds.only(events), settings)
        )

    _, (pending_events, updated_series) = run_concurrently(
        spark, bootstrap_if_empty, reconcile_pending_events
    )
    changes = series_store.merge_pool_b_series(
        updated_series, pending_events.select("event_id"), warehouse
    )
    progress.record(MERGED_LATE_TICKS, pending_events, warehouse)
    return changes
