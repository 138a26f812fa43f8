"""Reconciliation output tables and the logic for merging late-arriving ticks into them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickmend.functions.feed import in_pools
from tickmend.operators.frames import look_up
from tickmend.plans import quality, reconcile
from tickmend.plans.feeds import Feeds
from tickmend.plans.panels import HAS_ONE_MEMBER
from tickmend.session import run_concurrently, stage
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sinks.warehouse import EVENT_BUCKET_COLUMN, Table, Warehouse
from tickmend.sources.tables import SCHEMAS

SERIES_KEY = ["event_id", "update_time", "num_service"]
SERIES_DDL = """
    feed_day date, event_id bigint, update_time timestamp_ntz, num_service int, entity_id bigint,
    estimate bigint, final_share double"""
SERIES_TABLES = {
    pool: Table(
        f"pool_{pool.lower()}_series",
        SERIES_DDL,
        SERIES_KEY,
        ["feed_day", EVENT_BUCKET_COLUMN],
    )
    for pool in "BA"
}
QUALITY_TABLE = Table(
    "event_quality",
    """feed_day date, event_id bigint, typeoperation string, start_time timestamp_ntz, real_start timestamp_ntz,
    last_open_time timestamp_ntz, first_b_time timestamp_ntz, n_declared bigint, n_active bigint,
    rate_quality double, n_flags bigint, n_times bigint, n_b_times bigint, n_rate_times bigint, n_early bigint,
    n_middle bigint, n_late bigint, n_closing bigint, inactive_rows bigint, inactive_members bigint,
    b_max_total bigint, b_last_difference bigint, b_error_ratio double, b_dropped_snapshots bigint,
    b_corrections bigint, b_non_monotone bigint, b_kept_snapshots bigint,
    a_max_total bigint, a_last_difference bigint, a_error_ratio double, a_dropped_snapshots bigint,
    a_corrections bigint, a_non_monotone bigint, a_kept_snapshots bigint""",
    ["event_id"],
)
SKIPPED_EVENTS_TABLE = Table(
    "skipped_events", "feed_day date, event_id bigint, outcome string", ["event_id"]
)
UNUSABLE_TICKS_TABLE = Table(
    "unusable_ticks", f"{SCHEMAS['amount_ticks']}, reason string", ["event_id"]
)


def find_unusable_ticks(amounts: DataFrame) -> DataFrame:
    """Return the pool B and A ticks that cannot be used in any snapshot, with a rejection `reason`."""
    reason = f"CASE WHEN update_time IS NULL THEN 'no_time' WHEN {HAS_ONE_MEMBER} THEN NULL ELSE 'not_one_member' END"
    return (
        amounts.filter(in_pools("B", "A"))
        .selectExpr("*", f"{reason} AS reason")
        .filter("reason IS NOT NULL")
    )


def reconcile_and_store(
    feeds: Feeds,
    warehouse: Warehouse,
    settings: Settings = DEFAULT_SETTINGS,
    scope: DataFrame | None = None,
) -> DataFrame:
    """Reconcile the events in `feeds`, overwrite their stored results across all days, and return the outcomes.

    Each event gets either both series and a quality report, or a row in the skipped events table. The report is
    written last, so it marks the event as complete. If `scope` is given, all rows for its days or events are replaced.
    """
    raw_snapshots, audited_snapshots = reconcile.build_audited_snapshots(
        feeds, settings
    )
    spark = warehouse.spark
    audited_snapshots = stage(audited_snapshots)
    pool_metrics = stage(
        quality.pivot_pool_metrics(reconcile.compute_pool_metrics(audited_snapshots))
    )
    scheduled_events = feeds.schedule.select("feed_day", "event_id")
    scope = (
        scheduled_events.select("event_id").union(raw_snapshots.select("event_id"))
        if scope is None
        else scope
    )
    report, outcomes, _ = run_concurrently(
        spark,
        lambda: stage(
            quality.report(feeds, raw_snapshots, pool_metrics).join(
                scheduled_events, "event_id"
            )
        ),
        lambda: stage(quality.classify_outcomes(feeds, raw_snapshots, pool_metrics)),
        lambda: warehouse.replace_rows(
            UNUSABLE_TICKS_TABLE, find_unusable_ticks(feeds.amounts), scope
        ),
    )
    reconciled = look_up(
        audited_snapshots.filter("kept"),
        report.select("feed_day", "event_id"),
        "event_id",
    )
    series = reconcile.explode_member_series(reconciled, "feed_day", "pool")
    run_concurrently(
        spark,
        lambda: warehouse.replace_rows(
            SERIES_TABLES["B"], series.filter("pool = 'B'"), scope
        ),
        lambda: warehouse.replace_rows(
            SERIES_TABLES["A"], series.filter("pool = 'A'"), scope
        ),
        lambda: warehouse.replace_rows(
            SKIPPED_EVENTS_TABLE, outcomes.filter("outcome != 'reconciled'"), scope
        ),
    )
    warehouse.replace_rows(QUALITY_TABLE, report, scope)
    return outcomes.drop("feed_day")


def read_stored_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the `outcome` of each event's latest reconciliation."""
    reconciled = warehouse.read(QUALITY_TABLE).selectExpr(
        "event_id", "'reconciled' AS outcome"
    )
    return reconciled.union(
        warehouse.read(SKIPPED_EVENTS_TABLE).select("event_id", "outcome")
    )


def with_stored_totals(events: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add each pool's stored series row count and the total of its latest stored snapshot."""
    input_cols = events.columns
    for pool, table in SERIES_TABLES.items():
        totals = (
            warehouse.read(table)
            .groupBy("event_id", "update_time")
            .agg(expr("count(*) AS n_rows"), expr("sum(estimate) AS total"))
            .groupBy("event_id")
            .agg(
                expr(f"sum(n_rows) AS {pool.lower()}_rows"),
                expr(f"max_by(total, update_time) AS {pool.lower()}_final_total"),
            )
        )
        events = events.join(totals, "event_id", "left")
    count_cols = ["b_rows", "a_rows"]
    return events.fillna(0, count_cols).select(
        *input_cols, *count_cols, "b_final_total", "a_final_total"
    )


def build_pool_b_series_with_day(
    feeds: Feeds, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the reconciled pool B series with each event's scheduled `feed_day`, used for partitioning."""
    event_days = feeds.schedule.select("feed_day", "event_id")
    snapshots = look_up(
        reconcile.build_reconciled_snapshots(feeds, "B", settings),
        event_days,
        "event_id",
    )
    return reconcile.explode_member_series(snapshots, "feed_day")


def merge_pool_b_series(
    new_series: DataFrame, events: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Merge `new_series` into the stored pool B series for `events` and return the changed estimates.

    A single new tick can update or delete other snapshots, so `new_series` must be the output of
    `build_pool_b_series_with_day` over all ticks of those events. It is scanned more than once. Only partitions
    containing changed rows are rewritten.
    """
    table = SERIES_TABLES["B"]
    values_expr = "struct(estimate, final_share, entity_id, feed_day)"
    diff = stage(
        warehouse.read_rows(table, events)
        .selectExpr(*SERIES_KEY, f"{values_expr} AS old")
        .join(
            new_series.selectExpr(*SERIES_KEY, f"{values_expr} AS new"),
            SERIES_KEY,
            "full",
        )
        .filter("old IS DISTINCT FROM new")
    )
    changed_events = diff.select("event_id").distinct()
    warehouse.replace_rows(
        table,
        look_up(new_series, changed_events, "event_id", "left_semi"),
        changed_events,
    )
    return diff.filter("old.estimate IS DISTINCT FROM new.estimate").selectExpr(
        *SERIES_KEY,
        "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change_kind",
        "old.estimate AS old_estimate",
        "new.estimate AS new_estimate",
    )
