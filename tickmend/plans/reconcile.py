"""Reconciliation: estimate each active member's cumulative amount at each valid snapshot.

Each pool's panel goes through three steps:

1. Impute. Pool B fills a missing share from the member's rate or its neighbouring snapshots. Pool A has
   no rates, so it allocates the residual amount to its missing members in proportion to pool B's shares.
2. Filter. Amounts are cumulative, so a snapshot whose total is below an earlier one is stale.
3. Repair. Small dips that remain in a member's series are rounding noise and are corrected upwards.

All events share one query plan, and no event's result depends on another's.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, transform, when, zip_with

from tickmend.functions.arrays import array_sum
from tickmend.functions.numbers import whole_units
from tickmend.operators.align import (
    join_earliest_within_tolerance,
    fill_null_arrays,
    fill_null_elements,
)
from tickmend.operators.dips import DipLiftKernel, lift_small_dips, repay_dips_backward
from tickmend.operators.frames import compute_once, explode_arrays
from tickmend.operators.peel import SnapshotRemovalKernel, flag_decreasing_snapshots
from tickmend.operators.series import (
    SkewSplit,
    Series,
    run_with_skew_handling,
    max_before,
)
from tickmend.operators.sweep import apply_kernels_unsliced
from tickmend.plans.feeds import Feeds
from tickmend.plans.panels import (
    SNAPSHOT_KEY,
    collect_active_members,
    by_snapshot,
    build_panel,
    union_pool_ticks,
    build_raw_snapshots,
)
from tickmend.plans.quality import get_closing_times
from tickmend.session import run_concurrently, stage
from tickmend.settings import DEFAULT_SETTINGS, Settings

POOL_KEY = ["event_id", "pool"]
MEMBER = ["event_id", "num_service"]
_ROSTER_SNAPSHOT_COLUMNS = [*SNAPSHOT_KEY, "members", "entities"]
_IMPUTED_COLUMNS = [*_ROSTER_SNAPSHOT_COLUMNS, "totals", "model_shares", "estimates"]
# `model_shares` is null if no share could be modelled. Use an empty array so `zip_with` pads it instead of returning null.
_MODEL_SHARES_SQL = "coalesce(model_shares, array())"

# Estimated shares that sum to within 1% of one are assumed to cover the whole pool. The last digit
# keeps floating-point error from affecting a sum that is exactly on the boundary.
_FULL_POOL_TOLERANCE = "0.010000000000001D"


def _build_snapshot_series(split: SkewSplit, *extra_keys: str) -> Series:
    return split.series(["event_id", *extra_keys], "update_time")


def _add_estimates(
    rows: DataFrame, fallback_share_sql: str, split: SkewSplit
) -> DataFrame:
    """Add `estimates` in whole units, and flag snapshots as `kept` unless their total is below an earlier one.

    `fallback_share_sql` computes a member's missing share and can refer to its modelled share as `model`.
    """
    shares = expr(
        f"zip_with(shares, {_MODEL_SHARES_SQL}, (share, model) -> coalesce(share, {fallback_share_sql}))"
    )
    estimates = zip_with(
        shares, "totals", lambda share, total: whole_units(share * total)
    )
    with_total = rows.withColumn("estimates", estimates).selectExpr(
        *_IMPUTED_COLUMNS, f"{array_sum('estimates', '0L')} AS total"
    )
    with_peak = _build_snapshot_series(split).scan(
        with_total, {"peak": max_before("total")}
    )
    return with_peak.selectExpr(
        *_IMPUTED_COLUMNS, "coalesce(total >= peak, true) AS kept"
    )


def _impute_pool_b(
    snapshots: DataFrame, active_members: DataFrame, split: SkewSplit
) -> DataFrame:
    """Impute pool B's missing shares. Rate-only snapshots are used to fill their neighbours, then dropped."""
    panel = build_panel(
        snapshots.filter("pool = 'B'"), active_members, split
    ).selectExpr(
        *_ROSTER_SNAPSHOT_COLUMNS,
        "shares",
        "totals",
        "zip_with(shares, implied, (share, by_rate) -> coalesce(share, by_rate)) AS guesses",
        "exists(amounts, amount -> amount IS NOT NULL) AS has_amounts",
    )
    scale_sql = (
        f"if(abs(guessed - 1) <= {_FULL_POOL_TOLERANCE}, guessed, observed / guessed)"
    )
    with_model_shares = (
        fill_null_elements(panel, _build_snapshot_series(split), "guesses")
        .filter("has_amounts")
        .transform(
            compute_once,
            observed=expr(array_sum("shares")),
            guessed=expr(array_sum("guesses")),
        )
        .selectExpr(
            "*",
            f"if(guessed = 0, NULL, transform(guesses, guess -> guess * {scale_sql})) AS model_shares",
        )
    )
    return _add_estimates(with_model_shares, "model", split)


def _impute_pool_a(
    snapshots: DataFrame,
    active_members: DataFrame,
    pool_b: DataFrame,
    split: SkewSplit,
    settings: Settings,
) -> DataFrame:
    """Impute pool A from pool B. If observed amounts exceed the reported total, missing members get negative ones."""
    panel = build_panel(
        snapshots.filter("pool = 'A'"), active_members, split
    ).selectExpr(*_ROSTER_SNAPSHOT_COLUMNS, "shares", "totals")
    valid_pool_b = pool_b.filter("kept")
    joined = join_earliest_within_tolerance(
        panel,
        valid_pool_b,
        split,
        "update_time",
        "model_shares",
        settings.match_tolerance_s,
    )
    missing_shares_sql = f"zip_with(shares, {_MODEL_SHARES_SQL}, (share, model) -> if(share IS NULL, model, NULL))"
    filled = fill_null_arrays(joined, _build_snapshot_series(split), "model_shares")
    with_share_sums = compute_once(
        filled,
        observed=expr(array_sum("shares")),
        missing=expr(array_sum(missing_shares_sql)),
    )
    return _add_estimates(
        with_share_sums, "(1 - observed) * model / nullif(missing, 0)", split
    )


def _impute(
    ticks: DataFrame,
    active_members: DataFrame,
    pool: str,
    split: SkewSplit,
    settings: Settings,
) -> DataFrame:
    ticks = split.scatter(ticks, "update_time")
    pool_b = _impute_pool_b(by_snapshot(ticks), active_members, split)
    return (
        pool_b
        if pool == "B"
        else _impute_pool_a(by_snapshot(ticks), active_members, pool_b, split, settings)
    )


def _apply_by_event(
    feeds: Feeds, pool: str, job: Callable[[DataFrame, SkewSplit], DataFrame]
) -> DataFrame:
    """Run `job` on the ticks required for `pool`. Pool A also requires pool B's ticks."""
    return run_with_skew_handling(
        union_pool_ticks(feeds.amounts, feeds.rates, *sorted({"B", pool})),
        ["event_id"],
        job,
    )


def impute(feeds: Feeds, pool: str, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return each member's `model_share`, `estimate` and `kept` in one pool. Pool A uses pool B's model shares."""
    active_members = collect_active_members(feeds.roster)
    imputed = _apply_by_event(
        feeds,
        pool,
        lambda ticks, split: _impute(ticks, active_members, pool, split, settings),
    )
    array_columns = {
        "num_service": "members",
        "model_share": "model_shares",
        "estimate": "estimates",
    }
    return explode_arrays(imputed, **array_columns).selectExpr(
        *SNAPSHOT_KEY, *array_columns, "kept"
    )


def _get_closed_event_members(feeds: Feeds) -> DataFrame:
    """Return the active members of known, closed events.

    Panels exist only for events with active members, so filtering here avoids an extra join on the ticks.
    """
    closed_events = get_closing_times(feeds.schedule, feeds.flags).filter(
        "real_start IS NOT NULL"
    )
    return collect_active_members(feeds.roster).join(
        closed_events, "event_id", "left_semi"
    )


def build_reconciled_snapshots(
    feeds: Feeds, pool: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one pool's valid snapshots of known, closed events, with `members`, `entities` and `repaired` arrays."""

    def impute_and_repair(ticks: DataFrame, split: SkewSplit) -> DataFrame:
        valid_snapshots = _impute(
            ticks, _get_closed_event_members(feeds), pool, split, settings
        ).filter("kept")
        estimates = valid_snapshots.selectExpr(*_ROSTER_SNAPSHOT_COLUMNS, "estimates")
        return lift_small_dips(
            estimates,
            _build_snapshot_series(split),
            "estimates",
            settings.dip_tolerance,
        )

    return _apply_by_event(feeds, pool, impute_and_repair).selectExpr(
        *_ROSTER_SNAPSHOT_COLUMNS, "repaired"
    )


def explode_member_series(snapshots: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode repaired snapshots to one row per member, with its `estimate` (0 if unknown) and `final_share`."""
    with_total = snapshots.withColumn("total", expr(array_sum("repaired", "0L")))
    return explode_arrays(
        with_total, num_service="members", entity_id="entities", value="repaired"
    ).selectExpr(
        *SNAPSHOT_KEY,
        "num_service",
        "entity_id",
        "coalesce(value, 0) AS estimate",
        "if(total != 0 AND value != 0, value / total, 0D) AS final_share",
        *extra_cols,
    )


def build_reconciled_series(
    feeds: Feeds, pool: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each active member's cumulative amount in one pool at each valid snapshot of a known, closed event."""
    return explode_member_series(build_reconciled_snapshots(feeds, pool, settings))


def build_audited_snapshots(
    feeds: Feeds, settings: Settings = DEFAULT_SETTINGS
) -> tuple[DataFrame, DataFrame]:
    """Return the raw snapshots, and both pools' reconciled snapshots with audit columns.

    Stale snapshots are included, with `kept` false and null estimates. `corrections` counts a snapshot's dip repairs
    after the first pass, and `removed_in` is set if it must still be removed to make every member's series monotonic.
    """
    raw_snapshots, active_members = run_concurrently(
        feeds.roster.sparkSession,
        lambda: build_raw_snapshots(feeds.amounts, feeds.rates),
        lambda: stage(_get_closed_event_members(feeds)),
    )

    def reconcile_and_audit(snapshots: DataFrame, split: SkewSplit) -> DataFrame:
        pool_b = stage(_impute_pool_b(snapshots, active_members, split))
        pool_a = _impute_pool_a(snapshots, active_members, pool_b, split, settings)
        both_pools = pool_b.selectExpr("*", "'B' AS pool").union(
            pool_a.selectExpr("*", "'A' AS pool")
        )
        estimates_sql = "if(kept, estimates, array_repeat(bigint(NULL), size(members))) AS estimates"
        imputed = both_pools.selectExpr(
            *_ROSTER_SNAPSHOT_COLUMNS, "pool", "kept", "totals", estimates_sql
        )
        series = _build_snapshot_series(split, "pool", "kept")
        if split.slices:
            repaired = lift_small_dips(
                imputed, series, "estimates", settings.dip_tolerance
            )
            return flag_decreasing_snapshots(
                repaired.drop("estimates", "after_one_pass"),
                series,
                "members",
                "repaired",
            )
        kernels = DipLiftKernel(
            "estimates", "array<bigint>", settings.dip_tolerance
        ), SnapshotRemovalKernel("members", "repaired")
        return apply_kernels_unsliced(imputed, series, *kernels).drop(
            "estimates", "after_one_pass"
        )

    return raw_snapshots, run_with_skew_handling(
        raw_snapshots.filter("size(listed) > 0"),
        ["event_id"],
        reconcile_and_audit,
        weight="size(listed)",
    )


def compute_pool_metrics(audited_snapshots: DataFrame) -> DataFrame:
    """Compute the error against the reported totals and the repair counts for each event and pool.

    The mean error is taken over member rows, each of which is compared with its own reported total.
    """
    differences = transform(
        "totals", lambda reported: col("total") - whole_units(reported)
    )
    abs_error_sql = array_sum("transform(differences, difference -> abs(difference))")
    mean_abs_error_sql = (
        f"try_divide(sum({abs_error_sql}), sum(array_size(array_compact(differences))))"
    )
    return (
        compute_once(
            audited_snapshots,
            total=expr(f"if(kept, {array_sum('repaired', '0L')}, NULL)"),
        )
        .withColumn("differences", when(col("kept"), differences))
        .groupBy(*POOL_KEY)
        .agg(
            expr("min(update_time) FILTER (WHERE kept) AS first_time"),
            expr("max(total) AS max_total"),
            expr(
                "max_by(element_at(differences, -1), update_time) FILTER (WHERE kept) AS last_difference"
            ),
            expr(f"try_divide({mean_abs_error_sql}, avg(total)) AS error_ratio"),
            expr("count_if(NOT kept) AS dropped_snapshots"),
            expr("sum(corrections) AS corrections"),
            expr("count(removed_in) AS non_monotone"),
            expr("count_if(kept) AS kept_snapshots"),
        )
    )


def repair_estimates_backward(
    feeds: Feeds, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Repair pool B's valid estimates by subtracting each dip from the member's earlier rows instead of raising it."""

    def impute_and_repair(ticks: DataFrame, split: SkewSplit) -> DataFrame:
        valid_snapshots = _impute_pool_b(
            by_snapshot(ticks), collect_active_members(feeds.roster), split
        ).filter("kept")
        member_rows = explode_arrays(
            valid_snapshots, num_service="members", estimate="estimates"
        ).filter("estimate IS NOT NULL")
        estimates = member_rows.selectExpr(*MEMBER, "update_time", "estimate")
        return repay_dips_backward(
            estimates,
            split.series(MEMBER, "update_time"),
            "estimate",
            settings.repair_floor,
        )

    return _apply_by_event(feeds, "B", impute_and_repair)
