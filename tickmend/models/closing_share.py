"""Forecast each member's closing share of pool B from its share at a cutoff before the event starts.

Late bets move a share towards the value implied by the roster's quoted rate and continue its recent
drift. A linear regression estimates the size of these effects. Quotes made after the cutoff are ignored.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, when

from tickmend.functions.feed import in_pools, is_active, rate_weight
from tickmend.models.store import ModelRun, build_training_set, with_features
from tickmend.operators.frames import look_up
from tickmend.plans.panels import deduplicate_amounts
from tickmend.plans.reconcile import MEMBER
from tickmend.session import stage
from tickmend.settings import Settings
from tickmend.sinks.warehouse import Warehouse

FEATURES = (
    "quoted - now",
    "now - usual",
    "now - 1 / n_members",
    "if(is_active IS FALSE, now, 0)",
)


def _clamp_share(share: str) -> str:
    """Return SQL that clamps a share to [0, 1], so that an outlier from a misreported total cannot dominate the fit."""
    return f"CASE WHEN {share} < 0 THEN 0D WHEN {share} > 1 THEN 1D ELSE {share} END"


def _build_member_features(
    amounts: DataFrame, schedule: DataFrame, roster: DataFrame, lead_s: int
) -> DataFrame:
    """Return the members that have a share as of the cutoff, with their features and closing share, if any."""
    cutoff = f"start_time - INTERVAL {lead_s} SECONDS"
    cutoff_filter = f"FILTER (WHERE update_time <= {cutoff})"
    quotes = roster.groupBy(*MEMBER).agg(
        bool_or(is_active()).alias("is_active"),
        F.max(when(is_active(), rate_weight(col("metric_a_return_rate")))).alias(
            "weight"
        ),
        expr("max(metric_a_time) AS quoted_at"),
    )
    event_window = "OVER (PARTITION BY event_id)"
    return (
        deduplicate_amounts(amounts.filter(in_pools("B")))
        .filter("share IS NOT NULL")
        .transform(look_up, schedule, "event_id")
        .groupBy(*MEMBER, "feed_day", "start_time")
        .agg(
            expr(f"max_by(share, update_time) {cutoff_filter} AS early_share"),
            expr(f"avg({_clamp_share('share')}) {cutoff_filter} AS usual"),
            expr(
                "max_by(share, update_time) FILTER (WHERE update_time >= start_time) AS closing_share"
            ),
        )
        .filter("early_share IS NOT NULL")
        .join(quotes, MEMBER, "left")
        .withColumn("weight", expr(f"if(quoted_at > {cutoff}, NULL, weight)"))
        .selectExpr("*", f"{_clamp_share('early_share')} AS now")
        .selectExpr(
            "*",
            f"try_divide(weight, sum(weight) {event_window}) * least(sum(if(weight > 0, now, 0)) {event_window}, 1D) AS quoted",
            f"count(*) {event_window} AS n_members",
        )
    )


def forecast_closing_shares(
    amounts: DataFrame,
    schedule: DataFrame,
    roster: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
) -> DataFrame:
    """Train the model and return each held-out member's share at the cutoff and its forecast closing share."""
    run = ModelRun("closing_share", warehouse)
    members = stage(
        _build_member_features(amounts, schedule, roster, settings.forecast_lead_s)
    )
    is_train = col("feed_day") < settings.train_before
    has_closed = "closing_share IS NOT NULL"
    train_df = build_training_set(
        members.filter(is_train).filter(has_closed),
        FEATURES,
        f"{_clamp_share('closing_share')} - now",
    )
    model = run.fit(LinearRegression(regParam=1e-4, solver="normal"), train_df)
    scored_df = model.transform(
        with_features(members.filter(~is_train), FEATURES)
    ).selectExpr("*", f"{_clamp_share('(now + prediction)')} AS forecast_share")
    error_exprs = (
        "pow(forecast_share - closing_share, 2)",
        "pow(early_share - closing_share, 2)",
    )
    run.report(scored_df.filter(has_closed), squared_error=error_exprs)
    return scored_df.select(*MEMBER, "early_share", "forecast_share")
