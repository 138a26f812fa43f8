"""Features of roster entries: margins, recent form, standing among peers and the assembled feature table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from tickmend.functions.feed import is_active, rate_weight
from tickmend.functions.names import standardize_name
from tickmend.functions.results import (
    filter_by_category,
    parse_margin_lengths,
    mean_place,
    parse_recent_results,
)
from tickmend.operators.frames import look_up
from tickmend.operators.series import SkewSplit, run_with_skew_handling, sum_before
from tickmend.plans import countdown, history
from tickmend.plans.feeds import Feeds
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sinks.warehouse import Table

FORM_LENGTH = 9

MEMBER_FEATURES = Table(
    "member_features",
    """entity_id bigint, event_id bigint, feed_day date, quoted_share double, mean_place double, peer_ratio double,
    category_place double, subject_events bigint, subject_wins bigint, operator_events bigint,
    operator_wins bigint, closing_share double, won boolean""",
    ["entity_id"],
)


def compute_margins(
    roster: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each entry's margin to the previous finisher and its cumulative margin to the winner."""

    def sum_preceding_margins(entries: DataFrame, split: SkewSplit) -> DataFrame:
        ranked = entries.select(
            "entity_id",
            "event_id",
            parse_margin_lengths(col("margin_text"), settings.margin_labels).alias(
                "margin"
            ),
            expr(f"if(result_order > 0, result_order, {2**31}L) AS place"),
        )
        return split.series(["event_id"], "place", "entity_id").scan(
            ranked, {"ahead": sum_before("margin")}
        )

    margins = run_with_skew_handling(roster, ["event_id"], sum_preceding_margins)
    return margins.selectExpr(
        "entity_id", "event_id", "margin", "ahead + margin AS cumulative_margin"
    )


def with_form(entries: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Add recent `results` and `category_results` to roster entries that are already joined to their event."""
    form_text = col("form_text")
    feed_day = col("feed_day")
    results = parse_recent_results(
        form_text,
        feed_day,
        settings.form_categories,
        settings.form_placeholder,
        FORM_LENGTH,
    )
    category_results = filter_by_category(col("results"), col("category_code"))
    return entries.withColumn("results", results).withColumn(
        "category_results", category_results
    )


def explode_form(entries: DataFrame) -> DataFrame:
    """Explode the output of `with_form` into one row per recent result, numbered from the most recent."""
    exploded = entries.selectExpr(
        "entity_id", "posexplode_outer(results) AS (position, result)"
    )
    return exploded.filter("position IS NOT NULL").selectExpr(
        "entity_id", "position + 1 AS form_no", "result.*"
    )


def pivot_form(entries: DataFrame) -> DataFrame:
    """Pivot the results from `with_form` into place columns `m<k>` and category columns `m<k>_d`, padded with zeros."""
    columns = (
        f"coalesce(get(results, {index}).{field}, 0) AS m{index + 1}{suffix}"
        for index in range(FORM_LENGTH)
        for field, suffix in (("place", ""), ("category_code", "_d"))
    )
    return entries.selectExpr("entity_id", *columns)


def pivot_category_form(entries: DataFrame) -> DataFrame:
    """Pivot the places from `with_form` in the event's category into null-padded `m<k>` columns, and add their mean."""
    return entries.withColumn(
        "mean_place", mean_place(col("category_results"))
    ).selectExpr(
        "entity_id",
        *(
            f"get(category_results, {index}).place AS m{index + 1}"
            for index in range(FORM_LENGTH)
        ),
        "size(category_results) AS n_results",
        "mean_place",
    )


def compute_standing(
    roster: DataFrame, schedule: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the `with_form` columns and metrics that compare each entry with the others in its event.

    `peer_ratio` is the other subjects' mean place divided by the subject's own, so values above 1 are better than
    average. `quoted_share` is the entry's inverse quoted rate as a fraction of the total over active entries.
    """

    def add_group_totals(entries: DataFrame, split: SkewSplit) -> DataFrame:
        enriched = with_form(split.join(entries, schedule), settings).withColumns(
            {
                "mean_place": mean_place(col("results")),
                "category_place": mean_place(col("category_results")),
                "is_active": is_active(),
                "weight": when(is_active(), rate_weight(col("metric_a_return_rate"))),
            }
        )
        with_event_totals = split.totals(
            enriched,
            ["event_id"],
            field_sum="sum(mean_place)",
            field_count="count(mean_place)",
            n_active="count_if(is_active)",
            n_winners="count_if(is_active AND result_order = 1)",
            n_quoted="count(weight)",
            weights="sum(weight)",
        )
        return split.totals(
            with_event_totals,
            ["event_id", "subject_name"],
            own_sum="sum(coalesce(mean_place, 0))",
            own_count="count(mean_place)",
            own_place="min_by(mean_place, entity_id)",
        )

    peer_mean_sql = "if(subject_name IS NULL, NULL, try_divide(field_sum - own_sum, field_count - own_count))"
    peer_ratio_sql = "if(own_place = 0 AND subject_name IS NOT NULL, 0D, try_divide(peer_mean, own_place))"
    return (
        run_with_skew_handling(roster, ["event_id"], add_group_totals)
        .selectExpr(
            "*",
            f"{peer_mean_sql} AS peer_mean",
            "try_divide(weight, weights) AS quoted_share",
        )
        .selectExpr("*", f"{peer_ratio_sql} AS peer_ratio")
        .drop(
            "field_sum",
            "field_count",
            "own_sum",
            "own_count",
            "own_place",
            "weight",
            "weights",
        )
    )


def build_member_features(
    feeds: Feeds, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one feature row per active entry of a scheduled event. Only `won` depends on that event's result."""
    roles = ("subject", "operator")
    track_records = history.with_track_record(
        history.build_appearances(
            feeds.roster, feeds.schedule, roles, settings.stop_words
        )
    )
    closing_shares = countdown.shares(
        countdown.resampled_pool_b(feeds, settings.countdown.labels()[:1], settings)
    )
    features = (
        compute_standing(feeds.roster, feeds.schedule, settings)
        .filter("is_active")
        .withColumn(
            "operator_name", standardize_name(col("operator_name"), settings.stop_words)
        )
        .withColumn("won", expr("result_order <=> 1"))
        .transform(
            look_up,
            closing_shares.withColumnRenamed("share", "closing_share"),
            ["event_id", "num_service"],
            "left",
        )
    )
    for role in roles:
        role_records = track_records.filter(f"party_role = '{role}'").selectExpr(
            "event_id",
            f"party_name AS {role}_name",
            f"prior_events AS {role}_events",
            f"prior_wins AS {role}_wins",
        )
        features = look_up(features, role_records, ["event_id", f"{role}_name"], "left")
    return MEMBER_FEATURES.check(features)
