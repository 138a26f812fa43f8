"""Build panels from raw ticks: pool snapshots with an array element for every active member.

A snapshot is all rows of one pool that share a feed timestamp. Polls overlap and the feed publishes revisions,
so one member of a snapshot can have duplicate ticks while others have none.

A panel has one row per snapshot, with arrays aligned to the event's `members`. Row size is bounded by the number
of active members, per-snapshot sums need no shuffle, and sorting by time handles a tenth as many rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, lit, when

from tickmend.functions.arrays import array_sum
from tickmend.functions.feed import (
    in_pools,
    is_active,
    pool_code,
    rate_weight,
    tick_rank_sql,
)
from tickmend.functions.numbers import finite_or_null
from tickmend.operators.frames import compute_once, look_up, union_all, explode_arrays
from tickmend.operators.series import SkewSplit, run_with_skew_handling
from tickmend.session import stage

SNAPSHOT_KEY = ["event_id", "update_time"]
SNAPSHOT_WINDOW_SQL = f"OVER (PARTITION BY {', '.join(SNAPSHOT_KEY)})"
HAS_ONE_MEMBER = "size(combinaison) = 1 AND get(combinaison, 0) IS NOT NULL"
_TICK_COLUMNS = [*SNAPSHOT_KEY, "pool", "num_service", "collected_at", "pool_total"]
_IS_USABLE = "update_time IS NOT NULL AND num_service IS NOT NULL"
_CELLS_TYPE = "array<struct<amount bigint, pool_total bigint, weight double>>"


def _select_amount_rows(amounts: DataFrame, *pools: str) -> DataFrame:
    member = expr("if(size(combinaison) = 1, get(combinaison, 0), NULL)")
    labelled = amounts.filter(in_pools(*pools)).withColumns(
        {"pool": pool_code(), "num_service": member}
    )
    return labelled.selectExpr(
        *_TICK_COLUMNS, "false AS is_rate", "amount", "typeoperation", "feed_day"
    )


def _select_rate_rows(rates: DataFrame) -> DataFrame:
    labelled = rates.withColumns(
        {"pool": lit("B"), "return_rate": finite_or_null(col("return_rate"))}
    )
    return labelled.selectExpr(*_TICK_COLUMNS, "true AS is_rate", "return_rate")


def filter_member_amounts(amounts: DataFrame, *pools: str) -> DataFrame:
    """Return the amount ticks of `pools` that have a timestamp and exactly one member."""
    return (
        _select_amount_rows(amounts, *pools)
        .filter(_IS_USABLE)
        .drop("typeoperation", "feed_day")
    )


def filter_member_rates(rates: DataFrame) -> DataFrame:
    """Return the rate ticks that have a timestamp and a member, labelled as pool B. Non-finite rates become null."""
    return _select_rate_rows(rates).filter(_IS_USABLE)


def union_pool_ticks(amounts: DataFrame, rates: DataFrame, *pools: str) -> DataFrame:
    """Union the usable amount ticks of `pools` with the usable rate ticks."""
    return union_all(
        [_select_amount_rows(amounts, *pools), _select_rate_rows(rates)]
    ).filter(_IS_USABLE)


def by_snapshot(ticks: DataFrame) -> DataFrame:
    """Aggregate the output of `union_pool_ticks` to one row per pool and snapshot.

    `listed` maps each member to its top-ranked amount and total and the weight of its top-ranked rate. Aggregating the
    union aligns both feeds like a full outer join. `first_tick` and `feed_day` come from the amount feed.

    Partial aggregation groups ticks by snapshot and drops exact duplicates before the shuffle; the top-ranked ticks are
    then selected within each array. Spark evaluates lambdas and the arguments of `collect_set` without codegen, so the
    structs are built beforehand and only snapshots with conflicting ticks are sorted. `listed` is unordered.
    """

    def build_tick_struct(feed_filter: str, value_col: str, *extra_cols: str) -> Column:
        struct_fields = ", ".join(
            ["num_service", f"{tick_rank_sql(value_col)} AS rank", *extra_cols]
        )
        return expr(
            f"if({feed_filter} AND {_IS_USABLE}, struct({struct_fields}), NULL)"
        )

    def if_duplicates_sql(array_sql: str, then_sql: str) -> str:
        return f"if(size(array_distinct({array_sql}.num_service)) < size({array_sql}), {then_sql}, {array_sql})"

    def collect_candidates(tick_col: str) -> Column:
        return expr(
            if_duplicates_sql(
                f"collect_set({tick_col})", f"sort_array(collect_set({tick_col}))"
            )
        )

    def deduplicate_sql(candidates_col: str) -> str:
        is_last_for_member = (
            f"NOT tick.num_service <=> get({candidates_col}, i + 1).num_service"
        )
        return if_duplicates_sql(
            candidates_col,
            f"filter({candidates_col}, (tick, i) -> {is_last_for_member})",
        )

    feed_maps_sql = "map_from_arrays(won.num_service, won.rank), map_from_arrays(quoted.num_service, quoted.weight)"
    amounts_only_sql = f"CAST(arrays_zip(won.rank.amount, won.rank.pool_total, quoted.weight) AS {_CELLS_TYPE})"
    member_map_sql = f"""IF(size(quoted) = 0, map_from_arrays(won.num_service, {amounts_only_sql}),
        map_zip_with({feed_maps_sql}, (member, tick, weight) -> struct(tick.amount, tick.pool_total, weight)))"""
    first_total_sql = """IF(array_min(won.rank.pool_total) < array_max(won.rank.pool_total),
        get(array_compact(sort_array(won).rank.pool_total), 0), array_min(won.rank.pool_total))"""
    return (
        ticks.withColumn("weight", rate_weight(col("return_rate")))
        .transform(
            compute_once,
            tick=build_tick_struct("NOT is_rate", "amount"),
            quote=build_tick_struct("is_rate", "return_rate", "weight"),
        )
        .groupBy(*SNAPSHOT_KEY, "pool")
        .agg(
            collect_candidates("tick").alias("ticks"),
            collect_candidates("quote").alias("quotes"),
            expr("bool_or(NOT is_rate) AS in_amounts"),
            expr("bool_or(is_rate) AS in_rates"),
            expr(
                "min(if(is_rate, NULL, struct(collected_at, typeoperation))) AS first_tick"
            ),
            expr("min(feed_day) AS feed_day"),
        )
        .selectExpr(
            "* EXCEPT (ticks, quotes)",
            f"{deduplicate_sql('ticks')} AS won",
            f"{deduplicate_sql('quotes')} AS quoted",
        )
        .selectExpr(
            "* EXCEPT (won, quoted)",
            f"{member_map_sql} AS listed",
            f"{first_total_sql} AS first_total",
        )
    )


def build_raw_snapshots(amounts: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate both pools with `by_snapshot` and stage the result, so reconciliation and its report share one scan.

    Ticks without a timestamp or a single member are aggregated too, but are excluded from `listed`.
    """
    return stage(
        by_snapshot(
            union_all(
                [_select_amount_rows(amounts, "B", "A"), _select_rate_rows(rates)]
            )
        )
    )


def deduplicate_amounts(amounts: DataFrame) -> DataFrame:
    """Keep the top-ranked tick per pool, snapshot and member, with its share of the reported total and tick count."""
    return (
        filter_member_amounts(amounts, "B", "A")
        .groupBy(*SNAPSHOT_KEY, "num_service", "pool")
        .agg(
            expr(f"max({tick_rank_sql('amount')}) AS tick"), expr("count(*) AS n_ticks")
        )
        .selectExpr(
            "event_id",
            "pool",
            "update_time",
            "num_service",
            "tick.amount",
            "tick.pool_total",
            "try_divide(tick.amount, tick.pool_total) AS share",
            "n_ticks",
        )
    )


def get_roster_members(roster: DataFrame) -> DataFrame:
    """Return one row per event and member number, with its lowest `entity_id` and whether any entry is active."""
    return (
        roster.filter("num_service IS NOT NULL")
        .groupBy("event_id", "num_service")
        .agg(
            expr("min(entity_id) AS entity_id"), bool_or(is_active()).alias("is_active")
        )
    )


def compute_implied_shares(rates: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the top-ranked rate per snapshot and member, and the pool share that it implies among active members."""
    return (
        filter_member_rates(rates)
        .groupBy(*SNAPSHOT_KEY, "num_service")
        .agg(expr(f"max({tick_rank_sql('return_rate')}).return_rate AS return_rate"))
        .transform(
            look_up, get_roster_members(roster), ["event_id", "num_service"], "left"
        )
        .withColumn("weight", when(col("is_active"), rate_weight(col("return_rate"))))
        .selectExpr(
            "event_id",
            "update_time",
            "num_service",
            "return_rate",
            "coalesce(is_active, false) AS is_active",
            f"try_divide(weight, sum(weight) {SNAPSHOT_WINDOW_SQL}) AS implied_share",
        )
    )


def collect_active_members(roster: DataFrame) -> DataFrame:
    """Return one row per event with its active `members` in ascending order and their lowest IDs in `entities`."""
    return (
        get_roster_members(roster)
        .filter("is_active")
        .groupBy("event_id")
        .agg(expr("sort_array(collect_list(struct(num_service, entity_id))) AS field"))
        .selectExpr(
            "event_id", "field.num_service AS members", "field.entity_id AS entities"
        )
    )


def build_panel(
    snapshots: DataFrame, active_members: DataFrame, split: SkewSplit
) -> DataFrame:
    """Convert a split's `by_snapshot` rows to per-member arrays of `amounts`, `shares`, `implied` shares and `totals`.

    Missing members get nulls, and withdrawn or unknown members are excluded. A member without a total falls back
    to that of the lowest member number that has one; totals never come from the rate feed.
    """
    return (
        compute_once(
            split.join(snapshots, active_members),
            cells=expr("transform(members, member -> listed[member])"),
        )
        .transform(compute_once, weights=expr(array_sum("cells.weight")))
        .selectExpr(
            *SNAPSHOT_KEY,
            "pool",
            "members",
            "entities",
            "cells.amount AS amounts",
            "transform(cells, cell -> cell.amount / nullif(cell.pool_total, 0)) AS shares",
            "transform(cells, cell -> cell.weight / weights) AS implied",
            "transform(cells, cell -> coalesce(cell.pool_total, first_total)) AS totals",
        )
    )


def build_pool_panels(
    amounts: DataFrame, rates: DataFrame, roster: DataFrame
) -> DataFrame:
    """Build both pools' panels, exploded to one row per member. Rates add snapshots only to events with B amounts."""
    active_members = collect_active_members(roster)

    def build_split_panel(ticks: DataFrame, split: SkewSplit) -> DataFrame:
        snapshots = split.totals(
            by_snapshot(ticks),
            ["event_id"],
            n_of_b="count_if(pool = 'B' AND in_amounts)",
        )
        return build_panel(
            snapshots.filter("pool = 'A' OR n_of_b > 0"), active_members, split
        )

    ticks = union_pool_ticks(amounts, rates, "B", "A")
    array_columns = {
        "num_service": "members",
        "amount": "amounts",
        "share": "shares",
        "implied_share": "implied",
        "pool_total": "totals",
    }
    return explode_arrays(
        run_with_skew_handling(ticks, ["event_id"], build_split_panel), **array_columns
    ).selectExpr("event_id", "pool", "update_time", *array_columns)
