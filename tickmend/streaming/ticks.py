"""Streaming jobs over staged ticks and flags. Merges are order-independent, so late data corrects the result."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickmend.functions.feed import tick_rank_sql
from tickmend.functions.times import EPOCH
from tickmend.plans.feeds import Feeds
from tickmend.plans.observed import COMBINATION, filter_combination_ticks
from tickmend.plans.panels import union_pool_ticks
from tickmend.plans.series_store import (
    SERIES_DDL,
    SERIES_KEY,
    build_pool_b_series_with_day,
)
from tickmend.session import stage
from tickmend.settings import Settings
from tickmend.sinks import ranges
from tickmend.sinks.ranges import RangePartitionedTable, AffectedRanges
from tickmend.sinks.warehouse import Warehouse
from tickmend.sources.tables import InputTables
from tickmend.streaming.runner import (
    define_event_table,
    materialize_aggregate,
    run,
    upsert_stream,
)

# Range-partition by time within each event so that the latest ticks span few ranges, even for high-volume events.
_UPDATE_MICROS_SQL = f"CAST(update_time - {EPOCH} AS decimal(18, 6)) * 1000000"

DISTINCT_RATES_TABLE = RangePartitionedTable(
    "distinct_rates",
    "event_id bigint, num_service int, update_time timestamp_ntz, return_rate double, pool_total bigint",
    ["event_id", "num_service", "update_time", "return_rate", "pool_total"],
    then_by=[f"coalesce(bigint({_UPDATE_MICROS_SQL}), pool_total, 0)"],
    rows_per_position=8,
)
LATEST_AMOUNTS_TABLE = RangePartitionedTable(
    "latest_amounts",
    """event_id bigint, typeoperation string, combination string, update_time timestamp_ntz, amount bigint,
    pool_total bigint, peak_amount bigint""",
    COMBINATION,
    then_by=["xxhash64(typeoperation, combination)"],
)
# A feed's collection timestamp is null until its side of the row has arrived.
ALIGNED_FEEDS_TABLE = RangePartitionedTable(
    "aligned_feeds",
    """event_id bigint, update_time timestamp_ntz, num_service int, amount bigint, pool_total bigint,
    return_rate double, found_in string, collected_at timestamp_ntz, rate_total bigint,
    rate_collected_at timestamp_ntz""",
    SERIES_KEY,
    then_by=[_UPDATE_MICROS_SQL, "num_service"],
)
CLOSED_EVENTS_TABLE = RangePartitionedTable(
    "closed_events", "event_id bigint, real_start timestamp_ntz", ["event_id"]
)
CLOSED_SERIES_TABLE = define_event_table("closed_pool_b_series", SERIES_DDL, SERIES_KEY)


def append_distinct_rates(
    inputs: InputTables, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Deduplicate and append rate readings, then return all stored readings."""

    def append_batch(batch_df: DataFrame, _: int) -> None:
        ranges.append_new(
            DISTINCT_RATES_TABLE, batch_df.distinct(), warehouse, settings
        )

    ticks_df = DISTINCT_RATES_TABLE.check(inputs.stream("rate_ticks"))
    run(ticks_df, DISTINCT_RATES_TABLE.name, append_batch, warehouse, settings)
    return warehouse.read(DISTINCT_RATES_TABLE)


def update_latest_amounts(
    inputs: InputTables, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Upsert the latest and peak amount for each combination, and return the table."""
    latest_tick_col = expr(
        f"max(struct(update_time, {tick_rank_sql('amount')} AS tick)) AS newest"
    )
    latest_amounts_df = (
        filter_combination_ticks(inputs.stream("amount_ticks"))
        .groupBy(*COMBINATION)
        .agg(latest_tick_col, expr("max(amount) AS peak_amount"))
        .select(
            *COMBINATION,
            "newest.update_time",
            "newest.tick.amount",
            "newest.tick.pool_total",
            "peak_amount",
        )
    )
    return materialize_aggregate(
        latest_amounts_df, LATEST_AMOUNTS_TABLE, warehouse, settings
    )


def update_aligned_feeds(
    inputs: InputTables, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Upsert pool B's top-ranked amount and rate into one row per snapshot and member, and return the rows.

    A stream-stream outer join would buffer an unmatched row until the watermark passes and then drop its late
    match. A merge writes the row immediately and fills in the other side whenever it arrives.
    """

    def top_ranked_tick_sql(
        value_col: str, total_col: str, collected_at_col: str
    ) -> str:
        rank_sql = tick_rank_sql(value_col, total_col, collected_at_col)
        return f"max_by(struct({value_col}, {total_col}, {collected_at_col}), {rank_sql}) FILTER (WHERE {collected_at_col} IS NOT NULL)"

    def merge_feeds(df: DataFrame) -> DataFrame:
        found_in_sql = "CASE WHEN quote IS NULL THEN 'amounts' WHEN tick IS NULL THEN 'rates' ELSE 'both' END AS found_in"
        top_ticks_df = df.groupBy(*SERIES_KEY).agg(
            expr(
                f"{top_ranked_tick_sql('amount', 'pool_total', 'collected_at')} AS tick"
            ),
            expr(
                f"{top_ranked_tick_sql('return_rate', 'rate_total', 'rate_collected_at')} AS quote"
            ),
        )
        return top_ticks_df.selectExpr(*SERIES_KEY, "tick.*", "quote.*", found_in_sql)

    ticks_df = union_pool_ticks(
        inputs.stream("amount_ticks"), inputs.stream("rate_ticks"), "B"
    ).selectExpr(
        "* EXCEPT (collected_at)",
        "pool_total AS rate_total",
        "if(is_rate, collected_at, NULL) AS rate_collected_at",
        "if(is_rate, NULL, collected_at) AS collected_at",
    )
    return upsert_stream(
        ticks_df, ALIGNED_FEEDS_TABLE, merge_feeds, warehouse, settings
    ).drop("collected_at", "rate_total", "rate_collected_at")


def reconcile_on_close(
    inputs: InputTables, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Write each event's pool B series in the first micro-batch that reports it closed, and return its last snapshot.

    The other tables are reloaded for each batch to pick up all ticks staged so far.
    """

    def get_earliest_closings(closings_df: DataFrame) -> DataFrame:
        return closings_df.groupBy("event_id").agg(
            expr("min(real_start) AS real_start")
        )

    def reconcile_batch(batch_df: DataFrame, _: int) -> None:
        closings_df = stage(get_earliest_closings(batch_df))
        affected_ranges = AffectedRanges(
            CLOSED_EVENTS_TABLE, closings_df, warehouse, settings
        )
        newly_closed_df = stage(
            closings_df.join(affected_ranges.stored(), "event_id", "left_anti")
        )
        feeds = Feeds.read(inputs).only(newly_closed_df)
        flags_df = newly_closed_df.selectExpr(
            "event_id", "real_start AS polled_at", "false AS available_flag"
        )
        series_df = build_pool_b_series_with_day(
            replace(feeds, flags=flags_df), settings
        )
        warehouse.replace_rows(
            CLOSED_SERIES_TABLE, series_df, newly_closed_df.select("event_id")
        )
        affected_ranges.update(
            closings_df,
            lambda existing_df: get_earliest_closings(
                existing_df.unionByName(closings_df)
            ),
        )

    closings_stream = (
        inputs.stream("flag_polls")
        .filter("NOT available_flag")
        .selectExpr("event_id", "polled_at AS real_start")
    )
    run(
        closings_stream,
        CLOSED_SERIES_TABLE.name,
        reconcile_batch,
        warehouse,
        settings,
        appends_to=[CLOSED_SERIES_TABLE],
    )
    return (
        warehouse.read(CLOSED_SERIES_TABLE)
        .groupBy("event_id", "num_service")
        .agg(
            expr("max(update_time) AS update_time"),
            expr("max_by(estimate, update_time) AS estimate"),
            expr("max_by(final_share, update_time) AS final_share"),
            expr("count(*) AS n_snapshots"),
        )
        .join(warehouse.read(CLOSED_EVENTS_TABLE), "event_id")
        .select(
            "event_id",
            "num_service",
            "real_start",
            "update_time",
            "estimate",
            "final_share",
            "n_snapshots",
        )
    )
