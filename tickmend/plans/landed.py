"""Typed tables for landed files, one per feed, with every record keyed by its file and position.

Rosters and rates take their UTC offset from another feed of the same day, which may land later or be superseded by a
later file. Their rows therefore store the UTC timestamps and the applied offset, so local times can be recomputed
without reparsing when the day's offset changes. The resulting tables do not depend on file arrival order.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tickmend.plans import progress
from tickmend.session import run_concurrently, stage
from tickmend.sinks.warehouse import Table, Warehouse

RECORD_KEY = ["file_id", "row_no"]

# Quarantine table for unreadable input: whole files (`row_no` 0) and individual records.
UNREADABLE = Table(
    "unreadable_input",
    "feed_day date, feed string, file_id bigint, row_no int, reason string, detail string",
    RECORD_KEY,
    partition_by=["feed"],
)
SESSIONS = Table(
    "landed_sessions",
    """file_id bigint, session_no int, feed_day date, session_day date, num_session bigint, location_name string,
    weather string, n_events int, known_location_id bigint, known_weather_id bigint, location_id bigint,
    weather_id bigint""",
    ["file_id", "session_no"],
)
EVENTS = Table(
    "landed_events",
    """file_id bigint, event_no int, feed_day date, num_session bigint, num_event int, reference_id string,
    offset_ms bigint, start_time timestamp_ntz, event_status string, category string, finished boolean,
    condition_value double""",
    ["file_id", "event_no"],
)
MEMBERS = Table(
    "landed_members",
    """file_id bigint, row_no int, feed_day date, num_session bigint, num_event int, reference_id string,
    num_service int, subject_name string, withdrawn boolean, result_order int, metric_a_return_rate double,
    metric_a_time timestamp_ntz, collected_at timestamp_ntz, metric_b_time timestamp_ntz, margin_text string,
    form_text string, operator_name string, supervisor_name string, owner_name string, organization_name string,
    metric_a_ms bigint, metric_b_ms bigint, offset_ms bigint""",
    RECORD_KEY,
)
MEMBER_PARTIES = Table(
    "landed_member_parties",
    "file_id bigint, row_no int, feed_day date, party_role string, slot_no int, party_name string",
    [*RECORD_KEY, "party_role", "slot_no"],
)
PAYOUTS = Table(
    "landed_payouts",
    """file_id bigint, row_no int, feed_day date, num_session bigint, num_event int, typeoperation string,
    base_stake bigint, adjusted_value string, observation_type string, operation_family string,
    payout_label string, payout_rate double, combination string, collected_at timestamp_ntz, payout_id bigint""",
    RECORD_KEY,
)
AMOUNTS = Table(
    "landed_amounts",
    """file_id bigint, row_no int, feed_day date, num_session bigint, num_event int, typeoperation string,
    pool string, combination string, num_service int, update_time timestamp_ntz, collected_at timestamp_ntz,
    amount bigint, pool_total bigint""",
    RECORD_KEY,
)
RATES = Table(
    "landed_rates",
    """file_id bigint, row_no int, feed_day date, num_session bigint, num_event int, num_service int,
    update_time timestamp_ntz, collected_at timestamp_ntz, return_rate double, pool_total bigint,
    update_ms bigint, collected_ms bigint, offset_ms bigint""",
    RECORD_KEY,
)
FLAGS = Table(
    "landed_flags",
    "file_id bigint, feed_day date, num_session bigint, num_event int, polled_epoch_s bigint, available_flag boolean",
    ["file_id"],
)
# The UTC offsets that each amount file and each programme file reports for its day.
AMOUNT_CLOCKS = Table(
    "landed_clocks",
    "feed_day date, file_id bigint, offset_ms bigint, update_ms bigint",
    ["file_id", "offset_ms"],
)
PROGRAMME_CLOCKS = Table(
    "landed_programme_clocks",
    "feed_day date, file_id bigint, offset_ms bigint",
    ["file_id"],
)


@contextmanager
def new_files(
    landing: DataFrame, feed: str, table: Table, warehouse: Warehouse
) -> Iterator[DataFrame]:
    """Yield the files of `feed` not yet ingested into `table`, and mark them as processed if the block succeeds."""
    checkpoint_table = Table(
        f"{table.name}_files",
        "file_id bigint, feed_day date",
        ["file_id"],
        partition_by=(),
    )
    files = landing.filter(col("feed") == feed)
    pending_files = progress.pending(checkpoint_table, files, warehouse)
    if warehouse.holds(checkpoint_table):
        pending_days = [
            day for (day,) in pending_files.select("feed_day").distinct().collect()
        ]
        files = files.filter(col("feed_day").isin(pending_days)).join(
            pending_files, "file_id", "left_semi"
        )
    yield files
    warehouse.append(checkpoint_table, pending_files)


def relocalise_days(
    table: Table,
    days: DataFrame,
    offsets: DataFrame,
    localise: Callable[[DataFrame, DataFrame], DataFrame],
    warehouse: Warehouse,
) -> None:
    """Rewrite the partitions in `days` whose applied UTC offset differs from the one in `offsets`."""
    warehouse.recover(table)
    if not warehouse.holds(table):
        return
    applied_offsets = (
        warehouse.read_partitions(table, days)
        .selectExpr("feed_day", "offset_ms AS applied_ms")
        .distinct()
    )
    stale_days = stage(
        applied_offsets.join(offsets, "feed_day", "left").filter(
            "applied_ms IS DISTINCT FROM offset_ms"
        )
    )
    if not stale_days.isEmpty():
        warehouse.rewrite(
            table, localise(warehouse.read_partitions(table, stale_days), offsets)
        )


def store(
    table: Table, records: DataFrame, unreadable: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Append the `records` not already in `table`, quarantine the `unreadable` input, and return the updated table."""
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.append_new(table, records),
        lambda: warehouse.append_new(UNREADABLE, unreadable),
    )
    return warehouse.read(table)
