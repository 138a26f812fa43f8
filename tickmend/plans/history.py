"""Track records: each party's cumulative appearance and win counts before each of its events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, when

from tickmend.functions.feed import is_active
from tickmend.functions.names import party_slots, standardize_name
from tickmend.operators.frames import look_up
from tickmend.operators.series import (
    SkewSplit,
    run_with_skew_handling,
    sum_strictly_before,
)
from tickmend.plans.parties import LINKED_ROLES, unpivot_roles
from tickmend.session import stage
from tickmend.sinks.warehouse import Table, Warehouse

HISTORY_ROLES = ("subject", "operator", "supervisor", "owner")
PARTY_KEY = ["party_role", "party_name"]
APPEARANCE_KEY = ["event_id", *PARTY_KEY]

_HISTORY_DDL = """
    party_role string, party_name string, event_id bigint, won boolean, prior_events bigint, prior_wins bigint,
    feed_day date, start_time timestamp_ntz"""
PARTY_HISTORY = Table(
    "party_history",
    _HISTORY_DDL,
    ["party_name", "event_id"],
    partition_by=["party_role"],
)
SUBJECT_HISTORY = Table("subject_history", _HISTORY_DDL, APPEARANCE_KEY)


def build_appearances(
    roster: DataFrame,
    schedule: DataFrame,
    roles: Sequence[str],
    stop_words: Sequence[str],
) -> DataFrame:
    """Return one row per party and event in which it has an active entry, with `won` set if any such entry won.

    Events without a start time are excluded. Subjects are keyed by exact name, all other parties by standardised name.
    """
    entries = look_up(
        roster.filter(is_active()),
        schedule.filter("start_time IS NOT NULL"),
        "event_id",
    )
    role = col("party_role")
    raw_name = col("raw_name")
    name = when(role == "subject", raw_name).otherwise(
        standardize_name(raw_name, stop_words)
    )
    party_names = when(role.isin(*LINKED_ROLES), party_slots(col("name"))).otherwise(
        array("name")
    )
    return (
        unpivot_roles(entries, roles, "raw_name")
        .withColumn("name", name)
        .withColumn("party_name", explode(party_names))
        .filter("party_name != ''")
        .groupBy(*APPEARANCE_KEY, "feed_day", "start_time")
        .agg(expr("bool_or(result_order <=> 1) AS won"))
    )


def with_track_record(appearances: DataFrame) -> DataFrame:
    """Add `prior_events` and `prior_wins` to `appearances`. Events with the same start time do not count as prior."""

    def add_prior_counts(df: DataFrame, split: SkewSplit) -> DataFrame:
        running_totals = {
            "prior_events": sum_strictly_before("1"),
            "prior_wins": sum_strictly_before("int(won)"),
        }
        return split.series(PARTY_KEY, "start_time").scan(df, running_totals)

    return run_with_skew_handling(stage(appearances), PARTY_KEY, add_prior_counts)


def merge_appearances(
    appearances: DataFrame, table: Table, warehouse: Warehouse
) -> DataFrame:
    """Merge `appearances`, including late-arriving ones, into a history table and update the counts of later rows.

    Only parties with new appearances are recomputed. Returns the upserted rows, with their previous
    counts as `old_events` and `old_wins`, which are null for inserted rows.
    """
    stored = warehouse.read(table).withColumnsRenamed(
        {"prior_events": "old_events", "prior_wins": "old_wins"}
    )
    new_rows = appearances.join(stored, APPEARANCE_KEY, "left_anti")
    affected_rows = look_up(
        stored, new_rows.select(*PARTY_KEY).distinct(), PARTY_KEY, "left_semi"
    )
    recomputed = with_track_record(
        affected_rows.unionByName(new_rows, allowMissingColumns=True)
    )
    changes = stage(
        recomputed.filter(
            "NOT (old_events <=> prior_events AND old_wins <=> prior_wins)"
        )
    )
    warehouse.replace_rows(
        table,
        changes,
        changes.select(*dict.fromkeys([*table.partition_by, *APPEARANCE_KEY])),
    )
    return changes
