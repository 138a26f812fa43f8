"""A combined history over the staged tables and the loaded days.

Events from both sources are keyed by `event_ref`: the staged `event_id` cast to string, or a loaded event's
`reference_id`. A loaded event whose day, session and number are also staged is excluded to avoid double counting.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    reverse,
)

from tickmend.functions.feed import is_active
from tickmend.functions.results import map_lookup
from tickmend.functions.times import date_range
from tickmend.operators.frames import look_up, union_all
from tickmend.operators.keys import resolve_keys
from tickmend.plans import dimensions, history, model
from tickmend.plans.candidates import EVENT_KEY
from tickmend.plans.dimensions import DIMENSIONS, with_dimension_name
from tickmend.plans.events import is_payout_due
from tickmend.plans.features import compute_standing
from tickmend.plans.parties import build_party_key_rule
from tickmend.session import stage
from tickmend.settings import Settings
from tickmend.sinks.warehouse import Table, Warehouse

HISTORY = Table(
    "party_record",
    """party_role string, party_name string, event_ref string, party_id bigint, won boolean, prior_events bigint,
    prior_wins bigint, feed_day date, start_time timestamp_ntz""",
    ["party_id", "event_ref"],
    partition_by=["party_role"],
)
SCORES = Table(
    "member_score",
    """feed_day date, num_session bigint, num_event int, num_service int, quoted_share double, mean_place double,
    peer_ratio double, category_place double, subject_events bigint, subject_wins bigint, operator_events bigint,
    operator_wins bigint, won boolean, win_probability double""",
    ["num_session", "num_event", "num_service"],
)


def read_completed_days(table: Table, warehouse: Warehouse) -> DataFrame:
    """Read a table of the relational model, excluding days whose load has not finished."""
    return warehouse.read_partitions(table, warehouse.read(model.LOADED_DAY))


def get_loaded_only_events(schedule: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the loaded events that are not in the staged `schedule`."""
    events = read_completed_days(model.EVENT, warehouse).withColumnRenamed(
        "reference_id", "event_ref"
    )
    return events.join(schedule, EVENT_KEY, "left_anti")


def refresh_history(
    schedule: DataFrame,
    roster: DataFrame,
    seed_dimensions: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
) -> None:
    """Rebuild `HISTORY` with every party's track record across both sources, assigning ids to new staged parties."""
    staged = stage(
        history.build_appearances(
            roster, schedule, history.HISTORY_ROLES, settings.stop_words
        )
    )
    occurrences = staged.selectExpr(
        "party_role AS dim_name", "party_name AS natural_key", "feed_day AS first_day"
    )
    dimension_rows = dimensions.insert_dimension_values(
        dimensions.aggregate_dimension_values(occurrences), seed_dimensions, warehouse
    )
    staged_with_ids = resolve_keys(
        staged,
        [build_party_key_rule("party_id", DIMENSIONS.name)],
        {DIMENSIONS.name: dimension_rows},
    )
    party_names = dimension_rows.selectExpr(
        "dim_id AS party_id", "natural_key AS party_name"
    )
    loaded = look_up(
        _build_loaded_appearances(schedule, warehouse), party_names, "party_id"
    )
    combined = loaded.unionByName(
        staged_with_ids.selectExpr(
            "* EXCEPT (event_id)", "string(event_id) AS event_ref"
        )
    )
    warehouse.replace_all(HISTORY, history.with_track_record(combined))


def _build_loaded_appearances(schedule: DataFrame, warehouse: Warehouse) -> DataFrame:
    members = read_completed_days(model.MEMBER, warehouse).filter(is_active())
    direct_parties = members.selectExpr(
        "*",
        "stack(2, 'subject', subject_id, 'operator', operator_id) AS (party_role, party_id)",
    )
    party_links = read_completed_days(model.MEMBER_PARTY, warehouse).filter(
        col("party_role").isin(*history.HISTORY_ROLES)
    )
    linked_parties = members.join(
        party_links.select("entity_id", "party_role", "party_id"), "entity_id"
    )
    events = (
        get_loaded_only_events(schedule, warehouse)
        .select("event_id", "event_ref", "start_time")
        .dropna()
    )
    return (
        look_up(
            direct_parties.unionByName(linked_parties).filter("party_id IS NOT NULL"),
            events,
            "event_id",
        )
        .groupBy("party_role", "party_id", "event_ref", "feed_day", "start_time")
        .agg(expr("bool_or(result_order <=> 1) AS won"))
    )


def compute_combined_standing(
    schedule: DataFrame, roster: DataFrame, warehouse: Warehouse, settings: Settings
) -> DataFrame:
    """Run `compute_standing` over both sources, with `event_ref` as `event_id` and `is_loaded` marking the source."""
    events = with_dimension_name(
        get_loaded_only_events(schedule, warehouse), "category", warehouse
    )
    events = stage(
        events.withColumn(
            "category_code", map_lookup(settings.category_codes, col("category_name"))
        )
    )
    members = look_up(
        read_completed_days(model.MEMBER, warehouse),
        events.select("event_id", "event_ref"),
        "event_id",
    )
    members = with_dimension_name(members, "subject", warehouse)
    event_columns = [*EVENT_KEY, "category_code"]
    entry_columns = [
        "num_service",
        "statut",
        "subject_name",
        "form_text",
        "result_order",
        "metric_a_return_rate",
    ]
    all_events = union_all(
        [
            schedule.selectExpr(
                "string(event_id) AS event_id", *event_columns, "false AS is_loaded"
            ),
            events.selectExpr(
                "event_ref AS event_id", *event_columns, "true AS is_loaded"
            ),
        ]
    )
    all_entries = union_all(
        [
            roster.selectExpr(
                "string(event_id) AS event_id",
                "array(entity_id) AS entity_id",
                *entry_columns,
            ),
            members.selectExpr(
                "event_ref AS event_id",
                "array(file_id, row_no) AS entity_id",
                *entry_columns,
                "subject_id",
                "operator_id",
            ),
        ]
    )
    return compute_standing(stage(all_entries), all_events, settings)


def with_track_records(members: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Join the stored subject and operator track records to loaded members from `compute_combined_standing`."""
    for role in ("subject", "operator"):
        role_history = warehouse.read(HISTORY).filter(col("party_role") == role)
        count_exprs = f"prior_events AS {role}_events", f"prior_wins AS {role}_wins"
        role_records = role_history.selectExpr(
            "event_ref AS event_id", f"party_id AS {role}_id", *count_exprs
        )
        members = look_up(members, role_records, ["event_id", f"{role}_id"], "left")
    return members


def day_status(
    schedule: DataFrame,
    roster: DataFrame,
    payouts: DataFrame,
    warehouse: Warehouse,
    settings: Settings,
) -> DataFrame:
    """Classify each history day as 'stored', 'backfilled' or 'missing', and count events without members or payouts."""

    def count_incomplete_events(
        source: str, events: DataFrame, members: DataFrame, event_payouts: DataFrame
    ) -> DataFrame:
        for flag_column, child_rows in (
            ("has_members", members),
            ("has_payouts", event_payouts),
        ):
            events = events.join(
                child_rows.selectExpr("event_id", f"true AS {flag_column}").distinct(),
                "event_id",
                "left",
            )
        return events.groupBy("feed_day", lit(source).alias("day_status")).agg(
            expr("count(*) AS n_events"),
            expr("count_if(has_members IS NULL) AS n_without_members"),
            count_if(is_payout_due() & isnull("has_payouts")).alias(
                "n_without_payouts"
            ),
        )

    sessions = read_completed_days(model.SESSION, warehouse)
    loaded_tables = (
        read_completed_days(table, warehouse)
        for table in (model.EVENT, model.MEMBER, model.PAYOUT)
    )
    counts = count_incomplete_events("stored", schedule, roster, payouts).union(
        count_incomplete_events("backfilled", *loaded_tables)
    )
    available_days = schedule.selectExpr("feed_day", "true AS staged").union(
        sessions.selectExpr("feed_day", "false")
    )
    calendar = date_range(
        lit(settings.history_floor),
        lit(settings.today - timedelta(days=settings.delay_days)),
    )
    coverage = available_days.agg(
        expr("collect_set(feed_day) FILTER (WHERE staged) AS stored"),
        reverse(array_except(calendar, collect_set("feed_day"))).alias("missing"),
    )
    status_sql = "if(missing_rank > 0, 'missing', if(array_contains(stored, feed_day), 'stored', 'backfilled'))"
    return (
        coverage.withColumn("feed_day", explode(calendar))
        .selectExpr(
            "*", "int(nullif(array_position(missing, feed_day), 0)) AS missing_rank"
        )
        .selectExpr("feed_day", f"{status_sql} AS day_status", "missing_rank")
        .join(counts, ["feed_day", "day_status"], "left")
        .fillna(0, ["n_events", "n_without_members", "n_without_payouts"])
    )
