"""Jobs that standardise party names, link parties to members and maintain party history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickmend.operators.keys import resolve_keys
from tickmend.plans import dimensions, history, parties
from tickmend.session import repartition_small_scan, stage
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sinks.warehouse import Table, Warehouse
from tickmend.sources.tables import InputTables

PARTY_LINKS = Table(
    "party_links",
    """entity_id bigint, party_role string, slot_no int, event_id bigint, party_name string, known_id bigint,
    party_id bigint""",
    ["entity_id", "party_role", "slot_no"],
    partition_by=["party_role"],
)


def standardize_names(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Normalise each party name field in the roster to its match key."""
    names = parties.clean_names(
        repartition_small_scan(InputTables(spark, data_dir)["roster_entries"]),
        parties.ROLES,
        settings.stop_words,
    )
    return names.select("entity_id", "party_role", "clean_name")


def party_name_variants(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List the spelling variants of each match key, to detect keys that merge distinct parties."""
    names = parties.clean_names(
        repartition_small_scan(InputTables(spark, data_dir)["roster_entries"]),
        parties.ROLES,
        settings.stop_words,
    )
    return parties.summarize_spelling_variants(names)


def load_party_links(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Link each entry to its supervisors, owners and organizations, inserting dimension rows for new parties."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, settings.output)
    names = parties.clean_names(
        repartition_small_scan(inputs["roster_entries"]),
        parties.LINKED_ROLES,
        settings.stop_words,
    )
    links = stage(
        parties.split_parties(names).select(*PARTY_LINKS.key, "event_id", "party_name")
    )
    dim_values = links.selectExpr(
        "party_role AS dim_name", "party_name AS natural_key", "date(NULL) AS first_day"
    )
    existing_dims = inputs["dimension_rows"]
    merged_dims = dimensions.insert_dimension_values(
        dimensions.aggregate_dimension_values(dim_values), existing_dims, warehouse
    )
    key_rules = [
        parties.build_party_key_rule("known_id", "known"),
        parties.build_party_key_rule("party_id", "merged"),
    ]
    warehouse.append_new(
        PARTY_LINKS,
        resolve_keys(links, key_rules, {"known": existing_dims, "merged": merged_dims}),
    )
    return warehouse.read(PARTY_LINKS)


def refresh_party_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Recompute the history of all subjects, operators, supervisors and owners, and write it partitioned by role."""
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, settings.output)
    roster = repartition_small_scan(inputs["roster_entries"])
    schedule = inputs["event_schedule"]
    appearances = history.build_appearances(
        roster, schedule, history.HISTORY_ROLES, settings.stop_words
    )
    warehouse.replace_all_arranged(
        history.PARTY_HISTORY, history.with_track_record(appearances)
    )
    return warehouse.read(history.PARTY_HISTORY).drop("feed_day", "start_time")


def merge_backfilled_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the events before `settings.backfilled_before` into the subject history table.

    An empty table is first bootstrapped from the later events only. Returns the full table,
    with each row's change type in `change_kind`.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, settings.output)
    table = history.SUBJECT_HISTORY
    appearances = history.build_appearances(
        inputs["roster_entries"],
        inputs["event_schedule"],
        ["subject"],
        settings.stop_words,
    )
    is_backfilled = col("feed_day") < settings.backfilled_before
    if warehouse.read(table).isEmpty():
        warehouse.replace_partitions(
            table, history.with_track_record(appearances.filter(~is_backfilled))
        )
    changes = history.merge_appearances(
        appearances.filter(is_backfilled), table, warehouse
    ).selectExpr(
        *history.APPEARANCE_KEY,
        "old_events",
        "old_wins",
        "if(old_events IS NULL, 'insert', 'update') AS change"
    )
    return (
        warehouse.read(table)
        .join(changes, history.APPEARANCE_KEY, "left")
        .selectExpr(
            "party_name AS subject_name",
            "event_id",
            "coalesce(change, 'same') AS change_kind",
            "if(change IS NULL, prior_events, old_events) AS old_events",
            "if(change IS NULL, prior_wins, old_wins) AS old_wins",
            "prior_events",
            "prior_wins",
        )
    )
