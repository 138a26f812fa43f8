"""Jobs that run on the combined data from the staged tables and the days loaded into the warehouse."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickmend.jobs import loading
from tickmend.models import outcomes
from tickmend.models.store import ModelRun
from tickmend.operators.frames import union_all
from tickmend.operators.keys import resolve_keys
from tickmend.plans import integrity, load, loaded, model
from tickmend.plans.parties import build_party_key_rule
from tickmend.session import stage
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sinks.warehouse import Warehouse
from tickmend.sources.tables import InputTables


def _load_and_refresh(inputs: InputTables, settings: Settings) -> Warehouse:
    warehouse = model.warehouse(inputs.spark, settings.output)
    existing_dims = inputs["dimension_rows"]
    load.load_landed_days(inputs["landing_files"], existing_dims, warehouse, settings)
    loaded.refresh_history(
        inputs["event_schedule"],
        inputs["roster_entries"],
        existing_dims,
        warehouse,
        settings,
    )
    return warehouse


def refresh_loaded_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the landed files, then count each party's prior events and wins across staged and loaded days.

    `party_id` is the party's dimension ID. `known_id` is the same ID, set only if it existed before any load.
    """
    inputs = InputTables(spark, data_dir)
    history_df = _load_and_refresh(inputs, settings).read(loaded.HISTORY)
    resolved_df = resolve_keys(
        history_df,
        [build_party_key_rule("known_id", "known")],
        {"known": inputs["dimension_rows"]},
    )
    return resolved_df.select(
        "party_role",
        "party_name",
        "event_ref",
        "known_id",
        "party_id",
        "won",
        "prior_events",
        "prior_wins",
    )


def score_loaded_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write features for all active loaded members, with win probabilities from `settings.train_before` onward.

    The model is trained on both staged and loaded events before that date.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = _load_and_refresh(inputs, settings)
    standing = loaded.compute_combined_standing(
        inputs["event_schedule"], inputs["roster_entries"], warehouse, settings
    )
    run = ModelRun("loaded_win_probability", warehouse)
    entrants = stage(outcomes.prepare_entrants(standing, settings))
    members = entrants.filter("is_loaded")
    win_model = outcomes.fit_win_model(entrants, run)
    scored_df = stage(
        outcomes.with_win_probability(members.filter("NOT is_past"), win_model)
    )
    outcomes.report_loss(scored_df, run)
    labelled_df = union_all([scored_df, members.filter("is_past")]).selectExpr(
        "*", "result_order <=> 1 AS won"
    )
    warehouse.replace_all(
        loaded.SCORES, loaded.with_track_records(labelled_df, warehouse)
    )
    return warehouse.read(loaded.SCORES)


def audit_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the landed files, then count primary and foreign key violations in the loaded tables and series.

    Parquet does not enforce these constraints. If `settings.update_warehouse` is false, the audit is read-only,
    which exposes the state left by an interrupted load or another writer.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = model.warehouse(spark, settings.output)
    if settings.update_warehouse:
        load.load_landed_days(
            inputs["landing_files"], inputs["dimension_rows"], warehouse, settings
        )
    return integrity.audit_loaded_tables(warehouse)


def warehouse_day_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill the days that are due, then return the result of `report_day_status`."""
    settings = replace(settings, output=Warehouse(spark, settings.output).root)
    loading.backfill_days(spark, data_dir, settings)
    return report_day_status(spark, data_dir, settings)


def report_day_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report missing days, missing rosters and overdue payouts without modifying the warehouse."""
    inputs = InputTables(spark, data_dir)
    staged_tables = (
        inputs[name] for name in ("event_schedule", "roster_entries", "payouts")
    )
    return loaded.day_status(
        *staged_tables, model.warehouse(spark, settings.output), settings
    )
