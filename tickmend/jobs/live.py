"""Streaming jobs. Each resumes from its checkpoint under `settings.output` and returns its table's current contents."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tickmend.models import outcomes
from tickmend.models.store import ModelRun
from tickmend.operators.frames import look_up
from tickmend.plans import captured_days, progress, series_store
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sinks.warehouse import Warehouse
from tickmend.sources.tables import InputTables
from tickmend.streaming import alerts, capture, polls, predictions, ticks

RECONCILED_CAPTURES = progress.event_ledger("reconciled_captures")
# Output subdirectory for the days loaded from captured polls.
CAPTURED_DAYS_DIR = "captured_days"


def _open_inputs_and_warehouse(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[InputTables, Warehouse]:
    return InputTables(spark, data_dir, settings.stream_files_per_batch), Warehouse(
        spark, settings.output
    )


def live_capture(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Capture the amounts, rates and flags of eligible events, up to and including the first poll after the close."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    return capture.capture(inputs, warehouse, settings)


def reconcile_captured_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Capture the landed polls and return each captured event's reconciliation outcome and stored totals.

    Only events whose polls, schedule or roster have changed since the last run are reconciled again.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    capture.capture(inputs, warehouse, replace(settings, stream_interval=None))
    events = warehouse.read(capture.EVENTS)
    tables = inputs["event_schedule"], inputs["roster_entries"]
    filtered_tables = (
        look_up(table, events, "event_id", "left_semi") for table in tables
    )
    pending_events = progress.pending(
        RECONCILED_CAPTURES,
        progress.checksums("event_id", events, *filtered_tables),
        warehouse,
    )
    if not pending_events.isEmpty():
        series_store.reconcile_and_store(
            capture.captured_feeds(pending_events, inputs, warehouse),
            warehouse,
            settings,
        )
        progress.record(RECONCILED_CAPTURES, pending_events, warehouse)
    stored_outcomes = series_store.read_stored_outcomes(warehouse).join(
        events, "event_id", "left_semi"
    )
    return series_store.with_stored_totals(stored_outcomes, warehouse)


def load_captured_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Capture the landed polls, write them as event and day files, then load the files and reconcile their events.

    Only days whose polls, schedule or rosters have changed are reprocessed. Returns each event's loaded row counts
    and, for days that have both pools and rates, its reconciliation outcome.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    days_warehouse = Warehouse(spark, warehouse.path(CAPTURED_DAYS_DIR))
    capture.load_days(inputs, warehouse, days_warehouse, settings)
    reconciled_df = series_store.with_stored_totals(
        series_store.read_stored_outcomes(days_warehouse), days_warehouse
    )
    return captured_days.loaded_counts(days_warehouse).join(
        reconciled_df, "event_id", "left"
    )


def stream_amount_ticks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten incoming amount polls into ticks."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    return polls.append_flattened(inputs, "amounts", warehouse, settings)


def stream_rate_ticks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten incoming rate polls into ticks."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    return polls.append_flattened(inputs, "rates", warehouse, settings)


def stream_status_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Flatten incoming status polls into open/closed flags."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    return polls.append_flattened(inputs, "status", warehouse, settings)


def stream_phase_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count polls per phase of the polling plan to check that the collectors poll at the planned frequency."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    return polls.count_phases(inputs, warehouse, settings)


def stream_prestart_rosters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain each event's latest roster snapshot from shortly before the start."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    return polls.keep_prestart_rosters(inputs, warehouse, settings)


def stream_prediction_cards(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank each upcoming event's members by win probability when its roster arrives, and write a prediction card.

    The model is trained on events before `settings.train_before`. Cards are only stored; no notifications are sent.
    """
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    training_events = inputs["event_schedule"].filter(
        f"feed_day < DATE'{settings.train_before}'"
    )
    entrants = outcomes.prepare_staged_entrants(
        inputs["roster_entries"], training_events, settings
    )
    model = outcomes.fit_win_model(entrants, ModelRun("prediction_cards", warehouse))
    return predictions.update_predictions(model, inputs, warehouse, settings)


def stream_distinct_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate and append rate readings, since consecutive polls often return the same snapshot."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    return ticks.append_distinct_rates(inputs, warehouse, settings)


def stream_latest_amounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain the latest amount for each pool and combination."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    return ticks.update_latest_amounts(inputs, warehouse, settings)


def stream_align_feeds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Join pool B's amount and rate streams on snapshot and member."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    return ticks.update_aligned_feeds(inputs, warehouse, settings)


def stream_reconcile_closed(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Reconcile pool B as soon as an event closes, and return each member's closing amount."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    return ticks.reconcile_on_close(inputs, warehouse, settings)


def stream_log_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Emit one alert per stage and window whose logs contain repeated errors or any critical entry."""
    inputs, warehouse = _open_inputs_and_warehouse(spark, data_dir, settings)
    return alerts.update_alerts(inputs, warehouse, settings)
