"""Jobs that load landed files. Each is idempotent: rerunning it on the same files adds no rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_diff, expr

from tickmend.operators.frames import look_up
from tickmend.operators.keys import next_surrogate_key, resolve_keys
from tickmend.plans import calendar, dimensions, landed, load, model, parties
from tickmend.plans.amendments import AMENDMENTS
from tickmend.plans.dimensions import DIMENSIONS, DimensionValueRule, dimension_key_rule
from tickmend.session import run_concurrently, stage
from tickmend.settings import DEFAULT_SETTINGS, Settings
from tickmend.sinks.text_files import read_files, write_files
from tickmend.sinks.warehouse import Warehouse
from tickmend.sources import captures, event_files, programme
from tickmend.sources.landing import get_unreadable_files
from tickmend.sources.tables import InputTables


def load_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load and reconcile every landed day, and return the loaded and rejected row counts per day and table."""
    inputs = InputTables(spark, data_dir)
    warehouse = model.warehouse(spark, settings.output)
    load.load_landed_days(
        inputs["landing_files"], inputs["dimension_rows"], warehouse, settings
    )
    return load.row_counts(warehouse)


def amend_loaded_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the landed files, and count per event and table the rows that late-arriving files changed in loaded days.

    A new warehouse is first bootstrapped from the on-time files, which arrived at most `settings.delay_days` after
    their feed day. Days with no on-time files have nothing to amend and are loaded in that same pass.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = model.warehouse(spark, settings.output)
    landing = inputs["landing_files"]
    existing_dims = inputs["dimension_rows"]
    if not warehouse.holds(model.LOADED_DAY):
        is_on_time = date_diff("modified_at", "feed_day") <= settings.delay_days
        on_time_days = [
            day
            for (day,) in landing.filter(is_on_time)
            .select("feed_day")
            .distinct()
            .collect()
        ]
        load.load_landed_days(
            landing.filter(is_on_time | ~col("feed_day").isin(on_time_days)),
            existing_dims,
            warehouse,
            settings,
        )
    load.load_landed_days(landing, existing_dims, warehouse, settings)
    return warehouse.read(AMENDMENTS).drop("files_checksum")


def backfill_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Backfill the days missing from the schedule, back to the history floor, and return each day's load outcome."""
    inputs = InputTables(spark, data_dir)
    warehouse = model.warehouse(spark, settings.output)
    due_days = calendar.find_due_days(inputs.sql(settings.stored_events_sql), settings)
    landing = inputs["landing_files"].filter(
        col("feed_day").isin([row.feed_day for row in due_days.collect()])
    )
    load.load_landed_days(landing, inputs["dimension_rows"], warehouse, settings)
    tables_by_metric = {
        "n_sessions": "'session'",
        "n_events": "'event'",
        "n_members": "'member'",
        "n_payouts": "'payout'",
        "n_ticks": "'amount_tick', 'rate_tick'",
    }
    agg_exprs = (
        expr(f"sum(if(table_name IN ({names}), n_loaded, 0)) AS {metric}")
        for metric, names in tables_by_metric.items()
    )
    outcome_expr = "CASE WHEN count = 0 THEN 'no_files' WHEN n_sessions = 0 THEN 'no_sessions' ELSE 'loaded' END"
    return (
        due_days.join(landing.groupBy("feed_day").count(), "feed_day", "left")
        .join(
            load.row_counts(warehouse).groupBy("feed_day").agg(*agg_exprs),
            "feed_day",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "feed_day",
            "day_rank AS load_rank",
            f"{outcome_expr} AS outcome",
            *tables_by_metric,
        )
    )


def build_event_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each day's event list as CSV for the collectors to consume."""
    landing = InputTables(spark, data_dir)["landing_files"]
    warehouse = Warehouse(spark, settings.output)
    events = programme.read_event_lists(landing)
    path = warehouse.path("event_lists")
    days = landing.filter("feed = 'programme'").select("feed_day").distinct()
    superseded_df = look_up(
        read_files(spark, path, "csv", events.schema), days, "feed_day", "left_semi"
    )
    run_concurrently(
        spark,
        lambda: write_files(
            events,
            path,
            "csv",
            ["feed_day"],
            ["file_id", "event_no"],
            superseded=superseded_df,
        ),
        lambda: warehouse.append_new(
            landed.UNREADABLE, get_unreadable_files(landing, "programme")
        ),
    )
    return read_files(spark, path, "csv", events.schema).selectExpr(*events.columns)


def load_sessions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load sessions from the programme files, inserting any new location and weather dimension values.

    The returned IDs are resolved against the pre-load dimensions, so a null marks a newly inserted value.
    """
    inputs = InputTables(spark, data_dir)
    warehouse = Warehouse(spark, settings.output)
    landing = inputs["landing_files"]
    existing_dims = inputs["dimension_rows"]
    sessions = programme.read_sessions(landing)
    rules = [
        DimensionValueRule("location", "sessions", "location_name"),
        DimensionValueRule("weather", "sessions", "weather"),
    ]
    dim_values = dimensions.aggregate_dimension_values(
        dimensions.extract_dimension_values(rules, {"sessions": sessions})
    )
    for prefix, lookup in (
        ("known_", existing_dims),
        ("", dimensions.insert_dimension_values(dim_values, existing_dims, warehouse)),
    ):
        key_rules = [
            dimension_key_rule(f"{prefix}{rule.dim_name}_id", rule.dim_name, rule.match)
            for rule in rules
        ]
        sessions = resolve_keys(sessions, key_rules, {DIMENSIONS.name: lookup})
    stored_df = landed.store(
        landed.SESSIONS, sessions, get_unreadable_files(landing, "programme"), warehouse
    )
    return stored_df.drop("location_id", "weather_id")


def load_events(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load events from the programme files, with their business keys and local start times."""
    landing = InputTables(spark, data_dir)["landing_files"]
    warehouse = Warehouse(spark, settings.output)
    events = programme.read_events(landing)
    return landed.store(
        landed.EVENTS, events, get_unreadable_files(landing, "programme"), warehouse
    )


def load_members(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load members from new roster files with standardised party names, plus one link row per associated party.

    Quote timestamps use the UTC offset of the day's programme, and are recomputed if the programme arrives later.
    """
    landing = InputTables(spark, data_dir)["landing_files"]
    warehouse = Warehouse(spark, settings.output)
    with landed.new_files(
        landing, "programme", landed.PROGRAMME_CLOCKS, warehouse
    ) as files:
        programme_offsets = landed.PROGRAMME_CLOCKS.check(
            programme.read_events(files)
        ).distinct()
        warehouse.append_new(landed.PROGRAMME_CLOCKS, programme_offsets)
        daily_offsets = programme.day_offsets(warehouse.read(landed.PROGRAMME_CLOCKS))
        landed.relocalise_days(
            landed.MEMBERS,
            files,
            daily_offsets,
            event_files.localise_members,
            warehouse,
        )
    with landed.new_files(landing, "roster", landed.MEMBERS, warehouse) as files:
        members = event_files.localise_members(
            event_files.read_members(files), daily_offsets
        )
        cleaned_df = stage(parties.with_clean_names(members, settings.stop_words))
        links = parties.split_parties(
            parties.unpivot_roles(cleaned_df, parties.LINKED_ROLES, "clean_name")
        )
        stored_df, _ = run_concurrently(
            spark,
            lambda: landed.store(
                landed.MEMBERS,
                cleaned_df,
                get_unreadable_files(files, "roster"),
                warehouse,
            ),
            lambda: warehouse.append_new(landed.MEMBER_PARTIES, links),
        )
    return stored_df.select(
        *(
            "file_id",
            "row_no",
            "feed_day",
            "num_session",
            "num_event",
            "reference_id",
            "num_service",
            "subject_name",
        ),
        *(
            "withdrawn",
            "result_order",
            "metric_a_return_rate",
            "metric_a_time",
            "collected_at",
        ),
    )


def load_payouts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load the final rates from the payout files, assigning each a surrogate key."""
    landing = InputTables(spark, data_dir)["landing_files"]
    warehouse = Warehouse(spark, settings.output)
    payout_id = next_surrogate_key(
        warehouse.read(landed.PAYOUTS), "payout_id", landed.RECORD_KEY
    )
    with landed.new_files(landing, "payouts", landed.PAYOUTS, warehouse) as files:
        payouts = event_files.read_payouts(files).withColumn("payout_id", payout_id)
        return landed.store(
            landed.PAYOUTS, payouts, get_unreadable_files(files, "payouts"), warehouse
        ).drop("payout_id")


def load_amount_ticks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load amounts from new capture files, quarantining records with an invalid combination."""
    landing = InputTables(spark, data_dir)["landing_files"]
    warehouse = Warehouse(spark, settings.output)
    with landed.new_files(landing, "amounts", landed.AMOUNTS, warehouse) as files:
        records = stage(
            captures.read_amount_records(files).drop(
                "combinaison", "update_ms", "offset_ms"
            )
        )
        rejected_df = records.filter("reason IS NOT NULL")
        return landed.store(
            landed.AMOUNTS, records.filter("reason IS NULL"), rejected_df, warehouse
        )


def load_rate_ticks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load rates from new capture files using the UTC offset of the day's amount files, even if those arrive later."""
    landing = InputTables(spark, data_dir)["landing_files"]
    warehouse = Warehouse(spark, settings.output)
    with landed.new_files(landing, "amounts", landed.AMOUNT_CLOCKS, warehouse) as files:
        warehouse.append_new(landed.AMOUNT_CLOCKS, captures.read_file_offsets(files))
        daily_offsets = captures.get_daily_utc_offsets(
            warehouse.read(landed.AMOUNT_CLOCKS)
        )
        landed.relocalise_days(
            landed.RATES, files, daily_offsets, captures.localise_rates, warehouse
        )
    with landed.new_files(landing, "rates", landed.RATES, warehouse) as files:
        ticks = captures.localise_rates(
            captures.read_rate_records(files), daily_offsets
        )
        stored_df = landed.store(
            landed.RATES, ticks, get_unreadable_files(files, "rates"), warehouse
        )
    return stored_df.drop("update_ms", "collected_ms", "offset_ms")


def load_flags(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load one open/closed flag from each new status file."""
    landing = InputTables(spark, data_dir)["landing_files"]
    warehouse = Warehouse(spark, settings.output)
    with landed.new_files(landing, "flags", landed.FLAGS, warehouse) as files:
        return landed.store(
            landed.FLAGS,
            captures.read_flags(files),
            get_unreadable_files(files, "flags"),
            warehouse,
        )
