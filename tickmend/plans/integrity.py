"""Unique, foreign key and check constraints, validated after writing because Parquet does not enforce them."""

from pyspark.sql import DataFrame

from tickmend.functions.feed import WITHDRAWN_NUMBER
from tickmend.operators.audit import run_checks, holds, foreign_key, unique
from tickmend.plans import load, model
from tickmend.plans.candidates import EVENT_KEY, SESSION_KEY
from tickmend.plans.dimensions import DIMENSIONS, DIMENSION_VALUE_KEY
from tickmend.plans.late_files import EVENT
from tickmend.plans.reconcile import MEMBER
from tickmend.plans.series_store import QUALITY_TABLE, SERIES_TABLES, SERIES_KEY
from tickmend.sinks.warehouse import Warehouse
from tickmend.sources.tables import InputTables

_EVENT_CHILD_TABLES = (
    "roster_entries",
    "payouts",
    "amount_ticks",
    "rate_ticks",
    "flag_polls",
)
_SINGLE_MEMBER_SQL = (
    f"IF(size(combinaison) = 1, nullif(get(combinaison, 0), {WITHDRAWN_NUMBER}), NULL)"
)
STAGED_CHECKS = (
    unique("event_schedule", "one_id_per_event", *EVENT_KEY),
    holds("event_schedule", "has_start", "start_time IS NOT NULL"),
    *(
        foreign_key(name, "known_event", ["event_id"], "event_schedule")
        for name in _EVENT_CHILD_TABLES
    ),
    holds("roster_entries", "has_number", "num_service IS NOT NULL"),
    unique("roster_entries", "listed_once", *MEMBER),
    holds(
        "payouts", "positive_rate", "payout_rate > 0 AND payout_rate < double('inf')"
    ),
    foreign_key(
        "amount_ticks",
        "known_member",
        ["event_id", _SINGLE_MEMBER_SQL],
        "roster_entries",
        MEMBER,
    ),
    holds("amount_ticks", "within_total", "amount <= pool_total"),
    foreign_key("rate_ticks", "known_member", MEMBER, "roster_entries"),
    holds(
        "rate_ticks", "positive_rate", "return_rate > 0 AND return_rate < double('inf')"
    ),
    unique("dimension_rows", "one_id_per_value", *DIMENSION_VALUE_KEY),
)

_FACT_TABLES = sum(load.FEED_TABLES.values(), ())
_LOADED_EVENT_CHILD_TABLES = [
    table
    for table in (*_FACT_TABLES, QUALITY_TABLE)
    if table not in (model.SESSION, model.EVENT)
]
_DIMENSION_KEY = ["dim_name", "dim_id"]
LOADED_CHECKS = (
    # A day is marked as loaded last, so these checks detect rows left behind by an interrupted load.
    *(
        foreign_key(table.name, "day_completed", ["feed_day"], model.LOADED_DAY.name)
        for table in _FACT_TABLES
    ),
    unique(DIMENSIONS.name, "unique_key", "dim_id"),
    unique(model.MEMBER.name, "unique_key", "entity_id"),
    *(
        unique(table.name, "unique_key", *table.key)
        for table in (
            model.SESSION,
            model.EVENT,
            model.MEMBER_PARTY,
            model.PAYOUT,
            model.COMBINATION,
            QUALITY_TABLE,
        )
    ),
    unique(model.SESSION.name, "listed_once", *SESSION_KEY),
    unique(model.EVENT.name, "listed_once", *EVENT_KEY),
    unique(model.MEMBER.name, "listed_once", *MEMBER),
    foreign_key(model.EVENT.name, "known_session", ["session_id"], model.SESSION.name),
    *(
        foreign_key(table.name, "known_event", EVENT, model.EVENT.name)
        for table in _LOADED_EVENT_CHILD_TABLES
    ),
    foreign_key(
        model.COMBINATION.name, "known_payout", ["payout_id"], model.PAYOUT.name
    ),
    *(
        foreign_key(table.name, "known_member", ["entity_id"], model.MEMBER.name)
        for table in (model.MEMBER_PARTY, model.COMBINATION, *SERIES_TABLES.values())
    ),
    *(
        foreign_key(
            table,
            f"known_{dim_name}",
            [f"'{dim_name}'", f"{dim_name}_id"],
            DIMENSIONS.name,
            _DIMENSION_KEY,
        )
        for dim_name, table, *_ in load.DIMENSION_RULES
    ),
    foreign_key(
        model.MEMBER_PARTY.name,
        "known_party",
        ["party_role", "party_id"],
        DIMENSIONS.name,
        _DIMENSION_KEY,
    ),
    *(
        unique(table.name, "unique_key", *SERIES_KEY)
        for table in SERIES_TABLES.values()
    ),
    *(
        foreign_key(table.name, "has_report", EVENT, QUALITY_TABLE.name)
        for table in SERIES_TABLES.values()
    ),
)


def staged_faults(inputs: InputTables) -> DataFrame:
    """Run the integrity checks on the staged input tables."""
    return run_checks(
        {check.table: inputs[check.table] for check in STAGED_CHECKS},
        STAGED_CHECKS,
        "event_id",
    )


def audit_loaded_tables(warehouse: Warehouse) -> DataFrame:
    """Run the integrity checks on the relational model and its series tables. A completed load has no violations."""
    tables = (
        *_FACT_TABLES,
        model.LOADED_DAY,
        DIMENSIONS,
        QUALITY_TABLE,
        *SERIES_TABLES.values(),
    )
    return run_checks(
        {table.name: warehouse.read(table) for table in tables},
        LOADED_CHECKS,
        "event_id",
    )
