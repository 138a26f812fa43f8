"""Readers for daily programmes: JSON documents of sessions, their events and each event's operations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, from_json

from tickmend.functions.feed import FINISHED
from tickmend.functions.numbers import parse_decimal_comma, read_integer
from tickmend.functions.times import cut_time, to_wall_time
from tickmend.operators.frames import compute_once
from tickmend.sources.landing import get_readable_files

# Numbers are read as strings and cast individually, so `3.0` parses as 3 and an invalid value nulls only its own field.
PROGRAMME_SCHEMA = """
    programme struct<sessions array<struct<
        datesession string, numsession string, location string, weather string,
        events array<struct<
            numsession string, numOrdre string, numOrder string, start_time string, timezoneOffset string,
            courseExclusiveInternet string, observation_type string, status string, category string,
            condition_metric struct<valeurMesure string>,
            operations array<struct<typeoperation string, input_valueBase string>>>>>>>"""


def _parse_programmes(landing_df: DataFrame) -> DataFrame:
    """Return one row per readable file, with its sessions, their flattened events, and the first event's UTC offset."""
    sessions = from_json("body", PROGRAMME_SCHEMA)["programme"]["sessions"]
    return (
        compute_once(get_readable_files(landing_df, "programme"), sessions=sessions)
        .selectExpr(
            "file_id",
            "feed_day",
            "sessions",
            "flatten(array_compact(sessions.events)) AS events",
        )
        .withColumn("offset_ms", read_integer(expr("get(events, 0).timezoneOffset")))
    )


def read_sessions(landing_df: DataFrame) -> DataFrame:
    """Return one row per programme session. `session_day` is the local date of the file's first session."""
    first_session_ms = read_integer(expr("get(sessions, 0).datesession"))
    return (
        _parse_programmes(landing_df)
        .withColumn(
            "session_day", to_wall_time(first_session_ms, col("offset_ms")).cast("date")
        )
        .selectExpr(
            "file_id",
            "feed_day",
            "session_day",
            "posexplode(sessions) AS (position, session)",
        )
        .withColumn("num_session", read_integer(col("session.numsession")))
        .selectExpr(
            "file_id",
            "position + 1 AS session_no",
            "feed_day",
            "session_day",
            "num_session",
            "session.location AS location_name",
            "session.weather",
            "coalesce(array_size(session.events), 0) AS n_events",
        )
    )


def _explode_events(landing_df: DataFrame) -> DataFrame:
    events_df = _parse_programmes(landing_df).selectExpr(
        "*", "posexplode(events) AS (position, event)"
    )
    return events_df.withColumns(
        {
            "event_no": expr("position + 1"),
            "num_session": read_integer(col("event.numsession")),
            "num_event": read_integer(
                expr("coalesce(event.numOrdre, event.numOrder)"), "int"
            ),
            "start_ms": read_integer(col("event.start_time")),
            "online_only": expr(
                "decode(event.courseExclusiveInternet, 'true', true, 'false', false, NULL)"
            ),
        }
    )


def read_events(landing_df: DataFrame) -> DataFrame:
    """Return one row per programme event, with its business key and local start time based on the file's UTC offset."""
    parsed_columns = {
        "start_time": cut_time(to_wall_time(col("start_ms"), col("offset_ms"))),
        "condition_value": parse_decimal_comma(
            col("event.condition_metric.valeurMesure")
        ),
    }
    return (
        _explode_events(landing_df)
        .withColumns(parsed_columns)
        .selectExpr(
            "file_id",
            "event_no",
            "feed_day",
            "num_session",
            "num_event",
            "concat(date_format(feed_day, 'yyyyMMdd'), '_R', num_session, 'F', num_event) AS reference_id",
            "offset_ms",
            "start_time",
            "event.status AS event_status",
            "event.category",
            f"event.status <=> '{FINISHED}' AS finished",
            "condition_value",
            "online_only",
            "event.observation_type",
            "event.operations.typeoperation AS operations",
        )
    )


def day_offsets(events_df: DataFrame) -> DataFrame:
    """Return each day's `offset_ms`, taken from its first programme that has events."""
    return events_df.groupBy("feed_day").agg(
        expr("min_by(offset_ms, file_id) AS offset_ms")
    )


def read_event_lists(landing_df: DataFrame) -> DataFrame:
    """Return one row per programme event with the fields needed for fetching: UTC start, type and first operation."""
    return (
        _explode_events(landing_df)
        .withColumn(
            "base_stake", read_integer(expr("get(event.operations, 0).input_valueBase"))
        )
        .selectExpr(
            "file_id",
            "event_no",
            "feed_day",
            "(start_ms - pmod(start_ms, 1000)) div 1000 AS start_epoch_s",
            "num_session",
            "num_event",
            "online_only",
            "event.observation_type",
            "get(event.operations, 0).typeoperation AS typeoperation",
            "base_stake",
        )
    )
