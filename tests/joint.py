"""Union the tables from all sources in DuckDB, using the reference readers and the jobs' SQL definitions."""

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import plain_readers as plain
from tests.compare import connect_duckdb
from tests.tables import read_rows
from tickmend.jobs.definitions import read_sql_definition
from tickmend.sources.tables import SCHEMAS

FIRST_ID = 10**12


def connect_captured_tables(data_dir):
    """Return a connection whose tick and flag tables hold what the captured polls would yield if loaded as files."""

    def build_captured_rows_sql(name):
        capture_join = (
            f"SEMI JOIN ({read_sql_definition('live_capture')}) USING (poll_id)"
        )
        return (
            f"({read_sql_definition(name)}) {capture_join} JOIN owners USING (poll_id)"
        )

    connection = connect_duckdb(data_dir)
    connection.execute(f"""CREATE TABLE owners AS
        SELECT poll_id, own.feed_day, min(other.event_id) AS owner,
               any_value(TRY_CAST(document ->> '$.pools[0].updateTimeOffset' AS BIGINT)) AS offset_ms
        FROM ({read_sql_definition("distinct_polls")}) JOIN event_schedule own USING (event_id)
        JOIN event_schedule other ON other.feed_day = own.feed_day
         AND other.num_session = if(feed = 'status', own.num_session, (document ->> 'numerosession')::BIGINT)
         AND other.num_event = if(feed = 'status', own.num_event, (document ->> 'numeroCourse')::INT)
        GROUP BY ALL""")
    for name, sql in {
        "amount_ticks": f"""SELECT * REPLACE (owner AS event_id),
                TRY_CAST(regexp_extract_all(replace(combination, 'NP', '99'), '[0-9]+') AS INT[]) AS combinaison
            FROM {build_captured_rows_sql("stream_amount_ticks")} WHERE regexp_full_match(combination, '(([0-9]+|NP)(-([0-9]+|NP))*)?')""",
        "rate_ticks": f"""SELECT * REPLACE (owner AS event_id), epoch_ms(update_epoch_ms + day_offset) AS update_time
            FROM {build_captured_rows_sql("stream_rate_ticks")} LEFT JOIN (
                SELECT feed_day, arg_min(offset_ms, update_time) AS day_offset FROM amount_ticks GROUP BY ALL
            ) USING (feed_day)""",
        "flag_polls": f"""SELECT owner AS event_id, date_trunc('second', polled_at) AS polled_at, available_flag
            FROM {build_captured_rows_sql("stream_status_flags")}""",
    }.items():
        connection.execute(f"DROP VIEW {name}; CREATE TABLE {name} AS {sql}")
    return connection


def expected_landed_rows(files, schedule):
    """Return the rows a load accepts for events missing from `schedule`, by table name, with ids from `FIRST_ID`."""
    scheduled_keys = {
        (row["feed_day"], row["num_session"], row["num_event"]) for row in schedule
    }
    sessions = {(row[2], row[4]) for row in plain.iter_sessions(files)}
    events = {}
    members = {}
    for row in plain.events(files):
        if (
            None not in (key := row[2:5])
            and key[:2] in sessions
            and key not in scheduled_keys
        ):
            columns = "event_id feed_day num_session num_event offset_ms start_time event_status".split()
            events.setdefault(
                key, dict(zip(columns, (FIRST_ID + len(events), *key, *row[6:9])))
            )

    def join_to_events(rows, columns):
        matched_rows = (row for row in rows if row[2:5] in events)
        return [
            dict(zip(columns.split(), row[5:]))
            | {"event_id": events[row[2:5]]["event_id"]}
            for row in matched_rows
        ]

    for row in join_to_events(
        plain.members(files),
        "_ num_service _ withdrawn result_order metric_a_return_rate",
    ):
        if row["num_service"] is not None:
            entry = {
                "entity_id": FIRST_ID + len(members),
                "statut": "NON_active_entry" if row["withdrawn"] else None,
            }
            members.setdefault((row["event_id"], row["num_service"]), row | entry)
    amounts = join_to_events(
        plain.amounts(files),
        "typeoperation _ listed _ update_time collected_at amount pool_total",
    )
    flag_readings = [
        (events[row[1:4]], *row[4:]) for row in plain.flags(files) if row[1:4] in events
    ]
    return {
        "event_schedule": list(events.values()),
        "roster_entries": list(members.values()),
        "payouts": join_to_events(
            plain.payouts(files), "typeoperation _ _ _ _ _ payout_rate"
        ),
        "amount_ticks": [
            row | {"combinaison": [int(n) for n in row["listed"].split("-") if n]}
            for row in amounts
        ],
        "rate_ticks": join_to_events(
            plain.rates(files),
            "num_service update_time collected_at return_rate pool_total",
        ),
        "flag_polls": [
            event
            | {
                "polled_at": plain.to_wall_time(
                    1000 * epoch_seconds, event["offset_ms"] or 0
                ),
                "available_flag": is_open,
            }
            for event, epoch_seconds, is_open in flag_readings
        ],
    }


def connect_combined_tables(data_dir):
    """Return a connection whose tables union the stored, landed and captured rows, tagged by `origin`."""
    connection = connect_duckdb(data_dir)
    captured_connection = connect_captured_tables(data_dir)
    for name, rows in expected_landed_rows(
        read_rows(data_dir, "landing_files"), read_rows(data_dir, "event_schedule")
    ).items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        connection.register("landed", pa.Table.from_pylist(rows, schema))
        selects = [
            f"SELECT *, 'stored' AS origin FROM {name}",
            "SELECT *, 'landed' AS origin FROM landed",
        ]
        if name in ("amount_ticks", "rate_ticks", "flag_polls"):
            connection.register(
                "captured",
                pa.table(captured_connection.table(name).select(*schema.names)),
            )
            selects.append("SELECT *, 'captured' AS origin FROM captured")
        connection.execute(
            f"CREATE TABLE joint_{name} AS {' UNION ALL BY NAME '.join(selects)}"
        )
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS FROM joint_{name}")
    landed_ref_expr = (
        "strftime(feed_day, '%Y%m%d') || '_R' || num_session || 'F' || num_event"
    )
    connection.execute(
        f"""CREATE OR REPLACE VIEW event_schedule AS
        SELECT *, if(origin = 'stored', event_id::VARCHAR, {landed_ref_expr}) AS event_ref FROM joint_event_schedule"""
    )
    return connection
