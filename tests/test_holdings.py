"""Test jobs that combine staged and loaded days.

Expected results come from running the staged-only SQL definitions on tables extended with rows from the landing files.
"""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import plain_readers as plain
from tests.compare import assert_matches_sql, connect_duckdb
from tests.tables import get_parquet_mtimes, read_rows, write_tables
from tickmend.jobs import holdings
from tickmend.jobs.definitions import read_sql_definition
from tickmend.settings import CATEGORY_CODES

CODES = CATEGORY_CODES | {"flat": 5, "harness": 3}
FIRST_ID = 10**12


@pytest.fixture(scope="module")
def as_staged(rough_dir, tmp_path_factory):
    """Return a DuckDB connection whose schedule, roster and payouts also include the rows a load would accept.

    Surrogate IDs for the added rows start at `FIRST_ID`.
    """
    files = read_rows(rough_dir, "landing_files")
    schedule = read_rows(rough_dir, "event_schedule")
    roster = read_rows(rough_dir, "roster_entries")
    payouts = read_rows(rough_dir, "payouts")
    staged_keys = {
        (row["feed_day"], row["num_session"], row["num_event"]) for row in schedule
    }
    session_keys = {(row[2], row[4]) for row in plain.iter_sessions(files)}
    ids_by_key = {}
    for row, event_list_row in zip(plain.events(files), plain.event_lists(files)):
        if (
            None not in (key := row[2:5])
            and key[:2] in session_keys
            and key not in staged_keys
            and key not in ids_by_key
        ):
            ids_by_key[key] = FIRST_ID + len(ids_by_key)
            columns = "event_id feed_day num_session num_event start_time category_code online_only observation_type"
            schedule.append(
                dict(
                    zip(
                        columns.split(),
                        (
                            ids_by_key[key],
                            *key,
                            row[7],
                            CODES.get(row[9]),
                            *event_list_row[6:8],
                        ),
                    )
                )
            )
    records_by_file = {
        file["file_id"]: plain.parse_csv(file)[1]
        for file in plain.filter_by_feed(files, "roster")
    }
    for (
        file_id,
        row_no,
        *key,
        _,
        member,
        subject,
        _,
        place,
        rate,
        _,
        _,
    ) in plain.members(files):
        if (
            tuple(key) in ids_by_key
            and member is not None
            and (*key, member) not in ids_by_key
        ):
            ids_by_key[*key, member], record = (
                FIRST_ID + len(ids_by_key),
                records_by_file[file_id][row_no - 1],
            )
            roster.append(
                {
                    "entity_id": ids_by_key[*key, member],
                    "event_id": ids_by_key[*key],
                    "num_service": member,
                    "result_order": place,
                }
                | {
                    "statut": record.get("statut"),
                    "form_text": record.get("form"),
                    "metric_a_return_rate": rate,
                }
                | {
                    f"{role}_name": record.get(role)
                    for role in ("subject", "operator", "supervisor", "owner")
                }
            )
    payouts += [
        {"event_id": ids_by_key[row[2:5]]}
        for row in plain.payouts(files)
        if row[2:5] in ids_by_key
    ]
    tables = {"event_schedule": schedule, "roster_entries": roster, "payouts": payouts}
    tables["dimension_rows"] = read_rows(rough_dir, "dimension_rows")
    return connect_duckdb(write_tables(tmp_path_factory.mktemp("joint"), tables))


def test_backfilling_earlier_days_corrects_party_history(
    spark, rough_dir, as_staged, tables, settings
):
    table_names = (
        "event_schedule",
        "roster_entries",
        "dimension_rows",
        "landing_files",
    )
    rows_by_table = {name: read_rows(rough_dir, name) for name in table_names}
    recent_files = [
        file
        for file in rows_by_table["landing_files"]
        if file["feed_day"] > date(2024, 2, 10)
    ]
    before = holdings.refresh_loaded_history(
        spark, tables(**rows_by_table | {"landing_files": recent_files}), settings
    ).collect()
    history_df = holdings.refresh_loaded_history(spark, rough_dir, settings)
    loaded_ref_sql = (
        "strftime(feed_day, '%Y%m%d') || '_R' || num_session || 'F' || num_event"
    )
    expected_sql = f"""
        SELECT party_role, party_name, if(event_id < {FIRST_ID}, event_id::VARCHAR, {loaded_ref_sql}) AS event_ref,
               (SELECT min(dim_id) FROM dimension_rows WHERE dim_name = party_role AND natural_key = party_name)
                   AS known_id, won, prior_events, prior_wins
        FROM ({read_sql_definition("refresh_party_history")}) JOIN event_schedule USING (event_id)"""
    assert_matches_sql(history_df.drop("party_id"), as_staged, expected_sql)
    after = {row[:3]: row for row in history_df.collect()}
    assert all(after[row[:3]].party_id == row.party_id for row in before)
    assert any(after[row[:3]].prior_events > row.prior_events for row in before)
    reserved_ids = {None, *(row["dim_id"] for row in rows_by_table["dimension_rows"])}
    assert all(
        (
            row.party_id == row.known_id
            if row.known_id
            else row.party_id not in reserved_ids
        )
        for row in after.values()
    )
    assert len({row.party_id for row in after.values()}) == len(
        {key[:2] for key in after}
    )


def test_day_is_marked_backfilled_only_after_load_completes(
    spark, rough_dir, as_staged, settings, stop_after
):
    stop_after("member")
    with pytest.raises(InterruptedError):
        holdings.warehouse_day_status(spark, rough_dir, settings)
    partial_status_df = holdings.report_day_status(spark, rough_dir, settings)
    assert {row.day_status for row in partial_status_df.collect()} == {
        "stored",
        "missing",
    }

    status_df = holdings.warehouse_day_status(spark, rough_dir, settings)
    expected_sql = f"""
        WITH events AS (
            SELECT *, if(event_id < {FIRST_ID}, 'stored', 'backfilled') AS source FROM event_schedule
            JOIN ({read_sql_definition("eligible_events")}) USING (event_id)
            QUALIFY source = max(source) OVER (PARTITION BY feed_day))
        SELECT feed_day, coalesce(max(source), 'missing') AS day_status,
               if(day_status = 'missing', rank() OVER (PARTITION BY max(source) ORDER BY feed_day DESC), NULL)::INT
                   AS missing_rank,
               count(event_id) AS n_events,
               count(event_id) FILTER (event_id NOT IN (SELECT event_id FROM roster_entries)) AS n_without_members,
               count(event_id) FILTER (payout_due AND event_id NOT IN (SELECT event_id FROM payouts))
                   AS n_without_payouts
        FROM (SELECT unnest(generate_series(DATE '2023-12-20', DATE '2024-04-12', INTERVAL 1 DAY))::DATE AS feed_day)
        LEFT JOIN events USING (feed_day) GROUP BY feed_day"""
    assert_matches_sql(status_df, as_staged, expected_sql)
    assert not status_df.filter("day_status = 'backfilled'").isEmpty()
    mtimes_before = get_parquet_mtimes(settings.output)
    assert_matches_sql(
        holdings.report_day_status(spark, rough_dir, settings), as_staged, expected_sql
    )
    assert get_parquet_mtimes(settings.output) == mtimes_before
