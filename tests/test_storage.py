"""Tests for keys, constraints, deliveries, exports and the database."""

import random
from dataclasses import replace

import pytest

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    connect_duckdb,
    to_tuples,
)
from tests.tables import DAY, time_at, make_entry, make_event, read_rows
from tickmend.jobs import parties, reports
from tickmend.jobs.definitions import read_sql_definition
from tickmend.plans import appends
from tickmend.sources.tables import InputTables

KNOWN_IDS_SQL = """SELECT dim_name, natural_key, min(dim_id) AS known_id, first(first_day ORDER BY dim_id) AS known_day
    FROM dimension_rows GROUP BY ALL"""


def test_party_ids_are_unique_and_stable_across_reruns(spark, rough_dir, settings):
    links_df = parties.load_party_links(spark, rough_dir, settings)
    expected_sql = f"""
        SELECT entity_id, party_role, slot_no, event_id, party_name, known_id
        FROM ({read_sql_definition("party_slots")}) JOIN roster_entries USING (entity_id)
        LEFT JOIN ({KNOWN_IDS_SQL}) ON dim_name = party_role AND natural_key = party_name"""
    assert_matches_sql(
        links_df.drop("party_id"), connect_duckdb(rough_dir), expected_sql
    )
    first_run_rows = links_df.collect()
    existing_ids = {row["dim_id"] for row in read_rows(rough_dir, "dimension_rows")}
    assert all(
        (
            row.party_id == row.known_id
            if row.known_id
            else row.party_id not in {None, *existing_ids}
        )
        for row in first_run_rows
    )
    id_party_pairs = {
        (row.party_id, (row.party_role, row.party_name)) for row in first_run_rows
    }
    assert (
        len(id_party_pairs)
        == len(dict(id_party_pairs))
        == len({party for _, party in id_party_pairs})
    )
    assert_rows_equal(
        parties.load_party_links(spark, rough_dir, settings), first_run_rows
    )


def test_delivery_with_schema_mismatch_raises_and_writes_nothing(
    spark, rough_dir, warehouse
):
    rates_df = InputTables(spark, rough_dir)["rate_ticks"]
    table = appends.RAW_TICKS["rates"]
    invalid_df = rates_df.drop("pool_total").withColumn(
        "return_rate", rates_df.return_rate.cast("string")
    )
    with pytest.raises(
        TypeError,
        match="return_rate should be double but is string; pool_total .* absent",
    ):
        appends.append_delivery(invalid_df, 1, table, warehouse)
    assert not warehouse.holds(table)


def test_rerun_overwrites_only_reprocessed_days(spark, tables, settings):
    other_day = DAY.replace(day=1)
    reports.daily_results_summary(
        spark,
        tables(event_schedule=[make_event(1), make_event(2, feed_day=other_day)]),
        settings,
    )
    rerun_df = reports.daily_results_summary(
        spark, tables(event_schedule=[make_event(1), make_event(3)]), settings
    )
    assert_rows_equal(
        rerun_df.select("feed_day", "n_events"), [(other_day, 1), (DAY, 2)]
    )


def test_history_refresh_overwrites_and_merge_is_idempotent(spark, tables, settings):
    old_event = make_event(
        1, feed_day=DAY.replace(month=1), start_time=time_at(-5_000_000)
    )
    roster = [
        make_entry(event_id, 1, subject_name="ZED", result_order=1)
        for event_id in (1, 2, 3)
    ]
    schedule = [old_event, make_event(2), make_event(3)]
    initial_data_dir = tables(
        event_schedule=schedule, roster_entries=[make_entry(1, 1, owner_name="Al Roe")]
    )
    parties.refresh_party_history(spark, initial_data_dir, settings)
    data_dir = tables(event_schedule=schedule, roster_entries=roster)
    expected_history = [
        ("subject", "ZED", event_id, True, prior, prior)
        for event_id, prior in ((1, 0), (2, 1), (3, 1))
    ]
    assert_rows_equal(
        parties.refresh_party_history(spark, data_dir, settings), expected_history
    )

    expected_changes = [
        ("ZED", 1, "insert", None, None, 0, 0),
        *(("ZED", event_id, "update", 0, 0, 1, 1) for event_id in (2, 3)),
    ]
    assert_rows_equal(
        parties.merge_backfilled_history(spark, data_dir, settings), expected_changes
    )
    expected_unchanged = [
        ("ZED", row[2], "same", *row[4:], *row[4:]) for row in expected_history
    ]
    assert_rows_equal(
        parties.merge_backfilled_history(spark, data_dir, settings), expected_unchanged
    )
