"""Tests that streaming jobs match their SQL definitions despite out-of-order input and mid-batch failures."""

import json
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.joint import connect_captured_tables
from tests.tables import (
    DAY,
    add_file,
    time_at,
    make_entry,
    make_event,
    get_parquet_mtimes,
    make_poll,
    make_rate_ticks,
    read_rows,
    make_snapshot,
)
from tickmend.jobs import live
from tickmend.jobs.definitions import read_sql_definition
from tickmend.sources.tables import SCHEMAS
from tickmend.streaming import alerts, predictions, ticks


@pytest.fixture
def feed_in_pieces(spark, rough_dir, tmp_path, settings, stop_after):
    """Return a function that runs a job on half the `streamed` rows, fails it after writing `table` for the rest, and resumes."""

    def run(job, streamed, table):
        data_dir = tmp_path / "input"
        data_dir.mkdir()
        for name in SCHEMAS.keys() - set(streamed):
            (data_dir / f"{name}.parquet").symlink_to(f"{rough_dir}/{name}.parquet")
        for name in streamed:
            add_file(data_dir, name, read_rows(rough_dir, name)[::2])
        job(spark, str(data_dir), settings)
        for name in streamed:
            add_file(data_dir, name, read_rows(rough_dir, name)[1::2])
        stop_after(table)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            job(spark, str(data_dir), settings)
        assert_matches_sql(
            job(spark, str(data_dir), settings),
            connect_duckdb(rough_dir),
            read_sql_definition(job.__name__),
        )

    return run


@pytest.mark.parametrize(
    ("job", "streamed", "table"),
    [
        (live.stream_rate_ticks, ["live_polls"], "live_rates"),
        (live.stream_status_flags, ["live_polls"], "live_status"),
        (live.stream_distinct_rates, ["rate_ticks"], ticks.DISTINCT_RATES_TABLE.name),
        (live.stream_latest_amounts, ["amount_ticks"], ticks.LATEST_AMOUNTS_TABLE.name),
        (
            live.stream_align_feeds,
            ["amount_ticks", "rate_ticks"],
            ticks.ALIGNED_FEEDS_TABLE.name,
        ),
        (live.stream_log_alerts, ["log_lines"], alerts.LOG_WINDOWS_TABLE.name),
    ],
)
def test_output_is_independent_of_order_batching_and_restarts(
    feed_in_pieces, job, streamed, table
):
    feed_in_pieces(job, streamed, table)


@pytest.mark.parametrize(
    ("job", "streamed", "table", "expected"),
    [
        (live.stream_status_flags, "live_polls", "live_status", [1, 2, 1, 2]),
        (
            live.stream_distinct_rates,
            "rate_ticks",
            ticks.DISTINCT_RATES_TABLE.name,
            [1, 2, 3, 2],
        ),
    ],
)
def test_compaction_merges_appended_files_and_preserves_rows(
    spark, rough_dir, tmp_path, settings, warehouse, job, streamed, table, expected
):
    rows, initial_partitions, max_file_counts = read_rows(rough_dir, streamed), [], []
    settings = replace(settings, stream_batches_per_compaction=3, range_rows=10**9)
    for batch_index in range(4):
        add_file(tmp_path, streamed, rows[batch_index::4])
        stored_df = job(spark, str(tmp_path), settings)
        initial_partitions = initial_partitions or list(
            Path(warehouse.path(table)).glob("*=*")
        )
        max_file_counts.append(
            max(len(get_parquet_mtimes(partition)) for partition in initial_partitions)
        )
    assert max_file_counts == expected
    assert_matches_sql(
        stored_df, connect_duckdb(rough_dir), read_sql_definition(job.__name__)
    )


def test_captured_polls_reconcile_like_staged_ticks(spark, rough_dir, settings):
    def build_captured_rows_sql(name):
        return f"({read_sql_definition(name)}) SEMI JOIN ({read_sql_definition('live_capture')}) USING (poll_id)"

    connection = connect_duckdb(rough_dir)
    member_numbers_sql = (
        "TRY_CAST(string_split(replace(combination, 'NP', '99'), '-') AS INT[])"
    )
    for name, sql in {
        "amount_ticks": f"SELECT *, {member_numbers_sql} AS combinaison FROM {build_captured_rows_sql('stream_amount_ticks')}",
        "rate_ticks": f"""SELECT *, epoch_ms(update_epoch_ms + offset_ms) AS update_time
            FROM {build_captured_rows_sql("stream_rate_ticks")} JOIN (SELECT event_id, offset_ms FROM event_schedule) USING (event_id)""",
        "flag_polls": f"SELECT * REPLACE (available_flag IS TRUE AS available_flag) FROM {build_captured_rows_sql('stream_status_flags')}",
    }.items():
        connection.execute(f"CREATE OR REPLACE VIEW {name} AS {sql}")
    outcomes_df = live.reconcile_captured_events(spark, rough_dir, settings)
    assert_matches_sql(outcomes_df, connection, read_sql_definition("reconcile_events"))
    assert not outcomes_df.filter("outcome = 'reconciled'").isEmpty()
    mtimes_before = get_parquet_mtimes(settings.output)
    rerun_df = live.reconcile_captured_events(spark, rough_dir, settings)
    assert_matches_sql(rerun_df, connection, read_sql_definition("reconcile_events"))
    assert get_parquet_mtimes(settings.output) == mtimes_before


def test_load_captured_days_recovers_from_interruption_and_is_idempotent(
    spark, rough_dir, settings, stop_after
):
    connection = connect_captured_tables(rough_dir)
    expected_sql = f"""
        FROM (
            SELECT event_id, count(combinaison) AS n_amounts, count(is_rate) AS n_rates, count(polled_at) AS n_flags,
                   min(polled_at) FILTER (NOT available_flag) AS real_start
            FROM (SELECT event_id, combinaison FROM amount_ticks
                  UNION ALL BY NAME SELECT event_id, true AS is_rate FROM rate_ticks UNION ALL BY NAME FROM flag_polls)
            GROUP BY ALL)
        LEFT JOIN ({read_sql_definition("reconcile_events")}) USING (event_id)"""
    stop_after("rate_tick")
    with pytest.raises(InterruptedError):
        live.load_captured_days(spark, rough_dir, settings)
    assert_matches_sql(
        live.load_captured_days(spark, rough_dir, settings), connection, expected_sql
    )
    mtimes_before = get_parquet_mtimes(settings.output)
    assert_matches_sql(
        live.load_captured_days(spark, rough_dir, settings), connection, expected_sql
    )
    assert get_parquet_mtimes(settings.output) == mtimes_before


def test_capture_buffers_early_polls_appends_to_open_events_and_applies_late_close(
    spark, tables, settings, warehouse
):
    def make_rates_poll(poll_id):
        return make_poll(
            poll_id, "rates", 10 * poll_id, {"return_ratesentity": [{"num_service": 1}]}
        )

    def capture_and_read_poll_ids():
        live.live_capture(spark, data_dir, settings)
        stored_df = spark.read.parquet(
            f"{warehouse.path('captured_rates')}/feed_day={DAY}/event_id=1"
        )
        return sorted(row.poll_id for row in stored_df.collect())

    data_dir = tables(live_polls=[make_rates_poll(1), make_rates_poll(2)])
    assert live.live_capture(spark, data_dir, settings).isEmpty()
    add_file(data_dir, "event_schedule", [make_event(1)])
    assert capture_and_read_poll_ids() == [1, 2]
    mtimes_before = get_parquet_mtimes(warehouse.path("captured_rates"))
    add_file(data_dir, "live_polls", [make_rates_poll(2), make_rates_poll(3)])
    assert capture_and_read_poll_ids() == [1, 2, 3]
    assert (
        mtimes_before.items()
        < get_parquet_mtimes(warehouse.path("captured_rates")).items()
    )
    add_file(
        data_dir,
        "live_polls",
        [make_poll(9, "status", 15, {"operations": [{"available_flag": False}]})],
    )
    assert capture_and_read_poll_ids() == [1, 2]


def test_prediction_cards_rank_prestart_roster_members(
    spark, rough_dir, settings, warehouse
):
    scores_df = live.stream_prediction_cards(spark, rough_dir, settings)
    expected_sql = f"""
        SELECT event_id, item_no, poll_id, event_name, start_text, count(*) OVER (PARTITION BY event_id) AS n_active,
               num_service, subject_name
        FROM ({read_sql_definition("stream_prestart_rosters")}) JOIN ({read_sql_definition("event_cards")}) USING (event_id)
        WHERE feed_day >= DATE '2024-03-01' AND statut IS DISTINCT FROM 'NON_active_entry'"""
    assert_matches_sql(
        scores_df.drop("win_probability", "pick_rank"),
        connect_duckdb(rough_dir),
        expected_sql,
    )
    rows = sorted(
        scores_df.collect(), key=lambda row: (-row.win_probability, row.item_no)
    )
    for card in warehouse.read(predictions.CARDS_TABLE).collect():
        ranked_rows = [row for row in rows if row.event_id == card.event_id]
        assert [row.pick_rank for row in ranked_rows] == list(
            range(1, card.card_text.count("\n") + 1)
        )
        assert (
            sum(row.win_probability for row in ranked_rows) == pytest.approx(1)
            and ranked_rows[-1].win_probability > 0
        )


def test_newer_roster_replaces_scores_and_card(
    spark, tables, settings, warehouse, stop_after
):
    def make_roster_poll(poll_id, *rates):
        members = [
            {"num_service": n, "subject": f"S{n}", "metric_A": {"return_rate": rate}}
            for n, rate in rates
        ]
        return make_poll(poll_id, "roster", poll_id - 900, {"entitys": members})

    past_events = [
        make_event(event_id, feed_day=DAY.replace(month=1)) for event_id in range(2, 30)
    ]
    results = [
        make_entry(i, n, result_order=n, metric_a_return_rate=2.0 * n)
        for i in range(2, 30)
        for n in (1, 2, 3)
    ]
    schedule = [make_event(1, offset_ms=0), *past_events]
    data_dir = tables(
        event_schedule=schedule,
        roster_entries=results,
        live_polls=[make_roster_poll(1, (1, 2), (2, 4), (3, 6))],
    )
    scores_df = live.stream_prediction_cards(spark, data_dir, settings)
    assert_rows_equal(
        scores_df.select("num_service", "pick_rank"), [(1, 1), (2, 2), (3, 3)]
    )
    add_file(
        data_dir,
        "live_polls",
        [make_roster_poll(2, (1, 6), (2, 2)), make_roster_poll(0, (7, 2))],
    )
    stop_after(predictions.SCORES_TABLE.name)
    with pytest.raises(StreamingQueryException):
        live.stream_prediction_cards(spark, data_dir, settings)
    scores_df = live.stream_prediction_cards(spark, data_dir, settings)
    assert_rows_equal(scores_df.select("num_service", "pick_rank"), [(2, 1), (1, 2)])
    (card,) = warehouse.read(predictions.CARDS_TABLE).collect()
    lines = [line.partition(" (")[0] for line in card.card_text.split("\n")]
    assert lines == ["Z1F1 starts 2024-03-10 03:32:40", "1. #2 S2", "2. #1 S1"]


def test_phase_start_is_inclusive_and_offset_ties_use_highest_phase_no(
    spark, tables, settings
):
    offsets_s = [-61, -60, -0.000001, 0, 10**9]
    polls = [
        {"poll_id": n, "polled_at": time_at(160 + offset_s)}
        for n, offset_s in enumerate(offsets_s)
    ]
    common_fields = {
        "event_id": 1,
        "feed": "status",
        "landed_at": time_at(0),
        "payload": json.dumps({}),
    }
    phases = [
        {"phase_no": n, "offset_s": offset, "repetition_s": 1.0}
        for n, offset in enumerate([0, -60, 0])
    ]
    data_dir = tables(
        event_schedule=[make_event(1)],
        live_polls=[common_fields | poll for poll in polls],
        poll_phases=phases,
    )
    assert_rows_equal(
        live.stream_phase_counts(spark, data_dir, settings).select(
            "phase_no", "n_polls"
        ),
        [(1, 2), (2, 2)],
    )


def test_type_mismatch_nulls_only_the_affected_field(spark, tables, settings):
    # Synthetic payloads, deliberately malformed.
    rate_items = [
        {"num_service": "one", "return_rate": 2},
        {"num_service": 2.0, "return_rate": {"a": 1}},
        None,
    ]
    valid_json = json.dumps(
        {
            "numerosession": [1],
            "return_ratesentity": rate_items,
            "totaltransaction_value": 7.0,
        }
    )
    common_fields = {
        "event_id": 1,
        "feed": "rates",
        "polled_at": time_at(0),
        "landed_at": time_at(0),
    }
    payloads = [
        valid_json,
        valid_json[:-1],
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
    ]
    data_dir = tables(
        live_polls=[
            common_fields | {"poll_id": n, "payload": payload}
            for n, payload in enumerate(payloads)
        ]
    )
    rates_df = live.stream_rate_ticks(spark, data_dir, settings).select(
        "num_service", "return_rate", "pool_total"
    )
    assert_rows_equal(rates_df, [(None, 2.0, 7), (2, None, 7), (None, None, 7)])


def test_running_stream_picks_up_new_polls_and_events(spark, tables, settings):
    def make_roster_poll(number):
        payload = json.dumps({"entitys": [{"num_service": number}]})
        timestamps = {"polled_at": time_at(-900), "landed_at": time_at(-900)}
        return {
            "poll_id": number,
            "event_id": number,
            "feed": "roster",
            "payload": payload,
        } | timestamps

    data_dir = tables(event_schedule=[make_event(1)], live_polls=[make_roster_poll(1)])
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            live.stream_prestart_rosters,
            spark,
            data_dir,
            replace(settings, stream_interval="1 second"),
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            add_file(data_dir, "event_schedule", [make_event(2)])
            add_file(data_dir, "live_polls", [make_roster_poll(2)])
            query.processAllAvailable()
        finally:
            query.stop()
        assert_rows_equal(
            future.result().select("event_id", "num_service"), [(1, 1), (2, 2)]
        )


def test_batch_rewrites_only_affected_partitions_and_uses_no_state_store(
    spark, tables, settings, warehouse
):
    data_dir = tables(
        rate_ticks=[
            tick
            for event_id in range(1000)
            for tick in make_rate_ticks(event_id, 0, [2.0, 3.0])
        ]
    )
    settings = replace(settings, range_rows=100)
    live.stream_align_feeds(spark, data_dir, settings)
    mtimes_before = get_parquet_mtimes(warehouse.root)
    add_file(data_dir, "amount_ticks", make_snapshot(500, "B", 0, [500], 500))
    live.stream_align_feeds(spark, data_dir, settings)
    stored_df = spark.read.parquet(warehouse.path(ticks.ALIGNED_FEEDS_TABLE.name))
    assert_rows_equal(
        stored_df.groupBy("found_in").count(), [("both", 1), ("rates", 1999)]
    )
    (rewritten_file,) = get_parquet_mtimes(warehouse.root).keys() - mtimes_before.keys()
    assert spark.read.parquet(str(rewritten_file)).count() < 500
    assert not list(Path(warehouse.path("stream_checkpoints")).rglob("state"))
