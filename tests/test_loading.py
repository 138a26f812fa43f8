"""Tests for landing file ingestion, compared with reference readers built on the standard library."""

import os
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tests import plain_readers as plain
from tests.compare import assert_rows_equal, to_tuples
from tests.odd_files import EDGE_CASE_DAY, EDGE_CASE_FILES
from tests.tables import make_landed_file, read_rows, write_tables
from tickmend.jobs import loading, reports
from tickmend.plans.dimensions import DIMENSIONS
from tickmend.plans.landed import MEMBER_PARTIES, PAYOUTS, UNREADABLE
from tickmend.plans.series_store import SERIES_TABLES, build_pool_b_series_with_day
from tickmend.sources.tables import SCHEMAS, InputTables


@pytest.fixture(scope="module")
def files(rough_dir):
    return read_rows(rough_dir, "landing_files") + EDGE_CASE_FILES


@pytest.fixture(scope="module")
def folder(rough_dir, files, tmp_path_factory):
    non_tick_tables = {
        name: read_rows(rough_dir, name)
        for name in SCHEMAS
        if not name.endswith("_ticks")
    }
    return write_tables(
        tmp_path_factory.mktemp("landed"), non_tick_tables | {"landing_files": files}
    )


@pytest.mark.parametrize(
    ("job", "reader", "reasons"),
    [
        (
            loading.build_event_lists,
            plain.event_lists,
            {"incomplete_json": 2, "unexpected_json": 1},
        ),
        (
            loading.load_events,
            plain.events,
            {"incomplete_json": 2, "unexpected_json": 1},
        ),
        (loading.load_members, plain.members, {"misnamed": 2, "empty": 1}),
        (loading.load_payouts, plain.payouts, {"unexpected_json": 1}),
        (
            loading.load_amount_ticks,
            plain.amounts,
            {"malformed_combination": 4, "missing_combination": 4, "missing_header": 1},
        ),
        (loading.load_rate_ticks, plain.rates, {"missing_header": 2}),
        (loading.load_flags, plain.flags, {"misnamed": 1, "no_records": 1}),
    ],
)
def test_feed_load_is_idempotent(
    spark, folder, files, settings, warehouse, job, reader, reasons
):
    for _ in range(2):
        assert_rows_equal(job(spark, folder, settings), reader(files))
    assert (
        Counter(
            row.reason
            for row in warehouse.read(UNREADABLE).collect()
            if row.feed_day == EDGE_CASE_DAY
        )
        == reasons
    )


def test_load_sessions_inserts_new_dimension_values(
    spark, folder, files, settings, warehouse
):
    dimension_rows = read_rows(folder, "dimension_rows")
    sessions = list(plain.iter_sessions(files, dimension_rows))
    for _ in range(2):
        assert_rows_equal(loading.load_sessions(spark, folder, settings), sessions)
    locations = {
        ("location", row[5])
        for row in sessions
        if row[5] is not None and row[8] is None
    }
    weathers = {
        ("weather", row[6]) for row in sessions if row[6] is not None and row[9] is None
    }
    existing_keys = [(row["dim_name"], row["natural_key"]) for row in dimension_rows]
    assert_rows_equal(
        warehouse.read(DIMENSIONS).select("dim_name", "natural_key"),
        [*existing_keys, *locations, *weathers],
    )


def test_members_are_linked_to_their_parties(spark, tables, settings, warehouse):
    roster = make_landed_file(
        1,
        "roster",
        "Z1F1.csv",
        'num_service,owner,supervisor\n1,"Mr Al Roe, Bea Fox",Cy Orr\n2,,\n',
    )
    loading.load_members(spark, tables(landing_files=[roster]), settings)
    links = [
        (1, "owner", 1, "A ROE"),
        (1, "owner", 2, "B FOX"),
        (1, "supervisor", 1, "C ORR"),
    ]
    assert_rows_equal(warehouse.read(MEMBER_PARTIES).drop("file_id", "feed_day"), links)


def test_incremental_payout_load_assigns_unique_keys(
    spark, tables, files, settings, warehouse
):
    loading.load_payouts(spark, tables(landing_files=EDGE_CASE_FILES), settings)
    initial_rows = set(warehouse.read(PAYOUTS).collect())
    loading.load_payouts(spark, tables(landing_files=files), settings)
    stored_rows = warehouse.read(PAYOUTS).collect()
    assert initial_rows < set(stored_rows)
    assert len({row.payout_id for row in stored_rows}) == len(stored_rows)


def expected_counts(files):
    """Return the expected [loaded, rejected] row counts per day and table."""
    counts = defaultdict(lambda: [0, 0])
    loaded_keys = set()

    def count_row(table, key, parent_key, unique=True):
        is_valid = (parent_key is None or parent_key in loaded_keys) and not (
            unique and (None in key or key in loaded_keys)
        )
        loaded_keys.update([key] if is_valid else [])
        counts[key[0], table][not is_valid] += 1

    for row in plain.iter_sessions(files):
        count_row("session", (row[2], row[4]), None)
    for row in plain.events(files):
        count_row("event", row[2:5], row[2:4])
    for row in plain.members(files):
        count_row("member", (*row[2:5], row[6]), row[2:5])
    for table, reader in (
        ("payout", plain.payouts),
        ("amount_tick", plain.amounts),
        ("rate_tick", plain.rates),
    ):
        for row in reader(files):
            count_row(table, row[2:5], row[2:5], unique=False)
    return counts


def test_day_is_reloaded_when_its_files_change(spark, tables, settings):
    loading.load_days(spark, tables(landing_files=EDGE_CASE_FILES), settings)
    non_roster_files = [file for file in EDGE_CASE_FILES if file["feed"] != "roster"]
    counts = [(*key, *pair) for key, pair in expected_counts(non_roster_files).items()]
    assert_rows_equal(
        loading.load_days(spark, tables(landing_files=non_roster_files), settings),
        counts,
    )


def test_input_coverage_matches_loader_counts(spark, folder, files):
    counts = Counter((file["feed_day"], file["feed"]) for file in files)
    counts.update((row[2], row[6]) for row in plain.amounts(files))
    counts.update((row[2], "rate") for row in plain.rates(files))
    scheduled_days = {row["feed_day"] for row in read_rows(folder, "event_schedule")}
    day_ordinals = [file["feed_day"].toordinal() for file in files]
    items = (
        "programme",
        "roster",
        "payouts",
        "amounts",
        "rates",
        "flags",
        "B",
        "A",
        "rate",
    )
    expected = [
        (
            day,
            *(counts[day, item] for item in items),
            all(counts[day, item] for item in items[-3:]),
            day in scheduled_days,
        )
        for day in map(
            date.fromordinal, range(min(day_ordinals), max(day_ordinals) + 1)
        )
    ]
    assert_rows_equal(reports.input_coverage(spark, folder), expected)


def merge_captures(files):
    merged = defaultdict(list)
    for file in files:
        header, records = plain.parse_csv(file)
        if file["feed"] in ("amounts", "rates") and "collected_at" in header:
            normalized_records = [
                {name or "Unnamed: 0": cell for name, cell in record.items() if cell}
                for record in records
            ]
            merged[file["feed"], file["feed_day"]].append(
                ({name or "Unnamed: 0" for name in header}, normalized_records)
            )
    return merged


def expected_column_profile(files):
    for dataset_key, captures in merge_captures(files).items():
        records = [record for _, file_records in captures for record in file_records]
        for name, n_files in Counter(
            name for header, _ in captures for name in header
        ).items():
            cells = [record[name] for record in records if name in record]
            yield *dataset_key, name, n_files, len(records), len(cells), sum(
                map(len, cells)
            )


def test_raw_file_directories_are_read_as_input_tables(spark, tmp_path, settings):
    contents = {
        "landing/one/flags/20240110/Z1F2_100.5.csv": "available_flag\nTrue\n",
        "landing/one/flags/20240110/Z1F2_101 - copy.csv": "available_flag\nTrue\n",
        "landing/one/rates/20240111/Z1F2.csv": "return_rate\n2\n",
        "landing/notes.txt": "not a feed",
        "logs/20240110/main.log": "2024-01-10 10:00:01 - INFO - second\r\n2024-01-10 10:00:00 - ERROR - first\r\n",
    }
    for name, text in contents.items():
        os.makedirs((tmp_path / name).parent, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
        os.utime(tmp_path / name, (60, 60))
    assert_rows_equal(
        loading.load_flags(spark, str(tmp_path), settings).drop("file_id"),
        [(EDGE_CASE_DAY, 1, 2, 100, True)],
    )
    landing_df = InputTables(spark, str(tmp_path))["landing_files"]
    (tmp_path / "landing/one/rates/20240111/Z1F2.csv").unlink()
    for pruning_filter in ("feed = 'flags'", f"feed_day = '{EDGE_CASE_DAY}'"):
        filtered_df = landing_df.filter(pruning_filter).selectExpr(
            "file_name", "modified_at", "length(body)"
        )
        names = ("Z1F2_100.5.csv", "Z1F2_101 - copy.csv")
        assert_rows_equal(
            filtered_df, [(name, datetime(1970, 1, 1, 0, 1), 20) for name in names]
        )
    tail_df = reports.log_tail(
        spark, str(tmp_path), replace(settings, log_severities=["all"])
    ).drop("line_id")
    expected_lines = enumerate(
        ["10:00:00 - ERROR - first", "10:00:01 - INFO - second"], 1
    )
    assert_rows_equal(
        tail_df, [("all", EDGE_CASE_DAY, "main", *line) for line in expected_lines]
    )
