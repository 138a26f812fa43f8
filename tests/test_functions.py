"""Test column expressions against hand-computed results. All names and malformed strings are synthetic."""

import csv
import io
import json
import random
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import array, col, lit, transform

from tests.tables import time_at
from tickmend.functions import documents, feed, names, numbers, results, times
from tickmend.settings import DEFAULT_SETTINGS, CountdownGrid

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def check(spark):
    """Return a function that checks an expression builder against (input, expected) pairs."""

    def assert_cases(build_expr, *cases):
        values = [value for value, _ in cases]
        df = spark.createDataFrame(
            pa.table({"value": values}),
            "value timestamp_ntz" if time_at(0) in values else None,
        )
        actual = df.select(build_expr(col("value"))).toArrow().column(0).to_pylist()
        assert list(zip(values, actual)) == list(cases)

    return assert_cases


def test_standardizes_names(check):
    check(
        lambda name: names.standardize_name(name, DEFAULT_SETTINGS.stop_words),
        ("John Smith (FR)", "J SMITH"),
        ("Ann Lee (New York)", "A LEE YORK"),
        ("Ann Lee (ZQ", "A LEE ZQ"),
        ("Nuril Ostol(s)", "N OSTOL"),
        ("12 Team7 Blue", "T BLUE"),
        ("  12 34 Team77", "3 TEAM 77"),
        ("1a2b3", "A B"),
        ("12 7Team Blue", "T BLUE"),
        ("A&B Farms", "FARMS"),
        ("éA&B Farms", "A // B FARMS"),
        ("Mr\u00a0Bob\tRay Ltd", "B RAY"),
        ("Mr. Bob Ray", "M BOB RAY"),
        ("Anna Lee and Bob Ray, Sandy", "A LEE // B RAY // SANDY"),
        ("Acme//Mrs Bob Ray", "ACME // // B RAY"),
        ("/// Bob Ray / 1 / /", "// // B RAY //"),
        ("Weiß Straße", "W STRASSE"),
        ("/", ""),
        ("维拉", ""),
        (None, ""),
    )


def test_stop_words_are_configurable(check):
    check(
        lambda name: names.standardize_name(name, ["co."]),
        ("Mr Ray Co. Cox", "M RAY COX"),
    )
    check(lambda name: names.standardize_name(name, []), ("Mr Ray", "M RAY"))


def test_party_slots_returns_at_most_four_names(check):
    check(
        names.party_slots, ("A // // B C // D // E", ["A", "", "B C", "D"]), ("", [""])
    )


def test_parses_recent_results_from_form_text(check):
    def parse(text):
        parsed = results.parse_recent_results(
            text, lit(date(2024, 6, 30)), DEFAULT_SETTINGS.form_categories, 9, 9
        )
        return transform(
            parsed, lambda result: array(result["place"], result["category_code"])
        )

    check(
        parse,
        ("1a0pDa(23)12a(22)3a", [[1, 5], [8, 3], [9, 5], [7, 5]]),
        ("07i1Dt3m(x4a)2x(98)1a", [[7, 1], [19, 2], [2, 6]]),
        ("(2001)1j(99999999999)2j(2", [[1, 4], [2, 4]]),
        ("1a" * 12, [[1, 5]] * 9),
        ("(" * 300_000 + "3p", [[3, 3]]),
        ("I", []),
        (None, []),
    )


def test_parses_margin_lengths(check):
    check(
        lambda text: results.parse_margin_lengths(text, DEFAULT_SETTINGS.margin_labels),
        ("NECK", 0.25),
        ("neck", None),
        ("2 L 1/2", 2.5),
        ("2 L 1/0", 2.0),
        ("2L1/2", 2.0),
        ("3/4 L", 0.75),
        ("1/0 L", None),
        ("about 1.5L", 1.5),
        (None, None),
    )


def test_parses_numeric_strings(check):
    invalid_cases = [
        (text, None)
        for text in ("1d", "0x1p3", "nan", "Infinity", "1e999", "3,5", "", None)
    ]
    check(
        numbers.read_double,
        ("2.5", 2.5),
        (" -1e2 ", -100.0),
        (".5", 0.5),
        *invalid_cases,
    )
    check(
        numbers.read_integer,
        ("3.0", 3),
        ("2.5", None),
        ("-7", -7),
        (str(2**63 - 1), 2**63 - 1),
        *invalid_cases,
    )
    check(
        lambda text: numbers.read_integer(text, "int"),
        (str(2**31 - 1), 2**31 - 1),
        (str(2**31), None),
    )


def test_rounds_published_rates_and_amounts(check):
    edge_cases = [
        (1e300, 1e300),
        (-1e300, -1e300),
        (0.0, 0.0),
        (NAN, None),
        (INFINITY, None),
    ]
    check(
        numbers.live_rate,
        (3.47, 3.4),
        (2.3, 2.3),
        (9.99, 9.9),
        (12.9, 12.0),
        (-1.55, -1.6),
        *edge_cases,
    )
    check(
        numbers.final_rate,
        (3.47, 3.5),
        (1.25, 1.2),
        (0.15, 0.2),
        (-1.5, -1.0),
        *edge_cases,
    )
    check(numbers.floor_cents, (1299, 1200), (99, 0), (-570, -570), (None, None))
    check(
        numbers.whole_units,
        (250.0, 2),
        (350.0, 4),
        (250.00000001, 2),
        (-150.0, -2),
        (None, None),
    )


def test_parses_member_numbers(check):
    check(
        feed.member_numbers,
        (["7", "3", " 003 ", "NP", "other"], [3, 7, 98, 99]),
        ([None, "-1", " NP", "1234567890"], [98]),
        ([], []),
    )


def test_local_timestamps_ignore_session_time_zone(check):
    pre_epoch_case = (
        datetime(1969, 12, 31, 23, 59, 59, 999),
        datetime(1969, 12, 31, 23, 59, 59),
    )
    check(
        times.cut_time,
        (time_at(0), time_at(0)),
        (time_at(0.999999), time_at(0)),
        pre_epoch_case,
    )
    check(
        times.round_time,
        (time_at(0), time_at(0)),
        (time_at(0.5), time_at(0)),
        (time_at(1.5), time_at(2)),
        (time_at(0.500001), time_at(1)),
    )
    check(
        lambda ms: times.to_wall_time(ms, lit(3600000)),
        (1710034200250, time_at(0.25)),
        (2**63 - 1, None),
        (None, None),
    )


def test_date_range_is_empty_when_start_is_after_end(check):
    start_date = date(2024, 2, 28)
    end_date = date(2024, 3, 1)
    check(
        lambda day: times.date_range(day, lit(end_date)),
        (start_date, [start_date, date(2024, 2, 29), end_date]),
        (date(2024, 3, 2), []),
    )


def test_countdown_labels():
    assert CountdownGrid().labels()[:5] == [30, 40, 50, 61, 72]
    assert CountdownGrid(
        nearest=0, furthest=10, min_step=0.5, widening=0, max_points=6
    ).labels() == [0, 1, 2]


def test_is_complete_json_rejects_truncated_and_malformed_input(check):
    valid_json = json.dumps({"a": [{"b": "x}"}, 1], "complete": True})
    truncated_cases = [
        (valid_json[:length], False) for length in range(len(valid_json))
    ]
    malformed_cases = [
        (valid_json + "}", False),
        (valid_json * 2, False),
        ("<html>", False),
        (None, False),
    ]
    check(
        documents.is_complete_json,
        (valid_json, True),
        (" [NaN] ", True),
        *truncated_cases,
        *malformed_cases,
    )


def test_csv_parsing_matches_standard_library(check):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices('ab ,,""\n\r', k=rng.randrange(25))) for _ in range(3000)
    ]
    texts.append('"' + 'x""' * 40_000 + '",end')

    def parse_with_stdlib(text):
        return [
            [cell or None for cell in record]
            for record in csv.reader(io.StringIO(text, newline=""))
            if record
        ]

    def parse_with_spark(text):
        records = documents.split_csv_records(text)
        return transform(
            records,
            lambda record: transform(
                documents.split_csv_cells(record), documents.unquote
            ),
        )

    check(parse_with_spark, *((text, parse_with_stdlib(text)) for text in texts))
