"""Test that late or out-of-order files produce the same tables as a full load, with minimal reprocessing."""

from dataclasses import replace

import pytest

from tests import plain_readers as plain
from tests.compare import assert_rows_equal, to_tuples
from tests.day_files import (
    HOUR_MS,
    START_MS,
    amount_file,
    programme_file,
    rate_file,
    roster_file,
)
from tests.tables import DAY, get_parquet_mtimes
from tickmend.jobs import loading
from tickmend.plans.landed import RATES, UNREADABLE
from tickmend.plans.series_store import SERIES_TABLES

OTHER_DAY = DAY.replace(day=11)
THIRD_DAY = DAY.replace(day=12)


def test_rates_use_offset_from_late_arriving_amount_files(
    spark, tables, settings, warehouse, stop_after
):
    files = [
        rate_file(1, 1),
        rate_file(2, 1, OTHER_DAY),
        amount_file(3, [1], day=OTHER_DAY),
    ]
    assert_rows_equal(
        loading.load_rate_ticks(spark, tables(landing_files=files), settings),
        plain.rates(files),
    )
    other_day_mtimes = get_parquet_mtimes(
        f"{warehouse.path(RATES.name)}/feed_day={OTHER_DAY}"
    )
    for late_file in (
        amount_file(4, [1]),
        amount_file(5, [1], 2 * HOUR_MS, START_MS - HOUR_MS),
    ):
        # Empty the previously loaded files so that reparsing them would yield no rows.
        data_dir = tables(
            landing_files=[*(file | {"body": ""} for file in files), late_file]
        )
        files.append(late_file)
        stop_after(RATES.name)
        with pytest.raises(InterruptedError):
            loading.load_rate_ticks(spark, data_dir, settings)
        assert_rows_equal(
            loading.load_rate_ticks(spark, data_dir, settings), plain.rates(files)
        )
    assert (
        other_day_mtimes
        and other_day_mtimes.items() < get_parquet_mtimes(warehouse.root).items()
    )


def test_members_use_offset_from_late_arriving_programme_files(spark, tables, settings):
    files = []
    programmes = [
        programme_file(5, [1]),
        programme_file(4, [2], 2 * HOUR_MS),
        programme_file(3, [3], None),
    ]
    for late_file in (roster_file(9, 1), *programmes):
        data_dir = tables(
            landing_files=[*(file | {"body": ""} for file in files), late_file]
        )
        files.append(late_file)
        assert_rows_equal(
            loading.load_members(spark, data_dir, settings), plain.members(files)
        )
