"""Test datasets partitioned into one directory per event. All rows and names are synthetic."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_rows_equal
from tests.tables import DAY, time_at, make_entry, make_event
from tickmend.sinks import event_folders, folders

PARTITION_COLUMNS = ["feed_day", "file_name"]


def test_retried_writes_do_not_duplicate_rows(spark, tmp_path, monkeypatch):
    def call_twice(func):
        return lambda *args: [func(*args), func(*args)][1]

    monkeypatch.setattr(event_folders, "stage", call_twice(event_folders.stage))
    monkeypatch.setattr(DataFrameWriter, "save", call_twice(DataFrameWriter.save))
    rows = [(n, time_at(n), DAY, f"Z1F{n % 2}") for n in range(5)]
    df = spark.createDataFrame(
        rows, "id int, seen timestamp_ntz, feed_day date, file_name string"
    )
    folders.save_sorted(
        df, str(tmp_path), "parquet", PARTITION_COLUMNS, ["id"], replace=False
    )
    assert_rows_equal(folders.load(spark, str(tmp_path), "parquet", df.schema), rows)
