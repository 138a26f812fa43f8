"""Tests for performance optimizations in the service stages. All names and file contents are synthetic."""

import csv
import io
import random

from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import concat, lit

from tests.compare import assert_rows_equal
from tests.tables import time_at, make_entry, make_event
from tickmend.functions.names import standardize_name
from tickmend.jobs import parties
from tickmend.settings import DEFAULT_SETTINGS


def test_standardize_name_fast_path_matches_slow_path(spark):
    rng = random.Random(5)
    words = ["Ann", "lee", "X", "and", "Sandy", "Andy", "Mr", "Mrs", "Ltd", "Stables"]
    names = [(" ".join(rng.choices(words, k=n % 5)),) for n in range(1000)]
    # A trailing tab forces the slow path, which then strips it.
    keys = (
        standardize_name(concat("name", lit(suffix)), DEFAULT_SETTINGS.stop_words)
        for suffix in ("", "\t")
    )
    pairs = spark.createDataFrame(names, "name string").select(*keys).collect()
    assert [fast_key for fast_key, _ in pairs] == [slow_key for _, slow_key in pairs]


def test_party_history_is_computed_and_written_with_one_shuffle(
    spark, tables, settings, monkeypatch
):
    plans, original_save = [], DataFrameWriter.save

    def capture_plan_and_save(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_save(writer, path)

    monkeypatch.setattr(DataFrameWriter, "save", capture_plan_and_save)
    schedule = [make_event(n, start_time=time_at(n)) for n in (1, 2)]
    for role in ("owner", "operator"):
        roster = [make_entry(n, 1, **{f"{role}_name": "Ann Lee"}) for n in (1, 2)]
        history_df = parties.refresh_party_history(
            spark, tables(event_schedule=schedule, roster_entries=roster), settings
        )
        assert_rows_equal(
            history_df.select("party_role", "event_id", "prior_events"),
            [(role, 1, 0), (role, 2, 1)],
        )
    assert plans[0].count("Exchange") == 1
