"""Tests for non-default settings."""

from dataclasses import replace

from tests.compare import assert_rows_equal
from tests.tables import DAY, make_entry, make_event
from tickmend.jobs import features, reports


def test_stored_events_sql_determines_loaded_and_missing_days(spark, tables, settings):
    data_dir = tables(
        event_schedule=[
            make_event(1, event_status="finish"),
            make_event(2, feed_day=DAY.replace(day=9)),
        ]
    )
    sql = "SELECT feed_day, num_session, num_event FROM {event_schedule} WHERE event_status = 'finish'"
    settings = replace(
        settings, stored_events_sql=sql, today=DAY, delay_days=0, days_wanted=1
    )
    assert_rows_equal(
        reports.loaded_days(spark, data_dir, settings).select("feed_day"), [(DAY,)]
    )
    assert_rows_equal(
        reports.missing_days(spark, data_dir, settings).select("feed_day"),
        [(DAY.replace(day=9),)],
    )


def test_custom_margin_labels(spark, tables, settings):
    data_dir = tables(
        roster_entries=[
            make_entry(1, 1, margin_text="WHISKER"),
            make_entry(1, 2, margin_text="NECK"),
        ]
    )
    margins_df = features.finish_margins(
        spark, data_dir, replace(settings, margin_labels={"WHISKER": 0.01})
    )
    assert_rows_equal(
        margins_df.select("entity_id", "margin"), [(101, 0.01), (102, None)]
    )


def test_custom_form_categories_and_placeholder(spark, tables, settings):
    data_dir = tables(
        event_schedule=[make_event(1)],
        roster_entries=[make_entry(1, 1, form_text="2q3aDq")],
    )
    form_df = features.form_history(
        spark,
        data_dir,
        replace(settings, form_categories={"q": 7}, form_placeholder=12),
    )
    assert_rows_equal(
        form_df.select("form_no", "place", "category_code"), [(1, 2, 7), (2, 12, 7)]
    )
