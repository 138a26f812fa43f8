"""Tests for model accuracy on held-out events."""

import random
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_rows_equal, connect_duckdb
from tests.tables import DAY, time_at, make_entry, make_event, read_rows, make_snapshot
from tickmend.jobs import learning
from tickmend.jobs.definitions import read_sql_definition
from tickmend.models.attention import PARAMETERS, WEIGHTS
from tickmend.models.backtest import MONTHS
from tickmend.models.store import REPORTS
from tickmend.settings import CountdownGrid

LATER_ENTRANTS_SQL = """
    SELECT entity_id, event_id, result_order, count(*) OVER field AS n_entrants,
           count(*) FILTER (result_order = 1) OVER field AS n_winners
    FROM roster_entries JOIN event_schedule USING (event_id)
    WHERE statut IS DISTINCT FROM 'NON_active_entry' AND feed_day >= DATE '2024-03-01'
    WINDOW field AS (PARTITION BY event_id)"""


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def connect_with_scores(data_dir, scores_df):
    connection = connect_duckdb(data_dir)
    connection.register("scores", scores_df.toArrow())
    return connection


def test_win_probabilities_beat_uniform_baseline(spark, large_dir, settings, warehouse):
    scores_df = learning.predict_win_probability(spark, large_dir, settings)
    connection = connect_with_scores(large_dir, scores_df)
    assert_rows_equal(
        scores_df.select("entity_id"),
        connection.sql(LATER_ENTRANTS_SQL).select("entity_id").fetchall(),
    )
    totals_df = scores_df.groupBy("event_id").agg(
        F.round(F.sum("win_probability"), 9).alias("total")
    )
    assert_rows_equal(totals_df.select("total").distinct(), [(1.0,)])
    log_loss, baseline_loss = connection.sql(
        f"""SELECT avg(-ln(win_probability)), avg(ln(n_entrants))
        FROM scores JOIN ({LATER_ENTRANTS_SQL}) USING (entity_id) WHERE result_order = 1 AND n_winners = 1"""
    ).fetchall()[0]
    assert log_loss < 0.95 * baseline_loss
    assert_rows_equal(
        warehouse.read(REPORTS).select("value", "baseline"), [(log_loss, baseline_loss)]
    )


def test_backtest_picks_match_sql_settlement_and_beat_random_baseline(
    spark, large_dir, settings, warehouse
):
    picks_df = learning.backtest_picks(spark, large_dir, settings)
    connection = connect_with_scores(large_dir, picks_df)
    connection.execute(
        f"CREATE TABLE bets AS FROM ({read_sql_definition('settled_entrants')}) WHERE feed_day >= '2024-02-01'"
    )
    expected_sql = """
        SELECT events.*, pick_id, pick_probability, pick.won AS pick_won, pick.reward AS pick_reward,
               favourite.entity_id AS favourite_id, favourite.won AS favourite_won, favourite.reward AS favourite_reward
        FROM (SELECT DISTINCT event_id, feed_day FROM bets) events LEFT JOIN scores USING (event_id)
        LEFT JOIN bets pick ON pick.event_id = events.event_id AND pick.entity_id = pick_id
        LEFT JOIN bets favourite ON favourite.event_id = events.event_id AND favourite.is_favourite"""
    assert_matches_sql(picks_df, connection, expected_sql)
    (baseline_wins,) = connection.sql(
        "SELECT sum(avg(won::INT)) OVER () FROM bets GROUP BY event_id"
    ).fetchall()[0]
    assert picks_df.filter("pick_won").count() > 1.5 * baseline_wins
    monthly_sql = """SELECT date_trunc('month', feed_day)::DATE AS month, count(*) FILTER (won) AS n_wins,
        sum(reward) AS total_reward FROM bets WHERE is_favourite GROUP BY ALL"""
    report_df = (
        warehouse.read(MONTHS)
        .filter("choice = 'favourite'")
        .select("month", "n_wins", "total_reward")
    )
    assert_matches_sql(report_df, connection, monthly_sql)


def test_backtest_trains_only_on_earlier_periods(spark, tables, settings):
    # The lowest rate wins in January and the highest in all later months, which have many more events.
    month_by_event = dict(enumerate([1] * 10 + [2] * 60 + [3, 4]))
    schedule = [
        make_event(event_id, feed_day=DAY.replace(month=month))
        for event_id, month in month_by_event.items()
    ]
    roster = [
        make_entry(
            event_id,
            n,
            result_order=n if month == 1 else 4 - n,
            metric_a_return_rate=2.0 * n,
        )
        for event_id, month in month_by_event.items()
        for n in (1, 2, 3)
    ]
    unquoted_entries = [make_entry(99, n, result_order=n) for n in (1, 2)]
    data_dir = tables(
        event_schedule=[*schedule, make_event(99)],
        roster_entries=roster + unquoted_entries,
    )
    for retrain_months, wins_in_march in ((1, True), (2, False)):
        picks_df = learning.backtest_picks(
            spark, data_dir, replace(settings, retrain_months=retrain_months)
        )
        outcomes_df = picks_df.selectExpr(
            "month(feed_day)", "pick_won", "favourite_won", "pick_reward"
        ).distinct()
        quoted_outcomes = [
            (2, False, False, None),
            (3, wins_in_march, False, None),
            (4, True, False, None),
        ]
        assert_rows_equal(outcomes_df, [*quoted_outcomes, (3, True, None, None)])


def test_outcome_probabilities_beat_base_rates(spark, large_dir, settings):
    scores_df = learning.predict_member_outcomes(spark, large_dir, settings)
    assert all(
        0 <= row.p_win <= row.p_top_three <= 1 - row.p_no_result
        for row in scores_df.collect()
    )
    for column, places in (
        ("p_win", "(1)"),
        ("p_top_three", "(1, 2, 3)"),
        ("p_no_result", "(0)"),
    ):
        label_expr = f"(coalesce(result_order, 0) IN {places})::INT"
        brier_score, variance = (
            connect_with_scores(large_dir, scores_df)
            .sql(
                f"""SELECT avg(({column} - {label_expr}) ** 2), var_pop({label_expr})
            FROM scores JOIN ({LATER_ENTRANTS_SQL}) USING (entity_id) WHERE n_winners > 0"""
            )
            .fetchall()[0]
        )
        assert brier_score < 0.97 * variance


def test_scores_do_not_leak_holdout_results(spark, rough_dir, tables, settings):
    schedule = read_rows(rough_dir, "event_schedule")
    roster = read_rows(rough_dir, "roster_entries")
    holdout_ids = {
        row["event_id"] for row in schedule if row["feed_day"] >= settings.train_before
    }
    no_result = {"result_order": None, "margin_text": None}
    masked_roster = [
        row | no_result if row["event_id"] in holdout_ids else row for row in roster
    ]
    data_dirs = (
        rough_dir,
        tables(event_schedule=schedule, roster_entries=masked_roster),
    )
    scores, masked_scores = (
        dict(learning.predict_win_probability(spark, path).drop("event_id").collect())
        for path in data_dirs
    )
    assert scores == pytest.approx(masked_scores, abs=1e-6)


def test_win_probabilities_are_uniform_without_history(spark, tables):
    data_dir = tables(
        event_schedule=[make_event(1)],
        roster_entries=[make_entry(1, 1, metric_a_return_rate=2.0), make_entry(1, 2)],
    )
    assert_rows_equal(
        learning.predict_win_probability(spark, data_dir),
        [(101, 1, 0.5), (102, 1, 0.5)],
    )


def test_closing_forecast_beats_no_change_baseline(spark, large_dir, settings):
    scores_df = learning.forecast_closing_share(spark, large_dir, settings)
    connection = connect_with_scores(large_dir, scores_df)
    connection.sql(
        f"""SELECT event_id, num_service,
            arg_max(share, update_time) FILTER (update_time <= start_time - INTERVAL 900 SECOND) AS early,
            arg_max(share, update_time) FILTER (update_time >= start_time) AS closing
        FROM ({read_sql_definition("clean_amount_ticks")}) JOIN event_schedule USING (event_id)
        WHERE pool = 'B' AND feed_day >= DATE '2024-03-01' GROUP BY ALL HAVING early IS NOT NULL"""
    ).create("shares")
    valid_df = scores_df.filter("forecast_share BETWEEN 0 AND 1").drop("forecast_share")
    assert_rows_equal(
        valid_df,
        connection.sql("SELECT event_id, num_service, early FROM shares").fetchall(),
    )
    mse, baseline_mse = connection.sql(
        "SELECT avg((forecast_share - closing) ** 2), avg((early - closing) ** 2) FROM scores NATURAL JOIN shares"
    ).fetchall()[0]
    assert mse < 0.97 * baseline_mse


def test_closing_forecast_ignores_quotes_after_cutoff(
    spark, rough_dir, tables, settings
):
    rows = {
        name: read_rows(rough_dir, name)
        for name in ("event_schedule", "roster_entries", "amount_ticks")
    }
    holdout_events = (
        row
        for row in rows["event_schedule"]
        if row["feed_day"] >= settings.train_before
    )
    start_times = {row["event_id"]: row["start_time"] for row in holdout_events}

    def run_forecast(rate_fn):
        late_quote_roster = [
            (
                row
                | {
                    "metric_a_time": start_times[row["event_id"]],
                    "metric_a_return_rate": rate_fn(row),
                }
                if row["event_id"] in start_times
                else row
            )
            for row in rows["roster_entries"]
        ]
        return learning.forecast_closing_share(
            spark, tables(**rows | {"roster_entries": late_quote_roster})
        )

    assert_rows_equal(
        run_forecast(lambda row: 2.0 + row["entity_id"] % 7),
        run_forecast(lambda row: None).collect(),
    )


def make_underrated_winner_events(final_amounts=(400, 400, 400), late_rate=5.0):
    """Build events in which the member with the lowest quote has the smallest pool amount and wins at a 5x payout."""
    rows = {
        name: []
        for name in ("event_schedule", "roster_entries", "amount_ticks", "payouts")
    }
    for event_id in range(30):
        winner, is_training = event_id % 3 + 1, event_id < 24
        day = DAY.replace(month=1) if is_training else DAY
        rows["event_schedule"].append(
            make_event(event_id, feed_day=day, start_time=time_at(0))
        )
        for member in (1, 2, 3):
            quote = {
                "metric_a_return_rate": 1.5 if member == winner else 6.0,
                "metric_a_time": time_at(-20_000),
            }
            rows["roster_entries"].append(make_entry(event_id, member, **quote))
        late_quote = {
            "metric_a_return_rate": 5.0 if is_training else late_rate,
            "metric_a_time": time_at(-100),
        }
        rows["roster_entries"].append(make_entry(event_id, 4, **late_quote))
        rows["amount_ticks"] += make_snapshot(
            event_id, "B", -3000, [100 if n == winner else 300 for n in (1, 2, 3)], 700
        )
        late_amounts = (400, 400, 400) if is_training else final_amounts
        rows["amount_ticks"] += make_snapshot(
            event_id, "B", -2000, late_amounts, 1200, collected=-100
        )
        payout = {
            "typeoperation": "option_type_B",
            "combinaison": [str(winner)],
            "payout_rate": 5.0,
        }
        rows["payouts"].append({"payout_id": event_id, "event_id": event_id} | payout)
    return rows


def test_policy_decides_at_every_step_and_picks_profitable_member(
    spark, tables, settings, warehouse
):
    decisions_df = learning.learn_decision_policy(
        spark, tables(**make_underrated_winner_events()), settings
    )
    steps = [
        (event_id, label)
        for event_id in range(24, 30)
        for label in settings.countdown.labels()
        if label <= 3000
    ]
    assert_rows_equal(decisions_df.select("event_id", "seconds_before"), steps)
    picks_df = decisions_df.filter("action = 'pick' AND seconds_before > 100").select(
        "event_id", "num_service"
    )
    assert_rows_equal(
        picks_df, [(event_id, event_id % 3 + 1) for event_id in range(24, 30)]
    )
    assert_rows_equal(
        warehouse.read(REPORTS).filter("metric = 'profit'").select("value"), [(4.0,)]
    )

    changed_df = learning.learn_decision_policy(
        spark, tables(**make_underrated_winner_events((5000, 300, 300), late_rate=1.01))
    )
    assert_rows_equal(
        changed_df.filter("seconds_before > 100"),
        decisions_df.filter("seconds_before > 100").collect(),
    )
    assert not changed_df.exceptAll(decisions_df).isEmpty()


def test_policy_waits_for_predictive_quotes(spark, tables, settings):
    rows = make_underrated_winner_events()
    contenders = (row for row in rows["roster_entries"] if row["num_service"] < 4)
    rows["roster_entries"] = [
        row | {"metric_a_time": time_at(-65)} for row in contenders
    ]
    rows["amount_ticks"] = [row | {"amount": 400} for row in rows["amount_ticks"]]
    settings = replace(settings, countdown=CountdownGrid(furthest=400, widening=0))
    picks_df = learning.learn_decision_policy(spark, tables(**rows), settings).filter(
        "action = 'pick'"
    )
    expected = [(event_id, event_id % 3 + 1, True) for event_id in range(24, 30)]
    assert_rows_equal(
        picks_df.selectExpr("event_id", "num_service", "seconds_before < 65"), expected
    )


def test_attention_beats_unweighted_mean_baseline(
    spark, large_dir, settings, warehouse
):
    attention_df = learning.learn_history_attention(spark, large_dir, settings)
    totals_df = attention_df.groupBy("subject_name", "event_id").agg(
        F.round(F.sum("attention"), 9).alias("total")
    )
    assert_rows_equal(totals_df.select("total").distinct(), [(1.0,)])
    earlier_events_sql = """
        WITH entrants AS (FROM roster_entries WHERE statut IS DISTINCT FROM 'NON_active_entry'), appearances AS (
            SELECT DISTINCT subject_name, event_id, feed_day, start_time
            FROM entrants JOIN event_schedule USING (event_id) WHERE subject_name <> '')
        SELECT subject_name, own.event_id, count(*) FROM appearances own JOIN appearances earlier USING (subject_name)
        WHERE earlier.start_time < own.start_time AND own.feed_day >= DATE '2024-03-01'
          AND earlier.event_id IN (SELECT event_id FROM entrants WHERE result_order = 1)
        GROUP BY ALL"""
    event_counts_df = attention_df.groupBy("subject_name", "event_id").sum("n_events")
    assert_rows_equal(
        event_counts_df, connect_duckdb(large_dir).sql(earlier_events_sql).fetchall()
    )
    (report,) = warehouse.read(REPORTS).collect()
    assert report.value < 0.95 * report.baseline
    assert_rows_equal(
        warehouse.read(WEIGHTS).select("parameter"), [(name,) for name in PARAMETERS]
    )


def test_attention_identifies_predictive_feature(
    spark, tables, settings, warehouse, max_key_rows
):
    """Each of two subjects always wins in its own category, so only same-category results are predictive."""
    rng = random.Random(1)
    first_start = datetime(2023, 9, 1)
    start_times = [first_start + timedelta(days=day) for day in range(200)]
    schedule = [
        make_event(
            event_id,
            feed_day=start.date(),
            start_time=start,
            category_code=rng.choice([1, 2]),
        )
        for event_id, start in enumerate(start_times)
    ]
    roster = [
        make_entry(
            row["event_id"],
            member,
            subject_name=f"S{member}",
            result_order=1 + (row["category_code"] != member),
        )
        for row in schedule
        for member in (1, 2)
    ]
    max_key_rows(1500)
    data_dir = tables(event_schedule=schedule, roster_entries=roster)
    attention_df = learning.learn_history_attention(spark, data_dir, settings)
    last_event_rows = attention_df.filter(
        "subject_name = 'S1' AND event_id = 199"
    ).collect()
    assert sum(row.n_events for row in last_event_rows) == 199
    assert sum(
        row.n_events for row in last_event_rows if row.over_days == 56
    ) == 143 and all(row.attention > 0 for row in last_event_rows)
    assert all(
        row.mean_score == (row.same_category == (schedule[199]["category_code"] == 1))
        for row in last_event_rows
    )
    weights = dict(warehouse.read(WEIGHTS).drop("version").collect())
    assert max(PARAMETERS[2:], key=lambda name: abs(weights[name])) == "same_category"
