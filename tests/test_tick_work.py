"""Tests for per-tick processing cost during warehouse ingestion. All ticks and cells are synthetic."""

import re

from tests.tables import make_rate_ticks, make_snapshot
from tickmend.plans import panels
from tickmend.sources import captures
from tickmend.sources.tables import InputTables


def test_ticks_are_packed_before_aggregation(spark, tables):
    mixed_total_ticks = [
        *make_snapshot(1, "B", 0, [1], None),
        *make_snapshot(1, "B", 0, [None, 2], 9),
    ]
    mixed_total_ticks += make_snapshot(1, "B", 0, [None, None, 3], 6)
    conflicting_ticks = [
        *make_snapshot(2, "B", 0, [5, 6], 11, 9),
        *make_snapshot(2, "B", 0, [4], 11, 3),
        *make_snapshot(2, "B", 0, [7, 7], 10),
    ]
    data_dir = tables(
        amount_ticks=mixed_total_ticks + 2 * conflicting_ticks,
        rate_ticks=make_rate_ticks(2, 0, [2.0, None, 4.0])
        + make_rate_ticks(3, 0, [5.0]),
    )
    inputs = InputTables(spark, data_dir)
    snapshots_df = panels.by_snapshot(
        panels.union_pool_ticks(inputs["amount_ticks"], inputs["rate_ticks"], "B")
    )
    plan = snapshots_df._jdf.queryExecution().optimizedPlan().toString()
    assert {
        row.event_id: (row.listed, row.first_total) for row in snapshots_df.collect()
    } == {
        1: ({1: (1, None, None), 2: (2, 9, None), 3: (3, 6, None)}, 9),
        2: ({1: (4, 11, 0.5), 2: (6, 11, None), 3: (None, None, 0.25)}, 11),
        3: ({1: (None, None, 0.2)}, None),
    }
    assert set(re.findall(r"collect_set\((\w+)", plan)) == {"tick", "quote"}


def test_amount_cell_regex_is_evaluated_once(spark):
    expected_by_text = {
        "[3.0, 'NP' ]": [3, 99],
        "[ ]": [],
        "[1, 4294967296]": None,
        "[x]": None,
    }
    expected_by_cell = {
        f"{{'combinaison': {text}, 'totaltransaction_value': 5}}": members
        for text, members in expected_by_text.items()
    }
    placeholder_cols = (
        f"'1' AS {name}" for name in captures.AMOUNT_HEADERS if name != "cell"
    )
    parsed_df = captures.parse_amount_records(
        spark.createDataFrame(zip(expected_by_cell), "cell string").selectExpr(
            "*", *placeholder_cols
        )
    )
    assert {
        row.cell: None if row.reason else row.combinaison for row in parsed_df.collect()
    } == expected_by_cell
    assert (
        parsed_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("'totaltransaction_value'")
        == 1
    )
