"""Test that audits report exact violation counts and scan each table only once."""

from dataclasses import replace

from tests.compare import assert_rows_equal
from tickmend.jobs import monitoring
from tickmend.operators.audit import run_checks, holds, foreign_key, unique
from tickmend.plans import integrity
from tickmend.session import stage


def test_checks_handle_nulls_duplicates_empty_tables_and_ambiguous_composite_keys(
    spark,
):
    rows = [
        (1, "a", "bc"),
        (2, "ab", "c"),
        (3, "ab", "c"),
        (4, "ab", "c"),
        (5, None, "c"),
        (6, None, "c"),
    ]
    child_df = spark.createDataFrame(rows, "id long, key string, check_no string")
    parent_df = spark.createDataFrame(
        [("ab", "c"), ("ab", "c"), (None, "c")], "x string, y string"
    )
    checks = [
        holds("child", "short", "length(key) = 1"),
        unique("child", "once", "key", "check_no"),
        foreign_key("child", "known", ["key", "check_no"], "parent", ["x", "y"]),
        foreign_key("child", "has_next", ["id + 1"], "child", ["id"]),
        foreign_key("parent", "known", ["x"], "empty"),
        unique("empty", "once", "x"),
    ]
    expected = [
        ("child", "short", 6, 3, 2),
        ("child", "once", 6, 2, 2),
        ("child", "known", 6, 1, 1),
        ("child", "has_next", 6, 1, 6),
        ("parent", "known", 3, 2, None),
        ("empty", "once", 0, 0, None),
    ]
    assert_rows_equal(
        run_checks(
            {"child": child_df, "parent": parent_df, "empty": parent_df.limit(0)},
            checks,
            "id",
        ),
        expected,
    )


def test_plan_scans_each_table_once_without_joins_or_sorts(spark, tables):
    plan = (
        monitoring.audit_staged_tables(spark, tables())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("FileScan") == len(
        {check.table for check in integrity.STAGED_CHECKS}
    )
    assert (plan.count("Exchange"), plan.count("Join"), plan.count("Sort")) == (2, 0, 0)
