"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import math
from pathlib import Path

import duckdb

from tickmend.sources.tables import SCHEMAS


def connect_duckdb(data_dir):
    """Return an in-memory DuckDB connection with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _row_sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return (
            math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
            or math.isnan(actual)
            and math.isnan(expected)
        )
    return actual == expected


def assert_rows_equal(df, expected):
    """Assert that the DataFrame contains exactly the `expected` tuples, in any order."""
    actual = sorted(to_tuples(df.toArrow()), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    pairs = zip(actual, expected)
    mismatches = [
        pair
        for pair in pairs
        if not all(_values_match(*values) for values in zip(*pair, strict=True))
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(actual)} rows differ; {df.columns} (found, expected): {mismatches[:3]}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, connection, sql):
    """Assert that the DataFrame has the same schema and rows as the query result, which must be non-empty."""
    expected = connection.sql(sql)
    duckdb_to_spark_types = {
        "timestamp": "timestamp_ntz",
        "integer": "int",
        "varchar": "string",
    }
    type_names = (str(data_type).lower() for data_type in expected.types)
    assert df.dtypes == [
        (column, duckdb_to_spark_types.get(name, name))
        for column, name in zip(expected.columns, type_names)
    ]
    rows = expected.fetchall()
    assert rows
    assert_rows_equal(df, rows)


def assert_scalable_plan(df):
    """Assert that the physical plan has no Cartesian products, nested loop joins or row-at-a-time Python UDFs."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in plan
