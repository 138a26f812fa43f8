"""Tests that dip repair on a sliced series is exact and that no task receives the entire series."""

from random import Random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import GroupedData, PandasCogroupedOps

from tests import brute_force
from tests.test_kernels import (
    SPLIT_POINTS,
    DIP_LIFT,
    HYPOTHESIS_SETTINGS,
    NOISY_SERIES,
    DECLINING_SERIES,
    RANDOM_WALKS,
    repair_dips_in_slices,
    run_in_one_batch,
    make_value_table,
)
from tickmend.operators.dips import lift_small_dips
from tickmend.operators.series import Series


def assert_sliced_matches_unsliced(values, split_points):
    assert repair_dips_in_slices(values, split_points)[0] == run_in_one_batch(
        DIP_LIFT, [make_value_table(values)]
    )


def generate_declining_series(rng, size):
    values = [400]
    for _ in range(size - 1):
        values.append(
            values[-1]
            + rng.choices(
                [-16, -12, -9, -4, -1, 0, 3, 45], [1, 2, 2, 9, 20, 3, 4, 1.5]
            )[0]
        )
    return [None if rng.random() < 0.005 else value for value in values]


@HYPOTHESIS_SETTINGS
@given(st.one_of(NOISY_SERIES, RANDOM_WALKS, DECLINING_SERIES), SPLIT_POINTS)
def test_sliced_dip_repair_matches_unsliced(values, split_points):
    assert_sliced_matches_unsliced(values, split_points)


def test_dip_repair_matches_unsliced_across_many_slices():
    rng = Random(0)
    for _ in range(300):
        assert_sliced_matches_unsliced(
            generate_declining_series(rng, 150),
            rng.sample(range(150), rng.randint(1, 30)),
        )


def test_earlier_values_do_not_propagate_past_large_drop_and_recovery():
    assert_sliced_matches_unsliced([100, 98, 50, 99, 98], [1, 4])


def test_sliced_array_repair_matches_brute_force_after_first_and_final_pass(spark):
    rng = Random(1)
    series = {
        key: [generate_declining_series(rng, 150) for _ in range(3)] for key in "abc"
    } | {"d": [[None] * 150]}
    data = [
        (key, index, list(row))
        for key, columns in series.items()
        for index, row in enumerate(zip(*columns))
    ]
    df = spark.createDataFrame(data, "key string, at int, value array<long>")
    actual_rows = sorted(
        lift_small_dips(df, Series(["key"], ["at"], 30), "value", 0.05).collect()
    )
    for key, columns in series.items():
        after_one_pass, repaired, corrections = zip(
            *map(brute_force.lift_dips, columns)
        )
        key_rows = [row for row in actual_rows if row.key == key]
        assert [tuple(row.after_one_pass) for row in key_rows] == list(
            zip(*after_one_pass)
        )
        assert [tuple(row.repaired) for row in key_rows] == list(zip(*repaired))
        assert sum(row.corrections for row in key_rows) == sum(corrections)


def test_group_size_is_bounded_for_declining_series_that_recovers(spark, monkeypatch):
    size = 40_000
    original_grouped_apply = GroupedData.applyInArrow
    original_cogrouped_apply = PandasCogroupedOps.applyInArrow

    def check_size(table):
        if table.nbytes > 8 * size / 2:
            raise MemoryError(f"One group holds {table.nbytes} bytes.")
        return table

    def checked_grouped_apply(groups, func, schema):
        return original_grouped_apply(
            groups, lambda table: check_size(func(check_size(table))), schema
        )

    def checked_cogrouped_apply(groups, func, schema):
        return original_cogrouped_apply(
            groups,
            lambda left, right: check_size(func(check_size(left), check_size(right))),
            schema,
        )

    monkeypatch.setattr(GroupedData, "applyInArrow", checked_grouped_apply)
    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", checked_cogrouped_apply)
    df = spark.range(size + 1).selectExpr(
        "0 AS key", "id", f"3000000 - id % {size} AS value"
    )
    repaired_df = lift_small_dips(df, Series(["key"], ["id"], 25), "value", 0.05)
    totals = repaired_df.selectExpr(
        "count_if(repaired = 3000000)", "sum(corrections)"
    ).first()
    assert tuple(totals) == (size + 1, sum(range(size - 1)))
