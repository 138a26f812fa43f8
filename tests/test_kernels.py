"""Test the NumPy kernels against brute-force reference implementations, on both whole and sliced series."""

import time

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tickmend.operators import sweep
from tickmend.operators.dips import DebtFlowKernel, DipLiftKernel
from tickmend.operators.peel import SnapshotRemovalKernel, flag_decreasing_snapshots
from tickmend.operators.series import Series
from tickmend.operators.stairs import (
    SliceSteps,
    merge_responses,
    find_slice_dependencies,
)
from tickmend.operators.sweep import compute_incoming_carries

SPLIT_POINTS = st.lists(st.integers(0, 40), max_size=8)
HYPOTHESIS_SETTINGS = settings(
    max_examples=600, deadline=None, database=None, derandomize=True
)


def split_at(items, split_points):
    bounds = sorted(
        {0, len(items), *(point for point in split_points if point < len(items))}
    )
    return [items[start:end] for start, end in zip(bounds, bounds[1:])]


def run_in_slices(kernel, tables):
    """Run the kernel over consecutive slices. Return its columns and the iterations the carries took to converge."""
    carries, previous_carries, iterations = [[] for _ in tables], None, 0
    while carries != previous_carries and not (kernel.closed_form and iterations):
        previous_carries = carries
        iterations = iterations + 1
        carries = list(
            compute_incoming_carries(
                kernel, map(kernel.summarize, tables, previous_carries)
            )
        )
    results = [
        kernel.run(table, np.arange(len(table)) == 0, carry)
        for table, carry in zip(tables, carries)
    ]
    return pa.concat_tables(map(pa.table, results)).to_pydict(), iterations


def run_in_one_batch(kernel, tables):
    """Run the kernel over several series in a single batch and return its columns."""
    is_series_start = np.concatenate([np.arange(len(table)) == 0 for table in tables])
    return pa.table(
        kernel.run(pa.concat_tables(tables), is_series_start, [])
    ).to_pydict()


def make_value_table(values):
    return pa.table({"value": pa.array(values, pa.int64())})


def repair_dips_in_slices(values, split_points):
    """Repair dips by slice, resolving cross-slice dependencies. Return the output columns and each slice's carry."""
    tables = [make_value_table(chunk) for chunk in split_at(values, split_points)]
    summaries = [DIP_LIFT.summarize(table, []) for table in tables]
    bounds = [
        (
            slice_index,
            max(heights, default=None),
            max(peaks, default=None),
            min(reaches, default=None),
            is_open,
        )
        for slice_index, (heights, peaks, reaches, (is_open,)) in enumerate(summaries)
    ]
    carries = []
    cutoffs = []
    dependencies = list(find_slice_dependencies(bounds))
    for slice_index in range(len(tables)):
        latest_cutoff = max(cutoffs, default=None)
        responses = []
        for _, source, floor, peak, reach in (
            dep for dep in dependencies if dep[0] == slice_index
        ):
            peaks_and_reaches = (
                summaries[slice_index][1:3]
                if floor is None or peak > floor
                else ([peak], [reach])
            )
            heights, depths, depth, height = SliceSteps(summaries[source][0]).answer(
                floor, *peaks_and_reaches
            )
            responses.append((source, heights, depths))
            cutoffs += [(source, depth, height)] if depth else []
        carries.append(merge_responses(responses, latest_cutoff))
    results = [
        DIP_LIFT.run(table, np.arange(len(table)) == 0, carry)
        for table, carry in zip(tables, carries)
    ]
    return pa.concat_tables(map(pa.table, results)).to_pydict(), carries


DIP_LIFT = DipLiftKernel("value", "bigint", 0.05)
NOISY_SERIES = st.lists(
    st.one_of(st.integers(88, 104), st.sampled_from([None, -3, 0, 96, 100])),
    min_size=1,
    max_size=40,
)
RANDOM_WALKS = st.lists(st.integers(-6, 5), min_size=1, max_size=40).map(
    lambda steps: (130 + np.cumsum(steps)).tolist()
)
# Declining series in which earlier drops exceed the relative tolerance as the values shrink.
DECLINING_SERIES = st.lists(
    st.sampled_from([-5, -4, -3, -1, -1, 0, 2, 7]), min_size=20, max_size=40
).map(lambda steps: (115 + np.cumsum(steps)).tolist())


@HYPOTHESIS_SETTINGS
@given(st.one_of(NOISY_SERIES, RANDOM_WALKS, DECLINING_SERIES), SPLIT_POINTS)
def test_dip_repair_matches_reference_for_any_split(values, split_points):
    actual, _ = repair_dips_in_slices(values, split_points)
    assert (
        actual["after_one_pass"],
        actual["repaired"],
        sum(actual["corrections"]),
    ) == brute_force.lift_dips(values)


@HYPOTHESIS_SETTINGS
@given(NOISY_SERIES, SPLIT_POINTS)
def test_dip_repair_does_not_cross_series_boundaries(values, split_points):
    actual = run_in_one_batch(
        DIP_LIFT, [make_value_table(chunk) for chunk in split_at(values, split_points)]
    )
    assert actual["repaired"] == [
        value
        for chunk in split_at(values, split_points)
        for value in brute_force.lift_dips(chunk)[1]
    ]


@HYPOTHESIS_SETTINGS
@given(NOISY_SERIES, RANDOM_WALKS)
def test_array_elements_are_repaired_independently(first_series, second_series):
    rows = list(zip(first_series, second_series))
    table = pa.table({"value": pa.array(rows, pa.list_(pa.int64()))})
    actual = run_in_one_batch(DipLiftKernel("value", "array<bigint>", 0.05), [table])
    _, repaired, corrections = zip(*map(brute_force.lift_dips, zip(*rows)))
    assert actual["repaired"] == [list(row) for row in zip(*repaired)]
    assert sum(actual["corrections"]) == sum(corrections)


def test_repairs_one_million_decreasing_rows_within_time_limit():
    start_time = time.process_time()
    actual = run_in_one_batch(
        DIP_LIFT, [make_value_table(np.arange(3_000_000, 2_000_000, -1))]
    )
    assert (
        set(actual["repaired"]) == {3_000_000} and actual["corrections"][-1] == 999_998
    )
    assert time.process_time() - start_time < 20


def test_carries_stay_small_for_decreasing_series():
    values = range(90_000, 40_000, -1)
    actual, carries = repair_dips_in_slices(values, range(0, 50_000, 1000))
    assert max(len(carry[0]) for carry in carries if carry) <= 2 * len(carries)
    assert actual == run_in_one_batch(DIP_LIFT, [make_value_table(values)])


def test_dip_tolerance_is_exact_for_large_values():
    low = 4 * 10**18
    actual = run_in_one_batch(
        DIP_LIFT,
        [
            make_value_table([low + low // 20, low]),
            make_value_table([low + low // 20 + 1, low]),
        ],
    )
    assert actual["repaired"][1::2] == [low + low // 20, low]


def test_rejects_tolerance_outside_zero_to_one():
    with pytest.raises(ValueError, match="tolerance"):
        DipLiftKernel("value", "bigint", 5)


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(st.integers(-5, 9), st.sampled_from([0, 0, 0, 1, 4, 12])),
        min_size=1,
        max_size=40,
    ),
    SPLIT_POINTS,
)
def test_debt_flow_matches_reference_for_any_split(steps, split_points):
    def iter_expected_debts(series):
        debt = 0
        for surplus, decrease in series:
            yield debt
            debt = decrease + (max(debt - surplus, 0) if debt else 0)

    tables = [
        pa.table(list(map(list, zip(*chunk))), ["_spare", "_fall"])
        for chunk in split_at(steps, split_points)
    ]
    assert run_in_slices(DebtFlowKernel(), tables)[0]["_debt"] == list(
        iter_expected_debts(steps)
    )
    assert run_in_one_batch(DebtFlowKernel(), tables)["_debt"] == [
        debt
        for chunk in split_at(steps, split_points)
        for debt in iter_expected_debts(chunk)
    ]


def make_panel_table(snapshots):
    values = pa.array(
        [list(snapshot.values()) for snapshot in snapshots], pa.list_(pa.int64())
    )
    return pa.table(
        {"members": [list(snapshot) for snapshot in snapshots], "values": values}
    )


def rising(snapshots):
    return [
        {member: value and value + position for member, value in snapshot.items()}
        for position, snapshot in enumerate(snapshots)
    ]


CELL_VALUES = st.one_of(st.integers(0, 9), st.sampled_from([None, 4, 5]))
PANELS = st.lists(
    st.dictionaries(st.integers(-1, 2), CELL_VALUES, min_size=1),
    min_size=1,
    max_size=40,
)
PEEL_KERNEL = SnapshotRemovalKernel("members", "values")


@HYPOTHESIS_SETTINGS
@given(st.one_of(PANELS, PANELS.map(rising)), SPLIT_POINTS)
def test_snapshot_removal_matches_reference_for_any_split(snapshots, split_points):
    tables = [make_panel_table(chunk) for chunk in split_at(snapshots, split_points)]
    assert run_in_slices(PEEL_KERNEL, tables)[0][
        "removed_in"
    ] == brute_force.compute_removal_passes(snapshots)
    expected_per_series = [
        removal_pass
        for chunk in split_at(snapshots, split_points)
        for removal_pass in brute_force.compute_removal_passes(chunk)
    ]
    assert run_in_one_batch(PEEL_KERNEL, tables)["removed_in"] == expected_per_series


def test_spike_affecting_many_slices_converges_in_few_iterations():
    snapshots = [
        {1: 1500 if t == 7 else t - 3 * (t % 11 == 0), 2: t} for t in range(2000)
    ]
    tables = [
        make_panel_table(chunk) for chunk in split_at(snapshots, range(0, 2000, 40))
    ]
    actual, iterations = run_in_slices(PEEL_KERNEL, tables)
    assert actual["removed_in"] == brute_force.compute_removal_passes(snapshots)
    assert iterations <= 5


def test_unpredictable_cascading_removals_converge_in_logarithmic_iterations(
    spark, monkeypatch
):
    # Each null masks the next member's decrease until the snapshot containing that null is removed.
    snapshot_pairs = ([{n + 1: 9}, {n: 0, n + 1: None}] for n in range(64))
    snapshots = [{0: 9}, *(snapshot for pair in snapshot_pairs for snapshot in pair)]
    assert (
        run_in_slices(
            PEEL_KERNEL,
            [
                make_panel_table(chunk)
                for chunk in split_at(snapshots, range(3, 129, 2))
            ],
        )[1]
        > 30
    )
    calls = []
    original_summarize = sweep._summarized_in_runs
    monkeypatch.setattr(
        sweep,
        "_summarized_in_runs",
        lambda *args: calls.append(1) or original_summarize(*args),
    )
    rows = [
        (0, position, list(snapshot), list(snapshot.values()))
        for position, snapshot in enumerate(snapshots)
    ]
    df = spark.createDataFrame(
        rows, "key int, at int, members array<int>, values array<long>"
    )
    flagged_df = flag_decreasing_snapshots(
        df, Series(["key"], ["at"], 64), "members", "values"
    )
    assert [
        row.removed_in for row in sorted(flagged_df.collect())
    ] == brute_force.compute_removal_passes(snapshots)
    assert len(calls) <= 8
