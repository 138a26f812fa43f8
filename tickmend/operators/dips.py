"""Repair decreases (dips) in a cumulative series, either by raising the dip or by deducting it from earlier rows."""

import sys
from collections.abc import Sequence
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickmend.operators.series import Series, last_before
from tickmend.operators.stairs import entering_stairs
from tickmend.operators.sweep import State, apply_kernel

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def lift_small_dips(
    df: DataFrame, series: Series, value: str, tolerance: float
) -> DataFrame:
    """Repeatedly raise small dips in the integer column `value` until none remain.

    A small dip is below the previous row by at most `tolerance` times its own original value; a null on
    either side is not a dip. In each pass all small dips simultaneously take the previous row's value, so at 5%
    `100, 96, 92` becomes `100, 100, 96` and then `100, 100, 100`, while `100, 80` is unchanged.

    Adds `after_one_pass`, `repaired` and `corrections` (the number of times the row was raised after the first pass).
    If `value` is an array, each index is repaired independently; its length must be non-zero and constant per series.
    """
    return apply_kernel(
        df,
        series,
        DipLiftKernel(value, dict(df.dtypes)[value], tolerance),
        entering_stairs,
    )


def repay_dips_backward(
    df: DataFrame, series: Series, value: str, floor: int
) -> DataFrame:
    """Add `repaired`: the non-null column `value` after deducting each decrease from the preceding rows.

    A decrease creates a deficit (`_debt`) that earlier rows absorb, latest first, each going no lower than `floor`.
    A row below the floor is raised to it, which adds to the deficit. The deduction from a row depends only on the
    total deficit that reaches it, so one backward scan handles all dips. A dip row is raised to its adjusted
    predecessor, which can only bring it up to the floor.
    """
    decreases_df = series.scan(df, {"_previous": last_before(value)}).selectExpr(
        *df.columns,
        f"greatest(_previous - {value}, 0L) AS _fall",
        f"if(_previous > {value}, greatest({value} - {floor}, 0L), {value} - {floor}) AS _spare",
    )
    repaired = expr(f"{floor} + if(_debt > 0, greatest(_spare - _debt, 0L), _spare)")
    return apply_kernel(decreases_df, series, DebtFlowKernel()).select(
        *df.columns, repaired.alias("repaired")
    )


class _StepStack:
    """Monotonic stack of the values a row takes in successive passes, from its original value to its repaired one.

    The next row's stack holds its own value and the larger values of this stack, up to the first gap that exceeds
    its tolerance. Each value is pushed and popped once, so a whole series needs only one scan.
    """

    def __init__(self, heights: Sequence[int], depths: Sequence[int]):
        """`heights` are descending values and `depths` their stack positions, which skip omitted irrelevant entries."""
        self._heights = list(heights)
        self._depths = list(depths)
        self._top = 0
        self._steepest = sorted(
            (-self._step(index), index) for index in range(1, len(heights))
        )

    def heights(self) -> list[int]:
        return self._heights[self._top :]

    def descend(self, value: int, max_gap: int) -> tuple[int, int]:
        """Push the next row's value, and return its repaired value and the number of times it is raised."""
        heights, depths = self._heights, self._depths
        while len(heights) > self._top and heights[-1] <= value:
            del heights[-1], depths[-1]
        if len(heights) > self._top:
            heappush(self._steepest, (value - heights[-1], len(heights)))
        heights.append(value)
        depths.append(depths[-1] + 1 if depths else 0)
        while self._steepest and -self._steepest[0][0] > max_gap:
            _, index = heappop(self._steepest)
            if self._top < index < len(heights) and self._step(index) > max_gap:
                self._top = index
        return heights[self._top], depths[-1] - depths[self._top]

    def _step(self, index: int) -> int:
        is_adjacent = self._depths[index] == self._depths[index - 1] + 1
        return self._heights[index - 1] - self._heights[index] if is_adjacent else 0


class DipLiftKernel:
    """Kernel that raises small dips. Its state is the previous row's stack heights and depths for each element."""

    backward = False

    def __init__(self, value: str, data_type: str, tolerance: float):
        if not 0 <= tolerance <= 1:
            raise ValueError(
                f"The dip tolerance must lie from 0 to 1, not {tolerance}."
            )
        self.value = value
        self.adds = (
            f"after_one_pass {data_type}, repaired {data_type}, corrections bigint"
        )
        self.tolerance = Fraction(tolerance).limit_denominator(10**9)

    def _read(self, batch: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's element count, and the flattened elements' values, validity flags and maximum gaps."""
        column = batch[self.value].combine_chunks()
        lengths = np.ones(len(column), np.int64)
        if pa.types.is_list(column.type):
            lengths = column.value_lengths().to_numpy()
            column = column.flatten()
        values = column.fill_null(0).to_numpy()
        quotient, rem = np.divmod(values, self.tolerance.denominator)
        max_gaps = (
            quotient * self.tolerance.numerator
            + rem * self.tolerance.numerator // self.tolerance.denominator
        )
        return lengths, np.stack([values, np.asarray(column.is_valid()), max_gaps])

    def run(
        self, batch: pa.Table, is_series_start: np.ndarray, state: State
    ) -> dict[str, pa.Array]:
        lengths, elements = self._read(batch)
        size = elements.shape[1]
        offsets = np.concatenate([[0], lengths.cumsum()])
        prev_index = np.where(
            np.repeat(is_series_start, lengths),
            -1,
            np.arange(size) - np.repeat(lengths, lengths),
        )
        values, is_valid, max_gaps = elements
        linked = np.flatnonzero(
            (prev_index >= 0) & (is_valid > 0) & (is_valid[prev_index] > 0)
        )
        next_index = np.full(size, -1)
        prev_values = values.copy()
        next_index[prev_index[linked]], prev_values[linked] = (
            linked,
            values[prev_index[linked]],
        )
        repaired = values.copy()
        lift_counts = np.zeros_like(values)

        def repair_from(index: int, stack: _StepStack) -> None:
            """Repair from `index` until a row is not raised. After that, only a new dip can cause another repair."""
            while index >= 0:
                repaired[index], lift_counts[index] = _, count = stack.descend(
                    values.item(index), max_gaps.item(index)
                )
                index = next_index.item(index) if count else -1

        for array_index, (heights, depths) in enumerate(zip(state[0::2], state[1::2])):
            if len(heights) and is_valid[array_index]:
                prev_values[array_index] = heights[-1]
                repair_from(array_index, _StepStack(heights, depths))
        is_dip = (prev_values > values) & (prev_values - values <= max_gaps)
        for index in np.flatnonzero(is_dip).tolist():
            if not lift_counts.item(index):
                repair_from(index, _StepStack([prev_values.item(index)], [0]))

        def to_arrow(column: np.ndarray) -> pa.Array:
            flat = pa.array(column, mask=is_valid == 0)
            return (
                pa.ListArray.from_arrays(offsets, flat)
                if pa.types.is_list(batch[self.value].type)
                else flat
            )

        return {
            "after_one_pass": to_arrow(np.where(is_dip, prev_values, values)),
            "repaired": to_arrow(repaired),
            "corrections": pa.array(
                np.add.reduceat(lift_counts - is_dip, offsets[:-1])
            ),
        }

    def summarize(self, batch: pa.Table, state: State) -> State:
        (length, *_), elements = self._read(batch)
        return [
            part
            for array_index in range(length)
            for part in _summarise_slice(elements[:, array_index::length])
        ]


def _summarise_slice(elements: np.ndarray) -> State:
    """Summarise how a slice's values at one array index transform an incoming stack.

    The summary holds the slice's own final stack; the running maxima up to its first null, each with the smallest
    maximum gap so far; and whether every row is raised to its running maximum, which is required for any incoming
    stack entry to propagate past the slice.
    """
    values, is_valid, max_gaps = elements
    stack = _StepStack([], [])
    null_indexes = np.flatnonzero(is_valid == 0)
    repaired = [
        stack.descend(*row)[0]
        for row in elements[::2, null_indexes.max(initial=-1) + 1 :].T.tolist()
    ]
    prefix_len = null_indexes.min(initial=len(values))
    running_max = np.maximum.accumulate(values[:prefix_len])
    gap_limits = np.minimum.accumulate(max_gaps[:prefix_len])
    run_ends = np.flatnonzero(np.diff(running_max, append=running_max[-1:] - 1))
    can_propagate = not len(null_indexes) and np.array_equal(repaired, running_max)
    return [
        stack.heights(),
        running_max[run_ends].tolist(),
        gap_limits[run_ends].tolist(),
        [int(can_propagate)],
    ]


class DebtFlowKernel:
    """Kernel that propagates the deficit (`_debt`) from each row to the previous one. Its state is the deficit left.

    A row maps an incoming deficit `d` to `d + shift` if `d > threshold`, and to `fallback` otherwise.
    Functions of this form are closed under composition, which allows a prefix scan by recursive doubling.
    """

    adds = "_debt bigint"
    backward = True
    closed_form = True

    @staticmethod
    def _scan(batch: pa.Table, is_series_start: np.ndarray) -> np.ndarray:
        """Return each row's (threshold, shift, fallback), composed over its series up to and including that row."""
        headroom = batch["_spare"].to_numpy()
        decrease = batch["_fall"].to_numpy()
        transforms = np.stack([np.maximum(headroom, 0), decrease - headroom, decrease])
        index = np.arange(is_series_start.size)
        position = index - np.maximum.accumulate(np.where(is_series_start, index, 0))
        for stride in 2 ** np.arange(int(position.max()).bit_length()):
            targets = np.flatnonzero(position >= stride)
            threshold, shift, fallback = transforms[:, targets - stride]
            next_threshold, next_shift, next_fallback = transforms[:, targets]
            exceeds_threshold = fallback > next_threshold
            transforms[:, targets] = (
                np.where(
                    exceeds_threshold,
                    threshold,
                    np.maximum(threshold, next_threshold - shift),
                ),
                shift + next_shift,
                np.where(exceeds_threshold, fallback + next_shift, next_fallback),
            )
        return transforms

    def run(
        self, batch: pa.Table, is_series_start: np.ndarray, state: State
    ) -> dict[str, pa.Array]:
        deficit = state[0][0] if state else 0
        threshold, shift, fallback = self._scan(batch, is_series_start)
        outgoing_deficit = np.where(deficit > threshold, deficit + shift, fallback)
        return {
            "_debt": pa.array(
                np.where(is_series_start, deficit, np.roll(outgoing_deficit, 1))
            )
        }

    def summarize(self, batch: pa.Table, state: State) -> State:
        return [self._scan(batch, np.arange(batch.num_rows) == 0)[:, -1].tolist()]

    def advance(self, state: State, summary: State) -> State:
        deficit = state[0][0] if state else 0
        threshold, shift, fallback = summary[0]
        return [[deficit + shift if deficit > threshold else fallback]]

    def excerpt(self, state: State, summary: State) -> State:
        return state
