"""Find the earlier values that each slice's dips can be raised to, without moving a skewed series into one task.

Each slice produces a monotonic stack (its *stairs*): the values that are greater than every later value in the slice,
at most one per row. The stack stays in the slice's own Spark row. A fold over four scalars per slice links each slice
to the *source* slices that still have entries on the stack when it starts, and each source responds with only the
few entries that can affect that slice.

A step between adjacent entries that exceeds a row's maximum gap (its *reach*) is a *cutoff*: it permanently discards
all higher entries. A slice's cutoff does not depend on earlier cutoffs, so all are computed in parallel, and the one
that applies to a slice is the furthest cutoff among the preceding slices.
"""

import sys
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickmend.operators.series import SLICE_COLUMN, Series, max_before
from tickmend.operators.sweep import Kernel, State
from tickmend.session import stage

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_slice_dependencies(bounds: Iterable[Sequence[Any]]) -> Iterator[tuple]:
    """Yield (slice, source, floor, peak, max gap) for each source with entries above `floor` when the slice starts.

    `bounds` holds each slice's ID, highest stack entry, peak, smallest max gap, and whether older entries can survive it.
    """
    stack = []
    for slice_id, max_height, peak, max_gap, is_open in sorted(bounds):
        if peak is not None:
            floors = [height for _, height in stack[1:]] + [None]
            yield from (
                (slice_id, source, floor, peak, max_gap)
                for (source, _), floor in zip(stack, floors)
            )
        while stack and (not is_open or stack[-1][1] <= max_height):
            stack.pop()
        if max_height is not None:
            stack.append((slice_id, max_height))


class SliceSteps:
    """One slice's decreasing stack. An entry's depth is its index, and its step is the gap to the next higher entry."""

    def __init__(self, heights: Sequence[int]):
        self._heights = list(heights)
        self._rising = np.array(self._heights[::-1], np.int64)
        self._steps = [
            0,
            *(upper - lower for upper, lower in zip(heights, heights[1:])),
        ]
        # For each depth, the nearest smaller depth with a larger step, or 0 if there is none.
        self._steeper = [0]
        for depth in range(1, len(heights)):
            prev_depth = depth - 1
            while prev_depth and self._steps[prev_depth] <= self._steps[depth]:
                prev_depth = self._steeper[prev_depth]
            self._steeper.append(prev_depth)

    def answer(
        self, floor: int | None, peaks: Sequence[int], max_gaps: Sequence[int]
    ) -> tuple:
        """Return the heights, depths and cutoff needed by a slice with these running peaks and smallest max gaps.

        The selected entries are both ends of the stack, the entry above each peak, and each step that can be the
        first to exceed a max gap. The cutoff is the depth and height of the highest entry that remains reachable.
        """
        levels = list(peaks) if floor is None else [max(peak, floor) for peak in peaks]
        size = len(self._heights)
        n_remaining = (
            size
            if floor is None
            else size - int(np.searchsorted(self._rising, floor, "right"))
        )
        start_depths = (
            size - 1 - np.searchsorted(self._rising, levels, "right")
        ).tolist()
        selected = {0, n_remaining - 1}
        visited = {0}
        cutoff = 0
        # Max gaps never increase, so iterating in reverse visits each step first with the smallest one that applies.
        for depth, level, max_gap in zip(
            start_depths[::-1], levels[::-1], max_gaps[::-1]
        ):
            if depth < 0:
                continue
            selected.add(depth)
            if self._heights[depth] - level > max_gap:
                cutoff = size
            while depth not in visited:
                visited.add(depth)
                if self._steps[depth] > max_gap:
                    selected |= {depth - 1, depth}
                    cutoff = max(cutoff, depth)
                depth = self._steeper[depth]
        depths = sorted(selected)
        return (
            [self._heights[depth] for depth in depths],
            depths,
            cutoff,
            self._heights[cutoff] if cutoff < size else None,
        )


def merge_responses(
    answers: Iterable[Sequence[Any]], cutoff: Sequence[int] | None
) -> State:
    """Merge the sources' `answers` into heights and depths, dropping entries above `cutoff` (source, depth, height)."""
    cutoff_source, cutoff_depth, cutoff_height = cutoff or (-1, 0, None)
    height_by_depth, offset = {}, 0
    for source, heights, depths in sorted(answers):
        if source == cutoff_source and cutoff_depth <= depths[-1]:
            height_by_depth[offset + cutoff_depth] = cutoff_height
        for height, depth in zip(heights, depths):
            if (source, depth) >= (cutoff_source, cutoff_depth):
                height_by_depth[offset + depth] = height
        offset += depths[-1] + 1
    return [list(height_by_depth.values()), list(height_by_depth)]


def entering_stairs(rows: DataFrame, series: Series, kernel: Kernel) -> DataFrame:
    """Compute each slice's `carry` from summaries that hold a stack, peaks, max gaps and an open flag per element."""
    keys = list(series.keys)
    element_keys = [*keys, "_element"]
    sort_keys = [(name, "ascending") for name in series.order]

    def apply_per_group(grouped: Any, n_inputs: int, func: Any, ddl: str) -> DataFrame:
        """Return the rows that `func` yields for each group, prefixed with the series key columns."""
        added_schema = StructType.fromDDL(ddl)
        arrow_schema = to_arrow_schema(added_schema)

        def apply(table: pa.Table, *others: pa.Table) -> pa.Table:
            results = pa.array(func(table, *others), pa.struct(arrow_schema))
            key_table = table.select(keys).take(np.zeros(len(results), np.int64))
            return pa.table(
                [*key_table.columns, *results.flatten()], [*keys, *arrow_schema.names]
            )

        arrow_func = (
            (lambda table: apply(table))
            if n_inputs == 1
            else (lambda left, right: apply(left, right))
        )
        return grouped.applyInArrow(
            arrow_func,
            StructType(
                rows.select(*keys).schema.fields + added_schema.fields
            ).toNullable(),
        )

    def summarize(table: pa.Table) -> Iterator[tuple]:
        summary = kernel.summarize(table.sort_by(sort_keys), [])
        for index in range(len(summary) // 4):
            heights, peaks, max_gaps, (is_open,) = summary[4 * index : 4 * index + 4]
            bounds = (
                max(heights, default=None),
                max(peaks, default=None),
                min(max_gaps, default=None),
            )
            yield table[SLICE_COLUMN][
                0
            ].as_py(), index, heights, peaks, max_gaps, *bounds, bool(is_open)

    id_ddl = f"{SLICE_COLUMN} int, _element int"
    summary_ddl = "_heights array<long>, _peaks array<long>, _reaches array<long>, _top long, _peak long, _reach long"
    summaries = stage(
        apply_per_group(
            rows.groupBy(*keys, SLICE_COLUMN),
            1,
            summarize,
            f"{id_ddl}, {summary_ddl}, _is_open boolean",
        )
    )
    bounds = summaries.drop("_heights", "_peaks", "_reaches").groupBy(*element_keys)
    request_ddl = "_source int, _climber int, _floor long, _peak long, _reach long"
    requests = stage(
        apply_per_group(bounds, 1, _build_requests, f"{id_ddl}, {request_ddl}")
    )

    def select_arrays(slice_alias: str, *columns: str) -> DataFrame:
        """Select array columns with a merge join hint. They compress so well that Spark would otherwise broadcast them."""
        return summaries.select(
            *element_keys, col(SLICE_COLUMN).alias(slice_alias), *columns
        ).hint("merge")

    pair_keys = [*element_keys, "_source", "_climber"]
    enriched_requests = requests.join(
        select_arrays("_climber", "_peaks", "_reaches"),
        [*element_keys, "_climber"],
        "left",
    )
    stacks = (
        requests.select(*pair_keys)
        .distinct()
        .join(select_arrays("_source", "_heights"), [*element_keys, "_source"])
    )
    stacks = stacks.select(
        *(col(name).alias(f"_of_{name}") for name in pair_keys), "_heights"
    )
    cogrouped = enriched_requests.groupBy(*pair_keys).cogroup(
        stacks.groupBy(*stacks.columns[:-1])
    )
    response_ddl = (
        "_source int, _heights array<long>, _depths array<long>, _cut array<long>"
    )
    responses = stage(
        apply_per_group(cogrouped, 2, _build_responses, f"{id_ddl}, {response_ddl}")
    )

    cutoffs = responses.groupBy(*element_keys, SLICE_COLUMN).agg(
        F.max("_cut").alias("_own_cut")
    )
    cutoffs = (
        Series(element_keys, [SLICE_COLUMN])
        .scan(cutoffs, {"_cut": max_before("_own_cut")})
        .drop("_own_cut")
    )
    carry_inputs = responses.drop("_cut").join(
        cutoffs.hint("merge"), [*element_keys, SLICE_COLUMN]
    )
    return apply_per_group(
        carry_inputs.groupBy(*keys, SLICE_COLUMN),
        1,
        _build_carry,
        f"{SLICE_COLUMN} int, carry array<array<long>>",
    )


def _iter_tuples(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))


def _build_requests(bounds: pa.Table) -> Iterator[tuple]:
    """Yield a request per slice dependency of one element. A slice that peaks above a source's floor gets its own group."""
    element = bounds["_element"][0].as_py()
    for slice_id, source, floor, peak, max_gap in find_slice_dependencies(
        _iter_tuples(bounds, SLICE_COLUMN, "_top", "_peak", "_reach", "_is_open")
    ):
        yield slice_id, element, source, (
            slice_id if floor is None or peak > floor else -1 - source
        ), floor, peak, max_gap


def _build_responses(requests: pa.Table, stairs: pa.Table) -> Iterator[tuple]:
    steps = SliceSteps(stairs["_heights"][0].as_py())
    for request in requests.to_pylist():
        peaks = request["_peaks"] or [request["_peak"]]
        max_gaps = request["_reaches"] or [request["_reach"]]
        heights, depths, cutoff_depth, cutoff_height = steps.answer(
            request["_floor"], peaks, max_gaps
        )
        cutoff = (
            [request["_source"], cutoff_depth, cutoff_height] if cutoff_depth else None
        )
        yield request[SLICE_COLUMN], request["_element"], request[
            "_source"
        ], heights, depths, cutoff


def _build_carry(answers: pa.Table) -> Iterator[tuple]:
    cutoffs = dict(_iter_tuples(answers, "_element", "_cut"))
    by_element = [[] for _ in range(max(cutoffs) + 1)]
    for element, *response in _iter_tuples(
        answers, "_element", "_source", "_heights", "_depths"
    ):
        by_element[element].append(response)
    carry = [
        part
        for element, responses in enumerate(by_element)
        for part in merge_responses(responses, cutoffs.get(element))
    ]
    yield answers[SLICE_COLUMN][0].as_py(), carry
