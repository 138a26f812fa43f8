"""Evaluate recurrences that window functions cannot express over ordered series, using Arrow batches.

Spark partitions and sorts the rows, and a NumPy kernel adds columns to them. Unskewed series are passed to the
kernel many at a time. A skewed series is processed as parallel slices: each slice is first reduced to a
summary, and folding the summaries yields the small initial state (the carry) of each slice.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, count, pairwise
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc, col, desc, expr, lit
from pyspark.sql.types import StructType

from tickmend.operators.series import SLICE_COLUMN, Series
from tickmend.session import stage

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

State = list[Sequence[int]]
_STATE_TYPE = "array<array<bigint>>"
_RUN_COLUMN = "_run"


class Kernel(Protocol):
    """Interface for a recurrence. Carries and summaries are lists of integer lists; the initial carry is empty."""

    # DDL schema of the columns that `run` adds.
    adds: str
    # Whether the recurrence runs from the newest row to the oldest.
    backward: bool
    # Whether `advance` is exact for any carry. If not, it only has to be exact for the carry that the
    # summary was computed with, slices are summarised again until all carries converge, and
    # `excerpt` must return the full carry.
    closed_form: bool

    def run(
        self, rows: pa.Table, starts: np.ndarray, carry: State
    ) -> dict[str, pa.Array]:
        """Compute the added columns. `starts` marks each series' first row; a non-empty carry implies a single series."""

    def summarize(self, rows: pa.Table, carry: State) -> State:
        """Return a summary of how one slice transforms its incoming carry."""

    def advance(self, carry: State, summary: State) -> State:
        """Return a slice's outgoing carry."""

    def excerpt(self, carry: State, summary: State) -> State:
        """Return the part of the carry that `run` needs for this slice."""


def apply_kernel(
    rows: DataFrame,
    series: Series,
    kernel: Kernel,
    carries: Callable[[DataFrame, Series, Kernel], DataFrame] | None = None,
) -> DataFrame:
    """Add the kernel's columns to `rows`. Every column is serialised to Python, so select only what is needed.

    The summaries of a series are folded in a single task. If their size grows with the row count, pass `carries` to
    compute each slice's `carry` another way; the kernel then needs neither `advance` nor `excerpt`.
    """
    if not series.slices:
        return apply_kernels_unsliced(rows, series, kernel)

    def process_slice(table: pa.Table, carry: State) -> pa.Table:
        starts = np.arange(table.num_rows) == 0
        return _append_columns(
            table.drop_columns(SLICE_COLUMN), kernel.run(table, starts, carry)
        )

    schema = _extend_schema(rows.schema, kernel.adds)
    rows = series.cut(rows)
    return _apply_per_slice(
        rows,
        (carries or _compute_carries)(rows, series, kernel),
        series,
        kernel,
        process_slice,
        schema,
    )


def compute_incoming_carries(
    kernel: Kernel, summaries: Iterable[State]
) -> Iterator[State]:
    """Yield the incoming carry for each consecutive slice of a series."""
    carry = []
    for summary in summaries:
        yield kernel.excerpt(carry, summary)
        carry = kernel.advance(carry, summary)


def _extend_schema(schema: StructType, ddl: str) -> StructType:
    return StructType(schema.fields + StructType.fromDDL(ddl).fields).toNullable()


def _append_columns(table: pa.Table, columns: dict[str, Any]) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def _to_state_array(values: list[State]) -> pa.Array:
    return pa.array(values, pa.list_(pa.list_(pa.int64())))


def _rebatch_by_series(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables so that no series is split across two tables."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(batch["_starts"].to_numpy(zero_copy_only=False))
        if starts.size and (pending or starts[-1]):
            yield pa.Table.from_batches([*pending, batch[: starts[-1]]])
            pending, batch = [], batch[starts[-1] :]
        pending.append(batch)
    if pending:
        yield pa.Table.from_batches(pending)


def apply_kernels_unsliced(
    rows: DataFrame, series: Series, *kernels: Kernel
) -> DataFrame:
    """Apply `kernels` in order to unsliced series in one round trip to Python. They must share a direction."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_series(batches):
            for kernel in kernels:
                table = _append_columns(
                    table, kernel.run(table, table["_starts"].to_numpy(), [])
                )
            yield from table.drop_columns("_starts").combine_chunks().to_batches()

    schema = _extend_schema(rows.schema, ", ".join(kernel.adds for kernel in kernels))
    # The window also makes Spark co-locate and sort each series, shuffling only if necessary.
    order_by = ", ".join(
        f"{name} {'DESC' if kernels[0].backward else 'ASC'}" for name in series.order
    )
    starts_expr = f"row_number() OVER (PARTITION BY {', '.join(series.keys)} ORDER BY {order_by}) = 1 AS _starts"
    return rows.selectExpr("*", starts_expr).mapInArrow(process_batches, schema)


def _apply_per_slice(
    rows: DataFrame,
    carries: DataFrame,
    series: Series,
    kernel: Kernel,
    func: Callable[[pa.Table, State], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Call `func` with each slice's sorted rows and its carry, which is empty if `carries` has no row for the slice."""
    sort_keys = [
        (name, "descending" if kernel.backward else "ascending")
        for name in series.order
    ]

    def apply(table, carry_table):
        return func(
            table.sort_by(sort_keys),
            carry_table["carry"][0].as_py() if carry_table.num_rows else [],
        )

    slice_keys = [*series.keys, SLICE_COLUMN]
    aliased_carries = carries.select(
        *(col(name).alias(f"_of_{name}") for name in slice_keys), "carry"
    )
    return (
        rows.groupBy(*slice_keys)
        .cogroup(aliased_carries.groupBy(*aliased_carries.columns[:-1]))
        .applyInArrow(apply, schema)
    )


def _compute_carries(rows: DataFrame, series: Series, kernel: Kernel) -> DataFrame:
    """Compute the incoming carry of each slice."""
    slice_keys = [*series.keys, SLICE_COLUMN]
    summary_schema = _extend_schema(
        rows.select(*slice_keys).schema, f"assumed {_STATE_TYPE}, summary {_STATE_TYPE}"
    )

    def summarize(table: pa.Table, carry: State) -> pa.Table:
        return _build_summary_row(
            table.select(slice_keys), carry, kernel.summarize(table, carry)
        )

    def fold_series(table):
        table = table.sort_by(
            [(SLICE_COLUMN, "descending" if kernel.backward else "ascending")]
        )
        summaries = (summary.as_py() for summary in table["summary"])
        return _append_columns(
            table,
            {
                "carry": _to_state_array(
                    list(compute_incoming_carries(kernel, summaries))
                )
            },
        )

    def fold_summaries(summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*series.keys).applyInArrow(
            fold_series, _extend_schema(summary_schema, f"carry {_STATE_TYPE}")
        )

    empty_carries = rows.selectExpr(
        *slice_keys, f"CAST(NULL AS {_STATE_TYPE}) AS carry"
    ).limit(0)
    carries = fold_summaries(
        _apply_per_slice(rows, empty_carries, series, kernel, summarize, summary_schema)
    )
    if kernel.closed_form:
        return carries
    # Estimated carries make most series converge immediately. Doubling the run length caps iterations at O(log slices).
    for run_length in chain([1], (2**exponent for exponent in count())):
        run_id, run_keys = expr(f"{SLICE_COLUMN} DIV {run_length}"), [
            *series.keys,
            _RUN_COLUMN,
        ]
        carries = stage(carries).withColumn(_RUN_COLUMN, run_id)
        stale_runs = carries.filter("carry != assumed").select(*run_keys)
        if stale_runs.isEmpty():
            return carries
        stale_inputs = (
            df.join(stale_runs, run_keys, "left_semi")
            for df in (rows.withColumn(_RUN_COLUMN, run_id), carries)
        )
        converged = carries.join(stale_runs, run_keys, "left_anti").select(
            *summary_schema.names
        )
        carries = fold_summaries(
            converged.unionByName(
                _summarized_in_runs(*stale_inputs, series, kernel, summary_schema)
            )
        )


def _build_summary_row(
    slice_keys: pa.Table, assumed: State, summary: State
) -> pa.Table:
    return _append_columns(
        slice_keys.take([0]),
        {"assumed": _to_state_array([assumed]), "summary": _to_state_array([summary])},
    )


def _summarized_in_runs(
    rows: DataFrame,
    carries: DataFrame,
    series: Series,
    kernel: Kernel,
    schema: StructType,
) -> DataFrame:
    """Summarise each run's slices in order, passing the exact carry to the next. A task holds one slice at a time."""
    slice_keys = [*series.keys, SLICE_COLUMN]
    run_keys = [*series.keys, _RUN_COLUMN]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_run, carry = None, []
        for table in _rebatch_by_series(batches):
            for start, stop in pairwise(
                [*np.flatnonzero(table["_starts"].to_numpy()), table.num_rows]
            ):
                header = table.slice(start, 1)
                if current_run != (current_run := header.select(run_keys).to_pylist()):
                    carry = header["carry"][0].as_py()
                summary = kernel.summarize(
                    table.slice(start + 1, stop - start - 1), carry
                )
                yield from _build_summary_row(
                    header.select(slice_keys), carry, summary
                ).to_batches()
                carry = kernel.advance(carry, summary)

    # Prepend a header row to each slice that holds its carry.
    headers = carries.select(
        *slice_keys, _RUN_COLUMN, "carry", lit(True).alias("_starts")
    )
    with_headers = headers.unionByName(
        rows.withColumn("_starts", lit(False)), allowMissingColumns=True
    )
    direction = desc if kernel.backward else asc
    sort_keys = [
        *series.keys,
        direction(SLICE_COLUMN),
        desc("_starts"),
        *map(direction, series.order),
    ]
    return (
        with_headers.repartition(*run_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(summarize, schema)
    )
