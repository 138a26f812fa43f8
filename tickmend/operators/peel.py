"""Iteratively remove snapshots from panel data until every member's values are non-decreasing."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tickmend.operators.series import Series
from tickmend.operators.sweep import State, apply_kernel

# Pickle this module by value so that the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NEVER_REMOVED = np.iinfo(np.int32).max
_MEMBER, _KNOWN, _VALUE, _REMOVED = range(4)


def flag_decreasing_snapshots(
    snapshots: DataFrame, series: Series, members: str, values: str
) -> DataFrame:
    """Add `removed_in`: the 1-based pass that removes the snapshot, or null if it is never removed.

    A snapshot is a row with parallel, non-empty arrays of distinct `members` and their `values`. Each pass
    simultaneously removes every snapshot in which some member has a lower value than in the previous remaining
    snapshot that contains it. A comparison involving a null value never counts as a decrease.
    """
    return apply_kernel(snapshots, series, SnapshotRemovalKernel(members, values))


def _compute_removal_passes(
    cells: np.ndarray, series_ids: np.ndarray, snapshot_ids: np.ndarray, n_carried: int
) -> np.ndarray:
    """Return each cell's removal pass. The first `n_carried` cells come from earlier slices and keep their passes.

    Each member's cells form a doubly linked list, so a pass only rechecks cells whose predecessor was just removed.
    """
    n_cells = cells.shape[1]
    member_order = np.lexsort((cells[_MEMBER], series_ids))
    rank = np.argsort(member_order)
    same_member = (np.diff(series_ids[member_order]) == 0) & (
        np.diff(cells[_MEMBER, member_order]) == 0
    )
    prev_idx, next_idx = np.full((2, n_cells + 1), n_cells)
    prev_idx[member_order[1:][same_member]] = member_order[:-1][same_member]
    next_idx[member_order[:-1][same_member]] = member_order[1:][same_member]

    # Index `n_cells` is a null sentinel that terminates every list and is never removed.
    _, is_valid, values, removed_in = np.column_stack(
        [cells, [0, 0, 0, _NEVER_REMOVED]]
    )
    offsets = np.searchsorted(snapshot_ids, np.arange(snapshot_ids[-1] + 2))
    pending_passes = sorted(
        set(removed_in[:n_carried].tolist()) | {_NEVER_REMOVED}, reverse=True
    )
    candidates = np.arange(n_carried, n_cells)
    pass_no = 0
    while True:
        previous = prev_idx[candidates]
        decreasing = candidates[
            (is_valid[candidates] & is_valid[previous] > 0)
            & (values[candidates] < values[previous])
        ]
        pass_no = pass_no + 1 if decreasing.size else pending_passes[-1]
        if pass_no == _NEVER_REMOVED:
            return removed_in[:n_cells]
        snapshots = np.unique(snapshot_ids[decreasing])
        lengths = offsets[snapshots + 1] - offsets[snapshots]
        to_remove = np.repeat(
            offsets[snapshots + 1] - lengths.cumsum(), lengths
        ) + np.arange(lengths.sum())
        if pass_no == pending_passes[-1]:
            to_remove = np.concatenate(
                [
                    np.flatnonzero(removed_in[:n_carried] == pending_passes.pop()),
                    to_remove,
                ]
            )
        removed_in[to_remove] = pass_no
        to_remove = member_order[np.sort(rank[to_remove])]
        left = prev_idx[to_remove]
        right = next_idx[to_remove]
        left = left[removed_in[left] > pass_no]
        right = right[removed_in[right] > pass_no]
        next_idx[left], prev_idx[right] = right, left
        candidates = right[right >= n_carried]


def _boundary_cells(cells: np.ndarray) -> np.ndarray:
    """Return the possible predecessors of a later slice's cells: those that outlive all later cells of their member."""
    cells = cells[:, np.argsort(cells[_MEMBER], kind="stable")][:, ::-1]
    member_idx = np.cumsum(np.diff(cells[_MEMBER], prepend=cells[_MEMBER, :1]) != 0)
    removal_key = member_idx * (_NEVER_REMOVED + 1) + cells[_REMOVED]
    return cells[:, np.diff(np.maximum.accumulate(removal_key), prepend=-1) > 0][
        :, ::-1
    ]


def _state_to_cells(state: State) -> np.ndarray:
    return np.array(state, np.int64).reshape(4, -1)


def _last_removal_pass(cells: np.ndarray) -> int:
    return cells[_REMOVED].max(initial=0, where=cells[_REMOVED] < _NEVER_REMOVED)


def _surviving_values(cells: np.ndarray) -> dict[int, int]:
    surviving = cells[:, (cells[_REMOVED] == _NEVER_REMOVED) & (cells[_KNOWN] > 0)]
    return dict(zip(surviving[_MEMBER].tolist(), surviving[_VALUE].tolist()))


class SnapshotRemovalKernel:
    """Flags decreasing snapshots. The carry holds the boundary cells of earlier slices and their removal passes."""

    adds = "removed_in int"
    backward = False
    closed_form = False

    def __init__(self, members: str, values: str):
        self.members, self.values = members, values

    def _peeled(
        self, rows: pa.Table, starts: np.ndarray, carry: State
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells (member, non-null flag, value, removal pass) and each snapshot's removal pass."""
        carried = _state_to_cells(carry)
        members = rows[self.members].combine_chunks()
        values = rows[self.values].combine_chunks().flatten()
        lengths = members.value_lengths().to_numpy()
        fields = [
            members.flatten(),
            values.is_valid(),
            values.fill_null(0),
            np.full(len(values), _NEVER_REMOVED),
        ]
        cells = np.hstack(
            [carried, np.stack([np.asarray(field) for field in fields], dtype=np.int64)]
        )
        padding = (carried.shape[1], 0)
        snapshot_ids = np.pad(np.repeat(np.arange(rows.num_rows) + 1, lengths), padding)
        series_ids = np.pad(np.repeat(np.cumsum(starts), lengths), padding, mode="edge")
        cells[_REMOVED] = _compute_removal_passes(
            cells, series_ids, snapshot_ids, carried.shape[1]
        )
        cells = cells[:, carried.shape[1] :]
        return cells, cells[_REMOVED, lengths.cumsum() - 1]

    def run(
        self, rows: pa.Table, starts: np.ndarray, carry: State
    ) -> dict[str, pa.Array]:
        _, removed_in = self._peeled(rows, starts, carry)
        return {
            "removed_in": pa.array(
                removed_in.astype(np.int32), mask=removed_in == _NEVER_REMOVED
            )
        }

    def summarize(self, rows: pa.Table, carry: State) -> State:
        """Return the number of surviving snapshots, the slice's boundary cells, and the carry used to compute them."""
        cells, removed_in = self._peeled(rows, np.arange(rows.num_rows) == 0, carry)
        return [
            [int(np.sum(removed_in == _NEVER_REMOVED))],
            *_boundary_cells(cells).tolist(),
            *carry,
        ]

    def excerpt(self, carry: State, summary: State) -> State:
        return carry

    def advance(self, carry: State, summary: State) -> State:
        """Return the outgoing carry, which is exact if the summary assumed `carry` and an estimate otherwise.

        One high snapshot causes all lower ones after it to be removed, one per pass. Predicting this lets a
        cascade that spans many slices converge in a few iterations instead of one per slice.
        """
        (n_surviving,) = summary[0]
        local = _state_to_cells(summary[1:5])
        assumed = _state_to_cells(summary[5:])
        incoming = _state_to_cells(carry)
        removed_in = local[_REMOVED]
        prior_values = _surviving_values(incoming)
        if not n_surviving:
            needs_shift = removed_in > _last_removal_pass(assumed)
            removed_in[needs_shift] += _last_removal_pass(
                incoming
            ) - _last_removal_pass(assumed)
        elif any(
            value < prior_values.get(member, value)
            for member, value in _surviving_values(local).items()
        ):
            removed_in[removed_in == _NEVER_REMOVED] = (
                _last_removal_pass(incoming) + n_surviving
            )
        return _boundary_cells(np.hstack([incoming, local])).tolist()
