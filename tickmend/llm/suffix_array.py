"""Fixed-depth suffix arrays and longest-previous-factor (LPF) arrays (Crochemore and Ilie, 2008)."""

import numpy as np


def longest_previous_factors(suffixes: np.ndarray) -> np.ndarray:
    """Return, for each suffix, the length of its longest common prefix with any earlier suffix.

    `suffixes` has one row of leading bytes per suffix, ordered by position, so factor lengths are capped at the row
    width. The best match among earlier suffixes is the nearest one on either side in sorted order, which is the
    previous or next smaller value in the suffix array.
    """
    n_suffixes, depth = suffixes.shape
    suffix_array = (
        np.ascontiguousarray(suffixes).view(f"S{depth}").ravel().argsort(kind="stable")
    )
    lpf = np.zeros(n_suffixes, np.int64)
    for positions in (suffix_array, suffix_array[::-1]):
        nearest = previous_smaller(positions)
        later = positions[nearest >= 0]
        earlier = positions[nearest[nearest >= 0]]
        mismatches = np.ones((len(later), depth + 1), bool)
        np.not_equal(
            suffixes.take(later, axis=0),
            suffixes.take(earlier, axis=0),
            out=mismatches[:, :depth],
        )
        lpf[later] = np.maximum(lpf[later], mismatches.argmax(axis=1))
    return lpf


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest smaller value to the left, or -1. Values must be distinct and >= 0."""
    sparse_table = [np.concatenate([[-1], values]).astype(np.int32)]
    while (width := 2 ** (len(sparse_table) - 1)) < len(values):
        next_level = sparse_table[-1].copy()
        np.minimum(
            next_level[width:], sparse_table[-1][:-width], out=next_level[width:]
        )
        sparse_table.append(next_level)
    nearest = np.arange(len(values))
    unresolved = np.flatnonzero(sparse_table[0][:-1] > values)
    positions = unresolved.copy()
    targets = sparse_table[0][unresolved + 1]
    # `sparse_table[k][i]` is the minimum of the 2^k values ending at `i`; skip each such range with no smaller value.
    for level in reversed(range(len(sparse_table))):
        positions -= (sparse_table[level].take(positions) > targets) << level
    nearest[unresolved] = positions
    return nearest - 1
