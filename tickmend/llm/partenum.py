"""PartEnum signatures (Arasu, Ganti and Kaushik, 2006): two sufficiently similar sets always share a signature.

A Jaccard threshold bounds the number of features in which two sets of a given size can differ. The feature
domain is partitioned into groups and each group into parts. With enough groups, at least one contains at most
`omitted` differences, so the two sets agree on some subset of all but `omitted` of its parts. A signature is the hash
of a set's features in one such subset.
"""

import math
from bisect import bisect_left
from fractions import Fraction
from itertools import combinations

import numpy as np

from tickmend.llm.hashing import mix64, prefix_sums

# Maximum set size of each band. A pair of sets is matched in the band of the smaller set.
_BAND_UPPER_BOUNDS = [math.floor(1.5**power) for power in range(1, 70)]
# Using more groups than the pigeonhole argument requires lets a set skip its least selective signatures.
_GROUP_HEADROOM_FACTOR = 1.15


class PartEnum:
    """Signature scheme for one Jaccard threshold. Identical sets may not share a signature; match those by hash."""

    def __init__(self, threshold: Fraction, parts: int = 3, omitted: int = 1):
        if not 0 < threshold <= 1 or not 0 <= omitted < parts:
            raise ValueError(
                "PartEnum needs 0 < threshold <= 1 and 0 <= omitted < parts."
            )
        self._common, self._union = threshold.as_integer_ratio()
        self._parts, self._omitted = parts, omitted
        subsets = list(combinations(range(parts), parts - omitted))
        self._subsets = np.array(
            [[part in subset for subset in subsets] for part in range(parts)], np.uint8
        )
        self._layouts: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def signatures(self, features: np.ndarray) -> np.ndarray:
        """Return the signatures of a set, given as sorted, distinct, uniformly distributed unsigned 64-bit hashes."""
        size = len(features)
        cumulative_sums = prefix_sums(features)
        min_match_size = -(-size * self._common // self._union)
        band_signatures = [np.empty(0, np.uint64)]
        for band_max in _BAND_UPPER_BOUNDS[
            bisect_left(_BAND_UPPER_BOUNDS, min_match_size) : bisect_left(
                _BAND_UPPER_BOUNDS, size
            )
            + 1
        ]:
            if max_differences := self._max_differences(size, band_max):
                band_signatures.append(
                    self._band_signatures(
                        features, cumulative_sums, band_max, max_differences
                    )
                )
        return np.concatenate(band_signatures)

    def _max_differences(self, size: int, band_max: int) -> int:
        """Return the maximum symmetric difference from a similar set if the smaller has at most `band_max` features."""
        if size <= band_max:
            return size * (self._union - self._common) // self._common
        return (
            (size + band_max)
            * (self._union - self._common)
            // (self._union + self._common)
        )

    def _layout(self, band_max: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the lower hash bound of each part in a band, and a salt for each of the band's signatures."""
        if band_max not in self._layouts:
            n_groups = math.ceil(
                _GROUP_HEADROOM_FACTOR
                * (self._max_differences(band_max, band_max) + 1)
                / (self._omitted + 1)
            )
            n_parts = n_groups * self._parts
            n_signatures = n_groups * self._subsets.shape[1]
            lower_bounds = np.arange(n_parts, dtype=np.uint64) * np.uint64(
                (2**64 - 1) // n_parts
            )
            self._layouts[band_max] = lower_bounds, mix64(
                np.arange(n_signatures, dtype=np.uint64) + np.uint64(band_max << 32)
            )
        return self._layouts[band_max]

    def _band_signatures(
        self,
        features: np.ndarray,
        cumulative_sums: np.ndarray,
        band_max: int,
        max_differences: int,
    ) -> np.ndarray:
        """Return the signatures covering the most features, enough that `max_differences` changes leave one intact.

        All sets rank a given signature the same way, so two similar sets both select their best shared signature.
        This excludes the nearly empty projections, on which unrelated sets collide.
        """
        lower_bounds, salts = self._layout(band_max)
        part_offsets = np.append(features.searchsorted(lower_bounds), len(features))
        cumulative_sums = cumulative_sums[part_offsets]
        signatures = (
            (cumulative_sums[1:] - cumulative_sums[:-1]).reshape(-1, self._parts)
            @ self._subsets
        ).ravel() + salts
        feature_counts = (part_offsets[1:] - part_offsets[:-1]).reshape(
            -1, self._parts
        ) @ self._subsets
        order = (-feature_counts).argsort(axis=None, kind="stable")
        rank = order.argsort().reshape(feature_counts.shape)
        # It takes one change to invalidate any signature of a group, and `omitted` more to invalidate all of them.
        cutoff_ranks = np.concatenate(
            [rank.min(axis=1), rank.max(axis=1).repeat(self._omitted)]
        )
        cutoff_ranks.partition(max_differences)
        return signatures[order[: cutoff_ranks[max_differences] + 1]]
