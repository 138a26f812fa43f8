"""Binary codes for vectors, and exact Hamming search over them by multi-index hashing (Norouzi et al., 2012).

Each code is split into `m` substrings, with one lookup table per substring. Two codes within Hamming radius `r` differ
in at most `(r - t) div m` bits of some substring `t`, so probing each table to that distance finds every match.
"""

import math
from dataclasses import dataclass
from itertools import combinations
from statistics import NormalDist

import numpy as np

from tickmend.llm.batches import expand_group_indices

# Number of sampled vectors, and of neighbours per vector, used to calibrate Hamming distances against angles.
_TRIAL_VECTORS, _TRIAL_NEIGHBOURS = 512, 4


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a unit vector as the signs of its coordinates relative to `centre` under several learned rotations.

    The fraction of bits in which two codes differ estimates their normalised angle (`turns`): the angle at the centre
    divided by pi. Learned bits are not independent, so the residuals of that estimate are measured and stored in
    `excesses`, in binomial standard deviations.
    """

    centre: np.ndarray
    projection: np.ndarray
    excesses: np.ndarray

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, bits: int, iterations: int = 20
    ) -> "BinaryCoder":
        """Learn each rotation by iterative quantisation (Gong and Lazebnik, 2011) from a random initialisation."""
        if bits <= 0 or bits % 64:
            raise ValueError("bits must be a positive multiple of 64.")
        dimension = unit_vectors.shape[1]
        centre = unit_vectors.sum(axis=0) / (len(unit_vectors) + 1)
        centred = unit_vectors - centre
        rng, rotations = np.random.default_rng(0), []
        for first_bit in range(0, bits, dimension):
            rotation, _ = np.linalg.qr(
                rng.normal(size=(dimension, min(dimension, bits - first_bit)))
            )
            for _ in range(iterations):
                # Regularise towards the previous rotation to stabilise directions that the sample does not span.
                cross_covariance = (
                    centred.T @ np.sign(centred @ rotation) + 1e-6 * rotation
                )
                u, _, vt = np.linalg.svd(cross_covariance, full_matrices=False)
                rotation = u @ vt
            rotations.append(rotation)
        coder = cls(centre, np.hstack(rotations), np.zeros(1))
        return cls(
            centre,
            coder.projection,
            np.append(coder._measured_excesses(np.unique(unit_vectors, axis=0)), 0),
        )

    @property
    def bits(self) -> int:
        return self.projection.shape[1]

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return one binary code per vector, packed into a row of bytes."""
        return np.packbits((unit_vectors - self.centre) @ self.projection > 0, axis=1)

    def turns(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the row-wise angle between unit vectors, measured at `centre` and divided by pi."""
        left, right = (
            vectors[..., : len(self.centre)] - self.centre for vectors in (left, right)
        )
        norms = np.linalg.norm(left, axis=-1) * np.linalg.norm(right, axis=-1)
        return (
            np.arccos(
                np.clip((left * right).sum(axis=-1) / np.maximum(norms, 1e-300), -1, 1)
            )
            / np.pi
        )

    def margin(self, confidence: float) -> float:
        """Return the `confidence` quantile of the residuals, or that expected of independent bits if it is larger."""
        return max(
            float(np.quantile(self.excesses, confidence)),
            NormalDist().inv_cdf(confidence),
        )

    def _measured_excesses(self, sample: np.ndarray) -> np.ndarray:
        anchors = sample[:: len(sample) // _TRIAL_VECTORS + 1]
        nearest = np.argsort(-(anchors @ sample.T), axis=1)[
            :, 1 : _TRIAL_NEIGHBOURS + 1
        ]
        left = anchors.repeat(nearest.shape[1], axis=0)
        right = sample[nearest.ravel()]
        angles = self.turns(left, right)
        distances = np.bitwise_count(self.encode(left) ^ self.encode(right)).sum(1)
        return (distances - self.bits * angles) / np.sqrt(
            self.bits * angles * (1 - angles) + 1
        )


def max_bit_flips(
    radius: int | np.ndarray, table_no: np.ndarray, n_tables: int
) -> np.ndarray:
    """Return the maximum bit flips needed in a table to find all codes within `radius`, or -1 to skip the table."""
    return (radius - table_no) // n_tables


class FlipMasks(dict):
    """Lazy cache of bit masks: `FlipMasks(bits)[n]` holds every `bits`-bit integer with at most `n` bits set."""

    def __init__(self, bits: int):
        self.bits = bits

    def __missing__(self, most: int) -> np.ndarray:
        bit_sets = (
            positions
            for n_flips in range(most + 1)
            for positions in combinations(range(self.bits), n_flips)
        )
        return self.setdefault(
            most,
            np.array(
                [sum(1 << bit for bit in positions) for positions in bit_sets], np.int64
            ),
        )

    def count(self, most: int) -> int:
        return sum(math.comb(self.bits, n_flips) for n_flips in range(most + 1))


class SubstringTable:
    """Lookup table that buckets `codes`, given as rows of substrings, by the substring at index `table_no`."""

    def __init__(self, codes: np.ndarray, table_no: int):
        self._table = table_no
        self._flips = FlipMasks(8 * codes.itemsize)
        self._rows = codes[:, table_no].argsort(kind="stable")
        self._codes = codes[self._rows]
        self._keys, self._starts, self._sizes = np.unique(
            self._codes[:, table_no], return_index=True, return_counts=True
        )

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return the rows within `radius` of `code` that this table finds and no earlier table does."""
        max_flips = max_bit_flips(radius, np.arange(len(code)), len(code))
        hits = self._probe(code, int(max_flips[self._table]))
        hits = hits[self._distances(hits, code) <= radius]
        found_by_table = np.bitwise_count(self._codes[hits] ^ code) <= max_flips
        return self._rows[hits[found_by_table.argmax(axis=1) == self._table]]

    def closest(self, code: np.ndarray, limit: int, min_candidates: int) -> np.ndarray:
        """Return the `limit` rows closest to `code`, widening the probe until it covers `min_candidates` rows."""
        for max_flips in range(self._flips.bits + 1):
            if len(hits := self._probe(code, max_flips)) >= min(
                min_candidates, len(self._rows)
            ):
                break
        return self._rows[
            hits[self._distances(hits, code).argsort(kind="stable")[:limit]]
        ]

    def _probe(self, code: np.ndarray, max_flips: int) -> np.ndarray:
        """Return positions of codes in buckets within `max_flips` bits, by key lookup or scan, whichever is cheaper."""
        key = code[self._table]
        if self._flips.count(max_flips) * len(self._keys).bit_length() < len(
            self._keys
        ):
            probe_keys = (self._flips[max_flips] ^ key).astype(key.dtype)
            buckets = self._keys.searchsorted(probe_keys).clip(max=len(self._keys) - 1)
            buckets = buckets[self._keys[buckets] == probe_keys]
        else:
            buckets = np.flatnonzero(np.bitwise_count(self._keys ^ key) <= max_flips)
        bucket_idx, offsets = expand_group_indices(self._sizes[buckets])
        return self._starts[buckets][bucket_idx] + offsets

    def _distances(self, hits: np.ndarray, code: np.ndarray) -> np.ndarray:
        differing_bits = self._codes.view(np.uint64).take(hits, axis=0) ^ code.view(
            np.uint64
        )
        return np.bitwise_count(differing_bits).sum(axis=1)
