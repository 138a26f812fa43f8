"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

_MODULUS, _BASE = 2**61 - 1, 1_000_003


class Tile(NamedTuple):
    """A run of tokens that a pattern and a text have in common."""

    pattern_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence with its prefix hashes and a mask of the tokens already covered by a tile."""

    def __init__(self, tokens: Sequence[int]):
        self.tokens = tokens
        self.marked = bytearray(len(tokens))
        self._prefixes = list(
            accumulate(
                tokens, lambda acc, token: (acc * _BASE + token) % _MODULUS, initial=0
            )
        )

    def unmarked_windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Yield the Karp-Rabin hash and start index of each window of `length` unmarked tokens."""
        base_power = pow(_BASE, length, _MODULUS)
        n_unmarked = 0
        for end, is_marked in enumerate(self.marked, 1):
            n_unmarked = 0 if is_marked else n_unmarked + 1
            if n_unmarked >= length:
                yield (
                    self._prefixes[end] - self._prefixes[end - length] * base_power
                ) % _MODULUS, end - length

    def is_free(self, start: int, length: int) -> bool:
        """Check that a run is unmarked. Existing tiles are at least `length` long, so testing both ends is enough."""
        return not (self.marked[start] or self.marked[start + length - 1])

    def mark(self, start: int, length: int) -> None:
        self.marked[start : start + length] = b"\x01" * length


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to `min_match` tokens.

    Tokens must be well-distributed hashes. Ties are broken by earliest position in the pattern, then in the text.
    Tiles do not overlap in either sequence and may appear in any order, so reordered passages are still detected.
    """
    pattern = _TokenSequence(pattern)
    text = _TokenSequence(text)
    tiles = []
    length = min(len(pattern.tokens), len(text.tokens)) + 1
    while length := _longest_match_length(pattern, text, min_match, length - 1):
        starts_by_hash = defaultdict(deque)
        for window_hash, start in text.unmarked_windows(length):
            starts_by_hash[window_hash].append(start)
        for window_hash, start in list(pattern.unmarked_windows(length)):
            while starts_by_hash[window_hash] and pattern.is_free(start, length):
                if text.is_free(
                    text_start := starts_by_hash[window_hash].popleft(), length
                ):
                    pattern.mark(start, length)
                    text.mark(text_start, length)
                    tiles.append(Tile(start, text_start, length))
    return tiles


def _longest_match_length(
    pattern: _TokenSequence, text: _TokenSequence, min_length: int, max_length: int
) -> int:
    """Binary search the given range for the greatest length at which any unmarked windows match; return 0 if none."""
    best_length, length = 0, min_length
    while min_length <= max_length:
        pattern_hashes = {
            window_hash for window_hash, _ in pattern.unmarked_windows(length)
        }
        if pattern_hashes and any(
            window_hash in pattern_hashes
            for window_hash, _ in text.unmarked_windows(length)
        ):
            best_length, min_length = length, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length + 1) // 2
    return best_length
