"""An FM-index (compressed full-text index) of one shard, with search vectorized across texts."""

from __future__ import annotations

import numpy as np

from martspark.llm.bwt import compute_lcp_array, sort_rotations


class WaveletTree:
    """A wavelet tree in wavelet matrix layout, with one packed bit vector per symbol bit.

    Levels run from the least to the most significant bit, so the leaves are in symbol order and a
    traversal ends directly at an index row.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & (1 << level)) != 0
            padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
            words = np.packbits(padded, bitorder="little").view("<i8")
            popcounts = np.bitwise_count(words.view(np.uint64)).astype(np.int64)
            self._levels.append(
                (words, np.cumsum(popcounts) - popcounts, len(bits) - popcounts.sum())
            )
            symbols = np.concatenate((symbols.compress(~bits), symbols.compress(bits)))

    def step_back(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Apply the LF mapping: the count of smaller symbols plus the symbol's rank at its row."""
        for level, (words, ones_before, n_zeros) in enumerate(self._levels):
            word_indices = rows >> 6
            lower_bits = words.take(word_indices) & ~(-1 << (rows & 63))
            ranks = ones_before.take(word_indices) + np.bitwise_count(
                lower_bits.view(np.uint64)
            )
            rows = np.where(symbols & (1 << level), n_zeros + ranks, rows - ranks)
        return rows


class FMIndex:
    """An FM-index over separator-terminated texts, with an owner id for every position.

    Supports patterns of up to ``depth`` symbols from the texts' alphabet, excluding separators.
    """

    def __init__(self, symbols: np.ndarray, owners: np.ndarray, depth: int) -> None:
        suffix_array = sort_rotations(symbols, depth)
        bwt = symbols[suffix_array - 1]
        self._size = len(symbols)
        self._tree = WaveletTree(bwt)
        self._prefixes = compute_lcp_array(bwt, depth)
        self._enclosing = np.stack(
            (
                _find_previous_smaller(self._prefixes),
                self._size - _find_previous_smaller(self._prefixes[::-1])[::-1],
            )
        )
        self._owners = _RangeMinimumQuery(owners[suffix_array])

    def matching_statistics(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
        owner_limits: np.ndarray,
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position.

        Only matches whose owner is less than the text's entry in ``owner_limits`` count. Each text
        ``symbols[start:stop]`` must be non-empty and is scanned with backward search: every step
        either extends its match by one symbol or falls back to a shorter match.
        """
        lengths = np.zeros(len(symbols), np.int32)
        positions = stops - 1
        match_length = np.zeros(len(starts), np.int32)
        intervals = np.tile([[0], [self._size]], len(starts))
        while len(positions):
            extended = self._tree.step_back(symbols[positions], intervals)
            is_match = extended[0] < extended[1]
            is_match[is_match] = (
                self._owners.least(*extended[:, is_match]) < owner_limits[is_match]
            )
            should_advance = is_match | (match_length == 0)

            boundary = np.where(
                self._prefixes[intervals[0]] >= self._prefixes[intervals[1]], *intervals
            )
            intervals = np.where(is_match, extended, self._enclosing[:, boundary])
            match_length = np.where(
                is_match, match_length + 1, self._prefixes[boundary]
            )
            lengths[positions] = match_length
            positions = positions - should_advance
            if not (active := positions >= starts).all():
                positions = positions[active]
                starts = starts[active]
                owner_limits = owner_limits[active]
                match_length = match_length[active]
                intervals = intervals.compress(active, axis=1)
        return lengths


class _RangeMinimumQuery:
    """Answers range minimum queries with a sparse table of minima over power-of-two ranges."""

    def __init__(self, values: np.ndarray) -> None:
        values = values.astype(np.min_scalar_type(values.max()))
        self._minima = np.tile(values, (len(values).bit_length(), 1))
        for level in range(1, len(self._minima)):
            half = 2 ** (level - 1)
            prev_minima = self._minima[level - 1]
            np.minimum(
                prev_minima[:-half], prev_minima[half:], out=self._minima[level, :-half]
            )

    def least(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        level = np.frexp(high - low)[1] - 1
        return np.minimum(
            self._minima[level, low], self._minima[level, high - (1 << level)]
        )


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of the previous smaller value for each position, or 0 where the value is 0.

    The first value must be 0.
    """
    nearest = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[nearest[pending]] >= values[pending]]):
        nearest[pending] = nearest[nearest[pending]]
    return nearest
