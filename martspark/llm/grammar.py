"""Re-Pair compression of a shard of token ids, with random-access decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from martspark.llm.arrays import sizes_to_offsets, find_run_starts

# Storing a rule costs as much as four symbols, so a pair must occur five times to save space.
_MIN_PAIR_COUNT = 5
# Each pass lowers the minimum pair frequency by at least this factor.
_FREQUENCY_STEP = 8
_SPARE_PAIRS = 256
_SLOT_BITS = 18
_NO_RULE = np.iinfo(np.uint16).max


def get_symbol_dtype(n_terminals: int) -> np.dtype:
    """Return little-endian uint16 if that leaves room for 4,096 rules, otherwise uint32."""
    return np.dtype("<u2" if n_terminals <= 2**16 - 2**12 else "<u4")


@dataclass(frozen=True)
class Grammar:
    """A compressed sequence in which symbol ``n_terminals + i`` expands to the pair ``rules[i]``.

    ``lengths[i]`` is the number of token ids in the full expansion of rule ``i``.
    """

    n_terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def from_bytes(
        cls, n_terminals: int, rules: bytes, lengths: bytes, sequence: bytes
    ) -> Grammar:
        """Deserialize a grammar from the raw bytes of its arrays."""
        dtype = get_symbol_dtype(n_terminals)
        pairs = np.frombuffer(rules, dtype).reshape(-1, 2)
        sizes = np.frombuffer(lengths, "<u4")
        return cls(n_terminals, pairs, sizes, np.frombuffer(sequence, dtype))

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Decode the token ids in ``[start, stop)``, expanding only rules that overlap the range."""
        first = np.searchsorted(self._offsets, start, side="right") - 1
        last = np.searchsorted(self._offsets, stop)
        symbols = self.sequence[first:last]
        positions = self._offsets[first:last] - start
        token_ids = np.empty(stop - start, "<u4")
        while len(symbols) and len(token_ids):
            # A nonterminal is a placeholder until its first in-range token id overwrites it.
            token_ids[np.maximum(positions, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.n_terminals)
            left, right = self.rules.take(
                symbols.take(nonterminal_indices) - self.n_terminals, axis=0
            ).T
            positions = positions.take(nonterminal_indices)
            right_starts = positions + self._sizes.take(left)
            has_left = right_starts > 0
            has_right = right_starts < len(token_ids)
            symbols = np.concatenate((left[has_left], right[has_right]))
            positions = np.concatenate((positions[has_left], right_starts[has_right]))
        return token_ids

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.concatenate((np.ones(self.n_terminals, np.uint32), self.lengths))

    @cached_property
    def _offsets(self) -> np.ndarray:
        return sizes_to_offsets(self._sizes.take(self.sequence))


def compress(token_ids: np.ndarray, n_terminals: int) -> Grammar:
    """Replace the most frequent pairs with new symbols until none saves space or symbols run out.

    Each pass replaces all pairs of similar frequency in one batch. Overlaps are resolved in favour
    of the more frequent pair, as in sequential replacement. Replacement never makes a rare pair, or
    any pair derived from it, more frequent, so later passes skip its positions.
    """
    dtype = get_symbol_dtype(n_terminals)
    bits = 8 * dtype.itemsize
    sequence = token_ids.astype(dtype)
    keep_mask = np.ones(len(token_ids), bool)
    rules = np.empty((0, 2), dtype)
    sizes = np.ones(n_terminals, "<u4")
    left_indices = np.arange(len(token_ids) - 1)
    right_indices = np.arange(1, len(token_ids))
    min_count = len(sequence)
    while max_new_rules := min(2**bits - len(sizes), _NO_RULE):
        pairs = (
            sequence[left_indices].astype(f"u{2 * dtype.itemsize}") << bits
            | sequence[right_indices]
        )
        frequent_pairs, counts = _find_frequent_pairs(pairs)
        if not len(frequent_pairs):
            break
        min_count = min(min_count, counts.max()) // _FREQUENCY_STEP
        eligible = np.flatnonzero(counts >= min_count)
        # Try more candidates than there are free symbols: some lose every occurrence to overlaps.
        max_candidates = min(2 * max_new_rules + _SPARE_PAIRS, _NO_RULE)
        candidates = frequent_pairs[
            eligible[np.argsort(-counts[eligible], kind="stable")[:max_candidates]]
        ]
        slots = _compute_hash_slots(pairs)
        overlaps = np.append(right_indices[:-1] == left_indices[1:], False)
        positions, ranks = _find_disjoint_occurrences(
            pairs, slots, overlaps, candidates
        )

        is_used = np.bincount(ranks, minlength=len(candidates)) > 0
        if is_used.sum() > max_new_rules:
            is_used &= np.cumsum(is_used) <= max_new_rules
            positions = positions.compress(is_used[ranks])
            ranks = ranks.compress(is_used[ranks])
        sequence[left_indices[positions]] = (
            (len(sizes) - 1 + np.cumsum(is_used)).astype(dtype).take(ranks)
        )
        keep_mask[right_indices[positions]] = False
        new_rules = np.stack(
            (candidates[is_used] >> bits, candidates[is_used]), axis=1
        ).astype(dtype)
        rules = np.concatenate((rules, new_rules))
        sizes = np.concatenate((sizes, sizes[new_rules].sum(axis=1, dtype=sizes.dtype)))

        overlap_positions = positions.compress(overlaps[positions])
        left_indices[overlap_positions + 1] = left_indices[overlap_positions]
        is_frequent_slot = np.zeros(2**_SLOT_BITS, bool)
        is_frequent_slot[_compute_hash_slots(frequent_pairs)] = True
        is_active = is_frequent_slot.take(slots)
        is_active[positions] = False
        active_indices = np.flatnonzero(is_active)
        left_indices = left_indices.take(active_indices)
        right_indices = right_indices.take(active_indices)
    return Grammar(
        n_terminals, rules, sizes[n_terminals:], sequence.compress(keep_mask)
    )


def _find_frequent_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the pairs that occur at least ``_MIN_PAIR_COUNT`` times, and their counts."""
    sorted_pairs = np.sort(pairs)
    lag = _MIN_PAIR_COUNT - 1
    repeats = sorted_pairs[lag:].compress(sorted_pairs[lag:] == sorted_pairs[:-lag])
    starts = find_run_starts(repeats)
    return repeats[starts], np.diff(starts, append=len(repeats)) + lag


def _find_disjoint_occurrences(
    pairs: np.ndarray, slots: np.ndarray, overlaps: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping positions of candidate pairs and each one's rank in ``candidates``.

    ``overlaps`` flags the pairs that share a symbol with the next pair. On a hash collision, the
    less frequent candidate is deferred to the next pass.
    """
    occupied_slots, first_ranks = np.unique(
        _compute_hash_slots(candidates), return_index=True
    )
    rank_table = np.zeros(2**_SLOT_BITS, np.uint16)
    rank_table[occupied_slots] = first_ranks
    ranks = rank_table.take(slots)
    ranks |= (candidates.take(ranks) != pairs) * np.uint16(_NO_RULE)

    is_selected = ranks != _NO_RULE
    is_disjoint = ~overlaps[:-1]
    is_selected[1:] &= is_disjoint | (ranks[1:] <= ranks[:-1])
    is_selected[:-1] &= is_disjoint | (ranks[:-1] <= ranks[1:])
    # Overlaps remain only in runs of a repeated symbol; keep the even positions there.
    is_selected[
        np.flatnonzero(is_selected[:-1] & is_selected[1:] & overlaps[:-1]) | 1
    ] = False
    positions = np.flatnonzero(is_selected)
    return positions, ranks.take(positions)


def _compute_hash_slots(pairs: np.ndarray) -> np.ndarray:
    bits = 8 * pairs.itemsize
    hashes = pairs * pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - bits))
    return (hashes >> (bits - _SLOT_BITS)).astype(np.intp)
