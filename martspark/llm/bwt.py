"""Rotation sorting and LCP array construction for a shard's Burrows-Wheeler transform (BWT)."""

from __future__ import annotations

import numpy as np

from martspark.llm.arrays import concat_ranges


def sort_rotations(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start indices of all rotations, sorted by at least their first ``depth`` symbols.

    ``symbols[order - 1]`` is then a BWT that supports backward search for patterns of up to
    ``depth`` symbols. Each pass packs as many ranks from the previous pass as fit into one key.
    """
    ranks, prefix_len = symbols.astype(np.uint64), 1
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = min(
            max((64 - len(ranks).bit_length()) // rank_bits, 2), -(-depth // prefix_len)
        )
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(ranks, -i * prefix_len)
        keys, order = _stable_sort(keys, rank_bits * ranks_per_key)
        prefix_len *= ranks_per_key
        if prefix_len >= depth:
            return order
        ranks[order[0]] = 0
        ranks.view(np.int64)[order[1:]] = np.cumsum(keys[1:] != keys[:-1])


def compute_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of adjacent rotations, capped at ``max_lcp``.

    The BWT intervals of all substrings of a given length are extended backward by each preceding
    symbol. An interval with a previously unseen end position sets the LCP there to that length, and
    only those intervals are extended further (Beller, Gog, Ohlebusch and Schnattinger, 2013).
    Values are found in increasing order, so the search stops at ``max_lcp`` even for long repeats.

    The result has ``len(bwt) + 1`` entries; the first and last are 0.
    """
    size = len(bwt)
    symbols, rows = _stable_sort(bwt.astype(np.uint64), int(bwt.max()).bit_length())
    same_symbol = symbols[1:] == symbols[:-1]
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[rows] = np.arange(size, dtype=np.int32)
    prev_occurrence[rows] = np.append(-1, np.where(same_symbol, rows[:-1], -1))
    next_occurrence[rows] = np.append(np.where(same_symbol, rows[1:], size), size)

    lcp = np.full(size + 1, max_lcp, np.min_scalar_type(max_lcp))
    lcp[[0, size]] = 0
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    for length in range(max_lcp):
        if not len(low):
            break
        sizes = high - low
        rows = concat_ranges(low, sizes)
        # A symbol's first and last occurrences in an interval give the extended interval's bounds.
        first_rows = rows.compress(prev_occurrence.take(rows) < np.repeat(low, sizes))
        last_rows = rows.compress(next_occurrence.take(rows) >= np.repeat(high, sizes))
        low = np.sort(lf_mapping.take(first_rows))
        high = np.sort(lf_mapping.take(last_rows)) + 1
        unvisited = np.flatnonzero(lcp.take(high) == max_lcp)
        low = low.take(unvisited)
        high = high.take(unvisited)
        lcp[high] = length
    return lcp


def _stable_sort(keys: np.ndarray, key_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices.

    Indices are packed into the keys' spare bits when they fit, which is faster than ``argsort``.
    """
    index_bits = len(keys).bit_length()
    if key_bits + index_bits > 64:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    packed = keys << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return packed >> index_bits, (packed & (2**index_bits - 1)).view(np.int64)
