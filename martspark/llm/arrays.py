"""NumPy and Arrow helpers for code that runs on executors."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# 2**64 divided by the golden ratio, the standard odd multiplier for Fibonacci hashing.
_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts + sizes - ends, sizes
    )


def split_ranges(starts: np.ndarray, sizes: np.ndarray, max_size: int) -> np.ndarray:
    """Split each range into chunks of at most ``max_size`` and return their start offsets."""
    if not len(sizes) or sizes.max() <= max_size:
        return starts
    n_chunks = -(-sizes // max_size)
    return np.repeat(starts, n_chunks) + max_size * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def unpack_binary_array(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the value offsets of a binary array with no nulls."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = values.cast(pa.binary()).buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the bytes of ``data`` between consecutive offsets."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to distribute 64-bit values uniformly."""
    return (values ^ (values >> 32)) * np.uint64(_GOLDEN_RATIO_64)


def hash_ngrams(codes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram in ``codes``."""
    hashes = codes.astype(np.uint64, copy=False)
    for level, step in enumerate(_doubling_steps(ngram_size)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_GOLDEN_RATIO_64, 2**level, 2**64))
            + hashes[step:]
        )
    return mix_hash64(hashes)


def sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    for step in _doubling_steps(window_size):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(size: int) -> list[int]:
    return [min(2**level, size - 2**level) for level in range((size - 1).bit_length())]
