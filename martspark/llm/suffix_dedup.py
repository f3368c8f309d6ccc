"""Byte-level substring deduplication using a suffix array and a length-capped LCP array."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martspark.llm.arrays import concat_ranges, unpack_binary_array
from martspark.llm.bwt import compute_lcp_array, sort_rotations
from martspark.llm.repeats import Span, WindowSearch, remove_repeats, remove_spans

_NO_OWNER = np.iinfo(np.int32).max


@dataclass(frozen=True)
class ByteSearch(WindowSearch):
    """Find duplicate byte windows as adjacent suffix array entries with a window-length LCP."""

    window: int = 50
    gram: int = 24
    shard_bytes: int = 2**18

    def split(self, text: bytes) -> bytes:
        return text

    def join(self, units: bytes) -> bytes:
        return units

    def codes(self, units: bytes) -> np.ndarray:
        return np.frombuffer(units, np.uint8)

    def cut(self, text: bytes, spans: list[Span]) -> bytes:
        return remove_spans(text, spans)

    def find(
        self, passages: pa.BinaryArray, doc_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = unpack_binary_array(passages)
        suffix_array = sort_rotations(data, self.window)
        lcp = compute_lcp_array(data[suffix_array - 1], self.window)

        # Suffixes whose window would cross a passage boundary keep the _NO_OWNER sentinel.
        n_windows = np.diff(offsets) - self.window + 1
        suffix_docs = np.full(len(data), _NO_OWNER, np.int32)
        suffix_docs[concat_ranges(offsets[:-1], n_windows)] = np.repeat(
            doc_ranks, n_windows
        )
        suffix_docs = suffix_docs[suffix_array]

        group_offsets = np.flatnonzero(lcp < self.window)
        first_docs = np.repeat(
            np.minimum.reduceat(suffix_docs, group_offsets[:-1]), np.diff(group_offsets)
        )
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[
            suffix_array[(first_docs < suffix_docs) & (suffix_docs != _NO_OWNER)]
        ] = True
        return is_duplicate, offsets


def remove_repeated_bytes(
    docs: DataFrame, search: ByteSearch = ByteSearch()
) -> DataFrame:
    """Remove all bytes in windows that also occur in a document with a lower ``doc_id``.

    Windows are matched against the original input and never cross document boundaries. Returns one
    row per input row with ``doc_id``, ``n_bytes``, ``n_removed``, the maximal removed ``spans``
    (zero-based, half-open UTF-8 byte ranges) and ``kept``, which is binary because a span boundary
    may fall inside a multibyte character.

    Null text is treated as empty, texts shorter than a window are unchanged, and long texts are
    searched in full. Rows with the same id are not deduplicated against each other, and rows with a
    null id are excluded from matching. Other columns are ignored, and empty input returns no rows.
    """
    return remove_repeats(docs, search).withColumnRenamed("size", "n_bytes")
