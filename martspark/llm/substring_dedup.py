"""Word-level substring deduplication using FM-index matching statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martspark.llm.arrays import find_true_runs, hash_words
from martspark.llm.fm_index import FMIndex
from martspark.llm.repeats import Span, WindowSearch, remove_repeats, remove_spans

_SEPARATOR = 0
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])


@dataclass(frozen=True)
class WordSearch(WindowSearch):
    """Find duplicate word windows: those whose longest match in earlier documents covers them."""

    window: int = 50
    gram: int = 12
    shard_bytes: int = 2 * 2**20
    crowd: int = 2**12

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def join(self, units: list[bytes]) -> bytes:
        return b" ".join(units)

    def codes(self, units: list[bytes]) -> np.ndarray:
        return hash_words(units)

    def cut(self, text: bytes, spans: list[Span]) -> bytes:
        word_starts, _ = find_true_runs(_IS_WORD_BYTE[np.frombuffer(text, np.uint8)])
        return remove_spans(
            text, np.append(word_starts, len(text))[np.array(spans)].tolist()
        )

    def find(
        self, passages: pa.BinaryArray, doc_ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = pc.split_pattern(passages, b" ")
        offsets = words.offsets.to_numpy()
        word_ids = words.flatten().dictionary_encode().indices.to_numpy() + 1
        symbols = np.insert(word_ids, offsets[1:], _SEPARATOR)
        offsets = offsets + np.arange(len(offsets))
        sizes = np.diff(offsets)

        index = FMIndex(symbols, np.repeat(doc_ranks, sizes), int(sizes.max()))
        match_lengths = index.matching_statistics(
            symbols, offsets[:-1], offsets[1:] - 1, doc_ranks
        )
        return match_lengths >= self.window, offsets


def remove_repeated_words(
    docs: DataFrame, search: WordSearch = WordSearch()
) -> DataFrame:
    """Remove all words in windows that also occur in a document with a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched
    against the original input. Returns one row per input row with ``doc_id``, ``n_words``,
    ``n_removed``, the maximal removed ``spans`` (zero-based, half-open word ranges) and the
    ``kept`` text with its original formatting.

    Null text has no words, texts shorter than a window are unchanged, and long texts are searched
    in full. Rows with the same id are not deduplicated against each other, and rows with a null id
    are excluded from matching. Other columns are ignored, and empty input returns no rows.
    """
    result = remove_repeats(docs, search).withColumnRenamed("size", "n_words")
    return result.withColumn("kept", F.col("kept").cast("string"))
