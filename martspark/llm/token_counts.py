"""Exact token counts for every prefix of a text, and truncation to a token budget."""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from operator import sub

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from martspark.llm import tasks
from martspark.llm.chunks import (
    LATIN_WORD_PATTERN,
    ChunkCache,
    build_byte_alphabet,
    read_byte_bpe,
)

_SLICE_BYTES = 2 * 2**20
_PAIR_CACHE_SIZE = 2**19
_NO_MERGE_RANK = float("inf")
_SCHEMA = "doc_id long, text binary, prefix_tokens array<int>"


def count_prefix_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Count the tokens in each text and all of its prefixes using a byte-level BPE tokenizer.

    Returns one row per input row with ``doc_id``, ``text``, ``n_tokens`` and ``prefix_tokens``,
    where element ``i`` is the token count of the first ``i`` characters encoded on their own. No
    special tokens are added, and a special token in the text counts as one token.
    ``tokenizer_path`` must be readable from the executors.

    Null text is treated as empty and has counts ``[0]``. Runtime is linear in the text length. Rows
    are processed independently, so null and duplicate ids pass through. Other columns are ignored,
    and empty input returns no rows.
    """
    read_byte_bpe(tokenizer_path)
    counts = tasks.map_batches(
        tasks.select_id_and_text_bytes(docs),
        partial(_count_batches, tokenizer_path),
        _SCHEMA,
    )
    return counts.select(
        "doc_id",
        F.col("text").cast("string").alias("text"),
        F.element_at("prefix_tokens", -1).cast("long").alias("n_tokens"),
        "prefix_tokens",
    )


def tokens_in_prefix(n_chars: Column) -> Column:
    """Look up the token count of the first ``n_chars`` characters in ``prefix_tokens``."""
    last_index = F.size("prefix_tokens") - 1
    return F.get(
        "prefix_tokens", F.least(F.greatest(n_chars, F.lit(0)), last_index).cast("int")
    )


def truncate_to_budget(counts: DataFrame, budget: int | Column) -> DataFrame:
    """Truncate each text to its longest prefix of at most ``budget`` tokens, without re-encoding.

    Appending a character can lower the token count, so this takes the last prefix that fits rather
    than stopping at the first that exceeds the budget. A null or negative budget yields empty text.
    """
    max_tokens = F.greatest(F.lit(budget), F.lit(0))
    valid_lengths = F.transform(
        "prefix_tokens", lambda count, length: F.when(count <= max_tokens, length)
    )
    with_cutoff = counts.withColumn("n_chars", F.array_max(valid_lengths))
    return with_cutoff.select(
        "doc_id",
        F.left("text", "n_chars").alias("text"),
        tokens_in_prefix(F.col("n_chars")).cast("long").alias("n_tokens"),
        (F.col("n_chars") < F.size("prefix_tokens") - 1).alias("truncated"),
    )


class PrefixCounter:
    """Compute token counts for all prefixes by dynamic programming over the last token.

    Dropping the last token of a BPE encoding gives the encoding of the remaining text. So of all
    tokens ending at a position, exactly one is compatible with the last token of the preceding
    prefix, and the count at that position is the preceding prefix's count plus one.
    """

    def __init__(self, tokenizer_path: str) -> None:
        config = read_byte_bpe(tokenizer_path)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._n_ids = max(vocabulary.values()) + 1
        self._ranks: dict[int, int] = {}
        self._origins = [(-1, -1, -1)] * self._n_ids
        for rank, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self._ranks[vocabulary[left] * self._n_ids + vocabulary[right]] = rank
            self._origins[vocabulary[left + right]] = (
                rank,
                vocabulary[left],
                vocabulary[right],
            )

        self._tokens = ahocorasick.Automaton()
        for token, token_id in vocabulary.items():
            if (
                len(token) == 1
                or self._origins[token_id][0] >= 0
                and self._can_arise(token_id)
            ):
                self._tokens.add_word(token, (token_id, len(token)))
        self._tokens.make_automaton()
        self._adjacent: dict[int, bool] = {}
        self._alphabet = build_byte_alphabet()
        self._splitter = ByteLevel(add_prefix_space=False)

        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )[::-1]
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._cache = ChunkCache(
            self._increments, [token.encode() for token in special_tokens]
        )

    def count(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return token counts for each character prefix of each UTF-8 text, empty prefix first."""
        increments, offsets = self._cache.apply(texts, np.dtype(np.int16))
        totals = np.cumsum(np.insert(increments, offsets[:-1], 0), dtype=np.int32)
        offsets = offsets + np.arange(len(offsets))
        totals -= np.repeat(totals[offsets[:-1]], np.diff(offsets))
        return pa.ListArray.from_arrays(offsets, totals)

    def _increments(self, chunks: list[bytes]) -> list[bytes]:
        chunk_counts = map(self._chunk_counts, chunks)
        return [
            array("h", list(map(sub, counts[1:], counts))).tobytes()
            for counts in chunk_counts
        ]

    def _chunk_counts(self, chunk: bytes) -> list[int]:
        """Return a chunk's prefix counts, treating incomplete special tokens as ordinary text."""
        text = chunk.decode(errors="replace")
        if LATIN_WORD_PATTERN.fullmatch(chunk):
            return self._piece_counts(text)
        counts = [0]
        for match in self._special.finditer(text):
            self._add_ordinary(counts, text[len(counts) - 1 : match.end() - 1])
            counts.append(counts[match.start()] + 1)
        self._add_ordinary(counts, text[len(counts) - 1 :])
        return counts

    def _add_ordinary(self, counts: list[int], text: str) -> None:
        """Extend ``counts`` with the prefix counts of a text that has no special tokens.

        A prefix pre-tokenizes into the same pieces as the full text, except within two characters
        of a piece's start: whitespace may merge into the previous piece, and an incomplete
        contraction is split.
        """
        total_before_previous = total = counts[-1]
        previous = ""
        for piece in self._pieces(text):
            piece_counts = [total + count for count in self._piece_counts(piece)[1:]]
            next_total = piece_counts[-1]
            if piece[0] == "'" or piece[0].isspace() and previous[-1:].isspace():
                for position in range(min(len(piece), 2)):
                    tail_pieces = self._pieces(previous + piece[: position + 1])
                    piece_counts[position] = total_before_previous + sum(
                        self._piece_counts(part)[-1] for part in tail_pieces
                    )
            counts += piece_counts
            total_before_previous, total, previous = total, next_total, piece

    def _pieces(self, text: str) -> list[str]:
        return [
            text[start:stop]
            for _, (start, stop) in self._splitter.pre_tokenize_str(text)
        ]

    def _piece_counts(self, piece: str) -> list[int]:
        """Return prefix counts for one piece, within which BPE may merge any adjacent tokens."""
        symbols = piece.encode().decode("latin-1").translate(self._alphabet)
        pair_cache, n_ids = self._adjacent, self._n_ids
        counts, last_tokens, n_consumed = [0], [-1], 0
        for position, (token_id, size) in self._tokens.iter(symbols):
            if position < n_consumed:
                continue
            start = n_consumed + 1 - size
            if start:
                is_compatible = pair_cache.get(last_tokens[start] * n_ids + token_id)
                if not (
                    self._learn_pair(last_tokens[start], token_id)
                    if is_compatible is None
                    else is_compatible
                ):
                    continue
            counts.append(counts[start] + 1)
            last_tokens.append(token_id)
            n_consumed += 1
        if len(symbols) == len(piece):
            return counts
        return [
            counts[end]
            for end in accumulate(map(len, map(str.encode, piece)), initial=0)
        ]

    def _learn_pair(self, left: int, right: int) -> bool:
        if len(self._adjacent) >= _PAIR_CACHE_SIZE:
            self._adjacent.clear()
        is_compatible = self._adjacent[left * self._n_ids + right] = self._stay_apart(
            left, right, _NO_MERGE_RANK
        )
        return is_compatible

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Return True if no merge ranked below ``rank_limit`` crosses the two tokens' boundary.

        Undoes the merges that built the tokens in reverse order. On equal ranks, the leftmost merge
        takes precedence.
        """
        while self._ranks.get(left * self._n_ids + right, _NO_MERGE_RANK) >= rank_limit:
            left_rank, _, left_suffix = self._origins[left]
            right_rank, right_prefix, _ = self._origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _can_arise(self, token_id: int) -> bool:
        """Return True if the token is reachable, i.e. BPE encodes its bytes as that token."""
        rank, left, right = self._origins[token_id]
        return rank < 0 or (
            self._stay_apart(left, right, rank)
            and self._can_arise(left)
            and self._can_arise(right)
        )


def _count_batches(
    tokenizer_path: str, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for batch in tasks.slice_batches(batches, "text", _SLICE_BYTES):
        counts = tasks.load_cached_model(PrefixCounter, tokenizer_path).count(
            batch["text"]
        )
        yield {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            "prefix_tokens": counts,
        }
