"""Read and write a corpus as a single token id stream, stored in grammar-compressed shards.

``<path>/shards`` has one Parquet row per shard. The binary columns ``rules``, ``lengths`` and
``sequence`` hold the little-endian arrays of a ``Grammar``, and ``doc_ids`` and ``doc_sizes`` list
the shard's documents, which never span shards. ``offset`` is the shard's token offset within its
``part``, the partition written by one task. ``<path>/parts`` stores each part's offset in the
stream and is written last. Spark commits both outputs, so executor failures cannot leave partial or
duplicate shards.
"""

from __future__ import annotations

import codecs
import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martspark.llm import tasks
from martspark.llm.arrays import sizes_to_offsets, pack_binary_array
from martspark.llm.chunks import (
    LATIN_WORD_PATTERN,
    ChunkCache,
    build_byte_alphabet,
    read_byte_bpe,
)
from martspark.llm.grammar import Grammar, compress, get_symbol_dtype

_SHARDS_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_sizes array<long>,"
    " n_terminals int, rules binary, lengths binary, sequence binary"
)
_PARTS_SCHEMA = "part int, part_start long, part_tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are megabytes in size and already compressed: check page size per row and skip compression.
_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    order_by: str | Column = "doc_id",
    shard_bytes: int = 3 * 2**20,
) -> None:
    """Tokenize each text, append ``end_id`` and write to a new directory, sorted by ``order_by``.

    ``tokenizer_path`` must point to a byte-level BPE tokenizer readable from the executors. No
    special tokens are added. Each shard holds the token ids for about ``shard_bytes`` of text, or
    for a single longer text.

    Null text is treated as empty and produces only ``end_id``. All rows are written, including
    duplicates. Ties are broken by ``doc_id`` and then by a hash of the text, nulls first. Other
    columns are ignored, and empty input produces an empty stream.
    """
    read_byte_bpe(tokenizer_path)
    sort_key = F.col(order_by) if isinstance(order_by, str) else order_by
    keyed_docs = docs.select(
        sort_key.alias("key"), F.col("doc_id").cast("long"), tasks.text_bytes()
    )
    sorted_docs = keyed_docs.orderBy("key", "doc_id", F.xxhash64("text")).drop("key")
    shards = tasks.map_batches(
        sorted_docs,
        partial(_build_shards, tokenizer_path, end_id, shard_bytes),
        _SHARDS_SCHEMA,
    )
    shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")

    # The global window is safe: there is one row per shuffle partition, regardless of corpus size.
    written_shards = docs.sparkSession.read.schema(_SHARDS_SCHEMA).parquet(
        f"{path}/shards"
    )
    parts = written_shards.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    part_start = F.sum("part_tokens").over(Window.orderBy("part")) - F.col(
        "part_tokens"
    )
    parts.select("part", part_start.alias("part_start"), "part_tokens").write.parquet(
        f"{path}/parts"
    )


def read_tokens(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read tokens in ``[start, stop)``, by default the whole stream, as one row per document.

    Each row has ``doc_id``, its ``start`` offset in the stream, ``n_tokens`` and ``ids``, packed as
    little-endian unsigned 32-bit integers. Documents crossing a range boundary are clipped. Only
    files that overlap the range are read, and only grammar rules within it are expanded.
    """
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
    parts = parts.filter(_overlaps_range("part_start", "part_tokens", start, stop))
    first_part, last_part = parts.agg(F.min("part"), F.max("part")).first()
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .filter(F.col("part").between(F.lit(first_part), F.lit(last_part)))
        .join(F.broadcast(parts), "part")
        .withColumn("start", F.col("part_start") + F.col("offset"))
        .filter(_overlaps_range("start", "n_tokens", start, stop))
    )
    return tasks.map_batches(
        shards, partial(_decode_shards, start, stop), _DOCUMENTS_SCHEMA
    )


class CachedEncoder:
    """A wrapper around a ``tokenizers`` tokenizer that caches encodings per chunk."""

    _WORDS_PER_CALL = 32

    def __init__(self, tokenizer_path: str) -> None:
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merger = Tokenizer(self._tokenizer.model)
        self._alphabet = build_byte_alphabet()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self._dtype = get_symbol_dtype(self.n_ids)
        special_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._cache = ChunkCache(
            self._encode_chunks, [token.content.encode() for token in special_tokens]
        )

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts and return a flat array of token ids with per-text offsets."""
        return self._cache.apply(texts, self._dtype)

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        word_mask = list(map(bool, map(LATIN_WORD_PATTERN.fullmatch, chunks)))
        encoded_words = self._encode_words(
            [chunk for chunk, is_word in zip(chunks, word_mask) if is_word]
        )
        encoded_texts = self._encode_texts(
            [chunk for chunk, is_word in zip(chunks, word_mask) if not is_word]
        )
        return [
            next(encoded_words if is_word else encoded_texts) for is_word in word_mask
        ]

    def _encode_texts(self, texts: list[bytes]) -> Iterator[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        for start in range(0, len(decoded), 1024):
            batch = decoded[start : start + 1024]
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                yield np.array(encoding.ids, self._dtype).tobytes()

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        """Encode words in batches directly with the BPE model, as they need no pre-tokenization.

        Each word is terminated with 0xFF, which never occurs in UTF-8 and so is never merged.
        """
        ids: list[int] = []
        for start in range(0, len(words), self._WORDS_PER_CALL):
            joined_words = (
                b"\xff".join(words[start : start + self._WORDS_PER_CALL]) + b"\xff"
            )
            symbols, _ = codecs.charmap_decode(joined_words, "strict", self._alphabet)
            ids += self._merger.encode_batch_fast([symbols], add_special_tokens=False)[
                0
            ].ids
        id_array = np.array(ids, self._dtype)
        word_ends = np.flatnonzero(
            id_array == self._merger.token_to_id(self._alphabet[0xFF])
        )
        encoded = pack_binary_array(
            np.delete(id_array, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )
        yield from encoded.to_numpy(zero_copy_only=False)


def _load_encoder(tokenizer_path: str) -> CachedEncoder:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedEncoder(tokenizer_path)


def _overlaps_range(start_col: str, size_col: str, start: int, stop: int) -> Column:
    return F.greatest(start_col, F.lit(start)) < F.least(
        F.col(start_col) + F.col(size_col), F.lit(stop)
    )


def _build_shards(
    tokenizer_path: str, end_id: int, shard_bytes: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    shard_offset = 0
    for batch in tasks.slice_batches(batches, "text", shard_bytes):
        encoder = tasks.load_cached_model(_load_encoder, tokenizer_path)
        n_terminals = max(encoder.n_ids, end_id + 1)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(
            ids.astype(get_symbol_dtype(n_terminals), copy=False), offsets[1:], end_id
        )
        grammar = compress(ids, n_terminals)
        yield {
            "part": [TaskContext.get().partitionId()],
            "offset": [shard_offset],
            "n_tokens": [len(ids)],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "doc_sizes": [np.diff(offsets) + 1],
            "n_terminals": [n_terminals],
            "rules": [grammar.rules.tobytes()],
            "lengths": [grammar.lengths.tobytes()],
            "sequence": [grammar.sequence.tobytes()],
        }
        shard_offset += len(ids)


def _decode_shards(
    start: int, stop: int, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for batch in batches:
        for row_index in range(len(batch)):
            (shard,) = batch.slice(row_index, 1).to_pylist()
            grammar = Grammar.from_bytes(
                shard["n_terminals"],
                shard["rules"],
                shard["lengths"],
                shard["sequence"],
            )
            doc_offsets = np.clip(
                shard["start"] + sizes_to_offsets(shard["doc_sizes"]), start, stop
            )
            first_doc, last_doc = np.flatnonzero(np.diff(doc_offsets))[[0, -1]]
            doc_offsets = doc_offsets[first_doc : last_doc + 2]
            ids = grammar.extract(
                doc_offsets[0] - shard["start"], doc_offsets[-1] - shard["start"]
            )
            yield {
                "doc_id": shard["doc_ids"][first_doc : last_doc + 1],
                "start": doc_offsets[:-1],
                "n_tokens": np.diff(doc_offsets),
                "ids": pack_binary_array(ids, doc_offsets - doc_offsets[0]),
            }
