"""Remove substrings that also occur in an earlier document, using one small index per shard.

An index only finds duplicates within its shard, so identical windows must be co-located. Each
window is therefore partitioned by its *anchor* (minimizer): the minimum hash of its n-grams, which
depends only on the window's content. Adjacent windows usually share an anchor and are shuffled
together as a *passage*. The job has four stages:

1. Compress the documents, partition them into blocks of bounded size, and count all anchors.
2. Emit each block's passages, skipping those whose anchor occurs in no other document.
3. Shuffle the passages by anchor and index each shard to find the duplicate windows.
4. Shuffle the matches back to their blocks and remove them from the texts.

Hashes are only used for partitioning; windows are compared by content. Each block deduplicates its
anchors and passages before the shuffle. To limit skew, windows with a hot ("crowded") anchor, such
as a footer that appears in many different contexts, are partitioned individually.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from martspark.llm import arrays, tasks

Span = tuple[int, int]

# Amount of text whose anchors one task counts in memory, as a multiple of the block size.
_BLOCKS_PER_BUCKET = 2
# Drop an anchor's low bits to form its partition key (``route``), which shrinks the shuffled rows.
_ROUTE_SHIFT = 22

_BLOCKS_SCHEMA = "doc_id long, text binary, block long"
_ANCHOR_COUNTS_SCHEMA = "bucket long, block long, anchors array<int>, counts array<int>"
_SHARED_ANCHORS_SCHEMA = (
    "bucket long, block long, anchors array<int>, crowded array<boolean>"
)
# Offsets are in units from the start of the block, with a one-unit gap after each document.
_PASSAGES_SCHEMA = "route long, block long, doc_id long, starts array<int>, n_windows int, content binary"
_REPEATS_SCHEMA = "block long, start int, n_windows int"
_RESULT_SCHEMA = (
    "doc_id long, size long, n_removed long, spans array<struct<start: long, stop: long>>,"
    " kept binary"
)


@dataclass(frozen=True)
class WindowSearch(ABC):
    """Strategy for splitting text into units and finding duplicate windows within a shard.

    Only ``window`` affects the result. ``gram`` is the anchor n-gram length in units. ``crowd`` is
    the skew threshold: an anchor with more passages has its windows partitioned individually.
    ``shard_bytes`` and ``block_bytes`` limit how much data a task holds in memory at a time.
    """

    window: int
    gram: int
    shard_bytes: int
    block_bytes: int = 8 * 2**20
    crowd: int = 2**14

    def __post_init__(self) -> None:
        if not 1 <= self.gram < self.window:
            raise ValueError(
                "an anchor must have at least one unit and be shorter than a window"
            )

    @abstractmethod
    def split(self, text: bytes) -> Sequence:
        """Split a text into units."""

    @abstractmethod
    def join(self, units: Sequence) -> bytes:
        """Build a text that splits into exactly these units."""

    @abstractmethod
    def codes(self, units: Sequence) -> np.ndarray:
        """Encode each unit as an unsigned integer. Equal units must get equal codes."""

    @abstractmethod
    def cut(self, text: bytes, spans: list[Span]) -> bytes:
        """Remove the given sorted, non-overlapping spans of units from the text."""

    @abstractmethod
    def find(
        self, passages: pa.BinaryArray, owners: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Flag the start of each window that also occurs in a passage with a lower owner rank.

        Returns the concatenated flags of all passages, and each passage's offset into that array.
        """


def remove_repeats(docs: DataFrame, search: WindowSearch) -> DataFrame:
    """Remove every window that also occurs in a document with a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``size`` and ``n_removed`` in units, the maximal
    removed ``spans`` (zero-based, stop exclusive) and the ``kept`` bytes. Null text is treated as
    empty. Rows with the same id are not deduplicated against each other. Rows with a null id are
    left unchanged and never cause removals from other rows.
    """
    texts_df = tasks.select_id_and_text_bytes(docs)
    n_rows, n_bytes = texts_df.agg(F.count("*"), F.sum(F.length("text"))).first()
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_blocks = max(n_partitions, ((n_bytes or 0) + 64 * n_rows) // search.block_bytes)
    n_buckets = max(n_partitions, n_blocks // _BLOCKS_PER_BUCKET)
    blocks_df = _partition_into_blocks(texts_df, n_blocks)

    def alias_blocks() -> DataFrame:
        # Give each use fresh attribute ids; Spark still shuffles the texts only once.
        return blocks_df.toDF(*blocks_df.columns)

    counts_df = tasks.map_groups(
        alias_blocks(),
        "block",
        partial(_count_anchors, search, n_buckets),
        _ANCHOR_COUNTS_SCHEMA,
    )
    shared_df = tasks.map_groups(
        counts_df,
        "bucket",
        partial(_find_shared_anchors, search.crowd),
        _SHARED_ANCHORS_SCHEMA,
    )
    passages_df = tasks.map_cogroups(
        alias_blocks(),
        shared_df,
        "block",
        partial(_emit_candidate_passages, search, n_buckets),
        _PASSAGES_SCHEMA,
    )
    partitioned_df = passages_df.repartition("route").sortWithinPartitions("route")
    repeats_df = tasks.map_batches(
        partitioned_df, partial(_search_shards, search), _REPEATS_SCHEMA
    )
    return tasks.map_cogroups(
        alias_blocks(),
        repeats_df,
        "block",
        partial(_remove_block_repeats, search),
        _RESULT_SCHEMA,
    )


def remove_spans(text: bytes, spans: Sequence[Span]) -> bytes:
    """Remove the given sorted, non-overlapping byte spans from the text."""
    bounds = [0, *(bound for span in spans for bound in span), len(text)]
    return b"".join(text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2]))


def _partition_into_blocks(texts_df: DataFrame, n_blocks: int) -> DataFrame:
    """Compress the texts and assign each row to a ``block`` by hash.

    A block must fit in memory, so duplicate rows cannot all go to the same one. Each task spreads
    them across blocks round-robin, which gives the same result if a retry sees a different order.
    """
    hashed_df = texts_df.withColumn("hash", F.xxhash64("doc_id", "text"))
    return tasks.map_batches(
        hashed_df, partial(_assign_blocks, n_blocks), _BLOCKS_SCHEMA
    )


def _assign_blocks(n_blocks: int, batches: tasks.Batches) -> Iterator[tasks.Columns]:
    compress = zstandard.ZstdCompressor(level=1).compress
    hash_counts = Counter()
    salt = xxh3_64_intdigest(TaskContext.get().partitionId().to_bytes(4))
    for batch in batches:
        block_ids = []
        for row_hash in batch["hash"].to_pylist():
            block_ids.append(
                (
                    row_hash + salt + hash_counts[row_hash]
                    if hash_counts[row_hash]
                    else row_hash
                )
                % n_blocks
            )
            hash_counts[row_hash] += 1
        compressed_texts = [compress(text.as_py()) for text in batch["text"]]
        yield {"doc_id": batch["doc_id"], "text": compressed_texts, "block": block_ids}


def _read_block_documents(block: pa.Table) -> list[tuple[int | None, bytes]]:
    """Decompress a block's rows and sort them deterministically by id (nulls last), then text."""
    texts = map(zstandard.ZstdDecompressor().decompress, block["text"].to_pylist())
    rows = zip(block["doc_id"].to_pylist(), texts)
    return sorted(rows, key=lambda row: (row[0] is None, row))


def _split_passages(
    search: WindowSearch, n_buckets: int, units: Sequence
) -> tuple[np.ndarray, np.ndarray]:
    """Split a text into passages and return their window offsets and anchors.

    The upper 32 bits of an anchor hold its bucket, so the hash space grows with the corpus.
    """
    ngrams_per_window = search.window - search.gram + 1
    min_hashes = arrays.sliding_minimum(
        arrays.hash_ngrams(search.codes(units), search.gram), ngrams_per_window
    )
    offsets = np.append(arrays.find_run_starts(min_hashes), len(min_hashes))
    starts = arrays.split_ranges(
        offsets[:-1], offsets[1:] - offsets[:-1], ngrams_per_window
    )
    anchors = arrays.mix_hash64(min_hashes[starts]) % np.uint64(n_buckets << 32)
    return np.append(starts, len(min_hashes)), anchors.view(np.int64)


def _count_anchors(
    search: WindowSearch, n_buckets: int, block: pa.Table
) -> tasks.Columns:
    """Count a block's anchors, one row per bucket. Counts of single-document anchors are negated."""
    anchors_by_doc = [
        _split_passages(search, n_buckets, search.split(text))[1]
        for _, text in _read_block_documents(block)
    ]
    anchors, counts = np.unique(np.concatenate(anchors_by_doc), return_counts=True)
    distinct_by_doc = [
        doc_anchors[arrays.find_run_starts(doc_anchors)]
        for doc_anchors in map(np.sort, anchors_by_doc)
    ]
    counts[np.unique(np.concatenate(distinct_by_doc), return_counts=True)[1] == 1] *= -1
    bucket_starts = arrays.find_run_starts(anchors >> 32)
    offsets = np.append(bucket_starts, len(anchors))
    return {
        "bucket": anchors[bucket_starts] >> 32,
        "block": pa.repeat(block["block"][0], len(bucket_starts)),
        "anchors": pa.ListArray.from_arrays(offsets, anchors.astype(np.int32)),
        "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
    }


def _find_shared_anchors(crowd: int, bucket: pa.Table) -> tasks.Columns:
    """Return each block's anchors in this bucket that occur in multiple documents of the corpus."""
    anchors = pc.list_flatten(bucket["anchors"]).to_numpy()
    _, anchor_ids = np.unique(anchors, return_inverse=True)
    counts = pc.list_flatten(bucket["counts"]).to_numpy()
    totals = np.bincount(anchor_ids, np.abs(counts))[anchor_ids]
    shared = np.flatnonzero(totals != -counts)
    sizes = pc.list_value_length(bucket["anchors"]).to_numpy()
    offsets = np.searchsorted(shared, arrays.sizes_to_offsets(sizes))
    return {
        "bucket": bucket["bucket"],
        "block": bucket["block"],
        "anchors": pa.ListArray.from_arrays(offsets, anchors[shared]),
        "crowded": pa.ListArray.from_arrays(offsets, totals[shared] > crowd),
    }


def _emit_candidate_passages(
    search: WindowSearch, n_buckets: int, block: pa.Table, shared: pa.Table
) -> tasks.Columns:
    """Return the passages of a block that may contain a duplicate window."""
    buckets = np.repeat(
        shared["bucket"].to_numpy(), pc.list_value_length(shared["anchors"])
    )
    anchors = buckets << 32 | pc.list_flatten(shared["anchors"]).to_numpy().view(
        np.uint32
    )
    order = np.argsort(anchors)
    shared_anchors = np.append(anchors[order], np.iinfo(np.int64).max)
    is_hot = pc.list_flatten(shared["crowded"]).to_numpy()[order]
    buffer = _PassageBuffer(search, block["block"][0].as_py())
    for doc_id, text in _read_block_documents(block):
        if doc_id is None:
            break
        units = search.split(text)
        offsets, anchors = _split_passages(search, n_buckets, units)
        positions = np.searchsorted(shared_anchors, anchors)
        matches = np.flatnonzero(shared_anchors[positions] == anchors)
        passage_cols = (
            offsets[matches],
            offsets[matches + 1],
            anchors[matches],
            is_hot[positions[matches]],
        )
        buffer.add_document(
            doc_id, units, list(zip(*(column.tolist() for column in passage_cols)))
        )
    return buffer.columns()


class _PassageBuffer:
    """Buffer a block's passages, emitting each distinct content once under its earliest document.

    Copies in later documents need no indexing, so they are emitted as window ranges with no content.
    """

    def __init__(self, search: WindowSearch, block: int) -> None:
        self._search = search
        self._block = block
        self._place = 0
        self._first_holder: dict[bytes, int] = {}
        self._rows: list[tuple] = []

    def add_document(self, doc_id: int, units: Sequence, passages: list[tuple]) -> None:
        """Add the ``(start, stop, anchor, is_hot)`` passages of the block's next document."""
        join = self._search.join
        overlap = self._search.window - 1
        doc_offset = self._place
        starts_by_content: dict[bytes, list[int]] = {}
        duplicate_spans = []
        while passages:
            start, stop, anchor, is_hot = passages.pop()
            content = join(units[start : stop + overlap])
            if self._first_holder.setdefault(content, doc_id) < doc_id:
                duplicate_spans.append((doc_offset + start, doc_offset + stop))
            elif is_hot:
                passages += [
                    (window, window + 1, None, False) for window in range(start, stop)
                ]
            elif content in starts_by_content:
                starts_by_content[content].append(doc_offset + start)
            else:
                starts_by_content[content] = starts = [doc_offset + start]
                partition_key = (
                    xxh3_64_intdigest(content) if anchor is None else anchor
                ) >> _ROUTE_SHIFT
                self._rows.append(
                    (partition_key, doc_id, starts, stop - start, content)
                )
        for start, stop in _merge_spans(duplicate_spans):
            self._rows.append((~self._block, doc_id, [start], stop - start, None))
        self._place += len(units) + 1

    def columns(self) -> tasks.Columns:
        """Return the buffered rows in columnar form."""
        column_names = "route", "doc_id", "starts", "n_windows", "content"
        block = np.full(len(self._rows), self._block)
        return {"block": block, **tasks.rows_to_columns(self._rows, *column_names)}


def _search_shards(
    search: WindowSearch, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield the runs of duplicate windows. Input passages must be sorted by ``route``."""
    for shard in tasks.slice_batches_by_key(
        batches, "route", "content", search.shard_bytes
    ):
        rows, starts, stops = _find_repeated_windows(search, shard)
        passage_starts = shard["starts"].take(rows)
        run_indices = passage_starts.value_parent_indices().to_numpy()
        yield {
            "block": shard["block"].take(rows[run_indices]),
            "start": passage_starts.flatten().to_numpy() + starts[run_indices],
            "n_windows": (stops - starts)[run_indices],
        }


def _find_repeated_windows(
    search: WindowSearch, shard: pa.RecordBatch
) -> list[np.ndarray]:
    """Return the row, start and stop of each duplicate run, indexing identical passages once."""
    is_duplicate = shard["content"].is_null().to_numpy(zero_copy_only=False)
    _, key_counts = np.unique(shard["route"].to_numpy(), return_counts=True)
    # Skip passages with a unique partition key, since there is nothing to compare them with.
    candidates = np.flatnonzero(~is_duplicate & np.repeat(key_counts > 1, key_counts))
    runs = []
    if len(candidates):
        contents = shard["content"].take(candidates).dictionary_encode()
        content_ids = contents.indices.to_numpy()
        _, doc_ranks = np.unique(
            shard["doc_id"].to_numpy()[candidates], return_inverse=True
        )
        owners = np.full(len(contents.dictionary), len(candidates))
        np.minimum.at(owners, content_ids, doc_ranks)
        is_duplicate[candidates] = doc_ranks > owners[content_ids]

        flags, offsets = search.find(contents.dictionary, owners.astype(np.int32))
        starts, stops = arrays.find_true_runs(flags)
        first_run = np.searchsorted(starts, offsets)
        n_runs = np.where(is_duplicate[candidates], 0, np.diff(first_run)[content_ids])
        run_indices = arrays.concat_ranges(first_run[content_ids], n_runs)
        base_offsets = np.repeat(offsets[content_ids], n_runs)
        runs.append(
            (
                np.repeat(candidates, n_runs),
                starts[run_indices] - base_offsets,
                stops[run_indices] - base_offsets,
            )
        )
    duplicate_rows = np.flatnonzero(is_duplicate)
    runs.append(
        (
            duplicate_rows,
            np.zeros_like(duplicate_rows),
            shard["n_windows"].to_numpy()[duplicate_rows],
        )
    )
    return [np.concatenate(column) for column in zip(*runs)]


def _remove_block_repeats(
    search: WindowSearch, block: pa.Table, repeats: pa.Table
) -> tasks.Columns:
    """Remove the duplicate spans from each document in a block."""
    starts = repeats["start"].to_numpy()
    stops = starts + repeats["n_windows"].to_numpy() + search.window - 1
    block_spans = _merge_spans(list(zip(starts.tolist(), stops.tolist())))
    rows, doc_offset = [], 0
    for doc_id, text in _read_block_documents(block):
        size = len(search.split(text))
        doc_spans = block_spans[
            bisect(block_spans, (doc_offset,)) : bisect(
                block_spans, (doc_offset + size,)
            )
        ]
        spans = [(start - doc_offset, stop - doc_offset) for start, stop in doc_spans]
        n_removed = sum(stop - start for start, stop in spans)
        rows.append(
            (doc_id, size, n_removed, spans, search.cut(text, spans) if spans else text)
        )
        doc_offset += size + 1
    return tasks.rows_to_columns(rows, "doc_id", "size", "n_removed", "spans", "kept")


def _merge_spans(spans: list[Span]) -> list[Span]:
    merged: list[Span] = []
    for start, stop in sorted(spans):
        if not merged or start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = (merged[-1][0], stop)
    return merged
