"""Detect benchmark contamination in documents with a prefix-filtered set containment join.

Each window of a benchmark item is a set of word shingles, ordered by corpus frequency. A document
that contains the window contains all of its shingles, so the prefix only needs the rarest one.
Documents are joined to windows on these prefix tokens, candidate pairs are pruned by length and
position filters, and the remaining candidates are verified word by word.

Both sides of the join stay distributed. Only a fixed-size bitmap filter is broadcast. It drops
shingles that appear in no benchmark item before they are shuffled, and has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.llm import tasks
from martspark.llm.arrays import hash_ngrams, hash_words
from martspark.llm.filters import anti_join_keys
from martspark.operators.joins import lookup_join
from martspark.runtime import materialize

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()

_SLICE_BYTES = 8 * 2**20
_WINDOWS_SCHEMA = "item_id string, words array<binary>, shingles array<long>"
_PROBES_SCHEMA = (
    "doc_id long, version long, n_words long,"
    " probes array<struct<shingle: long, place: int, context_start: int, context: array<binary>>>"
)


@dataclass(frozen=True)
class ContaminationCriteria:
    """A document is contaminated if benchmark windows cover at least ``percent`` of its words.

    The ``shingle`` length and the bitmap size (``2**filter_bits`` bits) only affect performance.
    """

    window: int = 13
    percent: int = 5
    shingle: int = 4
    filter_bits: int = 26


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Measure each document's overlap with the items (``item_id``, ``text``) of a benchmark.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item shorter
    than the window size is treated as a single window.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_hit`` (words covered by matching
    windows), ``occurrences`` (zero-based, half-open word ranges of the matches), ``item_ids``
    (sorted distinct strings) and ``contaminated``.

    Null text is treated as empty in both inputs. Items with a null id count towards ``n_hit`` but
    are omitted from ``item_ids``, and duplicate items count once. Null and duplicate document ids
    are preserved, and long texts are not truncated. Other columns are ignored. An empty benchmark
    produces no matches.
    """
    return _judged(docs, benchmark, criteria).drop("version")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return the uncontaminated rows of ``docs``, unchanged."""
    contaminated_keys = (
        _judged(docs, benchmark, criteria)
        .filter("contaminated")
        .select(_document_key())
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id", _text_hash())
    return anti_join_keys(
        rows.select("row", _document_key()), contaminated_keys.distinct()
    ).select("row.*")


def _judged(
    docs: DataFrame, benchmark: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    texts = tasks.select_id_and_text_bytes(docs)
    items = benchmark.select(F.col("item_id").cast("string"), tasks.text_bytes())
    windows = materialize(
        tasks.map_batches(items, partial(_extract_windows, criteria), _WINDOWS_SCHEMA)
        .groupBy("words", "shingles")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    shingles = windows.select(
        "words", F.posexplode("shingles").alias("offset", "shingle")
    )
    count_fn = partial(_count_shingles, _ShingleFilter.broadcast(shingles, criteria))
    counts = tasks.map_batches(
        texts.select("text"), count_fn, "shingle long, uses long"
    )
    prefixes = materialize(
        _select_rarest_shingles(shingles, counts).join(
            windows.drop("shingles"), "words"
        )
    )

    probe_fn = partial(
        _extract_probes, _ShingleFilter.broadcast(prefixes, criteria), criteria
    )
    doc_probes = materialize(
        tasks.map_batches(texts.select("*", _text_hash()), probe_fn, _PROBES_SCHEMA)
    )
    matches = _verify_matches(
        doc_probes.select(_document_key(), "n_words", F.inline("probes")), prefixes
    )
    doc_lengths = doc_probes.select(_document_key(), "doc_id", "version", "n_words")
    doc_stats = doc_lengths.join(matches, "document", "left").fillna({"n_hit": 0})
    return doc_stats.select(
        "doc_id",
        "version",
        "n_words",
        "n_hit",
        F.coalesce("occurrences", F.array()).alias("occurrences"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.expr(
            f"n_hit > 0 AND 100 * n_hit >= {criteria.percent} * n_words AS contaminated"
        ),
    )


def _text_hash() -> Column:
    return F.xxhash64(tasks.text_bytes()).alias("version")


def _document_key() -> Column:
    """Build a join key of id and text hash to distinguish documents with null or duplicate ids."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), "version").alias(
        "document"
    )


def _select_rarest_shingles(shingles: DataFrame, counts: DataFrame) -> DataFrame:
    """Select each window's prefix token, dropping windows with a shingle absent from the corpus."""
    totals = counts.groupBy("shingle").agg(F.sum("uses").alias("uses"))
    with_counts = lookup_join(shingles, totals, "shingle", "left").fillna({"uses": 0})
    rarest = with_counts.groupBy("words").agg(
        F.expr("min(struct(uses, shingle, offset)) AS token")
    )
    return rarest.filter("token.uses > 0").select(
        "words", "token.shingle", "token.offset"
    )


def _verify_matches(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Verify candidates and return the spans, covered word count and items per matched document."""
    length_filter = "n_words >= size(words)"
    position_filter = "place >= offset AND place - offset + size(words) <= n_words"
    slice_start = "greatest(place - offset - context_start, 0) + 1"
    is_exact_match = f"slice(context, {slice_start}, size(words)) = words"
    candidates = lookup_join(
        probes, prefixes, "shingle", where=f"{length_filter} AND {position_filter}"
    )
    span = "named_struct('start', place - offset, 'stop', place - offset + size(words))"
    matches = (
        candidates.filter(is_exact_match)
        .groupBy("document")
        .agg(
            F.expr(f"sort_array(collect_set({span})) AS occurrences"),
            F.expr(
                "sort_array(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"
            ),
        )
    )
    positions = (
        "flatten(transform(occurrences, span -> sequence(span.start, span.stop - 1)))"
    )
    return matches.withColumn(
        "n_hit", F.expr(f"bigint(size(array_distinct({positions})))")
    )


@dataclass(frozen=True)
class _ShingleFilter:
    """A bitmap indexed by the leading bits of shingle hashes, plus the shingle lengths in use."""

    sizes: tuple[int, ...]
    shift: int
    bitmap: np.ndarray

    @classmethod
    def broadcast(
        cls, shingles: DataFrame, criteria: ContaminationCriteria
    ) -> Broadcast:
        """Build and broadcast a filter on ``shingle``, deriving shingle lengths from ``words``."""
        shift = 64 - criteria.filter_bits
        slots = shingles.withColumn("slot", F.shiftrightunsigned("shingle", shift))
        blocks = slots.groupBy(F.shiftright("slot", 6)).agg(
            F.expr("bit_or(shiftleft(1L, int(slot & 63)))"),
            F.expr(f"bit_or(shiftleft(1L, least(size(words), {criteria.shingle})))"),
        )
        block_indices, bits, size_masks = (
            column.to_numpy() for column in blocks.toArrow().columns
        )
        bitmap = np.zeros(2 ** (criteria.filter_bits - 6), "<i8")
        bitmap[block_indices] = bits
        sizes = tuple(
            size
            for size in range(criteria.shingle + 1)
            if (size_masks >> size & 1).any()
        )
        shingle_filter = cls(sizes, shift, bitmap.view(np.uint8))
        return shingles.sparkSession.sparkContext.broadcast(shingle_filter)

    def passing(
        self, words: list[bytes]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(size, positions, hashes)`` of the shingles that pass the filter, per length."""
        word_hashes = hash_words(words)
        for size in self.sizes:
            shingles = hash_ngrams(word_hashes, size)
            slots = (shingles >> self.shift).view(np.int64)
            positions = np.flatnonzero(self.bitmap.take(slots >> 3) >> (slots & 7) & 1)
            if len(positions):
                yield size, positions, shingles[positions].view(np.int64)


def _split_normalized_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _extract_windows(
    criteria: ContaminationCriteria, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for items in tasks.slice_batches(batches, "text", _SLICE_BYTES // 32):
        rows = []
        for item_id, text in zip(
            items["item_id"].to_pylist(), items["text"].to_pylist()
        ):
            if not (words := _split_normalized_words(text)):
                continue
            window_size = min(len(words), criteria.window)
            shingle_size = min(window_size, criteria.shingle)
            shingles = (
                hash_ngrams(hash_words(words), shingle_size).view(np.int64).tolist()
            )
            for start in range(len(words) - window_size + 1):
                stop = start + window_size
                rows.append(
                    (
                        item_id,
                        words[start:stop],
                        shingles[start : stop - shingle_size + 1],
                    )
                )
        yield tasks.rows_to_columns(rows, "item_id", "words", "shingles")


def _count_shingles(
    wanted: Broadcast, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    for docs in tasks.slice_batches(batches, "text", _SLICE_BYTES):
        candidates = [np.empty(0, np.int64)]
        for text in docs["text"].to_pylist():
            candidates += [
                shingles
                for _, _, shingles in wanted.value.passing(
                    _split_normalized_words(text)
                )
            ]
        shingles, counts = np.unique(np.concatenate(candidates), return_counts=True)
        yield {"shingle": shingles, "uses": counts}


def _extract_probes(
    wanted: Broadcast, criteria: ContaminationCriteria, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    """Yield each document's candidate prefix tokens with enough context to verify a window."""
    for docs in tasks.slice_batches(batches, "text", _SLICE_BYTES // 8):
        rows = []
        for text in docs["text"].to_pylist():
            words, probes = _split_normalized_words(text), []
            for size, positions, shingles in wanted.value.passing(words):
                # A shingle below the configured length is an entire window and needs no context.
                margin = criteria.window - size if size == criteria.shingle else 0
                for position, shingle in zip(positions.tolist(), shingles.tolist()):
                    start = max(position - margin, 0)
                    probes.append(
                        (
                            shingle,
                            position,
                            start,
                            words[start : position + size + margin],
                        )
                    )
            rows.append((len(words), probes))
        probe_columns = tasks.rows_to_columns(rows, "n_words", "probes")
        yield {"doc_id": docs["doc_id"], "version": docs["version"], **probe_columns}
