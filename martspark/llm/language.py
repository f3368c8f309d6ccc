"""Language identification with unigram models over a public subword vocabulary.

Each language has its own distribution over subword pieces. A word's likelihood is summed over all
of its segmentations, so a tokenizer's arbitrary choice of segmentation cannot bias the prediction.
Texts are lowercased and split on whitespace; words over ``MAX_WORD_BYTES`` are scored in parts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martspark.llm import tasks
from martspark.llm.arrays import split_ranges, unpack_binary_array
from martspark.llm.segmentation import MAX_WORD_BYTES, Lattice, read_vocabulary
from martspark.runtime import materialize

UNDETERMINED = "und"
# Limits the size of the broadcast model: 256 kB per language for a vocabulary of 32,000 pieces.
MAX_LANGUAGES = 256

# Interpolation weights for the per-language, cross-language mean and uniform distributions.
_OWN, _POOLED, _UNIFORM = 0.9, 0.08, 0.02
_SLICE_BYTES = 4 * 2**20
_WORDS_PER_LATTICE = 2**14


@dataclass(frozen=True)
class LanguageModel:
    """Piece probabilities, one column per language. Executors need to read ``vocabulary_path``."""

    vocabulary_path: str
    languages: tuple[str, ...]
    probabilities: np.ndarray


def train(
    labelled_docs: DataFrame,
    vocabulary_path: str,
    docs_per_language: int = 1000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit piece probabilities to ``text`` and ``lang`` using expectation maximisation (EM).

    Samples up to ``docs_per_language`` full texts per language, deterministically by hash. Rows
    with a null language or a null or empty text are ignored. If no rows remain, the returned model
    has no languages.
    """
    spark = labelled_docs.sparkSession
    valid_docs = labelled_docs.filter("lang IS NOT NULL AND text != ''")
    valid_docs = valid_docs.select("doc_id", "lang", tasks.text_bytes())
    doc_counts = dict(
        valid_docs.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"the column lang has more than {MAX_LANGUAGES} different values"
        )
    n_pieces = len(read_vocabulary(vocabulary_path).pieces)
    uniform = np.full((n_pieces, len(doc_counts)), 1 / n_pieces)
    model = LanguageModel(vocabulary_path, tuple(sorted(doc_counts)), uniform)
    if not doc_counts:
        return model

    sample = _sample_per_language(valid_docs, doc_counts, docs_per_language)
    sample = materialize(sample.repartition(spark.sparkContext.defaultParallelism))
    for _ in range(iterations):
        e_step = partial(_compute_expected_counts, spark.sparkContext.broadcast(model))
        partial_counts = tasks.map_batches(
            sample, e_step, "piece int, language int, uses double"
        )
        totals = partial_counts.groupBy("piece", "language").sum("uses").toArrow()
        counts = np.zeros_like(uniform)
        counts[totals[0].to_numpy(), totals[1].to_numpy()] = totals[2].to_numpy()
        model = replace(model, probabilities=_smooth_counts(counts))
    return model


def predict_language(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``carry`` columns, most likely language (``lang_pred``) and ``score``.

    The score is the predicted language's posterior probability under a uniform prior, with ties
    broken alphabetically. The result is ``und`` with score 0 if the text is null or has no letters,
    or if the model has no languages. Long texts are not truncated. Rows are scored independently,
    so null and duplicate ids are preserved, and empty input produces empty output.
    """
    return _compute_predictions(docs, model, carry).select(
        "row.*", "lang_pred", "score"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: any) with at least ``min_score``.

    Matching rows are returned unchanged.
    """
    allowed_languages = set(model.languages if languages is None else languages) - {
        UNDETERMINED
    }
    is_accepted = F.col("lang_pred").isin(sorted(allowed_languages)) & (
        F.col("score") >= min_score
    )
    return _compute_predictions(docs, model, ["*"]).filter(is_accepted).select("row.*")


def _sample_per_language(
    docs: DataFrame, doc_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` rows per language. No task shuffles more than that per language."""
    fractions = {language: 2 * limit / count for language, count in doc_counts.items()}
    fraction_map = F.create_map(
        *(F.lit(value) for pair in fractions.items() for value in pair)
    )
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) / 2**53
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = docs.withColumn("draw", sample_key).filter(
        F.col("draw") < fraction_map[F.col("lang")]
    )
    return (
        sampled.withColumn("place", row_number)
        .filter(F.col("place") <= limit)
        .select("lang", "text")
    )


def _smooth_counts(counts: np.ndarray) -> np.ndarray:
    probs = counts / np.maximum(counts.sum(axis=0), 1e-9)
    return (
        _OWN * probs
        + _POOLED * probs.mean(axis=1, keepdims=True)
        + _UNIFORM / len(counts)
    )


def _compute_predictions(
    docs: DataFrame, model: LanguageModel, carry: Sequence[str]
) -> DataFrame:
    text = F.when(F.col("text").rlike(r"\p{L}"), tasks.text_bytes()).otherwise(
        F.lit(b"")
    )
    rows = docs.select(F.struct(*carry).alias("row"), text.alias("text"))
    schema = (
        StructType([rows.schema["row"]])
        .add("lang_pred", "string")
        .add("score", "double")
    )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return tasks.map_batches(rows, partial(_predict_batches, broadcast_model), schema)


class _DistinctWords:
    """The distinct words in a batch of texts, prefixed with a space and split if too long."""

    def __init__(self, texts: pa.BinaryArray, vocabulary_path: str) -> None:
        self._vocabulary = tasks.load_cached_model(read_vocabulary, vocabulary_path)
        normalized = [
            text.decode(errors="replace").lower().strip() for text in texts.to_pylist()
        ]
        word_lists = pc.ascii_split_whitespace(pa.array(normalized, pa.string()))
        words = word_lists.flatten().dictionary_encode()
        self.text_of_use = word_lists.value_parent_indices().to_numpy()
        self.word_of_use = words.indices.to_numpy()
        self._data, offsets = unpack_binary_array(
            pc.binary_join_element_wise("", words.dictionary, " ")
        )
        starts = split_ranges(offsets[:-1], np.diff(offsets), MAX_WORD_BYTES)
        self._offsets = np.append(starts, offsets[-1])
        self.first_parts = np.searchsorted(self._offsets, offsets)

    def lattices(self) -> Iterator[tuple[slice, Lattice]]:
        """Yield consecutive slices of word parts, each with its segmentation lattice."""
        for start in range(0, len(self._offsets) - 1, _WORDS_PER_LATTICE):
            stop = start + _WORDS_PER_LATTICE
            offsets = self._offsets[start : stop + 1]
            yield slice(start, stop), Lattice(self._vocabulary, self._data, offsets)


def _compute_expected_counts(
    shared: Broadcast, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    model = shared.value
    counts = np.zeros_like(model.probabilities)
    for docs in tasks.slice_batches(batches, "text", _SLICE_BYTES):
        for language in docs["lang"].unique():
            lang_index = model.languages.index(language.as_py())
            texts = docs["text"].filter(pc.equal(docs["lang"], language))
            words = _DistinctWords(texts, model.vocabulary_path)
            part_counts = np.repeat(
                np.bincount(words.word_of_use), np.diff(words.first_parts)
            )
            piece_probs = model.probabilities[:, lang_index]
            for part_slice, lattice in words.lattices():
                counts[:, lang_index] += lattice.expected_counts(
                    piece_probs, part_counts[part_slice]
                )
    pieces, languages = np.nonzero(counts)
    yield {"piece": pieces, "language": languages, "uses": counts[pieces, languages]}


def _predict_batches(
    shared: Broadcast, batches: tasks.Batches
) -> Iterator[tasks.Columns]:
    model = shared.value
    labels = pa.array([*model.languages, UNDETERMINED])
    for docs in tasks.slice_batches(batches, "text", _SLICE_BYTES):
        label_indices = np.full(len(docs), len(model.languages))
        scores = np.zeros(len(docs))
        nonempty_rows = np.flatnonzero(pc.binary_length(docs["text"]))
        if model.languages and len(nonempty_rows):
            log_probs = _compute_log_likelihoods(
                docs["text"].take(nonempty_rows), model
            )
            label_indices[nonempty_rows] = log_probs.argmax(axis=0)
            scores[nonempty_rows] = 1 / np.exp(log_probs - log_probs.max(axis=0)).sum(
                axis=0
            )
        yield {
            "row": docs["row"],
            "lang_pred": labels.take(label_indices),
            "score": scores,
        }


def _compute_log_likelihoods(texts: pa.BinaryArray, model: LanguageModel) -> np.ndarray:
    """Return a matrix of log-likelihoods with one row per language and one column per text."""
    words = _DistinctWords(texts, model.vocabulary_path)
    by_part = [
        lattice.log_likelihoods(model.probabilities) for _, lattice in words.lattices()
    ]
    by_word = np.add.reduceat(np.concatenate(by_part), words.first_parts[:-1])
    by_occurrence = (
        log_probs.take(words.word_of_use) for log_probs in by_word.T.copy()
    )
    return np.stack(
        [
            np.bincount(words.text_of_use, log_probs, len(texts))
            for log_probs in by_occurrence
        ]
    )
