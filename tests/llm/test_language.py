"""Tests for the segmentation lattice and language identification accuracy on held-out documents."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from martspark.llm import language, queries
from martspark.llm.chunks import resolve_tokenizer_path
from martspark.llm.segmentation import Lattice, Vocabulary
from tests.llm import corpus
from tests.support import assert_rows_equal


def enumerate_segmentations(word, pieces):
    if not word:
        yield ()
    for piece_id, piece in enumerate(pieces):
        if word.startswith(piece):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(word[len(piece) :], pieces)
            )


def test_lattice_marginalizes_over_all_segmentations():
    vocabulary = Vocabulary([b"ab", b"ba", b"abab", b"bb"])
    words = [b"ababab", b"b", b"abbba\xff"]
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(vocabulary.pieces)))
    lattice = Lattice(
        vocabulary, np.frombuffer(b"".join(words), np.uint8), np.array([0, 6, 7, 13])
    )

    likelihoods = []
    expected_counts = np.zeros_like(probabilities)
    for word, frequency in zip(words, (1, 2, 3)):
        path_probabilities = {
            path: probabilities[list(path)].prod()
            for path in enumerate_segmentations(word, vocabulary.pieces)
        }
        likelihoods.append(sum(path_probabilities.values()))
        for path, probability in path_probabilities.items():
            np.add.at(
                expected_counts, list(path), frequency * probability / likelihoods[-1]
            )
    assert lattice.log_likelihoods(probabilities[:, None])[:, 0] == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_counts(probabilities, np.array([1, 2, 3])) == pytest.approx(
        expected_counts
    )


def test_language_id_accuracy_on_held_out_documents(spark, data_folder):
    data_dir = str(data_folder / "sf0.01")
    predictions_df = queries.language_id(spark, data_dir).join(
        queries.read_table(spark, data_dir), "doc_id"
    )
    match_counts = Counter(
        row.lang_pred == row.lang for row in predictions_df.filter("held_out").collect()
    )
    assert (
        match_counts.total() > 200 and match_counts[True] >= 0.98 * match_counts.total()
    )


def test_edge_case_texts_get_valid_predictions(spark):
    rng = random.Random(1)
    labels = [*corpus.SYLLABLES] * 10
    texts = [
        *(corpus.generate_prose(rng, 80, label) for label in labels),
        "unlabelled",
        None,
        " ",
    ]
    train_df = corpus.create_documents_df(
        spark, list(enumerate(texts)), lang=[*labels, None, "xx", "en"]
    )
    model = language.train(
        train_df, resolve_tokenizer_path("piece_bpe_32k.model"), docs_per_language=5
    )
    assert model.languages == ("de", "en", "es")

    expected = {
        None: "und",
        "": "und",
        "12 + 3": "und",
        "SCHEINUNG!": "de",
        "ción" * 9000: "es",
    }
    docs_df = corpus.create_documents_df(
        spark, [(None, text) for text in (*expected, *corpus.EDGE_CASE_TEXTS)]
    )
    for row in language.predict_language(docs_df, model, carry=["text"]).collect():
        assert row.lang_pred == expected.get(row.text, row.lang_pred)
        assert row.score == 0 if row.lang_pred == "und" else 1 / 3 <= row.score <= 1
        assert math.isfinite(row.score)
    german_df = language.filter_by_language(
        docs_df.filter("length(text) = 10"), model, languages=["de"]
    )
    assert_rows_equal(german_df, (None, "SCHEINUNG!"))
