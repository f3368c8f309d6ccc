"""Test token counts and token files against the tokenizers library."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martspark.llm.chunks import read_byte_bpe, resolve_tokenizer_path
from martspark.llm.grammar import compress
from martspark.llm.token_counts import (
    PrefixCounter,
    count_prefix_tokens,
    truncate_to_budget,
)
from martspark.llm.token_files import CachedEncoder, read_tokens, write_tokens
from tests.llm import brute_force, corpus
from tests.support import assert_rows_equal

# Synthetic fragments that exercise edge cases in the pre-tokenization rules.
FRAGMENTS = [
    *" \n\t\r.,!'aesrl1é漢×  \x1c\x85\U0001f600",
    *("  ", "the", "ing", "'re", "'ll", "<|endoftext|>", "<|", "====", "aaaa", ".\n"),
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text(
    max_size=12
)


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tools(path):
    return (
        PrefixCounter(path),
        CachedEncoder(path),
        brute_force.load_reference_tokenizer(),
    )


@settings(deadline=None, max_examples=1500)
@given(texts=st.lists(TEXTS, min_size=1, max_size=3))
def test_token_ids_and_prefix_counts_match_reference_tokenizer(tools, texts):
    counter, encoder, reference = tools
    batch = pa.array(texts, pa.string()).cast(pa.binary())
    ids, offsets = encoder.encode(batch)
    prefix_counts = counter.count(batch).to_pylist()
    for text, counts, text_ids in zip(texts, prefix_counts, np.split(ids, offsets[1:])):
        assert text_ids.tolist() == reference.encode(text).ids
        assert counts == [
            len(reference.encode(text[:size])) for size in range(len(text) + 1)
        ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        read_byte_bpe(resolve_tokenizer_path("word_bpe_49k.json"))


def test_truncation_keeps_longest_prefix_within_budget(spark, path):
    docs = [(1, "Hello internationalization"), (1, "Hi"), (None, None)]
    counts_df = count_prefix_tokens(corpus.create_documents_df(spark, docs), path)
    expected = (
        (1, "Hello international", 2, True),
        (1, "Hi", 1, False),
        (None, "", 0, False),
    )
    assert_rows_equal(truncate_to_budget(counts_df, 2), *expected)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 4), max_size=6), st.integers(1, 40)),
        max_size=8,
    ),
    st.sampled_from([5, 50_257, 100_000]),
    st.data(),
)
def test_grammar_compression_round_trips_any_range(runs, n_terminals, data):
    ids = [symbol for run, n_repeats in runs for symbol in run * n_repeats]
    grammar = compress(np.array(ids, np.uint32), n_terminals)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.extract(0, len(ids)).tolist() == ids
    assert grammar.extract(start, stop).tolist() == ids[start:stop]


def test_compresses_repeats_until_symbol_space_is_exhausted():
    passage = np.random.default_rng(1).integers(0, 60_000, 6000)
    assert len(compress(np.tile(passage[:1000], 8), 60_000).sequence) < 100
    grammar = compress(np.tile(passage, 8), 61_000)
    assert len(grammar.rules) == 2**16 - 61_000
    assert (grammar.extract(6000, 12_000) == passage).all()


def test_reads_any_token_range_across_shards(spark, path, tmp_path):
    rng = random.Random(3)
    docs = [
        (None, "no id"),
        (0, None),
        *((n, corpus.generate_prose(rng, 40)) for n in range(1, 60)),
    ]
    docs.append(docs[-1])
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_tokens(
        corpus.create_documents_df(session, docs[::-1]),
        str(tmp_path),
        path,
        2,
        shard_bytes=600,
    )

    stream = [
        token
        for ids in brute_force.encode_texts(t for _, t in docs)
        for token in (*ids, 2)
    ]
    for start, stop in [(0, len(stream) + 5), (1234, 2345), (7, 8), (9, 9)]:
        rows = (
            read_tokens(spark, str(tmp_path), start, stop)
            .select("start", "ids")
            .collect()
        )
        decoded = np.frombuffer(b"".join(row.ids for row in sorted(rows)), "<u4")
        assert decoded.tolist() == stream[start:stop]


def test_rare_pairs_are_counted_only_in_first_pass():
    rng = np.random.default_rng(2)
    ids = np.append(
        rng.integers(0, 50_000, 100_000), np.tile(rng.integers(0, 50_000, 500), 8)
    )
    with patch.object(np, "sort", wraps=np.sort) as sort_spy:
        grammar = compress(ids, 50_000)
    assert sum(len(call.args[0]) for call in sort_spy.call_args_list) < 1.5 * len(ids)
    assert (
        len(grammar.sequence) < 100_100 and (grammar.extract(0, len(ids)) == ids).all()
    )


@settings(deadline=None, max_examples=300)
@given(
    text=st.lists(st.sampled_from([*"aéß×÷#$_-.'s1 \n|", "<|endoftext|>"])).map("".join)
)
def test_splitting_punctuation_after_letters_matches_reference_tokenizer(tools, text):
    counter, encoder, reference = tools
    batch = pa.array([text.encode()], pa.binary())
    assert encoder.encode(batch)[0].tolist() == reference.encode(text).ids
    counts = [len(reference.encode(text[:size])) for size in range(len(text) + 1)]
    assert counter.count(batch).to_pylist() == [counts]
