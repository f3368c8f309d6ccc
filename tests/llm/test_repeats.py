"""Test the suffix array, the FM-index, and the partitioning that co-locates identical windows."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martspark.llm import repeats, tasks
from martspark.llm.bwt import compute_lcp_array, sort_rotations
from martspark.llm.fm_index import FMIndex
from martspark.llm.substring_dedup import WordSearch, remove_repeated_words
from martspark.llm.suffix_dedup import ByteSearch, remove_repeated_bytes
from tests.llm import brute_force, corpus
from tests.support import assert_rows_equal, collect_multiset, get_final_plan

SEQUENCES = st.lists(st.integers(1, 3), min_size=1, max_size=40)


@settings(deadline=None)
@given(SEQUENCES, st.integers(1, 12))
def test_lcp_array_matches_sorted_rotations(symbols, limit):
    order = sort_rotations(np.array(symbols), limit)
    rotations = [(symbols * (limit + 1))[start : start + limit] for start in order]
    assert rotations == sorted(rotations)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert compute_lcp_array(np.array(symbols)[order - 1], limit).tolist() == [
        0,
        *expected,
        0,
    ]


def test_sorts_symbols_too_wide_to_pack_with_their_position():
    symbols = np.array([2**31, 5, 2**31, 4, 9])
    assert sort_rotations(symbols, 2).tolist() == [3, 1, 4, 2, 0]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3), SEQUENCES), min_size=1, max_size=6))
def test_matching_statistics_return_longest_match_in_earlier_documents(texts):
    symbols = np.array([symbol for _, text in texts for symbol in (*text, 0)])
    doc_ids, sizes = np.array([(doc_id, len(text) + 1) for doc_id, text in texts]).T
    stops = np.cumsum(sizes) - 1
    index = FMIndex(symbols, np.repeat(doc_ids, sizes), int(sizes.max()))

    expected = []
    for doc_id, text in texts:
        earlier_text = b"\0".join(
            bytes(other_text) for other_id, other_text in texts if other_id < doc_id
        )
        for start in range(len(text) + 1):
            lengths = range(len(text) - start + 1)
            expected.append(
                max(
                    n for n in lengths if bytes(text[start : start + n]) in earlier_text
                )
            )
    assert (
        index.matching_statistics(symbols, stops + 1 - sizes, stops, doc_ids).tolist()
        == expected
    )


@pytest.fixture(scope="module")
def unruly():
    """Return documents with null IDs, duplicate rows, and one ID shared by different texts."""
    docs = corpus.numbered(
        [text for text in corpus.generate_texts(2) if len(text or "") < 2000]
    )
    return [
        *docs,
        *docs[:9],
        (None, docs[3][1]),
        (None, None),
        (docs[0][0], docs[8][1]),
    ]


def test_byte_dedup_matches_brute_force_with_small_shards_and_hot_anchors(
    spark, unruly
):
    search = ByteSearch(window=20, gram=6, shard_bytes=4000, block_bytes=5000, crowd=4)
    result = remove_repeated_bytes(corpus.create_documents_df(spark, unruly), search)
    digests_df = result.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "sha2(kept, 256)"
    )
    assert_rows_equal(digests_df, *brute_force.suffix_array_dedup(unruly, 20))


def test_word_dedup_matches_brute_force_with_small_shards_and_hot_anchors(
    spark, unruly
):
    search = WordSearch(window=6, gram=2, shard_bytes=4000, block_bytes=5000, crowd=4)
    result = remove_repeated_words(corpus.create_documents_df(spark, unruly), search)
    digest_expr = r"sha2(trim(regexp_replace(kept, r'\s+', ' ')), 256)"
    digests_df = result.selectExpr("doc_id", "n_words", "n_removed", digest_expr)
    assert_rows_equal(digests_df, *brute_force.substring_dedup(unruly, 6))


def test_word_dedup_preserves_whitespace_and_shuffles_text_once(spark):
    docs_df = corpus.create_documents_df(
        spark, [(2, " new\tb c\nd  end\n"), (1, "a b c d")]
    )
    result = remove_repeated_words(docs_df, WordSearch(window=3, gram=1))
    assert_rows_equal(
        result, (1, 4, 0, [], "a b c d"), (2, 5, 3, [(1, 4)], " new\tend\n")
    )
    assert get_final_plan(result).count("ReusedExchange") == 2


@pytest.mark.parametrize("hot_id", [None, 2])
def test_heavily_duplicated_row_is_distributed_across_blocks(spark, hot_id):
    rows = [(1, "a b c d"), *[(hot_id, "b c d e f g")] * 900, (3, "e f g h")]
    docs_df = corpus.create_documents_df(spark, rows)
    assert (
        max(
            collect_multiset(
                repeats._partition_into_blocks(
                    tasks.select_id_and_text_bytes(docs_df), 30
                ),
                "block",
            ).values()
        )
        < 40
    )

    result = remove_repeated_words(docs_df, WordSearch(window=3, gram=1))
    digests_df = result.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(trim(kept), 256)"
    )
    assert_rows_equal(digests_df, *brute_force.substring_dedup(rows, 3))
