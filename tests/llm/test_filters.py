"""Tests that filtering documents by key gives the same rows with broadcast and shuffle joins."""

import pytest

from martspark.llm import filters
from martspark.llm.decontamination import drop_contaminated
from martspark.llm.simhash import drop_near_duplicates
from tests.llm import corpus
from tests.support import assert_rows_equal, get_final_plan, create_df


@pytest.fixture(params=[True, False], ids=["broadcast", "shuffled"])
def broadcast(request, spark, monkeypatch):
    monkeypatch.setattr(filters, "BROADCAST_KEYS", 100 if request.param else -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield request.param
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_key_joins_shuffle_only_above_broadcast_threshold(spark, broadcast):
    docs_df = corpus.create_documents_df(
        spark, [(1, "a"), (1, "b"), (2, None), (None, "c")]
    )
    keys_df = create_df(spark, "doc_id long", (1,), (1,), (9,), (None,))
    assert_rows_equal(filters.semi_join_keys(docs_df, keys_df), (1, "a"), (1, "b"))
    unmatched_df = filters.anti_join_keys(docs_df, keys_df)
    assert_rows_equal(unmatched_df, (2, None), (None, "c"))
    assert (
        "Exchange hashpartitioning" not in get_final_plan(unmatched_df)
    ) == broadcast


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark, broadcast):
    rows = [
        (5, "red"),
        (3, "RED"),
        (4, "blue"),
        (4, "blue"),
        (4, "green"),
        (6, "green"),
    ]
    edge_case_rows = [(7, None), (8, ""), (8, "grey"), (None, "black"), (None, "black")]
    deduped_df = drop_near_duplicates(
        corpus.create_documents_df(spark, rows + edge_case_rows)
    )
    assert_rows_equal(deduped_df, (3, "RED"), (4, "green"), (7, None))


def test_drop_contaminated_checks_rows_with_duplicate_or_null_ids_independently(
    spark, broadcast
):
    rows = [
        (1, "a riddle"),
        (1, "clean"),
        (None, "A riddle!"),
        (None, "clean"),
        (2, None),
    ]
    benchmark_df = create_df(spark, "item_id long, text string", (1, "a riddle"))
    clean_df = drop_contaminated(corpus.create_documents_df(spark, rows), benchmark_df)
    assert_rows_equal(clean_df, (1, "clean"), (None, "clean"), (2, None))
