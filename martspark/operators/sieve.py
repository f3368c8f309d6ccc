"""Approximate prefilters that reduce shuffle volume when only a few rows are relevant.

Each predicate allows false positives but no false negatives, so an exact check must follow on the
rows that pass. It is built eagerly from the keys alone, as a short IN list of hashes or a Bloom
filter of at most 4 MB. A saturated filter passes nearly all rows, which is less efficient but still
correct.

Null is treated like any other key. A key must have the same type wherever it is used, and the input
DataFrames must be deterministic.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.operators.joins import lookup_join
from martspark.runtime import cached, is_broadcastable, materialize

_MAX_IN_LIST_KEYS = 200
_MAX_FILTER_WORDS = 2**19
_KEYS_PER_WORD = 4


def might_contain(keys_df: DataFrame, key: str) -> Column:
    """Return a prefilter that passes every ``key`` (a column or SQL expression) in ``keys_df``."""
    return _bloom_filter_condition(keys_df.selectExpr(f"xxhash64({key}) AS hash"), key)


def may_repeat(rows: DataFrame, key: str) -> Column:
    """Return a prefilter that passes every ``key`` that is duplicated in ``rows``."""
    hash_counts = rows.groupBy(F.xxhash64(key).alias("hash")).count()
    return _bloom_filter_condition(hash_counts.filter("count > 1").select("hash"), key)


def may_be_unknown(rows: DataFrame, master: DataFrame, key: str) -> Column:
    """Return a prefilter that passes every ``key`` in ``rows`` that is null or not in ``master``."""
    master_keys = master.selectExpr(key, f"{key} IS NOT NULL AS known")
    all_keys = master_keys.union(rows.selectExpr(key, "false"))
    return might_contain(
        all_keys.groupBy(key).agg(F.max("known").alias("known")).filter("NOT known"),
        key,
    )


def matching(
    rows: DataFrame, keys_df: DataFrame, key: str, where: str = "true"
) -> DataFrame:
    """Semi-join ``rows`` to ``keys_df``, prefiltering so that few unmatched rows are shuffled."""
    candidates_df = (
        rows if is_broadcastable(keys_df) else rows.filter(might_contain(keys_df, key))
    )
    return lookup_join(candidates_df, keys_df, key, "left_semi", where)


def bloom_anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join on all columns of ``keys_df``, shuffling only the rows that might match."""
    if is_broadcastable(keys_df):
        return rows.join(keys_df, keys_df.columns, "left_anti")
    key_filter = might_contain(keys_df, keys_df.columns[0])
    return (
        rows.filter(key_filter)
        .join(keys_df, keys_df.columns, "left_anti")
        .unionByName(rows.filter(~key_filter))
    )


def _bloom_filter_condition(hashes_df: DataFrame, key: str) -> Column:
    with cached(hashes_df):
        hash_values = [
            row.hash for row in hashes_df.orderBy("hash").take(_MAX_IN_LIST_KEYS + 1)
        ]
        if len(hash_values) <= _MAX_IN_LIST_KEYS:
            return F.expr(f"xxhash64({key})").isin(hash_values)
        num_words = min(ceil(hashes_df.count() / _KEYS_PER_WORD), _MAX_FILTER_WORDS)
        zero_words = hashes_df.sparkSession.range(
            num_words, numPartitions=1
        ).selectExpr("int(id)", "0L")
        bitmasks_df = (
            hashes_df.select(*_place("hash", num_words))
            .union(zero_words)
            .toDF("word", "bits")
        )
        words_df = bitmasks_df.groupBy("word").agg(F.bit_or("bits").alias("bits"))
        word_array = F.expr(
            "sort_array(collect_list(struct(word, bits))).bits AS words"
        )
        bloom_filter = materialize(words_df.agg(word_array))
    word_index, bitmask = _place(f"xxhash64({key})", num_words)
    return (
        F.get(bloom_filter.scalar(), word_index).bitwiseAND(bitmask).eqNullSafe(bitmask)
    )


def _place(hash_expr: str, num_words: int) -> tuple[Column, Column]:
    """Return a hash's word index in the Bloom filter and the mask of its three bits there."""
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    return F.expr(f"int(pmod({hash_expr}, {num_words}))"), F.expr(bitmask)
