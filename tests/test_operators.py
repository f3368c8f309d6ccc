"""Tests for deduplication, join and data quality rule operators."""

import random
from datetime import date

import pytest

from martspark.operators.dedup import deduplicate_by_rank
from martspark.operators.joins import (
    EFFECTIVE_END_COL,
    EFFECTIVE_START_COL,
    as_of_join,
    flag_unknown_keys,
    full_outer_join_all,
)
from martspark.operators.rules import Rule, RuleSet, get_invalid_rows, get_valid_rows
from tests.support import assert_rows_equal, create_df


def january_date(day):
    return date(2026, 1, day)


def test_deduplicate_by_rank_compares_columns_in_order_with_nulls_last(spark):
    rows = [
        ("a", 1, "z"),
        ("a", 2, None),
        ("a", 2, "B"),
        ("a", 2, "a"),
        ("a", None, "zz"),
    ]
    rows += [(None, 1, "x"), (None, 1, "x")]
    deduplicated_df = deduplicate_by_rank(
        create_df(spark, "k string, n int, s string", *rows), ["k"], ["n", "s"]
    )
    assert_rows_equal(deduplicated_df, ("a", 2, "a"), (None, 1, "x"))


def test_as_of_join_includes_start_date_and_excludes_end_date(spark):
    versions_df = create_df(
        spark,
        f"k string, label string, {EFFECTIVE_START_COL} date, {EFFECTIVE_END_COL} date",
        ("a", "undated", None, january_date(2)),
        ("a", "closed", january_date(2), january_date(4)),
        ("a", "open", january_date(4), None),
    )
    events_df = create_df(
        spark,
        "k string, d date",
        *(("a", january_date(n)) for n in range(1, 6)),
        (None, january_date(9)),
    )
    joined_df = as_of_join(events_df, versions_df, "k", "d", "left").selectExpr(
        "day(d)", "label"
    )
    expected = {1: None, 2: "closed", 3: "closed", 4: "open", 5: "open", 9: None}
    assert_rows_equal(joined_df, *expected.items())


def test_duplicate_master_keys_do_not_cause_join_fan_out(spark):
    df = create_df(spark, "k string", ("a",), ("A",), ("a ",), (None,))
    master_df = create_df(spark, "k string", ("a",), ("a",), (None,))
    flagged_df = flag_unknown_keys(df, master_df, "k", "unknown")
    assert_rows_equal(flagged_df, ("a", False), ("A", True), ("a ", True), (None, True))


def test_full_outer_join_all_matches_null_keys(spark):
    left_df = create_df(spark, "k string, a int", (None, 1), ("x", 2))
    right_df = create_df(spark, "k string, b int", (None, 3), ("y", 4))
    assert_rows_equal(
        full_outer_join_all(left_df, right_df, by=("k",)),
        (None, 1, 3),
        ("x", 2, None),
        ("y", None, 4),
    )


def test_rules_split_all_rows_into_valid_and_invalid(spark):
    rules = RuleSet(
        [Rule("R2", "size", "", "n < 0"), Rule("R1", "form", "", "n % 2 != 0")]
    )
    evaluated_df = rules.judge(
        create_df(spark, "n int", (2,), (None,), (-2,), (-3,), (-3,))
    )
    assert_rows_equal(get_valid_rows(evaluated_df), (2,), (None,))
    assert_rows_equal(
        get_invalid_rows(evaluated_df),
        (-2, ["R2"]),
        (-3, ["R1", "R2"]),
        (-3, ["R1", "R2"]),
    )
