"""Tests for type 2 slowly changing dimensions (SCD2)."""

from datetime import date

import pytest

from martspark.operators import scd2
from martspark.operators.joins import EFFECTIVE_END_COL, EFFECTIVE_START_COL
from tests.support import assert_rows_equal, collect_multiset, create_df

TRACKING = scd2.Scd2Config("k", ("a", "b"), "created", "updated")
RECORD_SCHEMA = "k string, a string, b string, created date, updated date"
JAN, FEB, MAR, APR, TODAY = (date(2026, month, 1) for month in (1, 2, 3, 4, 8))


@pytest.fixture(scope="module")
def first(spark):
    keys = ["same", "absent", "later", "shifted", "same day", "older", "undated"]
    records = [(key, "x", None, FEB, FEB) for key in keys] + [
        ("no start", "x", None, None, None)
    ]
    return scd2.build_initial_versions(
        create_df(spark, RECORD_SCHEMA, *records), TRACKING
    )


@pytest.fixture(scope="module")
def snapshot(spark):
    return create_df(
        spark,
        RECORD_SCHEMA,
        ("same", "x", None, FEB, MAR),
        ("later", "y", None, FEB, MAR),
        ("shifted", None, "x", FEB, MAR),
        ("same day", "y", None, FEB, FEB),
        ("older", "y", None, FEB, JAN),
        ("undated", "y", None, FEB, None),
        ("no start", "y", None, None, JAN),
        ("new", "n", None, JAN, MAR),
        ("new, only created", "n", None, JAN, None),
        ("new and blank", None, None, None, None),
    )


@pytest.fixture(scope="module")
def second(first, snapshot):
    return scd2.apply_snapshot(first, snapshot, TRACKING, TODAY)


def test_apply_snapshot_inserts_replaces_or_ignores_versions_by_change_date(second):
    assert_rows_equal(
        second,
        ("same", "x", None, FEB, None, True),
        ("absent", "x", None, FEB, None, True),
        ("later", "x", None, FEB, MAR, False),
        ("later", "y", None, MAR, None, True),
        ("shifted", "x", None, FEB, MAR, False),
        ("shifted", None, "x", MAR, None, True),
        ("same day", "y", None, FEB, None, True),
        ("older", "x", None, FEB, None, True),
        ("undated", "x", None, FEB, TODAY, False),
        ("undated", "y", None, TODAY, None, True),
        ("no start", "x", None, None, JAN, False),
        ("no start", "y", None, JAN, None, True),
        ("new", "n", None, MAR, None, True),
        ("new, only created", "n", None, JAN, None, True),
        ("new and blank", None, None, TODAY, None, True),
    )


def test_apply_snapshot_is_idempotent_across_load_dates(second, snapshot):
    assert collect_multiset(
        scd2.apply_snapshot(second, snapshot, TRACKING, date(2027, 1, 1))
    ) == collect_multiset(second)


def test_load_summary_excludes_replaced_and_ignored_changes(first, second):
    assert_rows_equal(
        scd2.summarize_load(first, second, "k"), (4, 7, 15, 11, 11, 0.7333)
    )
    assert_rows_equal(
        scd2.summarize_load(first.limit(0), first.limit(0), "k"), (0, 0, 0, 0, 0, None)
    )


def test_versions_are_numbered_with_null_start_date_first(second):
    histories_df = scd2.get_changed_histories(second, "k")
    assert histories_df.count() == 8
    null_start_df = histories_df.filter("k = 'no start'").select(
        "version_number", EFFECTIVE_START_COL
    )
    assert_rows_equal(null_start_df, (1, None), (2, JAN))


def test_replay_history_skips_unchanged_records_and_versions_reverted_values(spark):
    updates = [("x", FEB), ("x", MAR), (None, APR), ("x", TODAY)]
    records = [("k", value, None, JAN, day, day) for value, day in updates]
    daily_df = create_df(spark, f"{RECORD_SCHEMA}, record_day date", *records)
    assert_rows_equal(
        scd2.replay_history(daily_df, TRACKING).drop("k", "b"),
        ("x", JAN, APR, False),
        (None, APR, TODAY, False),
        ("x", TODAY, None, True),
    )


def test_check_history_counts_integrity_violations(spark):
    versions_df = create_df(
        spark,
        f"k string, id bigint, {EFFECTIVE_START_COL} date, {EFFECTIVE_END_COL} date, is_current boolean",
        ("sound", 1, None, FEB, False),
        ("sound", 1, FEB, None, True),
        ("gap", 2, JAN, FEB, False),
        ("gap", 2, MAR, None, True),
        ("twice current", 3, JAN, None, True),
        ("twice current", 3, FEB, None, True),
        ("empty and keyless", None, FEB, FEB, False),
    )
    assert_rows_equal(scd2.check_history(versions_df, "k", "id"), (4, 7, 2, 1, 2, 1, 1))
