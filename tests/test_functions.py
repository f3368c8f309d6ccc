"""Edge-case tests for column expressions. Malformed values are synthetic."""

from datetime import date
from decimal import Decimal
from hashlib import sha256

import pytest

from martspark.functions.bands import bucketize
from martspark.functions.dates import date_key, fiscal_calendar_columns, year_month
from martspark.functions.hashing import content_key, record_hash
from martspark.functions.money import (
    round_to_cents,
    round_to_dollars,
    percent,
    safe_divide,
)
from martspark.functions.parsing import (
    decimal_number,
    parse_partition_date,
    strict_date,
    parse_surrogate_key,
)
from martspark.functions.text import (
    normalize_code,
    sql_text,
    title_label,
    map_code_values,
)
from tests.support import create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Return a helper asserting that an expression on ``x`` maps each ``cases`` key to its value."""
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)

    def assert_expression(expression, cases, data_type="string"):
        df = create_df(session, f"x {data_type}", *((value,) for value in cases))
        assert dict(df.select("x", expression).collect()) == cases

    return assert_expression


def test_strict_date_accepts_only_valid_iso_dates(check):
    invalid = [
        "2025-03-07 08:15:00",
        "14/03/2025",
        "20250314",
        "2025-3-7",
        "2025-02-30",
        " 2025-03-07",
    ]
    invalid += ["2025-03-07\n", "0000-01-01", "\u0662025-03-07", "", None]
    check(strict_date("x"), {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)})


def test_decimal_number_parses_valid_input_and_nulls_invalid_input(check):
    valid = {
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +2e2 ": "200",
        ".5": "0.5",
        "5.": "5",
    }
    valid |= {"1E-9": "0", "0." + "4" * 60: "0.44", "9" * 16: "9" * 16}
    invalid = [
        "n/a",
        "12,50",
        "$12.50",
        "3 pcs",
        "NaN",
        "Infinity",
        "1e16",
        "9" * 16 + ".995",
        "1e",
    ]
    invalid += ["\t1", "1d", "0x1", ".", "", None]
    check(
        decimal_number("x"),
        {k: Decimal(v) for k, v in valid.items()} | dict.fromkeys(invalid),
    )


def test_parse_surrogate_key_uses_all_digits_after_prefix(check):
    invalid = dict.fromkeys(["SR", "SR1x", "sr1", "R1", "SR-1", "SR" + "9" * 20, None])
    check(
        parse_surrogate_key("x", "SR"),
        {"SR015": 15, "SR12345678901": 12345678901, **invalid},
    )


def test_parse_partition_date_uses_first_date_in_path(check):
    day = date(2026, 1, 2)
    valid = {
        "t/dt=2026-01-02/a": day,
        "t/dt=2026-01-02%2008/a": day,
        "dt=x/dt=2026-01-02": day,
    }
    check(
        parse_partition_date("x"),
        valid | dict.fromkeys(["dt=2026-02-30/dt=2026-01-02", "DT=2026-01-02"]),
    )


def test_normalize_code_trims_spaces_before_collapsing_whitespace(check):
    cases = {
        "usd": "USD",
        " on \t hold ": "ON HOLD",
        "Done\t": "DONE ",
        "a\xa0": "A\xa0",
    }
    check(normalize_code("x"), cases | {None: None})
    check(normalize_code("x", usual=["usd"]), cases)


def test_title_label_and_map_code_values(check):
    check(title_label("x"), {" LONG-TAIL ": "Long-tail", "mid market": "Mid Market"})
    check(
        map_code_values("x", [("it's", "b\\")]), {"it's": "b\\", "it": "it", None: None}
    )
    check(map_code_values("x", []), {"a": "a"})


def test_sql_literal_round_trips_special_characters(spark):
    text = 'it\'s \\ "a"\n\\n %_'
    assert spark.sql(f"SELECT {sql_text(text)}").first()[0] == text


def test_money_rounds_half_away_from_zero(check):
    amounts = [Decimal("1.005"), Decimal("-1.005"), Decimal("2.5"), Decimal(10) ** 19]
    expected_cents = [Decimal("1.01"), Decimal("-1.01"), Decimal("2.5"), None]
    check(
        round_to_cents("x"),
        dict(zip(amounts, expected_cents, strict=True)),
        "decimal(30, 4)",
    )
    check(
        round_to_dollars("x"),
        dict(zip(amounts, [1, -1, 3, None], strict=True)),
        "decimal(30, 4)",
    )


def test_ratios_round_correctly_near_half_boundary(check):
    cases = {
        Decimal("4999999.99"): 0,
        Decimal("-5000000"): Decimal("-0.01"),
        None: None,
    }
    check(safe_divide("x", "1000000000"), cases, "decimal(28, 2)")
    check(percent("1", "x"), {3: 33.33, 32: 3.13, 0: None}, "bigint")


def test_bucketize_lower_bounds_are_exclusive(check):
    bands = bucketize("x", {10: "mid", 100: "top"}, otherwise="low")
    check(bands, {10: "low", 11: "mid", 100: "mid", 101: "top"}, "int")


def test_calendar_and_fiscal_columns(check):
    march, april = date(2025, 3, 31), date(2025, 4, 1)
    fiscal = fiscal_calendar_columns("x", start_month=4)
    check(date_key("x"), {march: 20250331}, "date")
    check(year_month("x"), {march: "2025-03"}, "date")
    check(fiscal["fiscal_year"], {march: 2024, april: 2025}, "date")
    check(fiscal["fiscal_quarter"], {march: 4, april: 1}, "date")
    check(fiscal["fiscal_month"], {march: 12, april: 1}, "date")


def test_content_key_detects_value_moved_between_columns_unlike_record_hash(spark):
    df = create_df(
        spark,
        "a string, b string, c string",
        ("\xe9", None, None),
        (None, "\xe9", None),
    )
    left, right = df.select(
        record_hash("ab"), content_key("ab"), content_key("cba")
    ).collect()
    assert left[0] == right[0] == sha256("\xe9".encode()).hexdigest()
    assert left[1] != right[1]
    assert left[1] == left[2]
