"""Tests for business settings and the data quality rule registry."""

from datetime import date
from decimal import Decimal

import pytest

from martspark import Settings
from martspark.operators.rules import Rule
from martspark.plans.transactions import build_line_rules

TODAY = date(2026, 8, 15)


@pytest.mark.parametrize(
    "changes",
    [
        {"medium_value_above": Decimal(100_000)},
        {"calendar_end": date(2023, 1, 1)},
        {"fiscal_start_month": 13},
        {"tolerance": Decimal(-1)},
        {"at_risk_days": 0},
        {"currencies": ()},
    ],
)
def test_invalid_settings_are_rejected(changes):
    with pytest.raises(ValueError):
        Settings(TODAY, **changes)


def test_from_toml_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("""
        tolerance = 0.05
        calendar_start = 2020-01-01
        currencies = ["USD", "CHF"]
        status_synonyms = { DONE = "COMPLETED" }

        [[extra_rules]]
        rule_id = "OWN_1"
        bucket = "validity"
        description = "tax is not negative"
        broken_when = "tax < 0"
        """)
    assert Settings.from_toml(str(path), TODAY) == Settings(
        TODAY,
        tolerance=Decimal("0.05"),
        calendar_start=date(2020, 1, 1),
        currencies=("USD", "CHF"),
        status_synonyms=(("DONE", "COMPLETED"),),
        extra_rules=(Rule("OWN_1", "validity", "tax is not negative", "tax < 0"),),
    )


def test_default_rule_set_has_twelve_rules_in_four_buckets():
    rules = build_line_rules(Settings(TODAY))
    buckets = 5 * ["completeness"] + 3 * ["validity"] + 2 * ["domain"]
    assert [rule.rule_id for rule in rules] == [f"DQ_{n:03d}" for n in range(1, 13)]
    assert [rule.bucket for rule in rules] == buckets + 2 * ["referential_integrity"]
    assert [rule.rule_id for rule in rules.curable()] == ["DQ_008", "DQ_011", "DQ_012"]


def test_duplicate_rule_id_is_rejected():
    with pytest.raises(ValueError, match="unique: DQ_001"):
        build_line_rules(
            Settings(TODAY, extra_rules=(Rule("DQ_001", "domain", "again", "true"),))
        )


@pytest.mark.parametrize(
    "fields",
    [("a,b", "domain", "", "true"), ("A", "", "", "true"), ("A", "domain", "", " ")],
)
def test_rule_requires_valid_id_bucket_and_condition(fields):
    with pytest.raises(ValueError):
        Rule(*fields)
