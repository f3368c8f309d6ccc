"""Declarative data-quality rules."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.functions.text import format_sql_list


@dataclass(frozen=True)
class Rule:
    """A row-level data-quality check.

    Attributes:
        rule_id: letters, digits and underscores; reported for each row that fails the rule.
        bucket: the error category by which rejected rows are summarized.
        description: what is expected of a valid row.
        broken_when: SQL condition that is true for an invalid row. A null result counts as valid.
        curable: whether the failure is retryable: the same row may pass at a later date or once
            master data arrives.
    """

    rule_id: str
    bucket: str
    description: str
    broken_when: str
    curable: bool = False

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.rule_id, re.ASCII):
            raise ValueError(
                f"rule id {self.rule_id!r} must be letters, digits and underscores"
            )
        if not self.bucket:
            raise ValueError(f"rule {self.rule_id} has no bucket")
        if not self.broken_when.strip():
            raise ValueError(f"rule {self.rule_id} has no condition")


class RuleSet:
    """A registry of rules with unique ids, sorted by id."""

    def __init__(self, rules: Iterable[Rule]) -> None:
        self._rules = sorted(rules, key=lambda rule: rule.rule_id)
        id_counts = Counter(rule.rule_id for rule in self._rules)
        if duplicate_ids := [
            rule_id for rule_id, count in id_counts.items() if count > 1
        ]:
            raise ValueError(f"rule ids must be unique: {', '.join(duplicate_ids)}")

    def __iter__(self) -> Iterator[Rule]:
        return iter(self._rules)

    def in_bucket(self, bucket: str) -> RuleSet:
        """Return the rules in the given error category."""
        return RuleSet(rule for rule in self if rule.bucket == bucket)

    def curable(self) -> RuleSet:
        """Return the retryable rules, which a failed row may later pass without being modified."""
        return RuleSet(rule for rule in self if rule.curable)

    def any_in(self, reasons_col: str) -> Column:
        """Return a predicate that is true where the array ``reasons_col`` has any of these ids."""
        rule_ids = format_sql_list(rule.rule_id for rule in self)
        return F.expr(
            f"arrays_overlap({reasons_col}, cast(array({rule_ids}) AS array<string>))"
        )

    def judge(self, df: DataFrame) -> DataFrame:
        """Validate rows, adding ``is_valid`` and ``error_reason`` (comma-separated failed ids)."""
        failed_id_exprs = "".join(
            f", if({rule.broken_when}, '{rule.rule_id}', NULL)" for rule in self
        )
        # is_valid is a single comparison, not a conjunction of the rules. Spark would push each
        # conjunct below the projection that parses its column, repeating the parse for every rule.
        validated_df = df.selectExpr(
            "*", f"concat_ws(','{failed_id_exprs}) AS error_reason"
        )
        return validated_df.selectExpr("*", "error_reason = '' AS is_valid")


def get_valid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, without the validation columns."""
    return validated_df.filter("is_valid").drop("is_valid", "error_reason")


def get_invalid_rows(validated_df: DataFrame) -> DataFrame:
    """Return the rows that fail at least one rule, with ``error_reason`` as an array."""
    invalid_df = validated_df.filter("NOT is_valid").drop("is_valid")
    return invalid_df.withColumn("error_reason", F.split("error_reason", ","))
