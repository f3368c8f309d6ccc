"""Threshold-based bucketing of numeric measures."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from martspark.functions.text import sql_text


def bucketize(
    measure: str, thresholds: Mapping[Decimal | int, str], otherwise: str
) -> Column:
    """Return the label of the highest threshold strictly below ``measure``, else ``otherwise``."""
    when_clauses = " ".join(
        f"WHEN {measure} > {threshold} THEN {sql_text(label)}"
        for threshold, label in sorted(thresholds.items(), reverse=True)
    )
    return F.expr(f"CASE {when_clauses} ELSE {sql_text(otherwise)} END")
