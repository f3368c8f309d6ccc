"""Strict parsers for string columns. Unparseable values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's casts are more lenient than the export format (they accept "2025-3-7", a trailing time,
# and tabs around a number), so values are validated with a regex before being cast.
ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_PATTERN = (
    r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,4})? *+\z"
)


def strict_date(text: str) -> Column:
    """Parse a valid calendar date formatted exactly as ``yyyy-MM-dd``."""
    return F.expr(
        f"if({text} RLIKE r'{ISO_DATE_PATTERN}', try_cast({text} AS date), NULL)"
    )


def decimal_number(text: str, places: int = 2) -> Column:
    """Parse a decimal with optional sign, exponent and surrounding spaces, rounding HALF_UP."""
    cast_expr = f"try_cast({text} AS decimal(18, {places}))"
    return F.expr(f"if({text} RLIKE r'{DECIMAL_PATTERN}', {cast_expr}, NULL)")


def parse_surrogate_key(natural_id: str, prefix: str) -> Column:
    """Extract the number after ``prefix``. It depends on no other row, so is stable on reload."""
    digits = rf"regexp_extract({natural_id}, r'^{prefix}([0-9]+)\z', 1)"
    return F.expr(f"try_cast({digits} AS bigint)")


def parse_partition_date(path: str) -> Column:
    """Parse the date from the first ``dt=yyyy-MM-dd`` in a path, ignoring any suffix."""
    return strict_date(
        f"regexp_extract({path}, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1)"
    )
