"""Column expressions for calendar and fiscal date parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(date_col: str) -> Column:
    """Return the date as a ``yyyyMMdd`` integer key."""
    return F.expr(
        f"year({date_col}) * 10000 + month({date_col}) * 100 + day({date_col})"
    )


def month_start(date_col: str) -> Column:
    """Truncate a date to the month, which is a cheaper grouping key than a formatted string."""
    return F.expr(f"trunc({date_col}, 'MM')")


def year_month(date_col: str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.expr(f"substr(cast({date_col} AS string), 1, 7)")


def fiscal_calendar_columns(date_col: str, start_month: int) -> dict[str, Column]:
    """Return fiscal month, quarter and year columns. Fiscal years are labeled by start year."""
    shifted = f"add_months({date_col}, {1 - start_month})"
    return {
        f"fiscal_{part}": F.expr(f"{part}({shifted})")
        for part in ("month", "quarter", "year")
    }
