"""SQL quoting helpers and string normalization for codes and labels."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sql_text(value: str) -> str:
    """Quote ``value`` as a SQL string literal, escaped to prevent Spark variable substitution."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return "'" + escaped.replace("${", "$\\{") + "'"


def quoted(name: str) -> str:
    """Quote an arbitrary column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def format_sql_list(values: Iterable[str]) -> str:
    """Format ``values`` as a comma-separated list of SQL string literals."""
    return ", ".join(map(sql_text, values))


def normalize_code(text: str, usual: Collection[str] = ()) -> Column:
    """Trim spaces, collapse each run of whitespace to a single space, and convert to uppercase.

    ``usual`` lists common values whose whitespace is already normalized. These skip the regex.
    """
    normalized = rf"regexp_replace(trim({text}), r'\s+', ' ')"
    if usual:
        normalized = f"if({text} IN ({format_sql_list(usual)}), {text}, {normalized})"
    return F.expr(f"upper({normalized})")


def trimmed(text: str) -> Column:
    """Trim leading and trailing spaces. Other whitespace is preserved."""
    return F.expr(f"trim({text})")


def upper_label(text: str) -> Column:
    """Trim spaces and convert to uppercase."""
    return F.expr(f"upper(trim({text}))")


def title_label(text: str) -> Column:
    """Trim spaces and convert to title case."""
    return F.expr(f"initcap(trim({text}))")


def map_code_values(code: str, replacements: Iterable[tuple[str, str]]) -> Column:
    """Replace exact matches using ``(old, new)`` pairs, leaving other values unchanged."""
    cases = " ".join(
        f"WHEN {sql_text(old)} THEN {sql_text(new)}" for old, new in replacements
    )
    return F.expr(f"CASE {code} {cases} ELSE {code} END" if cases else code)
