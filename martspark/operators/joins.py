"""Joins between a large, possibly skewed table and master data that may also be large.

Nothing here forces a broadcast. Spark broadcasts the right side if its estimated or measured size
is below the session's threshold. Otherwise both sides are shuffled, and adaptive query execution
splits skewed partitions across multiple tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EFFECTIVE_START_COL = "effective_start_date"
EFFECTIVE_END_COL = "effective_end_date"


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    where: str = "true",
) -> DataFrame:
    """Join ``lookup_df`` on ``key`` and the SQL condition ``where``, preserving skew handling.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. Grouping the lookup table by the key just before the
    join, or grouping the result by it, silently disables this optimization. Also joining on the
    key's hash gives the join its own partitioning, which avoids both cases. ``key`` must have the
    same type on both sides for the hashes to match.
    """
    return _join_on_key(df, lookup_df, key, how, where).drop("_key")


def lookup_with_missing_flag(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str, where: str = "true"
) -> DataFrame:
    """Perform a left ``lookup_join`` and add ``flag_col``, which is true for unmatched rows."""
    joined_df = _join_on_key(df, lookup_df, key, "left", where)
    return joined_df.selectExpr("* EXCEPT (_key)", f"_key IS NULL AS {flag_col}")


def flag_unknown_keys(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is true where ``key`` is null or missing from ``lookup_df``.

    ``lookup_df`` may contain duplicate keys.
    """
    return lookup_with_missing_flag(
        df, lookup_df.selectExpr(key).distinct(), key, flag_col
    )


def effective_on_condition(date_expr: str) -> str:
    """Return a SQL condition that checks whether a version is effective on ``date_expr``.

    The start date is inclusive and the end date is exclusive. A null end date is open-ended, and a
    null start date never matches.
    """
    return f"{date_expr} >= {EFFECTIVE_START_COL} AND ({EFFECTIVE_END_COL} IS NULL OR {date_expr} < {EFFECTIVE_END_COL})"


def as_of_join(
    events: DataFrame, versions: DataFrame, key: str, date_expr: str, how: str = "inner"
) -> DataFrame:
    """Join each event to the version of its key that is effective on ``date_expr``."""
    return lookup_join(events, versions, key, how, effective_on_condition(date_expr))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def full_outer_join_all(*dfs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Combine DataFrames that each have at most one row per ``by`` and share no other columns.

    This is a null-safe full outer join in a single shuffle. Without ``by``, it combines single-row
    DataFrames into one row.
    """
    unioned_df = union_by_name(*dfs)
    value_cols = [name for name in unioned_df.columns if name not in by]
    return unioned_df.groupBy(*by).agg(
        *(F.expr(f"first({name}, true) AS {name}") for name in value_cols)
    )


def _join_on_key(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str, where: str
) -> DataFrame:
    join_condition = F.expr(
        f"xxhash64({key}) = xxhash64(_key) AND {key} = _key AND ({where})"
    )
    return df.join(lookup_df.withColumnRenamed(key, "_key"), join_condition, how)
