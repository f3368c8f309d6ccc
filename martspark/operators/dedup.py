"""Deterministic deduplication by key, based on column values rather than arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def deduplicate_by_rank(
    df: DataFrame, keys: Sequence[str], rank_exprs: Sequence[str]
) -> DataFrame:
    """Keep the highest-ranked row for each key.

    ``rank_exprs`` lists SQL expressions that are compared in order, with nulls ranked lowest. Null
    keys are treated as equal.

    Spark plans the filter as a partial group limit before the shuffle, so each task emits at most
    one row per key, even for hot keys. Prepending a hash to the keys gives the sorts an eight-byte
    prefix that resolves nearly every comparison, whereas raw ids tend to share their leading bytes.
    """
    key_list = ", ".join(f"`{key}`" for key in keys)
    order_by = ", ".join(f"{expr} DESC NULLS LAST" for expr in rank_exprs)
    row_number = f"row_number() OVER (PARTITION BY xxhash64({key_list}), {key_list} ORDER BY {order_by})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )
