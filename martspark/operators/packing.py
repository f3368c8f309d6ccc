"""Reduce the shuffle size of rows with many short string columns."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

_SEPARATOR = "char(31)"


def rebalance(
    df: DataFrame, keys: Sequence[str], apart: Collection[str] = ()
) -> DataFrame:
    """Rebalance by ``keys``. Unlike a repartition, this splits partitions too large for one task.

    Spark stores each string with an offset, a length and padding, which compress poorly. All string
    columns except ``keys`` and ``apart`` are therefore packed into one delimited string for the
    shuffle, with an empty field representing null. Rows whose strings would not survive the round
    trip fall back to an array.
    """
    # Positional aliases cannot collide with the helper columns, whatever the source columns are.
    aliases = {name: f"c{index}" for index, name in enumerate(df.columns)}
    excluded_cols = {
        *keys,
        *apart,
        *(name for name, dtype in df.dtypes if dtype != "string"),
    }
    packed_cols = [
        alias for name, alias in aliases.items() if name not in excluded_cols
    ]
    if len(packed_cols) < 2:
        return df.hint("rebalance", *keys)
    passthrough_cols = [
        alias for name, alias in aliases.items() if name in excluded_cols
    ]
    is_packable = f"""is_valid_utf8(joined) AND array_contains(texts, '') IS NOT TRUE
                   AND NOT contains(array_join(texts, ''), {_SEPARATOR})"""
    unpack_exprs = {
        alias: f"if(parts[{index}] != '', parts[{index}], texts[{index}])"
        for index, alias in enumerate(packed_cols)
    }
    return (
        df.toDF(*aliases.values())
        .selectExpr(*passthrough_cols, f"array({', '.join(packed_cols)}) AS texts")
        .selectExpr("*", f"array_join(texts, {_SEPARATOR}, '') AS joined")
        .selectExpr(
            *passthrough_cols, "texts", f"if({is_packable}, joined, NULL) AS joined"
        )
        .selectExpr(
            *passthrough_cols, "if(joined IS NULL, texts, NULL) AS texts", "joined"
        )
        .hint("rebalance", *(aliases[key] for key in keys))
        .selectExpr("*", f"split(joined, {_SEPARATOR}) AS parts")
        .selectExpr(
            *(
                f"{unpack_exprs.get(alias, alias)} AS {alias}"
                for alias in aliases.values()
            )
        )
        .toDF(*aliases)
    )
