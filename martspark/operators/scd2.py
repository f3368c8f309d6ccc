"""Type 2 slowly changing dimensions (SCD2).

A version is valid from its start date (inclusive) to its end date (exclusive). Each key has exactly
one current version, whose end date is null. A key has at most one version per day, so the size of
its window is bounded by the number of days, however often the key occurs in the source.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martspark.functions.money import safe_divide
from martspark.operators.joins import (
    EFFECTIVE_END_COL,
    EFFECTIVE_START_COL,
    full_outer_join_all,
)


@dataclass(frozen=True)
class Scd2Config:
    """The source columns used to track a dimension's history.

    Attributes:
        key: the natural key.
        attributes: the tracked columns; a change in any of them opens a new version.
        created: the column with the entity's creation date.
        updated: the column with the entity's last-modified date.
    """

    key: str
    attributes: tuple[str, ...]
    created: str
    updated: str

    def state(self, struct_col: str = "") -> str:
        """Return a SQL struct of the tracked attributes, read from ``struct_col`` if given.

        Struct comparison is field by field and null-safe.
        """
        prefix = f"{struct_col}." if struct_col else ""
        return f"struct({', '.join(prefix + name for name in self.attributes)})"


def build_initial_versions(snapshot: DataFrame, config: Scd2Config) -> DataFrame:
    """Build the initial load: one current version per key, effective from its creation date."""
    return snapshot.selectExpr(
        config.key,
        *config.attributes,
        f"{config.created} AS {EFFECTIVE_START_COL}",
        f"cast(NULL AS date) AS {EFFECTIVE_END_COL}",
        "true AS is_current",
    )


def apply_snapshot(
    versions: DataFrame, snapshot: DataFrame, config: Scd2Config, as_of: date
) -> DataFrame:
    """Merge ``snapshot``, which has one row per key, into the history and return all versions.

    A change dated after the current version's start closes that version and opens a new one. A
    change on the start date replaces it, and an older change is ignored. Undated changes take
    effect on ``as_of``. Keys missing from the snapshot are unchanged, and the load is idempotent.
    """
    key = config.key
    attributes = ", ".join(config.attributes)
    current_df = versions.filter("is_current").selectExpr(
        key,
        f"struct({attributes}, {EFFECTIVE_START_COL} AS {config.created}) AS before",
    )
    incoming_df = snapshot.selectExpr(
        key, f"struct({attributes}, {config.created}, {config.updated}) AS after"
    )
    merged_df = build_versions_from_pairs(
        full_outer_join_all(current_df, incoming_df, by=(key,)), config, as_of
    )
    return merged_df.unionByName(
        versions.filter("NOT is_current").selectExpr(*merged_df.columns)
    )


def build_versions_from_pairs(
    pairs: DataFrame, config: Scd2Config, as_of: date
) -> DataFrame:
    """Build the versions that result from loading the ``before`` record and then ``after``.

    ``pairs`` has one row per key with these two struct columns, one of which may be null.
    """
    as_of_literal = f"DATE '{as_of}'"
    old_state = config.state("before")
    new_state = config.state("after")
    old_start = f"before.{config.created}"
    change_date = f"coalesce(after.{config.updated}, {as_of_literal})"
    initial_start = (
        f"coalesce(after.{config.updated}, after.{config.created}, {as_of_literal})"
    )
    new_start = f"""
        CASE WHEN before IS NULL THEN {initial_start}
             WHEN after IS NULL OR {change_date} < {old_start} OR {new_state} = {old_state} THEN NULL
             ELSE {change_date} END"""
    keep_old_version = f"before IS NOT NULL AND (takes_over = {old_start}) IS NOT TRUE"
    stack_expr = f"""
        stack(2,
              {keep_old_version}, {old_state}, {old_start}, takes_over,
              takes_over IS NOT NULL, {new_state}, takes_over, NULL)"""
    return (
        pairs.selectExpr("*", f"{new_start} AS takes_over")
        .selectExpr(
            config.key,
            f"{stack_expr} AS (stands, attributes, {EFFECTIVE_START_COL}, {EFFECTIVE_END_COL})",
        )
        .filter("stands")
        .selectExpr(
            config.key,
            "attributes.*",
            EFFECTIVE_START_COL,
            EFFECTIVE_END_COL,
            f"{EFFECTIVE_END_COL} IS NULL AS is_current",
        )
    )


def detect_changes(pairs: DataFrame, config: Scd2Config) -> DataFrame:
    """Classify each ``after`` record as new, changed or unchanged, and list its changed columns."""
    tracked_cols = sorted(config.attributes)
    changed_col_exprs = ", ".join(
        f"if(after.{name} <=> before.{name}, NULL, '{name}')" for name in tracked_cols
    )
    return pairs.filter("after IS NOT NULL").selectExpr(
        f"{config.key} AS natural_id",
        f"""CASE WHEN before IS NULL THEN 'new'
                 WHEN {config.state("before")} = {config.state("after")} THEN 'unchanged'
                 ELSE 'changed' END AS change_type""",
        f"if(before IS NULL, '', concat_ws(',', {changed_col_exprs})) AS changed_columns",
        f"after.{config.updated}",
    )


def replay_history(daily_df: DataFrame, config: Scd2Config) -> DataFrame:
    """Rebuild the versions daily loads would produce, given one row per key and ``record_day``."""
    over_clause = f"OVER (PARTITION BY {config.key} ORDER BY record_day)"
    return (
        daily_df.selectExpr("*", f"lag({config.state()}) {over_clause} AS _previous")
        .filter(f"NOT _previous <=> {config.state()}")
        .selectExpr(
            config.key,
            *config.attributes,
            f"if(_previous IS NULL, least(record_day, {config.created}), record_day) AS {EFFECTIVE_START_COL}",
            f"lead(record_day) {over_clause} AS {EFFECTIVE_END_COL}",
        )
        .withColumn("is_current", F.isnull(EFFECTIVE_END_COL))
    )


def summarize_load(before_df: DataFrame, after_df: DataFrame, key: str) -> DataFrame:
    """Return one row counting the versions a load closed and opened, and the resulting totals."""
    signed_df = after_df.selectExpr(key, "is_current", "1L AS sign").union(
        before_df.selectExpr("NULL", "is_current", "-1L")
    )
    return signed_df.selectExpr(
        "coalesce(sum(sign) FILTER (WHERE NOT is_current), 0) AS closed",
        "coalesce(sum(sign), 0) AS opened",
        "count_if(sign > 0) AS total_versions",
        "count_if(sign > 0 AND is_current) AS current_rows",
        f"count(DISTINCT {key}) AS distinct_ids",
    ).withColumn(
        "current_share",
        safe_divide("current_rows", "total_versions", places=4).cast("double"),
    )


def check_history(versions: DataFrame, key: str, surrogate_key: str) -> DataFrame:
    """Return one row counting the violations that make an as-of join drop or duplicate rows."""
    next_version = f"lead(struct({EFFECTIVE_START_COL})) OVER (PARTITION BY {key} ORDER BY {EFFECTIVE_START_COL} NULLS FIRST)"
    key_stats = (
        versions.selectExpr("*", f"{next_version} AS _next")
        .groupBy(key)
        .agg(
            F.expr(f"max({surrogate_key}) AS surrogate"),
            F.expr("count(*) AS versions"),
            F.expr("count_if(is_current) AS current_versions"),
            F.expr(
                f"count_if(_next IS NOT NULL AND NOT _next.{EFFECTIVE_START_COL} <=> {EFFECTIVE_END_COL}) AS breaks"
            ),
            F.expr(f"count_if({EFFECTIVE_END_COL} <= {EFFECTIVE_START_COL}) AS empty"),
            F.expr(f"count_if({EFFECTIVE_START_COL} IS NULL) AS undated"),
        )
    )
    return key_stats.selectExpr(
        "count(*) AS ids",
        "sum(versions) AS versions",
        "count_if(current_versions != 1) AS ids_without_one_current",
        "count(*) - count(DISTINCT surrogate) AS ids_without_own_key",
        "sum(breaks) AS gaps_or_overlaps",
        "sum(empty) AS empty_versions",
        "sum(undated) AS undated_versions",
    ).fillna(0)


def get_changed_histories(versions: DataFrame, key: str) -> DataFrame:
    """Return the full history of keys with multiple versions, with a 1-based ``version_number``."""
    key_window = Window.partitionBy(key)
    numbered_df = versions.withColumns(
        {
            "version_number": F.row_number().over(
                key_window.orderBy(F.asc_nulls_first(EFFECTIVE_START_COL))
            ),
            "_versions": F.count("*").over(key_window),
        }
    )
    return numbered_df.filter("_versions > 1").drop("_versions")
