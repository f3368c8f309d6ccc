"""Upserts into stored tables.

Each operation first finds the partitions that contain an affected key, reading only key columns and
using Parquet statistics to skip data outside the key range. Only those partitions are rewritten,
and new rows are appended as new files. Keys must be non-null and match their stored types, and the
first key should be the most selective. Every operation is idempotent.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.operators.dedup import deduplicate_by_rank
from martspark.operators.joins import union_by_name
from martspark.operators.sieve import matching, might_contain, bloom_anti_join
from martspark.runtime import cached, measured
from martspark.sources.tables import (
    FOLDER_COLUMN,
    Marks,
    Table,
    collect_partition_folders,
)


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Return a min/max predicate that covers every ``key`` in ``df``, for Parquet data skipping."""
    min_key, max_key, has_null = df.agg(
        F.min(key), F.max(key), F.bool_or(F.isnull(key))
    ).first()
    return F.col(key).between(F.lit(min_key), F.lit(max_key)) | (
        F.isnull(key) & F.lit(bool(has_null))
    )


def find_partitions_with_keys(table: Table, df: DataFrame, key: str) -> list[str]:
    """Return the partition folders of ``table`` that contain any ``key`` from ``df``."""
    candidates_df = table.read(locate=True).filter(key_range_filter(df, key))
    return collect_partition_folders(matching(candidates_df, df.select(key), key))


def insert_if_absent(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    marks: Marks | None = None,
    pruning_col: str | None = None,
) -> None:
    """Append the rows of ``source_df`` whose key is not already in the table.

    ``source_df`` must have one row per key. If the keys are hashes, ``pruning_col`` names a column
    to use for file skipping instead. Rows with equal keys must have the same value in it.
    """
    if not table.exists:
        table.replace(source_df, marks)
        return
    with measured(source_df):
        stored_keys = (
            table.read()
            .filter(key_range_filter(source_df, pruning_col or keys[0]))
            .select(*keys)
        )
        existing_keys = matching(stored_keys, source_df.select(keys[0]), keys[0])
        table.append(source_df.join(existing_keys, list(keys), "left_anti"), marks)


def merge_by_rank(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    rank_exprs: Sequence[str],
    marks: Marks | None = None,
) -> None:
    """Upsert the rows of ``source_df`` that are new or outrank the stored row by ``rank_exprs``.

    ``source_df`` must have one row per key. The result does not depend on how rows are batched,
    ordered or replayed. Only partitions with a superseded row are rewritten, and the remaining rank
    expressions are compared only for keys that the first one does not rule out. Neither ``keys``
    nor ``rank_exprs`` may reference a derived column.
    """
    if not table.exists:
        table.replace(source_df, marks)
        return

    def join_ranks(
        stored_df: DataFrame, incoming_df: DataFrame, exprs: Sequence[str]
    ) -> DataFrame:
        rank_struct = f"struct({', '.join(exprs)})"
        stored_ranks = stored_df.selectExpr(
            *keys, FOLDER_COLUMN, f"{rank_struct} AS _held"
        )
        return stored_ranks.join(
            incoming_df.selectExpr(*keys, f"{rank_struct} AS _offered"), list(keys)
        )

    source_df = source_df.drop(*table.derived)
    target_df = table.read(locate=True)
    with (
        measured(source_df),
        cached(
            join_ranks(
                target_df.filter(key_range_filter(source_df, keys[0])),
                source_df,
                rank_exprs[:1],
            )
        ) as matched_df,
    ):
        candidates_df = matched_df.filter("_offered >= _held")
        key_filter = might_contain(candidates_df, keys[0])
        stored_candidates = table.read(
            collect_partition_folders(candidates_df), locate=True
        ).filter(key_filter)
        updates_df = join_ranks(
            stored_candidates, source_df.filter(key_filter), rank_exprs
        ).filter("_offered > _held")
        with cached(updates_df.select(*keys, FOLDER_COLUMN)) as superseded_keys:
            stale_partitions = collect_partition_folders(superseded_keys)
            unchanged_df = matched_df.join(superseded_keys, list(keys), "left_anti")
            upserts_df = bloom_anti_join(source_df, unchanged_df.select(*keys))
            _rewrite_partitions(
                table,
                stale_partitions,
                superseded_keys.select(*keys),
                upserts_df,
                marks,
            )


def upsert(
    table: Table, source_df: DataFrame, keys: Sequence[str], rank_exprs: Sequence[str]
) -> None:
    """Update the columns present in ``source_df`` for existing keys, and insert new keys.

    ``source_df`` is first deduplicated by ``rank_exprs``. Columns missing from it keep their stored
    values, or are null in new rows. Columns that are not in the table are ignored.
    """
    source_df = deduplicate_by_rank(source_df, keys, rank_exprs)
    if not table.exists:
        table.replace(source_df)
        return
    target_cols = table.columns
    preserved_cols = [name for name in target_cols if name not in source_df.columns]
    with measured(source_df):
        stale_partitions = find_partitions_with_keys(table, source_df, keys[0])
        merged_df = source_df.join(
            table.read(stale_partitions).select(*keys, *preserved_cols),
            list(keys),
            "left",
        )
        _rewrite_partitions(
            table,
            stale_partitions,
            source_df.select(*keys),
            merged_df.select(*target_cols),
            None,
        )


def replace_by_key(
    table: Table,
    changed_df: DataFrame,
    key: str,
    source_df: DataFrame,
    marks: Marks | None = None,
) -> None:
    """Delete all stored rows whose ``key`` is in ``changed_df``, and insert ``source_df``."""
    if table.exists:
        _rewrite_partitions(
            table,
            find_partitions_with_keys(table, changed_df, key),
            changed_df.select(key),
            source_df,
            marks,
        )
    else:
        table.replace(source_df, marks)


def recompute_changed_keys(
    target: Table,
    source: Table,
    changed_df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    marks: Marks | None = None,
) -> None:
    """Keep ``target`` equal to ``transform(source)``, recomputing only the keys in ``changed_df``.

    ``transform`` must process each key independently. It receives all source rows of a changed key,
    so a late-arriving row can revise any earlier result. Unchanged results are not written.
    """
    if not target.exists:
        target.replace(transform(source.read()), marks)
        return
    with measured(changed_df.select(key).distinct()) as affected_keys:
        range_filter = key_range_filter(affected_keys, key)
        source_df = matching(source.read().filter(range_filter), affected_keys, key)
        stored_df = matching(
            target.read(locate=True).filter(range_filter), affected_keys, key
        )
        with cached(transform(source_df)) as recomputed_df, measured(stored_df):
            matched_df = matching(recomputed_df, stored_df.select(key), key)
            with cached(
                _find_changed_keys(stored_df, matched_df, key)
            ) as modified_keys:
                stale_partitions = collect_partition_folders(modified_keys)
                unchanged_keys = stored_df.select(key).join(
                    modified_keys, key, "left_anti"
                )
                upserts_df = bloom_anti_join(recomputed_df, unchanged_keys)
                _rewrite_partitions(
                    target,
                    stale_partitions,
                    modified_keys.select(key),
                    upserts_df,
                    marks,
                )


def _find_changed_keys(
    stored_df: DataFrame, recomputed_df: DataFrame, key: str
) -> DataFrame:
    """Return the keys of rows found on only one side, with the ``_folder`` of any stored rows."""
    grouped = union_by_name(
        stored_df.select(FOLDER_COLUMN, *recomputed_df.columns), recomputed_df
    ).groupBy(*recomputed_df.columns)
    changed_keys = grouped.count().filter("count = 1").select(key).distinct()
    return changed_keys.join(stored_df.select(key, FOLDER_COLUMN), key, "left")


def _rewrite_partitions(
    table: Table,
    partitions: list[str],
    delete_keys: DataFrame,
    insert_df: DataFrame,
    marks: Marks | None,
) -> None:
    if not partitions:
        table.append(union_by_name(insert_df, table.read(partitions)), marks)
        return
    key_filter = might_contain(delete_keys, delete_keys.columns[0])
    retained_df = (
        table.read(partitions)
        .filter(key_filter)
        .join(delete_keys, delete_keys.columns, "left_anti")
    )
    table.swap(
        partitions, union_by_name(insert_df, retained_df), marks, keep=~key_filter
    )
