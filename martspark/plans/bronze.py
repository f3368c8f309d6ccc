"""Bronze layer: raw records, deduplicated and tagged with lineage and ingestion metadata."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martspark.functions.hashing import content_key, record_hash
from martspark.functions.text import quoted
from martspark.operators.joins import full_outer_join_all
from martspark.operators.sieve import may_repeat
from martspark.sources.datasets import Dataset

SOURCE_SYSTEM = "ERP"

# Together the two hashes identify a payload. The shorter one comes first to narrow key lookups.
IDENTITY_COLUMNS = ("_content_key", "_record_hash")
METADATA_COLUMNS = (
    *IDENTITY_COLUMNS,
    "_source_file",
    "_source_system",
    "_batch_id",
    "_ingestion_timestamp",
)

# Rank expression for ``deduplicate_by_rank``: earliest delivery date first, null dates last.
EARLIEST_DELIVERY_RANK = "-unix_date(dt)"


def new_batch_id() -> str:
    """Generate a time-sortable id for an ingestion batch."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def get_payload_columns(raw_df: DataFrame) -> list[str]:
    """Return all columns except the lineage columns, including any added to the source schema."""
    lineage_cols = ("dt", "_source_file", "_delivered_at")
    return [name for name in raw_df.columns if name not in lineage_cols]


def deduplicate_payloads(raw_df: DataFrame) -> DataFrame:
    """Return one row per distinct payload, keeping the earliest delivery.

    Using an aggregation lets Spark push a later join on a few keys below the shuffle. The leading
    hash speeds up the sort that Spark needs when the source file is selected.
    """
    payload_cols = list(map(quoted, get_payload_columns(raw_df)))
    lineage_aggs = ["max(_source_file) AS _source_file"]
    if "dt" in raw_df.columns:
        earliest_file = f"max_by(_source_file, struct({EARLIEST_DELIVERY_RANK}, _source_file)) AS _source_file"
        lineage_aggs = ["min(dt) AS dt", earliest_file]
    grouped = raw_df.groupBy(F.xxhash64(*payload_cols).alias("_hash"), *payload_cols)
    return grouped.agg(*map(F.expr, lineage_aggs)).drop("_hash")


def deduplicate_payloads_prefiltered(raw_df: DataFrame, key: str) -> DataFrame:
    """Apply ``deduplicate_payloads``, shuffling only the rows whose ``key`` may be duplicated."""
    # The explode blocks predicate pushdown. Without it, Spark would re-parse each record for every
    # reference to its key in the filter.
    keyed_df = raw_df.select("*", F.explode(F.array(key)).alias("_key"))
    maybe_duplicate = may_repeat(keyed_df, "_key")
    deduplicated_df = deduplicate_payloads(
        keyed_df.filter(maybe_duplicate).drop("_key")
    )
    return deduplicated_df.union(
        keyed_df.filter(~maybe_duplicate).select(*map(quoted, deduplicated_df.columns))
    )


def fingerprints(raw_df: DataFrame, hash_cols: Sequence[str]) -> dict[str, Column]:
    """Return expressions for the record hash of ``hash_cols`` and the payload's content key."""
    return {
        "_record_hash": record_hash(hash_cols),
        "_content_key": content_key(get_payload_columns(raw_df)),
    }


def add_ingestion_metadata(
    raw_df: DataFrame, dataset: Dataset, batch_id: str, hash_cols: Sequence[str] = ()
) -> DataFrame:
    """Add the hash and lineage columns that every bronze row has.

    The record hash covers ``hash_cols``, which defaults to the dataset's columns.
    """
    return raw_df.withColumns(
        {
            **fingerprints(raw_df, hash_cols or dataset.columns),
            "_is_update": F.lit(dataset.is_update),
            "_source_system": F.lit(SOURCE_SYSTEM),
            "_batch_id": F.lit(batch_id),
            "_ingestion_timestamp": F.current_timestamp(),
        }
    )


def drop_metadata_columns(df: DataFrame) -> DataFrame:
    """Drop the columns whose names start with an underscore, leaving only business columns."""
    return df.drop(*(name for name in df.columns if name.startswith("_")))


def summarize_deliveries(raw_df: DataFrame) -> DataFrame:
    """Return the rows read, written and skipped per delivery date, and the running table size."""
    read_counts = raw_df.groupBy("dt").agg(F.count("*").alias("rows_read"))
    written_counts = (
        raw_df.groupBy(*get_payload_columns(raw_df))
        .agg(F.min("dt").alias("dt"))
        .groupBy("dt")
        .agg(F.count("*").alias("new_rows"))
    )
    return full_outer_join_all(read_counts, written_counts, by=("dt",)).selectExpr(
        "row_number() OVER (ORDER BY dt) - 1L AS version",
        "dt",
        "rows_read",
        "coalesce(new_rows, 0) AS rows_written",
        "rows_read - coalesce(new_rows, 0) AS rows_skipped",
        "sum(coalesce(new_rows, 0)) OVER (ORDER BY dt) AS table_rows",
    )


def summarize_batches(bronze_df: DataFrame) -> DataFrame:
    """Return the ingestion time, row count and source file count per batch of a bronze table."""
    return bronze_df.groupBy(F.col("_batch_id").alias("batch_id")).agg(
        F.min("_ingestion_timestamp").alias("ingested_at"),
        F.count("*").alias("rows_written"),
        F.count_distinct("_source_file").alias("source_files"),
    )
