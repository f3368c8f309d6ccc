"""Bronze layer queries: profiling, ingestion history and change feed ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martspark.jobs.bronze import store_new
from martspark.jobs.warehouse import Warehouse
from martspark.operators.joins import union_by_name
from martspark.operators.profile import column_profile, duplicate_stats
from martspark.plans.bronze import summarize_deliveries
from martspark.plans.views import ExportModel
from martspark.queries import DEFAULTS
from martspark.sources.datasets import (
    CUSTOMER,
    CUSTOMER_UPDATE,
    ORDER,
    PRODUCT,
    SOURCES,
    TRANSACTION,
    Dataset,
)
from martspark.sources.exports import read_export


def bronze_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return row, null and distinct counts for every column of every bronze table."""
    return column_profile(
        {d.name: _read_payload_columns(spark, folder, d).distinct() for d in SOURCES}
    )


def duplicate_key_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count exact duplicates and natural key conflicts in the four large exports."""

    def compute_stats(dataset: Dataset) -> DataFrame:
        counts = duplicate_stats(
            _read_payload_columns(spark, folder, dataset), dataset.key
        )
        return counts.selectExpr(f"'{dataset.name}' AS dataset", "*")

    return union_by_name(*map(compute_stats, (TRANSACTION, ORDER, CUSTOMER, PRODUCT)))


def ingest_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the growth of the bronze transaction table per daily delivery."""
    return summarize_deliveries(read_export(spark, folder, TRANSACTION))


def fold_customer_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Load the customer master into bronze, then append its change feed with new metadata."""
    warehouse = Warehouse.scratch(spark)
    for feed in (CUSTOMER, CUSTOMER_UPDATE):
        store_new(warehouse, feed, read_export(spark, folder, feed))
    bronze_customers = warehouse[CUSTOMER.table].read()
    feed_expr = "if(_is_update, 'update', 'master') AS feed"
    return bronze_customers.selectExpr(
        feed_expr, *CUSTOMER.columns, "_record_hash", "_source_system"
    )


def _read_payload_columns(
    spark: SparkSession, folder: str, dataset: Dataset
) -> DataFrame:
    return (
        ExportModel(spark, folder, DEFAULTS)
        .received(dataset)
        .drop("dt", "_source_file")
    )
