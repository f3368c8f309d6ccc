"""Landing zone queries: export, pre-ingestion checks and schema drift handling."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martspark.jobs.bronze import load_branch_lines
from martspark.jobs.column_types import infer_types
from martspark.jobs.warehouse import Warehouse
from martspark.queries import PREVIOUS_LOAD
from martspark.runtime import new_scratch_path
from martspark.sources import dropped, landing
from martspark.sources.datasets import CUSTOMER, ORDER, PRODUCT, REGION, TRANSACTION
from martspark.sources.exports import read_landing_files, read_export
from martspark.sources.fields import RESCUED_DATA_COLUMN

# Extra columns that branch offices are known to send. They are returned even if no file has them.
BRANCH_LINE_COLUMNS = ("sales_channel", "promo_note", "branch_code")
BRANCH_REGION_COLUMNS = ("depot", "area_code")


def landing_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the order lines as one CSV file per delivery date, and read them back."""
    path = new_scratch_path(spark)
    landing.export(read_export(spark, folder, TRANSACTION), path, TRANSACTION)
    return landing.read_back(spark, path, TRANSACTION)


def landing_source_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report which source folders contain data files and which are empty."""
    return dropped.source_check(read_landing_files(spark, folder))


def landing_batch_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each transaction file's batch date, flagging malformed folders and late arrivals."""
    return dropped.batch_dates(read_landing_files(spark, folder), TRANSACTION)


def header_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the CSV headers received from each source with the expected schema."""
    files = read_landing_files(spark, folder)
    return dropped.header_drift(files, [TRANSACTION, ORDER, CUSTOMER, PRODUCT])


def csv_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Load transaction files with differing headers by column name, rescuing malformed lines."""
    warehouse = Warehouse.scratch(spark)
    load_branch_lines(warehouse, read_landing_files(spark, folder), BRANCH_LINE_COLUMNS)
    branch_lines = warehouse["bronze_branch_lines"].read()
    return _select_output_columns(
        branch_lines, TRANSACTION.columns + BRANCH_LINE_COLUMNS
    )


def json_lines_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON Lines region files with varying keys, rescuing malformed lines."""
    records = dropped.parse_json(
        read_landing_files(spark, folder), REGION, BRANCH_REGION_COLUMNS
    )
    return _select_output_columns(records, REGION.columns + BRANCH_REGION_COLUMNS)


def bronze_type_inference(
    spark: SparkSession, folder: str, first_ingest: date = PREVIOUS_LOAD
) -> DataFrame:
    """Infer column types from files landed by ``first_ingest``, then extend with later files."""
    warehouse = Warehouse.scratch(spark)
    files = read_landing_files(spark, folder)
    infer_types(
        warehouse, files.filter(f"cast(landed_at AS date) <= DATE '{first_ingest}'")
    )
    infer_types(warehouse, files)
    return warehouse["bronze_column_types"].read()


def _select_output_columns(records: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    return records.selectExpr(
        "file_path", *columns, f"{RESCUED_DATA_COLUMN} AS rescued_data"
    )
