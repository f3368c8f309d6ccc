"""Readers for ERP exports already converted to Parquet, one table per dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from martspark.functions.text import sql_text
from martspark.sources.datasets import INTEGER_COLUMNS, Dataset

_LANDING_FILES_EXPORT = "landing_files"


def read_export(spark: SparkSession, export_dir: str, dataset: Dataset) -> DataFrame:
    """Read a dataset's Parquet export, adding ``_source_file`` and converting empty strings to null."""
    path = f"{export_dir}/{dataset.export}.parquet"
    return _normalize_export(
        spark.read.schema(dataset.schema).parquet(path), dataset, sql_text(path)
    )


def stream_export(
    spark: SparkSession, path: str, dataset: Dataset, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files as they arrive in ``path``, with the same schema as ``read_export``."""
    stream_df = (
        build_file_stream_reader(spark, files_per_batch)
        .schema(dataset.schema)
        .parquet(path)
    )
    return _normalize_export(stream_df, dataset, "_metadata.file_path")


def build_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader for all unprocessed files. By default Spark skips those over a week old."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_landing_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read the raw, unparsed files delivered by branch offices, one row per file."""
    schema = "file_path string, landed_at timestamp_ntz, content string"
    return spark.read.schema(schema).parquet(
        f"{export_dir}/{_LANDING_FILES_EXPORT}.parquet"
    )


def _normalize_export(
    df: DataFrame, dataset: Dataset, source_file_expr: str
) -> DataFrame:
    payload_exprs = [
        name if name in INTEGER_COLUMNS else f"if({name} = '', NULL, {name}) AS {name}"
        for name in dataset.columns
    ]
    partition_cols = ["dt"] if dataset.daily else []
    return df.selectExpr(
        *payload_exprs, *partition_cols, f"{source_file_expr} AS _source_file"
    )
