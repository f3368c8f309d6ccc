"""Data marts built from a folder of exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martspark.jobs.bronze import ingest_exports
from martspark.jobs.gold import run_fact
from martspark.jobs.marts import refresh_revenue_daily
from martspark.jobs.silver import clean_masters, update_lines
from martspark.jobs.warehouse import Warehouse
from martspark.plans import marts
from martspark.plans.views import ExportModel
from martspark.queries import DEFAULTS, PREVIOUS_LOAD
from martspark.settings import Settings
from martspark.sources.datasets import (
    CURRENCY,
    CUSTOMER,
    PRODUCT,
    REGION,
    SALES_REP,
    TRANSACTION,
    Dataset,
)


def mart_revenue_daily(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write revenue per day, region, product category and status."""
    model = ExportModel(spark, folder, settings)
    return _write_and_read_mart(
        "mart_revenue_daily", marts.build_revenue_daily(model.fact, model)
    )


def mart_customer_monthly(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write revenue per customer, month and region, flagging each customer's first month."""
    model = ExportModel(spark, folder, settings)
    return _write_and_read_mart(
        "mart_customer_monthly", marts.build_customer_monthly(model.fact, model)
    )


def mart_customer_segmentation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each purchasing customer's lifetime revenue and value band."""
    model = ExportModel(spark, folder, settings)
    return _write_and_read_mart(
        "mart_customer_segmentation",
        marts.build_customer_segmentation(model.sales, model),
    )


def mart_product(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write lifetime performance metrics for each product with sales."""
    model = ExportModel(spark, folder, settings)
    return _write_and_read_mart(
        "mart_product", marts.build_product_performance(model.fact, model)
    )


def mart_incremental_refresh(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    previous_load: date = PREVIOUS_LOAD,
) -> DataFrame:
    """Build the daily revenue mart as of ``previous_load``, refresh it and return changed rows."""
    warehouse = Warehouse.scratch(spark)
    current_model = ExportModel(spark, folder, settings)

    def run_load(
        model: ExportModel, watermark: date | None, *extra_sources: Dataset
    ) -> DataFrame:
        ingest_exports(
            warehouse,
            model,
            watermark,
            (TRANSACTION, CUSTOMER, PRODUCT, *extra_sources),
        )
        clean_masters(warehouse)
        update_lines(warehouse, model.settings)
        run_fact(warehouse, model.settings)
        return refresh_revenue_daily(warehouse, model.settings)

    run_load(
        current_model.at_first_load(previous_load), None, REGION, SALES_REP, CURRENCY
    )
    changes = run_load(current_model, previous_load)
    measure_exprs = [
        f"{side}.{measure} AS {side}_{measure}"
        for measure in ("revenue_usd", "profit_usd", "line_items")
        for side in ("old", "new")
    ]
    return changes.selectExpr(*marts.DAILY_GRAIN, "change_type", *measure_exprs)


def _write_and_read_mart(table_name: str, mart: DataFrame) -> DataFrame:
    return Warehouse.scratch(mart.sparkSession)[table_name].replace(mart).read()
