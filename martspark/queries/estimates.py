"""Approximate aggregates and predictions over a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martspark.models import bands, customers, forecast
from martspark.plans.views import ExportModel
from martspark.queries import DEFAULTS
from martspark.reports import estimates
from martspark.settings import Settings


def approx_distinct_rollup(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct order and customer counts at every dashboard rollup level."""
    return estimates.approx_distinct_rollup(ExportModel(spark, folder, settings))


def approx_active_customers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the number of customers with a recent purchase as of each transaction date."""
    return estimates.approx_active_customers(ExportModel(spark, folder, settings))


def approx_revenue_percentiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate lifetime revenue percentiles per segment."""
    return estimates.approx_revenue_percentiles(ExportModel(spark, folder, settings))


def value_band_refit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit the three value bands to the observed revenue distribution."""
    return bands.value_band_refit(ExportModel(spark, folder, settings))


def churn_prediction(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's predicted probability of becoming at risk and the actual outcome."""
    return customers.churn_prediction(ExportModel(spark, folder, settings))


def customer_value_prediction(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer's predicted and actual revenue for the next period."""
    return customers.customer_value_prediction(ExportModel(spark, folder, settings))


def revenue_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one month of forecast and actual daily revenue per region."""
    return forecast.revenue_forecast(ExportModel(spark, folder, settings))
