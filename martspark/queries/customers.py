"""Customer reports over a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martspark.plans.views import ExportModel
from martspark.queries import DEFAULTS
from martspark.reports import customers
from martspark.settings import Settings


def customer_kpis(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total, active, new and returning customers for the last complete month."""
    return customers.customer_kpis(ExportModel(spark, folder, settings))


def acquisition_trend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count new and total purchasing customers per month."""
    return customers.acquisition_trend(ExportModel(spark, folder, settings))


def new_vs_existing_revenue(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split monthly revenue between new and existing customers."""
    return customers.new_vs_existing_revenue(ExportModel(spark, folder, settings))


def revenue_bridge(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down monthly revenue change into acquisition, expansion, contraction and churn."""
    return customers.revenue_bridge(ExportModel(spark, folder, settings))


def cohort_retention(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return retention per acquisition cohort by months since first purchase."""
    return customers.cohort_retention(ExportModel(spark, folder, settings))


def customer_retention(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return month-over-month customer retention."""
    return customers.customer_retention(ExportModel(spark, folder, settings))


def purchase_frequency(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distribution of customers by order count."""
    return customers.purchase_frequency(ExportModel(spark, folder, settings))


def value_segment_mix(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return customer count and lifetime revenue per value band."""
    return customers.value_segment_mix(ExportModel(spark, folder, settings))


def pareto_top20_share(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the revenue share of the top 20% of customers."""
    return customers.pareto_top20_share(ExportModel(spark, folder, settings))


def at_risk_customers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize inactive customers and the associated revenue at risk."""
    return customers.at_risk_customers(ExportModel(spark, folder, settings))


def at_risk_customer_list(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List inactive customers for their sales representatives to contact."""
    return customers.at_risk_customer_list(ExportModel(spark, folder, settings))


def revenue_before_after_move(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare customers' monthly revenue before and after a region change."""
    return customers.revenue_before_after_move(ExportModel(spark, folder, settings))


def asof_customer_attribution(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly revenue by customer region and segment as of the transaction date."""
    return customers.asof_customer_attribution(ExportModel(spark, folder, settings))
