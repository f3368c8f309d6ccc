"""Revenue reports over a folder of exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martspark.plans.views import ExportModel
from martspark.queries import DEFAULTS
from martspark.reports import revenue
from martspark.settings import Settings


def revenue_kpi_cards(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the last complete month's revenue, growth, order, customer and profit KPIs."""
    return revenue.revenue_kpi_cards(ExportModel(spark, folder, settings))


def revenue_trend(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue, profit and order count per month."""
    return revenue.revenue_trend(ExportModel(spark, folder, settings))


def revenue_by_year_month(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly control totals for the fact table, to the cent."""
    return revenue.revenue_by_year_month(ExportModel(spark, folder, settings))


def revenue_by_region(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue and share of total revenue per sales region."""
    return revenue.revenue_by_region(ExportModel(spark, folder, settings))


def revenue_by_category(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue and units per product category."""
    return revenue.revenue_by_category(ExportModel(spark, folder, settings))


def revenue_by_segment(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue and the number of purchasing customers per customer segment."""
    return revenue.revenue_by_segment(ExportModel(spark, folder, settings))


def top_customers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten customers by lifetime revenue."""
    return revenue.top_customers(ExportModel(spark, folder, settings))


def top_products(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top ten products by lifetime revenue."""
    return revenue.top_products(ExportModel(spark, folder, settings))


def actual_vs_budget(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each month's revenue with its budget."""
    return revenue.actual_vs_budget(ExportModel(spark, folder, settings))


def daily_sales_calendar(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the date dimension with daily sales and month-to-date sales versus budget."""
    return revenue.daily_sales_calendar(ExportModel(spark, folder, settings))


def margin_waterfall(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return gross sales, discount, tax, cost and profit per month and category."""
    return revenue.margin_waterfall(ExportModel(spark, folder, settings))


def fiscal_revenue_net_of_returns(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return revenue net of returns per fiscal quarter and territory."""
    return revenue.fiscal_revenue_net_of_returns(ExportModel(spark, folder, settings))


def sales_rep_performance(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank sales representatives within their home region."""
    return revenue.sales_rep_performance(ExportModel(spark, folder, settings))


def currency_exposure(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly sales per transaction currency, reporting missing exchange rates."""
    return revenue.currency_exposure(ExportModel(spark, folder, settings))
