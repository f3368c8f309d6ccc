"""Gold marts: the fact table aggregated to the grains that dashboards query.

Lines are aggregated by surrogate key before dimension attributes are joined, so a skewed customer
or product key is down to a few rows by the join. Returned lines count with their positive amounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martspark.functions.bands import bucketize
from martspark.functions.dates import date_key, month_start, year_month
from martspark.functions.money import round_to_cents, safe_divide
from martspark.operators.joins import lookup_join
from martspark.operators.ranking import with_share
from martspark.plans.dimensions import get_current_versions, build_dim_date
from martspark.plans.model import Dimensions
from martspark.settings import Settings

VALUE_BANDS = ("Low Value", "Medium Value", "High Value")
DAILY_GRAIN = ("calendar_date", "region_id", "product_category", "transaction_status")
MEASURES = ("revenue_usd", "profit_usd", "units_sold", "orders", "line_items")


def build_revenue_daily(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate sales by date, the line's region, current product category and status."""
    categories_df = get_current_versions(
        dimensions.dim_product, "product_key", "product_category"
    )
    totals_df = (
        lookup_join(fact_df, categories_df, "product_key")
        .groupBy(
            "transaction_date", "region_key", "product_category", "transaction_status"
        )
        .agg(*_build_measure_aggregations())
    )
    return _with_region(totals_df, dimensions).select(
        date_key("transaction_date").alias("date_key"),
        F.col("transaction_date").alias("calendar_date"),
        "region_key",
        "region_id",
        "region_name",
        "product_category",
        "transaction_status",
        *MEASURES,
    )


def build_customer_monthly(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate sales by customer, month and the line's region, and flag first-purchase months."""
    totals_df = (
        fact_df.groupBy(
            "customer_key", month_start("transaction_date").alias("month"), "region_key"
        )
        .agg(
            *_build_measure_aggregations(), F.min("transaction_date").alias("first_day")
        )
        .selectExpr(
            "*",
            "min(first_day) OVER (PARTITION BY customer_key) AS first_purchase_date",
        )
    )
    attribute_cols = ("customer_segment", "customer_type", "country")
    customers_df = get_current_versions(
        dimensions.dim_customer, "customer_key", "customer_id", *attribute_cols
    )
    enriched_df = _with_region(totals_df.join(customers_df, "customer_key"), dimensions)
    return enriched_df.withColumn("year_month", year_month("month")).selectExpr(
        "customer_key",
        "customer_id",
        "year_month",
        *attribute_cols,
        "region_key",
        "region_id",
        "region_name",
        "revenue_usd",
        "profit_usd",
        "orders",
        "units_sold",
        "line_items",
        "first_purchase_date",
        "first_purchase_date >= month AS is_new_customer",
    )


def customer_months(df: DataFrame, date_col: str, amount_col: str) -> DataFrame:
    """Sum ``revenue`` by ``customer_key`` and ``month``, from lines or finer-grained aggregates."""
    month = month_start(date_col).alias("month")
    return df.groupBy("customer_key", month).agg(
        F.expr(f"sum({amount_col}) AS revenue")
    )


def assign_value_band(revenue_col: str, settings: Settings) -> Column:
    """Map a customer's lifetime revenue to a value band."""
    low, medium, high = VALUE_BANDS
    bands_by_threshold = {
        settings.medium_value_above: medium,
        settings.high_value_above: high,
    }
    return bucketize(revenue_col, bands_by_threshold, otherwise=low)


def lifetime_revenue(sales_df: DataFrame, settings: Settings) -> DataFrame:
    """Compute ``lifetime_revenue`` and its band, ``customer_segment_value``, per customer key."""
    totals_df = sales_df.groupBy("customer_key").agg(
        round_to_cents("sum(net_sales)").alias("lifetime_revenue")
    )
    return totals_df.withColumn(
        "customer_segment_value", assign_value_band("lifetime_revenue", settings)
    )


def build_customer_segmentation(
    sales_df: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return the lifetime revenue and value band of every customer with at least one sale."""
    customers_df = get_current_versions(
        dimensions.dim_customer, "customer_key", "customer_id", "customer_name"
    )
    return customers_df.join(
        lifetime_revenue(sales_df, dimensions.settings), "customer_key"
    )


def build_product_performance(fact_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Aggregate lifetime metrics per product, including average selling price and revenue share."""
    totals_df = fact_df.groupBy("product_key").agg(
        *_build_measure_aggregations(orders_apart=True),
        safe_divide("sum(gross_amount_usd)", "sum(quantity)").alias(
            "avg_selling_price"
        ),
    )
    product_cols = (
        "product_key",
        "product_id",
        "product_category",
        "product_subcategory",
    )
    enriched_df = totals_df.join(
        get_current_versions(dimensions.dim_product, *product_cols), "product_key"
    ).selectExpr(
        *product_cols,
        "revenue_usd",
        "profit_usd",
        "units_sold",
        "avg_selling_price",
        "orders",
        "line_items",
    )
    return with_share(enriched_df, "revenue_usd", "revenue_contribution_pct")


def build_budget_monthly(spark: SparkSession, settings: Settings) -> DataFrame:
    """Compute each month's budget as the daily budget times its days elapsed by the as-of date."""
    return (
        build_dim_date(spark, settings)
        .filter(f"calendar_date <= DATE '{settings.as_of}'")
        .groupBy("year_month")
        .agg(
            F.count("*").alias("elapsed_days"),
            round_to_cents(f"count(*) * {settings.daily_budget}BD").alias("budget_usd"),
        )
    )


def _build_measure_aggregations(orders_apart: bool = False) -> list[Column]:
    """Return the aggregate expressions for ``MEASURES``.

    Set ``orders_apart`` for large groups in which an order rarely has several lines. With a plain
    distinct count, Spark shuffles every partial sum once per order. With a FILTER clause on that
    count, it shuffles the sums once per group and the order ids separately.
    """
    filter_clause = "FILTER (WHERE order_id IS NOT NULL)" if orders_apart else ""
    return [
        round_to_cents("sum(net_sales)").alias("revenue_usd"),
        round_to_cents("sum(profit_amount)").alias("profit_usd"),
        round_to_cents("sum(quantity)").alias("units_sold"),
        F.expr(f"count(DISTINCT order_id) {filter_clause} AS orders"),
        F.expr("count(*) AS line_items"),
    ]


def _with_region(totals_df: DataFrame, dimensions: Dimensions) -> DataFrame:
    regions_df = dimensions.dim_region.select("region_key", "region_id", "region_name")
    return lookup_join(totals_df, regions_df, "region_key")
