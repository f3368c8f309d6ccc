"""Approximate distinct counts and percentiles using mergeable sketches to avoid a large shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martspark.functions.dates import month_start, year_month
from martspark.functions.money import round_to_cents
from martspark.plans.dimensions import get_current_versions
from martspark.plans.model import SalesModel

# 2^14 HLL registers use 8 KB with a standard error of 0.8%, so a 5% error is about six sigma.
_HLL_LG_CONFIG_K = 14
_PERCENTILE_ACCURACY = 10_000


def approx_distinct_rollup(model: SalesModel) -> DataFrame:
    """Estimate distinct orders and customers by month and region, with subtotals and a grand total.

    HyperLogLog sketches are built once at the finest grain and merged for the coarser levels.
    """
    sketches_df = model.sales.groupBy(
        month_start("transaction_date").alias("month"), "region_key"
    ).agg(
        F.count("*").alias("lines"),
        F.sum("net_sales").alias("revenue"),
        F.hll_sketch_agg("order_id", _HLL_LG_CONFIG_K).alias("orders"),
        F.hll_sketch_agg("customer_key", _HLL_LG_CONFIG_K).alias("customers"),
    )
    level_expr = (
        "array('month_region', 'month', 'region', 'total')[int(grouping_id())] AS level"
    )
    return (
        sketches_df.join(model.dim_region, "region_key")
        .withColumn("year_month", year_month("month"))
        .cube("year_month", "region_id")
        .agg(
            F.expr(level_expr),
            F.sum("lines").alias("line_items"),
            round_to_cents("sum(revenue)").alias("revenue_usd"),
            F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("orders_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("customers")).alias(
                "customers_estimate"
            ),
        )
        .selectExpr("level", "* EXCEPT (level)")
    )


def approx_active_customers(model: SalesModel) -> DataFrame:
    """Estimate active customers over a trailing ``at_risk_days`` window for each day with sales."""
    daily_sketches_df = model.sales.groupBy(
        F.col("transaction_date").alias("calendar_date")
    ).agg(
        F.count("*").alias("lines"),
        F.hll_sketch_agg("customer_key", _HLL_LG_CONFIG_K).alias("buyers"),
    )
    date_window = Window.orderBy(F.unix_date("calendar_date"))
    trailing_window = date_window.rangeBetween(1 - model.settings.at_risk_days, 0)
    return daily_sketches_df.select(
        "calendar_date",
        F.sum("lines").over(trailing_window).alias("line_items"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers").over(trailing_window)).alias(
            "active_estimate"
        ),
    )


def approx_revenue_percentiles(
    model: SalesModel, percentiles: tuple[int, ...] = (25, 50, 80, 95, 99)
) -> DataFrame:
    """Estimate lifetime revenue percentiles per current segment, for tuning the value thresholds."""
    quantiles = [percentile / 100 for percentile in percentiles]
    segments_df = get_current_versions(
        model.dim_customer, "customer_key", "customer_segment"
    )
    return (
        model.customer_totals.join(segments_df, "customer_key")
        .groupBy("customer_segment")
        .agg(
            F.count("*").alias("customers"),
            F.percentile_approx(
                "lifetime_revenue", quantiles, _PERCENTILE_ACCURACY
            ).alias("found"),
        )
        .select(
            "*", F.posexplode(F.lit(list(percentiles))).alias("place", "percentile")
        )
        .withColumn("revenue_estimate", F.expr("found[place]"))
        .select("customer_segment", "percentile", "customers", "revenue_estimate")
    )
